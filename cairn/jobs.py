"""Entry points that read a data folder's tables and run one job each.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns a DataFrame. Jobs that must write (backups, commits,
exports) write below a fresh folder under the session's ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.paths import clean_path, ext_of, folder_of, name_of
from cairn.operators import changes, listing, manifests, payloads, reports, vault
from cairn.operators import chunks, feed, media, streams
from cairn.operators.joins import broadcast_if_small
from cairn.plans import backup, copies, discs, expanded, export, journal, migrate, salvage
from cairn.streaming import feed as feed_streams
from cairn.streaming import history
from cairn.plans import backup_sets
from cairn.session import fresh_dir
from cairn.sources.tables import Tables

# Parameters the selection and remapping jobs run with by default.
DEFAULT_ONLY = ["*.txt", "*.pdf", "Documents"]
DEFAULT_EXCLUDE = ["*/_cache", "*/tmp", "_cache", "tmp"]
DEFAULT_REMAP = [("Documents/", "docs/"), ("Photos", "media/Photos"), ("", "other/")]

# Folders of settings, which often hold credentials.
DEFAULT_ERASED = [".config", "*/.config"]
DISC_BYTES = 4_700_000_000


def _listing(spark: SparkSession, root: str, keep_content: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return listing.clean_listing(t.file_scans, t.scan_runs, keep_content)


def _files(spark: SparkSession, root: str, keep_content: bool = False) -> DataFrame:
    return _listing(spark, root, keep_content).filter(~F.col("is_dir"))


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return listing.ordered_runs(Tables(spark, root).scan_runs)


# --- scans and paths -------------------------------------------------------------------------


def ingest_scan(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return listing.ingest_scan(t.file_scans, t.scan_runs, fresh_dir(spark, "ingest-scan"))


def normalize_paths(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct (entry_id, raw path): cleaned path, folder, name and extension."""
    scans = Tables(spark, root).file_scans.select("entry_id", F.col("path").alias("raw_path"), "is_dir").dropDuplicates(
        ["entry_id", "raw_path"]
    )
    base = clean_path("raw_path")
    path = F.when(F.col("is_dir"), F.concat(base, F.lit("/"))).otherwise(base)
    return scans.select(
        "entry_id",
        "raw_path",
        path.alias("path"),
        folder_of(base).alias("folder"),
        name_of(base).alias("name"),
        F.when(F.col("is_dir"), F.lit("")).otherwise(ext_of(base, leading_dot_is_ext=False)).alias("ext"),
    )


def select_paths(spark: SparkSession, root: str, roots=(), only=None, exclude=None) -> DataFrame:
    from cairn.functions.paths import select_condition

    only = DEFAULT_ONLY if only is None else only
    exclude = DEFAULT_EXCLUDE if exclude is None else exclude
    entries = _listing(spark, root)
    return entries.filter(select_condition("path", roots, only, exclude)).select("run_id", "path", "is_dir")


def remap_paths(spark: SparkSession, root: str, rules=None) -> DataFrame:
    rules = DEFAULT_REMAP if rules is None else rules
    path = F.col("path")
    expr = None
    for old, new in rules:
        hit = path.startswith(old) if old else F.lit(True)
        value = F.concat(F.lit(new), F.expr(f"substring(path, {len(old) + 1})"))
        expr = F.when(hit, value) if expr is None else expr.when(hit, value)
    new_path = expr.otherwise(path) if expr is not None else path
    return _listing(spark, root).select("run_id", "path", new_path.alias("new_path"))


def route_codec(spark: SparkSession, root: str) -> DataFrame:
    """Route and codec per file from the rule table; unknown extensions go to generic / lzma."""
    rules = Tables(spark, root).route_rules.select(F.lower("ext").alias("ext"), "route", "codec")
    files = _files(spark, root).select("run_id", "path", ext_of("path").alias("ext"))
    # The rule table is small and fixed; it is broadcast only after its size is checked.
    j = files.join(broadcast_if_small(rules), "ext", "left")
    return j.select(
        "run_id", "path", "ext", F.coalesce("route", F.lit("generic")).alias("route"), F.coalesce("codec", F.lit("lzma")).alias("codec")
    )


def fingerprint_files(spark: SparkSession, root: str, algo: str = "sha256") -> DataFrame:
    """One digest per file in the manifest layout (hash_func, hash)."""
    if algo == "sha256":
        files = _files(spark, root)
        digest = F.col("content_sha256")
    else:
        files = _files(spark, root, keep_content=True)
        digest = {"sha1": F.sha1("content"), "md5": F.md5("content")}[algo]
    return files.select("run_id", "path", F.lit(algo).alias("hash_func"), digest.alias("hash"), F.col("content_size").alias("size"))


def scan_run_health(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.scan_run_health(t.file_scans, t.scan_runs)


def host_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per host and run, its rows, bytes and shares of the whole scan."""
    t = Tables(spark, root)
    return reports.host_skew(t.file_scans, t.scan_runs)


def scan_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw scan rows that cannot be used, once per entry, with why: unknown run, empty path, unreadable."""
    t = Tables(spark, root)
    return listing.quarantined_rows(t.file_scans, t.scan_runs)


def scan_replays(spark: SparkSession, root: str) -> DataFrame:
    """Per run: raw rows, distinct entries and the extra copies replayed deliveries added."""
    return listing.replay_counts(Tables(spark, root).file_scans)


# --- change detection ------------------------------------------------------------------------


def plan_backup(spark: SparkSession, root: str) -> DataFrame:
    return changes.plan_backup(_files(spark, root)).select("run_id", "path", "status", "route", "store")


def select_incremental(spark: SparkSession, root: str) -> DataFrame:
    return changes.select_incremental(changes.plan_backup(_files(spark, root)))


def metadata_changes(spark: SparkSession, root: str, force: bool = False) -> DataFrame:
    return changes.metadata_changes(_files(spark, root), _runs(spark, root), force)


def find_deleted(spark: SparkSession, root: str, roots=(), only=(), exclude=()) -> DataFrame:
    return changes.find_deleted(_listing(spark, root), _runs(spark, root), roots, only, exclude)


def silent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Files whose bytes changed between completed scans while date and size stayed the same."""
    return changes.silent_changes(_files(spark, root), _runs(spark, root))


def compare_snapshot(spark: SparkSession, root: str, by: str = "metadata", hide=()) -> DataFrame:
    return changes.compare_snapshot(_listing(spark, root), _runs(spark, root), by, hide)


def compare_totals(spark: SparkSession, root: str, by: str = "metadata") -> DataFrame:
    """Entries per run and mark (``=``, ``#``, ``-``, ``+``) of each scan against its previous completed scan."""
    return changes.compare_totals(compare_snapshot(spark, root, by))


def plan_directories(spark: SparkSession, root: str) -> DataFrame:
    return changes.plan_directories(changes.plan_backup(_files(spark, root)))


def churn_by_folder(spark: SparkSession, root: str) -> DataFrame:
    runs = _runs(spark, root)
    planned = changes.plan_backup(_files(spark, root))
    deleted = changes.find_deleted(_listing(spark, root), runs)
    return changes.churn_by_folder(planned, deleted, runs)


# --- reports ---------------------------------------------------------------------------------


def directory_sizes(spark: SparkSession, root: str) -> DataFrame:
    return reports.directory_sizes(_files(spark, root))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_files(_files(spark, root))


def collision_audit(spark: SparkSession, root: str) -> DataFrame:
    return reports.collision_audit(Tables(spark, root).file_scans)


def stale_files(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    return reports.stale_files(_files(spark, root), days)


def cross_host_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return reports.cross_host_duplicates(_files(spark, root))


def estimate_dedup_ratio(spark: SparkSession, root: str) -> DataFrame:
    return reports.estimate_dedup_ratio(_files(spark, root))


# --- legacy manifests and backup sets ----------------------------------------------------------


def _manifest_rows(spark: SparkSession, root: str) -> DataFrame:
    return manifests.import_manifests(Tables(spark, root).manifest_files)


def _manifest_order(spark: SparkSession, root: str) -> DataFrame:
    return manifests.manifest_order(Tables(spark, root).manifest_files)


def import_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Parse every manifest; writes the parsed table and the quarantined lines, returns the table."""
    mf = Tables(spark, root).manifest_files
    out = fresh_dir(spark, "manifests")
    manifests.import_manifests(mf).write.mode("overwrite").parquet(f"{out}/parsed")
    manifests.quarantined_lines(mf).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/parsed")


def export_manifests(spark: SparkSession, root: str, scope: str = "full") -> DataFrame:
    """Write each manifest back as LF text (one file per manifest); returns the written lines."""
    out = fresh_dir(spark, "manifest-text")
    lines, rejected = manifests.export_lines(_manifest_rows(spark, root), _manifest_order(spark, root), scope)
    manifests.write_manifest_text(lines, f"{out}/text")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return lines


def merge_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Merge each set's manifests into its catalog in writing order, one catalog version per wave."""
    return manifests.merge_all(_manifest_rows(spark, root), _manifest_order(spark, root), fresh_dir(spark, "catalog"))


def rebuild_catalog(spark: SparkSession, root: str) -> DataFrame:
    return manifests.rebuild_catalog(_manifest_rows(spark, root)).select(
        "set_name", "path", "hash_func", "hash", "last_manifest_id", "n_changes"
    )


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    return manifests.classify_changes(_manifest_rows(spark, root))


def resolve_backup_set(spark: SparkSession, root: str) -> DataFrame:
    rows = _manifest_rows(spark, root).filter(F.col("hash_func") == "sha256")
    objects = Tables(spark, root).stored_objects.select("object_id", "manifest_id", "path")
    src = backup_sets.resolve_sources(rows, objects, _manifest_order(spark, root))
    return src.select("manifest_id", "path", "source_manifest_id", "object_id", "versions_back")


def decompress_objects(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decompress_objects(Tables(spark, root).stored_objects).select("object_id", "status", "size", "content_sha256")


def verify_backup(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per manifest row and orphan object; also writes the per-manifest run verdict."""
    objects = Tables(spark, root).stored_objects
    decoded = payloads.decompress_objects(objects)
    verdicts = backup_sets.verify_backup(
        _manifest_rows(spark, root), objects.select("object_id", "manifest_id", "path"), decoded, _manifest_order(spark, root)
    )
    out = fresh_dir(spark, "verify")
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    back = spark.read.parquet(f"{out}/verdicts")
    backup_sets.verify_summary(back).write.mode("overwrite").parquet(f"{out}/summary")
    return back


def restore_backup_set(spark: SparkSession, root: str, versions: Sequence[int] | None = None, delta: bool = False) -> DataFrame:
    """Whether each file of the manifests in ``versions`` (default: all) comes back whole, and from where.

    With ``delta``, a manifest also stands for the paths that only earlier ones of its set list.
    """
    objects = Tables(spark, root).stored_objects
    rows, order = _manifest_rows(spark, root), _manifest_order(spark, root)
    if delta:
        rows = backup_sets.carried_forward(rows, order)
    if versions is not None:
        rows = rows.filter(F.col("manifest_id").isin(list(versions)))
    return backup_sets.restore_backup_set(rows, objects, payloads.decompress_objects(objects), order)


def verify_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest: rows verified, rows with a fault, and whether the whole backup set version is sound."""
    return backup_sets.verify_summary(verify_backup(spark, root))


def plan_media(spark: SparkSession, root: str, capacity: int = DISC_BYTES) -> DataFrame:
    """Spread each backup set version over discs of ``capacity`` bytes; writes a list per disc."""
    objects = Tables(spark, root).stored_objects
    sized = objects.select("object_id", "manifest_id", "path", F.coalesce(F.octet_length("payload"), F.lit(0)).cast("bigint").alias("size"))
    out = fresh_dir(spark, "media")
    plan = media.plan_discs(sized, capacity)
    plan.repartition("manifest_id", "disc").sortWithinPartitions("manifest_id", "disc", "path").write.partitionBy("manifest_id").parquet(out)
    return spark.read.schema(plan.schema).parquet(out).select(plan.columns)


def plan_small_media(spark: SparkSession, root: str) -> DataFrame:
    """The plan for discs of 4,096 bytes, so that small backup sets need several, too."""
    return plan_media(spark, root, 4096)


def write_media(spark: SparkSession, root: str, capacity: int = DISC_BYTES, target: str | None = None) -> DataFrame:
    """Write each backup set version to folders of disc size and report, per object, what reads back.

    ``survives`` tells whether it also comes back when the first disc of every version is lost.
    """
    t = Tables(spark, root)
    folder = target or fresh_dir(spark, "discs")
    discs.write_discs(t.stored_objects, t.manifest_files, capacity, folder)
    return discs.report_survival(spark, folder)


def write_small_media(spark: SparkSession, root: str) -> DataFrame:
    """The same for discs of 1,024 bytes, so that most objects are cut and small sets need several discs."""
    return write_media(spark, root, 1024)


def migrate_backup_sets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Move every legacy backup set into a deduplicating vault; returns totals per version."""
    t = Tables(spark, root)
    return migrate.migrate_backup_sets(t.manifest_files, t.stored_objects, store or fresh_dir(spark, "migrated-sets"))


def salvage_lost_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copies of every file that its backup set cannot restore, in all stores and scans; writes their bytes."""
    t = Tables(spark, root)
    listed = _manifest_rows(spark, root).filter("hash_func = 'sha256'").select("manifest_id", "path", "hash")
    lost = restore_backup_set(spark, root).filter("status <> 'ok'").select("manifest_id", "path", "status").join(listed, ["manifest_id", "path"])
    _, entries, chunk_rows = _vault(spark, root)
    return salvage.salvage(lost, t.stored_objects, t.file_scans, entries, chunk_rows, target or fresh_dir(spark, "salvaged"))


def transcode_objects(spark: SparkSession, root: str, target: str = "bz2") -> DataFrame:
    out = payloads.transcode_objects(Tables(spark, root).stored_objects, target)
    return out.select("object_id", "codec", "content_sha256", "status")


def rekey_payloads(
    spark: SparkSession, root: str, old: str | None = None, new: str | None = None, source: str | None = None, target: str | None = None
) -> DataFrame:
    """Encrypt, decrypt or change the password of stored payloads, written with a new salt to ``target``.

    ``source`` is a folder that an earlier call wrote; its salt and the password ``old`` open it.
    Without it the plain ``stored_objects`` are taken. Returns per object whether it is encrypted
    and the SHA-256 of its plaintext read back from ``target``: null where a password did not open it.
    """
    if old and not source:
        raise ValueError("the old password needs the source folder that holds its salt")
    out = target or fresh_dir(spark, "rekey")
    salt = payloads.new_salt()
    spark.createDataFrame([(bytearray(salt),)], "salt binary").write.parquet(f"{out}/salt")
    old_k = None
    if old:
        old_salt = bytes(spark.read.parquet(f"{source}/salt").first().salt)
        old_k = payloads.key_frame(spark, payloads.derive_key(old, old_salt), "old_key")
    new_k = payloads.key_frame(spark, payloads.derive_key(new, salt), "new_key") if new else None
    objects = spark.read.parquet(f"{source}/payloads") if source else Tables(spark, root).stored_objects
    rekeyed = payloads.rekey_payloads(objects.select("object_id", "payload"), old_k, new_k).drop("new_key")
    rekeyed.write.parquet(f"{out}/payloads")
    back = spark.read.parquet(f"{out}/payloads")
    opened = back
    if new_k is not None:
        opened = payloads.rekey_payloads(back.select("object_id", "payload"), new_k.withColumnRenamed("new_key", "old_key"), None)
    opened = opened.select("object_id", F.when(F.col("error").isNull(), F.sha2("payload", 256)).alias("plain_sha256"))
    return back.select("object_id", "encrypted").join(opened, "object_id").select("object_id", "encrypted", "plain_sha256")


# --- vaults -----------------------------------------------------------------------------------


def _vault(spark: SparkSession, root: str):
    t = Tables(spark, root)
    commits = vault.commits_of(t.vault_commits)
    journal = vault.journal_of(t.vault_journal, commits)
    return commits, journal, vault.chunks_of(t.vault_chunks)


def snapshot_as_of(spark: SparkSession, root: str, until=None) -> DataFrame:
    commits, journal, _ = _vault(spark, root)
    return vault.snapshot_rows(journal, commits, until).select(*vault.SNAPSHOT_COLUMNS)


def file_history(spark: SparkSession, root: str, digits: int = 4) -> DataFrame:
    commits, journal, _ = _vault(spark, root)
    return vault.file_history(journal, commits, digits)


def version_summary(spark: SparkSession, root: str) -> DataFrame:
    commits, journal, chunks = _vault(spark, root)
    return vault.version_summary(journal, commits, chunks)


def compare_vault_versions(spark: SparkSession, root: str, older=-1, newer=None, by: str = "metadata") -> DataFrame:
    """Each vault's last committed version against the one before it: =, #, - or + per path."""
    commits, journal, _ = _vault(spark, root)
    return vault.compare_versions(journal, commits, older, newer, by)


def list_entries(spark: SparkSession, root: str) -> DataFrame:
    commits, journal, _ = _vault(spark, root)
    return vault.list_entries(vault.snapshot_rows(journal, commits))


def largest_entries(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    commits, journal, _ = _vault(spark, root)
    return vault.largest_entries(vault.snapshot_rows(journal, commits), n)


def dedup_stats(spark: SparkSession, root: str) -> DataFrame:
    commits, journal, chunks = _vault(spark, root)
    return vault.dedup_stats(vault.snapshot_rows(journal, commits), commits, chunks)


def chunk_ranges(spark: SparkSession, root: str) -> DataFrame:
    commits, journal, chunks = _vault(spark, root)
    return vault.chunk_ranges(vault.snapshot_rows(journal, commits), chunks)


def test_vault(spark: SparkSession, root: str) -> DataFrame:
    """Damaged entries of committed versions; also writes per-vault chunk totals."""
    commits, journal, chunks = _vault(spark, root)
    out = fresh_dir(spark, "vault-test")
    vault.check_chunks(chunks).drop("data").write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    vault.chunk_totals(journal, checked).write.mode("overwrite").parquet(f"{out}/totals")
    return vault.test_vault(journal, checked)


def vault_chunk_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per vault: stored chunks that decode to their hash and size, damaged ones, and ones no recipe names."""
    commits, journal, chunks = _vault(spark, root)
    return vault.chunk_totals(journal, vault.check_chunks(chunks))


def restore_version(spark: SparkSession, root: str, until=None, target: str | None = None) -> DataFrame:
    """Rebuild every live file of a version; with ``target``, also write the ok files there."""
    commits, journal, chunks = _vault(spark, root)
    snap = vault.snapshot_rows(journal, commits, until)
    checked = vault.check_chunks(chunks, keep_data=True)
    if target is not None:
        return export.export_pieces(vault.restore_pieces(snap, checked), target)
    return vault.restore_digests(snap.select("vault_id", "path", "recipe"), checked)


def audit_all_versions(spark: SparkSession, root: str) -> DataFrame:
    commits, journal, chunks = _vault(spark, root)
    checked = vault.check_chunks(chunks).drop("data")
    return vault.audit_all_versions(journal, commits, checked)


def rollback_vault(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Cut every vault back to ``until``; the kept tables go to a new folder and are listed."""
    t = Tables(spark, root)
    commits, journal, chunks = vault.rollback(t.vault_commits, t.vault_journal, t.vault_chunks, until)
    out = fresh_dir(spark, "rollback")
    commits.write.mode("overwrite").parquet(f"{out}/vault_commits")
    journal.write.mode("overwrite").parquet(f"{out}/vault_journal")
    chunks.write.mode("overwrite").parquet(f"{out}/vault_chunks")
    return vault.kept_objects(
        spark.read.parquet(f"{out}/vault_commits"), spark.read.parquet(f"{out}/vault_journal"), spark.read.parquet(f"{out}/vault_chunks")
    )


def thin_versions(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    """Thin each vault out to one version per period in a new place; returns the new journal.

    Beside the new tables, ``dangling`` lists chunks that were named but never stored, and
    ``freed`` the bytes each vault saves.
    """
    commits, journal, chunks = _vault(spark, root)
    out = fresh_dir(spark, "thinned")
    kept_commits = vault.kept_versions(commits, period).filter(F.col("version") == F.col("kept_version"))
    stored = Tables(spark, root).vault_commits.dropDuplicates(["vault_id", "version"])
    stored.join(kept_commits, ["vault_id", "version"], "left_semi").write.parquet(f"{out}/vault_commits.parquet")
    vault.thin(journal, commits, period).write.parquet(f"{out}/vault_journal.parquet")
    thinned = spark.read.parquet(f"{out}/vault_journal.parquet")
    for name, table in zip(("vault_chunks", "dangling", "freed"), vault.thinned_chunks(thinned, chunks)):
        table.write.parquet(f"{out}/{name}.parquet")
    return thinned


def thin_to_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Thin each vault out to the last version of each quarter."""
    return thin_versions(spark, root, "quarter")


def repack_vault(spark: SparkSession, root: str, until=None, roots=(), only=(), exclude=()) -> DataFrame:
    """Collapse each vault to one version with only the chosen snapshot and its chunks."""
    from cairn.functions.paths import select_condition

    commits, journal, chunks = _vault(spark, root)
    snap = vault.snapshot_rows(journal, commits, until).filter(select_condition("path", roots, only, exclude))
    limit = vault._until_expr(commits, until)
    commit, new_journal, new_chunks, dangling = vault.repack(snap, commits, chunks, limit)
    out = fresh_dir(spark, "repack")
    new_journal.write.mode("overwrite").parquet(f"{out}/vault_journal")
    new_chunks.drop("refs").write.mode("overwrite").parquet(f"{out}/vault_chunks")
    dangling.write.mode("overwrite").parquet(f"{out}/dangling")
    commit.write.mode("overwrite").parquet(f"{out}/vault_commits")
    return new_chunks.select("vault_id", "chunk_hash", "size", "refs")


def erase_paths(spark: SparkSession, root: str, patterns: Sequence[str] = DEFAULT_ERASED) -> DataFrame:
    """Erase matching files from every version of every vault, with the chunks only they need.

    The new vaults go to a fresh folder. Returns per erased path what was removed with it.
    """
    t = Tables(spark, root)
    entries = t.vault_journal.dropDuplicates(["vault_id", "version", "path"])
    kept, needed, report = vault.erase(entries, vault.chunks_of(t.vault_chunks), patterns)
    out = fresh_dir(spark, "erased")
    copies.write_store((t.vault_commits.dropDuplicates(["vault_id", "version"]), kept, needed), out)
    return report


def export_vault_index(spark: SparkSession, root: str) -> DataFrame:
    """A payload-free copy: journal and commits unchanged, chunks without data and codec."""
    t = Tables(spark, root)
    out = fresh_dir(spark, "vault-index")
    index = vault.chunks_of(t.vault_chunks).drop("data", "codec")
    t.vault_commits.write.mode("overwrite").parquet(f"{out}/vault_commits")
    t.vault_journal.write.mode("overwrite").parquet(f"{out}/vault_journal")
    index.write.mode("overwrite").parquet(f"{out}/vault_chunks")
    back = spark.read.parquet(f"{out}/vault_chunks")
    return back.select("vault_id", "chunk_hash", "size", "first_version", "block_id", "position")


def plan_restore(spark: SparkSession, root: str, until=None, force: bool = False) -> DataFrame:
    commits, journal, chunks = _vault(spark, root)
    checked = vault.check_chunks(chunks, keep_data=True)
    target = vault.restore_targets(journal, commits, checked, until)
    snap = vault.snapshot_rows(journal, commits, until)
    return vault.plan_restore(snap, target, checked, force)


def export_files(spark: SparkSession, root: str, until=None) -> DataFrame:
    """Restore every ok file of each vault below a fresh folder (one subfolder per vault)."""
    return restore_version(spark, root, until, target=fresh_dir(spark, "restored"))


# --- change feed --------------------------------------------------------------------------------


def _feed_pattern(root: str) -> str:
    # The file stream source watches a folder or a pattern; a one-name pattern selects the table.
    return f"{root.rstrip('/')}/{{change_feed.parquet}}"


def late_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_feed_rows(feed.distinct_feed(Tables(spark, root).change_feed))


def busiest_paths(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return feed.busiest_paths(Tables(spark, root).change_feed, k)


def ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """Land the feed through Structured Streaming and return the landed table."""
    out = fresh_dir(spark, "feed")
    q = feed_streams.land_feed(feed_streams.read_feed(spark, _feed_pattern(root)), f"{out}/tables", f"{out}/checkpoint")
    q.awaitTermination()
    return feed_streams.read_landed(spark, f"{out}/tables")


def stream_backup(spark: SparkSession, root: str) -> DataFrame:
    """Keep a catalog current from the feed stream; returns the catalog after the stream drains."""
    out = fresh_dir(spark, "feed-catalog")
    q = feed_streams.stream_catalog(feed_streams.read_feed(spark, _feed_pattern(root)), f"{out}/store", f"{out}/checkpoint")
    q.awaitTermination()
    return feed_streams.read_catalog(spark, f"{out}/store")


def stream_versions(spark: SparkSession, root: str, period: str = "day") -> DataFrame:
    """Record the feed's history from a stream; returns each path's state at the end of each period that changed it."""
    out = fresh_dir(spark, "feed-history")
    stream = feed_streams.read_feed(spark, _feed_pattern(root))
    history.record_history(stream, f"{out}/store", f"{out}/checkpoint").awaitTermination()
    return history.read_history(spark, f"{out}/store", period)


def stream_monthly_versions(spark: SparkSession, root: str) -> DataFrame:
    """The history by calendar months."""
    return stream_versions(spark, root, "month")


# --- chunk-level deduplication ----------------------------------------------------------------

# Chunk parameter and block size the chunk jobs run with (small files call for small chunks).
JOB_CHUNK_N = 0
JOB_BLOCK_SIZE = 65536


def _completed_files(spark: SparkSession, root: str, keep_content: bool) -> DataFrame:
    return _files(spark, root, keep_content).filter(F.col("completed"))


def chunk_content(spark: SparkSession, root: str, n: int = JOB_CHUNK_N) -> DataFrame:
    return chunks.chunk_content(_files(spark, root, keep_content=True), n)


def build_recipes(spark: SparkSession, root: str, n: int = JOB_CHUNK_N) -> DataFrame:
    return chunks.build_recipes(_files(spark, root, keep_content=True), n)


def _first_occurrences(spark: SparkSession, root: str, n: int, with_data: bool = False, with_profile: bool = False):
    """(pieces of completed runs written once to the checkpoint folder, first occurrences)."""
    out = fresh_dir(spark, "pieces")
    chunks.chunk_content(_completed_files(spark, root, True), n, with_data=with_data, with_profile=with_profile).write.parquet(out)
    pieces = spark.read.parquet(out)
    return pieces, chunks.first_occurrences(pieces, _runs(spark, root))


def dedup_chunks(spark: SparkSession, root: str, n: int = JOB_CHUNK_N) -> DataFrame:
    """First occurrences per tree; also writes new bytes per file beside them."""
    pieces, firsts = _first_occurrences(spark, root, n)
    out = fresh_dir(spark, "dedup")
    firsts.write.parquet(f"{out}/chunks")
    firsts = spark.read.parquet(f"{out}/chunks")
    chunks.new_bytes_per_file(pieces, firsts, _files(spark, root)).write.parquet(f"{out}/new_bytes")
    return firsts


def profile_chunks(spark: SparkSession, root: str, n: int = JOB_CHUNK_N) -> DataFrame:
    """Compressed size estimate, text flag and program header flag of every chunk of every scanned file."""
    prof = chunks.chunk_content(_files(spark, root, keep_content=True), n, with_profile=True)
    return prof.select("run_id", "path", "seq", "chunk_hash", "size", "packed_size", "is_text", "is_program")


def pack_blocks(spark: SparkSession, root: str, n: int = JOB_CHUNK_N, block_size: int = JOB_BLOCK_SIZE) -> DataFrame:
    _, firsts = _first_occurrences(spark, root, n)
    placed = chunks.pack_blocks(firsts, _files(spark, root), block_size)
    return placed.select("host", "root", "chunk_hash", "block_no", "position")


def choose_block_method(spark: SparkSession, root: str, level: int = 2, n: int = JOB_CHUNK_N, block_size: int = JOB_BLOCK_SIZE) -> DataFrame:
    pieces, firsts = _first_occurrences(spark, root, n, with_profile=True)
    placed = chunks.pack_blocks(firsts, _files(spark, root), block_size)
    prof = firsts.join(
        pieces.select(F.col("run_id"), F.col("path").alias("first_path"), F.col("seq").alias("first_seq"), "packed_size", "is_text", "is_program"),
        ["run_id", "first_path", "first_seq"],
    ).select("host", "root", "chunk_hash", "packed_size", "is_text", "is_program")
    blocks = placed.join(prof, ["host", "root", "chunk_hash"])
    return chunks.choose_block_method(blocks, level)


def reassemble_files(spark: SparkSession, root: str, n: int = JOB_CHUNK_N) -> DataFrame:
    """Rebuild every scanned file from its recipe and the deduplicated chunk store."""
    out = fresh_dir(spark, "chunk-store")
    files = _files(spark, root, keep_content=True)
    pieces_path = f"{out}/pieces"
    chunks.chunk_content(files, n, with_data=True).write.parquet(pieces_path)
    pieces = spark.read.parquet(pieces_path)
    runs = _runs(spark, root)
    # The store keeps each hash once per tree: the bytes of its first piece in tree order.
    tagged = pieces.join(runs.select("run_id", "host", "root", "started_at"), "run_id")
    firsts = tagged.groupBy("host", "root", "chunk_hash").agg(F.min(F.struct("started_at", "run_id", "path", "seq")).alias("f"))
    store = tagged.join(
        firsts.select("host", "root", "chunk_hash", F.col("f.run_id").alias("run_id"), F.col("f.path").alias("path"), F.col("f.seq").alias("seq")),
        ["host", "root", "chunk_hash", "run_id", "path", "seq"],
    ).select("host", "root", "chunk_hash", "data")
    store.write.parquet(f"{out}/store")
    recipes = (
        pieces.groupBy("run_id", "path")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "chunk_hash"))).alias("r"))
        .select("run_id", "path", F.col("r.chunk_hash").alias("recipe"))
    )
    recipes = files.select("run_id", "path", "host", "root").join(recipes, ["run_id", "path"], "left").withColumn(
        "recipe", F.coalesce("recipe", F.array().cast("array<string>"))
    )
    return chunks.reassemble(recipes, spark.read.parquet(f"{out}/store"), files)


def chunk_size_sweep(spark: SparkSession, root: str) -> DataFrame:
    return chunks.chunk_size_sweep(_completed_files(spark, root, True))


def storage_growth(spark: SparkSession, root: str, n: int = JOB_CHUNK_N) -> DataFrame:
    """Per completed run: logical bytes, incremental bytes and bytes left after chunk dedup."""
    files = _files(spark, root)
    planned = changes.plan_backup(files).filter(F.col("completed"))
    per_run = planned.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("content_size").cast("bigint").alias("logical_bytes"),
        F.sum(F.when(F.col("store"), F.col("content_size")).otherwise(F.lit(0))).cast("bigint").alias("incremental_bytes"),
    )
    _, firsts = _first_occurrences(spark, root, n)
    dedup = firsts.groupBy("run_id").agg(F.sum("size").cast("bigint").alias("dedup_new_bytes"))
    runs = _runs(spark, root).filter(F.col("completed")).select("run_id", "host", "root", "wave")
    out = runs.join(per_run, "run_id", "left").join(dedup, "run_id", "left")
    out = out.select(
        "run_id", "host", "root", "wave",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["files", "logical_bytes", "incremental_bytes", "dedup_new_bytes"]],
    )
    from pyspark.sql import Window

    tree = Window.partitionBy("host", "root").orderBy("wave").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("cumulative_dedup_bytes", F.sum("dedup_new_bytes").over(tree).cast("bigint"))
    return out.select("run_id", "host", "files", "logical_bytes", "incremental_bytes", "dedup_new_bytes", "cumulative_dedup_bytes")


# --- backups -----------------------------------------------------------------------------------


def _files_to_store(spark: SparkSession, root: str) -> DataFrame:
    planned = changes.plan_backup(_files(spark, root, keep_content=True)).filter(F.col("store"))
    return planned.select("run_id", "path", "route", "content")


def _objects_to_store(spark: SparkSession, root: str) -> DataFrame:
    return payloads.compress_objects(_files_to_store(spark, root))


def expand_backup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store archives, PDFs and PNGs with their inner streams unpacked where that takes less room."""
    containers = _files_to_store(spark, root).filter(F.col("route") == "container")
    return expanded.expand_backup(containers, store or fresh_dir(spark, "expanded"))


def compress_objects(spark: SparkSession, root: str) -> DataFrame:
    """Encode every new and changed file by its route, keeping raw bytes when a codec fails."""
    return _objects_to_store(spark, root).drop("payload")


def write_backup_set(spark: SparkSession, root: str) -> DataFrame:
    return backup.write_backup_set(_objects_to_store(spark, root), fresh_dir(spark, "backup-set"))


def create_backup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    reports = backup.create_backup(t.file_scans, t.scan_runs, store or fresh_dir(spark, "backup"))
    return reports.select(*backup.REPORT_COLUMNS)


def continue_backup(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fill one store by a backup after each UTC calendar quarter; returns one row per call.

    Each call is given every run started up to the quarter's end and continues from the catalog
    that the one before left.
    """
    t = Tables(spark, root)
    store = store or fresh_dir(spark, "backup")
    quarter = F.to_date(F.date_trunc("quarter", F.to_utc_timestamp("started_at", F.current_timezone())))
    runs = t.scan_runs.withColumn("quarter", quarter)
    quarters = runs.filter(F.col("finished_at").isNotNull()).select("quarter").distinct().orderBy("quarter").collect()
    calls = []
    for (start,) in quarters:
        before = backup.backup_reports(spark, store).agg(F.max("wave")).first()[0] or 0
        reports = backup.create_backup(t.file_scans, runs.filter(F.col("quarter") <= F.lit(start)).drop("quarter"), store)
        sums = [F.coalesce(F.sum(c), F.lit(0)) for c in ("new_files", "changed_files", "same_files", "raw_bytes_stored")]
        totals = reports.filter(F.col("wave") > before).agg(F.count("run_id"), *sums).first()
        calls.append((start, *totals, backup.backup_catalog(spark, store).count()))
    return spark.createDataFrame(
        calls,
        "quarter_start date, runs bigint, new_files bigint, changed_files bigint, same_files bigint, raw_bytes_stored bigint, catalog_paths bigint",
    )


def size_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backup.size_report(backup.create_backup(t.file_scans, t.scan_runs, fresh_dir(spark, "backup")))


def commit_versions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Commit every completed scan as a journal version; returns one row per committed version."""
    t = Tables(spark, root)
    return journal.commit_versions(t.file_scans, t.scan_runs, store or fresh_dir(spark, "journal"), JOB_CHUNK_N, JOB_BLOCK_SIZE)


def restore_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commit every completed scan, then rebuild each file of each version from that store alone."""
    t = Tables(spark, root)
    store = fresh_dir(spark, "journal")
    journal.commit_versions(t.file_scans, t.scan_runs, store, JOB_CHUNK_N, JOB_BLOCK_SIZE)
    restored = journal.restore_all_versions(spark, store)
    return restored.select("host", "root", "version", "path", "source_run_id", "size", "content_sha256")


def merge_stores(spark: SparkSession, root: str) -> DataFrame:
    """Commit every completed scan, then merge all trees into one store that keeps each chunk once."""
    t = Tables(spark, root)
    store = fresh_dir(spark, "journal")
    journal.commit_versions(t.file_scans, t.scan_runs, store, JOB_CHUNK_N, JOB_BLOCK_SIZE)
    return copies.merge_stores(spark, [store], fresh_dir(spark, "merged"))


# --- embedded streams and images ----------------------------------------------------------------


def _raw_files(spark: SparkSession, root: str) -> DataFrame:
    """Every readable file row of the raw scans, replays once, with its cleaned path."""
    scans = Tables(spark, root).file_scans.filter(~F.col("is_dir") & F.col("content").isNotNull())
    return scans.dropDuplicates(["entry_id"]).select("run_id", clean_path("path").alias("path"), "content")


def expand_streams(spark: SparkSession, root: str) -> DataFrame:
    return streams.expand_streams(_raw_files(spark, root))


def scan_streams(spark: SparkSession, root: str) -> DataFrame:
    return streams.scan_streams(streams.expand_streams(_raw_files(spark, root)))


def stream_stats(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_stats(streams.scan_streams(streams.expand_streams(_raw_files(spark, root))))


def restore_streams(spark: SparkSession, root: str) -> DataFrame:
    """Expand every scanned file, rebuild it from its segments and compare with the original.

    The original's size and hash ride along on the segment rows, so the bytes are read once.
    """
    files = _files(spark, root, keep_content=True)
    out = fresh_dir(spark, "segments")
    streams.expand_streams(files, carry=("content_size", "content_sha256")).write.parquet(out)
    segments = spark.read.parquet(out).withColumnRenamed("content_size", "want_size").withColumnRenamed("content_sha256", "want_sha")
    rebuilt = streams.restore_streams(segments, carry=("want_size", "want_sha"))
    return rebuilt.select(
        "run_id", "path", "size", "content_sha256",
        ((F.col("size") == F.col("want_size")) & (F.col("content_sha256") == F.col("want_sha"))).alias("matches"),
    )


def profile_images(spark: SparkSession, root: str) -> DataFrame:
    files = _files(spark, root, keep_content=True).filter(ext_of("path").isin("jpg", "jpeg"))
    return streams.profile_images(files)


# --- reference SQL (DuckDB) for the jobs above ------------------------------------------------

NORMALIZED_PATHS_SQL = r"""
WITH s AS (SELECT DISTINCT entry_id, path AS raw_path, is_dir FROM file_scans),
c AS (
  SELECT *, regexp_replace(regexp_replace(
      trim(replace(raw_path, '\', '/'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
      '/+', '/', 'g'), '/$', '') AS base
  FROM s
)
SELECT entry_id, raw_path, CASE WHEN is_dir THEN base || '/' ELSE base END AS path,
       regexp_extract(base, '(?s)^(.*/)', 1) AS folder,
       regexp_extract(base, '(?s)([^/]*)$', 1) AS name,
       CASE WHEN is_dir THEN '' ELSE lower(regexp_extract(regexp_extract(base, '(?s)([^/]*)$', 1), '(?s)^.+\.([^.]*)$', 1)) END AS ext
FROM c
"""

SELECTED_PATHS_SQL = changes.BASE_SQL + r"""
SELECT run_id, path, is_dir FROM listing
WHERE (path LIKE '%.txt' OR path LIKE '%.txt/%' OR path LIKE '%.pdf' OR path LIKE '%.pdf/%'
       OR path = 'Documents' OR path LIKE 'Documents/%')
  AND NOT (path LIKE '%/\_cache' ESCAPE '\' OR path LIKE '%/\_cache/%' ESCAPE '\'
           OR path LIKE '%/tmp' OR path LIKE '%/tmp/%'
           OR path = '_cache' OR path LIKE '\_cache/%' ESCAPE '\' OR path = 'tmp' OR path LIKE 'tmp/%')
"""

REMAPPED_PATHS_SQL = changes.BASE_SQL + """
SELECT run_id, path,
  CASE WHEN starts_with(path, 'Documents/') THEN 'docs/' || substr(path, 11)
       WHEN starts_with(path, 'Photos') THEN 'media/Photos' || substr(path, 7)
       ELSE 'other/' || path END AS new_path
FROM listing
"""

ROUTED_FILES_SQL = changes.BASE_SQL + f"""
SELECT f.run_id, f.path, {changes.EXT_SQL} AS ext, coalesce(r.route, 'generic') AS route, coalesce(r.codec, 'lzma') AS codec
FROM files f LEFT JOIN route_rules r ON lower(r.ext) = {changes.EXT_SQL}
"""

FINGERPRINTS_SQL = changes.BASE_SQL + """
SELECT run_id, path, 'sha256' AS hash_func, content_sha256 AS hash, content_size AS size FROM files
"""

CLEAN_PATH_SQL = (
    r"regexp_replace(regexp_replace(trim(replace(f.path, '\', '/'), "
    r"' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '/+', '/', 'g'), '/$', '')"
)

QUARANTINED_ROWS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (entry_id) * FROM file_scans),
c AS (
  SELECT f.entry_id, f.run_id, f.path AS raw_path, {CLEAN_PATH_SQL} AS path, f.is_dir,
         f.content IS NULL AS no_content, f.read_error, r.host
  FROM f LEFT JOIN scan_runs r ON f.run_id = r.run_id
),
t AS (
  SELECT *, CASE WHEN host IS NULL THEN 'unknown_run' WHEN path = '' THEN 'empty_path'
                 WHEN NOT is_dir AND no_content THEN 'unreadable: ' || coalesce(read_error, 'no content') END AS reason
  FROM c
)
SELECT entry_id, run_id, raw_path, path, is_dir, reason FROM t WHERE reason IS NOT NULL
"""

REPLAY_COUNTS_SQL = """
SELECT run_id, CAST(sum(copies) AS BIGINT) AS raw_rows, count(*) AS entries, CAST(sum(copies - 1) AS BIGINT) AS replayed_rows
FROM (SELECT run_id, entry_id, count(*) AS copies FROM file_scans GROUP BY run_id, entry_id)
GROUP BY run_id
"""

MARK_TOTALS_SQL = f"""
SELECT run_id, mark, count(*) AS entries FROM ({changes.SNAPSHOT_MARKS_SQL}) GROUP BY run_id, mark
"""
