"""Backups in the journal model: each completed scan becomes a committed version of its tree.

Per path the decision needs no content: ``add`` when the path is not live, ``update`` when its
date or size differs from the live entry (only then is content read and chunked), ``attrs``
when only a non-null mode differs (the recipe is reused), ``skip`` otherwise; live paths missing
from the run get tombstones. A run without changes commits nothing.

Everything is windows over one path's history (partitioned by ``(host, root, path)``):

* the live entries of an existing store stand before the new runs as wave 0, so a later call
  continues from the last commit;
* a path's previous completed-run row tells ``add`` / ``update`` (date and size are reset by
  every add or update and equal on every other row, so comparing with the previous row is
  comparing with the live entry);
* the live mode is the mode written by the last add or update, changed only by ``attrs`` rows,
  i.e. the last non-null mode since the last reset when that reset's mode is non-null.

Commit times need ``t_k = max(finished_k, t_{k-1} + 1 s)``, whose closed form is
``max_{j <= k}(finished_j - j s) + k s``, a running max over the tree's versions.
Each call writes its own ``batch=N`` of the journal and chunk tables first and of the commit table
last. A stopped call leaves no commit, and the next one replaces its batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import codecs
from cairn.operators import chunks as chunk_ops
from cairn.operators import listing, vault
from cairn.operators.joins import broadcast_if_small
from cairn.session import path_exists, ship_package

COMMITS_SCHEMA = (
    "vault_id bigint, host string, root string, version bigint, run_id bigint, started_at timestamp, committed_at timestamp, "
    "adds bigint, updates bigint, attrs bigint, deletes bigint, batch int"
)
JOURNAL_SCHEMA = (
    "vault_id bigint, host string, root string, version bigint, path string, deleted boolean, mtime timestamp, size bigint, "
    "mode int, recipe array<string>, source_run_id bigint, batch int"
)
CHUNKS_SCHEMA = (
    "vault_id bigint, host string, root string, chunk_hash string, size int, first_version bigint, block_id bigint, "
    "position bigint, codec string, data binary, batch int"
)
COMMIT_COLUMNS = ["host", "root", "version", "run_id", "committed_at", "adds", "updates", "attrs", "deletes"]


def read_store(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(commits, journal, chunks) of the committed versions, as the vault operators take them.

    ``vault_id`` is a 64-bit hash of the tree's host and root.
    """
    schemas = {"vault_commits": COMMITS_SCHEMA, "vault_journal": JOURNAL_SCHEMA, "vault_chunks": CHUNKS_SCHEMA}
    if not path_exists(spark, f"{store}/vault_commits"):
        return tuple(spark.createDataFrame([], schema) for schema in schemas.values())
    commits, journal, chunks = (spark.read.schema(schema).parquet(f"{store}/{name}") for name, schema in schemas.items())
    counted = commits.select("vault_id", "version", "batch")
    return (
        commits,
        journal.join(counted, ["vault_id", "version", "batch"], "left_semi"),
        chunks.join(counted.withColumnRenamed("version", "first_version"), ["vault_id", "first_version", "batch"], "left_semi"),
    )


def live_entries(journal: DataFrame) -> DataFrame:
    """The entries live after the last committed version, as rows of a run before all others."""
    latest = journal.groupBy("host", "root", "path").agg(
        F.max_by(F.struct("deleted", "mtime", "size", "mode", "recipe", "source_run_id"), "version").alias("r")
    )
    return latest.filter(~F.col("r.deleted")).select(
        "host", "root", "path", "r.mtime", "r.size", "r.mode", "r.recipe", "r.source_run_id", F.lit(0).cast("bigint").alias("wave")
    )


def uncommitted_runs(scan_runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Completed runs that follow the last committed one of their tree.

    A journal only grows at its end: a run older than that commit makes no version any more.
    """
    last = commits.groupBy("host", "root").agg(F.max(F.struct("started_at", "run_id")).alias("_last"))
    runs = scan_runs.filter(F.col("finished_at").isNotNull()).join(last, ["host", "root"], "left")
    later = F.col("_last").isNull() | (F.struct("started_at", "run_id") > F.col("_last"))
    return runs.filter(later).select("run_id", "host", "root", "started_at", "finished_at")


def file_actions(files: DataFrame) -> DataFrame:
    """add / update / attrs / skip for every file row, each against the tree's wave before."""
    hist = Window.partitionBy("host", "root", "path").orderBy("wave")
    j = files.select(
        "*",
        F.lag("wave").over(hist).alias("_prev_wave"),
        F.lag("mtime").over(hist).alias("_prev_mtime"),
        F.lag("size").over(hist).alias("_prev_size"),
    )
    present_before = F.coalesce(F.col("_prev_wave") == F.col("wave") - 1, F.lit(False))
    changed_meta = ~F.col("mtime").eqNullSafe(F.col("_prev_mtime")) | ~F.col("size").eqNullSafe(F.col("_prev_size"))
    j = j.withColumn(
        "_reset_kind", F.when(~present_before, "add").when(changed_meta, "update")
    ).withColumn("_reset", F.col("_reset_kind").isNotNull().cast("int"))
    j = j.withColumn("_segment", F.sum("_reset").over(hist.rowsBetween(Window.unboundedPreceding, 0)))
    seg = Window.partitionBy("host", "root", "path", "_segment").orderBy("wave")
    j = j.withColumn("_reset_mode", F.first("mode").over(seg.rowsBetween(Window.unboundedPreceding, 0)))
    j = j.withColumn("_last_mode", F.last("mode", ignorenulls=True).over(seg.rowsBetween(Window.unboundedPreceding, -1)))
    live_mode = F.when(F.col("_reset_mode").isNotNull(), F.col("_last_mode"))
    action = (
        F.when(F.col("_reset") == 1, F.col("_reset_kind"))
        .when(F.col("mode").isNotNull() & live_mode.isNotNull() & (F.col("mode") != live_mode), "attrs")
        .otherwise("skip")
    )
    return j.withColumn("action", action).drop("_prev_wave", "_prev_mtime", "_prev_size", "_reset_kind", "_reset", "_segment", "_reset_mode", "_last_mode")


def tombstones(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the paths that the wave before it in its tree held and it does not."""
    following = runs.select("host", "root", (F.col("wave") - 1).alias("wave"), "run_id")
    before = files.select("host", "root", "wave", "path").join(following, ["host", "root", "wave"])
    return before.join(files.select("run_id", "path"), ["run_id", "path"], "left_anti").select("run_id", "host", "root", "path")


def commits(actions: DataFrame, deleted: DataFrame, runs: DataFrame, committed: DataFrame) -> DataFrame:
    """One row per new version: runs with any change, numbered on from ``committed``, with commit times."""
    per_run = actions.groupBy("run_id").agg(
        F.count(F.when(F.col("action") == "add", 1)).alias("adds"),
        F.count(F.when(F.col("action") == "update", 1)).alias("updates"),
        F.count(F.when(F.col("action") == "attrs", 1)).alias("attrs"),
    )
    dels = deleted.groupBy("run_id").agg(F.count(F.lit(1)).alias("deletes"))
    done = runs.select("run_id", "host", "root", "wave", "started_at", "finished_at")
    c = done.join(per_run, "run_id", "left").join(dels, "run_id", "left")
    c = c.select(*done.columns, *[F.coalesce(k, F.lit(0)).cast("bigint").alias(k) for k in ["adds", "updates", "attrs", "deletes"]])
    c = c.filter((F.col("adds") + F.col("updates") + F.col("attrs") + F.col("deletes")) > 0)
    tree = Window.partitionBy("host", "root").orderBy("wave")
    last = committed.groupBy("host", "root").agg(F.max("version").alias("_version"), F.max("committed_at").alias("_at"))
    c = c.join(last, ["host", "root"], "left").withColumn("_n", F.row_number().over(tree).cast("bigint"))
    shifted = F.unix_micros("finished_at") - F.col("_n") * F.lit(1_000_000)
    best = F.greatest(F.max(shifted).over(tree.rowsBetween(Window.unboundedPreceding, 0)), F.unix_micros("_at"))
    c = c.withColumn("committed_at", F.timestamp_micros(best + F.col("_n") * F.lit(1_000_000)))
    c = c.withColumn("version", F.col("_n") + F.coalesce("_version", F.lit(0)))
    return c.select(_vault_id(), "started_at", *COMMIT_COLUMNS)


def _vault_id() -> Column:
    return F.xxhash64("host", "root").alias("vault_id")


def encode_chunks(batches):
    """Arrow batches with a ``data`` column: it moves to the end, packed where that is smaller, after its codec."""
    import pyarrow as pa

    for batch in batches:
        datas = batch.column("data").to_pylist()
        out_codec, out_data = [], []
        for d in datas:
            packed = codecs.encode("zlib", d)
            if len(packed) < len(d):
                out_codec.append("zlib")
                out_data.append(packed)
            else:
                out_codec.append("store")
                out_data.append(d)
        cols = [batch.column(name) for name in batch.schema.names if name != "data"]
        names = [name for name in batch.schema.names if name != "data"]
        yield pa.RecordBatch.from_arrays(
            cols + [pa.array(out_codec, pa.string()), pa.array(out_data, pa.binary())], names=names + ["codec", "data"]
        )


def commit_versions(file_scans: DataFrame, scan_runs: DataFrame, store: str, n: int = 6, block_size: int = 16 << 20) -> DataFrame:
    """Commit the completed runs that follow the store's last commits; returns all commit rows.

    Writes ``vault_journal`` (entries and tombstones with recipes), ``vault_chunks`` (each new
    chunk once per tree, encoded, with block layout) and, last, ``vault_commits``.
    """
    spark = file_scans.sparkSession
    ship_package(spark)
    old_commits, old_journal, old_chunks = read_store(spark, store)
    batch = (old_commits.agg(F.max("batch")).first()[0] or 0) + 1
    staged = f"{store}/staging/{uuid.uuid4().hex[:12]}"

    def land(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{staged}/{name}")
        return spark.read.parquet(f"{staged}/{name}")

    runs = land(listing.ordered_runs(uncommitted_runs(scan_runs, old_commits)), "runs")
    # Metadata alone decides: the narrow listing is landed once, without hashing any content.
    scanned = listing.listing_files(file_scans, runs).select(
        "entry_id", "run_id", "host", "root", "path", "wave", "mtime", "size", "mode", "content_size"
    )
    files = land(scanned.unionByName(live_entries(old_journal), allowMissingColumns=True), "listing")
    actions = file_actions(files)
    deleted = tombstones(files, runs)
    new_commits = land(commits(actions.filter(F.col("wave") > 0), deleted, runs, old_commits), "commits")
    if new_commits.isEmpty():
        return old_commits.select(*COMMIT_COLUMNS)
    versions = new_commits.select("run_id", "version")

    # Only the bytes of added and updated files are read on. Replays repeat an entry exactly.
    to_read = actions.filter(F.col("action").isin("add", "update") & (F.col("wave") > 0)).select("entry_id", "run_id", "path")
    contents = file_scans.select("entry_id", "content").join(broadcast_if_small(to_read), "entry_id").dropDuplicates(["entry_id"])
    pieces = land(chunk_ops.chunk_content(contents, n, with_data=True), "pieces").join(versions, "run_id")
    recipes = (
        pieces.groupBy("run_id", "path")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "chunk_hash"))).alias("r"))
        .select("run_id", "path", F.col("r.chunk_hash").alias("new_recipe"))
    )

    # Journal: entries that changed, plus tombstones. Attrs rows reuse the recipe of the path's
    # last add or update, which may lie in an earlier call.
    hist = Window.partitionBy("host", "root", "path").orderBy("wave").rowsBetween(Window.unboundedPreceding, 0)
    was_read = F.col("action").isin("add", "update") & (F.col("wave") > 0)
    no_chunks = F.array().cast("array<string>")
    entries = actions.join(recipes, ["run_id", "path"], "left")
    entries = entries.withColumn("recipe", F.when(was_read, F.coalesce("new_recipe", no_chunks)).otherwise(F.col("recipe")))
    entries = entries.withColumn("source_run_id", F.when(was_read, F.col("run_id")).otherwise(F.col("source_run_id")))
    for column in ("recipe", "source_run_id"):
        entries = entries.withColumn(column, F.last(column, ignorenulls=True).over(hist))
    entries = entries.filter(F.col("action") != "skip").join(versions, "run_id").withColumn("deleted", F.lit(False))
    columns = ["host", "root", "version", "path", "deleted", "mtime", "size", "mode", "recipe", "source_run_id"]
    gone = deleted.join(versions, "run_id").withColumn("deleted", F.lit(True)).drop("run_id")
    rows = entries.select(*columns).unionByName(gone, allowMissingColumns=True)
    rows.select(_vault_id(), *columns).write.mode("overwrite").parquet(f"{store}/vault_journal/batch={batch}")

    # Chunks: the first piece of each hash that the tree does not store yet, in version order.
    # Blocks are numbered on from the tree's last one.
    tagged = pieces.join(runs.select("run_id", "host", "root", "wave"), "run_id")
    firsts = tagged.groupBy("host", "root", "chunk_hash").agg(F.min(F.struct("wave", "path", "seq", "run_id", "size", "version")).alias("f"))
    firsts = firsts.join(old_chunks.select("host", "root", "chunk_hash"), ["host", "root", "chunk_hash"], "left_anti").select(
        "host", "root", "chunk_hash", F.col("f.run_id").alias("run_id"), F.col("f.size").alias("size"),
        F.col("f.path").alias("first_path"), F.col("f.seq").alias("first_seq"), F.col("f.version").alias("first_version"),
    )
    firsts = land(firsts, "first-pieces")
    used = old_chunks.groupBy("host", "root").agg((F.max("block_id") + 1).alias("_used"))
    placed = chunk_ops.pack_blocks(firsts, files, block_size).join(used, ["host", "root"], "left").select(
        "host", "root", "chunk_hash", (F.col("block_no") + F.coalesce("_used", F.lit(0))).alias("block_id"), "position"
    )
    data = tagged.select("host", "root", "chunk_hash", "run_id", F.col("path").alias("first_path"), F.col("seq").alias("first_seq"), "data")
    stored = firsts.join(data, ["host", "root", "chunk_hash", "run_id", "first_path", "first_seq"]).join(placed, ["host", "root", "chunk_hash"])
    encoded = stored.select(_vault_id(), "host", "root", "chunk_hash", "size", "first_version", "block_id", "position", "data").mapInArrow(
        encode_chunks, CHUNKS_SCHEMA.removesuffix(", batch int")
    )
    encoded.write.mode("overwrite").parquet(f"{store}/vault_chunks/batch={batch}")

    # The commit table is written last, as one small file: the versions become visible together.
    new_commits.coalesce(1).write.mode("overwrite").parquet(f"{store}/vault_commits/batch={batch}")
    return read_store(spark, store)[0].select(*COMMIT_COLUMNS)


def restore_all_versions(spark: SparkSession, store: str) -> DataFrame:
    """Every live file of every committed version, rebuilt from the store alone.

    ``source_run_id`` is the run that last read the file's content. Each content is rebuilt once and
    then listed for all versions it lives in.
    """
    return restore_versions(*read_store(spark, store))


def restore_versions(committed: DataFrame, journal: DataFrame, chunks: DataFrame) -> DataFrame:
    """:func:`restore_all_versions` for tables that are read already."""
    keys = ["vault_id", "path", "source_run_id"]
    live = vault.live_intervals(journal).filter(~F.col("deleted"))
    rebuilt = vault.restore_digests(live.select(*keys, "recipe").dropDuplicates(keys), vault.check_chunks(chunks, keep_data=True), keys)
    last = committed.groupBy("vault_id").agg(F.max("version").alias("last_version"))
    until = F.coalesce(F.col("next_version") - 1, F.col("last_version"))
    listed = live.join(last, "vault_id").select(*keys, "host", "root", F.explode(F.sequence("version", until)).alias("version"))
    return listed.join(rebuilt, keys)
