"""Journaled, deduplicating vaults: snapshots, history, restore checks and layout reports.

A vault is ``vault_commits`` (a version counts only once committed), ``vault_journal`` (only the
paths each version adds, changes or deletes) and ``vault_chunks`` (content-addressed chunks).

Scale notes:

* A snapshot is "latest counted row per path", a partial-aggregated ``max_by`` per
  ``(vault_id, path)``; a large vault spreads by path.
* Per-version totals for *every* version (summaries, audits) never loop over versions: each
  journal row is live from its version up to the path's next counted version, so it emits a
  +1 event there and a -1 event at the next one; a running sum over the (small) version axis
  gives every snapshot's totals at once.
* Chunks are decoded and checked once per ``(vault_id, chunk_hash)``; recipe positions join the
  result by key. A chunk that a third of all positions name (zero-filled blocks) makes one
  join key hot; AQE's skew-join splitting handles that side, and the per-file aggregation is
  partial.
* Global chunk numbering and block offsets use :func:`cairn.operators.sequence.running_total`,
  which sorts by range and adds per-partition offsets instead of a single-partition window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions import codecs
from cairn.functions.paths import ancestors, matches_any
from cairn.functions.text import utc_date, utc_text
from cairn.operators.assemble import EMPTY_SHA256, ordered_digest
from cairn.operators.payloads import spread
from cairn.operators.sequence import running_total
from cairn.session import ship_package

SNAPSHOT_COLUMNS = ["vault_id", "path", "version", "mtime", "size", "mode", "n_chunks"]


# --- inputs -----------------------------------------------------------------------------------


def commits_of(vault_commits: DataFrame) -> DataFrame:
    """Committed versions, copies removed, with each vault's last version and previous commit."""
    c = vault_commits.dropDuplicates(["vault_id", "version"])
    w = Window.partitionBy("vault_id").orderBy("version")
    return c.withColumn("last_version", F.max("version").over(Window.partitionBy("vault_id"))).withColumn(
        "prev_version", F.lag("version").over(w)
    )


def journal_of(vault_journal: DataFrame, commits: DataFrame) -> DataFrame:
    """Journal rows of committed versions only, copies removed."""
    j = vault_journal.dropDuplicates(["vault_id", "version", "path"])
    return j.join(commits.select("vault_id", "version", "committed_at"), ["vault_id", "version"], "left_semi")


def chunks_of(vault_chunks: DataFrame) -> DataFrame:
    return vault_chunks.dropDuplicates(["vault_id", "chunk_hash"])


def _until_expr(commits: DataFrame, until) -> DataFrame:
    """Per vault, the highest counted version not after ``until``."""
    if until is None:
        return commits.groupBy("vault_id").agg(F.max("version").alias("until_version"))
    if isinstance(until, (dt.date, dt.datetime, str)) and not isinstance(until, bool):
        if isinstance(until, str):
            text = until.strip()
            stamp = dt.datetime.fromisoformat(text) if len(text) > 10 else dt.datetime.fromisoformat(text + "T23:59:59")
        elif isinstance(until, dt.datetime):
            stamp = until
        else:
            stamp = dt.datetime.combine(until, dt.time(23, 59, 59))
        if stamp.tzinfo is None:
            stamp = stamp.replace(tzinfo=dt.timezone.utc)
        ts = F.lit(stamp)  # an aware datetime: the instant is kept whatever the session zone
        return commits.filter(F.col("committed_at") <= ts).groupBy("vault_id").agg(F.max("version").alias("until_version"))
    n = int(until)
    if n >= 0:
        return commits.filter(F.col("version") <= n).groupBy("vault_id").agg(F.max("version").alias("until_version"))
    newest_first = Window.partitionBy("vault_id").orderBy(F.desc("version"))  # versions may have gaps
    back = commits.withColumn("_back", F.row_number().over(newest_first) - 1).filter(F.col("_back") >= -n)
    return back.groupBy("vault_id").agg(F.max("version").alias("until_version"))


def snapshot_rows(journal: DataFrame, commits: DataFrame, until=None) -> DataFrame:
    """Latest counted journal row per (vault_id, path) up to ``until``, tombstones dropped.

    Keeps ``recipe`` beside :data:`SNAPSHOT_COLUMNS`.
    """
    limit = _until_expr(commits, until)
    rows = journal.join(limit, "vault_id").filter(F.col("version") <= F.col("until_version"))
    latest = rows.groupBy("vault_id", "path").agg(
        F.max_by(F.struct("version", "deleted", "mtime", "size", "mode", "recipe"), "version").alias("r")
    )
    live = latest.filter(~F.col("r.deleted"))
    return live.select(
        "vault_id",
        "path",
        F.col("r.version").alias("version"),
        F.col("r.mtime").alias("mtime"),
        F.col("r.size").alias("size"),
        F.col("r.mode").alias("mode"),
        F.size(F.coalesce(F.col("r.recipe"), F.array().cast("array<string>"))).cast("int").alias("n_chunks"),
        F.col("r.recipe").alias("recipe"),
    )


def live_intervals(journal: DataFrame) -> DataFrame:
    """Each counted journal row with ``next_version``: the path's next counted version (or null)."""
    w = Window.partitionBy("vault_id", "path").orderBy("version")
    return journal.withColumn("next_version", F.lead("version").over(w))


def totals_by_version(rows: DataFrame, commits: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """Per committed version, sums of ``measures`` over the rows live in that version's snapshot.

    ``rows`` carries ``vault_id, version, next_version`` and only rows that count when live
    (tombstones filtered out by the caller).
    """
    plus = rows.select("vault_id", "version", *[m.alias(k) for k, m in measures.items()])
    minus = rows.filter(F.col("next_version").isNotNull()).select(
        "vault_id", F.col("next_version").alias("version"), *[(-m).alias(k) for k, m in measures.items()]
    )
    deltas = plus.unionByName(minus).groupBy("vault_id", "version").agg(*[F.sum(k).alias(k) for k in measures])
    grid = commits.select("vault_id", "version").join(deltas, ["vault_id", "version"], "left")
    w = Window.partitionBy("vault_id").orderBy("version").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        "vault_id", "version", *[F.coalesce(F.sum(F.coalesce(k, F.lit(0))).over(w), F.lit(0)).cast("bigint").alias(k) for k in measures]
    )


# --- listings ---------------------------------------------------------------------------------


def file_history(journal: DataFrame, commits: DataFrame, digits: int = 4) -> DataFrame:
    """Every journal row of a committed version under a zero-padded version folder."""
    j = journal.join(commits.select("vault_id", "version", "committed_at"), ["vault_id", "version"])
    folder = F.concat(F.lpad(F.col("version").cast("string"), digits, "0"), F.lit("/"))
    # lpad truncates; a version wider than the pad keeps all its digits.
    folder = F.when(F.length(F.col("version").cast("string")) > digits, F.concat(F.col("version").cast("string"), F.lit("/"))).otherwise(folder)
    return j.select(
        "vault_id", "version", "path", F.concat(folder, F.col("path")).alias("history_path"), "committed_at", "deleted", "mtime", "size", "mode"
    )


def list_entries(snapshot: DataFrame) -> DataFrame:
    """Live entries in path order with formatted date, right-aligned size and ``d0755`` mode."""
    mode_text = F.when(
        F.col("mode").isNotNull(),
        F.concat(
            F.when(F.col("path").endswith("/"), F.lit("d")).otherwise(F.lit(" ")),
            F.lpad(F.conv((F.col("mode") % 4096).cast("string"), 10, 8), 4, "0"),
        ),
    )
    return snapshot.select(
        "vault_id",
        "path",
        utc_text(F.col("mtime"), "yyyy-MM-dd HH:mm:ss", snapshot.sparkSession.conf.get("spark.sql.session.timeZone")).alias("date"),
        F.when(F.col("size").isNotNull(), F.format_string("%12d", F.col("size"))).alias("size_text"),
        mode_text.alias("mode_text"),
    ).orderBy("vault_id", "path")


def largest_entries(snapshot: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` files and folders per vault by size, flagging a file whose recipe repeats the row before."""
    files = snapshot.select("vault_id", "path", "size", F.array_join("recipe", ",").alias("recipe_text"), F.lit(True).alias("is_file"))
    folders = (
        snapshot.select("vault_id", F.explode(ancestors("path")).alias("path"), "size")
        .groupBy("vault_id", "path")
        .agg(F.sum("size").alias("size"))
        .select("vault_id", "path", "size", F.lit(None).cast("string").alias("recipe_text"), F.lit(False).alias("is_file"))
    )
    entries = files.unionByName(folders)
    order = Window.partitionBy("vault_id").orderBy(F.desc_nulls_last("size"), F.asc_nulls_last("recipe_text"), "path")
    top = entries.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    prev = Window.partitionBy("vault_id").orderBy("rank")
    same = F.col("is_file") & F.col("recipe_text").isNotNull() & (F.col("recipe_text") == F.lag("recipe_text").over(prev))
    return top.select("vault_id", F.col("rank").cast("int"), "path", "size", F.coalesce(same, F.lit(False)).alias("same_as_previous"))


def dedup_stats(snapshot: DataFrame, commits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per vault, empty ones included: entries, logical bytes, references, distinct chunks, stored chunks, bytes after dedup."""
    base = snapshot.groupBy("vault_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("size").alias("logical_bytes"), F.sum("n_chunks").cast("bigint").alias("references")
    )
    refs = snapshot.select("vault_id", F.explode("recipe").alias("chunk_hash")).distinct()
    sized = refs.join(chunks.select("vault_id", "chunk_hash", "size"), ["vault_id", "chunk_hash"], "left")
    distinct = sized.groupBy("vault_id").agg(F.count(F.lit(1)).alias("distinct_chunks"), F.sum("size").cast("bigint").alias("dedup_bytes"))
    stored = chunks.groupBy("vault_id").agg(F.count(F.lit(1)).alias("stored_chunks"))
    vaults = commits.select("vault_id").distinct().join(base, "vault_id", "left").join(distinct, "vault_id", "left").join(stored, "vault_id", "left")
    return vaults.select(
        "vault_id",
        F.coalesce("entries", F.lit(0)).alias("entries"),
        F.coalesce("logical_bytes", F.lit(0)).cast("bigint").alias("logical_bytes"),
        F.coalesce("references", F.lit(0)).alias("references"),
        F.coalesce("distinct_chunks", F.lit(0)).alias("distinct_chunks"),
        F.coalesce("stored_chunks", F.lit(0)).alias("stored_chunks"),
        F.coalesce("dedup_bytes", F.lit(0)).alias("dedup_bytes"),
    )


def chunk_numbers(chunks: DataFrame) -> DataFrame:
    """Per vault, chunk rows numbered from 1 in (block_id, position, chunk_hash) order."""
    numbered = running_total(
        chunks.select("vault_id", "chunk_hash", "block_id", "position", F.lit(1).alias("one")),
        ["vault_id"],
        ["block_id", "position", "chunk_hash"],
        "one",
        "number",
    )
    return numbered.select("vault_id", "chunk_hash", "number")


def chunk_ranges(snapshot: DataFrame, chunks: DataFrame) -> DataFrame:
    """Each file's recipe as runs of consecutive chunk numbers (``1-4 9``); missing chunks are 0."""
    numbers = chunk_numbers(chunks)
    pos = snapshot.select("vault_id", "path", F.posexplode("recipe").alias("seq", "chunk_hash"))
    pos = pos.join(numbers, ["vault_id", "chunk_hash"], "left").withColumn("number", F.coalesce("number", F.lit(0)))
    w = Window.partitionBy("vault_id", "path").orderBy("seq")
    starts = pos.withColumn("start", F.coalesce(F.col("number") != F.lag("number").over(w) + 1, F.lit(True)).cast("int"))
    runs = starts.withColumn("run", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = runs.groupBy("vault_id", "path", "run").agg(F.min("seq").alias("first_seq"), F.first("number").alias("lo"), F.count(F.lit(1)).alias("len"))
    per_run = per_run.withColumn(
        "lo", F.min_by("lo", "first_seq").over(Window.partitionBy("vault_id", "path", "run"))
    )
    text = F.when(F.col("len") == 1, F.col("lo").cast("string")).otherwise(
        F.concat(F.col("lo").cast("string"), F.lit("-"), (F.col("lo") + F.col("len") - 1).cast("string"))
    )
    per_file = per_run.withColumn("text", text).groupBy("vault_id", "path").agg(
        F.expr("listagg(text, ' ') WITHIN GROUP (ORDER BY first_seq)").alias("ranges"), F.count(F.lit(1)).cast("int").alias("n_runs")
    )
    out = snapshot.select("vault_id", "path").join(per_file, ["vault_id", "path"], "left")
    return out.select("vault_id", "path", F.coalesce("ranges", F.lit("")).alias("ranges"), F.coalesce("n_runs", F.lit(0)).alias("n_runs"))


# --- chunk checks and restore -----------------------------------------------------------------

CHECKED_SCHEMA = "vault_id long, chunk_hash string, size int, block_id long, good boolean, error string, data binary"


def _check_factory(keep_data: bool):
    def run(batches):
        import hashlib

        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            good, errors, datas = [], [], []
            for h, size, codec, data in zip(cols["chunk_hash"], cols["size"], cols["codec"], cols["data"]):
                try:
                    raw = codecs.decode(codec, data)
                    ok = len(raw) == size and hashlib.sha1(raw).hexdigest() == h
                    good.append(ok)
                    errors.append(None if ok else "hash or size differs")
                    datas.append(raw if (ok and keep_data) else None)
                except codecs.DecodeError as exc:
                    good.append(False)
                    errors.append(str(exc)[:200])
                    datas.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cols["vault_id"], pa.int64()),
                    pa.array(cols["chunk_hash"], pa.string()),
                    pa.array(cols["size"], pa.int32()),
                    pa.array(cols["block_id"], pa.int64()),
                    pa.array(good, pa.bool_()),
                    pa.array(errors, pa.string()),
                    pa.array(datas, pa.binary()),
                ],
                names=["vault_id", "chunk_hash", "size", "block_id", "good", "error", "data"],
            )

    return run


def check_chunks(chunks: DataFrame, keep_data: bool = False) -> DataFrame:
    """Decode every chunk once: ``good`` when it decodes to bytes of its SHA-1 and size."""
    ship_package(chunks.sparkSession)
    src = spread(chunks.select("vault_id", "chunk_hash", "size", "block_id", "codec", "data"), "vault_id", "chunk_hash")
    return src.mapInArrow(_check_factory(keep_data), CHECKED_SCHEMA)


def test_vault(journal: DataFrame, checked: DataFrame) -> DataFrame:
    """Entries of committed versions with at least one recipe position not backed by a good chunk."""
    entries = journal.filter(~F.col("deleted")).select("vault_id", "version", "path", "recipe")
    pos = entries.select("vault_id", "version", "path", F.posexplode("recipe").alias("seq", "chunk_hash"))
    pos = pos.join(checked.select("vault_id", "chunk_hash", "good"), ["vault_id", "chunk_hash"], "left")
    per = pos.groupBy("vault_id", "version", "path").agg(
        F.count(F.lit(1)).cast("int").alias("total_chunks"),
        F.count(F.when(F.col("good"), 1)).cast("int").alias("good_chunks"),
        F.count(F.when(F.col("good").isNull(), 1)).cast("int").alias("missing_chunks"),
    )
    return per.filter(F.col("good_chunks") < F.col("total_chunks"))


def chunk_totals(journal: DataFrame, checked: DataFrame) -> DataFrame:
    """Per vault: good, damaged and unreferenced chunk rows."""
    refs = journal.filter(~F.col("deleted")).select("vault_id", F.explode("recipe").alias("chunk_hash")).distinct()
    tagged = checked.select("vault_id", "chunk_hash", "good").join(
        refs.withColumn("referenced", F.lit(True)), ["vault_id", "chunk_hash"], "left"
    )
    return tagged.groupBy("vault_id").agg(
        F.count(F.when(F.col("good"), 1)).alias("good_chunks"),
        F.count(F.when(~F.col("good"), 1)).alias("damaged_chunks"),
        F.count(F.when(F.col("referenced").isNull(), 1)).alias("unreferenced_chunks"),
    )


def entry_status(entries: DataFrame, checked: DataFrame) -> DataFrame:
    """Per entry (any rows with ``vault_id, path, recipe``): ok, damaged or missing_chunk, without bytes."""
    pos = entries.select("vault_id", "path", "version", F.posexplode("recipe").alias("seq", "chunk_hash"))
    pos = pos.join(checked.select("vault_id", "chunk_hash", "good", F.col("size").alias("csize")), ["vault_id", "chunk_hash"], "left")
    per = pos.groupBy("vault_id", "path", "version").agg(
        F.count(F.when(F.col("good").isNull(), 1)).alias("missing"),
        F.count(F.when(~F.col("good"), 1)).alias("bad"),
        F.sum("csize").cast("bigint").alias("rebuilt"),
    )
    j = entries.select("vault_id", "path", "version").join(per, ["vault_id", "path", "version"], "left")
    status = (
        F.when(F.coalesce("missing", F.lit(0)) > 0, "missing_chunk").when(F.coalesce("bad", F.lit(0)) > 0, "damaged").otherwise("ok")
    )
    return j.select(
        "vault_id", "path", "version", status.alias("status"), F.when(status == "ok", F.coalesce("rebuilt", F.lit(0))).alias("size")
    )


def rebuild_files(entries: DataFrame, checked: DataFrame) -> DataFrame:
    """Reassemble each entry's bytes from good decoded chunks in recipe order.

    Returns ``vault_id, path, status, content`` (content null unless ok). ``checked`` must come
    from :func:`check_chunks` with ``keep_data=True``.
    """
    pos = entries.select("vault_id", "path", F.posexplode("recipe").alias("seq", "chunk_hash"))
    pos = pos.join(checked.select("vault_id", "chunk_hash", "good", "data"), ["vault_id", "chunk_hash"], "left")
    per = pos.groupBy("vault_id", "path").agg(
        F.count(F.when(F.col("good").isNull(), 1)).alias("missing"),
        F.count(F.when(~F.col("good"), 1)).alias("bad"),
        F.expr("listagg(data) WITHIN GROUP (ORDER BY seq)").alias("content"),
    )
    j = entries.select("vault_id", "path").join(per, ["vault_id", "path"], "left")
    status = (
        F.when(F.coalesce("missing", F.lit(0)) > 0, "missing_chunk").when(F.coalesce("bad", F.lit(0)) > 0, "damaged").otherwise("ok")
    )
    content = F.when(status == "ok", F.coalesce(F.col("content"), F.lit(b"").cast("binary")))
    return j.select("vault_id", "path", status.alias("status"), content.alias("content"))


def restore_report(rebuilt: DataFrame) -> DataFrame:
    return rebuilt.select(
        "vault_id",
        "path",
        "status",
        F.octet_length("content").cast("bigint").alias("size"),
        F.sha2("content", 256).alias("content_sha256"),
    )


def restore_digests(entries: DataFrame, checked: DataFrame, keys: Sequence[str] = ("vault_id", "path")) -> DataFrame:
    """Per entry (``keys`` and ``recipe``): status, and size and SHA-256 of the rebuilt bytes.

    The same report as :func:`restore_report` over :func:`rebuild_files`, but no file is ever
    held whole: recipe positions meet their decoded chunks in one join, and the bytes are hashed
    in recipe order by :func:`cairn.operators.assemble.ordered_digest`, which also counts
    missing and damaged positions. ``checked`` must come from :func:`check_chunks` with
    ``keep_data=True``.
    """
    pos = entries.select(*keys, F.posexplode("recipe").alias("seq", "chunk_hash"))
    pos = pos.join(checked.select("vault_id", "chunk_hash", "good", "data"), ["vault_id", "chunk_hash"], "left")
    digests = ordered_digest(pos, keys, "seq", "data", good="good")
    j = entries.select(*keys).join(digests, list(keys), "left")
    status = (
        F.when(F.coalesce("missing_pieces", F.lit(0)) > 0, "missing_chunk")
        .when(F.coalesce("bad_pieces", F.lit(0)) > 0, "damaged")
        .otherwise("ok")
    )
    ok = status == "ok"
    return j.select(
        *keys,
        status.alias("status"),
        F.when(ok, F.coalesce("size", F.lit(0))).cast("bigint").alias("size"),
        F.when(ok, F.coalesce("content_sha256", F.lit(EMPTY_SHA256))).alias("content_sha256"),
    )


def restore_pieces(snapshot: DataFrame, checked: DataFrame) -> DataFrame:
    """Recipe positions of snapshot entries with their decoded chunk, ready to write in order.

    Columns ``vault_id, path, mtime, mode, seq, chunk_hash, good, data``; an entry with an empty
    recipe keeps one row with a null ``seq``. ``checked`` must keep data.
    """
    pos = snapshot.select("vault_id", "path", "mtime", "mode", F.posexplode_outer("recipe").alias("seq", "chunk_hash"))
    return pos.join(checked.select("vault_id", "chunk_hash", "good", "data"), ["vault_id", "chunk_hash"], "left")


def audit_all_versions(journal: DataFrame, commits: DataFrame, checked: DataFrame) -> DataFrame:
    """Per committed version: files, ok, damaged and missing counts and ok bytes of its restore."""
    rows = live_intervals(journal).filter(~F.col("deleted"))
    status = entry_status(rows.select("vault_id", "path", "version", "recipe"), checked)
    rows = rows.select("vault_id", "path", "version", "next_version").join(status, ["vault_id", "path", "version"])
    measures = {
        "files": F.lit(1).cast("bigint"),
        "ok_files": (F.col("status") == "ok").cast("bigint"),
        "damaged_files": (F.col("status") == "damaged").cast("bigint"),
        "missing_files": (F.col("status") == "missing_chunk").cast("bigint"),
        "ok_bytes": F.when(F.col("status") == "ok", F.col("size")).otherwise(F.lit(0)).cast("bigint"),
    }
    return totals_by_version(rows, commits, measures)


def version_summary(journal: DataFrame, commits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per commit: updates, deletes, new chunks and bytes, and the live snapshot's files and bytes."""
    changes_ = journal.groupBy("vault_id", "version").agg(
        F.count(F.when(~F.col("deleted"), 1)).alias("updates"), F.count(F.when(F.col("deleted"), 1)).alias("deletes")
    )
    new = chunks.groupBy("vault_id", F.col("first_version").alias("version")).agg(
        F.count(F.lit(1)).alias("new_chunks"), F.sum("size").cast("bigint").alias("new_bytes")
    )
    rows = live_intervals(journal).filter(~F.col("deleted"))
    live = totals_by_version(rows, commits, {"live_files": F.lit(1).cast("bigint"), "live_bytes": F.coalesce("size", F.lit(0)).cast("bigint")})
    out = commits.select("vault_id", "version", "committed_at").join(changes_, ["vault_id", "version"], "left")
    out = out.join(new, ["vault_id", "version"], "left").join(live, ["vault_id", "version"], "left")
    return out.select(
        "vault_id",
        "version",
        "committed_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["updates", "deletes", "new_chunks", "new_bytes", "live_files", "live_bytes"]],
    )


def compare_versions(journal: DataFrame, commits: DataFrame, older=-1, newer=None, by: str = "metadata") -> DataFrame:
    """Marks between two snapshots of each vault: ``=`` equal, ``#`` different, ``-`` only in the
    older, ``+`` only in the newer.

    ``older`` and ``newer`` take any ``until`` of :func:`snapshot_rows` (default: the version
    before the last, and the last). Under ``metadata`` two entries are equal when date and size
    match and, where both have one, the mode; under ``recipe`` when their chunk lists match. A
    vault with no older version compares against nothing, so all its entries are ``+``.
    """
    new = snapshot_rows(journal, commits, newer).select("vault_id", "path", "mtime", "size", "mode", "recipe")
    old = snapshot_rows(journal, commits, older).select(
        "vault_id", "path", *[F.col(c).alias("o_" + c) for c in ("mtime", "size", "mode", "recipe")], F.lit(True).alias("o_live")
    )
    j = new.withColumn("n_live", F.lit(True)).join(old, ["vault_id", "path"], "full_outer")
    if by == "recipe":
        equal = F.col("recipe") == F.col("o_recipe")
    elif by == "metadata":
        mode_ok = F.col("mode").isNull() | F.col("o_mode").isNull() | (F.col("mode") == F.col("o_mode"))
        equal = F.col("mtime").eqNullSafe(F.col("o_mtime")) & F.col("size").eqNullSafe(F.col("o_size")) & mode_ok
    else:
        raise ValueError("by must be metadata or recipe")
    mark = F.when(F.col("o_live").isNull(), "+").when(F.col("n_live").isNull(), "-").when(equal, "=").otherwise("#")
    versions = (
        _until_expr(commits, newer)
        .withColumnRenamed("until_version", "to_version")
        .join(_until_expr(commits, older).withColumnRenamed("until_version", "from_version"), "vault_id", "left")
    )
    return j.select("vault_id", "path", mark.alias("mark")).join(versions, "vault_id", "left").select(
        "vault_id", "path", "mark", "from_version", "to_version"
    )


# --- rewriting vaults -------------------------------------------------------------------------


def rollback(vault_commits: DataFrame, vault_journal: DataFrame, vault_chunks: DataFrame, until=None):
    """Tables cut back to ``until`` per vault: (commits, journal, chunks)."""
    commits = commits_of(vault_commits)
    limit = _until_expr(commits, until)
    kept_commits = commits.join(limit, "vault_id").filter(F.col("version") <= F.col("until_version")).drop("until_version", "last_version", "prev_version")
    journal = vault_journal.dropDuplicates(["vault_id", "version", "path"])
    kept_journal = journal.join(kept_commits.select("vault_id", "version"), ["vault_id", "version"], "left_semi")
    chunks = chunks_of(vault_chunks).join(limit, "vault_id").filter(F.col("first_version") <= F.col("until_version")).drop("until_version")
    return kept_commits, kept_journal, chunks


def kept_objects(commits: DataFrame, journal: DataFrame, chunks: DataFrame) -> DataFrame:
    return (
        commits.select(F.lit("commit").alias("kind"), "vault_id", "version", F.lit(None).cast("string").alias("name"))
        .unionByName(journal.select(F.lit("entry").alias("kind"), "vault_id", "version", F.col("path").alias("name")))
        .unionByName(chunks.select(F.lit("chunk").alias("kind"), "vault_id", F.col("first_version").alias("version"), F.col("chunk_hash").alias("name")))
    )


def repack(snapshot: DataFrame, commits: DataFrame, chunks: DataFrame, until_versions: DataFrame):
    """One-version vault from a snapshot: (commit, journal, chunks with refs, dangling references)."""
    commit = until_versions.join(commits.select("vault_id", F.col("version").alias("until_version"), "committed_at"), ["vault_id", "until_version"]).select(
        "vault_id", F.lit(1).cast("bigint").alias("version"), "committed_at", F.lit("repacked").alias("comment")
    )
    journal = snapshot.select(
        "vault_id", F.lit(1).cast("bigint").alias("version"), "path", F.lit(False).alias("deleted"), "mtime", "size", "mode", "recipe"
    )
    refs = snapshot.select("vault_id", F.explode("recipe").alias("chunk_hash")).groupBy("vault_id", "chunk_hash").agg(F.count(F.lit(1)).alias("refs"))
    new_chunks = chunks.join(refs, ["vault_id", "chunk_hash"]).withColumn("first_version", F.lit(1).cast("bigint"))
    dangling = refs.join(chunks.select("vault_id", "chunk_hash"), ["vault_id", "chunk_hash"], "left_anti")
    return commit, journal, new_chunks, dangling


def kept_versions(commits: DataFrame, period: str) -> DataFrame:
    """Each committed version with the next one that stays when each UTC period keeps its last."""
    if period not in ("month", "quarter"):
        raise ValueError("period must be month or quarter")
    in_period = Window.partitionBy("vault_id", F.trunc(utc_date(F.col("committed_at")), period))
    onwards = Window.partitionBy("vault_id").orderBy("version").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    marked = commits.select("vault_id", "version", (F.col("version") == F.max("version").over(in_period)).alias("stays"))
    return marked.select("vault_id", "version", F.min(F.when(F.col("stays"), F.col("version"))).over(onwards).alias("kept_version"))


def thin(journal: DataFrame, commits: DataFrame, period: str = "month") -> DataFrame:
    """The journal of a vault that keeps only the last version of each UTC month or quarter.

    Every journal row moves to the next kept version. The last row of a path there is its state in
    that version, and its row before is the state in the kept version below. Only differences
    between the two are listed, so each kept version still has the same files.
    """
    kept = kept_versions(commits, period)
    fields = ["deleted", "mtime", "size", "mode", "recipe"]
    states = journal.join(kept, ["vault_id", "version"]).groupBy("vault_id", "path", "kept_version").agg(
        F.max_by(F.struct(*fields), "version").alias("now")
    )
    history = Window.partitionBy("vault_id", "path").orderBy("kept_version")
    states = states.withColumn("before", F.lag("now").over(history))
    was_live = F.coalesce(~F.col("before.deleted"), F.lit(False))
    differs = F.when(F.col("now.deleted"), was_live).otherwise(~was_live | ~F.col("now").eqNullSafe(F.col("before")))
    changed = states.filter(differs)
    values = [F.when(~F.col("now.deleted"), F.col(f"now.{c}")).alias(c) for c in fields[1:]]
    return changed.select("vault_id", F.col("kept_version").alias("version"), "path", F.col("now.deleted").alias("deleted"), *values)


def thinned_chunks(thinned: DataFrame, chunks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """For a thinned journal: (chunks it names, names never stored, bytes freed per vault)."""
    named = thinned.select("vault_id", "version", F.explode("recipe").alias("chunk_hash"))
    named = named.groupBy("vault_id", "chunk_hash").agg(F.min("version").alias("first_version"))
    kept = chunks.drop("first_version").join(named, ["vault_id", "chunk_hash"]).select(chunks.columns)
    dangling = named.join(chunks.select("vault_id", "chunk_hash"), ["vault_id", "chunk_hash"], "left_anti")
    sizes = chunks.select("vault_id", "chunk_hash", "size").join(named, ["vault_id", "chunk_hash"], "left")
    unused = F.when(F.col("first_version").isNull(), F.col("size")).otherwise(0)
    return kept, dangling, sizes.groupBy("vault_id").agg(F.sum(unused).cast("bigint").alias("bytes_freed"))


def erase(journal: DataFrame, chunks: DataFrame, patterns: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vaults without the paths that match: (journal, chunks it names, report per erased path).

    ``journal`` holds all versions, uncommitted ones too, so that no leftover names an erased file.
    A chunk stays if any kept row of the same vault names it.
    """
    hit = matches_any("path", patterns)
    hit = F.lit(False) if hit is None else hit
    kept, erased = journal.filter(~hit), journal.filter(hit)
    needed = kept.select("vault_id", F.explode("recipe").alias("chunk_hash")).distinct()
    sizes = chunks.select("vault_id", "chunk_hash", "size").join(needed.withColumn("needed", F.lit(True)), ["vault_id", "chunk_hash"], "left")
    named = erased.select("vault_id", "path", F.explode("recipe").alias("chunk_hash")).distinct().join(sizes, ["vault_id", "chunk_hash"])
    gone = F.col("needed").isNull()
    counts = named.groupBy("vault_id", "path").agg(
        F.count(F.when(gone, 1)).alias("removed_chunks"),
        F.sum(F.when(gone, F.col("size"))).cast("bigint").alias("removed_bytes"),
        F.count("needed").alias("shared_chunks"),
    )
    entries = erased.groupBy("vault_id", "path").agg(F.count(F.lit(1)).alias("entries"))
    report = entries.join(counts, ["vault_id", "path"], "left").fillna(0)
    return kept, chunks.join(needed, ["vault_id", "chunk_hash"], "left_semi"), report


def compare_copies(local: DataFrame, copy: DataFrame) -> DataFrame:
    """What each chunk of a store needs so that it is good in the store and in its copy.

    Both sides are rows of :func:`check_chunks`. ``action`` is ``sent`` if only the store's chunk is
    good, ``healed`` if only the copy's is, ``lost`` if neither; null if nothing needs doing.
    """
    there = copy.select("vault_id", "chunk_hash", F.col("good").alias("copy_good"))
    both = local.select("vault_id", "chunk_hash", "size", "good").join(there, ["vault_id", "chunk_hash"], "left")
    here, there = F.col("good"), F.coalesce("copy_good", F.lit(False))
    action = F.when(here & ~there, "sent").when(~here & there, "healed").when(~here & ~there, "lost")
    return both.select("vault_id", "chunk_hash", action.alias("action"), "size")


def restore_targets(journal: DataFrame, commits: DataFrame, checked: DataFrame, until=None) -> DataFrame:
    """Stand-in target folder: files of the committed version before ``until`` that rebuild ok."""
    limit = _until_expr(commits, until)
    prev = limit.join(commits.select("vault_id", F.col("version").alias("until_version"), "prev_version"), ["vault_id", "until_version"])
    prev = prev.filter(F.col("prev_version").isNotNull())
    rows = journal.join(prev.select("vault_id", "prev_version"), "vault_id").filter(F.col("version") <= F.col("prev_version"))
    latest = rows.groupBy("vault_id", "path").agg(F.max_by(F.struct("deleted", "recipe"), "version").alias("r"))
    live = latest.filter(~F.col("r.deleted")).select("vault_id", "path", F.col("r.recipe").alias("recipe"))
    rebuilt = restore_digests(live, checked)
    return rebuilt.filter(F.col("status") == "ok").select("vault_id", "path", "content_sha256")


def plan_restore(snapshot: DataFrame, target: DataFrame, checked: DataFrame, force: bool = False) -> DataFrame:
    """write, skip_exists, skip_identical or overwrite per snapshot entry, and the blocks to read."""
    j = snapshot.join(target.select("vault_id", "path", F.col("content_sha256").alias("t_sha")), ["vault_id", "path"], "left")
    if force:
        rebuilt = restore_digests(snapshot.select("vault_id", "path", "recipe"), checked).select(
            "vault_id", "path", F.col("content_sha256").alias("s_sha")
        )
        j = j.join(rebuilt, ["vault_id", "path"], "left")
        action = (
            F.when(F.col("t_sha").isNull(), "write")
            .when(F.col("s_sha").isNotNull() & (F.col("s_sha") == F.col("t_sha")), "skip_identical")
            .otherwise("overwrite")
        )
    else:
        action = F.when(F.col("t_sha").isNull(), "write").otherwise("skip_exists")
    j = j.withColumn("action", action)
    pos = j.filter(F.col("action").isin("write", "overwrite")).select("vault_id", "path", F.explode("recipe").alias("chunk_hash"))
    blocks = (
        pos.join(checked.select("vault_id", "chunk_hash", "block_id"), ["vault_id", "chunk_hash"])
        .groupBy("vault_id", "path")
        .agg(F.countDistinct("block_id").alias("n_blocks"))
    )
    out = j.select("vault_id", "path", "action").join(blocks, ["vault_id", "path"], "left")
    return out.select("vault_id", "path", "action", F.coalesce("n_blocks", F.lit(0)).cast("bigint").alias("n_blocks"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the vault reports, default ``until`` (the last committed version).

VAULT_BASE_SQL = """
WITH c AS (SELECT DISTINCT vault_id, version, committed_at FROM vault_commits),
j AS (SELECT DISTINCT v.* FROM vault_journal v JOIN (SELECT DISTINCT vault_id, version FROM c) k USING (vault_id, version)),
chunks AS (SELECT DISTINCT ON (vault_id, chunk_hash) vault_id, chunk_hash, size, codec, first_version, block_id, position
           FROM vault_chunks),
latest AS (SELECT *, row_number() OVER (PARTITION BY vault_id, path ORDER BY version DESC) AS rn FROM j),
snap AS (SELECT vault_id, path, version, mtime, size, mode, coalesce(recipe, []::VARCHAR[]) AS recipe,
                CAST(coalesce(len(recipe), 0) AS INTEGER) AS n_chunks
         FROM latest WHERE rn = 1 AND NOT deleted)
"""

SNAPSHOT_SQL = VAULT_BASE_SQL + """
SELECT vault_id, path, version, mtime, size, mode, n_chunks FROM snap
"""

HISTORY_SQL = VAULT_BASE_SQL + """
SELECT j.vault_id, j.version, j.path,
       CASE WHEN length(CAST(j.version AS VARCHAR)) > 4 THEN CAST(j.version AS VARCHAR)
            ELSE lpad(CAST(j.version AS VARCHAR), 4, '0') END || '/' || j.path AS history_path,
       c.committed_at, j.deleted, j.mtime, j.size, j.mode
FROM j JOIN c USING (vault_id, version)
"""

VERSION_TOTALS_SQL = VAULT_BASE_SQL + """,
snapv AS (
  SELECT c.vault_id, c.version AS at_version, j.path, j.deleted, j.size,
         row_number() OVER (PARTITION BY c.vault_id, c.version, j.path ORDER BY j.version DESC) AS rn
  FROM c JOIN j ON j.vault_id = c.vault_id AND j.version <= c.version
),
live AS (
  SELECT vault_id, at_version AS version, count(*) AS live_files, CAST(coalesce(sum(size), 0) AS BIGINT) AS live_bytes
  FROM snapv WHERE rn = 1 AND NOT deleted GROUP BY ALL
),
chg AS (
  SELECT vault_id, version, count(*) FILTER (WHERE NOT deleted) AS updates, count(*) FILTER (WHERE deleted) AS deletes
  FROM j GROUP BY ALL
),
nc AS (
  SELECT vault_id, first_version AS version, count(*) AS new_chunks, CAST(sum(size) AS BIGINT) AS new_bytes
  FROM chunks GROUP BY ALL
)
SELECT c.vault_id, c.version, c.committed_at,
       coalesce(chg.updates, 0) AS updates, coalesce(chg.deletes, 0) AS deletes,
       coalesce(nc.new_chunks, 0) AS new_chunks, coalesce(nc.new_bytes, 0) AS new_bytes,
       coalesce(live.live_files, 0) AS live_files, coalesce(live.live_bytes, 0) AS live_bytes
FROM c LEFT JOIN chg USING (vault_id, version) LEFT JOIN nc USING (vault_id, version) LEFT JOIN live USING (vault_id, version)
"""

LISTING_TEXT_SQL = VAULT_BASE_SQL + """,
m AS (SELECT *, mode % 4096 AS pm FROM snap)
SELECT vault_id, path,
       strftime(mtime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS date,
       CASE WHEN size IS NULL THEN NULL WHEN length(CAST(size AS VARCHAR)) >= 12 THEN CAST(size AS VARCHAR)
            ELSE lpad(CAST(size AS VARCHAR), 12, ' ') END AS size_text,
       CASE WHEN mode IS NULL THEN NULL ELSE
            (CASE WHEN path LIKE '%/' THEN 'd' ELSE ' ' END)
            || CAST((pm // 512) % 8 AS VARCHAR) || CAST((pm // 64) % 8 AS VARCHAR)
            || CAST((pm // 8) % 8 AS VARCHAR) || CAST(pm % 8 AS VARCHAR) END AS mode_text
FROM m
"""

LARGEST_SQL = VAULT_BASE_SQL + """,
files AS (SELECT vault_id, path, size, array_to_string(recipe, ',') AS recipe_text, true AS is_file FROM snap),
parts AS (SELECT vault_id, size, string_split(path, '/') AS parts FROM snap),
folders AS (
  SELECT vault_id, array_to_string(parts[1:i], '/') AS path, sum(size) AS size
  FROM parts, range(1, len(parts)) AS t(i) GROUP BY ALL
),
entries AS (
  SELECT * FROM files
  UNION ALL SELECT vault_id, path, CAST(size AS BIGINT), NULL, false FROM folders
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vault_id ORDER BY size DESC NULLS LAST, recipe_text ASC NULLS LAST, path) AS rank
  FROM entries
),
top AS (SELECT * FROM ranked WHERE rank <= 20)
SELECT vault_id, CAST(rank AS INTEGER) AS rank, path, size,
       coalesce(is_file AND recipe_text = lag(recipe_text) OVER (PARTITION BY vault_id ORDER BY rank), false) AS same_as_previous
FROM top
"""

DEDUP_TOTALS_SQL = VAULT_BASE_SQL + """,
refs AS (SELECT DISTINCT vault_id, unnest(recipe) AS chunk_hash FROM snap),
base AS (SELECT vault_id, count(*) AS entries, CAST(coalesce(sum(size), 0) AS BIGINT) AS logical_bytes,
                CAST(sum(n_chunks) AS BIGINT) AS "references" FROM snap GROUP BY vault_id),
dist AS (SELECT r.vault_id, count(*) AS distinct_chunks, CAST(coalesce(sum(k.size), 0) AS BIGINT) AS dedup_bytes
         FROM refs r LEFT JOIN chunks k USING (vault_id, chunk_hash) GROUP BY r.vault_id),
stored AS (SELECT vault_id, count(*) AS stored_chunks FROM chunks GROUP BY vault_id)
SELECT v.vault_id, coalesce(b.entries, 0) AS entries, coalesce(b.logical_bytes, 0) AS logical_bytes,
       coalesce(b."references", 0) AS "references",
       coalesce(d.distinct_chunks, 0) AS distinct_chunks, coalesce(s.stored_chunks, 0) AS stored_chunks,
       coalesce(d.dedup_bytes, 0) AS dedup_bytes
FROM (SELECT DISTINCT vault_id FROM vault_commits) v LEFT JOIN base b USING (vault_id) LEFT JOIN dist d USING (vault_id) LEFT JOIN stored s USING (vault_id)
"""

RANGES_SQL = VAULT_BASE_SQL + """,
nums AS (SELECT vault_id, chunk_hash, row_number() OVER (PARTITION BY vault_id ORDER BY block_id, position, chunk_hash) AS number
         FROM chunks),
pos AS (SELECT vault_id, path, unnest(recipe) AS chunk_hash, unnest(generate_series(0, len(recipe) - 1)) AS seq FROM snap),
numbered AS (SELECT p.vault_id, p.path, p.seq, coalesce(n.number, 0) AS number
             FROM pos p LEFT JOIN nums n USING (vault_id, chunk_hash)),
starts AS (SELECT *, CASE WHEN number = lag(number) OVER (PARTITION BY vault_id, path ORDER BY seq) + 1 THEN 0 ELSE 1 END AS st
           FROM numbered),
runs AS (SELECT *, sum(st) OVER (PARTITION BY vault_id, path ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM starts),
per_run AS (SELECT vault_id, path, run, min(seq) AS first_seq, arg_min(number, seq) AS lo, count(*) AS n FROM runs GROUP BY ALL),
per_file AS (
  SELECT vault_id, path,
         string_agg(CASE WHEN n = 1 THEN CAST(lo AS VARCHAR) ELSE CAST(lo AS VARCHAR) || '-' || CAST(lo + n - 1 AS VARCHAR) END, ' '
                    ORDER BY first_seq) AS ranges,
         CAST(count(*) AS INTEGER) AS n_runs
  FROM per_run GROUP BY ALL
)
SELECT s.vault_id, s.path, coalesce(f.ranges, '') AS ranges, coalesce(f.n_runs, 0) AS n_runs
FROM snap s LEFT JOIN per_file f USING (vault_id, path)
"""

KEPT_OBJECTS_SQL = VAULT_BASE_SQL + """,
lim AS (SELECT vault_id, max(version) AS until_version FROM c GROUP BY vault_id)
SELECT 'commit' AS kind, vault_id, version, CAST(NULL AS VARCHAR) AS name FROM c
UNION ALL SELECT 'entry', vault_id, version, path FROM j
UNION ALL SELECT 'chunk', k.vault_id, k.first_version, k.chunk_hash FROM chunks k JOIN lim USING (vault_id)
          WHERE k.first_version <= lim.until_version
"""

CHUNK_INDEX_SQL = VAULT_BASE_SQL + """
SELECT vault_id, chunk_hash, size, first_version, block_id, position FROM chunks
"""

REPACKED_CHUNKS_SQL = VAULT_BASE_SQL + """,
refs AS (SELECT vault_id, chunk_hash, count(*) AS refs FROM (SELECT vault_id, unnest(recipe) AS chunk_hash FROM snap) GROUP BY ALL)
SELECT k.vault_id, k.chunk_hash, k.size, r.refs FROM chunks k JOIN refs r USING (vault_id, chunk_hash)
"""

QUARTERLY_JOURNAL_SQL = VAULT_BASE_SQL + """,
kept AS (SELECT vault_id, max(version) AS version FROM c GROUP BY vault_id, date_trunc('quarter', committed_at)),
steps AS (SELECT *, lag(version) OVER (PARTITION BY vault_id ORDER BY version) AS lower_version FROM kept),
state AS (
  SELECT k.vault_id, k.version, j.path, max_by(j, j.version) AS r
  FROM kept k JOIN j ON j.vault_id = k.vault_id AND j.version <= k.version GROUP BY ALL
),
live AS (SELECT vault_id, version, path, r.mtime AS mtime, r.size AS size, r.mode AS mode, r.recipe AS recipe
         FROM state WHERE NOT r.deleted)
SELECT n.vault_id, n.version, n.path, false AS deleted, n.mtime, n.size, n.mode, n.recipe
FROM live n JOIN steps s USING (vault_id, version)
LEFT JOIN live o ON o.vault_id = n.vault_id AND o.version = s.lower_version AND o.path = n.path
WHERE o.path IS NULL OR (n.mtime, n.size, n.mode, n.recipe) IS DISTINCT FROM (o.mtime, o.size, o.mode, o.recipe)
UNION ALL
SELECT o.vault_id, s.version, o.path, true, NULL, NULL, NULL, NULL
FROM steps s JOIN live o ON o.vault_id = s.vault_id AND o.version = s.lower_version
LEFT JOIN live n ON n.vault_id = s.vault_id AND n.version = s.version AND n.path = o.path
WHERE n.path IS NULL
"""

VERSION_MARKS_SQL = VAULT_BASE_SQL + """,
lastv AS (SELECT vault_id, max(version) AS v FROM c GROUP BY vault_id),
prevv AS (SELECT c.vault_id, max(c.version) AS v FROM c JOIN lastv l ON c.vault_id = l.vault_id AND c.version <= l.v - 1
          GROUP BY c.vault_id),
newsnap AS (
  SELECT * FROM (SELECT j.*, row_number() OVER (PARTITION BY j.vault_id, j.path ORDER BY j.version DESC) AS r
                 FROM j JOIN lastv l ON j.vault_id = l.vault_id AND j.version <= l.v)
  WHERE r = 1 AND NOT deleted
),
oldsnap AS (
  SELECT * FROM (SELECT j.*, row_number() OVER (PARTITION BY j.vault_id, j.path ORDER BY j.version DESC) AS r
                 FROM j JOIN prevv p ON j.vault_id = p.vault_id AND j.version <= p.v)
  WHERE r = 1 AND NOT deleted
)
SELECT coalesce(n.vault_id, o.vault_id) AS vault_id, coalesce(n.path, o.path) AS path,
  CASE WHEN o.path IS NULL THEN '+' WHEN n.path IS NULL THEN '-'
       WHEN n.mtime IS NOT DISTINCT FROM o.mtime AND n.size IS NOT DISTINCT FROM o.size
            AND (n.mode IS NULL OR o.mode IS NULL OR n.mode = o.mode) THEN '='
       ELSE '#' END AS mark,
  p.v AS from_version, l.v AS to_version
FROM newsnap n FULL OUTER JOIN oldsnap o ON n.vault_id = o.vault_id AND n.path = o.path
LEFT JOIN lastv l ON l.vault_id = coalesce(n.vault_id, o.vault_id)
LEFT JOIN prevv p ON p.vault_id = coalesce(n.vault_id, o.vault_id)
"""

# Erased files are those in folders named .config, or so named themselves.
ERASED_CONFIG_SQL = """
WITH j AS (SELECT DISTINCT ON (vault_id, version, path) *, path = '.config' OR starts_with(path, '.config/')
                  OR contains(path, '/.config/') OR ends_with(path, '/.config') AS hit FROM vault_journal),
chunks AS (SELECT DISTINCT ON (vault_id, chunk_hash) vault_id, chunk_hash, size FROM vault_chunks),
kept AS (SELECT DISTINCT vault_id, unnest(recipe) AS chunk_hash FROM j WHERE NOT hit),
named AS (SELECT DISTINCT vault_id, path, unnest(recipe) AS chunk_hash FROM j WHERE hit),
counted AS (SELECT n.vault_id, n.path, count(*) FILTER (k.chunk_hash IS NULL) AS removed_chunks,
                   sum(c.size) FILTER (k.chunk_hash IS NULL) AS removed_bytes, count(k.chunk_hash) AS shared_chunks
            FROM named n JOIN chunks c USING (vault_id, chunk_hash) LEFT JOIN kept k USING (vault_id, chunk_hash) GROUP BY ALL)
SELECT e.vault_id, e.path, e.entries, coalesce(removed_chunks, 0) AS removed_chunks,
       CAST(coalesce(removed_bytes, 0) AS BIGINT) AS removed_bytes, coalesce(shared_chunks, 0) AS shared_chunks
FROM (SELECT vault_id, path, count(*) AS entries FROM j WHERE hit GROUP BY ALL) e LEFT JOIN counted USING (vault_id, path)
"""
