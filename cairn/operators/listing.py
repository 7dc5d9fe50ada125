"""The clean listing: one trustworthy row per file or folder per scan run.

Scanner output is dirty: replayed rows, Windows separators, stray blanks, unreadable files.
Every file-level job starts from :func:`clean_listing`.

Scale notes. Content is hashed and measured on the map side, before any shuffle, so the bytes
never cross the network here. The surviving narrow rows are hash-partitioned once by
``(host, root, path)``; the per-path dedup and every later per-path history window (catalog
lookups, previous-run comparisons) are satisfied by that single exchange. A hot host spreads
over partitions because its paths differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.paths import clean_path

LISTING_COLUMNS = [
    "run_id",
    "host",
    "root",
    "path",
    "is_dir",
    "size",
    "content_size",
    "mtime",
    "mode",
    "content_sha256",
]

# Reference SQL (DuckDB) for the clean listing, over views named like the tables.
CLEAN_LISTING_SQL = r"""
WITH raw AS (
  SELECT f.entry_id, f.run_id, r.host, r.root, r.started_at, r.finished_at,
         regexp_replace(regexp_replace(
             trim(replace(f.path, '\', '/'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
             '/+', '/', 'g'), '/$', '') AS path,
         f.is_dir, f.size,
         CASE WHEN f.is_dir THEN NULL ELSE CAST(octet_length(f.content) AS BIGINT) END AS content_size,
         f.mtime, f.mode, f.listed_at,
         CASE WHEN f.is_dir THEN NULL ELSE sha256(f.content) END AS content_sha256,
         f.content IS NULL AS no_content
  FROM file_scans f JOIN scan_runs r ON f.run_id = r.run_id
), ok AS (
  SELECT * FROM raw WHERE path <> '' AND NOT (NOT is_dir AND no_content)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, path ORDER BY listed_at DESC, entry_id DESC) AS rn
  FROM ok
)
SELECT run_id, host, root, path, is_dir, size, content_size, mtime, mode, content_sha256,
       entry_id, started_at, finished_at
FROM ranked WHERE rn = 1
"""

INGEST_SCAN_SQL = f"""
SELECT run_id, host, root, path, is_dir, size, content_size, mtime, mode, content_sha256
FROM ({CLEAN_LISTING_SQL})
"""


def ordered_runs(scan_runs: DataFrame) -> DataFrame:
    """Scan runs with their place in their tree's history.

    A tree is a ``(host, root)`` pair; its runs are ordered by ``started_at`` then ``run_id``.
    Adds ``completed``, ``prev_completed_run_id`` (the latest completed run before this one),
    ``wave`` (1 for a tree's first completed run, 2 for its second, ...; null if incomplete) and
    ``is_latest_completed``.
    """
    tree = Window.partitionBy("host", "root").orderBy("started_at", "run_id")
    before = tree.rowsBetween(Window.unboundedPreceding, -1)
    runs = scan_runs.select("run_id", "host", "root", "started_at", "finished_at").withColumn(
        "completed", F.col("finished_at").isNotNull()
    )
    done_id = F.when(F.col("completed"), F.col("run_id"))
    runs = (
        runs.withColumn("prev_completed_run_id", F.last(done_id, ignorenulls=True).over(before))
        .withColumn(
            "wave",
            F.when(
                F.col("completed"),
                F.count(done_id).over(tree.rowsBetween(Window.unboundedPreceding, 0)),
            ),
        )
        .withColumn(
            "is_latest_completed",
            F.col("completed")
            & (F.max(F.col("wave")).over(Window.partitionBy("host", "root")) == F.col("wave")),
        )
    )
    return runs


def normalized_scans(file_scans: DataFrame, keep_content: bool = False) -> DataFrame:
    """Every raw row with its normalized path, byte length and SHA-256, computed map-side."""
    cols = [
        "entry_id",
        "run_id",
        F.col("path").alias("raw_path"),
        clean_path("path").alias("path"),
        "is_dir",
        "size",
        F.when(~F.col("is_dir"), F.octet_length("content").cast("bigint")).alias("content_size"),
        "mtime",
        "mode",
        "listed_at",
        F.when(~F.col("is_dir"), F.sha2("content", 256)).alias("content_sha256"),
        F.col("content").isNull().alias("no_content"),
        "read_error",
    ]
    if keep_content:
        cols.append("content")
    return file_scans.select(*cols)


def _reason() -> F.Column:
    return (
        F.when(F.col("host").isNull(), "unknown_run")
        .when(F.col("path") == "", "empty_path")
        .when(~F.col("is_dir") & F.col("no_content"), F.concat(F.lit("unreadable: "), F.coalesce("read_error", F.lit("no content"))))
    )


def _with_runs(file_scans: DataFrame, scan_runs: DataFrame, keep_content: bool) -> DataFrame:
    runs = ordered_runs(scan_runs)
    return normalized_scans(file_scans, keep_content).join(runs, "run_id", "left")


def _clean(rows: DataFrame) -> DataFrame:
    rows = rows.filter(_reason().isNull()).repartition("host", "root", "path")
    pick = Window.partitionBy("host", "root", "path", "run_id").orderBy(F.desc("listed_at"), F.desc("entry_id"))
    rows = rows.withColumn("_rn", F.row_number().over(pick)).filter("_rn = 1").drop("_rn")
    return rows.drop("no_content", "read_error", "listed_at", "raw_path")


def clean_listing(file_scans: DataFrame, scan_runs: DataFrame, keep_content: bool = False) -> DataFrame:
    """One row per ``(run_id, path)``: the latest-listed usable row, replays counted once.

    Columns are :data:`LISTING_COLUMNS` plus ``entry_id`` and the run's ordering columns
    (``started_at``, ``finished_at``, ``completed``, ``prev_completed_run_id``, ``wave``,
    ``is_latest_completed``); ``content`` too when ``keep_content``.
    """
    return _clean(_with_runs(file_scans, scan_runs, keep_content))


def listing_files(file_scans: DataFrame, scan_runs: DataFrame, keep_content: bool = False) -> DataFrame:
    """The non-folder rows of the clean listing."""
    return clean_listing(file_scans, scan_runs, keep_content).filter(~F.col("is_dir"))


def _quarantined(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("reason", _reason()).filter(F.col("reason").isNotNull())
    return rows.select("entry_id", "run_id", "raw_path", "path", "is_dir", "reason").dropDuplicates(["entry_id"])


def quarantined_rows(file_scans: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Raw rows that cannot be used, with the reason (replays counted once)."""
    return _quarantined(_with_runs(file_scans, scan_runs, False))


def replay_counts(file_scans: DataFrame) -> DataFrame:
    """Per run: raw rows, distinct entries and the extra copies that replays added."""
    per_entry = file_scans.groupBy("run_id", "entry_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_entry.groupBy("run_id").agg(
        F.sum("copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("entries"),
        F.sum(F.col("copies") - 1).alias("replayed_rows"),
    )


def ingest_scan(file_scans: DataFrame, scan_runs: DataFrame, out_dir: str) -> DataFrame:
    """Validate a listing and land it: clean rows partitioned by run, quarantine, replay counts.

    File bytes are read once: the first pass hashes and measures every raw row map-side and
    writes those narrow rows to ``out_dir/scanned``; the listing, the quarantine and the replay
    counts are all derived from that table. Returns the clean listing read back from
    ``out_dir/listing``.
    """
    spark = file_scans.sparkSession
    normalized_scans(file_scans).write.mode("overwrite").parquet(f"{out_dir}/scanned")
    scanned = spark.read.parquet(f"{out_dir}/scanned")
    with_runs = scanned.join(ordered_runs(scan_runs), "run_id", "left")
    _clean(with_runs).select(*LISTING_COLUMNS).write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir}/listing")
    _quarantined(with_runs).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    replay_counts(scanned).write.mode("overwrite").parquet(f"{out_dir}/replays")
    back = spark.read.parquet(f"{out_dir}/listing")
    # A partition column's type is inferred when read back; the listing keys runs as bigint.
    return back.withColumn("run_id", F.col("run_id").cast("bigint")).select(*LISTING_COLUMNS)


def landed_listing(spark, listing_dir: str, scan_runs: DataFrame) -> DataFrame:
    """The clean listing as landed by :func:`ingest_scan`, with the run ordering columns.

    Same columns as :func:`clean_listing` without ``entry_id``. Metadata jobs fed from it read
    names, dates, sizes, modes and hashes only: file bytes are never read again.
    """
    listing = spark.read.parquet(listing_dir).withColumn("run_id", F.col("run_id").cast("bigint"))
    runs = ordered_runs(scan_runs).drop("host", "root")
    return listing.select(*LISTING_COLUMNS).join(runs, "run_id")
