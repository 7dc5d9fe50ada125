"""Where the bytes go: folder sizes, duplicates, collisions, run health, cold data.

All are aggregations with map-side partial aggregation, so a folder or content shared by a
third of all rows (the root folder of a big run, the empty file) is combined per task before
the shuffle rather than landing whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.paths import ancestors
from cairn.operators.changes import BASE_SQL


def directory_sizes(files: DataFrame) -> DataFrame:
    """Per run and folder (the root is ``""``): files below it at any depth and their bytes."""
    folders = F.concat(F.array(F.lit("")), ancestors("path"))
    exploded = files.select("run_id", F.explode(folders).alias("folder"), "content_size")
    return exploded.groupBy("run_id", "folder").agg(
        F.count(F.lit(1)).alias("files"), F.sum("content_size").alias("bytes")
    )


def duplicate_files(files: DataFrame) -> DataFrame:
    """Per run, groups of two or more files with equal content, and the bytes the copies waste."""
    groups = files.groupBy("run_id", "content_sha256").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("keeper"), F.max("content_size").alias("size")
    )
    groups = groups.filter(F.col("copies") >= 2)
    return groups.withColumn("wasted_bytes", F.col("size") * (F.col("copies") - 1))


def collision_audit(file_scans: DataFrame, widths: Sequence[int] = (8, 12, 16)) -> DataFrame:
    """Prefixes of SHA-256 fingerprints shared by different contents, per width in bits."""
    per_entry = (
        file_scans.filter(F.col("content").isNotNull())
        .select("entry_id", F.sha2("content", 256).alias("sha"))
        .dropDuplicates(["entry_id"])
    )
    per_content = per_entry.groupBy("sha").agg(F.count(F.lit(1)).alias("files"))
    cut = per_content.select(
        F.explode(F.array(*[F.lit(int(w)) for w in widths])).alias("width"), "sha", "files"
    ).withColumn("prefix", F.expr("substring(sha, 1, width div 4)"))
    grouped = cut.groupBy("width", "prefix").agg(
        F.count(F.lit(1)).alias("contents"), F.sum("files").alias("files")
    )
    return grouped.filter(F.col("contents") >= 2).select(
        F.col("width").cast("int"), "prefix", "contents", "files"
    )


def host_skew(file_scans: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per run: entries and bytes, and its and its host's share of all, to size partitions by.

    Replayed entries count once, and runs without entries have zeros.
    """
    entries = file_scans.groupBy("run_id", "entry_id").agg(F.first(F.coalesce(F.octet_length("content"), F.lit(0))).alias("bytes"))
    scanned = entries.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("bytes").alias("bytes"))
    per_run = scan_runs.select("run_id", "host").join(scanned, "run_id", "left").fillna(0, ["rows", "bytes"])
    per_host = per_run.groupBy("host").agg(F.sum("rows").alias("_rows"), F.sum("bytes").alias("_host_bytes"))
    # One row of totals, joined on a constant.
    total = per_host.groupBy(F.lit(0).alias("_all")).agg(F.sum("_rows").alias("_all_rows"), F.sum("_host_bytes").alias("_all_bytes"))
    shares = per_run.join(per_host, "host").withColumn("_all", F.lit(0)).join(F.broadcast(total), "_all")

    def share(part: str, whole: str) -> F.Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return shares.select(
        "host",
        "run_id",
        "rows",
        "bytes",
        share("rows", "_all_rows").alias("row_share"),
        share("bytes", "_all_bytes").alias("byte_share"),
        share("_host_bytes", "_all_bytes").alias("host_byte_share"),
    )


def scan_run_health(file_scans: DataFrame, scan_runs: DataFrame) -> DataFrame:
    """Per run: rows, replays, late rows, unreadable files and size mismatches; completeness."""
    per_entry = file_scans.groupBy("run_id", "entry_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("listed_at").alias("listed_at"),
        F.first("is_dir").alias("is_dir"),
        F.first("size").alias("size"),
        F.first(F.octet_length("content")).alias("content_len"),
        F.first(F.col("content").isNull()).alias("no_content"),
    )
    runs = scan_runs.select("run_id", "finished_at")
    joined = per_entry.join(runs, "run_id")
    per_run = joined.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("copies") - 1).alias("replayed_rows"),
        F.count(F.when(F.col("finished_at").isNotNull() & (F.col("listed_at") > F.col("finished_at")), 1)).alias("late_rows"),
        F.count(F.when(~F.col("is_dir") & F.col("no_content"), 1)).alias("unreadable"),
        F.count(F.when(~F.col("is_dir") & F.col("size").isNotNull() & (F.col("size") != F.col("content_len")), 1)).alias(
            "size_mismatch"
        ),
    )
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["rows", "replayed_rows", "late_rows", "unreadable", "size_mismatch"]],
        F.col("finished_at").isNotNull().alias("complete"),
    )


def stale_files(files: DataFrame, days: int = 180) -> DataFrame:
    """Files of each tree's latest completed run unchanged in every completed run and old enough."""
    done = files.filter(F.col("completed"))
    history = done.groupBy("host", "root", "path").agg(
        F.countDistinct("content_sha256").alias("hashes"), F.count(F.lit(1)).alias("runs_seen")
    )
    latest = done.filter(F.col("is_latest_completed"))
    age_us = F.unix_micros("started_at") - F.unix_micros("mtime")
    j = latest.join(history, ["host", "root", "path"])
    j = j.filter((F.col("hashes") == 1) & F.col("mtime").isNotNull() & (age_us >= F.lit(days * 86400 * 1_000_000)))
    return j.select(
        "run_id", "path", "content_size", F.floor(age_us / F.lit(86400 * 1_000_000)).cast("bigint").alias("age_days"), "runs_seen"
    )


def cross_host_duplicates(files: DataFrame) -> DataFrame:
    """Non-empty contents held by two or more hosts in their trees' latest completed runs."""
    latest = files.filter(F.col("is_latest_completed") & (F.col("content_size") > 0))
    groups = latest.groupBy("content_sha256").agg(
        F.countDistinct("host").alias("hosts"),
        F.count(F.lit(1)).alias("copies"),
        F.max("content_size").alias("size"),
        F.min("host").alias("first_host"),
    )
    groups = groups.filter(F.col("hosts") >= 2)
    return groups.select(
        "content_sha256", "hosts", "copies", "size", (F.col("size") * (F.col("copies") - 1)).alias("saved_bytes"), "first_host"
    )


def estimate_dedup_ratio(files: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per host: exact file count, HyperLogLog estimate of distinct contents, and their ratio."""
    per_host = files.groupBy("host").agg(
        F.count(F.lit(1)).alias("files"), F.approx_count_distinct("content_sha256", rsd).alias("distinct_contents")
    )
    return per_host.withColumn("ratio", F.col("files") / F.col("distinct_contents"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

FOLDER_SIZES_SQL = f"""{BASE_SQL},
parts AS (SELECT run_id, content_size, string_split(path, '/') AS parts FROM files),
folders AS (
  SELECT run_id, '' AS folder, content_size FROM files
  UNION ALL
  SELECT run_id, array_to_string(parts[1:i], '/'), content_size FROM parts, range(1, len(parts)) AS t(i)
)
SELECT run_id, folder, count(*) AS files, CAST(sum(content_size) AS BIGINT) AS bytes FROM folders GROUP BY ALL
"""

DUPLICATE_GROUPS_SQL = f"""{BASE_SQL}
SELECT run_id, content_sha256, count(*) AS copies, min(path COLLATE "C") AS keeper, max(content_size) AS size,
       max(content_size) * (count(*) - 1) AS wasted_bytes
FROM files GROUP BY run_id, content_sha256 HAVING count(*) >= 2
"""

PREFIX_COLLISIONS_SQL = """
WITH entries AS (SELECT DISTINCT entry_id, sha256(content) AS sha FROM file_scans WHERE content IS NOT NULL),
per_content AS (SELECT sha, count(*) AS files FROM entries GROUP BY sha),
cut AS (SELECT w AS width, substr(sha, 1, w // 4) AS prefix, files FROM per_content, (VALUES (8), (12), (16)) t(w))
SELECT CAST(width AS INTEGER) AS width, prefix, count(*) AS contents, CAST(sum(files) AS BIGINT) AS files
FROM cut GROUP BY width, prefix HAVING count(*) >= 2
"""

HOST_SKEW_SQL = """
WITH e AS (
  SELECT run_id, entry_id, any_value(coalesce(octet_length(content), 0)) AS bytes FROM file_scans GROUP BY run_id, entry_id
), r AS (
  SELECT s.host, s.run_id, count(e.entry_id) AS rows, CAST(coalesce(sum(e.bytes), 0) AS BIGINT) AS bytes
  FROM scan_runs s LEFT JOIN e USING (run_id) GROUP BY s.host, s.run_id
)
SELECT host, run_id, rows, bytes,
  coalesce(rows / nullif(sum(rows) OVER (), 0), 0) AS row_share,
  coalesce(bytes / nullif(sum(bytes) OVER (), 0), 0) AS byte_share,
  coalesce(sum(bytes) OVER (PARTITION BY host) / nullif(sum(bytes) OVER (), 0), 0) AS host_byte_share
FROM r
"""

RUN_HEALTH_SQL = """
WITH e AS (
  SELECT run_id, entry_id, count(*) AS copies, any_value(listed_at) AS listed_at, any_value(is_dir) AS is_dir,
         any_value(size) AS size, any_value(octet_length(content)) AS len, bool_or(content IS NULL) AS no_content
  FROM file_scans GROUP BY run_id, entry_id
)
SELECT r.run_id,
  coalesce(count(e.entry_id), 0) AS rows,
  CAST(coalesce(sum(e.copies - 1), 0) AS BIGINT) AS replayed_rows,
  count(*) FILTER (WHERE r.finished_at IS NOT NULL AND e.listed_at > r.finished_at) AS late_rows,
  count(*) FILTER (WHERE NOT e.is_dir AND e.no_content) AS unreadable,
  count(*) FILTER (WHERE NOT e.is_dir AND e.size IS NOT NULL AND e.size <> e.len) AS size_mismatch,
  r.finished_at IS NOT NULL AS complete
FROM scan_runs r LEFT JOIN e ON e.run_id = r.run_id
GROUP BY r.run_id, r.finished_at
"""

COLD_FILES_SQL = f"""{BASE_SQL},
hist AS (
  SELECT host, root, path, count(DISTINCT content_sha256) AS hashes, count(*) AS runs_seen
  FROM files WHERE completed GROUP BY ALL
)
SELECT f.run_id, f.path, f.content_size,
       CAST(floor((epoch_us(f.started_at) - epoch_us(f.mtime)) / 86400000000) AS BIGINT) AS age_days, h.runs_seen
FROM files f JOIN hist h USING (host, root, path)
WHERE f.is_latest_completed AND h.hashes = 1 AND f.mtime IS NOT NULL
  AND epoch_us(f.started_at) - epoch_us(f.mtime) >= 180 * 86400000000
"""

SHARED_CONTENTS_SQL = f"""{BASE_SQL}
SELECT content_sha256, count(DISTINCT host) AS hosts, count(*) AS copies, max(content_size) AS size,
       max(content_size) * (count(*) - 1) AS saved_bytes, min(host COLLATE "C") AS first_host
FROM files WHERE is_latest_completed AND content_size > 0
GROUP BY content_sha256 HAVING count(DISTINCT host) >= 2
"""
