"""Legacy manifest text files read from storage, line by line, in parallel.

Each line is ``hash_func hash path``. A large manifest is split across tasks like any text file;
line order (needed because a repeated path's last line wins) is recovered from Spark's file
metadata: the file, the start of its split, and a row id that increases within the split.
LF, CRLF and lone CR all end a line; a byte-order mark at the start of a file is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.manifests import LINE_PATTERN
from cairn.operators.sequence import running_total


def read_manifest_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Every line with ``file_path``, ``file_name``, ``written_at`` (file time) and 1-based ``line_no``."""
    raw = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_in_split"),
    )
    # Line numbers are a running count per file in split order. The count is range-partitioned,
    # so a manifest of any length is numbered by many tasks, not one.
    numbered = running_total(raw.withColumn("_one", F.lit(1)), ["file_path"], ["block_start", "row_in_split"], "_one", "line_no")
    lines = numbered.withColumn("line_no", F.col("line_no").cast("int"))
    line = F.when(F.col("line_no") == 1, F.regexp_replace("value", "^\ufeff", "")).otherwise(F.col("value"))
    return lines.select("file_path", "file_name", "written_at", "line_no", line.alias("line"))


def read_manifests(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Parsed manifest rows ``set_name, file_name, written_at, line_no, hash_func, hash, path``.

    The set is the name of the folder holding the file. Blank lines are skipped and lines
    without a path are left out; when a path repeats within a file, the last line wins.
    """
    lines = read_manifest_lines(spark, paths).filter(~F.col("line").rlike(r"^[ \t]*$"))
    parsed = lines.select(
        F.regexp_extract("file_path", r"([^/]+)/[^/]+$", 1).alias("set_name"),
        "file_path",
        "file_name",
        "written_at",
        "line_no",
        F.regexp_extract("line", LINE_PATTERN, 1).alias("hash_func"),
        F.regexp_extract("line", LINE_PATTERN, 2).alias("hash"),
        F.regexp_extract("line", LINE_PATTERN, 3).alias("path"),
    ).filter(F.col("path") != "")
    last = Window.partitionBy("file_path", "path").orderBy(F.desc("line_no"))
    kept = parsed.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1").drop("_rn")
    return kept.select("set_name", "file_name", "written_at", "line_no", "hash_func", "hash", "path")
