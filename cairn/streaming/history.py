"""The history of the change feed: what every source's files held at the end of any past day.

A micro-batch adds, per path and UTC day, its own latest row of that day, and the bytes of those
rows. The latest of a day, month or the whole past is a maximum over such rows, so it does not matter how
the stream is cut, in which order rows arrive, or whether some arrive twice: the stream needs no
state, and a late row corrects its day and all later ones when the history is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cairn.functions.text import utc_date
from cairn.operators.joins import broadcast_if_small

PERIODS = ("day", "month")
ROWS_SCHEMA = "source string, path string, day date, seq long, feed_id long, content_sha256 string, size long, batch int"
CONTENTS_SCHEMA = "content_sha256 string, content binary, batch int"


def _record_batch(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write one micro-batch to its own folders; a repeated batch replaces what it wrote before."""
    spark = batch.sparkSession
    upsert = F.col("op") == "upsert"
    usable = batch.filter((upsert & F.col("content").isNotNull()) | (F.col("op") == "delete")).select(
        "source",
        "path",
        utc_date(F.col("emitted_at")).alias("day"),
        "seq",
        "feed_id",
        F.when(upsert, F.sha2("content", 256)).alias("content_sha256"),
        F.when(upsert, F.octet_length("content").cast("bigint")).alias("size"),
    )
    latest = usable.filter("day is not null").groupBy("source", "path", "day").agg(
        F.max(F.struct("seq", "feed_id", "content_sha256", "size")).alias("r")
    )
    latest.select("source", "path", "day", "r.*").write.mode("overwrite").parquet(f"{store}/rows/batch={batch_id}")
    # Only now do bytes move: those of one row for each content that the batch's rows end at.
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{store}/rows/batch={batch_id}")
    needed = rows.filter("content_sha256 is not null").groupBy("content_sha256").agg(F.min("feed_id").alias("feed_id"))
    contents = batch.select("feed_id", "content").join(broadcast_if_small(needed), "feed_id").dropDuplicates(["feed_id"])
    contents.select("content_sha256", "content").write.mode("overwrite").parquet(f"{store}/contents/batch={batch_id}")


def record_history(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that adds the feed to the history in ``store``.

    Rows that are neither a delete nor an upsert with content are passed over, and so are rows without
    an emission time. A restart from ``checkpoint`` continues after the last finished batch.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: _record_batch(batch, batch_id, store)
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_history(spark: SparkSession, store: str, period: str = "day") -> DataFrame:
    """One row per path and period (``day`` or ``month``, UTC) that ends with other bytes than the one before."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}")
    start = F.trunc("day", "month") if period == "month" else F.col("day")
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{store}/rows").withColumn("period_start", start)
    latest = rows.groupBy("source", "path", "period_start").agg(F.max(F.struct("seq", "feed_id", "content_sha256", "size")).alias("r"))
    path = Window.partitionBy("source", "path").orderBy("period_start")
    state = latest.withColumn("r", F.max("r").over(path.rowsBetween(Window.unboundedPreceding, 0)))
    state = state.select("source", "path", "period_start", "r.size", "r.content_sha256")
    state = state.withColumn("_before", F.lag("content_sha256").over(path))
    changed = state.filter(~F.col("content_sha256").eqNullSafe(F.col("_before")))
    return changed.select("source", "path", "period_start", F.col("content_sha256").isNull().alias("deleted"), "size", "content_sha256")


def restore_day(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """``(source, path, content_sha256, content)`` of every file that existed at the end of ``day``."""
    past = read_history(spark, store).filter(F.col("period_start") <= F.lit(day))
    latest = past.groupBy("source", "path").agg(F.max_by(F.struct("deleted", "content_sha256"), "period_start").alias("r"))
    files = latest.filter("not r.deleted").select("source", "path", "r.content_sha256")
    # Several batches may have stored a content; the first copy is read.
    contents = spark.read.schema(CONTENTS_SCHEMA).parquet(f"{store}/contents")
    first = contents.groupBy("content_sha256").agg(F.min("batch").alias("batch"))
    chosen = files.select("content_sha256").distinct().join(first, "content_sha256")
    return files.join(contents.join(chosen, ["content_sha256", "batch"]).drop("batch"), "content_sha256")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

MONTHLY_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (feed_id) feed_id, source, path, seq,
         CAST(date_trunc('month', emitted_at AT TIME ZONE 'UTC') AS DATE) AS period_start,
         CASE WHEN op = 'upsert' THEN sha256(content) END AS h, CASE WHEN op = 'upsert' THEN octet_length(content) END AS size
  FROM change_feed WHERE op = 'delete' OR (op = 'upsert' AND content IS NOT NULL)
),
p AS (SELECT DISTINCT source, path, period_start FROM d),
s AS (
  SELECT p.source, p.path, p.period_start, d.h, d.size,
         row_number() OVER (PARTITION BY p.source, p.path, p.period_start ORDER BY d.seq DESC, d.feed_id DESC) AS newest
  FROM p JOIN d ON d.source = p.source AND d.path = p.path AND d.period_start <= p.period_start
),
c AS (SELECT *, lag(h) OVER (PARTITION BY source, path ORDER BY period_start) AS before FROM s WHERE newest = 1)
SELECT source, path, period_start, h IS NULL AS deleted, CAST(size AS BIGINT) AS size, h AS content_sha256
FROM c WHERE h IS DISTINCT FROM before
"""
