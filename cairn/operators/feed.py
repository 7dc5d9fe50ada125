"""Batch reports over the agents' change feed.

Each source has one busy log file that is appended to over and over, so a single
``(source, path)`` can hold a large share of the feed. Per-path aggregates are partial
aggregations; the per-path "highest seq already arrived" is a running max computed with
:func:`cairn.operators.sequence.running_total`, which never puts a whole path in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.sequence import running_total

FEED_SCHEMA = (
    "feed_id long, source string, path string, seq long, op string, content binary, "
    "emitted_at timestamp, arrived_at timestamp"
)


def distinct_feed(change_feed: DataFrame) -> DataFrame:
    """Replayed deliveries (same feed_id) counted once."""
    return change_feed.dropDuplicates(["feed_id"])


def late_feed_rows(feed: DataFrame) -> DataFrame:
    """Rows that arrived after a higher seq of the same path had already arrived."""
    rows = feed.select("feed_id", "source", "path", "seq", "arrived_at", "emitted_at")
    ranked = running_total(rows, ["source", "path"], ["arrived_at", "feed_id"], "seq", "newer_seq", how="max", inclusive=False)
    stale = ranked.filter(F.col("newer_seq") > F.col("seq"))
    delay = F.floor((F.unix_micros("arrived_at") - F.unix_micros("emitted_at")) / F.lit(1_000_000)).cast("bigint")
    return stale.select("feed_id", "source", "path", "seq", "arrived_at", "newer_seq", delay.alias("delay_seconds"))


def busiest_paths(feed: DataFrame, k: int = 10) -> DataFrame:
    """Per source, the ``k`` paths with most changes (ties by path), with distinct contents and bytes.

    Contents are hashed and measured map-side, so the replay dedup and the per-path aggregate
    shuffle narrow rows instead of file bytes. A busy path that holds a large share of the feed is
    a hot key, but both aggregates combine partially before the shuffle.
    """
    narrow = feed.select(
        "feed_id", "source", "path", F.sha2("content", 256).alias("content_sha256"), F.octet_length("content").alias("n_bytes")
    ).dropDuplicates(["feed_id"])
    per_path = narrow.groupBy("source", "path").agg(
        F.count(F.lit(1)).alias("changes"),
        F.countDistinct("content_sha256").alias("distinct_contents"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    order = Window.partitionBy("source").orderBy(F.desc("changes"), "path")
    top = per_path.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return top.select("source", F.col("rank").cast("int"), "path", "changes", "distinct_contents", "bytes")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

STALE_ROWS_SQL = """
WITH f AS (SELECT DISTINCT ON (feed_id) * FROM change_feed),
w AS (
  SELECT *, max(seq) OVER (PARTITION BY source, path ORDER BY arrived_at, feed_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seq
  FROM f
)
SELECT feed_id, source, path, seq, arrived_at, newer_seq,
       CAST(floor((epoch_us(arrived_at) - epoch_us(emitted_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM w WHERE newer_seq > seq
"""

BUSY_PATHS_SQL = """
WITH f AS (SELECT DISTINCT ON (feed_id) * FROM change_feed),
p AS (
  SELECT source, path, count(*) AS changes, count(DISTINCT content) AS distinct_contents,
         CAST(coalesce(sum(octet_length(content)), 0) AS BIGINT) AS bytes
  FROM f GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY changes DESC, path) AS rank FROM p)
SELECT source, CAST(rank AS INTEGER) AS rank, path, changes, distinct_contents, bytes FROM r WHERE rank <= 10
"""

LANDED_FEED_SQL = """
WITH f AS (SELECT DISTINCT ON (feed_id) * FROM change_feed)
SELECT feed_id, source, path, seq, op, CASE WHEN op = 'upsert' THEN CAST(octet_length(content) AS BIGINT) END AS size,
       CASE WHEN op = 'upsert' THEN sha256(content) END AS content_sha256, emitted_at, arrived_at,
       CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day
FROM f WHERE op IN ('upsert', 'delete') AND NOT (op = 'upsert' AND content IS NULL)
"""

FEED_CATALOG_SQL = """
WITH f AS (SELECT DISTINCT ON (feed_id) * FROM change_feed),
best AS (SELECT *, row_number() OVER (PARTITION BY source, path ORDER BY seq DESC, feed_id DESC) AS rn FROM f),
v AS (SELECT source, path, count(DISTINCT seq) AS versions FROM f GROUP BY ALL)
SELECT b.source, b.path, b.op, b.seq,
       CASE WHEN b.op = 'delete' THEN NULL ELSE sha256(b.content) END AS content_sha256,
       CASE WHEN b.op = 'delete' THEN NULL ELSE CAST(octet_length(b.content) AS BIGINT) END AS size,
       v.versions
FROM best b JOIN v USING (source, path) WHERE b.rn = 1
"""
