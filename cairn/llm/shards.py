"""Reproducible shuffle of a table into shards.

A row's number is its place in the stored table: the rows of the files before its own, in path
order, plus its place in its file. A keyed permutation of the row numbers gives each row its
place in the shuffle, and from that its shard and slot. No row moves to compute this, and anyone
who knows a row's number can compute where it went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.feistel import permute_below, whole_division
from cairn.operators.joins import broadcast_if_small


def assign_shards(stored: DataFrame, shards: int, key: str) -> DataFrame:
    """Each row of a stored table with its ``row_number``, ``shard`` and ``slot``.

    ``stored`` must be read straight from files (Parquet), because row numbers are places in
    files. The result has one column ``row`` that holds the input row as a struct, so no column
    name can clash, and the three new columns. Shard sizes differ by one row at most, and slots
    have no gaps. Null values, repeated rows and ties do not matter: only the place counts.
    An empty table gives an empty result. Rewriting the table into other files gives another
    shuffle; another ``key`` does too.
    """
    place = stored.metadataColumn("_metadata")
    rows = stored.select(F.struct("*").alias("row"), place["file_path"].alias("file"), place["row_index"].alias("index"))
    counts = stored.select(place["file_path"].alias("file")).groupBy("file").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = rows.join(broadcast_if_small(offsets), "file").select(
        "row", (F.col("offset") + F.col("index")).alias("row_number")
    )
    placed = numbered.withColumn("place", permute_below(F.col("row_number"), total, key))
    n = F.lit(shards).cast("long")
    return placed.select(
        "row", "row_number", (F.col("place") % n).cast("int").alias("shard"), whole_division(F.col("place"), n).alias("slot")
    )
