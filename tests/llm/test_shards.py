"""The permutation is one to one, and the shuffle fills shards evenly without gaps."""

import pytest
from pyspark.sql import functions as F

from cairn.llm import feistel, shards

from .conftest import table


@pytest.mark.parametrize("size", [1, 2, 3, 5, 7, 12, 100, 4097])
def test_permutation_is_one_to_one(spark, size):
    found = spark.range(size).select(feistel.permute_below(F.col("id"), size, "k").alias("p")).collect()
    assert sorted(r.p for r in found) == list(range(size))


def test_permutation_mixes(spark):
    rows = spark.range(5000).select("id", feistel.permute_below(F.col("id"), 5000, "k").alias("p"), feistel.permute_below(F.col("id"), 5000, "l").alias("q"))
    assert abs(rows.corr("id", "p")) < 0.06 and abs(rows.corr("p", "q")) < 0.06


def test_every_row_has_its_own_place(spark, odd_rows, tmp_path):
    docs = table(spark, odd_rows * 7).withColumn("shard", F.lit("a column of the same name"))
    docs.repartition(5).write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    placed = shards.assign_shards(stored, 4, "k").collect()
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == 63 and sorted(map(len, slots.values())) == [15, 16, 16, 16]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shards.assign_shards(stored, 4, "k").collect()
    assert sorted((r.row_number, r.shard, r.slot) for r in again) == sorted((r.row_number, r.shard, r.slot) for r in placed)


def test_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "docs"))
    assert shards.assign_shards(spark.read.parquet(str(tmp_path / "docs")), 4, "k").count() == 0
