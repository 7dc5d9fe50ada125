"""Stores that hold the same data: merged into one, or kept equal as a copy elsewhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import vault
from cairn.plans.journal import read_store
from cairn.session import fresh_dir

Store = tuple[DataFrame, DataFrame, DataFrame]  # commits, journal, chunks


def write_store(tables: Store, target: str) -> Store:
    """Write a store to a new location, its commits last, and read it from there."""
    spark = tables[0].sparkSession
    names = ["vault_commits", "vault_journal", "vault_chunks"]
    for name, rows in reversed(list(zip(names, tables))):
        rows.write.parquet(f"{target}/{name}")
    return tuple(spark.read.schema(rows.schema).parquet(f"{target}/{name}") for name, rows in zip(names, tables))


# --- merging ------------------------------------------------------------------------------------


def merge_stores(spark: SparkSession, stores: Sequence[str], target: str) -> DataFrame:
    """Merge journal stores into one at ``target`` that holds each chunk once.

    Every tree keeps its versions, commit times and paths, under its own ``vault_id``. Chunks have no
    tree any more. Stores may overlap, or be merged ones: what one brings again adds nothing, and
    their order changes nothing. Returns one row per tree: its ``versions``, the bytes of the distinct
    chunks it names, and the part of them that another tree names too. The totals before and
    after are written to ``<target>/totals``.
    """
    read = [read_merged(spark, s) if _is_merged(spark, s) else read_store(spark, s) for s in stores]
    commits, journal, chunks = (_union(tables) for tables in zip(*read))
    # The copy that is kept is chosen from narrow rows; then only its bytes move.
    first = chunks.groupBy("chunk_hash").agg(F.min("vault_id").alias("vault_id"))
    once = chunks.join(first, ["vault_id", "chunk_hash"]).dropDuplicates(["chunk_hash"]).select("chunk_hash", "size", "codec", "data")
    merged = write_store(
        (commits.dropDuplicates(["vault_id", "version"]), journal.dropDuplicates(["vault_id", "version", "path"]), once), target
    )
    stored = F.count(F.lit(1)).alias("chunks"), F.sum(F.octet_length("data")).alias("stored_bytes")
    totals = chunks.agg(F.lit("before").alias("state"), *stored).unionByName(merged[2].agg(F.lit("after").alias("state"), *stored))
    totals.write.parquet(f"{target}/totals")
    return shared_bytes(*merged)


def _union(tables: Sequence[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


def _is_merged(spark: SparkSession, store: str) -> bool:
    return "vault_id" not in spark.read.parquet(f"{store}/vault_chunks").columns


def _named(journal: DataFrame) -> DataFrame:
    return journal.select("vault_id", F.explode("recipe").alias("chunk_hash")).distinct()


def read_merged(spark: SparkSession, store: str) -> Store:
    """A merged store as the vault operators take it: each tree's journal with the chunks it names."""
    commits, journal, chunks = (spark.read.parquet(f"{store}/{n}") for n in ("vault_commits", "vault_journal", "vault_chunks"))
    return commits, journal, _named(journal).join(chunks, "chunk_hash").withColumn("block_id", F.lit(0).cast("bigint"))


def shared_bytes(commits: DataFrame, journal: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per tree with a committed version: versions, bytes of its distinct chunks, and those not its alone."""
    named = _named(journal)
    trees = named.groupBy("chunk_hash").agg(F.count(F.lit(1)).alias("trees"))
    sized = named.join(trees.join(chunks.select("chunk_hash", "size"), "chunk_hash"), "chunk_hash")
    shared = F.when(F.col("trees") > 1, F.col("size")).otherwise(0)
    sums = sized.groupBy("vault_id").agg(F.sum("size").alias("chunk_bytes"), F.sum(shared).cast("bigint").alias("shared_bytes"))
    versions = commits.groupBy("vault_id", "host", "root").agg(F.count(F.lit(1)).alias("versions"))
    return versions.join(sums, "vault_id", "left").fillna(0).select("host", "root", "versions", "chunk_bytes", "shared_bytes")


# --- copies elsewhere ---------------------------------------------------------------------------


def _replaced(chunks: DataFrame, other: DataFrame, wanted: DataFrame) -> DataFrame:
    """``chunks`` with the wanted ones taken from ``other``."""
    keys = ["vault_id", "chunk_hash"]
    return chunks.join(wanted, keys, "left_anti").unionByName(other.join(wanted, keys, "left_semi"))


def sync_copy(local: Store, copy: Store, target: str) -> tuple[DataFrame, Store, Store]:
    """Bring a copy of a store up to date and heal damaged chunks on either side from the other.

    Only chunks that the copy lacks or holds damaged are taken from the store, and only those damaged
    in the store from the copy; a damaged one never replaces a good one. Chunks that are good on
    neither side stay as the store has them, so that a later copy can still heal them. Both sides are
    written below ``target``, commits last. Returns ``(vault_id, chunk_hash, action, size)`` for all
    chunks that were not good on both sides, and the two stores.
    """
    spark = local[0].sparkSession
    needs = vault.compare_copies(vault.check_chunks(local[2]), vault.check_chunks(copy[2])).filter("action is not null")
    work = fresh_dir(spark, "compared-copies")
    needs.write.parquet(work)
    needs = spark.read.parquet(work)
    keys = needs.select("vault_id", "chunk_hash", "action")
    healed, sent = (keys.filter(F.col("action").isin(*a)).drop("action") for a in (["healed"], ["sent", "lost"]))
    local_after = write_store((*local[:2], _replaced(local[2], copy[2], healed)), f"{target}/store")
    copy_after = write_store((*local[:2], _replaced(copy[2], local[2], sent)), f"{target}/copy")
    return needs, local_after, copy_after
