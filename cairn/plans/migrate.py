"""Move legacy backup sets into deduplicating vaults, one version per manifest.

Each set gets a vault of its own. What a version stores is decided from hashes alone: a file that
restores whole is an entry if its content differs from the path's last one. Only then are bytes read,
once per distinct content however many sets, paths and versions hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators import chunks, manifests, payloads
from cairn.operators.joins import broadcast_if_small
from cairn.operators.sequence import running_total
from cairn.plans import backup_sets
from cairn.plans.journal import CHUNKS_SCHEMA, encode_chunks
from cairn.session import fresh_dir

SECOND = 1_000_000  # microseconds


def _commits(order: DataFrame) -> DataFrame:
    """One version per manifest, with commit times at least a second apart."""
    past = Window.partitionBy("set_name").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.unix_micros("written_at") - F.col("ordinal") * SECOND).over(past)
    return order.withColumn("committed_at", F.timestamp_micros(latest + F.col("ordinal") * SECOND))


def migrate_backup_sets(manifest_files: DataFrame, objects: DataFrame, store: str, n: int = 0, block_size: int = 16 << 20) -> DataFrame:
    """Write every backup set with SHA-256 manifests as a vault to ``store``; returns totals per version.

    ``store`` then holds ``vault_chunks``, ``vault_journal`` and, written last, ``vault_commits`` in the
    layout that the vault jobs read, and ``lost_files`` with every listed file that no stored copy gives
    back, its version and the reason. A lost file leaves an earlier entry of its path as it was, and so
    does a manifest that does not list the path. Dates and modes are null: manifests have none.
    """
    spark, staged = objects.sparkSession, fresh_dir(objects.sparkSession, "migration")

    def land(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{staged}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{staged}/{name}")

    rows = land(manifests.import_manifests(manifest_files).filter("hash_func = 'sha256'"), "rows")
    order = manifests.manifest_order(manifest_files).select("manifest_id", "set_name", "ordinal")
    order = order.join(rows.select("set_name").distinct(), "set_name", "left_semi")
    order = order.join(manifest_files.select("manifest_id", "host", "written_at"), "manifest_id")
    # A vault belongs to one tree; a set that several hosts wrote is named after the first.
    order = order.withColumn("host", F.min("host").over(Window.partitionBy("set_name"))).withColumn("vault_id", F.xxhash64("set_name"))
    order = land(order, "order")

    decoded = land(payloads.decompress_objects(objects), "decoded")
    places = order.select("manifest_id", "set_name", "ordinal", "vault_id", "host")
    files = land(backup_sets.restore_backup_set(rows, objects, decoded, order).join(places, "manifest_id"), "files")
    history = Window.partitionBy("set_name", "path").orderBy("ordinal")
    whole = files.filter("status = 'ok'").withColumn("_before", F.lag("content_sha256").over(history))
    entries = land(whole.filter(~F.col("content_sha256").eqNullSafe(F.col("_before"))), "entries")

    # Bytes: one object for each distinct content.
    wanted = entries.select("content_sha256").distinct()
    sources = decoded.filter("status = 'ok'").join(wanted, "content_sha256", "left_semi")
    sources = land(sources.groupBy("content_sha256").agg(F.min("object_id").alias("object_id")).select("object_id"), "sources")
    contents = payloads.transcode_objects(objects.join(broadcast_if_small(sources), "object_id", "left_semi"), "store")
    contents = contents.select(F.col("object_id").alias("run_id"), F.col("content_sha256").alias("path"), F.col("payload").alias("content"))
    pieces = chunks.chunk_content(contents, n, with_data=True).withColumnRenamed("path", "content_sha256")
    pieces = land(pieces.select("content_sha256", "seq", "size", "chunk_hash", "data"), "pieces")

    # A vault keeps each chunk once, from the version that needs it first.
    first_use = entries.groupBy("vault_id", "host", "set_name", "content_sha256").agg(F.min("ordinal").alias("version"))
    placed = first_use.join(pieces.drop("data"), "content_sha256")
    firsts = placed.groupBy("vault_id", "host", "set_name", "chunk_hash").agg(
        F.min(F.struct("version", "content_sha256", "seq", "size")).alias("f")
    )
    firsts = firsts.select("vault_id", "host", F.col("set_name").alias("root"), "chunk_hash", "f.*")
    laid = land(running_total(firsts, ["vault_id"], ["version", "content_sha256", "seq"], "size", "_start", inclusive=False), "laid")
    stored = laid.join(pieces.select("content_sha256", "seq", "data"), ["content_sha256", "seq"]).select(
        "vault_id", "host", "root", "chunk_hash", "size", F.col("version").cast("bigint").alias("first_version"),
        F.floor(F.col("_start") / block_size).alias("block_id"), (F.col("_start") % block_size).alias("position"), "data",
    )
    stored.mapInArrow(encode_chunks, CHUNKS_SCHEMA.removesuffix(", batch int")).write.parquet(f"{store}/vault_chunks.parquet")

    recipes = pieces.groupBy("content_sha256").agg(F.sort_array(F.collect_list(F.struct("seq", "chunk_hash"))).alias("r"))
    listed = entries.join(recipes, "content_sha256", "left").select(
        "vault_id", "host", F.col("set_name").alias("root"), F.col("ordinal").cast("bigint").alias("version"), "path",
        F.lit(False).alias("deleted"), F.lit(None).cast("timestamp").alias("mtime"), "size", F.lit(None).cast("int").alias("mode"),
        F.coalesce(F.col("r.chunk_hash"), F.array().cast("array<string>")).alias("recipe"), F.col("manifest_id").alias("source_run_id"),
    )
    listed.write.parquet(f"{store}/vault_journal.parquet")
    lost = files.filter("status <> 'ok'").select("set_name", F.col("ordinal").alias("version"), "manifest_id", "path", F.col("status").alias("reason"))
    lost.write.parquet(f"{store}/lost_files")
    commits = _commits(order).select(
        "vault_id", "host", F.col("set_name").alias("root"), F.col("ordinal").cast("bigint").alias("version"), "manifest_id", "committed_at"
    )
    commits.write.parquet(f"{store}/vault_commits.parquet")
    return _totals(order, entries, spark.read.schema(lost.schema).parquet(f"{store}/lost_files"), laid)


def _totals(order: DataFrame, entries: DataFrame, lost: DataFrame, chunks_laid: DataFrame) -> DataFrame:
    keys = ["set_name", "ordinal"]
    added = entries.groupBy(*keys).agg(F.count("*").alias("stored_files"), F.count_if(F.col("_before").isNull()).alias("_new_paths"))
    missing = lost.groupBy("set_name", F.col("version").alias("ordinal")).agg(F.count("*").alias("lost_files"))
    new_bytes = chunks_laid.groupBy(F.col("root").alias("set_name"), F.col("version").alias("ordinal")).agg(F.sum("size").alias("new_chunk_bytes"))
    all_of = order.select(*keys, "manifest_id")
    for part in (added, missing, new_bytes):
        all_of = all_of.join(part, keys, "left")
    all_of = all_of.fillna(0, ["stored_files", "_new_paths", "lost_files", "new_chunk_bytes"])
    past = Window.partitionBy("set_name").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, 0)
    return all_of.select(
        "set_name", F.col("ordinal").cast("bigint").alias("version"), "manifest_id", "stored_files", "lost_files",
        F.sum("_new_paths").over(past).alias("live_files"), "new_chunk_bytes",
    )
