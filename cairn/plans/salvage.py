"""Look for the bytes of lost files in every other store and scan.

Copies are found by content hash; paths play no part, so moved and renamed files count. All hashes
are computed where the bytes lie, and only those that some lost file has travel on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators import payloads, vault
from cairn.operators.joins import broadcast_if_small
from cairn.session import fresh_dir

KINDS = ["object", "scan", "vault"]  # in the order in which a copy is taken


def find_copies(hashes: DataFrame, objects: DataFrame, file_scans: DataFrame, journal: DataFrame, chunks: DataFrame) -> DataFrame:
    """Every whole copy of the contents in ``hashes(hash)``: ``hash, kind`` and where it lies.

    ``journal`` and ``chunks`` are those of committed versions. Rows of one scan entry are one copy.
    """
    wanted = broadcast_if_small(hashes.select("hash").distinct())

    def of_kind(found: DataFrame, kind: str) -> DataFrame:
        return found.join(wanted, "hash", "left_semi").withColumn("kind", F.lit(KINDS.index(kind)))

    decoded = payloads.decompress_objects(objects).filter("status = 'ok'")
    stored = decoded.select(F.col("content_sha256").alias("hash"), F.col("object_id").alias("id"))
    scanned = file_scans.filter("not is_dir and content is not null").select(F.sha2("content", 256).alias("hash"), F.col("entry_id").alias("id"))
    keys = ["vault_id", "version", "path"]
    entries = journal.filter(~F.col("deleted")).select(*keys, "recipe")
    rebuilt = vault.restore_digests(entries, vault.check_chunks(chunks, keep_data=True), keys).filter("status = 'ok'")
    kept = rebuilt.select(F.col("content_sha256").alias("hash"), F.col("vault_id").alias("id"), "version", "path")
    return (
        of_kind(stored, "object")
        .unionByName(of_kind(scanned, "scan").dropDuplicates(["id"]), allowMissingColumns=True)
        .unionByName(of_kind(kept, "vault"), allowMissingColumns=True)
    )


def _contents(chosen: DataFrame, objects: DataFrame, file_scans: DataFrame, journal: DataFrame, chunks: DataFrame) -> DataFrame:
    """``(hash, content)`` from the copy chosen for each hash."""

    def of_kind(kind: str, *names: str) -> DataFrame:
        rows = chosen.filter(F.col("kind") == KINDS.index(kind))
        return broadcast_if_small(rows.select("hash", F.col("id").alias(names[0]), *names[1:]))

    from_objects = payloads.transcode_objects(objects.join(of_kind("object", "object_id"), "object_id", "left_semi"), "store")
    from_scans = file_scans.select("entry_id", "content").join(of_kind("scan", "entry_id"), "entry_id").dropDuplicates(["entry_id"])
    entries = journal.join(of_kind("vault", "vault_id", "version", "path"), ["vault_id", "version", "path"])
    entries = entries.select("vault_id", F.col("hash").alias("path"), "recipe")
    needed = entries.select("vault_id", F.explode("recipe").alias("chunk_hash")).distinct()
    checked = vault.check_chunks(chunks.join(needed, ["vault_id", "chunk_hash"], "left_semi"), keep_data=True)
    from_vaults = vault.rebuild_files(entries, checked)
    return (
        from_objects.select(F.col("content_sha256").alias("hash"), F.col("payload").alias("content"))
        .unionByName(from_scans.select("hash", "content"))
        .unionByName(from_vaults.select(F.col("path").alias("hash"), "content"))
    )


def salvage(lost: DataFrame, objects: DataFrame, file_scans: DataFrame, journal: DataFrame, chunks: DataFrame, target: str) -> DataFrame:
    """Count the copies of each file in ``lost(manifest_id, path, status, hash)`` and save its bytes.

    Writes ``(hash, content)`` to ``<target>/contents``, once per distinct hash that any store or scan
    still holds. Returns ``lost`` with ``object_copies``, ``scan_copies``, ``vault_copies`` and
    ``salvageable``.
    """
    spark, staged = lost.sparkSession, fresh_dir(lost.sparkSession, "salvage")

    def land(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{staged}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{staged}/{name}")

    lost = land(lost.select("manifest_id", "path", "status", "hash"), "lost")
    copies = land(find_copies(lost, objects, file_scans, journal, chunks), "copies")
    chosen = copies.groupBy("hash").agg(F.min(F.struct("kind", "id", "version", "path")).alias("c")).select("hash", "c.*")
    _contents(land(chosen, "chosen"), objects, file_scans, journal, chunks).write.parquet(f"{target}/contents")

    names = [f"{kind}_copies" for kind in KINDS]
    counts = copies.groupBy("hash").agg(*[F.count_if(F.col("kind") == k).alias(name) for k, name in enumerate(names)])
    found = lost.join(counts, "hash", "left").fillna(0, names)
    return found.select("manifest_id", "path", "status", "hash", *names, (F.greatest(*names) > 0).alias("salvageable"))
