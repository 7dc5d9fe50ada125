"""Vaults encrypted under a password, each with a salt of its own.

Every row is sealed as a whole, chunk bytes apart, so the written copy shows neither paths nor contents
nor hashes, only which vault a row belongs to. ``vault_keys`` holds each vault's salt and a sealed proof
that tells a right password from a wrong one, even for a vault without data. Keys are derived in
tasks from salts that are read, and are never written or named in a plan.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import payloads, vault
from cairn.operators.joins import broadcast_if_small
from cairn.session import ship_package

FIELDS = {
    "vault_commits": "version bigint, committed_at timestamp",
    "vault_journal": "version bigint, path string, deleted boolean, mtime timestamp, size bigint, mode int, recipe array<string>",
    "vault_chunks": "chunk_hash string, size int, codec string, first_version bigint, block_id bigint, position bigint",
}
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
PROOF = b"opened"


def _new_salts(batches):
    for batch in batches:
        salts = [payloads.new_salt() for _ in range(batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(salts, pa.binary())], ["vault_id", "salt"])


def _keys(salts: DataFrame, password: str) -> DataFrame:
    """``salts`` with each vault's key, derived in the tasks."""
    ship_package(salts.sparkSession)

    def derive(batches):
        for batch in batches:
            keys = [payloads.derive_key(password, salt) for salt in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], ["vault_id", "salt", "key"])

    return salts.select("vault_id", "salt").mapInArrow(derive, "vault_id bigint, salt binary, key binary")


def seal_vaults(vault_commits: DataFrame, vault_journal: DataFrame, vault_chunks: DataFrame, password: str, target: str) -> None:
    """Write all vaults that have a commit to ``target``, encrypted under ``password``."""
    spark = vault_commits.sparkSession
    ship_package(spark)
    # Salts are random, so they are written before any key is derived from them.
    vault_commits.select("vault_id").distinct().mapInArrow(_new_salts, "vault_id bigint, salt binary").write.parquet(f"{target}/salts")
    keys = _keys(spark.read.parquet(f"{target}/salts"), password)
    keys.select("vault_id", "salt", F.aes_encrypt(F.lit(PROOF), "key").alias("proof")).write.parquet(f"{target}/vault_keys")
    keys = broadcast_if_small(keys.select("vault_id", "key"))
    for name, rows in zip(FIELDS, (vault_commits, vault_journal, vault_chunks)):
        columns = [field.split()[0] for field in FIELDS[name].split(", ")]
        text = F.to_json(F.struct(*columns), TIMES)
        sealed = [F.aes_encrypt(text.cast("binary"), "key").alias("sealed")]
        if name == "vault_chunks":
            sealed.append(F.aes_encrypt("data", "key").alias("sealed_data"))
        rows.join(keys, "vault_id").select("vault_id", *sealed).write.parquet(f"{target}/{name}")


def open_vaults(spark: SparkSession, folder: str, password: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(vaults, commits, journal, chunks) of a sealed copy.

    ``vaults`` tells for every vault whether ``password`` opened it; the tables hold the rows of those
    that it did. A wrong password is no error.
    """
    stored = spark.read.parquet(f"{folder}/vault_keys")
    keys = _keys(stored, password).join(stored.select("vault_id", "proof"), "vault_id")
    opened = F.coalesce(F.try_aes_decrypt("proof", "key") == F.lit(PROOF), F.lit(False))
    keys = keys.select("vault_id", "key", opened.alias("opened"))
    usable = broadcast_if_small(keys.filter("opened").select("vault_id", "key"))
    tables = []
    for name, fields in FIELDS.items():
        rows = spark.read.parquet(f"{folder}/{name}").join(usable, "vault_id")
        row = F.from_json(F.try_aes_decrypt("sealed", "key").cast("string"), fields, TIMES)
        data = [F.try_aes_decrypt("sealed_data", "key").alias("data")] if name == "vault_chunks" else []
        tables.append(rows.select("vault_id", row.alias("row"), *data).select("vault_id", "row.*", *[F.col("data") for _ in data]))
    return keys.select("vault_id", "opened"), *tables


def restore_totals(spark: SparkSession, folder: str, password: str) -> DataFrame:
    """Per sealed vault: whether it opened, and the files of its last version that restore whole.

    The counts are null for a vault that stays closed.
    """
    vaults, vault_commits, vault_journal, vault_chunks = open_vaults(spark, folder, password)
    commits = vault.commits_of(vault_commits)
    latest = vault.snapshot_rows(vault.journal_of(vault_journal, commits), commits)
    checked = vault.check_chunks(vault.chunks_of(vault_chunks), keep_data=True)
    restored = vault.restore_digests(latest.select("vault_id", "path", "recipe"), checked)
    totals = restored.groupBy("vault_id").agg(
        F.count("*").alias("files"), F.count_if(F.col("status") == "ok").alias("ok_files"), F.sum("size").alias("ok_bytes")
    )
    counts = [F.when(F.col("opened"), F.coalesce(name, F.lit(0))).cast("bigint").alias(name) for name in ("files", "ok_files", "ok_bytes")]
    return vaults.join(totals, "vault_id", "left").select("vault_id", "opened", *counts)
