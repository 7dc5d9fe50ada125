"""Restore backed-up runs from their store: each file from the run that last stored its bytes.

An incremental run stores only new and changed files, so the bytes of an unchanged file lie in an
earlier run of its tree. Which one, a window over the path's own manifest rows tells. Every stored
object is decoded once, in pieces, however many runs need it, and no file is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import codecs
from cairn.operators.assemble import ordered_digest
from cairn.operators.payloads import spread
from cairn.plans import backup, export
from cairn.session import fresh_dir, ship_package

PIECES_SCHEMA = "source_run_id long, path string, seq long, good boolean, data binary"
PIECE_BYTES = 4 << 20


def _decode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The decoded bytes of each object in order; a bad one ends with a piece that is not good."""
    schema = pa.schema([("source_run_id", pa.int64()), ("path", pa.string()), ("seq", pa.int64()), ("good", pa.bool_()), ("data", pa.binary())])

    def pieces(codec: str, payload: bytes | None) -> Iterator[tuple[bool, bytes | None]]:
        yield True, b""  # an empty file has a piece too
        try:
            if payload is None:
                raise codecs.DecodeError("no payload")
            for data in codecs.decode_chunks(codec, payload):
                for at in range(0, len(data), PIECE_BYTES):
                    yield True, data[at : at + PIECE_BYTES]
        except codecs.DecodeError:
            yield False, None

    for batch in batches:
        rows, size = [], 0
        for run_id, path, codec, payload in zip(*(c.to_pylist() for c in batch.columns)):
            for seq, (good, data) in enumerate(pieces(codec, payload)):
                rows.append((run_id, path, seq, good, data))
                size += len(data or b"")
                if size >= PIECE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def file_sources(manifests: DataFrame, reports: DataFrame) -> DataFrame:
    """Manifest rows of committed runs with ``source_run_id``, the run that stored the file's bytes."""
    rows = manifests.join(reports.select("run_id", "wave"), "run_id")
    past = Window.partitionBy("host", "root", "path").orderBy("wave").rowsBetween(Window.unboundedPreceding, 0)
    stored = F.when(F.col("status") != "same", F.col("run_id"))
    return rows.select("run_id", "path", "hash", F.last(stored, ignorenulls=True).over(past).alias("source_run_id"))


def restore_runs(spark: SparkSession, store: str, target: str | None = None) -> DataFrame:
    """Restore every file of every committed run of ``store``, and compare it with the manifest.

    ``status`` is ``missing`` if the file's object is gone, ``damaged`` if it does not decode to
    bytes with the manifest's hash, else ``ok`` with the size and SHA-256 of the rebuilt bytes. With
    ``target``, whole files are also written to ``target/<run_id>/``. Paths that would leave that
    folder are refused; the table ``<target>-report`` tells what was written.
    """
    ship_package(spark)
    work = fresh_dir(spark, "restore")
    manifests = spark.read.schema(backup.MANIFEST_SCHEMA).parquet(f"{store}/manifests")
    files = file_sources(manifests, backup.backup_reports(spark, store))
    objects = spark.read.schema(backup.OBJECTS_SCHEMA).parquet(f"{store}/objects")
    objects = spread(objects.select(F.col("run_id").alias("source_run_id"), "path", "codec", "payload"), "source_run_id", "path")
    objects.mapInArrow(_decode_pieces, PIECES_SCHEMA).write.parquet(f"{work}/pieces")
    pieces = spark.read.schema(PIECES_SCHEMA).parquet(f"{work}/pieces")

    found = ordered_digest(pieces, ["source_run_id", "path"], "seq", "data", good="good")
    checked = files.join(found, ["source_run_id", "path"], "left")
    whole = (F.col("bad_pieces") == 0) & (F.col("content_sha256") == F.col("hash"))
    status = F.when(F.col("bad_pieces").isNull(), "missing").when(whole, "ok").otherwise("damaged")
    checked.select(
        "run_id", "path", "source_run_id", status.alias("status"),
        F.when(whole, F.col("size")).alias("size"), F.when(whole, F.col("content_sha256")).alias("content_sha256"),
    ).write.parquet(f"{work}/files")
    restored = spark.read.parquet(f"{work}/files")
    if target is not None:
        wanted = restored.filter("status = 'ok'").select(F.col("run_id").alias("vault_id"), "path", "source_run_id")
        undated = F.lit(None).cast("timestamp").alias("mtime"), F.lit(None).cast("int").alias("mode")
        export.export_pieces(wanted.join(pieces, ["source_run_id", "path"]).select("*", *undated), target)
    return restored
