"""Payload jobs: encode, decode, transcode and re-key stored bytes.

Codecs are library codecs run per value inside ``mapInArrow`` (Arrow batches, one Python
worker per task); everything around them (routing, joins, hashing of raw input) stays in the
JVM. A bad payload is reported in its own row and never fails the task. Encryption is Spark's
built-in AES-GCM, keyed through a one-row join so the key never appears as a literal.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import codecs
from cairn.functions.paths import route_codec_of
from cairn.session import many_tasks, ship_package

DECODED_SCHEMA = "object_id long, status string, size long, content_sha256 string, error string"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` when the input has fewer partitions than the cluster has cores.

    Large inputs already arrive in many splits and are left alone (no extra shuffle of bytes);
    a small table stored as one row group would otherwise run its Python stage in one task.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def _decode_batches(batches):
    for batch in batches:
        ids = batch.column("object_id").to_pylist()
        cods = batch.column("codec").to_pylist()
        pays = batch.column("payload").to_pylist()
        status, sizes, shas, errors = [], [], [], []
        for codec, payload in zip(cods, pays):
            try:
                if payload is None:
                    raise codecs.DecodeError("no payload")
                n, digest = codecs.decoded_digest(codec, payload)
                status.append("ok")
                sizes.append(n)
                shas.append(digest)
                errors.append(None)
            except codecs.DecodeError as exc:
                status.append("decode_error")
                sizes.append(None)
                shas.append(None)
                errors.append(str(exc)[:200])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(status, pa.string()),
                pa.array(sizes, pa.int64()),
                pa.array(shas, pa.string()),
                pa.array(errors, pa.string()),
            ],
            names=["object_id", "status", "size", "content_sha256", "error"],
        )


def decompress_objects(objects: DataFrame) -> DataFrame:
    """Per object: ok or decode_error, decoded size and SHA-256 (streamed, never held whole)."""
    ship_package(objects.sparkSession)
    src = spread(objects.select("object_id", "codec", "payload"), "object_id")
    return src.mapInArrow(_decode_batches, DECODED_SCHEMA)


ENCODED_SCHEMA = (
    "run_id long, path string, route string, codec string, raw_size long, raw_sha256 string, "
    "stored_size long, error string, payload binary"
)


def _encode_factory(verify: bool, preset: int):
    def run(batches):
        for batch in batches:
            cols = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            out_codec, out_size, out_err, out_payload = [], [], [], []
            for want, content, raw_sha in zip(cols["want_codec"], cols["content"], cols["raw_sha256"]):
                codec, err = want, None
                try:
                    payload = codecs.encode(want, content, preset)
                    if verify and want != "store":
                        n, digest = codecs.decoded_digest(want, payload)
                        if n != len(content) or digest != raw_sha:
                            raise codecs.DecodeError("round trip changed the bytes")
                except Exception as exc:  # any codec failure keeps the raw bytes
                    codec, err, payload = "store", f"{want} failed: {exc}"[:200], bytes(content)
                out_codec.append(codec)
                out_size.append(len(payload))
                out_err.append(err)
                out_payload.append(payload)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cols["run_id"], pa.int64()),
                    pa.array(cols["path"], pa.string()),
                    pa.array(cols["route"], pa.string()),
                    pa.array(out_codec, pa.string()),
                    pa.array(cols["raw_size"], pa.int64()),
                    pa.array(cols["raw_sha256"], pa.string()),
                    pa.array(out_size, pa.int64()),
                    pa.array(out_err, pa.string()),
                    pa.array(out_payload, pa.binary()),
                ],
                names=["run_id", "path", "route", "codec", "raw_size", "raw_sha256", "stored_size", "error", "payload"],
            )

    return run


def compress_objects(files: DataFrame, verify: bool = True, preset: int = 6, deal_by: Sequence[str] = ()) -> DataFrame:
    """Encode files by route (generic, container: lzma; jpeg, audio: store).

    Input needs ``run_id, path, route, content``. A payload is kept only if it decodes to the
    same size and SHA-256 (with ``verify``); otherwise the raw bytes are stored with an error.
    With ``deal_by``, files are dealt to many tasks by these columns, as encoding takes far longer than
    moving the bytes.
    """
    ship_package(files.sparkSession)
    dealt = files.repartition(many_tasks(files.sparkSession), *deal_by) if deal_by else files
    src = dealt.select(
        "run_id",
        "path",
        "route",
        route_codec_of("route").alias("want_codec"),
        F.octet_length("content").cast("bigint").alias("raw_size"),
        F.sha2("content", 256).alias("raw_sha256"),
        "content",
    )
    return (src if deal_by else spread(src, "run_id", "path")).mapInArrow(_encode_factory(verify, preset), ENCODED_SCHEMA)


TRANSCODED_SCHEMA = "object_id long, codec string, content_sha256 string, status string, error string, payload binary"


def _transcode_factory(target: str, preset: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("object_id").to_pylist()
            cods = batch.column("codec").to_pylist()
            pays = batch.column("payload").to_pylist()
            o_codec, o_sha, o_status, o_err, o_pay = [], [], [], [], []
            for codec, payload in zip(cods, pays):
                try:
                    raw = codecs.decode(codec, payload)
                except codecs.DecodeError as exc:
                    o_codec.append(codec)
                    o_sha.append(None)
                    o_status.append("decode_error")
                    o_err.append(str(exc)[:200])
                    o_pay.append(payload)
                    continue
                if codec == target:
                    new, status = payload, "unchanged"
                else:
                    new, status = codecs.encode(target, raw, preset), "transcoded"
                # Hash what the new payload decodes to, so the check covers the written bytes.
                _, digest = codecs.decoded_digest(target, new)
                o_codec.append(target)
                o_sha.append(digest)
                o_status.append(status)
                o_err.append(None)
                o_pay.append(new)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(o_codec, pa.string()),
                    pa.array(o_sha, pa.string()),
                    pa.array(o_status, pa.string()),
                    pa.array(o_err, pa.string()),
                    pa.array(o_pay, pa.binary()),
                ],
                names=["object_id", "codec", "content_sha256", "status", "error", "payload"],
            )

    return run


def transcode_objects(objects: DataFrame, target: str = "bz2", preset: int = 6) -> DataFrame:
    """Move payloads to ``target`` (store, zlib, bz2 or lzma) keeping decoded bytes identical."""
    if target not in codecs.CODECS:
        raise ValueError(f"unknown codec {target!r}")
    ship_package(objects.sparkSession)
    src = spread(objects.select("object_id", "codec", "payload"), "object_id")
    return src.mapInArrow(_transcode_factory(target, preset), TRANSCODED_SCHEMA)


# --- encryption -------------------------------------------------------------------------------

SCRYPT_N, SCRYPT_R, SCRYPT_P, KEY_BYTES, SALT_BYTES = 16384, 8, 1, 32, 32


def derive_key(password: str, salt: bytes) -> bytes:
    """AES-256 key: scrypt of SHA-256 of the password with the store's salt (N 16384, r 8, p 1)."""
    pw = hashlib.sha256(password.encode("utf-8")).digest()
    return hashlib.scrypt(pw, salt=salt, n=SCRYPT_N, r=SCRYPT_R, p=SCRYPT_P, dklen=KEY_BYTES, maxmem=64 << 20)


def new_salt() -> bytes:
    return os.urandom(SALT_BYTES)


def key_frame(spark: SparkSession, key: bytes, name: str) -> DataFrame:
    """A one-row frame holding a key, joined in on a constant so it never becomes a plan literal."""
    return spark.createDataFrame([(0, bytearray(key))], f"_key_join int, {name} binary")


def _with_key(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    if keys is None:
        return df
    # The key frame has one row, so the broadcast is bounded by construction. The join key is
    # computed from a column (always 0) rather than a literal, so the optimizer keeps a
    # broadcast hash join instead of turning it into a nested-loop join.
    keyed = df.withColumn("_key_join", (F.col("object_id") * 0).cast("int"))
    return keyed.join(F.broadcast(keys), "_key_join").drop("_key_join")


def rekey_payloads(objects: DataFrame, old_key: DataFrame | None, new_key: DataFrame | None) -> DataFrame:
    """Decrypt with the old key (if any) and encrypt with the new key (if any), AES-256-GCM.

    ``old_key`` / ``new_key`` are frames from :func:`key_frame` with columns ``old_key`` /
    ``new_key``. A payload the old key cannot open keeps its bytes and gets an ``error``.
    """
    df = _with_key(_with_key(objects, old_key), new_key)
    if old_key is not None:
        plain = F.try_aes_decrypt("payload", "old_key", F.lit("GCM"))
    else:
        plain = F.col("payload")
    df = df.withColumn("_plain", plain)
    error = F.when(F.col("_plain").isNull(), F.lit("cannot decrypt with the old key")) if old_key is not None else F.lit(None)
    if new_key is not None:
        sealed = F.aes_encrypt("_plain", "new_key", F.lit("GCM"))
    else:
        sealed = F.col("_plain")
    df = df.withColumn("error", error.cast("string"))
    df = df.withColumn("payload", F.when(F.col("error").isNull(), sealed).otherwise(F.col("payload")))
    df = df.withColumn("encrypted", F.lit(new_key is not None) & F.col("error").isNull())
    return df.drop("_plain", "old_key")
