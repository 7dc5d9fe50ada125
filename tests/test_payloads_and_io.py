"""Encoding, decoding, encryption, folder listing and export: round trips and planted faults."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile

from pyspark.sql import functions as F

from cairn.functions import codecs
from cairn.operators import payloads
from cairn.plans.export import export_files, export_pieces, safe_relative
from cairn.sources import scanner

FILES = [
    (1, "doc.txt", "generic", b"text that compresses " * 300),
    (1, "photo.jpg", "jpeg", b"\xff\xd8\xff\xe0" + os.urandom(500)),
    (1, "empty.bin", "generic", b""),
    (2, "box.zip", "container", os.urandom(2000)),
]


def test_compress_then_decompress_is_identity(spark):
    files = spark.createDataFrame(FILES, "run_id long, path string, route string, content binary")
    enc = payloads.compress_objects(files).withColumn("object_id", F.monotonically_increasing_id())
    rows = {r.path: r for r in enc.collect()}
    assert rows["doc.txt"].codec == "lzma" and rows["doc.txt"].stored_size < rows["doc.txt"].raw_size
    assert rows["photo.jpg"].codec == "store"
    dec = {r.object_id: r for r in payloads.decompress_objects(enc).collect()}
    for r in rows.values():
        d = dec[r.object_id]
        assert d.status == "ok" and d.size == r.raw_size and d.content_sha256 == r.raw_sha256


def test_damaged_payloads_are_named_not_fatal(spark):
    good = codecs.encode("lzma", b"payload " * 100)
    objects = spark.createDataFrame(
        [
            (1, "lzma", good),
            (2, "lzma", good[: len(good) // 2]),  # truncated
            (3, "zlib", good),  # wrong codec
            (4, "bz2", b"BZh9 not really"),  # garbage
            (5, "store", b""),
        ],
        "object_id long, codec string, payload binary",
    )
    got = {r.object_id: r.status for r in payloads.decompress_objects(objects).collect()}
    assert got == {1: "ok", 2: "decode_error", 3: "decode_error", 4: "decode_error", 5: "ok"}


def test_transcode_keeps_decoded_bytes(spark):
    raw = b"some bytes to move between codecs " * 50
    objects = spark.createDataFrame([(1, "lzma", codecs.encode("lzma", raw)), (2, "store", raw)], "object_id long, codec string, payload binary")
    out = {r.object_id: r for r in payloads.transcode_objects(objects, "bz2").collect()}
    for r in out.values():
        assert r.codec == "bz2"
        assert codecs.decode("bz2", bytes(r.payload)) == raw
        assert r.content_sha256 == hashlib.sha256(raw).hexdigest()


def test_rekey_round_trip_and_wrong_key(spark):
    salt = payloads.new_salt()
    k1 = payloads.derive_key("first password", salt)
    k2 = payloads.derive_key("second password", salt)
    objects = spark.createDataFrame([(1, b"secret one"), (2, b"")], "object_id long, payload binary")
    sealed = payloads.rekey_payloads(objects, None, payloads.key_frame(spark, k1, "new_key")).select("object_id", "payload")
    sealed = sealed.cache()
    assert all(r.payload != b"secret one" for r in sealed.collect() if r.object_id == 1)
    moved = payloads.rekey_payloads(sealed, payloads.key_frame(spark, k1, "old_key"), payloads.key_frame(spark, k2, "new_key"))
    opened = payloads.rekey_payloads(moved.select("object_id", "payload"), payloads.key_frame(spark, k2, "old_key"), None)
    assert {r.object_id: bytes(r.payload) for r in opened.collect()} == {1: b"secret one", 2: b""}
    wrong = payloads.rekey_payloads(sealed, payloads.key_frame(spark, k2, "old_key"), None)
    assert all(r.error is not None for r in wrong.collect())
    # The key travels as data, never as a literal in the plan.
    plan = moved._jdf.queryExecution().toString()
    assert k1.hex() not in plan.lower() and k2.hex() not in plan.lower()


def test_safe_relative():
    assert safe_relative("a/b.txt") and safe_relative("dir/")
    for bad in ("", "/etc/passwd", "\\x", "C:/x", "a/../../b", ".."):
        assert not safe_relative(bad)


def test_scan_files_reports_every_entry(spark):
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    # A small made-up tree with names that file-based readers tend to skip.
    layout = {
        "empty.txt": b"",
        "_underscore.txt": b"u",
        ".hidden": b"h",
        "k=v/inner [1].txt": b"k",
        "naïve/東京.bin": bytes(range(256)),
    }
    for rel, data in layout.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(data)
    os.makedirs(os.path.join(root, "_empty_dir"))
    os.symlink(os.path.join(root, "empty.txt"), os.path.join(root, "link"))
    rows = {r.path: r for r in scanner.scan_files(spark, root).collect()}
    files = {p: r.content_sha256 for p, r in rows.items() if not r.is_dir}
    assert files == {p: hashlib.sha256(d).hexdigest() for p, d in layout.items()}
    assert {p for p, r in rows.items() if r.is_dir} == {"k=v", "naïve", "_empty_dir"}
    assert rows["empty.txt"].size == 0 and rows["empty.txt"].error is None


def test_files_of_one_folder_are_hashed_by_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="tree-", dir="/tmp")
    for i in range(200):
        with open(os.path.join(root, f"{i}.txt"), "w") as fh:
            fh.write(str(i))
    found = scanner.scan_files(spark, root)
    assert {(r.path, r.content_sha256) for r in found.collect()} == {(f"{i}.txt", hashlib.sha256(str(i).encode()).hexdigest()) for i in range(200)}
    assert found.select(F.input_file_name()).distinct().count() > 1  # each task writes its own file


def test_export_files_writes_dates_modes_and_refuses_escapes(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="export-", dir="/tmp"), "out")
    when = dt.datetime(2024, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
    rows = [
        (1, "a/b/c.txt", b"hello", when, 0o100640),
        (1, "../escape.txt", b"no", when, None),
        (1, "/abs.txt", b"no", when, None),
        (2, "empty", b"", when, None),
    ]
    df = spark.createDataFrame(rows, "vault_id long, path string, content binary, mtime timestamp, mode int")
    for _ in range(2):  # writing twice gives the same files
        got = {(r.vault_id, r.path): r for r in export_files(df, target).collect()}
    assert got[(1, "a/b/c.txt")].status == "written"
    assert got[(1, "a/b/c.txt")].content_sha256 == hashlib.sha256(b"hello").hexdigest()
    assert got[(1, "../escape.txt")].status == "rejected" and got[(1, "/abs.txt")].status == "rejected"
    st = os.stat(os.path.join(target, "1", "a/b/c.txt"))
    assert int(st.st_mtime) == int(when.timestamp()) and (st.st_mode & 0o777) == 0o640
    assert os.path.getsize(os.path.join(target, "2", "empty")) == 0
    assert not os.path.exists(os.path.join(os.path.dirname(target), "escape.txt"))
    leftovers = [n for _, _, names in os.walk(target) for n in names if n.endswith(".part")]
    assert leftovers == []


def test_files_with_the_longest_names_are_written(spark):
    longest = "ż" * 127 + "a"  # 255 bytes, the most that file systems allow
    target = os.path.join(tempfile.mkdtemp(prefix="export-", dir="/tmp"), "out")
    cell = spark.createDataFrame([(1, longest, b"whole", None, None)], "vault_id long, path string, content binary, mtime timestamp, mode int")
    pieces = cell.select(F.lit(2).cast("long").alias("vault_id"), "path", F.lit(0).alias("seq"), F.lit(True).alias("good"), F.col("content").alias("data"), "mtime", "mode")
    reports = [*export_files(cell, target).collect(), *export_pieces(pieces, target, f"{target}-pieces").collect()]
    assert [(r.path, r.status, r.size) for r in reports] == [(longest, "written", 5)] * 2
    assert all(os.listdir(os.path.join(target, folder)) == [longest] for folder in ("1", "2"))
