"""Legacy sets moved to vaults, lost files found elsewhere, discs with one lost, and sealed vaults."""

from __future__ import annotations

import glob
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cairn import jobs
from cairn.functions import chunker
from cairn.operators import vault
from cairn.plans import migrate, salvage, sealed
from cairn.plans.export import mounted
from cairn.session import fresh_dir
from cairn.sources.tables import Tables

MANIFESTS = "manifest_id bigint, host string, set_name string, file_name string, written_at timestamp, body string"
OBJECTS = "object_id bigint, manifest_id bigint, path string, route string, codec string, payload binary, raw_size bigint, stored_size bigint, error string"


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def stored(object_id, manifest_id, path, data, codec="store"):
    payload = zlib.compress(data) if codec == "zlib" else data
    return object_id, manifest_id, path, "generic", codec, bytearray(payload), len(data), len(payload), None


def small_sets(spark):
    """A made-up set of four manifests: b changes, then its object is lost; c is empty; the last lists nothing."""
    at = [f"2024-01-01 00:00:0{second}" for second in (5, 5, 6, 7)]
    one, two, gone = b"one" * 900, b"two" * 900, b"gone"
    listed = [[("a", one), ("b", one), ("c", b"")], [("a", one), ("b", two)], [("b", gone), ("d", gone)], []]
    bodies = ["\n".join(f"sha256 {sha(data)} {path}" for path, data in rows) for rows in listed]
    rows = [(k + 1, "h", "s", f"m{k}", at[k], body) for k, body in enumerate(bodies)]
    manifests = spark.createDataFrame(rows, MANIFESTS.replace("timestamp", "string")).withColumn("written_at", F.col("written_at").cast("timestamp"))
    objects = [stored(1, 1, "a", one), stored(2, 1, "b", one, "zlib"), stored(3, 1, "c", b""), stored(4, 2, "b", two), stored(5, 3, "b", b"broken")]
    return manifests, spark.createDataFrame(objects, OBJECTS), (one, two, gone)


def test_sets_become_vaults_that_keep_each_chunk_once(spark):
    manifests, objects, (one, two, _) = small_sets(spark)
    store = fresh_dir(spark, "migrated")
    found = [tuple(r) for r in migrate.migrate_backup_sets(manifests, objects, store).orderBy("version").collect()]
    sizes = [{h: size for _, _, size, h, _ in chunker.split(data, 0, False)} for data in (one, two)]
    new = sum(sizes[0].values()), sum(size for h, size in sizes[1].items() if h not in sizes[0])
    assert found == [("s", 1, 1, 3, 0, 3, new[0]), ("s", 2, 2, 1, 0, 3, new[1]), ("s", 3, 3, 0, 2, 3, 0), ("s", 4, 4, 0, 0, 3, 0)]
    for version, b in ((1, one), (2, two), (4, two)):
        restored = {r.path: (r.status, r.content_sha256) for r in jobs.restore_version(spark, store, version).collect()}
        assert restored == {"a": ("ok", sha(one)), "b": ("ok", sha(b)), "c": ("ok", sha(b""))}
    lost = spark.read.parquet(f"{store}/lost_files").collect()
    assert {(r.version, r.path, r.reason) for r in lost} == {(3, "b", "damaged"), (3, "d", "missing")}
    times = [r.committed_at for r in spark.read.parquet(f"{store}/vault_commits.parquet").orderBy("version").collect()]
    assert all(a < b for a, b in zip(times, times[1:]))


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_migrated_versions_hold_what_was_last_restorable(spark, scale, request):
    root, store = request.getfixturevalue(scale), fresh_dir(spark, "migrated")
    totals = jobs.migrate_backup_sets(spark, root, store).collect()
    order = {r.manifest_id: (r.set_name, r.version) for r in totals}
    files = jobs.restore_backup_set(spark, root).collect()
    statuses = Counter((order[r.manifest_id], r.status == "ok") for r in files)
    assert {(r.set_name, r.version): r.lost_files for r in totals} == {key: statuses[key, False] for key in order.values()}
    for back in range(2):
        wanted = {}
        last = {name: max(v for s, v in order.values() if s == name) - back for name, _ in order.values()}
        for r in sorted(files, key=lambda r: order[r.manifest_id][1]):
            name, version = order[r.manifest_id]
            if r.status == "ok" and version <= last[name]:
                wanted[name, r.path] = r.content_sha256
        restored = jobs.restore_version(spark, store, -back if back else None).collect()
        assert Counter((r.path, r.content_sha256) for r in restored) == Counter((path, h) for (_, path), h in wanted.items())


def test_lost_files_are_found_in_every_kind_of_store(spark):
    """Made-up copies: x is in two stores of each kind, y only in a damaged vault, z nowhere."""
    x, y = b"x" * 10, b"y" * 10
    lost = [(1, "p", "missing", sha(x)), (2, "q", "damaged", sha(x)), (1, "y", "missing", sha(y)), (1, "z", "missing", sha(b"z"))]
    lost = spark.createDataFrame(lost, "manifest_id bigint, path string, status string, hash string")
    objects = spark.createDataFrame([stored(1, 7, "a", x, "zlib"), stored(2, 8, "b", x)], OBJECTS)
    scans = [(1, False, bytearray(x)), (1, False, bytearray(x)), (2, False, bytearray(x)), (3, True, None), (4, False, None)]
    scans = spark.createDataFrame(scans, "entry_id bigint, is_dir boolean, content binary")
    parts = {hashlib.sha1(d).hexdigest(): d for d in (x[:4], x[4:], y)}
    first, second, broken = parts
    chunk_rows = [(1, h, len(d), 0, "store", bytearray(b"" if h == broken else d)) for h, d in parts.items()]
    chunk_rows = spark.createDataFrame(chunk_rows, "vault_id bigint, chunk_hash string, size int, block_id bigint, codec string, data binary")
    entries = [(1, 1, "v", False, [first, second]), (1, 2, "v", False, [first, second]), (1, 1, "w", False, [broken]), (1, 3, "v", True, None)]
    entries = spark.createDataFrame(entries, "vault_id bigint, version bigint, path string, deleted boolean, recipe array<string>")

    def run(objects, scans):
        target = fresh_dir(spark, "salvaged")
        found = salvage.salvage(lost, objects, scans, entries, chunk_rows, target)
        counts = {(r.manifest_id, r.path): (r.object_copies, r.scan_copies, r.vault_copies, r.salvageable) for r in found.collect()}
        return counts, [(r.hash, bytes(r.content)) for r in spark.read.parquet(f"{target}/contents").collect()]

    nothing = (0, 0, 0, False)
    for left_objects, left_scans, copies in ((objects, scans, (2, 2, 2)), (objects.limit(0), scans, (0, 2, 2)), (objects.limit(0), scans.limit(0), (0, 0, 2))):
        counts, contents = run(left_objects, left_scans)
        assert counts == {(1, "p"): (*copies, True), (2, "q"): (*copies, True), (1, "y"): nothing, (1, "z"): nothing}
        assert contents == [(sha(x), x)]


def test_discs_are_written_by_many_tasks(spark, sf0001):
    folder = fresh_dir(spark, "discs")
    jobs.write_media(spark, sf0001, 64, folder)
    for kind in ("parts", "contents"):
        files = glob.glob(f"{mounted(folder)}/manifest_id=*/disc=*/kind={kind}/part-*")
        assert len({name.split("/part-")[1].split("-")[0] for name in files}) > 1


def test_sealed_vaults_open_with_their_password_alone(spark, sf0001):
    """The passwords are made up for the test."""
    t, folder = Tables(spark, sf0001), fresh_dir(spark, "sealed")
    empty = t.vault_commits.limit(1).withColumn("vault_id", F.lit(-5).cast("bigint"))
    sealed.seal_vaults(t.vault_commits.unionByName(empty), t.vault_journal, t.vault_chunks, "Geheim ", folder)
    plain = jobs.restore_version(spark, sf0001).collect()
    want = {(r.vault_id, True, 0, 0, 0) for r in empty.collect()}
    for v in {r.vault_id for r in t.vault_commits.collect()}:
        ok = [r.size for r in plain if r.vault_id == v and r.status == "ok"]
        want.add((v, True, sum(r.vault_id == v for r in plain), len(ok), sum(ok)))
    assert {tuple(r) for r in sealed.restore_totals(spark, folder, "Geheim ").collect()} == want
    for wrong in ("geheim ", "Geheim", ""):
        assert {tuple(r) for r in sealed.restore_totals(spark, folder, wrong).collect()} == {(w[0], False, None, None, None) for w in want}
    _, _, journal, chunks = sealed.open_vaults(spark, folder, "Geheim ")
    assert journal.exceptAll(t.vault_journal.select(journal.columns)).isEmpty() and journal.count() == t.vault_journal.count()
    assert chunks.exceptAll(t.vault_chunks.select(chunks.columns)).isEmpty()
    written = b"".join(open(name, "rb").read() for name in glob.glob(f"{mounted(folder)}/*/*.parquet"))
    assert not any(r.path.encode() in written for r in t.vault_journal.select("path").distinct().collect() if len(r.path) > 5)
    assert vault.check_chunks(chunks).count() == t.vault_chunks.count()
