"""Chunk, backup, journal and stream-expansion jobs, checked against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cairn import jobs
from cairn.functions import chunker, codecs
from cairn.operators import chunks, listing
from cairn.plans import backup
from cairn.session import fresh_dir
from cairn.sources.tables import Tables


@pytest.fixture(scope="module")
def files(spark, sf0001):
    t = Tables(spark, sf0001)
    rows = listing.listing_files(t.file_scans, t.scan_runs, keep_content=True).select(
        "run_id", "host", "root", "path", "content", "content_sha256", "started_at", "completed"
    )
    return [r.asDict() for r in rows.collect()]


def test_build_recipes_match_the_chunker(spark, sf0001, files):
    got = {(r.run_id, r.path): r for r in jobs.build_recipes(spark, sf0001).collect()}
    assert len(got) == len(files)
    for f in files:
        want = [d for _, _, _, d, _ in chunker.split(bytes(f["content"]), jobs.JOB_CHUNK_N)]
        r = got[(f["run_id"], f["path"])]
        assert list(r.recipe) == want
        assert r.size == len(f["content"]) and r.n_chunks == len(want)


def test_dedup_keeps_first_occurrence_per_tree(spark, sf0001, files):
    seen = defaultdict(set)
    want = set()
    ordered = sorted((f for f in files if f["completed"]), key=lambda f: (f["started_at"], f["run_id"], f["path"]))
    for f in ordered:
        tree = (f["host"], f["root"])
        for _, _, _, digest, _ in chunker.split(bytes(f["content"]), jobs.JOB_CHUNK_N):
            if digest not in seen[tree]:
                seen[tree].add(digest)
                want.add((f["run_id"], digest))
    got = {(r.run_id, r.chunk_hash) for r in jobs.dedup_chunks(spark, sf0001).collect()}
    assert got == want


def test_reassembly_is_exact(spark, sf0001):
    rows = jobs.reassemble_files(spark, sf0001)
    assert rows.count() > 0
    assert rows.filter(~F.col("matches")).count() == 0


def test_restore_streams_is_exact(spark, sf0001):
    rows = jobs.restore_streams(spark, sf0001)
    assert rows.count() > 0
    assert rows.filter(~F.col("matches")).count() == 0


def test_backup_restores_manifest_bytes_and_rerun_stores_nothing(spark, sf0001):
    store = tempfile.mkdtemp(prefix="backup-", dir="/tmp")
    first = sorted(map(tuple, jobs.create_backup(spark, sf0001, store).collect()))
    objects = spark.read.parquet(f"{store}/objects")
    n_objects = objects.count()
    for r in objects.select("codec", "payload", "raw_sha256", "raw_size").collect():
        n, digest = codecs.decoded_digest(r.codec, bytes(r.payload))
        assert (n, digest) == (r.raw_size, r.raw_sha256)
    manifest = spark.read.parquet(f"{store}/manifests").select(F.col("hash").alias("h"))
    stored = objects.select(F.col("raw_sha256").alias("h"))
    assert stored.join(manifest, "h", "left_anti").count() == 0
    listed = spark.read.parquet(f"{store}/manifests").groupBy("run_id").count()
    assert {r.run_id: r["count"] for r in listed.collect()} == {r.run_id: r.files for r in jobs.create_backup(spark, sf0001, store).collect()}
    again = sorted(map(tuple, jobs.create_backup(spark, sf0001, store).collect()))
    assert again == first
    assert spark.read.parquet(f"{store}/objects").count() == n_objects
    plan = {r.run_id: r for r in jobs.plan_backup(spark, sf0001).groupBy("run_id").agg(
        F.count(F.when(F.col("status") == "new", 1)).alias("new"), F.count(F.when(F.col("status") == "changed", 1)).alias("changed")
    ).collect()}
    for run_id, _files, new, changed, *_ in first:
        assert (plan[run_id].new, plan[run_id].changed) == (new, changed)


def test_commit_versions_rerun_continues_from_last_commit(spark, sf0001):
    store = tempfile.mkdtemp(prefix="journal-", dir="/tmp")
    first = sorted(map(tuple, jobs.commit_versions(spark, sf0001, store).collect()))
    assert first
    again = sorted(map(tuple, jobs.commit_versions(spark, sf0001, store).collect()))
    assert again == first
    for _host, _root, version, _run, _at, adds, updates, attrs, deletes in first:
        assert adds + updates + attrs + deletes > 0


def test_fingerprint_other_algorithms(spark, sf0001, files):
    want = {(f["run_id"], f["path"]): hashlib.sha1(bytes(f["content"])).hexdigest() for f in files}
    got = {(r.run_id, r.path): r.hash for r in jobs.fingerprint_files(spark, sf0001, "sha1").collect()}
    assert got == want


def test_backup_catalog_is_the_fold_of_committed_runs(spark, sf0001):
    from cairn.operators import changes
    from cairn.plans.backup import backup_catalog

    store = tempfile.mkdtemp(prefix="backup-", dir="/tmp")
    jobs.create_backup(spark, sf0001, store)
    t = Tables(spark, sf0001)
    planned = changes.plan_backup(listing.listing_files(t.file_scans, t.scan_runs).filter(F.col("completed")))
    want = {}
    for r in sorted(planned.select("host", "root", "path", "run_id", "wave", "content_sha256", "status").collect(), key=lambda r: r.wave):
        key = (r.host, r.root, r.path)
        prev = want.get(key, (None, None, None))
        want[key] = (r.content_sha256, r.run_id, r.run_id if r.status != "same" else prev[2])
    got = {(r.host, r.root, r.path): (r.hash, r.last_run_id, r.stored_run_id) for r in backup_catalog(spark, store).collect()}
    assert got == want


def test_a_run_without_its_report_is_invisible(spark, sf0001):
    import os

    from cairn.plans.backup import backup_catalog

    store = tempfile.mkdtemp(prefix="backup-", dir="/tmp")
    reports = sorted(map(tuple, jobs.create_backup(spark, sf0001, store).collect()))
    full = sorted(map(tuple, backup_catalog(spark, store).collect()))
    waves = sorted(os.listdir(os.path.join(store, "reports")))
    last = os.path.join(store, "reports", waves[-1])
    hidden = os.path.join(store, "stopped")
    os.rename(last, hidden)  # as if the job stopped before the last wave's commit row
    partial = sorted(map(tuple, backup_catalog(spark, store).collect()))
    assert partial != full
    again = sorted(map(tuple, jobs.create_backup(spark, sf0001, store).collect()))
    assert again == reports
    assert sorted(map(tuple, backup_catalog(spark, store).collect())) == full


def test_backups_in_several_calls_equal_one(spark, sf0001):
    from cairn.plans.backup import backup_catalog

    store, single = (tempfile.mkdtemp(prefix="backup-", dir="/tmp") for _ in range(2))
    calls = sorted(jobs.continue_backup(spark, sf0001, store).collect())
    reports = jobs.create_backup(spark, sf0001, single)
    assert len(calls) > 1
    assert sum(c.runs for c in calls) == reports.count()
    assert calls[-1].catalog_paths == backup_catalog(spark, single).count()
    assert sorted(map(tuple, jobs.create_backup(spark, sf0001, store).collect())) == sorted(map(tuple, reports.collect()))
    for table in ("manifests", "objects"):
        one, many = (spark.read.parquet(f"{s}/{table}") for s in (single, store))
        assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_commits_in_several_calls_equal_one_and_restore(spark, sf0001, files):
    from cairn.plans import journal

    t = Tables(spark, sf0001)
    store, single = (tempfile.mkdtemp(prefix="journal-", dir="/tmp") for _ in range(2))
    starts = sorted(r.started_at for r in t.scan_runs.select("started_at").collect())
    for cut in (starts[len(starts) // 3], starts[2 * len(starts) // 3], starts[-1]):
        many = journal.commit_versions(t.file_scans, t.scan_runs.filter(F.col("started_at") <= F.lit(cut)), store, 0, 65536)
    one = journal.commit_versions(t.file_scans, t.scan_runs, single, 0, 65536)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one.collect()))
    want = {(f["run_id"], f["path"]): f["content_sha256"] for f in files}
    restored = [sorted(map(tuple, journal.restore_all_versions(spark, s).select(
        "host", "root", "version", "path", "source_run_id", "status", "content_sha256").collect())) for s in (store, single)]
    assert restored[0] == restored[1] and restored[0]
    for _, _, _, path, run_id, status, digest in restored[0]:
        assert status == "ok" and want[run_id, path] == digest


def test_block_method_follows_the_saving(spark):
    blocks = spark.createDataFrame(
        [("h", "r", 0, 100, 99, False, False), ("h", "r", 1, 100, 40, True, False), ("h", "r", 2, 100, 40, False, True)],
        "host string, root string, block_no long, size int, packed_size int, is_text boolean, is_program boolean",
    )
    for level, want in {0: ["store"] * 3, 1: ["store", "zlib", "zlib"], 2: ["store", "bz2", "zlib"], 3: ["store", "lzma", "lzma"]}.items():
        assert [r.codec for r in chunks.choose_block_method(blocks, level).orderBy("block_no").collect()] == want


def test_each_small_run_is_stored_in_one_file(spark, sf0001):
    t, store = Tables(spark, sf0001), fresh_dir(spark, "backup")
    backup.create_backup(t.file_scans, t.scan_runs, store)
    for table, schema in (("objects", backup.OBJECTS_SCHEMA), ("manifests", backup.MANIFEST_SCHEMA)):
        stored = spark.read.schema(schema).parquet(f"{store}/{table}").select("run_id", F.input_file_name().alias("file")).distinct()
        assert stored.count() == stored.select("run_id").distinct().count()


def test_a_later_backup_does_not_read_the_files_of_stored_runs(spark, sf0001):
    t, store = Tables(spark, sf0001), fresh_dir(spark, "backup")
    starts = sorted(r.started_at for r in t.scan_runs.filter("finished_at is not null").collect())
    first = t.scan_runs.filter(F.col("started_at") <= F.lit(starts[len(starts) // 2]))
    stored = {r.run_id for r in backup.create_backup(t.file_scans, first, store).collect()}
    unreadable = F.when(F.col("run_id").isin(stored), F.raise_error(F.lit("read again")).cast("binary")).otherwise(F.col("content"))
    reports = backup.create_backup(t.file_scans.withColumn("content", unreadable), t.scan_runs, store)
    assert reports.count() == len(starts) > len(stored)


def test_a_longer_history_adds_only_commits_to_a_backup(spark):
    def jobs_of(n):
        runs = spark.range(n).selectExpr(
            "id as run_id", "'host' as host", "'/root' as root", "timestamp_seconds(id) as started_at", "timestamp_seconds(id) as finished_at"
        )
        scans = runs.selectExpr(
            "run_id as entry_id", "run_id", "'a.txt' as path", "false as is_dir", "1L as size", "started_at as mtime", "420 as mode",
            "started_at as listed_at", "cast(cast(run_id as string) as binary) as content", "cast(null as string) as read_error",
        )
        group = f"history of {n} runs"
        spark.sparkContext.setJobGroup(group, group)
        try:
            reports = backup.create_backup(scans, runs, fresh_dir(spark, "backup")).orderBy("wave").collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [(r.wave, r.run_id, r.new_files, r.changed_files) for r in reports] == [(k + 1, k, int(k == 0), int(k > 0)) for k in range(n)]
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_of(8) - jobs_of(2) <= 2 * 6
