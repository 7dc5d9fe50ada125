"""Restored runs, merged and synchronised stores, erased paths, and disc plans."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cairn import jobs
from cairn.operators import listing, vault
from cairn.plans import backup, copies, export, journal, restore
from cairn.plans.export import mounted
from cairn.session import fresh_dir
from cairn.sources.tables import Tables


def test_every_backed_up_run_restores_to_its_scanned_files(spark, sf0001):
    t = Tables(spark, sf0001)
    store, target = fresh_dir(spark, "backup"), fresh_dir(spark, "restored")
    backup.create_backup(t.file_scans, t.scan_runs, store)
    found = restore.restore_runs(spark, store, target).collect()
    files = listing.listing_files(t.file_scans, t.scan_runs).join(t.scan_runs.filter("finished_at is not null"), "run_id", "left_semi")
    want = {(r.run_id, r.path, r.content_size, r.content_sha256) for r in files.collect()}
    assert {(r.run_id, r.path, r.size, r.content_sha256) for r in found} == want
    assert {r.status for r in found} == {"ok"} and any(r.source_run_id != r.run_id for r in found)
    written = sum(len(names) for _, _, names in os.walk(mounted(target)))
    rejected = spark.read.parquet(f"{target}-report").filter("status = 'rejected'").count()
    assert written + rejected == len(found)


def test_lost_and_damaged_objects_spoil_only_their_files(spark):
    """Two runs of a made-up tree: the second stores b anew and takes a and c from the first."""
    store = fresh_dir(spark, "small-backup")
    sha = {b: r for b, r in [(x, spark.range(1).select(F.sha2(F.lit(x), 256)).first()[0]) for x in (b"one", b"two", b"")]}
    manifest = [(1, "a", b"one", "new"), (1, "b", b"one", "new"), (1, "c", b"", "new"), (2, "a", b"one", "same"), (2, "b", b"two", "changed"), (2, "c", b"", "same")]
    rows = [("h", "/", p, "sha256", sha[data], status, run) for run, p, data, status in manifest]
    spark.createDataFrame(rows, backup.MANIFEST_SCHEMA).write.partitionBy("run_id").parquet(f"{store}/manifests")
    objects = [("a", "generic", "zlib", 3, sha[b"one"], 3, None, bytearray(b"broken"), 1), ("c", "generic", "store", 0, sha[b""], 0, None, bytearray(), 1), ("b", "generic", "store", 3, sha[b"two"], 3, None, bytearray(b"two"), 2)]
    spark.createDataFrame(objects, backup.OBJECTS_SCHEMA).write.partitionBy("run_id").parquet(f"{store}/objects")
    reports = [(run, 3, 0, 0, 0, 0, 0, 0, run) for run in (1, 2)]
    spark.createDataFrame(reports, backup.REPORT_SCHEMA).write.partitionBy("wave").parquet(f"{store}/reports")
    found = {(r.run_id, r.path): (r.source_run_id, r.status, r.size) for r in restore.restore_runs(spark, store).collect()}
    assert found == {
        (1, "a"): (1, "damaged", None), (1, "b"): (1, "missing", None), (1, "c"): (1, "ok", 0),
        (2, "a"): (1, "damaged", None), (2, "b"): (2, "ok", 3), (2, "c"): (1, "ok", 0),
    }


def test_restored_runs_keep_files_with_the_longest_names(spark):
    """One run of a made-up tree with one file, whose name takes all 255 bytes that a name can have."""
    store, target, name = fresh_dir(spark, "small-backup"), fresh_dir(spark, "restored"), "n" * 255
    scans = spark.range(1).select(
        F.lit(1).cast("long").alias("entry_id"), F.lit(7).cast("long").alias("run_id"), F.lit(name).alias("path"), F.lit(False).alias("is_dir"),
        F.lit(3).cast("long").alias("size"), F.lit(b"one").alias("content"), F.current_timestamp().alias("mtime"), F.lit(None).cast("int").alias("mode"),
        F.current_timestamp().alias("listed_at"), F.lit(None).cast("string").alias("read_error"),
    )
    now = F.current_timestamp()
    runs = spark.range(1).select(F.lit(7).cast("long").alias("run_id"), F.lit("h").alias("host"), F.lit("/").alias("root"), now.alias("started_at"), now.alias("finished_at"))
    backup.create_backup(scans, runs, store)
    assert [(r.path, r.status, r.size) for r in restore.restore_runs(spark, store, target).collect()] == [(name, "ok", 3)]
    assert os.listdir(os.path.join(mounted(target), "7")) == [name]


def test_a_path_that_the_file_system_refuses_does_not_stop_the_others(spark):
    """Made-up files: one name is too long, and one path is a file as well as a folder."""
    paths = ["good", "n" * 256, "both", "both/inner"]
    pieces = spark.createDataFrame([(7, p, 0, True, b"one") for p in paths], "vault_id long, path string, seq long, good boolean, data binary")
    pieces = pieces.select("*", F.lit(None).cast("timestamp").alias("mtime"), F.lit(None).cast("int").alias("mode"))
    for write, files in ((export.export_pieces, pieces), (export.export_files, pieces.withColumnRenamed("data", "content"))):
        target = fresh_dir(spark, "refused-paths")
        status = {r.path: (r.status, r.size) for r in write(files, target).collect()}
        assert (status["good"], status["n" * 256]) == (("written", 3), ("unwritable", None))
        assert sorted([status["both"][0], status["both/inner"][0]]) == ["unwritable", "written"]
        assert sorted(os.listdir(os.path.join(mounted(target), "7"))) == ["both", "good"]


def restored(tables):
    return sorted(map(tuple, journal.restore_versions(*tables).select("host", "root", "version", "path", "size", "content_sha256").collect()))


def test_merged_store_restores_all_trees_and_takes_nothing_in_twice(spark, sf0001):
    t = Tables(spark, sf0001)
    store, once, again = (fresh_dir(spark, n) for n in ("journal", "merged", "merged"))
    journal.commit_versions(t.file_scans, t.scan_runs, store, 0, 65536)
    report = sorted(map(tuple, copies.merge_stores(spark, [store], once).collect()))
    assert sorted(map(tuple, copies.merge_stores(spark, [once, store], again).collect())) == report
    assert restored(copies.read_merged(spark, again)) == restored(journal.read_store(spark, store))
    chunks = spark.read.parquet(f"{again}/vault_chunks")
    assert chunks.count() == chunks.select("chunk_hash").distinct().count() == journal.read_store(spark, store)[2].select("chunk_hash").distinct().count()
    totals = {r.state: r.stored_bytes for r in spark.read.parquet(f"{again}/totals").collect()}
    assert totals["after"] < totals["before"]


def versions_of(tables):
    commits, entries, chunks = tables
    live = entries.filter(~F.col("deleted"))
    keys = ["vault_id", "version", "path"]
    return sorted(map(str, vault.restore_digests(live.select(*keys, "recipe"), vault.check_chunks(chunks, keep_data=True), keys).collect()))


def test_both_copies_are_whole_after_a_sync_and_a_second_one_moves_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    tables = t.vault_commits, t.vault_journal, t.vault_chunks
    whole = vault.rollback(*tables)
    sides = []
    for until, digits in ((None, "12"), (-1, "02")):  # chunks that begin with 2 are damaged on both sides
        commits, entries, chunks = vault.rollback(*tables, until)
        bad = F.col("chunk_hash").substr(1, 1).isin(*digits)
        sides.append((commits, entries, chunks.withColumn("data", F.when(bad, F.lit(b"")).otherwise(F.col("data")))))
    needs, local, copy = copies.sync_copy(*sides, fresh_dir(spark, "synced"))
    actions = {r.chunk_hash: r.action for r in needs.collect()}
    assert {a for h, a in actions.items() if h[0] == "2"} == {"lost"} and {"sent", "healed"} <= set(actions.values())
    assert versions_of(local) == versions_of(copy)
    lost = {h for h, a in actions.items() if a == "lost"}
    kept = whole[2].withColumn("data", F.when(F.col("chunk_hash").isin(*lost), F.lit(b"")).otherwise(F.col("data")))
    assert versions_of(local) == versions_of((*whole[:2], kept))
    second = copies.sync_copy(local, copy, fresh_dir(spark, "synced"))[0]
    assert {r.chunk_hash: r.action for r in second.collect()} == dict.fromkeys(lost, "lost")


def test_erasing_paths_leaves_other_files_whole(spark, sf0001):
    t = Tables(spark, sf0001)
    entries, chunks = t.vault_journal.dropDuplicates(["vault_id", "version", "path"]), vault.chunks_of(t.vault_chunks)
    kept, needed, report = vault.erase(entries, chunks, ["*.txt"])
    assert report.count() == entries.filter("path like '%.txt'").select("vault_id", "path").distinct().count() > 0
    before = [r for r in versions_of((None, entries, chunks)) if ".txt'" not in r]
    assert versions_of((None, kept, needed)) == before
    unchanged = vault.erase(entries, chunks, [])
    assert unchanged[2].count() == 0 and unchanged[0].count() == entries.count()


def test_disc_lists_are_written_and_read_back(spark, sf0001):
    plan = jobs.plan_small_media(spark, sf0001)
    assert plan.select("object_id").distinct().count() == Tables(spark, sf0001).stored_objects.count()


def test_files_are_written_to_mounted_folders_only():
    assert mounted("/a/b:c") == mounted("file:///a/b:c") == "/a/b:c"
    with pytest.raises(ValueError):
        mounted("hdfs://host/a")
