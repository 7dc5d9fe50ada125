"""Plan shape of the metadata jobs: no Python stage, no cartesian join, no payload bytes hashed.

These jobs decide from names, dates, sizes and modes. Their plans must stay JVM-side in
whole-stage code, and must not hash or move file bytes; vault and feed metadata jobs must not
even read the payload columns.
"""

from __future__ import annotations

import re

import pytest

from cairn import jobs

PYTHON_STAGES = r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas|PythonUDF"
CARTESIAN = r"CartesianProduct|BroadcastNestedLoopJoin"


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


METADATA_JOBS = [
    "metadata_changes",
    "compare_snapshot",
    "find_deleted",
    "scan_run_health",
    "select_paths",
    "remap_paths",
    "snapshot_as_of",
    "version_summary",
    "file_history",
    "list_entries",
    "dedup_stats",
    "late_feed_rows",
    "busiest_paths",
    "classify_changes",
    "rebuild_catalog",
]

NO_PAYLOAD_READ = ["snapshot_as_of", "version_summary", "file_history", "list_entries", "dedup_stats", "late_feed_rows"]

NO_HASHING = ["metadata_changes", "find_deleted", "scan_run_health", "select_paths", "remap_paths"]


@pytest.mark.parametrize("name", METADATA_JOBS)
def test_no_python_and_no_cartesian(spark, sf0001, name):
    text = formatted(getattr(jobs, name)(spark, sf0001))
    assert not re.search(PYTHON_STAGES, text), name
    assert not re.search(CARTESIAN, text), name


@pytest.mark.parametrize("name", NO_PAYLOAD_READ)
def test_payload_columns_are_pruned(spark, sf0001, name):
    text = formatted(getattr(jobs, name)(spark, sf0001))
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", text):
        assert not re.search(r"\b(content|data|payload):binary", schema), (name, schema)


@pytest.mark.parametrize("name", NO_HASHING)
def test_metadata_jobs_never_hash_content(spark, sf0001, name):
    text = formatted(getattr(jobs, name)(spark, sf0001))
    assert "sha2(" not in text, name


def test_rule_table_join_is_broadcast(spark, sf0001):
    text = formatted(jobs.route_codec(spark, sf0001))
    assert "BroadcastHashJoin" in text


def test_feed_bytes_are_narrowed_before_the_replay_shuffle(spark, sf0001):
    text = formatted(jobs.busiest_paths(spark, sf0001))
    for block in re.findall(r"\(\d+\) Exchange[^\n]*\nInput \[\d+\]: \[([^\]]*)\]", text):
        assert not re.search(r"\bcontent#", block), block


def test_metadata_jobs_on_a_landed_listing_read_no_bytes(spark, sf0001, tmp_path):
    from cairn.operators import changes, listing
    from cairn.sources.tables import Tables

    t = Tables(spark, sf0001)
    listing.ingest_scan(t.file_scans, t.scan_runs, str(tmp_path / "ingest"))
    landed = listing.landed_listing(spark, str(tmp_path / "ingest" / "listing"), t.scan_runs)
    runs = listing.ordered_runs(t.scan_runs)
    cases = [
        (changes.metadata_changes(landed.filter(~landed.is_dir), runs), jobs.metadata_changes(spark, sf0001)),
        (changes.compare_snapshot(landed, runs), jobs.compare_snapshot(spark, sf0001)),
        (changes.find_deleted(landed, runs), jobs.find_deleted(spark, sf0001)),
        (changes.plan_backup(landed.filter(~landed.is_dir)).select("run_id", "path", "status", "route", "store"), jobs.plan_backup(spark, sf0001)),
    ]
    for from_landed, from_raw in cases:
        text = formatted(from_landed)
        assert not re.search(r":binary", " ".join(re.findall(r"ReadSchema: (struct<[^\n]*>)", text)))
        assert sorted(map(tuple, from_landed.collect())) == sorted(map(tuple, from_raw.collect()))


@pytest.mark.parametrize("name", ["largest_entries", "busiest_paths"])
def test_top_k_limits_each_group_before_the_shuffle(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit .*Partial", plan), name


def test_broadcast_only_below_the_checked_size(spark):
    from cairn.operators.joins import broadcast_if_small

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # leave the choice to the checked hint alone
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        hinted = big.join(broadcast_if_small(small, max_rows=100), "k")._jdf.queryExecution().executedPlan().toString()
        refused = big.join(broadcast_if_small(small, max_rows=5), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in refused
