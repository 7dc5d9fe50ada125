"""Results do not depend on how the data is partitioned."""

from __future__ import annotations

import pytest

from cairn import jobs

JOBS = [
    "plan_backup",
    "directory_sizes",
    "compare_snapshot",
    "restore_version",
    "dedup_chunks",
    "late_feed_rows",
    "chunk_ranges",
    "version_summary",
    "merge_manifests",
    "compare_vault_versions",
]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_under_other_partitioning(spark, sf0001, name):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    results = []
    try:
        for n in ("3", "23"):
            spark.conf.set(key, n)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, sf0001).collect())))
    finally:
        spark.conf.set(key, before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert results[0] == results[1]
