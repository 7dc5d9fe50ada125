"""Every job whose result SQL can state is compared with that SQL run by DuckDB on the same tables.

The reference SQL lives beside each job in the library. The jobs run on the smallest scale and
on the deliberately untidy copy of the tables (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from cairn import jobs
from cairn.operators import changes, feed, listing, manifests, reports, vault
from cairn.plans import backup_sets
from cairn.streaming import history

from oracle import assert_same, duck

CHECKED = [
    ("ingest_scan", jobs.ingest_scan, listing.INGEST_SCAN_SQL),
    ("normalize_paths", jobs.normalize_paths, jobs.NORMALIZED_PATHS_SQL),
    ("select_paths", jobs.select_paths, jobs.SELECTED_PATHS_SQL),
    ("remap_paths", jobs.remap_paths, jobs.REMAPPED_PATHS_SQL),
    ("route_codec", jobs.route_codec, jobs.ROUTED_FILES_SQL),
    ("fingerprint_files", jobs.fingerprint_files, jobs.FINGERPRINTS_SQL),
    ("scan_run_health", jobs.scan_run_health, reports.RUN_HEALTH_SQL),
    ("host_skew_report", jobs.host_skew_report, reports.HOST_SKEW_SQL),
    ("plan_backup", jobs.plan_backup, changes.BACKUP_PLAN_SQL),
    ("select_incremental", jobs.select_incremental, changes.INCREMENTAL_SELECTION_SQL),
    ("metadata_changes", jobs.metadata_changes, changes.METADATA_ACTIONS_SQL),
    ("silent_changes", jobs.silent_changes, changes.SILENT_CHANGES_SQL),
    ("find_deleted", jobs.find_deleted, changes.DELETIONS_SQL),
    ("compare_snapshot", jobs.compare_snapshot, changes.SNAPSHOT_MARKS_SQL),
    ("plan_directories", jobs.plan_directories, changes.BACKUP_FOLDERS_SQL),
    ("churn_by_folder", jobs.churn_by_folder, changes.FOLDER_CHURN_SQL),
    ("directory_sizes", jobs.directory_sizes, reports.FOLDER_SIZES_SQL),
    ("duplicate_files", jobs.duplicate_files, reports.DUPLICATE_GROUPS_SQL),
    ("collision_audit", jobs.collision_audit, reports.PREFIX_COLLISIONS_SQL),
    ("stale_files", jobs.stale_files, reports.COLD_FILES_SQL),
    ("cross_host_duplicates", jobs.cross_host_duplicates, reports.SHARED_CONTENTS_SQL),
    ("import_manifests", jobs.import_manifests, manifests.MANIFEST_ROWS_SQL),
    ("export_manifests", jobs.export_manifests, manifests.EXPORTED_LINES_SQL),
    ("merge_manifests", jobs.merge_manifests, manifests.MERGED_CATALOG_SQL),
    ("rebuild_catalog", jobs.rebuild_catalog, manifests.REBUILT_CATALOG_SQL),
    ("classify_changes", jobs.classify_changes, manifests.CHANGE_STATUS_SQL),
    ("resolve_backup_set", jobs.resolve_backup_set, backup_sets.BACKUP_SOURCES_SQL),
    ("snapshot_as_of", jobs.snapshot_as_of, vault.SNAPSHOT_SQL),
    ("file_history", jobs.file_history, vault.HISTORY_SQL),
    ("version_summary", jobs.version_summary, vault.VERSION_TOTALS_SQL),
    ("list_entries", jobs.list_entries, vault.LISTING_TEXT_SQL),
    ("largest_entries", jobs.largest_entries, vault.LARGEST_SQL),
    ("dedup_stats", jobs.dedup_stats, vault.DEDUP_TOTALS_SQL),
    ("chunk_ranges", jobs.chunk_ranges, vault.RANGES_SQL),
    ("rollback_vault", jobs.rollback_vault, vault.KEPT_OBJECTS_SQL),
    ("export_vault_index", jobs.export_vault_index, vault.CHUNK_INDEX_SQL),
    ("repack_vault", jobs.repack_vault, vault.REPACKED_CHUNKS_SQL),
    ("thin_to_quarters", jobs.thin_to_quarters, vault.QUARTERLY_JOURNAL_SQL),
    ("late_feed_rows", jobs.late_feed_rows, feed.STALE_ROWS_SQL),
    ("busiest_paths", jobs.busiest_paths, feed.BUSY_PATHS_SQL),
    ("ingest_feed", jobs.ingest_feed, feed.LANDED_FEED_SQL),
    ("stream_backup", jobs.stream_backup, feed.FEED_CATALOG_SQL),
    ("stream_monthly_versions", jobs.stream_monthly_versions, history.MONTHLY_HISTORY_SQL),
    ("scan_quarantine", jobs.scan_quarantine, jobs.QUARANTINED_ROWS_SQL),
    ("scan_replays", jobs.scan_replays, jobs.REPLAY_COUNTS_SQL),
    ("compare_totals", jobs.compare_totals, jobs.MARK_TOTALS_SQL),
    ("compare_vault_versions", jobs.compare_vault_versions, vault.VERSION_MARKS_SQL),
    ("erase_paths", jobs.erase_paths, vault.ERASED_CONFIG_SQL),
]


@pytest.fixture(scope="module")
def cons(sf0001, odd):
    return {"sf0.001": (sf0001, duck(sf0001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CHECKED, ids=[c[0] for c in CHECKED])
def test_job_matches_sql(spark, cons, scale, name, job, sql):
    root, con = cons[scale]
    assert_same(job(spark, root), con, sql)
