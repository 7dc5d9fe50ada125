"""Change detection between successive scans of a tree, and the backup plan built on it.

A tree is a ``(host, root)`` pair. Its catalog before a run holds, for every path an earlier
*completed* run listed, the hash from the latest such run. That lookup is a window over the
path's history (partitioned by ``(host, root, path)``, the clean listing's partitioning), so no
self-join and no extra shuffle is needed. Comparisons against the previous completed run are
equi-joins on ``(run_id, path)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.paths import ancestors, ext_of, select_condition, shipped_route
from cairn.operators.listing import CLEAN_LISTING_SQL



def _before() -> Window:
    """Earlier rows of the same path in its tree's run order."""
    history = Window.partitionBy("host", "root", "path").orderBy("started_at", "run_id")
    return history.rowsBetween(Window.unboundedPreceding, -1)


def with_catalog_status(files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Adds ``catalog_sha256`` and ``status`` (new, same, changed) to listing files.

    ``stored`` (``host, root, path, hash``) is the catalog of an existing store. It counts as older
    than every run in ``files``.
    """
    catalog = F.last(F.when(F.col("completed"), F.col("content_sha256")), ignorenulls=True).over(_before())
    if stored is None:
        files = files.withColumn("catalog_sha256", catalog)
    else:
        known = stored.select("host", "root", "path", F.col("hash").alias("_stored"))
        files = files.join(known, ["host", "root", "path"], "left")
        files = files.withColumn("catalog_sha256", F.coalesce(catalog, "_stored")).drop("_stored")
    return files.withColumn(
        "status",
        F.when(F.col("catalog_sha256").isNull(), "new")
        .when(F.col("catalog_sha256") == F.col("content_sha256"), "same")
        .otherwise("changed"),
    )


def plan_backup(files: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Dry run: status and route of every file of every run; ``store`` unless unchanged."""
    planned = with_catalog_status(files, stored).withColumn("route", shipped_route(ext_of("path")))
    return planned.withColumn("store", F.col("status") != "same")


def select_incremental(planned: DataFrame) -> DataFrame:
    """Only the files an incremental backup must store."""
    return planned.filter(F.col("store")).select("run_id", "path", "content_sha256", "content_size")


def _previous_state(entries: DataFrame, runs: DataFrame, only_completed: bool) -> DataFrame:
    """Entries of each run's previous completed run, re-keyed to the run (``run_id``)."""
    pairs = runs.filter(F.col("prev_completed_run_id").isNotNull())
    if only_completed:
        pairs = pairs.filter(F.col("completed"))
    pairs = pairs.select("run_id", F.col("prev_completed_run_id").alias("previous_run_id"))
    prev = entries.withColumnRenamed("run_id", "previous_run_id")
    return prev.join(pairs, "previous_run_id")


def metadata_changes(files: DataFrame, runs: DataFrame, force: bool = False) -> DataFrame:
    """read, attrs_only or skip per file, from date, size and mode only."""
    prev = _previous_state(
        files.select("run_id", "path", F.col("mtime").alias("p_mtime"), F.col("size").alias("p_size"), F.col("mode").alias("p_mode")),
        runs,
        only_completed=False,
    )
    joined = files.select("run_id", "path", "mtime", "size", "mode").join(prev, ["run_id", "path"], "left")
    meta_differs = ~F.col("mtime").eqNullSafe(F.col("p_mtime")) | ~F.col("size").eqNullSafe(F.col("p_size"))
    mode_differs = F.col("mode").isNotNull() & F.col("p_mode").isNotNull() & (F.col("mode") != F.col("p_mode"))
    action = (
        F.when(F.col("previous_run_id").isNull() | F.lit(force) | meta_differs, "read")
        .when(mode_differs, "attrs_only")
        .otherwise("skip")
    )
    return joined.select("run_id", "path", action.alias("action"))


def silent_changes(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Files whose bytes changed since the previous completed run although date and size did not.

    A backup that decides from metadata misses these edits; they can also be decaying storage.
    """
    prev = _previous_state(
        files.select("run_id", "path", F.col("mtime").alias("p_mtime"), F.col("size").alias("p_size"), F.col("content_sha256").alias("previous_sha256")),
        runs,
        only_completed=True,
    )
    joined = files.select("run_id", "path", "mtime", "size", "content_sha256").join(prev, ["run_id", "path"])
    same_metadata = F.col("mtime").eqNullSafe(F.col("p_mtime")) & F.col("size").eqNullSafe(F.col("p_size"))
    silent = joined.filter(same_metadata & ~F.col("content_sha256").eqNullSafe(F.col("previous_sha256")))
    return silent.select("run_id", "path", "previous_run_id", "previous_sha256", "content_sha256")


def find_deleted(
    entries: DataFrame,
    runs: DataFrame,
    roots: Sequence[str] = (),
    only: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Tombstones: entries of the previous completed run, inside the selection, gone from a completed run."""
    prev = _previous_state(entries.select("run_id", "path", "is_dir"), runs, only_completed=True)
    prev = prev.filter(select_condition("path", roots, only, exclude))
    gone = prev.join(entries.select("run_id", "path"), ["run_id", "path"], "left_anti")
    return gone.select("run_id", "path", "is_dir", "previous_run_id")


def compare_snapshot(entries: DataFrame, runs: DataFrame, by: str = "metadata", hide: Sequence[str] = ()) -> DataFrame:
    """Marks ``=``, ``#``, ``-``, ``+`` of each run against its previous completed run."""
    cols = ["path", "is_dir", "mtime", "size", "mode", "content_sha256"]
    prev = _previous_state(entries.select("run_id", *[F.col(c).alias("p_" + c) if c != "path" else c for c in cols]), runs, False)
    cur = entries.join(
        runs.filter(F.col("prev_completed_run_id").isNotNull()).select("run_id", F.col("prev_completed_run_id").alias("cur_prev")),
        "run_id",
    ).select("run_id", "cur_prev", *cols)
    j = cur.join(prev, ["run_id", "path"], "full_outer")
    if by == "content":
        equal = (F.col("is_dir") & F.col("p_is_dir")) | F.col("content_sha256").eqNullSafe(F.col("p_content_sha256"))
    else:
        mode_ok = F.col("mode").isNull() | F.col("p_mode").isNull() | (F.col("mode") == F.col("p_mode"))
        equal = F.col("mtime").eqNullSafe(F.col("p_mtime")) & F.col("size").eqNullSafe(F.col("p_size")) & mode_ok
    mark = (
        F.when(F.col("p_is_dir").isNull(), "+")
        .when(F.col("is_dir").isNull(), "-")
        .when(equal, "=")
        .otherwise("#")
    )
    out = j.select(
        "run_id", "path", mark.alias("mark"), F.coalesce("previous_run_id", "cur_prev").alias("previous_run_id")
    )
    if hide:
        out = out.filter(~F.col("mark").isin(list(hide)))
    return out


def compare_totals(marks: DataFrame) -> DataFrame:
    """Counts per ``(run_id, mark)``."""
    return marks.groupBy("run_id", "mark").agg(F.count(F.lit(1)).alias("entries"))


def plan_directories(planned: DataFrame) -> DataFrame:
    """Distinct folders, with ancestors, needed by each run's new and changed files."""
    folders = planned.filter(F.col("store")).select("run_id", F.explode(ancestors("path")).alias("folder"))
    folders = folders.distinct()
    return folders.withColumn("depth", (F.size(F.split("folder", "/"))).cast("int"))


def churn_by_folder(planned: DataFrame, deleted: DataFrame, runs: DataFrame) -> DataFrame:
    """New, changed and deleted files per tree and top-level folder over completed runs after the first."""
    later = runs.filter(F.col("completed") & (F.col("wave") >= 2)).select("run_id", "host", "root")
    top = F.when(F.col("path").contains("/"), F.substring_index("path", "/", 1)).otherwise(F.lit(""))
    changes = (
        planned.filter(F.col("status") != "same")
        .select("run_id", "path", F.col("status"))
        .unionByName(deleted.filter(~F.col("is_dir")).select("run_id", "path", F.lit("deleted").alias("status")))
        .join(later, "run_id")
        .withColumn("top_folder", top)
    )
    counts = changes.groupBy("host", "root", "top_folder").agg(
        F.count(F.when(F.col("status") == "new", 1)).alias("new_files"),
        F.count(F.when(F.col("status") == "changed", 1)).alias("changed_files"),
        F.count(F.when(F.col("status") == "deleted", 1)).alias("deleted_files"),
    )
    counts = counts.withColumn("churn", F.col("new_files") + F.col("changed_files") + F.col("deleted_files"))
    return counts.filter(F.col("churn") > 0)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named like the tables.

RUNS_SQL = """
SELECT run_id, host, root, started_at, finished_at, finished_at IS NOT NULL AS completed,
       last_value(CASE WHEN finished_at IS NOT NULL THEN run_id END IGNORE NULLS) OVER (
           PARTITION BY host, root ORDER BY started_at, run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_completed_run_id,
       CASE WHEN finished_at IS NOT NULL THEN count(finished_at) OVER (
           PARTITION BY host, root ORDER BY started_at, run_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS wave
FROM scan_runs
"""

BASE_SQL = f"""
WITH runs AS ({RUNS_SQL}),
listing AS (
  SELECT l.run_id, l.host, l.root, l.path, l.is_dir, l.size, l.content_size, l.mtime, l.mode,
         l.content_sha256, l.started_at, l.finished_at, r.completed, r.prev_completed_run_id, r.wave,
         r.wave = max(r.wave) OVER (PARTITION BY r.host, r.root) AS is_latest_completed
  FROM ({CLEAN_LISTING_SQL}) l JOIN runs r ON l.run_id = r.run_id
),
files AS (SELECT * FROM listing WHERE NOT is_dir)
"""

EXT_SQL = r"lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]*)$', 1))"

ROUTE_SQL = f"""CASE {EXT_SQL}
  WHEN 'jpg' THEN 'jpeg' WHEN 'jpeg' THEN 'jpeg' WHEN 'mp3' THEN 'audio'
  WHEN 'png' THEN 'container' WHEN 'pdf' THEN 'container' WHEN 'zip' THEN 'container'
  WHEN 'gzip' THEN 'container' WHEN 'bzip2' THEN 'container' ELSE 'generic' END"""

PLANNED_SQL = f"""
planned AS (
  SELECT *, CASE WHEN cat IS NULL THEN 'new' WHEN cat = content_sha256 THEN 'same' ELSE 'changed' END AS status,
         {ROUTE_SQL} AS route
  FROM (SELECT *, last_value(CASE WHEN completed THEN content_sha256 END IGNORE NULLS) OVER (
            PARTITION BY host, root, path ORDER BY started_at, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cat
        FROM files)
)
"""

BACKUP_PLAN_SQL = f"""{BASE_SQL}, {PLANNED_SQL}
SELECT run_id, path, status, route, status <> 'same' AS store FROM planned
"""

INCREMENTAL_SELECTION_SQL = f"""{BASE_SQL}, {PLANNED_SQL}
SELECT run_id, path, content_sha256, content_size FROM planned WHERE status <> 'same'
"""

METADATA_ACTIONS_SQL = f"""{BASE_SQL}
SELECT f.run_id, f.path,
  CASE WHEN p.path IS NULL OR f.mtime IS DISTINCT FROM p.mtime OR f.size IS DISTINCT FROM p.size THEN 'read'
       WHEN f.mode IS NOT NULL AND p.mode IS NOT NULL AND f.mode <> p.mode THEN 'attrs_only'
       ELSE 'skip' END AS action
FROM files f LEFT JOIN files p ON p.run_id = f.prev_completed_run_id AND p.path = f.path
"""

SILENT_CHANGES_SQL = f"""{BASE_SQL}
SELECT f.run_id, f.path, p.run_id AS previous_run_id, p.content_sha256 AS previous_sha256, f.content_sha256
FROM files f JOIN files p ON p.run_id = f.prev_completed_run_id AND p.path = f.path
WHERE f.completed AND f.mtime IS NOT DISTINCT FROM p.mtime AND f.size IS NOT DISTINCT FROM p.size
  AND f.content_sha256 IS DISTINCT FROM p.content_sha256
"""

DELETIONS_SQL = f"""{BASE_SQL}
SELECT r.run_id, p.path, p.is_dir, p.run_id AS previous_run_id
FROM runs r JOIN listing p ON p.run_id = r.prev_completed_run_id
WHERE r.completed
  AND NOT EXISTS (SELECT 1 FROM listing c WHERE c.run_id = r.run_id AND c.path = p.path)
"""

SNAPSHOT_MARKS_SQL = f"""{BASE_SQL},
cur AS (SELECT * FROM listing WHERE prev_completed_run_id IS NOT NULL),
prev AS (
  SELECT r.run_id, r.prev_completed_run_id AS previous_run_id, p.*
  FROM runs r JOIN listing p ON p.run_id = r.prev_completed_run_id
)
SELECT coalesce(c.run_id, p.run_id) AS run_id, coalesce(c.path, p.path) AS path,
  CASE WHEN p.path IS NULL THEN '+' WHEN c.path IS NULL THEN '-'
       WHEN c.mtime IS NOT DISTINCT FROM p.mtime AND c.size IS NOT DISTINCT FROM p.size
            AND (c.mode IS NULL OR p.mode IS NULL OR c.mode = p.mode) THEN '='
       ELSE '#' END AS mark,
  coalesce(p.previous_run_id, c.prev_completed_run_id) AS previous_run_id
FROM cur c FULL OUTER JOIN (SELECT run_id, previous_run_id, path, is_dir, mtime, size, mode FROM prev) p
  ON c.run_id = p.run_id AND c.path = p.path
"""

BACKUP_FOLDERS_SQL = f"""{BASE_SQL}, {PLANNED_SQL},
parts AS (SELECT run_id, string_split(path, '/') AS parts FROM planned WHERE status <> 'same'),
folders AS (
  SELECT DISTINCT run_id, array_to_string(parts[1:i], '/') AS folder
  FROM parts, range(1, len(parts)) AS t(i)
)
SELECT run_id, folder, CAST(len(string_split(folder, '/')) AS INTEGER) AS depth FROM folders
"""

FOLDER_CHURN_SQL = f"""{BASE_SQL}, {PLANNED_SQL},
deleted AS (
  SELECT r.run_id, p.path FROM runs r JOIN listing p ON p.run_id = r.prev_completed_run_id
  WHERE r.completed AND NOT p.is_dir
    AND NOT EXISTS (SELECT 1 FROM listing c WHERE c.run_id = r.run_id AND c.path = p.path)
),
changes AS (
  SELECT run_id, path, status FROM planned WHERE status <> 'same'
  UNION ALL SELECT run_id, path, 'deleted' FROM deleted
),
tagged AS (
  SELECT r.host, r.root, CASE WHEN position('/' IN c.path) > 0 THEN split_part(c.path, '/', 1) ELSE '' END AS top_folder,
         c.status
  FROM changes c JOIN runs r ON c.run_id = r.run_id WHERE r.completed AND r.wave >= 2
)
SELECT host, root, top_folder,
  count(*) FILTER (WHERE status = 'new') AS new_files,
  count(*) FILTER (WHERE status = 'changed') AS changed_files,
  count(*) FILTER (WHERE status = 'deleted') AS deleted_files,
  count(*) AS churn
FROM tagged GROUP BY ALL
"""
