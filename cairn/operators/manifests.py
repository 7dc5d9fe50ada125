"""Legacy text manifests: parse, write back, merge into a catalog, rebuild a lost catalog.

A manifest line is ``hash_func hash path``; the path is the rest of the line and may hold
spaces. Sets are a backup root over time; their manifests are ordered by ``written_at`` then
``manifest_id``. Per-path history (previous listing, change points) is a window partitioned by
``(set_name, path)``, so a large set spreads over tasks by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_PATTERN = r"(?s)^[ \t]*([^ \t]+)[ \t]+([^ \t]+)[ \t]+(.*)\z"
MANIFEST_COLUMNS = ["manifest_id", "set_name", "file_name", "written_at", "line_no", "hash_func", "hash", "path"]
CATALOG_COLUMNS = ["set_name", "path", "hash_func", "hash", "first_manifest_id", "last_manifest_id", "stored_manifest_id"]

_ORDER = ["written_at", "manifest_id"]


def manifest_lines(manifest_files: DataFrame) -> DataFrame:
    """Every line of every body with its 1-based number (LF, CRLF and lone CR end a line)."""
    body = F.regexp_replace("body", "^\ufeff", "")
    lines = manifest_files.select(
        "manifest_id", "set_name", "file_name", "written_at", F.posexplode(F.split(body, "\r\n|\r|\n")).alias("pos", "line")
    )
    return lines.withColumn("line_no", (F.col("pos") + 1).cast("int")).drop("pos")


def _parsed(manifest_files: DataFrame) -> DataFrame:
    lines = manifest_lines(manifest_files).filter(~F.col("line").rlike(r"^[ \t]*$"))
    return lines.select(
        "*",
        F.regexp_extract("line", LINE_PATTERN, 1).alias("hash_func"),
        F.regexp_extract("line", LINE_PATTERN, 2).alias("hash"),
        F.regexp_extract("line", LINE_PATTERN, 3).alias("path"),
    )


def import_manifests(manifest_files: DataFrame) -> DataFrame:
    """One typed row per (manifest_id, path); when a path repeats, the last line wins."""
    ok = _parsed(manifest_files).filter(F.col("path") != "")
    last = Window.partitionBy("manifest_id", "path").orderBy(F.desc("line_no"))
    ok = ok.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1")
    return ok.select(*MANIFEST_COLUMNS)


def quarantined_lines(manifest_files: DataFrame) -> DataFrame:
    """Lines that cannot be read (no path), with manifest and line number."""
    bad = _parsed(manifest_files).filter(F.col("path") == "")
    return bad.select("manifest_id", "line_no", "line", F.lit("no path").alias("reason"))


def manifest_order(manifest_files: DataFrame) -> DataFrame:
    """Per manifest: its set, position in the set (1, 2, ...) and the previous manifest."""
    w = Window.partitionBy("set_name").orderBy(*_ORDER)
    return manifest_files.select(
        "manifest_id",
        "set_name",
        "written_at",
        F.row_number().over(w).alias("ordinal"),
        F.lag("manifest_id").over(w).alias("prev_manifest_id"),
    )


def export_lines(rows: DataFrame, order: DataFrame, scope: str = "full") -> tuple[DataFrame, DataFrame]:
    """Manifest rows back as text lines ``hash_func hash path``; (lines, rejected)."""
    if scope == "delta":
        prev = rows.select(F.col("manifest_id").alias("prev_manifest_id"), "path", F.col("hash").alias("prev_hash"))
        with_prev = rows.join(order.select("manifest_id", "prev_manifest_id"), "manifest_id")
        with_prev = with_prev.join(prev, ["prev_manifest_id", "path"], "left")
        rows = with_prev.filter(
            F.col("prev_manifest_id").isNull() | F.col("prev_hash").isNull() | (F.col("prev_hash") != F.col("hash"))
        )
    elif scope != "full":
        raise ValueError(f"scope must be full or delta, not {scope!r}")
    unsafe = F.col("path").rlike("[\r\n]") | F.col("path").rlike("^[ \t]")
    lines = rows.filter(~unsafe).select(
        "manifest_id", "path", F.concat_ws(" ", "hash_func", "hash", "path").alias("line")
    )
    rejected = rows.filter(unsafe).select("manifest_id", "path", F.lit("path cannot round-trip").alias("reason"))
    return lines, rejected


def write_manifest_text(lines: DataFrame, out_dir: str) -> None:
    """One text file per manifest, LF line ends, below ``out_dir/manifest_id=N/``."""
    (
        lines.repartition("manifest_id")
        .select("manifest_id", "line")
        .write.mode("overwrite")
        .partitionBy("manifest_id")
        .option("lineSep", "\n")
        .text(out_dir)
    )


def merge_catalog(catalog: DataFrame, manifest: DataFrame) -> DataFrame:
    """Upsert one manifest per set into the catalog: the incoming row wins, absent paths stay.

    ``stored_manifest_id`` moves only when the hash text changes, so merging the same
    manifest twice changes nothing.
    """
    inc = manifest.select(
        "set_name", "path", F.col("hash_func").alias("i_func"), F.col("hash").alias("i_hash"), F.col("manifest_id").alias("i_id")
    )
    j = catalog.join(inc, ["set_name", "path"], "full_outer")
    moved = F.col("hash").isNull() | (F.col("hash") != F.col("i_hash"))
    has_inc = F.col("i_id").isNotNull()
    return j.select(
        "set_name",
        "path",
        F.when(has_inc, F.col("i_func")).otherwise(F.col("hash_func")).alias("hash_func"),
        F.when(has_inc, F.col("i_hash")).otherwise(F.col("hash")).alias("hash"),
        F.coalesce("first_manifest_id", "i_id").alias("first_manifest_id"),
        F.when(has_inc, F.col("i_id")).otherwise(F.col("last_manifest_id")).alias("last_manifest_id"),
        F.when(has_inc & moved, F.col("i_id")).otherwise(F.col("stored_manifest_id")).alias("stored_manifest_id"),
    )


def empty_catalog(spark) -> DataFrame:
    schema = (
        "set_name string, path string, hash_func string, hash string, "
        "first_manifest_id bigint, last_manifest_id bigint, stored_manifest_id bigint"
    )
    return spark.createDataFrame([], schema)


def merge_all(rows: DataFrame, order: DataFrame, store_dir: str) -> DataFrame:
    """Merge every set's manifests in writing order, one wave per position in the set.

    Wave k merges the k-th manifest of every set at once, so the loop runs as many times as
    the longest set history, not once per manifest. Version ``store_dir/v=k`` holds the
    catalogs of the sets merged in wave k only, built from their version k-1, so a set whose
    history has ended is not rewritten again; no version overwrites the one being read. A set's
    catalog is its version at its last position.
    """
    spark = rows.sparkSession
    waves = order.agg(F.max("ordinal")).first()[0] or 0
    tagged = rows.join(order.select("manifest_id", "ordinal"), "manifest_id")
    for k in range(1, waves + 1):
        wave = tagged.filter(F.col("ordinal") == k).drop("ordinal")
        if k == 1:
            previous = empty_catalog(spark)
        else:
            active = order.filter(F.col("ordinal") == k).select("set_name")
            previous = spark.read.parquet(f"{store_dir}/v={k - 1}").join(active, "set_name", "left_semi")
        merge_catalog(previous, wave).write.mode("overwrite").parquet(f"{store_dir}/v={k}")
    if waves == 0:
        return empty_catalog(spark)
    lasts = order.groupBy("set_name").agg(F.max("ordinal").alias("v"))
    versions = spark.read.parquet(store_dir).withColumn("v", F.col("v").cast("bigint"))
    return versions.join(lasts.withColumn("v", F.col("v").cast("bigint")), ["set_name", "v"], "left_semi").select(*CATALOG_COLUMNS)


def _history(rows: DataFrame, order: DataFrame) -> DataFrame:
    w = Window.partitionBy("set_name", "path").orderBy(*_ORDER)
    h = rows.select("manifest_id", "set_name", "path", "hash_func", "hash", "written_at")
    h = h.withColumn("prev_hash", F.lag("hash").over(w))
    return h.withColumn("is_change", F.col("prev_hash").isNull() | (F.col("prev_hash") != F.col("hash")))


def rebuild_catalog(rows: DataFrame) -> DataFrame:
    """The catalog from all manifests at once: latest listing per path and its change count."""
    h = _history(rows, None)
    per_path = h.groupBy("set_name", "path").agg(
        F.max_by(F.struct("hash_func", "hash", "manifest_id"), F.struct(*_ORDER)).alias("last"),
        F.count(F.when(F.col("is_change"), 1)).alias("n_changes"),
        F.min_by("manifest_id", F.struct(*_ORDER)).alias("first_manifest_id"),
        F.max(F.when(F.col("is_change"), F.struct(*_ORDER))).alias("_stored"),
    )
    return per_path.select(
        "set_name",
        "path",
        "last.hash_func",
        "last.hash",
        F.col("last.manifest_id").alias("last_manifest_id"),
        "n_changes",
        "first_manifest_id",
        F.col("_stored.manifest_id").alias("stored_manifest_id"),
    )


def classify_changes(rows: DataFrame) -> DataFrame:
    """new, same or changed per manifest row against the merge of the set's earlier manifests."""
    h = _history(rows, None)
    status = (
        F.when(F.col("prev_hash").isNull(), "new").when(F.col("prev_hash") == F.col("hash"), "same").otherwise("changed")
    )
    return h.select("manifest_id", "path", status.alias("status"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

MANIFEST_ROWS_SQL = r"""
WITH m AS (
  SELECT manifest_id, set_name, file_name, written_at,
         regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r\n|\r|\n') AS lines
  FROM manifest_files
),
l AS (
  SELECT manifest_id, set_name, file_name, written_at,
         unnest(lines) AS line, unnest(generate_series(1, len(lines))) AS line_no
  FROM m
),
p AS (
  SELECT *, regexp_extract(line, '^[ \t]*([^ \t]+)[ \t]+([^ \t]+)[ \t]+(.*)$', 1) AS hash_func,
            regexp_extract(line, '^[ \t]*([^ \t]+)[ \t]+([^ \t]+)[ \t]+(.*)$', 2) AS hash,
            regexp_extract(line, '^[ \t]*([^ \t]+)[ \t]+([^ \t]+)[ \t]+(.*)$', 3) AS path
  FROM l WHERE NOT regexp_full_match(line, '[ \t]*')
)
SELECT manifest_id, set_name, file_name, written_at, CAST(line_no AS INTEGER) AS line_no, hash_func, hash, path
FROM (SELECT *, row_number() OVER (PARTITION BY manifest_id, path ORDER BY line_no DESC) AS rn FROM p WHERE path <> '')
WHERE rn = 1
"""

_HISTORY_SQL = f"""
WITH rows AS ({MANIFEST_ROWS_SQL}),
h AS (
  SELECT *, lag(hash) OVER (PARTITION BY set_name, path ORDER BY written_at, manifest_id) AS prev_hash
  FROM rows
)
"""

CHANGE_STATUS_SQL = _HISTORY_SQL + """
SELECT manifest_id, path,
  CASE WHEN prev_hash IS NULL THEN 'new' WHEN prev_hash = hash THEN 'same' ELSE 'changed' END AS status
FROM h
"""

REBUILT_CATALOG_SQL = _HISTORY_SQL + """
SELECT set_name, path,
  arg_max(hash_func, (written_at, manifest_id)) AS hash_func,
  arg_max(hash, (written_at, manifest_id)) AS hash,
  arg_max(manifest_id, (written_at, manifest_id)) AS last_manifest_id,
  count(*) FILTER (WHERE prev_hash IS NULL OR prev_hash <> hash) AS n_changes
FROM h GROUP BY set_name, path
"""

MERGED_CATALOG_SQL = _HISTORY_SQL + """
SELECT set_name, path,
  arg_max(hash_func, (written_at, manifest_id)) AS hash_func,
  arg_max(hash, (written_at, manifest_id)) AS hash,
  arg_min(manifest_id, (written_at, manifest_id)) AS first_manifest_id,
  arg_max(manifest_id, (written_at, manifest_id)) AS last_manifest_id,
  arg_max(manifest_id, (written_at, manifest_id)) FILTER (WHERE prev_hash IS NULL OR prev_hash <> hash) AS stored_manifest_id
FROM h GROUP BY set_name, path
"""

EXPORTED_LINES_SQL = f"""
WITH rows AS ({MANIFEST_ROWS_SQL})
SELECT manifest_id, path, hash_func || ' ' || hash || ' ' || path AS line
FROM rows
WHERE NOT regexp_matches(path, '[\\r\\n]') AND NOT regexp_matches(path, '^[ \\t]')
"""
