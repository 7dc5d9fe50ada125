"""Backup sets kept by the older controller: resolve each manifest path to its stored object and
verify what is stored.

An incremental set version only stores new and changed files, so a path of manifest M is held
by the latest manifest of the same set, up to M, that has an object for it. That is an as-of
lookup, written as a union of manifest rows and object rows per ``(set_name, path)`` with a
running ``last(..., ignorenulls)`` window: no range join, and the window is bounded by one
path's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.manifests import MANIFEST_ROWS_SQL


def _objects_per_manifest_path(objects: DataFrame, order: DataFrame) -> DataFrame:
    per = objects.groupBy("manifest_id", "path").agg(
        F.min("object_id").alias("object_id"), F.count(F.lit(1)).alias("n_objects")
    )
    return per.join(order.select("manifest_id", "set_name", "ordinal"), "manifest_id")


def resolve_sources(rows: DataFrame, objects: DataFrame, order: DataFrame) -> DataFrame:
    """Per manifest row: the source manifest, its smallest object id and the object count there."""
    rows = rows.select("manifest_id", "set_name", "path").join(order.select("manifest_id", "ordinal"), "manifest_id")
    objs = _objects_per_manifest_path(objects, order)
    events = rows.select(
        "set_name", "path", "ordinal", F.lit(1).alias("kind"), "manifest_id", F.lit(None).cast("struct<src:bigint,ord:int,object_id:bigint,n:bigint>").alias("obj")
    ).unionByName(
        objs.select(
            "set_name",
            "path",
            "ordinal",
            F.lit(0).alias("kind"),
            F.lit(None).cast("bigint").alias("manifest_id"),
            F.struct(
                F.col("manifest_id").alias("src"),
                F.col("ordinal").cast("int").alias("ord"),
                "object_id",
                F.col("n_objects").alias("n"),
            ).alias("obj"),
        )
    )
    w = Window.partitionBy("set_name", "path").orderBy("ordinal", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("src", F.last("obj", ignorenulls=True).over(w)).filter(F.col("kind") == 1)
    return found.select(
        "manifest_id",
        "path",
        F.col("src.src").alias("source_manifest_id"),
        F.col("src.object_id").alias("object_id"),
        F.col("src.n").alias("n_objects"),
        (F.col("ordinal") - F.col("src.ord")).cast("int").alias("versions_back"),
    )


def verify_backup(rows: DataFrame, objects: DataFrame, decoded: DataFrame, order: DataFrame) -> DataFrame:
    """Verdict per manifest row (ok, mismatch, missing, ambiguous, decode_error) plus orphans.

    ``decoded`` is the per-object decode result (object_id, status, content_sha256); each object
    is decoded once however many manifests point at it.
    """
    sha_rows = rows.filter(F.col("hash_func") == "sha256")
    src = resolve_sources(sha_rows, objects, order)
    checked = (
        src.join(sha_rows.select("manifest_id", "path", "hash"), ["manifest_id", "path"])
        .join(decoded.select("object_id", F.col("status").alias("d_status"), F.col("content_sha256").alias("d_sha")), "object_id", "left")
    )
    verdict = (
        F.when(F.col("source_manifest_id").isNull(), "missing")
        .when(F.col("n_objects") >= 2, "ambiguous")
        .when(F.col("d_status") != "ok", "decode_error")
        .when(F.col("d_sha") != F.col("hash"), "mismatch")
        .otherwise("ok")
    )
    verdicts = checked.select(
        "manifest_id",
        "path",
        F.when(F.col("source_manifest_id").isNotNull() & (F.col("n_objects") < 2), F.col("object_id")).alias("object_id"),
        verdict.alias("verdict"),
        "hash",
    )
    listed = rows.select("manifest_id", "path")
    orphans = objects.join(listed, ["manifest_id", "path"], "left_anti").select(
        "manifest_id", "path", "object_id", F.lit("orphan").alias("verdict"), F.lit(None).cast("string").alias("hash")
    )
    return verdicts.unionByName(orphans)


def carried_forward(rows: DataFrame, order: DataFrame) -> DataFrame:
    """Manifest rows, also repeated for every later manifest of the set until the path is listed again."""
    placed = rows.join(order.select("manifest_id", "ordinal"), "manifest_id")
    path = Window.partitionBy("set_name", "path").orderBy("ordinal")
    last = order.groupBy("set_name").agg(F.max("ordinal").alias("_last"))
    until = F.coalesce(F.lead("ordinal").over(path) - 1, F.col("_last"))
    spans = placed.join(last, "set_name").withColumn("_until", until)
    spans = spans.select("set_name", "path", "hash_func", "hash", F.explode(F.sequence("ordinal", "_until")).alias("ordinal"))
    return spans.join(order.select("set_name", "ordinal", "manifest_id"), ["set_name", "ordinal"]).drop("ordinal")


def restore_backup_set(rows: DataFrame, objects: DataFrame, decoded: DataFrame, order: DataFrame) -> DataFrame:
    """Per file of each manifest: whether any stored copy, old ones included, gives back its content.

    ``decoded`` is the per-object decode result (object_id, status, size, content_sha256). A good
    copy is found by path and content hash, so one path's history is never joined with itself.
    """
    wanted = rows.filter(F.col("hash_func") == "sha256").select("manifest_id", "set_name", "path", "hash")
    wanted = wanted.join(order.select("manifest_id", "ordinal"), "manifest_id")
    stored = objects.select("object_id", "manifest_id", "path").join(order.select("manifest_id", "set_name", "ordinal"), "manifest_id")
    good = stored.join(decoded.filter(F.col("status") == "ok").select("object_id", "size", F.col("content_sha256").alias("hash")), "object_id")
    copies = good.select("set_name", "path", "hash", "ordinal", F.struct(F.col("manifest_id").alias("source"), "size").alias("copy"))
    events = wanted.unionByName(copies, allowMissingColumns=True)
    past = Window.partitionBy("set_name", "path", "hash").orderBy("ordinal").rangeBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("copy").isNotNull(), F.struct("ordinal", "copy"))).over(past)
    found = events.withColumn("_found", latest["copy"]).filter(F.col("copy").isNull())
    oldest = stored.groupBy("set_name", "path").agg(F.min("ordinal").alias("_oldest"))
    found = found.join(oldest, ["set_name", "path"], "left")
    has_candidate = F.coalesce(F.col("_oldest") <= F.col("ordinal"), F.lit(False))
    status = F.when(F.col("_found").isNotNull(), "ok").when(has_candidate, "damaged").otherwise("missing")
    return found.select(
        "manifest_id",
        "path",
        status.alias("status"),
        F.col("_found.source").alias("source_manifest_id"),
        F.col("_found.size").alias("size"),
        F.when(F.col("_found").isNotNull(), F.col("hash")).alias("content_sha256"),
    )


def verify_summary(verdicts: DataFrame) -> DataFrame:
    """Run-level verdict per manifest: ``all_ok`` is false when any row is not ok."""
    return verdicts.groupBy("manifest_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("verdict") != "ok", 1)).alias("faults"),
        (F.count(F.when(F.col("verdict") != "ok", 1)) == 0).alias("all_ok"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB).

BACKUP_SOURCES_SQL = f"""
WITH rows AS ({MANIFEST_ROWS_SQL}),
ord AS (SELECT manifest_id, set_name, row_number() OVER (PARTITION BY set_name ORDER BY written_at, manifest_id) AS ordinal
        FROM manifest_files),
objs AS (
  SELECT o.manifest_id, o.path, min(o.object_id) AS object_id, any_value(d.set_name) AS set_name, any_value(d.ordinal) AS ordinal
  FROM stored_objects o JOIN ord d ON o.manifest_id = d.manifest_id GROUP BY o.manifest_id, o.path
),
r AS (SELECT rows.manifest_id, rows.path, rows.set_name, ord.ordinal FROM rows JOIN ord USING (manifest_id) WHERE rows.hash_func = 'sha256'),
best AS (
  SELECT r.manifest_id, r.path, max(b.ordinal) AS src_ord, any_value(r.ordinal) AS ordinal
  FROM r LEFT JOIN objs b ON b.set_name = r.set_name AND b.path = r.path AND b.ordinal <= r.ordinal
  GROUP BY r.manifest_id, r.path
)
SELECT best.manifest_id, best.path, b.manifest_id AS source_manifest_id, b.object_id,
       CAST(best.ordinal - best.src_ord AS INTEGER) AS versions_back
FROM best JOIN r USING (manifest_id, path)
LEFT JOIN objs b ON b.set_name = r.set_name AND b.path = best.path AND b.ordinal = best.src_ord
"""
