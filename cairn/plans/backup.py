"""Backups in the catalog model: store new and changed files, write manifests, upsert the catalog.

``create_backup`` processes each tree's completed runs in order. It does so in *waves*: wave k
is the k-th completed run of every tree, so all trees advance together.

Each call backs up the completed runs that the store has no report for and numbers their waves on
from the store's last one, so calls over a growing scan table continue each other. Only the rows
of those runs are hashed. A staging pass lands their files once, with the bytes of new and changed
files. It also records each file's status against the catalog as it will stand before its run: the
last hash that an earlier run of this call or else the stored catalog lists for the path. Both come
from the partitioning by path that the clean listing already has. As each status is known by then,
no run's files have to wait for those of the run before. The call then

1. encodes the new and changed files of all its runs and writes them under ``objects/run_id=N``
   (dynamic partition overwrite, so a retried run replaces its partition);
2. writes the manifest of every file of each run under ``manifests/run_id=N``. A manifest row
   carries the tree, path, hash and status, so it is also the run's catalog delta: the upsert
   is an append of narrow rows, and its cost follows the run, not the size of the catalog;
3. writes the report rows last, wave by wave. They are the commit: :func:`backup_catalog` folds only
   the manifests of runs that have a report, so the catalog takes up each tree's runs in order, and
   a rerun skips every run that has one.

Only the last step is repeated per wave, and it writes one row per run, so a long history costs little.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.text import binary_size_text
from cairn.operators import changes, listing
from cairn.operators.joins import broadcast_if_small
from cairn.operators.payloads import compress_objects
from cairn.session import path_exists

# The files to store, in bytes before encoding, and the manifest rows that share one file of a run's folder, on average.
SLICE_BYTES = 8 << 20
SLICE_ROWS = 1_000_000

REPORT_COLUMNS = ["run_id", "files", "new_files", "changed_files", "same_files", "raw_bytes_stored", "stored_bytes"]
OBJECT_COLUMNS = ["run_id", "path", "route", "codec", "raw_size", "raw_sha256", "stored_size"]
# The stored objects table as written (run_id is its partition column, declared so it reads back as bigint).
OBJECTS_SCHEMA = (
    "path string, route string, codec string, raw_size bigint, raw_sha256 string, stored_size bigint, "
    "error string, payload binary, run_id bigint"
)


def write_backup_set(objects: DataFrame, store: str) -> DataFrame:
    """Persist encoded objects partitioned by run; rewriting a run replaces its partition.

    Returns the written table read back, without payloads.
    """
    spark = objects.sparkSession
    (
        objects.select(*OBJECT_COLUMNS, "error", "payload")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{store}/objects")
    )
    return spark.read.schema(OBJECTS_SCHEMA).parquet(f"{store}/objects").select(*OBJECT_COLUMNS)


MANIFEST_SCHEMA = "host string, root string, path string, hash_func string, hash string, status string, run_id bigint"
STAGED_SCHEMA = (
    "run_id bigint, host string, root string, path string, content_size bigint, content_sha256 string, "
    "status string, route string, content binary"
)
REPORT_SCHEMA = (
    "run_id bigint, files bigint, new_files bigint, changed_files bigint, same_files bigint, "
    "raw_bytes_stored bigint, input_bytes bigint, stored_bytes bigint, wave int"
)


def backup_reports(spark: SparkSession, store: str) -> DataFrame:
    """Report rows of all committed runs, with the ``wave`` that committed them."""
    if not path_exists(spark, f"{store}/reports"):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{store}/reports")


def _run_counts(runs: DataFrame, listed: DataFrame) -> DataFrame:
    """Files and bytes of every run, with its wave. A run without files has a row too, so that it counts as backed up."""
    counted = listed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status") == "new", 1)).alias("new_files"),
        F.count(F.when(F.col("status") == "changed", 1)).alias("changed_files"),
        F.count(F.when(F.col("status") == "same", 1)).alias("same_files"),
        F.coalesce(F.sum(F.when(F.col("status") != "same", F.col("content_size"))), F.lit(0)).cast("bigint").alias("raw_bytes_stored"),
        F.coalesce(F.sum("content_size"), F.lit(0)).cast("bigint").alias("input_bytes"),
    )
    return runs.select("run_id", "wave").join(counted, "run_id", "left").fillna(0)


def _sliced(rows: DataFrame, counts: DataFrame, share: Column) -> DataFrame:
    """``rows`` with a ``slice`` number: each run is cut by path into ``share`` slices, rounded up, and at least one."""
    slices = broadcast_if_small(counts.select("run_id", F.greatest(F.ceil(share), F.lit(1)).alias("_slices")))
    return rows.join(slices, "run_id").withColumn("slice", F.pmod(F.xxhash64("path"), "_slices")).drop("_slices")


def create_backup(file_scans: DataFrame, scan_runs: DataFrame, store: str) -> DataFrame:
    """Back up every completed run that ``store`` does not hold yet, in tree order.

    Returns one report row per run in the store. A run that is completed only after later runs of
    its tree were stored is backed up against the catalog those left.
    """
    spark = file_scans.sparkSession
    done = backup_reports(spark, store)
    last_wave = done.agg(F.max("wave")).first()[0] or 0
    staged = f"{store}/staging/{uuid.uuid4().hex[:12]}"
    pending = scan_runs.filter(F.col("finished_at").isNotNull()).join(done.select("run_id"), "run_id", "left_anti")
    pending.write.parquet(f"{staged}/scan_runs")
    pending = spark.read.parquet(f"{staged}/scan_runs")
    runs = listing.ordered_runs(pending).withColumn("wave", F.col("wave") + last_wave)
    first_id, last_id, waves = runs.agg(F.min("run_id"), F.max("run_id"), F.max("wave")).first()
    if waves is None:
        return done
    run_ids = broadcast_if_small(runs.select("run_id"))
    # The range lets Parquet skip blocks of other runs; the join drops their remaining rows before any is hashed.
    scans = file_scans.filter(F.col("run_id").between(first_id, last_id)).join(run_ids, "run_id", "left_semi")
    planned = changes.plan_backup(listing.listing_files(scans, pending, keep_content=True), backup_catalog(spark, store))
    planned.select(
        "run_id", "host", "root", "path", "content_size", "content_sha256", "status", "route",
        F.when(F.col("store"), F.col("content")).alias("content"),
    ).write.parquet(f"{staged}/listing")
    listed = spark.read.schema(STAGED_SCHEMA).parquet(f"{staged}/listing")
    _run_counts(runs, listed).write.parquet(f"{staged}/counts")
    counts = spark.read.parquet(f"{staged}/counts")
    # Each run is written by as few tasks as its size allows, as every task adds a file to the run's folder.
    to_store = listed.filter(F.col("status") != "same").select("run_id", "path", "route", "content")
    to_store = _sliced(to_store, counts, F.col("raw_bytes_stored") / SLICE_BYTES)
    objects = write_backup_set(compress_objects(to_store, deal_by=("run_id", "slice")), store)
    # The manifest lists every file of the run, with the hash of the bytes that were read.
    # It is a table, so a path holding a line break is listed too (legacy text is an export),
    # and written after the objects, so the catalog it extends never points at missing bytes.
    manifest = listed.select("run_id", "host", "root", "path", F.lit("sha256").alias("hash_func"), F.col("content_sha256").alias("hash"), "status")
    (
        _sliced(manifest, counts, F.col("files") / SLICE_ROWS)
        .repartition("run_id", "slice")
        .drop("slice")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{store}/manifests")
    )
    # Only runs that stored files now are looked up: a stopped call may have left others' objects.
    storing = counts.filter(F.col("new_files") + F.col("changed_files") > 0).select("run_id")
    stored = objects.filter(F.col("run_id").between(first_id, last_id)).join(storing, "run_id", "left_semi")
    stored = stored.groupBy("run_id").agg(F.sum("stored_size").cast("bigint").alias("stored_bytes"))
    counts.join(stored, "run_id", "left").fillna(0).write.parquet(f"{staged}/totals")
    totals = spark.read.parquet(f"{staged}/totals")
    for k in range(last_wave + 1, waves + 1):
        totals.filter(F.col("wave") == k).drop("wave").coalesce(1).write.mode("overwrite").parquet(f"{store}/reports/wave={k}")
    return backup_reports(spark, store)


CATALOG_COLUMNS = ["host", "root", "path", "hash_func", "hash", "last_run_id", "stored_run_id"]


def backup_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The catalog after the last committed run: per ``(host, root, path)`` the latest hash.

    ``stored_run_id`` is the last run that stored the path's bytes (its status was new or
    changed). Only runs with a report count, so a run that stopped half way is invisible. The
    fold is one partial aggregate per path over narrow manifest rows.
    """
    if not path_exists(spark, f"{store}/reports"):
        return spark.createDataFrame([], "host string, root string, path string, hash_func string, hash string, last_run_id bigint, stored_run_id bigint")
    done = backup_reports(spark, store).select("run_id", "wave")
    rows = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/manifests").join(done, "run_id")
    folded = rows.groupBy("host", "root", "path").agg(
        F.max_by(F.struct("hash_func", "hash", "run_id"), "wave").alias("last"),
        F.max_by(F.col("run_id"), F.when(F.col("status") != "same", F.col("wave"))).alias("stored_run_id"),
    )
    return folded.select("host", "root", "path", "last.hash_func", "last.hash", F.col("last.run_id").alias("last_run_id"), "stored_run_id")


def size_report(reports: DataFrame) -> DataFrame:
    """Per backed-up run: files, input bytes, stored bytes and input bytes as binary-unit text."""
    return reports.select(
        "run_id", "files", "input_bytes", "stored_bytes", binary_size_text(F.col("input_bytes")).alias("input_text")
    )
