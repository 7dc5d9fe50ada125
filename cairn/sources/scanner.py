"""List a folder tree on shared storage as a DataFrame, with bytes hashed on the executors.

The walk goes level by level: each level is a DataFrame of folders, spread over tasks, and each
task lists its folders with ``os.scandir``. The folders found become the next level. A folder with
millions of entries is listed by one task, but its files are then dealt out by path and hashed by
all tasks. The driver only learns whether there is a next level. Unreadable entries are reported with an error instead of being dropped;
symbolic links are skipped; empty files, dot files and names with ``=`` or brackets are kept
(Spark's own ``binaryFile`` source would skip some of them).
"""

from __future__ import annotations

import hashlib
import os
import stat
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import fresh_dir, mounted, ship_package

ENTRY_SCHEMA = "path string, is_dir boolean, size long, mtime timestamp, content_sha256 string, mode int, error string"
ROWS_AT_ONCE = 10_000


def _hash_file(full: str) -> str:
    h = hashlib.sha256()
    with open(full, "rb") as fh:
        for block in iter(lambda: fh.read(1 << 20), b""):
            h.update(block)
    return h.hexdigest()


def _list_factory(root: str):
    import datetime as dt

    def entries_of(folder):
        """Rows of everything in ``folder``; no file is read yet."""
        try:
            entries = list(os.scandir(os.path.join(root, folder) if folder else root))
        except OSError as exc:
            yield folder, True, None, None, None, None, f"cannot list: {exc.strerror or exc}"
            return
        for entry in entries:
            rel = f"{folder}/{entry.name}" if folder else entry.name
            try:
                rel.encode()
            except UnicodeEncodeError:
                shown = os.fsencode(rel).decode("utf-8", "backslashreplace")
                yield shown, entry.is_dir(follow_symlinks=False), None, None, None, None, "name is not valid UTF-8"
                continue
            try:
                if entry.is_symlink():
                    continue
                st = entry.stat(follow_symlinks=False)
            except OSError as exc:
                yield rel, False, None, None, None, None, f"cannot stat: {exc.strerror or exc}"
                continue
            if stat.S_ISDIR(st.st_mode) or stat.S_ISREG(st.st_mode):
                mtime = dt.datetime.fromtimestamp(int(st.st_mtime), dt.timezone.utc)
                yield rel, stat.S_ISDIR(st.st_mode), st.st_size, mtime, None, st.st_mode, None

    names = ["path", "is_dir", "size", "mtime", "content_sha256", "mode", "error"]
    types = [pa.string(), pa.bool_(), pa.int64(), pa.timestamp("us", tz="UTC"), pa.string(), pa.int32(), pa.string()]

    def run(batches):
        rows = (row for batch in batches for folder in batch.column("path").to_pylist() for row in entries_of(folder))
        while some := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], names=names)

    return run


def _hash_factory(root: str):
    def run(batches):
        for batch in batches:
            hashes, errors = [], []
            for path in batch.column("path").to_pylist():
                sha = error = None
                try:
                    sha = _hash_file(os.path.join(root, path))
                except OSError as exc:
                    error = f"cannot read: {exc.strerror or exc}"
                hashes.append(sha)
                errors.append(error)
            new = {"content_sha256": pa.array(hashes, pa.string()), "error": pa.array(errors, pa.string())}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in names], names=names)

    return run


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file and folder below ``root`` (a folder every executor can read)."""
    ship_package(spark)
    root = mounted(root)
    work = fresh_dir(spark, "scan")
    cores = spark.sparkContext.defaultParallelism
    frontier = spark.createDataFrame([("",)], "path string")
    level = 0
    while True:
        listed = frontier.repartition(cores, "path").mapInArrow(_list_factory(root), ENTRY_SCHEMA)
        listed.write.mode("overwrite").parquet(f"{work}/listed/level={level}")
        done = spark.read.parquet(f"{work}/listed/level={level}")
        frontier = done.filter(F.col("is_dir") & F.col("error").isNull()).select("path")
        if frontier.isEmpty():
            break
        level += 1
    entries = spark.read.parquet(f"{work}/listed").select("path", "is_dir", "size", "mtime", "content_sha256", "mode", "error")
    readable = ~F.col("is_dir") & F.col("error").isNull()
    files = entries.filter(readable).repartition(4 * cores, "path")
    files.mapInArrow(_hash_factory(root), ENTRY_SCHEMA).write.parquet(f"{work}/hashed")
    return entries.filter(~readable).unionByName(spark.read.parquet(f"{work}/hashed"))
