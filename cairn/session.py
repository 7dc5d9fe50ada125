"""Session helpers: where jobs keep their working tables, and shipping this package to workers."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep intermediate tables write below it, so that a lost
    executor never loses state that lives on one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def many_tasks(spark: SparkSession) -> int:
    """Several tasks per core, for work that takes longer than its bytes let Spark expect."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)


def mounted(target: str) -> str:
    """The folder as tasks open it: a plain path, also where it is given as a ``file:`` address."""
    scheme, colon, rest = target.partition(":")
    if not colon or "/" in scheme:
        return target
    if scheme != "file":
        raise ValueError(f"files can only be written to and listed in a folder that every executor mounts, not in {scheme}:")
    return "/" + rest.lstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Make ``cairn`` importable in Python workers (once per application).

    Arrow stages pickle functions by reference to this package, so every worker needs it. The
    zip of the package's source is built on the driver and handed to ``addPyFile``, the same
    path ``--py-files`` takes. Spark's file server then copies it to every executor, so no
    executor reads the driver's folder, and no data or job state is kept there.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="cairn-pkg-"), "cairn.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for fname in names:
                if fname.endswith((".py", ".sql")):
                    full = os.path.join(folder, fname)
                    zf.write(full, os.path.join("cairn", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the (possibly remote) file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
