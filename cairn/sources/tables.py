"""Readers for the workload's Parquet tables.

Each table lives as ``<root>/<name>.parquet``. Reads are lazy, so Catalyst prunes columns and
pushes filters down to the scan; callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "scan_runs",
    "file_scans",
    "manifest_files",
    "stored_objects",
    "change_feed",
    "vault_commits",
    "vault_journal",
    "vault_chunks",
    "route_rules",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to all tables of one data folder: ``Tables(spark, root).file_scans``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
