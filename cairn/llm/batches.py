"""Helpers for Arrow stages over documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.session import fresh_dir, ship_package


def map_batches(rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``rows``; a batch is all a task holds at once."""
    ship_package(rows.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return rows.mapInArrow(run, schema)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the shared checkpoint folder, and read from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def fold_of(key: Column | str, folds: int) -> Column:
    """The fold, from 0, that a row belongs to by the CRC-32 of its key as text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string").cast("binary")) % folds
