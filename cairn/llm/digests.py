"""Checksums of groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from cairn.session import ship_package


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the neighbouring numbers of a group into one text."""
    for batch in batches:
        runs = []
        for group, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[0]):
            numbers = [n for _, n in rows]
            runs.append((group, numbers[0], ",".join(map(str, numbers))))
        groups, first, text = zip(*runs) if runs else ((), (), ())
        columns = [pa.array(groups, pa.binary()), pa.array(first, pa.int64()), pa.array(text, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["group", "first", "text"])


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts come sorted by group and first number; each is hashed and let go."""

    def digested(group: bytes, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([group], pa.binary()), pa.array([digest.hexdigest()])], ["group", "digest"])

    group, digest = None, None
    for batch in batches:
        done = []
        for next_group, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if digest is not None and next_group == group:
                digest.update(b"," + text.encode())
                continue
            if digest is not None:
                done.append(digested(group, digest))
            group, digest = next_group, hashlib.sha256(text.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if digest is not None:
        yield digested(group, digest)


def digest_groups(rows: DataFrame, group: str, number: str) -> DataFrame:
    """``(group, digest)``: SHA-256 of each binary ``group``'s numbers, ascending and comma-joined.

    Tasks join the numbers of their range of a group, and only these texts meet in one task, one
    after another. Rows where either column is null are left out.
    """
    ship_package(rows.sparkSession)
    known = rows.filter(rows[group].isNotNull() & rows[number].isNotNull()).select(group, number)
    ranges = known.repartitionByRange(group, number).sortWithinPartitions(group, number)
    runs = ranges.mapInArrow(_join_runs, "group binary, first long, text string")
    digests = runs.repartition("group").sortWithinPartitions("group", "first").mapInArrow(_digest_runs, "group binary, digest string")
    return digests.withColumnRenamed("group", group)
