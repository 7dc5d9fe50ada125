"""Embedded streams and image headers as table jobs.

Parsing runs per file inside ``mapInArrow``; the files are spread over tasks, and each file's
segments are independent rows afterwards. Rebuilding a file brings its segments together by
hash partitioning on the file and sorting within partitions: a file is the unit that must come
back byte for byte.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import jpeg
from cairn.functions import streams as stream_codec
from cairn.operators.payloads import spread
from cairn.session import ship_package

OUTPUT_BYTES = 64 << 20  # segment data in one output batch

SEGMENT_SCHEMA = (
    "run_id long, path string, seg_id int, parent_id int, depth int, position array<long>, kind string, "
    "params string, length long, expanded_size long, reversible boolean, data binary"
)


def _expand_factory(kinds, allow_zlib: bool, min_size: int, carry: tuple):
    names = ("run_id", "path", "seg_id", "parent_id", "depth", "position", "kind", "params", "length", "expanded_size", "reversible", "data")
    types = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())

    def to_batch(rows, carried):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [*types, *carried])], names=[*names, *carry])

    def run(batches):
        for batch in batches:
            runs = batch.column("run_id").to_pylist()
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            extra_in = [batch.column(c).to_pylist() for c in carry]
            carried = [batch.schema.field(c).type for c in carry]
            out, size = [], 0
            for i, (run_id, path, content) in enumerate(zip(runs, paths, contents)):
                rows = stream_codec.flatten(stream_codec.expand(content or b"", kinds, allow_zlib, min_size))
                if not rows:  # an empty file is one empty literal, so every file keeps a row
                    rows = [(0, None, 0, (0,), "literal", None, 0, None, None, b"")]
                for seg_id, parent, depth, position, kind, params, length, expanded, reversible, data in rows:
                    out.append((run_id, path, seg_id, parent, depth, list(position), kind, params, length, expanded, reversible, data, *(c[i] for c in extra_in)))
                    size += len(data or b"")
                    if size >= OUTPUT_BYTES:
                        yield to_batch(out, carried)
                        out, size = [], 0
            if out:
                yield to_batch(out, carried)

    return run


def expand_streams(
    files: DataFrame, kinds=stream_codec.ALL_KINDS, allow_zlib: bool = False, min_size: int = stream_codec.MIN_SIZE, carry=()
) -> DataFrame:
    """Literal and decoded segments of every file (``run_id, path, content``), recursively.

    ``carry`` names columns of ``files`` copied onto each of the file's segment rows (for example
    the original size and hash, so a later check needs no second pass over the bytes).
    """
    ship_package(files.sparkSession)
    carry = tuple(carry)
    src = spread(files.select("run_id", "path", "content", *carry), "run_id", "path")
    schema = SEGMENT_SCHEMA + "".join(f", {f.name} {f.dataType.simpleString()}" for f in src.schema.fields if f.name in carry)
    return src.mapInArrow(_expand_factory(tuple(kinds), allow_zlib, min_size, carry), schema)


def scan_streams(segments: DataFrame) -> DataFrame:
    """One row per stream found at any nesting level (literal segments left out)."""
    found = segments.filter(F.col("kind") != "literal")
    return found.select(
        "run_id",
        "path",
        "position",
        "kind",
        "depth",
        "length",
        "expanded_size",
        F.coalesce("reversible", F.lit(False)).alias("reversible"),
    )


def stream_stats(streams: DataFrame) -> DataFrame:
    """Per kind and in total: streams found, reversible, deepest nesting; kinds never reversible."""
    per = streams.rollup("kind").agg(
        F.count(F.lit(1)).alias("found"),
        F.count(F.when(F.col("reversible"), 1)).alias("reversible"),
        F.max("depth").alias("deepest"),
    )
    return per.withColumn("kind", F.coalesce("kind", F.lit("(all)"))).withColumn(
        "never_reversible", F.col("reversible") == 0
    )


RESTORED_SCHEMA = "run_id long, path string, size long, content_sha256 string"

_SEGMENT_FIELDS = ("seg_id", "parent_id", "depth", "position", "kind", "params", "length", "expanded_size", "reversible", "data")


def _restore_factory(carry: tuple):
    def rebuilt_row(key, rows, extra):
        rebuilt = stream_codec.restore(stream_codec.unflatten(rows))
        return (key[0], key[1], len(rebuilt), hashlib.sha256(rebuilt).hexdigest(), *extra)

    def run(batches):
        """Rebuild files from segment rows sorted by ``(run_id, path, seg_id)`` within the partition.

        A file's rows are contiguous, so a file is finished when the key changes; one that spans
        two Arrow batches is carried over to the next.
        """
        key, rows, extra = None, [], ()
        out = []
        names = ["run_id", "path", "size", "content_sha256", *carry]

        def flush(types):
            nonlocal out
            arrays = [pa.array([r[i] for r in out], t) for i, t in enumerate(types)]
            out = []
            return pa.RecordBatch.from_arrays(arrays, names=names)

        types = None
        for batch in batches:
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), *[batch.schema.field(c).type for c in carry]]
            cols = [batch.column(name).to_pylist() for name in ("run_id", "path", *_SEGMENT_FIELDS, *carry)]
            width = len(_SEGMENT_FIELDS)
            for run_id, path, *rest in zip(*cols):
                if (run_id, path) != key:
                    if key is not None:
                        out.append(rebuilt_row(key, rows, extra))
                    key, rows, extra = (run_id, path), [], tuple(rest[width:])
                rows.append(tuple(rest[:width]))
            if out:
                yield flush(types)
        if key is not None:
            out.append(rebuilt_row(key, rows, extra))
            yield flush(types)

    return run


def restore_streams(segments: DataFrame, carry=()) -> DataFrame:
    """Rebuild every file from its segments, re-encoding innermost streams first.

    Segments are hash-partitioned by file and sorted within each partition, so one Arrow pass
    rebuilds file after file without a per-file group object; a file never spans two tasks.
    Columns named in ``carry`` are passed through from each file's segment rows.
    """
    ship_package(segments.sparkSession)
    carry = tuple(carry)
    ordered = segments.repartition("run_id", "path").sortWithinPartitions("run_id", "path", "seg_id")
    src = ordered.select("run_id", "path", *_SEGMENT_FIELDS, *carry)
    schema = RESTORED_SCHEMA + "".join(f", {f.name} {f.dataType.simpleString()}" for f in src.schema.fields if f.name in carry)
    return src.mapInArrow(_restore_factory(carry), schema)


IMAGE_SCHEMA = (
    "run_id long, path string, status string, coding string, width int, height int, "
    "components array<struct<id:int,h:int,v:int>>, trailing long"
)


def _images(batches):
    comp_type = pa.list_(pa.struct([("id", pa.int32()), ("h", pa.int32()), ("v", pa.int32())]))
    for batch in batches:
        runs = batch.column("run_id").to_pylist()
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        profiles = [jpeg.profile(c) for c in contents]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(runs, pa.int64()),
                pa.array(paths, pa.string()),
                pa.array([p["status"] for p in profiles], pa.string()),
                pa.array([p["coding"] for p in profiles], pa.string()),
                pa.array([p["width"] for p in profiles], pa.int32()),
                pa.array([p["height"] for p in profiles], pa.int32()),
                pa.array([p["components"] for p in profiles], comp_type),
                pa.array([p["trailing"] for p in profiles], pa.int64()),
            ],
            names=["run_id", "path", "status", "coding", "width", "height", "components", "trailing"],
        )


def profile_images(files: DataFrame) -> DataFrame:
    """Header facts of every file named ``.jpg`` or ``.jpeg`` (``run_id, path, content``)."""
    ship_package(files.sparkSession)
    src = spread(files.select("run_id", "path", "content"), "run_id", "path")
    return src.mapInArrow(_images, IMAGE_SCHEMA)
