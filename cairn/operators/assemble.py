"""Size and SHA-256 of files rebuilt from ordered pieces, without holding a file in one value.

A binary cell is limited to 2 GiB and memory runs out sooner, so a large file cannot be
concatenated into one row. Instead the pieces are hash-partitioned by file and sorted by their
sequence number within each partition; one Arrow pass feeds them, in order, to a running
SHA-256 per file. A file never spans two tasks, and a task holds one piece at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from cairn.session import ship_package


EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # SHA-256 of no bytes

# Arrow types of the key columns this helper accepts.
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _digest_factory(keys: tuple, data: str, key_types: list, good: str | None):
    def run(batches):
        import hashlib

        cur, h, n, missing, bad = None, None, 0, 0, 0
        out_keys: list[list] = [[] for _ in keys]
        out: dict[str, list] = {"size": [], "content_sha256": [], "missing_pieces": [], "bad_pieces": []}

        def emit():
            for i, v in enumerate(cur):
                out_keys[i].append(v)
            out["size"].append(n)
            out["content_sha256"].append(h.hexdigest())
            out["missing_pieces"].append(missing)
            out["bad_pieces"].append(bad)

        def flush():
            arrays = [pa.array(v, t) for v, t in zip(out_keys, key_types)]
            arrays += [pa.array(out["size"], pa.int64()), pa.array(out["content_sha256"], pa.string())]
            names = [*keys, "size", "content_sha256"]
            if good is not None:
                arrays += [pa.array(out["missing_pieces"], pa.int64()), pa.array(out["bad_pieces"], pa.int64())]
                names += ["missing_pieces", "bad_pieces"]
            for v in (*out_keys, *out.values()):
                v.clear()
            return pa.RecordBatch.from_arrays(arrays, names=names)

        for batch in batches:
            cols = [batch.column(k).to_pylist() for k in keys]
            flags = batch.column(good).to_pylist() if good is not None else None
            pieces = batch.column(data)
            for i in range(batch.num_rows):
                key = tuple(c[i] for c in cols)
                if key != cur:
                    if cur is not None:
                        emit()
                    cur, h, n, missing, bad = key, hashlib.sha256(), 0, 0, 0
                if flags is not None and flags[i] is None:
                    missing += 1
                elif flags is not None and not flags[i]:
                    bad += 1
                piece = pieces[i].as_py()
                if piece is not None:
                    h.update(piece)
                    n += len(piece)
            if out["size"]:
                yield flush()
        if cur is not None:
            emit()
            yield flush()

    return run


def ordered_digest(pieces: DataFrame, keys: Sequence[str], seq: str, data: str, good: str | None = None) -> DataFrame:
    """Per key: ``size`` and ``content_sha256`` of the ``data`` pieces concatenated in ``seq`` order.

    With ``good`` (a nullable boolean per piece) it also counts ``missing_pieces`` (null) and
    ``bad_pieces`` (false), so a status needs no second pass. Keys without pieces are absent;
    callers give them the empty file's size and hash.
    """
    ship_package(pieces.sparkSession)
    keys = tuple(keys)
    flag = (good,) if good is not None else ()
    ordered = pieces.select(*keys, seq, data, *flag).repartition(*keys).sortWithinPartitions(*keys, seq)
    types = {f.name: f.dataType.simpleString() for f in ordered.schema.fields}
    key_types = [_ARROW_TYPES[types[k]] for k in keys]
    schema = ", ".join(f"{k} {types[k]}" for k in keys)
    extra = ", missing_pieces long, bad_pieces long" if good is not None else ""
    return ordered.mapInArrow(_digest_factory(keys, data, key_types, good), f"{schema}, size long, content_sha256 string{extra}")
