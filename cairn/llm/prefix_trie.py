"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share these turns' nodes. Distinct conversations are
sorted, so neighbours share the most, and each pair of neighbours is an edge as deep as their common
beginning. Edges are taken in descending depth by union-find: a merge makes a branching node. This
happens block by block. The nodes on a block's edges may go on in the next block; they are contracted
to partial sums, which add up over all blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.batches import saved
from cairn.operators.joins import broadcast_if_small
from cairn.session import ship_package

# A turn in a sequence: a hash of role and text, then the text's number of characters.
HASH_BYTES, LENGTH_BYTES = 16, 4
TURN_BYTES = HASH_BYTES + LENGTH_BYTES
NOWHERE = -1

NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_chars long, end_id binary"
)


def _turn(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    hashed = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary"), 256)
    return F.unhex(F.concat(F.substring(hashed, 1, 2 * HASH_BYTES), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0")))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two sequences begin with in common; ``NOWHERE`` if one does not exist."""
    return NOWHERE if a is None or b is None else len(commonprefix([a, b])) // TURN_BYTES


@dataclass
class Node:
    """The top of a tree over neighbouring sequences, while union-find still raises it."""

    depth: int
    first: int  # the sequences it covers
    last: int
    conv_id: int | None
    n_convs: int
    n_leaves: int
    end_id: bytes | None
    n_children: int = 0
    saved_chars: int = 0
    below: list[int] = field(default_factory=list)  # result rows of its children


def build_forest(block: list[tuple[bytes, int, int | None, bytes]], before: int, after: int) -> list[list]:
    """Nodes of a block of sorted distinct ``(sequence, copies, smallest id, end_id)``.

    ``before`` and ``after`` are the turns that its first and last sequence share with their
    neighbours outside. Nodes that go on outside have a ``key`` and hold this block's part of each
    sum; their children name it as ``parent_key``.
    """
    shared = [before, *(shared_turns(a[0], b[0]) for a, b in zip(block, block[1:])), after]
    tops, end, rows = [], len(block) - 1, []
    for k, (sequence, copies, conv_id, end_id) in enumerate(block):
        depth = len(sequence) // TURN_BYTES
        tops.append(Node(depth, k, k, conv_id, copies, int(shared[k + 1] < depth), end_id))

    def finish(node: Node) -> tuple[int, bool]:
        """Write the node's row; returns its place, and whether this block is the first to hold it."""
        sequence, new = block[node.first][0], node.depth > shared[node.first]
        stop = node.depth * TURN_BYTES
        node.saved_chars += (node.n_convs - new) * int.from_bytes(sequence[stop - LENGTH_BYTES : stop])
        goes_on = not new or (node.last == end and node.depth <= after)
        key = hashlib.md5(sequence[:stop]).digest() if goes_on else None
        for child in node.below:
            rows[child][1 if goes_on else 4] = key if goes_on else node.conv_id
        counts = node.n_convs, node.n_children, node.n_leaves, node.saved_chars
        rows.append([key, None, node.conv_id, node.depth, None, *counts, node.end_id])
        return len(rows) - 1, new

    def raise_to(node: Node, depth: int) -> None:
        while node.depth > depth:
            row, new = finish(node)
            node.depth, node.n_children, node.below, node.end_id = node.depth - 1, int(new), [row], None

    group = list(range(len(block)))

    def find(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    for edge in sorted(range(1, len(block)), key=lambda k: -shared[k]):
        left, right = tops[find(edge - 1)], tops[find(edge)]
        raise_to(left, shared[edge])
        raise_to(right, shared[edge])
        group[right.first] = left.first
        left.last = right.last
        left.conv_id = min((i for i in (left.conv_id, right.conv_id) if i is not None), default=None)
        left.n_convs += right.n_convs
        left.n_children += right.n_children
        left.n_leaves += right.n_leaves
        left.saved_chars += right.saved_chars
        left.below += right.below
    raise_to(tops[0], 0)
    finish(tops[0])
    return rows


def _build_forests(neighbours: dict[int, tuple[int, int]]):
    schema = pa.schema([(n, pa.binary() if t == "binary" else pa.int64()) for n, t in (c.split() for c in NODES.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by slice and sequence; a block is one batch's rows of one slice."""

        def blocks() -> Iterator[tuple[int, list[tuple]]]:
            for batch in batches:
                slices, rows = batch.column(0).to_pylist(), list(zip(*(c.to_pylist() for c in batch.columns[1:])))
                start = 0
                for k in range(1, len(rows) + 1):
                    if k == len(rows) or slices[k] != slices[start]:
                        yield slices[start], rows[start:k]
                        start = k
            yield NOWHERE, []

        def written(rows: list[list]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        slice_, block, before = NOWHERE, [], NOWHERE
        for next_slice, next_block in blocks():
            same = next_slice == slice_
            if block:
                after = shared_turns(block[-1][0], next_block[0][0]) if same else neighbours[slice_][1]
                yield written(build_forest(block, before, after))
                before = after
            if not same and next_block:
                before = neighbours[next_slice][0]
            slice_, block = next_slice, next_block

    return run


def _shared_at_edges(sliced: DataFrame) -> dict[int, tuple[int, int]]:
    """For each slice, the turns that its first and last sequence share with the slices beside it.

    These are two numbers for each partition of the sorted sequences.
    """
    edges = sliced.groupBy("slice").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
    along = Window.orderBy("slice")
    edges = edges.select("slice", "first", "last", F.lag("last").over(along).alias("left"), F.lead("first").over(along).alias("right"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            before, after = map(shared_turns, f["left"], f["first"]), map(shared_turns, f["last"], f["right"])
            yield pd.DataFrame({"slice": f["slice"], "before": list(before), "after": list(after)})

    found = edges.mapInPandas(count, "slice int, before int, after int").collect()
    return {r.slice: (r.before, r.after) for r in found}


class Trie(NamedTuple):
    """``nodes``: one row per distinct beginning. ``ends(conv_id, end_id)``: where conversations end."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The tree of all beginnings of the conversations in ``turns(conv_id, turn, role, text)``.

    Turns are ordered by ``turn``, null first. A null role or text is an empty one, and rows that
    repeat a turn are turns of their own, in an order that depends on their content only.
    Conversations without turns are those that only ``conversations(conv_id)`` names; they end at
    the root. All rows with a null ``conv_id`` are one conversation, which names a node only if
    no other reaches it. Other columns are ignored; without conversations there are no nodes.

    A node is the distinct sequence of a conversation's first ``depth`` turns. Columns: ``conv_id``
    (smallest conversation that begins so), ``depth``, ``parent_conv_id`` (null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included), ``saved_chars`` (characters that its subtree saves when each node's text is kept
    once) and ``end_id`` (null if no conversation ends there).
    """
    ship_package(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), "turn", _turn(F.col("role"), F.col("text")).alias("entry"))
    if conversations is not None:
        alone = conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast("binary").alias("entry"))
        rows = rows.unionByName(alone, allowMissingColumns=True)
    joined = F.expr("coalesce(listagg(entry) within group (order by turn, entry), x'')")
    sequences = saved(rows.groupBy("conv_id").agg(joined.alias("sequence")), "conversation-sequences")
    end_id = F.unhex(F.md5("sequence")).alias("end_id")
    distinct = sequences.groupBy("sequence").agg(F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"))
    sliced = distinct.repartitionByRange("sequence").select(
        F.spark_partition_id().alias("slice"), "sequence", "copies", "conv_id", end_id
    )
    sliced = saved(sliced, "sorted-sequences")

    dealt = sliced.repartition("slice").sortWithinPartitions("slice", "sequence")
    forests = saved(dealt.mapInArrow(_build_forests(_shared_at_edges(sliced)), NODES), "prefix-forests")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    others = [F.max(c).alias(c) for c in ("parent_key", "depth", "end_id")]
    merged = forests.filter("key is not null").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums, *others)
    merged = saved(merged, "merged-nodes")

    named = broadcast_if_small(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")))
    inside = forests.filter("key is null and parent_key is null").drop("key", "parent_key")
    below = forests.filter("key is null and parent_key is not null").unionByName(merged, allowMissingColumns=True)
    below = below.drop("key", "parent_conv_id").join(named, "parent_key", "left").drop("parent_key")
    return Trie(inside.unionByName(below), sequences.select("conv_id", end_id))
