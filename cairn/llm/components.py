"""Connected components of a large graph by alternating stars.

Every round links each node's larger neighbours to its smallest one, then does the same with its
smaller neighbours. The links shrink to one star for each component after a number of rounds that
grows with the logarithm of its size. Hubs are aggregated before the shuffle, and the joins read
plain tables, so adaptive execution can split a hub's links among tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.batches import saved
from cairn.session import ship_package

# Links that one task joins up at most; more are shrunk by rounds over all tasks.
MAX_LOCAL_LINKS = 500_000


def _links(frame: DataFrame) -> DataFrame:
    return frame.filter("hi <> lo").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(hi, lo))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is its smallest node.

    Self-links and repeated links are harmless. Nodes without a link to another are left out.
    """
    links = saved(_links(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))), "links")
    seen = _digest(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = saved(both.groupBy("hi").agg(F.min("lo").alias("m")), "lowest")
        large = (
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
            .join(lowest.withColumnRenamed("hi", "u"), "u")
            .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo"))
        )
        large = saved(_links(large), "large-star")
        lowest = saved(large.groupBy("hi").agg(F.min("lo").alias("m")), "lowest")
        small = large.join(lowest, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("x")
        )
        links = saved(_links(small.select("x.*")), "links")
        now = _digest(links)
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.unionByName(links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    top: dict[int, int] = {}

    def find(node: int) -> int:
        while (up := top.setdefault(node, node)) != node:
            top[node] = node = top[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            top[max(a, b)] = min(a, b)
    nodes = list(top)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(list(map(find, nodes)), pa.int64())], ["node", "component"])


def components_of_links(edges: DataFrame) -> DataFrame:
    """The same as ``connected_components`` in one step where there are few links.

    ``edges`` is read twice, so it should be a table. Nodes that only link to themselves may occur.
    """
    if edges.limit(MAX_LOCAL_LINKS + 1).count() > MAX_LOCAL_LINKS:
        return connected_components(edges)
    ship_package(edges.sparkSession)
    return edges.select("a", "b").coalesce(1).mapInArrow(_union, "node long, component long")
