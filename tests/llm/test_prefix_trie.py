"""The prefix tree against one built from every beginning of every conversation."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cairn.llm import digests, prefix_trie, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def branching(rng, count, copies=1):
    """Made-up conversations that repeat earlier ones up to some turn; ids are dealt at random."""
    talks = [[]]
    for _ in range(count):
        old = rng.choice(talks)
        talks.append(old[: rng.randint(0, len(old))] + [(rng.choice(["user", "bot"]), "x" * rng.randint(0, 3)) for _ in range(rng.randint(0, 3))])
    talks += [t for t in talks[:5] for _ in range(copies)]
    ids = rng.sample(range(1000), len(talks))
    return dict(zip(ids, talks))


def plain_nodes(talks):
    """Rows of the result, from a set of members for each beginning."""
    members = defaultdict(set)
    for conv_id, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].add(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    rows = Counter()
    for node, ids in members.items():
        parent = min(members[node[:-1]]) if node else None
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        rows[
            min(ids), len(node), parent, len(ids), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()
        ] += 1
    return rows


def found_nodes(spark, talks):
    rows = [(i, n, role, text) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("a column of the same name"))
    found = queries.describe_prefixes(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return Counter(tuple(r) for r in found.select(columns).collect())


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_nodes_do_not_depend_on_blocks(spark, batch):
    """Forests of one, three and all sequences give the same tree."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(batch))
    try:
        talks = branching(random.Random(batch), 120, copies=20)
        assert found_nodes(spark, talks) == plain_nodes(talks)
    finally:
        spark.conf.set(setting, before)


def test_small_trees(spark):
    for talks in ({7: []}, {7: [("a", "b")]}, {7: [], 3: []}, {1: [("", "")] * 300, 2: [("", "")] * 299}):
        assert found_nodes(spark, talks) == plain_nodes(talks)
    assert found_nodes(spark, {}) == Counter()


def test_odd_rows(spark):
    """Nulls count as empty text, a null turn comes first, and a repeated row is a turn of its own."""
    rows = [(1, None, None, None), (1, 0, "u", "hi"), (1, 0, "u", "hi"), (None, 0, "", ""), (2, 5, None, ""), (2, 6, "u", "hi")]
    found = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_chars) for r in found) == [(0, 1, 3, 2), (1, 1, 3, 2), (2, 1, 2, 2), (3, 1, 1, 0)]


def test_digests_of_large_groups(spark):
    groups = {b"a": range(5000), b"b": [4], b"": [-3, 12]}
    rows = spark.createDataFrame([(g, n) for g, ns in groups.items() for n in ns] + [(None, 1), (b"a", None)], "g binary, n long")
    found = {bytes(r.g): r.digest for r in digests.digest_groups(rows.repartition(7), "g", "n").collect()}
    assert found == {g: hashlib.sha256(",".join(map(str, ns)).encode()).hexdigest() for g, ns in groups.items()}
