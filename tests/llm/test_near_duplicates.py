"""SimHash groups against all pairs compared one by one."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from cairn.llm import components, simhash

from .conftest import table


def plain_fingerprint(text):
    words = (text or "").translate({65 + i: 97 + i for i in range(26)})
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance):
    """The smallest position that each fingerprint reaches."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_of_odd_texts(odd_rows):
    for text in [t for _, t in odd_rows] + ["A", "A b", "a B c", "É x y z", "a\x1cb c d e"]:
        assert simhash.fingerprint(text) == plain_fingerprint(text), repr(text)


def chains(rng, count):
    """Fingerprints in chains: each next one differs in one to three bits."""
    out = []
    while len(out) < count:
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            out.append(at)
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                at ^= 1 << bit
    return list(dict.fromkeys(out))[:count]


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch):
    prints = chains(random.Random(6), 900)
    # Half of the bits equal, so that one bucket is large.
    prints += [v & 0xFFFFFFFF | 7 << 40 for v in chains(random.Random(7), 300)]
    prints = list(dict.fromkeys(prints))
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    for large in (simhash.LARGE_BUCKET, 50):
        monkeypatch.setattr(simhash, "LARGE_BUCKET", large)
        found = {r.node: r.component for r in components.connected_components(simhash.link_fingerprints(rows)).collect()}
        want, got = plain_groups(prints, 2), [found.get(signed(p), signed(p)) for p in prints]
        assert len(set(want)) == len(set(got)) == len(set(zip(want, got)))


@pytest.mark.parametrize("most", [0, 10_000])
def test_components_of_long_paths_and_stars(spark, monkeypatch, most):
    monkeypatch.setattr(components, "MAX_LOCAL_LINKS", most)
    path = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 300)] + [(1000, 1000)]
    edges = spark.createDataFrame([*path, *star, (5000, 4000), (4000, 5000)], "a long, b long")
    found = {r.node: r.component for r in components.components_of_links(edges).collect()}
    assert found == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1300)} | {4000: 4000, 5000: 4000}


def test_groups_of_documents(spark, odd_rows):
    rng = random.Random(8)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(20)]
    rows = [(100 + i, t) for i, t in enumerate(base * 3)] + [(200 + i, t + " x") for i, t in enumerate(base)] + odd_rows
    docs = table(spark, rows).withColumn("component_id", F.lit("a column of the same name"))
    found = simhash.near_duplicates(docs).collect()
    prints = [plain_fingerprint(t) for _, t in rows]
    group = plain_groups(prints, 2)
    first = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            first[g] = min(first.get(g, doc_id), doc_id)
    assert sorted((r.doc_id or -1, r.fingerprint, r.component_id or -1) for r in found) == sorted(
        (i or -1, signed(p), first.get(g, -1)) for (i, _), p, g in zip(rows, prints, group)
    )
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == sorted([*first.values(), -1])


def test_empty_table(spark):
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    assert simhash.keep_one_of_each(table(spark, [])).count() == 0
