"""The similarity join against all pairs compared one by one."""

import random

import numpy as np
from pyspark.sql import functions as F

from cairn.llm import jaccard_join as join

from .conftest import table


def plain_set(text):
    for c in "\t\n\v\f\r":
        text = (text or "").replace(c, " ")
    words = [w for w in text.translate({65 + i: 97 + i for i in range(26)}).split(" ") if w]
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_components(rows):
    """The smallest id that each row reaches, by comparing all pairs."""
    sets = [plain_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= 85 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: [i for (i, _), h in zip(rows, group) if h == g and i is not None] for g in set(group)}
    return sorted((i or -1, len(s), min(ids[g], default=-1)) for (i, _), s, g in zip(rows, sets, group))


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def test_every_similar_pair_shares_an_index_key_that_neither_leaves_out():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 100, 333, 1000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            smaller = rng.integers(int(np.ceil(0.85 * len(a))), len(a) + 1)  # elements that stay
            most = int(smaller / 0.85 - len(a) + 1e-9)  # elements that may be new
            b = np.unique(np.r_[rng.permutation(a)[:smaller], rng.integers(0, 2**64, rng.integers(0, max(most, 0) + 1), np.uint64)])
            common = len(np.intersect1d(a, b))
            assert 100 * common >= 85 * (len(a) + len(b) - common)
            keys = np.intersect1d(join.index_keys(a), join.index_keys(b)).view(np.uint64)
            found = np.bincount((keys >> np.uint64(join._HASH_BITS)).astype(int), minlength=join.BANDS)
            assert any(n > band.spare for n, band in zip(found, join.bands()))
            differ = np.bitwise_count((join.signature(a) ^ join.signature(b)).view(np.uint64)).sum()
            assert differ <= len(a) + len(b) - 2 * common


def test_components_of_documents(spark, odd_rows):
    rng = random.Random(12)
    rows, passage = list(odd_rows), [f"p{i}" for i in range(40)]
    for n in range(60):
        base = [f"w{rng.randrange(10**5)}" for _ in range(rng.choice([3, 5, 9, 20, 60, 200]))]
        if n % 3 == 0:  # many texts share this passage, and most are not similar for that
            base = passage + base[:30]
        for _ in range(rng.choice([1, 1, 3, 8])):
            rows.append((1000 + len(rows), " ".join(edited(rng, base, rng.randint(0, 1 + len(base) // 40)))))
    near = [f"c{i}" for i in range(150)]
    rows += [(5000 + i, " ".join(edited(rng, near, rng.randint(0, 6)))) for i in range(80)]
    docs = table(spark, rows).withColumn("component_id", F.lit("x")).withColumn("set_id", F.lit(1))
    found = join.similar_documents(docs).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id or -1) for r in found) == plain_components(rows)


def test_shared_keys_do_not_depend_on_batches():
    rng = random.Random(5)
    rows = sorted((rng.randrange(60), rng.randrange(4)) for _ in range(150))
    want = {r for r in rows if len({s for k, s in rows if k == r[0]}) > 1}
    for size in (1, 2, 7, 150):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [join.pa.RecordBatch.from_arrays([join.pa.array(c, "int64") for c in zip(*p)], ["key", "set_id"]) for p in parts]
        found = [tuple(r.values()) for b in join._shared_keys(batches) for r in b.to_pylist()]
        assert len(found) == len(set(found)) and set(found) == want
    assert sum(b.num_rows for b in join._shared_keys([])) == 0


def test_empty_table(spark):
    assert join.similar_documents(table(spark, [])).count() == 0
