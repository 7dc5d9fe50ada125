"""Planted passages are found whole, moved and paraphrased; clean text is left alone."""

import random

import numpy as np
from pyspark.sql import functions as F

from cairn.llm import decontamination as d

from .conftest import table


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_common_subsequence_matches_the_table_method():
    rng = random.Random(9)
    for _ in range(300):
        a, b = ([rng.randint(0, 6) for _ in range(rng.randint(1, 20))] for _ in range(2))
        assert d.Passage(0, a, 1).matched(b).bit_count() == longest_common(a, b)


def test_latent_directions_match_a_full_decomposition(spark):
    rng = np.random.default_rng(10)
    full = rng.standard_normal((40, 3)) @ rng.standard_normal((3, 25)) + 1e-3 * rng.standard_normal((40, 25))
    rows = spark.createDataFrame([(list(range(25)), r.tolist()) for r in full], "words array<int>, weights array<double>")
    found = d.latent_directions(rows, 25, rank=3)
    _, _, exact = np.linalg.svd(full)
    assert np.allclose(np.linalg.svd(exact[:3] @ found)[1], 1, atol=1e-3)


def test_planted_passages(spark, odd_rows):
    rng = random.Random(11)
    rare = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(4000)]

    def prose(n):
        return [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n)]

    items = [prose(rng.randint(12, 90)) for _ in range(40)]
    docs, planted = [], set()
    for i in range(400):
        words = prose(rng.randint(1, 400))
        if i < 120:
            item = items[i % 40]
            at = rng.randint(0, len(words))
            if i >= 80:  # a paraphrase: a tenth of the words replaced or dropped
                item = [rng.choice(rare) if rng.random() < 0.05 else w for w in item if rng.random() > 0.05]
            words[at:at] = [w.upper() + rng.choice(["", ",", "***"]) for w in item]
            planted.add((i + 100, i % 40))
        docs.append((i + 100, " ".join(words)))
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (98, None), (99, "...")], "item_id long, text string")
    rows = table(spark, [*docs, *odd_rows]).withColumn("item_id", F.lit("a column of the same name"))
    found = {(r.doc_id, r.item_id) for r in d.find_passages(rows, benchmark).collect()}
    assert found <= planted and len(found) >= 0.97 * len(planted)
    assert {p for p in planted if p[0] < 180} <= found
    kept = d.drop_contaminated(rows, benchmark)
    assert kept.columns == rows.columns and kept.count() == 400 + len(odd_rows) - len({i for i, _ in found})


def test_several_passes_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(d, "PASSAGES_PER_PASS", 1)
    benchmark = spark.createDataFrame([(1, "alpha beta gamma delta epsilon"), (2, "one two three four five six")], "item_id long, text string")
    docs = table(spark, [(1, "x alpha beta gamma delta epsilon y"), (2, "one two three four five six"), (3, "alpha two gamma four"), *((i, f"w{i}") for i in range(9, 60))])
    assert {(r.doc_id, r.item_id) for r in d.find_passages(docs, benchmark).collect()} == {(1, 1), (2, 2)}
    assert d.find_passages(table(spark, []), benchmark).count() == 0
    assert d.find_passages(docs, benchmark.limit(0)).count() == 0


def test_copies_are_found_however_many_passages_there_are(spark):
    rng = random.Random(12)
    rare = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(8000)]
    items = [rng.choices(rare, k=rng.randint(20, 60)) for _ in range(1500)]
    docs = [(i, " ".join([*rng.choices(rare, k=rng.randint(0, 60)), *item, *rng.choices(rare, k=rng.randint(0, 60))])) for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in d.find_passages(table(spark, docs), benchmark).collect()}
    assert found <= {(i, i) for i in range(1500)} and len(found) >= 0.98 * 1500, len(found)
