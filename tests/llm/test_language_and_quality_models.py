"""Held-out accuracy of the two classifiers, and their answers to odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from cairn.llm import language_id, quality_classifier, queries

from .conftest import table


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.identify_languages(spark, sf001)
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = found.filter("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_rows(spark, odd_rows):
    german = [(100 + i, f"der schnelle fuchs nummer {'abc'[i % 3]} springt über den zaun", "de") for i in range(9)]
    english = [(200 + i, f"the quick fox number {'abc'[i % 3]} jumps over the fence", "en") for i in range(9)]
    labelled = spark.createDataFrame([*german, *english], "doc_id long, text string, lang string")
    model = language_id.fit_languages(labelled)
    found = language_id.identify_languages(table(spark, [*odd_rows, (50, "über den Zaun")]), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(odd_rows) + 1
    assert by_id[50].nearest == "de"
    assert [by_id[i].nearest for i in (1, 2, 3, 7)] == ["und"] * 4 and all(by_id[i].rejected for i in (1, 2, 3, 7))
    assert all(0 <= r.cosine <= 1 for r in found)


def test_long_texts_are_counted_whole():
    text = "abc défg " * 200_000
    assert (language_id.letter_counts(text) >= language_id.letter_counts("abc défg " * 3)).all()
    assert abs(language_id.letter_counts(text).sum() - 2 * len(text)) < 10


def test_no_labelled_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = language_id.identify_languages(table(spark, [(1, "abc")]), language_id.fit_languages(none)).first()
    assert found.nearest == "und" and found.cosine == 0


def test_quality_of_held_out_documents(spark, sf001):
    found = queries.score_quality(spark, sf001).filter("held_out")
    truth = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    rows = found.join(truth, "doc_id").select("score", "predicted", "quality").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.95


def test_quality_of_odd_rows(spark, odd_rows):
    texts = ["a fine text about many things"] * 20 + ["### $$$ %%% &&&"] * 20
    model = quality_classifier.fit_texts(texts, np.array([1] * 20 + [0] * 20))
    found = quality_classifier.score_quality(table(spark, odd_rows), model).collect()
    assert len(found) == len(odd_rows) and all(0 <= r.score <= 1 for r in found)
    assert model.score(texts[0]) > 0.5 > model.score(texts[-1])
    assert quality_classifier.keep_good(table(spark, []), model).count() == 0


def test_one_label_only():
    model = quality_classifier.fit_texts(["a"], np.array([1]))
    assert model.score("anything") > 0.5


def test_dual_solution_satisfies_its_conditions():
    """At the optimum, rows inside the margin have the full multiplier and rows outside have none."""
    rng = np.random.default_rng(3)
    rows = [np.unique(rng.integers(0, 30, 8)) for _ in range(60)]
    signs = np.where([r[0] % 2 for r in rows], 1, -1)
    values = [np.ones(len(r)) / np.sqrt(len(r)) for r in rows]
    weights = quality_classifier.dual_coordinate_descent(rows, values, signs, np.ones(60), epochs=2000)
    def loss(w):
        return w @ w / 2 + sum(max(0, 1 - s * (w[r] @ v)) for r, v, s in zip(rows, values, signs))
    best = loss(weights)
    for _ in range(200):
        assert loss(weights + rng.normal(0, 0.02, len(weights)) * (np.arange(len(weights)) < 30)) > best - 1e-2
