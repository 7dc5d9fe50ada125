"""Language of documents by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed two- and three-letter sequences. The training
texts of each language are clustered, so that a language may have several kinds of text. A text
takes the language of the centroid with the largest cosine, and is rejected if even that is far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.batches import map_batches
from cairn.llm.ngrams import SPACE, code_points, hashed, letter_table
from cairn.operators.joins import broadcast_if_small
from cairn.session import ship_package

BITS = 12
SIZES = (2, 3)
UNKNOWN = "und"
# Bounds of the training sample and of the model.
TEXTS_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 4
MIN_COSINE = 0.2
_ROWS = 256


def letter_counts(text: str | None) -> np.ndarray:
    """Counts of the hashed letter sequences of a whole text; all zero without letters."""
    counts = np.zeros(1 << BITS, np.int64)
    for codes in code_points(text or "", max(SIZES) - 1):
        letters = letter_table()[codes]
        if (letters != SPACE).any():
            padded = np.r_[np.uint32(SPACE), letters, np.uint32(SPACE)]
            for size in SIZES:
                counts += np.bincount(hashed(padded, size, BITS), minlength=1 << BITS)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of counts as TF-IDF vectors of length one; empty rows stay zero."""
    rows = np.log1p(counts).astype(np.float32) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Spherical k-means from evenly spaced rows; returns at most ``k`` unit centroids."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(steps):
        nearest = (rows @ centres.T).argmax(1)
        sums = np.stack([rows[nearest == i].sum(0) for i in np.unique(nearest)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """For each text the nearest language and the cosine; ``und`` and 0 without letters."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), _ROWS):
            rows = weighted(np.stack([letter_counts(t) for t in texts[at : at + _ROWS]]), self.idf)
            if not self.languages:
                names += [UNKNOWN] * len(rows)
                continue
            cosines = rows @ self.centroids.T
            best = cosines.argmax(1)
            some = rows.any(1)
            names += [self.languages[i] if s else UNKNOWN for i, s in zip(best, some)]
            scores[at : at + _ROWS] = np.where(some, cosines.max(1), 0)
        return names, np.clip(scores, 0, 1)


def training_sample(labelled: DataFrame) -> DataFrame:
    """Up to ``TEXTS_PER_LANGUAGE`` rows ``(lang, text)`` of each language, chosen by a hash of the id.

    The choice is made on ids alone, so texts outside the sample are not moved.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.filter("lang is not null and text is not null and doc_id is not null")
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= TEXTS_PER_LANGUAGE)
        .select("doc_id", "lang")
        .distinct()
    )
    return labelled.select("doc_id", "lang", "text").join(broadcast_if_small(chosen), ["doc_id", "lang"]).select("lang", "text")


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn centroids from ``labelled(doc_id, text, lang)``, one task for each language's sample."""
    ship_package(labelled.sparkSession)
    sample = training_sample(labelled)

    def frequencies(rows: pd.DataFrame) -> pd.DataFrame:
        seen = sum((letter_counts(t) > 0).astype(np.int64) for t in rows["text"])
        return pd.DataFrame({"n": [len(rows)], "seen": [seen]})

    totals = sample.groupBy("lang").applyInPandas(frequencies, "n long, seen array<long>").collect()
    if not totals:
        return LanguageModel([], np.zeros((0, 1 << BITS)), np.ones(1 << BITS))
    n, seen = sum(r["n"] for r in totals), np.sum([r["seen"] for r in totals], axis=0)
    idf = np.log((1 + n) / (1 + seen)).astype(np.float32) + np.float32(0.1)

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = weighted(np.stack([letter_counts(t) for t in sorted(rows["text"])]), idf)
        vectors = vectors[vectors.any(1)]
        found = cluster(vectors, CENTROIDS_PER_LANGUAGE) if len(vectors) else []
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]] * len(found), "centroid": list(found)})

    found = sorted(sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid array<float>").collect())
    return LanguageModel([r["lang"] for r in found], np.array([r["centroid"] for r in found], np.float32).reshape(-1, 1 << BITS), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``doc_id``, ``nearest``, ``cosine`` and ``rejected`` for every row of ``docs(doc_id, text)``.

    A null text and a text without letters are ``und`` with cosine 0. ``rejected`` marks texts
    with a cosine below ``min_cosine``: they are in none of the known languages. Repeated rows
    give equal results, and columns other than ``doc_id`` and ``text`` are ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, scores = model.nearest(batch.column(1).to_pylist())
        rejected = pa.array(scores < min_cosine)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores), rejected], ["doc_id", "nearest", "cosine", "rejected"])

    schema = "doc_id long, nearest string, cosine double, rejected boolean"
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)
