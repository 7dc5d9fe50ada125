"""Text quality by naive Bayes support vectors.

A text is the set of its hashed character sequences and repeated words. Each member is scaled by
how much more often it occurs in good than in bad training texts (the log-count ratio), and a
linear model with hinge loss is fitted on top by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.batches import map_batches
from cairn.llm.ngrams import code_points, hashed
from cairn.operators.joins import broadcast_if_small

BITS = 16
SIZES = (2, 3)
# Two features beyond the hashed ones: always present, and a word directly repeated.
ALWAYS, REPEATED_WORD = 1 << BITS, (1 << BITS) + 1
FEATURES = (1 << BITS) + 2
# Bound of the training sample, for each label.
TEXTS_PER_LABEL = 4000


def indicators(text: str | None) -> np.ndarray:
    """Sorted numbers of the features that a whole text has; null counts as empty."""
    text = text or ""
    present = np.zeros(FEATURES, bool)
    present[ALWAYS] = True
    for codes in code_points(text, max(SIZES) - 1):
        for size in SIZES:
            present[hashed(codes, size, BITS)] = True
    words = text.split()
    present[REPEATED_WORD] = any(map(str.__eq__, words, words[1:]))
    return np.flatnonzero(present)


@dataclass
class QualityModel:
    scaled: np.ndarray  # weight times ratio of each feature
    squares: np.ndarray  # squared ratio of each feature
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.scaled[features].sum() / np.sqrt(self.squares[features].sum() + 1e-9))

    def score(self, text: str | None) -> float:
        """How likely the text is good, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(indicators(text)) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = np.full((2, FEATURES), smoothing)
    for features, label in zip(rows, good):
        counts[int(label), features] += 1
    shares = counts / (np.bincount(good.astype(int), minlength=2)[:, None] + 2 * smoothing)
    ratios = np.log(shares[1] / shares[0])
    ratios[ALWAYS] = 1.0
    return ratios


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, costs: np.ndarray, epochs: int = 20) -> np.ndarray:
    """Weights of a linear hinge-loss model on unit-length sparse rows.

    Each step solves for one row's multiplier exactly, between 0 and its cost.
    """
    weights, multipliers = np.zeros(FEATURES), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i]) - 1
            moved = np.clip(multipliers[i] - slack, 0, costs[i]) - multipliers[i]
            if moved:
                weights[rows[i]] += moved * signs[i] * values[i]
                multipliers[i] += moved
                largest = max(largest, abs(moved))
        if largest < 1e-3:
            break
    return weights


def fit_sigmoid(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton's method, slightly damped)."""
    x, at = np.stack([margins, np.ones_like(margins)], 1), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        gradient = x.T @ (p - good) + 1e-2 * at
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient)
        at -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def fit_texts(texts: list[str | None], good: np.ndarray, cost: float = 1.0) -> QualityModel:
    """Fit on texts in memory. Without both labels, every text scores by the only label seen."""
    if len(np.unique(good)) < 2:
        only = 0.0 if not len(good) else (5.0 if good[0] else -5.0)
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0, only)
    rows = [indicators(t) for t in texts]
    held = np.arange(len(rows)) % 4 == 0  # the sigmoid is fitted on texts that the weights have not seen

    def weights_of(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        some, labels = [rows[i] for i in np.flatnonzero(chosen)], good[chosen]
        ratios = log_count_ratios(some, labels)
        values = [ratios[r] / np.sqrt((ratios[r] ** 2).sum()) for r in some]
        share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
        found = dual_coordinate_descent(some, values, np.where(labels == 1, 1, -1), cost * 0.5 / np.maximum(share, 1e-3))
        return found * ratios, ratios**2

    slope, offset = 1.0, 0.0
    if len(np.unique(good[held])) == 2 and len(np.unique(good[~held])) == 2:
        trial = QualityModel(*weights_of(~held), 1.0, 0.0)
        slope, offset = fit_sigmoid(np.array([trial.margin(rows[i]) for i in np.flatnonzero(held)]), good[held])
    return QualityModel(*weights_of(np.ones(len(rows), bool)), slope, offset)


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Up to ``TEXTS_PER_LABEL`` rows ``(doc_id, text, good)`` of each label, chosen by a hash of the id.

    Labels other than 0 and 1, and ids with both labels, are left out.
    """
    one = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("top"))
    order = Window.partitionBy("good").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = one.filter("good = top").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TEXTS_PER_LABEL)
    return docs.select("doc_id", "text").join(broadcast_if_small(chosen.select("doc_id", "good")), "doc_id")


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, quality)`` on a bounded sample."""
    rows = sorted(training_sample(docs, labels).collect(), key=lambda r: (r["doc_id"], r["text"] or ""))
    return fit_texts([r["text"] for r in rows], np.array([r["good"] for r in rows], int))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; higher is better.

    Null and empty texts have a score too. Repeated rows score alike, and other columns are
    ignored.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = pa.array([model.score(t) for t in batch.column(1).to_pylist()], pa.float64())
        return pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
        return batch.filter(pa.array([model.score(t) >= threshold for t in texts], pa.bool_()))

    return map_batches(docs, run, docs.schema)
