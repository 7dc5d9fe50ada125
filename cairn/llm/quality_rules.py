"""Quality of documents by weak supervision.

Simple rules each vote for good text, vote for bad text, or abstain. Expectation-maximisation
over the vote patterns of the whole corpus estimates how often each rule is right, and from that
every document gets a probability of being good. No rule decides alone.
"""

from __future__ import annotations

import math
import re
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.batches import map_batches, saved

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A rule's vote against is taken to be at least so many times likelier in bad text than in good.
MIN_LIFT = 10
# A word that ends in something other than a letter, a digit or closing punctuation.
_MARKED_END = re.compile(r"[^\w\s.,;:!?'\")\]…»”’-](?=\s|$)")

SIGNALS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_closed_lines", "n_upper_words", "n_exclaims", "n_marked_words",
)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _against(bad: Column) -> Column:
    return F.when(bad, -1).otherwise(0)


def _either(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Each rule's vote on a row of signals: 1 good, -1 bad, 0 abstains.

    A rule that looks for one kind of damage abstains where it finds none, because other kinds
    may be there.
    """
    length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": _against(_share("n_symbols", "n_words") > 0.1),
        "marked_words": _against(_share("n_marked_words", "n_words") > 0.1),
        "repeated_words": _against(_share("n_repeat_words", "n_words") > 0.3),
        "repeated_lines": _against((F.col("n_lines") >= 3) & (_share("n_dup_lines", "n_lines") > 0.3)),
        "word_length": _against(~length.between(2.5, 14)),
        "shouting": _against(_share("n_upper_words", "n_words") > 0.3),
        "exclamations": _against(_share("n_exclaims", "n_words") > 0.1),
        "closed_lines": _either(_share("n_closed_lines", "n_lines") > 0.7, _share("n_closed_lines", "n_lines") < 0.2),
        "length": _either(F.col("n_words") >= 100, F.col("n_words") < MIN_WORDS),
    }


def repeated_window_words(words: list, size: int = 3) -> int:
    """How many of ``words`` lie in a window of ``size`` words that occurs twice or more."""
    n = len(words)
    if n <= size:
        return 0
    ids = np.fromiter(map({}.setdefault, words, count()), np.int64, n)
    windows = ids
    for k in range(1, size):
        _, windows = np.unique(windows[:-1] * n + ids[k:], return_inverse=True)
    repeated = np.bincount(windows)[windows] > 1
    covered = np.zeros(n, bool)
    for k in range(size):
        covered[k : n - size + 1 + k] |= repeated
    return int(covered.sum())


def text_signals(text: str | None) -> tuple[int, ...]:
    """The values named in ``SIGNALS`` for a whole text; null counts as empty."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        len(lines),
        sum(x.rstrip(WHITE_SPACE).endswith((".", "?", "!", ":", '"')) for x in lines),
        sum(map(bytes.isupper, words)),
        text.count("!"),
        sum(1 for _ in _MARKED_END.finditer(text)),
    )


def signals(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the signals of every row of ``docs(doc_id, text)``."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([text_signals(t) for t in batch.column(1).to_pylist()], np.int64)
        return pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *SIGNALS])

    schema = ", ".join(["doc_id long", *(f"{x} long" for x in SIGNALS)])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def fit_accuracies(votes: np.ndarray, weights: np.ndarray, steps: int = 200) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``votes`` has a row for each pattern (1 for, -1 against, 0 abstains) and ``weights`` its
    number of documents. Good and bad text each have a chance of every vote of every rule, and
    those chances are estimated together with which patterns are good. Returns the log-odds of
    good text before any vote, and for each rule what a vote against, an abstention and a vote
    for add to them.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)]).astype(float)
    belief = np.where((votes == -1).any(1), 0.1, 0.9)
    prior, add = 0.0, np.zeros((votes.shape[1], 3))
    for _ in range(steps):
        sides = weights * belief, weights * (1 - belief)
        prior = math.log((sides[0].sum() + 1) / (sides[1].sum() + 1))
        in_good, in_bad = (((side @ cast + 0.1) / (side.sum() + 0.3)) for side in sides)
        in_good[0] = np.minimum(in_good[0], in_bad[0] / MIN_LIFT)
        in_good[1:] *= (1 - in_good[0]) / in_good[1:].sum(0)
        before, add = add, np.log(in_good / in_bad).T
        belief = 1 / (1 + np.exp(-np.clip(prior + np.einsum("vpr,rv->p", cast, add), -50, 50)))
        if np.abs(add - before).max() < 1e-6:
            break
    return prior, add


def judge_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, the signals, ``quality`` (0 to 1), ``base_failed`` and ``kept`` for every row.

    ``base_failed`` marks texts with fewer than 50 words, or with over half of their words in
    repeated three-word windows. ``kept`` needs a sound base and a quality of ``threshold`` or
    more. Null and empty texts have no words and fail. Repeated rows are judged alike, and an
    empty table gives an empty result. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = saved(signals(docs), "quality-signals")
    names, votes = zip(*rules().items())
    patterns = found.groupBy(*[v.alias(n) for n, v in zip(names, votes)]).count().collect()  # 2^7 * 3^2 at most
    table = np.array([tuple(r) for r in patterns], float).reshape(-1, len(names) + 1)
    prior, add = fit_accuracies(table[:, :-1], table[:, -1])
    odds = F.lit(float(prior))
    for vote, (against, abstains, favours) in zip(votes, add.tolist()):
        odds = odds + F.when(vote == 1, favours).when(vote == -1, against).otherwise(abstains)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    quality = 1 / (1 + F.exp(-odds))
    return found.select("doc_id", *SIGNALS, quality.alias("quality"), failed.alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )
