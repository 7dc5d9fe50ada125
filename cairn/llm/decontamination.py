"""Finding documents that contain benchmark passages, paraphrased ones included.

Passages become TF-IDF vectors, with word frequencies counted over the whole corpus. A randomised
singular value decomposition, whose products Spark sums over the passages, gives a few latent
directions. Windows of every document are projected on them and compared with the passages by
cosine. Each candidate is then checked word by word: the longest common subsequence must cover
most of the passage, and part of its answer too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.batches import saved
from cairn.session import ship_package

BLOCK_WORDS = 8
RANK = 128
OVERSAMPLE = 8
# Words in a larger share of all documents have no weight, unless a passage has no others.
MAX_DOCUMENT_SHARE = 0.1
MIN_COSINE = 0.4
MIN_COVERED = 0.7
MIN_ANSWER = 0.5
# Without an answer of its own, a passage's last words are the answer.
ANSWER_SHARE = 0.2
# Passages searched for in one pass over the documents; more take more passes.
PASSAGES_PER_PASS = 20_000
_WORDS_AT_ONCE = 1 << 17
_PRODUCTS_AT_ONCE = 1 << 22
_SIGNATURE = 4  # 64-bit numbers that say which words are about

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass
class Passage:
    item_id: int
    words: list[int]
    answer: int  # the last so many words
    masks: dict[int, int] = field(default_factory=dict)  # places of each word as bits

    def __post_init__(self) -> None:
        for at, word in enumerate(self.words):
            self.masks[word] = self.masks.get(word, 0) | 1 << at

    def matched(self, words: list[int]) -> int:
        """Bits of a longest common subsequence with ``words``, one bit for each matched place."""
        full = (1 << len(self.words)) - 1
        open_places = full
        for mask in filter(None, map(self.masks.get, words)):
            used = open_places & mask
            open_places = ((open_places + used) | (open_places & ~mask)) & full
        return full & ~open_places

    def may_occur_in(self, present: set[int], min_covered: float) -> bool:
        """False if so many words are not ``present`` that no order of the others covers enough."""
        missing = len(self.masks.keys() - present)
        return (len(self.words) - missing) / len(self.words) >= min_covered

    def occurs_in(self, words: list[int], min_covered: float, min_answer: float) -> float:
        """The share of the passage that ``words`` hold in order, or 0 if it is too small."""
        found = self.matched(words)
        covered = found.bit_count() / len(self.words)
        if covered < min_covered:
            return 0.0
        end = Passage(self.item_id, self.words[-self.answer :], 0)
        return covered if end.matched(words).bit_count() >= min_answer * self.answer else 0.0


def document_frequencies(docs: DataFrame, vocabulary: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many documents each vocabulary word occurs, and the number of documents."""
    known = frozenset(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            seen[-1] += batch.num_rows
            for text in batch.column(0).to_pylist():
                seen.update([vocabulary[w] for w in known.intersection(words_of(text))])
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = np.zeros(len(vocabulary) + 1)
    for word, n in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = n
    return counts[:-1], int(counts[-1])


def latent_directions(passages: DataFrame, n_words: int, rank: int = RANK, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors of sparse rows ``passages(words array<int>, weights array<double>)``.

    Each round multiplies a random basis by the matrix and its transpose. Tasks multiply their
    rows, and Spark adds the products up for each word. Only a table of words by directions comes
    back, which the vocabulary of one pass bounds.
    """
    width = min(rank + OVERSAMPLE, n_words)

    def multiply(basis: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums: dict[int, np.ndarray] = {}
                for words, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    along = np.array(weights) @ basis[words]
                    for word, weight in zip(words, weights):
                        sums[word] = sums.get(word, 0) + weight * along
                if sums:
                    values = pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))
                    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), values], ["word", "row"])

        parts = passages.mapInArrow(run, "word int, row array<double>")
        summed = parts.groupBy("word").agg(F.array(*[F.sum(F.col("row")[i]) for i in range(width)]).alias("row"))
        out = np.zeros((n_words, width))
        for word, row in summed.collect():
            out[word] = row
        return out

    basis = np.random.default_rng(0).standard_normal((n_words, width))
    for _ in range(rounds):
        basis, _ = np.linalg.qr(multiply(basis))
    values, turn = np.linalg.eigh(basis.T @ multiply(basis))
    return basis @ turn[:, np.argsort(-values)[:rank]]


def signature_bits(words: np.ndarray) -> np.ndarray:
    """One row for each word number, with one of its bits set."""
    bits = np.zeros((len(words), _SIGNATURE), np.uint64)
    bits[np.arange(len(words)), words // 64 % _SIGNATURE] = np.uint64(1) << (words % 64).astype(np.uint64)
    return bits


@dataclass
class PassageIndex:
    """All that a task needs to search documents for one pass's passages."""

    vocabulary: dict[str, int]
    passages: list[Passage]
    project: np.ndarray  # latent vector of each word, times its inverse document frequency
    telling: np.ndarray  # whether a word has any weight; the last entry stands for unknown words
    by_window: dict[int, tuple[np.ndarray, np.ndarray]]  # window words: passage numbers, unit vectors
    sizes: np.ndarray  # words of each passage, and how many of them have weight
    signatures: np.ndarray  # signature of each passage's words with weight

    def candidates(self, words: np.ndarray, min_cosine: float, min_covered: float) -> Iterator[tuple[int, int, int]]:
        """``(passage, start, end)`` of windows of ``words`` that look like a passage.

        A passage that is covered well enough can lack a few of its words only. Windows that have
        fewer words with weight around them than that leaves are no candidates. Nor are those whose
        signature, made of one bit for each word around them, lacks more of the passage's bits.
        """
        telling = np.flatnonzero(self.telling[words])
        if not len(telling):
            return
        blocks, firsts = np.unique(telling // BLOCK_WORDS, return_index=True)
        sums = np.zeros((len(words) // BLOCK_WORDS + 1, self.project.shape[1]), np.float32)
        sums[blocks] = np.add.reduceat(self.project[words[telling]], firsts)
        held = np.zeros((len(sums), _SIGNATURE), np.uint64)
        held[blocks] = np.bitwise_or.reduceat(signature_bits(words[telling]), firsts)
        # Sums over windows of one block, then two, four and so on, each half overlapping the next.
        size, step = BLOCK_WORDS, BLOCK_WORDS
        for window in sorted(self.by_window):
            while size < window:
                reach = size // step
                later = np.zeros_like(sums)
                later[: len(sums) - reach] = sums[reach:]
                every = 1 if size == BLOCK_WORDS else 2
                sums = (sums + later)[::every]
                held = (held | np.pad(held[reach:], ((0, reach), (0, 0)))[: len(held)])[::every]
                size, step = 2 * size, size
            numbers, vectors = self.by_window[window]
            lengths = np.sqrt(np.einsum("ij,ij->i", sums, sums))
            starts = np.arange(len(sums)) * step
            around = np.searchsorted(telling, starts + size + size // 2) - np.searchsorted(telling, starts - size // 2)
            all_words, with_weight = self.sizes[numbers].T
            near = np.pad(held, ((1, 1), (0, 0)))  # from half a window before to half a window after
            near = near[:-2] | held | near[2:]
            needed = with_weight - all_words * (1 - min_covered) - 1e-6
            filled = np.flatnonzero((lengths > 0) & (around >= needed.min()))
            rows = max(1, _PRODUCTS_AT_ONCE // len(numbers))
            for first in range(0, len(filled), rows):
                some = filled[first : first + rows]
                found = np.nonzero((sums[some] @ vectors.T >= min_cosine * lengths[some, None]) & (around[some, None] >= needed))
                at, which = some[found[0]], numbers[found[1]]
                lacking = np.bitwise_count(self.signatures[which] & ~near[at]).sum(axis=1)
                enough = lacking <= self.sizes[which, 0] * (1 - min_covered) + 1e-6
                for at, which in zip(at[enough].tolist(), which[enough].tolist()):
                    yield which, at * step, at * step + size

    def search(self, ids: list, texts: list[str | None], min_cosine: float, min_covered: float, min_answer: float) -> list[tuple]:
        """``(doc_id, item_id, covered)`` for each document and passage in it."""
        found = []
        group, total = [], 0
        for doc_id, text in zip(ids, texts):
            group.append((doc_id, np.array([*map(self.vocabulary.get, words_of(text), repeat(-1))], np.int64)))
            total += len(group[-1][1])
            if total >= _WORDS_AT_ONCE:
                found += self._search_group(group, min_cosine, min_covered, min_answer)
                group, total = [], 0
        return found + self._search_group(group, min_cosine, min_covered, min_answer)

    def _search_group(self, group: list, min_cosine: float, min_covered: float, min_answer: float) -> list[tuple]:
        """Search documents laid end to end; candidates are checked inside each document alone."""
        starts = np.cumsum([0] + [len(w) for _, w in group])
        words = np.concatenate([w for _, w in group]) if group else np.zeros(0, np.int64)
        best: dict[tuple[int, int], float] = {}
        stretch, near, present = None, [], set()  # candidates of one window follow each other
        for number, start, end in self.candidates(words, min_cosine, min_covered) if len(words) else ():
            passage = self.passages[number]
            margin = (end - start) // 2
            for doc in range(int(np.searchsorted(starts, start, "right")) - 1, len(group)):
                if starts[doc] >= end:
                    break
                if (doc, number) in best:
                    continue
                low, high = max(starts[doc], start - margin), min(starts[doc + 1], end + margin)
                if high - low >= min_covered * len(passage.words):
                    if stretch != (low, high):
                        stretch, near = (low, high), words[low:high].tolist()
                        present = set(near)
                    covered = passage.may_occur_in(present, min_covered) and passage.occurs_in(near, min_covered, min_answer)
                    if covered:
                        best[doc, number] = covered
        return [(group[doc][0], self.passages[number].item_id, covered) for (doc, number), covered in best.items()]


def index_passages(docs: DataFrame, items: list[tuple[int, list[str], int]], rank: int = RANK) -> PassageIndex:
    """Build the index of ``(item_id, words, answer words)``, with word statistics from all ``docs``."""
    spark = docs.sparkSession
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, words, _ in items for w in words))}
    seen, total = document_frequencies(docs, vocabulary)
    passages = [Passage(item_id, [vocabulary[w] for w in words], answer) for item_id, words, answer in items]
    telling = seen <= MAX_DOCUMENT_SHARE * total
    for passage in passages:
        if not telling[passage.words].any():
            telling[passage.words] = True
    idf = np.where(telling, np.log((1 + total) / (1 + seen)) + 0.01, 0)

    def row(passage: Passage) -> tuple[list[int], list[float]]:
        counts = Counter(w for w in passage.words if telling[w])
        return list(counts), [n * float(idf[w]) for w, n in counts.items()]

    rows = [row(p) for p in passages]
    lengths = np.array([np.linalg.norm(weights) for _, weights in rows])
    directions = latent_directions(spark.createDataFrame([(w, (np.array(v) / n).tolist()) for (w, v), n in zip(rows, lengths)], "words array<int>, weights array<double>"), len(vocabulary), rank)
    project = (directions * idf[:, None]).astype(np.float32)
    vectors = np.stack([np.array(weights) @ directions[words] for words, weights in rows])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    windows = np.array([max(2 * BLOCK_WORDS, 1 << (len(p.words) - 1).bit_length()) for p in passages])
    by_window = {int(w): (np.flatnonzero(windows == w), vectors[windows == w].astype(np.float32)) for w in np.unique(windows)}
    sizes = np.array([(len(p.words), telling[p.words].sum()) for p in passages])
    signatures = np.stack([np.bitwise_or.reduce(signature_bits(np.array(words)), axis=0) for words, _ in rows])
    return PassageIndex(vocabulary, passages, project, np.append(telling, False), by_window, sizes, signatures)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    min_cosine: float = MIN_COSINE,
    min_covered: float = MIN_COVERED,
    min_answer: float = MIN_ANSWER,
) -> DataFrame:
    """``(doc_id, item_id, covered)`` for each document of ``docs`` and passage of ``benchmark`` in it.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``. ``covered`` is the share of
    the passage's words found in order in one stretch of the document. Passages without a word
    are in no document. Null and empty texts hold no passage. Repeated rows of either table give
    one result row for each pair of ids. The benchmark is searched for in passes of
    ``PASSAGES_PER_PASS`` passages, so its size sets the number of passes, not the memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    answer = F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None).cast("string")
    asked = saved(benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer")).distinct(), "benchmark")
    passes = max(1, -(-asked.count() // PASSAGES_PER_PASS))
    found = None
    for part in range(passes):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        items = []
        for item_id, text, given in sorted(rows, key=lambda r: (r["item_id"] is None, r["item_id"] or 0, r["text"] or "")):
            words, ending = words_of(text), words_of(given)
            if words or ending:
                items.append((item_id, words + ending, len(ending) or max(1, round(ANSWER_SHARE * len(words)))))
        if items:
            hits = saved(_search(docs, spark.sparkContext.broadcast(index_passages(docs, items)), min_cosine, min_covered, min_answer), "passages-found")
            found = hits if found is None else found.unionByName(hits)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, covered double")
    return found.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"))


def _search(docs: DataFrame, index, min_cosine: float, min_covered: float, min_answer: float) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = index.value.search(batch.column(0).to_pylist(), batch.column(1).to_pylist(), min_cosine, min_covered, min_answer)
            columns = list(zip(*found)) or [(), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "covered"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, item_id long, covered double")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns are kept.

    Rows with a null id stay, because a result cannot name them.
    """
    found = find_passages(docs, benchmark).select(F.col("doc_id").alias("_found_id")).distinct()
    return docs.join(found, docs["doc_id"] == F.col("_found_id"), "left_anti")
