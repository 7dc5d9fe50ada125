"""How the tokens of two tokenizers correspond over a whole corpus.

Both tokenizers cut the same bytes, so their tokens fall into groups between the places where both
cut. The last tokens of a group end together and are linked. Which ids are linked, and in which
documents, is kept as inverted lists: per pair of ids and block of documents, one bitmap for each
binary digit of the number of links in a document. OR-merged bitmaps count a pair's documents, and
weighted bit counts its links. The counts then go back along the same lists to every document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import repeat
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.batches import saved
from cairn.llm.packing import TextEncoder
from cairn.llm.token_counts import SPACE_MARK, TokenCounter, share_file
from cairn.operators.joins import broadcast_if_small
from cairn.session import ship_package

# Parts whose groups a worker remembers.
MAX_KNOWN = 200_000
# Documents of one block: their places fit 16 bits.
BLOCK = 1 << 16
# Links and groups that a task holds before it closes a block.
BLOCK_BYTES = 16 << 20
# Blocks whose sums a task keeps before it hands them on.
OPEN_BLOCKS = 64
SPARSE, DENSE = b"\0", b"\1"
ID_BITS = 32


class Part(NamedTuple):
    """Aligned text: token counts, groups as ``a1,a2|b1;...``, and each group's link as 64-bit number."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


class Aligner:
    """Aligns a byte-level vocabulary (a) with a piece vocabulary that marks spaces (b)."""

    def __init__(self, rank_file: str, model_file: str):
        self.a = TextEncoder(rank_file).encoding
        self.counter = TokenCounter(model_file)
        self.b = self.counter.model
        self.a_bytes = {token: self.a.decode_single_token_bytes(token) for token in range(self.a.n_vocab)}
        self.b_bytes = {piece: self._piece_bytes(piece) for piece in range(self.b.get_piece_size())}
        self.a_sizes, self.b_sizes = (np.array([len(x[i]) for i in range(len(x))]) for x in (self.a_bytes, self.b_bytes))
        self.known: dict[str, Part | None] = {}

    def _piece_bytes(self, piece: int) -> bytes:
        text = self.b.id_to_piece(piece)
        return bytes([int(text[3:-1], 16)]) if self.b.is_byte(piece) else text.replace(SPACE_MARK, " ").encode()

    def align(self, texts: list[str]) -> dict[str, Part | None]:
        """The groups of a space and each text; none where the tokens of either do not give its bytes.

        Texts without white space at their ends are encoded together, as words of one line.
        """
        words = [t for t in texts if t and t == t.strip()]
        found = self._align_line(words)
        if found is None:
            found, words = {}, []
        for text in set(texts).difference(words):
            found[text] = (self._align_line([text]) or {}).get(text) if text else None
        return found

    def _align_line(self, words: list[str]) -> dict[str, Part] | None:
        """Align the words of a line, each with the space before it; none if the bytes differ."""
        if not words:
            return {}
        line = " ".join(words)
        a, b = self.a.encode_ordinary(" " + line), self.b.encode(line)
        tokens = b"".join(map(self.a_bytes.__getitem__, a)), b"".join(map(self.b_bytes.__getitem__, b))
        if not tokens[0] == tokens[1] == (" " + line).encode():
            return None
        a_ids, b_ids = np.array(a), np.array(b)
        a_ends, b_ends = self.a_sizes[a_ids].cumsum(), self.b_sizes[b_ids].cumsum()
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = a_ids[a_last] << ID_BITS | b_ids[b_last]

        # Both sequences are merged group by group, each id followed by its separator.
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a_ids))), np.searchsorted(b_last, np.arange(len(b_ids)))
        a_at = np.arange(len(a_ids)) + np.r_[0, b_last + 1][a_group]
        b_at = np.arange(len(b_ids)) + (a_last + 1)[b_group]
        ids, marks = np.empty(len(a_ids) + len(b_ids), np.int64), np.full(len(a_ids) + len(b_ids), ",")
        ids[a_at], ids[b_at], marks[a_at[a_last]], marks[b_at[b_last]] = a_ids, b_ids, "|", ";"
        marked = list(map(add, map(str, ids.tolist()), marks.tolist()))
        groups = "".join(marked)
        ends = np.fromiter(map(len, marked), np.int64, len(marked)).cumsum()

        word_ends = (np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)) + 1).cumsum()
        a_to, b_to = np.searchsorted(a_ends, word_ends) + 1, np.searchsorted(b_ends, word_ends) + 1
        counts = np.diff(a_to, prepend=0).tolist(), np.diff(b_to, prepend=0).tolist()
        text_ends, link_ends = ends[a_to + b_to - 1].tolist(), (np.searchsorted(a_last, a_to - 1) + 1).tolist()
        found, text_from, link_from = {}, 0, 0
        for word, n_a, n_b, text_to, link_to in zip(words, *counts, text_ends, link_ends):
            found[word] = Part(n_a, n_b, groups[text_from : text_to - 1], links[link_from:link_to].tobytes())
            text_from, link_from = text_to, link_to
        return found

    def parts(self, text: str | None) -> list[Part]:
        """Aligned parts of a whole text, in order; none if any of them cannot be aligned.

        Neither tokenizer has a token that goes on past a single space, so the parts between
        such spaces are aligned alone, and each distinct one once.
        """
        if not text:
            return []
        pieces = self.counter.parts(text)
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        if new := list(set(pieces).difference(self.known)):
            self.known.update(self.align(new))
        found = list(map(self.known.__getitem__, pieces))
        return [] if None in found else found


@cache
def _aligner(rank_file: str, model_file: str) -> Aligner:
    return Aligner(rank_file, model_file)


def pack_bitmap(places: np.ndarray, size: int) -> bytes:
    """Ascending places below ``size``: as a list of 16-bit numbers, or as bits where that is shorter."""
    if 16 * len(places) <= size:
        return SPARSE + places.astype("<u2").tobytes()
    bits = np.zeros(size, bool)
    bits[places] = True
    return DENSE + np.packbits(bits, bitorder="little").tobytes()


def unpack_bitmap(bitmap: bytes) -> np.ndarray:
    if bitmap[:1] == SPARSE:
        return np.frombuffer(bitmap, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8, offset=1), bitorder="little"))


def postings(pairs: np.ndarray, places: np.ndarray, size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Per distinct pair its bitmaps; the k-th holds the places where digit k of its count is 1."""
    ids, pair = np.unique(pairs, return_inverse=True)
    cells, counts = np.unique(pair * BLOCK + places, return_counts=True)
    edges = np.searchsorted(cells, np.arange(len(ids) + 1) * BLOCK)
    for n, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
        at, many = cells[start:end] % BLOCK, counts[start:end]
        yield int(ids[n]), [pack_bitmap(at[many >> k & 1 == 1], size) for k in range(int(many.max()).bit_length())]


def count_bits(planes: list[bytes]) -> tuple[int, int]:
    """Documents and links of one pair in one block."""
    places = [unpack_bitmap(p) for p in planes]
    documents = len(places[0]) if len(places) == 1 else len(np.unique(np.concatenate(places)))
    return documents, sum(len(p) << k for k, p in enumerate(places))


ENCODED = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups string, pair long, planes array<binary>"
)


def _encode(name_a: str, name_b: str, digest: bool):
    schema = pa.schema(
        [(n, pa.int32() if n == "place" else pa.int64()) for n in ("block", "place", "doc_id", "n_a", "n_b", "n_groups")]
        + [("groups", pa.string()), ("pair", pa.int64()), ("planes", pa.list_(pa.binary()))]
    )

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else repeat((), len(schema))
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(SparkFiles.get(name_a), SparkFiles.get(name_b))
        block, rows, links, size = TaskContext.get().partitionId() << 32, [], [], 0

        def written() -> Iterator[pa.RecordBatch]:
            yield table(rows)
            places = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
            pairs = np.frombuffer(b"".join(links), np.int64)
            yield table([(block, *[None] * 6, *p) for p in postings(pairs, places, len(links))])

        for doc_id, text in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            parts = aligner.parts(text)
            groups = ";".join(map(itemgetter(2), parts))
            links.append(b"".join(map(itemgetter(3), parts)))
            if digest and parts:
                groups = hashlib.sha256(groups.encode()).hexdigest()
            counts = sum(map(itemgetter(0), parts)), sum(map(itemgetter(1), parts)), len(links[-1]) // 8
            rows.append((block, len(rows), doc_id, *counts, groups, None, None))
            size += len(links[-1]) + len(groups)
            if len(rows) == BLOCK or size >= BLOCK_BYTES:
                yield from written()
                block, rows, links, size = block + 1, [], [], 0
        if rows:
            yield from written()

    return run


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([count_bits(p) for p in batch.column(1).to_pylist()], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T)], ["pair", "documents", "links"])


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each pair's count to its documents, once per link; sums may come in several rows."""
    sums: dict[int, np.ndarray] = {}

    def handed_on() -> Iterator[pa.RecordBatch]:
        for block, (total, best) in sums.items():
            at = np.flatnonzero(total)
            columns = np.full(len(at), block), at.astype(np.int32), total[at], best[at]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "place", "count_sum", "n_best"])
        sums.clear()

    for batch in batches:
        for block, planes, count, best in zip(*(c.to_pylist() for c in batch.columns)):
            if block not in sums:
                if len(sums) == OPEN_BLOCKS:
                    yield from handed_on()
                sums[block] = np.zeros((2, BLOCK), np.int64)
            for k, plane in enumerate(planes):
                places = unpack_bitmap(plane)
                sums[block][0, places] += count << k
                if best:
                    sums[block][1, places] += 1 << k
    yield from handed_on()


class Alignment(NamedTuple):
    """``documents``: one row per document. ``pairs``: one row per linked pair of ids."""

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, rank_file: str, model_file: str, digest: bool = False) -> Alignment:
    """Align the tokens of both vocabularies in every row of ``docs(doc_id, text)``.

    ``documents`` has ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, the
    ``groups`` as ``a1,a2|b1;a3|b2,b3`` (with ``digest``, their SHA-256 in hex), ``n_links``,
    ``count_sum`` (over its links, the links of the same pair in the corpus) and ``n_best`` (links
    that no other a-id outdoes for the same b-id). ``pairs`` has ``a_id``, ``b_id``, ``documents``,
    ``links`` and ``best``.

    A null or empty text, and one whose bytes a tokenizer does not give back, has no tokens: all
    its counts are 0 and ``groups`` is empty. Repeated rows count each for itself. Other columns
    are ignored, and an empty table gives empty results.
    """
    ship_package(docs.sparkSession)
    names = share_file(docs, rank_file), share_file(docs, model_file)
    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_encode(*names, digest), ENCODED)
    encoded = saved(encoded, "aligned-tokens")
    lists = encoded.filter("pair is not null")

    counted = lists.select("pair", "planes").mapInArrow(_count, "pair long, documents long, links long")
    counted = counted.groupBy("pair").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    ids = F.shiftright("pair", ID_BITS).alias("a_id"), F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1)).alias("b_id")
    counted = saved(counted.select("pair", *ids, "documents", "links"), "linked-pairs")
    highest = counted.groupBy("b_id").agg(F.max("links").alias("highest"))
    pairs = saved(counted.join(highest, "b_id").withColumn("best", F.expr("links = highest")).drop("highest"), "scored-pairs")

    scores = broadcast_if_small(pairs.select("pair", "links", "best"))
    scored = lists.join(scores, "pair").select("block", "planes", "links", "best")
    sums = scored.mapInArrow(_return_scores, "block long, place int, count_sum long, n_best long")
    sums = sums.groupBy("block", "place").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    documents = encoded.filter("pair is null").drop("pair", "planes").join(sums, ["block", "place"], "left")
    documents = documents.fillna(0, ["count_sum", "n_best"]).withColumn("n_links", F.col("n_groups"))
    return Alignment(documents.drop("block", "place"), pairs.drop("pair"))
