"""Packing of tokenised texts into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many tokens that bear loss. It is
filled with the waiting pieces whose needs point the same way as the room that is left (largest
dot product). When no waiting piece fits whole, one is cut to fill the rest.

Each task packs the rows it reads, so nothing is shuffled, and only the last sequences of a task
can stay partly empty.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.token_counts import share_file
from cairn.session import ship_package

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
END_ID = 1
ID_BYTES = 4
MAX_KNOWN = 500_000
# Pieces that wait for a place at least, and bytes of ids in one output batch.
WAITING = 128
OUTPUT_BYTES = 8 << 20


class TextEncoder:
    """Ids of a byte-level vocabulary as 32-bit numbers (little-endian, as servers are).

    A new word starts at a space that follows a non-space, whatever stands before, so words are
    encoded once and then looked up.
    """

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})
        self.words = _Words(self)

    def encode_whole(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if SPECIAL in text else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        if "  " in text or SPECIAL in text:
            return self.encode_whole(text)
        if len(self.words) > MAX_KNOWN:
            self.words.clear()
        first, *rest = text.split(" ")
        return self.encode_whole(first) + b"".join(map(self.words.__getitem__, rest))


class _Words(dict):
    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encoder.encode_whole(" " + word)
        return ids


@cache
def _encoder(rank_file: str) -> TextEncoder:
    return TextEncoder(rank_file)


@dataclass
class Piece:
    """Part of a document that has no place yet: its ids, and which of them bear loss."""

    doc_id: int | None
    start: int
    ids: bytes
    prompt: int  # ids at the document's beginning that bear no loss
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def loss(self, length: int | None = None) -> int:
        end = self.start + (self.length if length is None else length)
        return max(0, end - max(self.start, self.prompt))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return (
            Piece(self.doc_id, self.start, self.ids[:at], self.prompt, self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[at:], self.prompt, self.doc_tokens),
        )


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], float)


def fill_sequence(waiting: list[Piece], limits: Limits) -> list[Piece]:
    """Take pieces for one sequence out of ``waiting``, cutting one where none fits whole."""
    size = limits.room()
    room, chosen = size.copy(), []
    needs = np.array([(p.length, 1, p.loss()) for p in waiting], float).reshape(-1, 3)
    free = np.ones(len(waiting), bool)
    while room[0] > 0 and room[1] > 0 and free.any():
        fits = free & (needs <= room).all(1)
        if fits.any():
            match = (needs / size) @ (room / size)
            at = int(np.where(fits, match, -1).argmax())
            chosen.append(waiting[at])
            room -= needs[at]
            free[at] = False
            continue
        at = int(np.where(free, needs[:, 0], -1).argmax())
        piece = waiting[at]
        length = int(min(room[0], piece.length))
        if piece.loss(length) > room[2]:  # stop where the last loss-bearing token still fits
            length = int(max(0, piece.prompt - piece.start) + room[2])
        if length == 0:
            break
        head, tail = piece.cut(length)
        chosen.append(head)
        room -= (length, 1, head.loss())
        waiting[at], needs[at] = tail, (tail.length, 1, tail.loss())
    waiting[:] = [p for p, f in zip(waiting, free) if f]
    return chosen


def pack_pieces(pieces: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences of pieces, each within ``limits``; every token lies in exactly one.

    Pieces wait until they fill one of the limits, so only the last sequence can fill none.
    """
    waiting: list[Piece] = []
    tokens = loss = 0  # of all waiting pieces
    for piece in pieces:
        while piece.length >= limits.tokens and piece.loss(limits.tokens) <= limits.loss_tokens:
            head, piece = piece.cut(limits.tokens)
            yield [head]
        if piece.length:
            waiting.append(piece)
            tokens += piece.length
            loss += piece.loss()
        while len(waiting) >= WAITING and (tokens >= limits.tokens or len(waiting) >= limits.segments or loss >= limits.loss_tokens):
            sequence = fill_sequence(waiting, limits)
            tokens -= sum(p.length for p in sequence)
            loss -= sum(p.loss() for p in sequence)
            yield sequence
    while waiting:
        yield fill_sequence(waiting, limits)


def pack_documents(docs: DataFrame, rank_file: str, limits: Limits = Limits()) -> DataFrame:
    """Pack every row of ``docs(doc_id, text)`` into sequences; one result row for each piece.

    A document is its text's ids and an end id. If ``docs`` has an integer column
    ``prompt_chars``, that many characters at the beginning are an instruction whose tokens bear
    no loss. Columns: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` there. Null and
    empty texts are a lone end id. Repeated rows are packed each for itself. Other columns are
    ignored, and an empty table gives an empty result.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be 1 or more")
    ship_package(docs.sparkSession)
    name = share_file(docs, rank_file)
    prompt = F.coalesce(F.col("prompt_chars").cast("int"), F.lit(0)) if "prompt_chars" in docs.columns else F.lit(0)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(SparkFiles.get(name)), np.array([END_ID], "<u4").tobytes()

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text, chars in zip(*(c.to_pylist() for c in batch.columns)):
                    text = text or ""
                    head = encoder.encode(text[:chars]) if chars > 0 else b""
                    ids = head + encoder.encode(text[max(chars, 0) :]) + end
                    yield Piece(doc_id, 0, ids, len(head) // ID_BYTES, len(ids) // ID_BYTES)

        sequence, rows, size = TaskContext.get().partitionId() << 40, [], 0
        for packed in pack_pieces(pieces(), limits):
            offset = 0
            for p in packed:
                rows.append((p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset))
                offset += p.length
                size += len(p.ids) + 100
            sequence += 1
            if size > OUTPUT_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    columns = ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names)
    return docs.select(F.col("doc_id").cast("long"), "text", prompt.alias("chars")).mapInArrow(run, columns)
