"""Token counts of whole texts, without keeping the tokens.

In the vocabularies this module accepts, no piece goes on past a space into the next word. A
single space between two words is therefore a safe boundary: the counts of the parts add up to
the count of the whole. Texts are split there, the parts that a worker has not met yet are
encoded in batches, each from texts of about equal bytes in all, and a text's count is the sum
over its parts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, filterfalse

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import ship_package

SPACE_MARK = "▁"
# Text that is counted at once, and parts whose counts a worker remembers.
BATCH_BYTES = 4 << 20
MAX_KNOWN = 500_000


class TokenCounter:
    """Counts tokens as ``sentencepiece`` gives them for the model file."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces) and self._adds_space()
        self.known: dict[str, int] = {}

    def _adds_space(self) -> bool:
        """Whether the encoder puts a space before a text and leaves all others alone."""
        same = self.model.encode("a b") == self.model.encode("a") + self.model.encode("b")
        return same and len(self.model.encode("a   b")) > len(self.model.encode("a b"))

    def parts(self, text: str) -> list[str]:
        """Parts whose counts add up to the text's; the text itself if it has no safe boundary."""
        if not self.splits or SPACE_MARK in text:
            return [text]
        parts = text.split(" ")
        if "" not in parts:
            return parts
        joined: list[str] = []  # a run of spaces stays whole, together with both its neighbours
        at = 0
        while at < len(parts):
            end = at + 1
            while end < len(parts) and (parts[end] == "" or parts[end - 1] == ""):
                end += 1
            joined.append(" ".join(parts[at:end]))
            at = end
        return joined

    def count(self, texts: Iterable[str | None]) -> Iterator[int]:
        """The number of tokens of each text, in order."""
        batch, size = [], 0
        for text in texts:
            batch.append(self.parts(text or ""))
            size += len(text or "")
            if size >= BATCH_BYTES:
                yield from self._count_batch(batch)
                batch, size = [], 0
        yield from self._count_batch(batch)

    def _count_batch(self, texts: list[list[str]]) -> Iterator[int]:
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        new = list(filterfalse(self.known.__contains__, set(chain.from_iterable(texts))))
        if new:
            self.known.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        return (sum(map(self.known.__getitem__, parts)) for parts in texts)


@cache
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def share_file(rows: DataFrame, path: str) -> str:
    """Send a file to every executor; returns the name to look it up by."""
    rows.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    Begin and end tokens are not counted. A null text counts as empty: no bytes, no tokens.
    Strings that look like special tokens are ordinary text. Repeated rows count alike, and other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    name = share_file(docs, model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(SparkFiles.get(name))
        for batch in batches:
            counts = pa.array(list(counter.count(batch.column(2).to_pylist())), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
