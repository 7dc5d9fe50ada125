"""Aligned tokens against a plain alignment of whole texts with both tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm import alignment

from .conftest import table

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
FILES = [os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def byte_letters():
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


@pytest.fixture(scope="module")
def plain_groups():
    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = byte_letters()

    def piece_bytes(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def groups(text):
        """Lists of (a ids, b ids), by walking along the bytes."""
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_bytes = [bytes(letters[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [piece_bytes(i) for i in b_ids]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return []
        out, left, right, at_a, at_b = [], [], [], 0, 0
        while a_ids or b_ids:
            if at_a <= at_b:
                left.append(a_ids.pop(0))
                at_a += len(a_bytes.pop(0))
            else:
                right.append(b_ids.pop(0))
                at_b += len(b_bytes.pop(0))
            if at_a == at_b:
                out.append((left, right))
                left, right = [], []
        return out

    return groups


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def strange_texts(count):
    rng = random.Random(13)
    bits = ["word", "Über", " ", " ", " ", "  ", "\n", "\t", "\r\n", "▁", "漢", "🙂", "12", "'s", "<s>", "<|endoftext|>", ".", "\x00", "é", "<0x41>"]
    return ["".join(rng.choices(bits, k=n % 25)) for n in range(count)]


def test_groups_of_strange_texts(plain_groups):
    aligner = alignment.Aligner(*FILES)
    for text in strange_texts(2000):
        assert ";".join(p.groups for p in aligner.parts(text)) == written(plain_groups(text)), repr(text)


def test_counts_of_pairs_reach_every_document(spark, odd_rows, plain_groups):
    rng = random.Random(14)
    words = ["the", "house", "unbelievable", "Straße", "x", "12", "naïveté"]
    rows = [(100 + i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(200)]
    rows += [(400 + i, t) for i, t in enumerate(strange_texts(60))] + odd_rows
    docs = table(spark, rows).selectExpr("*", "'x' as pair", "1 as n_a", "2 as block")
    found = alignment.align_tokenizers(docs, *FILES)

    groups = [(i, plain_groups(t)) for i, t in rows]
    links = Counter((a[-1], b[-1]) for _, g in groups for a, b in g)
    documents = Counter(pair for _, g in groups for pair in {(a[-1], b[-1]) for a, b in g})
    highest = {}
    for (a, b), n in links.items():
        highest[b] = max(highest.get(b, 0), n)
    want = Counter()
    for doc_id, g in groups:
        counts = [links[a[-1], b[-1]] for a, b in g]
        best = sum(n == highest[b[-1]] for n, (_, b) in zip(counts, g))
        want[doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(g), best, sum(counts), written(g)] += 1
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(tuple(r) for r in found.documents.select(columns).collect()) == want
    pairs = {(r.a_id, r.b_id): (r.documents, r.links, r.best) for r in found.pairs.collect()}
    assert pairs == {p: (documents[p], n, n == highest[p[1]]) for p, n in links.items()}

    digests = alignment.align_tokenizers(docs, *FILES, digest=True).documents.select("groups").collect()
    assert Counter(r.groups for r in digests) == Counter(w and hashlib.sha256(w.encode()).hexdigest() for *_, w in want.elements())


def test_bitmaps_keep_their_places():
    rng = random.Random(15)
    for size in (1, 9, 1000, 65536):
        for count in {0, 1, size // 50, size // 2, size}:
            places = sorted(rng.sample(range(size), count))
            packed = alignment.pack_bitmap(np.array(places, int), size)
            assert alignment.unpack_bitmap(packed).tolist() == places
            assert len(packed) <= size // 8 + 2


def test_empty_table(spark):
    found = alignment.align_tokenizers(table(spark, []).withColumn("links", F.lit(1)), *FILES)
    assert found.documents.count() == found.pairs.count() == 0
