"""Token counts and ids equal the tokenizer library's on whole texts; packing keeps every id."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cairn.llm import packing, token_counts

from .conftest import table

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def strange_texts():
    rng = random.Random(4)
    bits = ["word", "Über", " ", " ", " ", "  ", "   ", "\n", "\t", "\r\n", " ", "▁", "漢", "🙂", "12", "'s", "<s>", "</s>", "<|endoftext|>", ".", "\x00", "é"]
    return ["".join(rng.choices(bits, k=n % 25)) for n in range(3000)]


def test_counts_equal_the_library(spark, odd_rows):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.TokenCounter(path)
    assert counter.splits
    texts = strange_texts() + [t or "" for _, t in odd_rows]
    assert list(counter.count(texts)) == [len(model.encode(t)) for t in texts]
    found = {(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(table(spark, odd_rows), path).collect()}
    assert found == {(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in odd_rows}


def test_ids_equal_the_library():
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    encoder = packing.TextEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    for text in strange_texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 64), packing.Limits(64, 5, 20)])
def test_packing_keeps_every_id_within_all_limits(spark, odd_rows, limits):
    rng = random.Random(5)
    rows = [(100 + i, "some words here " * rng.randint(0, 40)) for i in range(300)]
    docs = table(spark, [*rows, *odd_rows]).selectExpr("*", "cast(doc_id % 30 as int) as prompt_chars", "'x' as sequence_id")
    pieces = packing.pack_documents(docs, os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), limits).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for found in sequences.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == np.cumsum([0] + [p.length for p in found])[:-1].tolist()
        assert sum(p.length for p in found) <= limits.tokens and len(found) <= limits.segments
    encoder = packing.TextEncoder(os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"))
    for doc_id, text in rows:
        found = sorted(documents[doc_id], key=lambda p: p.start)
        split = doc_id % 30
        whole = encoder.encode(text[:split]) + encoder.encode(text[split:]) + (1).to_bytes(4, "little")
        assert b"".join(p.ids for p in found) == whole
        assert found[0].doc_tokens == len(whole) // 4
    assert sum(p.length for p in documents[1]) == 1 and sum(p.length for p in documents[4]) == 2 * documents[4][0].doc_tokens


def test_loss_limit_holds():
    pieces = [packing.Piece(i, 0, bytes(4 * n), n // 2, n) for i, n in enumerate(range(1, 200))]
    limits = packing.Limits(128, 4, 40)
    packed = list(packing.pack_pieces(pieces, limits))
    assert all(sum(p.loss() for p in s) <= 40 and len(s) <= 4 and sum(p.length for p in s) <= 128 for s in packed)
    assert sum(p.length for s in packed for p in s) == sum(range(1, 200))


@pytest.mark.parametrize("longest,prompt", [(1, 0), (20, 0), (20, 5), (300, 40)])
def test_every_sequence_but_the_last_fills_a_limit(longest, prompt):
    rng = random.Random(6)
    sizes = [rng.randint(1, longest) for _ in range(5000)]
    limits = packing.Limits(2048, 256, 1500)
    packed = list(packing.pack_pieces((packing.Piece(i, 0, bytes(4 * n), min(n, prompt), n) for i, n in enumerate(sizes)), limits))
    assert sum(p.length for s in packed for p in s) == sum(sizes)
    for s in packed[:-1]:
        assert sum(p.length for p in s) == limits.tokens or len(s) == limits.segments or sum(p.loss() for p in s) == limits.loss_tokens
