"""Content-defined chunking against a direct model of the boundary rule."""

from __future__ import annotations

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cairn.functions import chunker
from cairn.operators import chunks


def model_lengths(data: bytes, n: int) -> list[int]:
    """The boundary rule written out plainly, one byte at a time."""
    lo, hi, limit = 64 * 2**n, 8128 * 2**n, 2 ** (22 - n)
    out = []
    h, prev, size = 0, 0, 0
    follow = {}
    for c in data:
        k = 314159265 if follow.get(prev, 0) == c else 271828182
        h = ((h + c + 1) * k) % 2**32
        follow[prev] = c
        prev = c
        size += 1
        if size >= hi or (size >= lo and h < limit):
            out.append(size)
            h, prev, size, follow = 0, 0, 0, {}
    if size:
        out.append(size)
    return out


def corpus(seed: int, length: int) -> bytes:
    rnd = random.Random(seed)
    words = [b"alpha", b"beta", b"gamma", b"delta", b"\x00\x00\x00\x00", bytes(range(256))]
    out = bytearray()
    while len(out) < length:
        out += rnd.choice(words) + bytes([rnd.randrange(256)])
    return bytes(out[:length])


@pytest.mark.parametrize("n", [0, 1, 2])
@pytest.mark.parametrize("seed", [1, 2, 3])
def test_boundaries_match_model(n, seed):
    data = corpus(seed, 40000)
    assert chunker.chunk_lengths(data, n) == model_lengths(data, n)


@settings(max_examples=60, deadline=None)
@given(st.binary(max_size=3000), st.integers(0, 3))
def test_split_covers_input_exactly(data, n):
    pieces = list(chunker.split(data, n))
    assert b"".join(data[off : off + size] for _, off, size, _, _ in pieces) == data
    assert [seq for seq, *_ in pieces] == list(range(len(pieces)))
    lo, hi, _ = chunker.limits(n)
    for i, (_, off, size, digest, _) in enumerate(pieces):
        assert 0 < size <= hi
        if i < len(pieces) - 1:
            assert size >= lo
        assert digest == hashlib.sha1(data[off : off + size]).hexdigest()


def test_empty_input_has_no_chunks():
    assert list(chunker.split(b"", 0)) == []


def test_zero_filled_input_cuts_at_the_maximum():
    _, hi, _ = chunker.limits(0)
    sizes = chunker.chunk_lengths(b"\x00" * (3 * hi + 10), 0)
    assert sum(sizes) == 3 * hi + 10
    assert all(s <= hi for s in sizes)


def test_insertion_only_moves_nearby_boundaries():
    data = corpus(7, 60000)
    edited = data[:30000] + b"INSERTED" + data[30000:]
    before = {d for *_, d, _ in chunker.split(data, 0)}
    after = [d for *_, d, _ in chunker.split(edited, 0)]
    kept = sum(1 for d in after if d in before)
    assert kept >= len(after) - 3


def test_profile_of_text_noise_zeros_and_programs():
    text = "The quick brown fox jumps over the lazy d\u00f6g. Again, and again. ".encode() * 50
    packed, is_text, is_program = chunker.profile_piece(text)
    assert is_text and not is_program and packed < len(text) / 5
    cut = "\u00f6\u00f6\u00f6".encode()[1:-1]
    assert chunker.profile_piece(cut)[1]
    noise = random.Random(5).randbytes(4000)
    assert chunker.profile_piece(noise) == (4000, False, False)
    packed, is_text, _ = chunker.profile_piece(bytes(4000))
    assert packed < 50 and not is_text
    assert chunker.profile_piece(b"\x7fELF" + bytes(100))[2]
    windows = bytearray(b"MZ" + bytes(200))  # an invented header that points at its second part
    windows[60] = 128
    assert not chunker.profile_piece(bytes(windows))[2]
    windows[128:132] = b"PE\0\0"
    assert chunker.profile_piece(bytes(windows))[2]


def test_bad_parameter():
    with pytest.raises(ValueError):
        chunker.limits(23)


def test_sweep_splits_files_once_and_counts_every_copy(spark):
    data = bytes(i * i % 251 for i in range(20_000))
    rows = [("h", "/", data, "same"), ("h", "/", data, "same"), ("g", "/", data, "same")]
    found = chunks.chunk_size_sweep(spark.createDataFrame(rows, "host string, root string, content binary, content_sha256 string"), (0, 2))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    for r in found.collect():
        sizes = {digest: size for _, _, size, digest, _ in chunker.split(data, r.n)}
        assert (r.logical_bytes, r.chunks) == (3 * len(data), 3 * len(chunker.chunk_lengths(data, r.n)))
        assert (r.distinct_chunks, r.dedup_bytes) == (2 * len(sizes), 2 * sum(sizes.values()))
