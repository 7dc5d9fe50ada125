"""Payload codecs: every codec round-trips, damage is reported as a decode error, never a crash."""

from __future__ import annotations

import bz2
import os

import pytest

from cairn.functions import codecs

SAMPLES = [
    b"",
    b"\x00" * 70000,
    b"plain text line\n" * 500,
    os.urandom(5000),
    "Grüße, 東京, 🙂\n".encode() * 50,
]


@pytest.mark.parametrize("codec", codecs.CODECS)
@pytest.mark.parametrize("data", SAMPLES, ids=["empty", "zeros", "text", "random", "unicode"])
def test_round_trip(codec, data):
    encoded = codecs.encode(codec, data)
    assert codecs.decode(codec, encoded) == data
    n, digest = codecs.decoded_digest(codec, encoded)
    assert n == len(data)
    import hashlib

    assert digest == hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("codec", ["zlib", "bz2", "lzma"])
def test_truncated_payload_is_a_decode_error(codec):
    encoded = codecs.encode(codec, b"some content that compresses " * 200)
    with pytest.raises(codecs.DecodeError):
        codecs.decode(codec, encoded[: len(encoded) // 2])


@pytest.mark.parametrize("codec", ["zlib", "bz2", "lzma"])
def test_garbage_is_a_decode_error(codec):
    with pytest.raises(codecs.DecodeError):
        codecs.decode(codec, b"this is not a compressed payload at all")


def test_unknown_codec():
    with pytest.raises(codecs.DecodeError):
        codecs.decode("brotli", b"x")
    with pytest.raises(ValueError):
        codecs.encode("brotli", b"x")


def test_concatenated_bzip2_streams_decode_whole():
    data = bz2.compress(b"first ") + bz2.compress(b"second")
    assert codecs.decode("bz2", data) == b"first second"


def test_large_output_is_streamed_in_pieces():
    encoded = codecs.encode("zlib", b"\x00" * (3 * codecs.STEP + 5))
    pieces = list(codecs.decode_chunks("zlib", encoded))
    assert len(pieces) >= 3
    assert all(len(p) <= codecs.STEP for p in pieces)
    assert sum(map(len, pieces)) == 3 * codecs.STEP + 5
