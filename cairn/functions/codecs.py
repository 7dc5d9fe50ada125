"""Per-value codec helpers used inside Arrow batch stages.

Codecs: ``store`` (raw bytes), ``zlib`` (zlib stream format), ``bz2`` (bzip2 stream format) and
``lzma`` (the xz container). Decoding is streamed through a hash, so a payload that expands to
far more than memory (a decompression bomb) is measured without ever being held whole.
"""

from __future__ import annotations

import bz2
import hashlib
import lzma
import zlib

CODECS = ("store", "zlib", "bz2", "lzma")
STEP = 1 << 20  # decoded bytes produced per decompressor call


class DecodeError(Exception):
    pass


def _stream_zlib(data: bytes):
    d = zlib.decompressobj()
    buf = data
    while True:
        out = d.decompress(buf, STEP)
        if out:
            yield out
        buf = d.unconsumed_tail
        if d.eof:
            return
        if not buf:
            out = d.flush()
            if out:
                yield out
            if not d.eof:
                raise DecodeError("incomplete or truncated zlib stream")
            return


def _stream_multi(data: bytes, make):
    """bzip2 and xz allow concatenated streams.

    Follows the standard library's one-shot functions: bytes after a complete stream that the
    decoder rejects outright are ignored, while a stream cut short is an error.
    """
    d = make()
    buf = data
    while True:
        out = d.decompress(buf, STEP)
        if out:
            yield out
        buf = b""
        if d.eof:
            break
        if d.needs_input:
            raise DecodeError("compressed data ended before the end-of-stream marker")
    rest = d.unused_data
    while rest:
        d = make()
        try:
            out = d.decompress(rest)
        except (OSError, lzma.LZMAError):
            return
        yield out
        if not d.eof:
            raise DecodeError("compressed data ended before the end-of-stream marker")
        rest = d.unused_data


def decode_chunks(codec: str, data: bytes):
    """Decoded bytes of one payload, piece by piece."""
    try:
        if codec == "store":
            yield data
        elif codec == "zlib":
            yield from _stream_zlib(data)
        elif codec == "bz2":
            yield from _stream_multi(data, bz2.BZ2Decompressor)
        elif codec == "lzma":
            yield from _stream_multi(data, lambda: lzma.LZMADecompressor(format=lzma.FORMAT_XZ))
        else:
            raise DecodeError(f"unknown codec {codec!r}")
    except DecodeError:
        raise
    except (zlib.error, OSError, lzma.LZMAError, EOFError, ValueError) as exc:
        raise DecodeError(str(exc)) from exc


def decoded_digest(codec: str, data: bytes, algo: str = "sha256") -> tuple[int, str]:
    """(decoded length, hex digest) of a payload; raises DecodeError."""
    h = hashlib.new(algo)
    n = 0
    for piece in decode_chunks(codec, data):
        h.update(piece)
        n += len(piece)
    return n, h.hexdigest()


def decode(codec: str, data: bytes) -> bytes:
    return b"".join(decode_chunks(codec, data))


# Dictionary size of each xz preset 0..9 (KiB), as the xz format documents them.
XZ_PRESET_DICT_KIB = [256, 1024, 2048, 4096, 4096, 8192, 8192, 16384, 32768, 65536]


def _dict_size(n: int, preset: int) -> int:
    """Smallest power of two of at least 4 KiB that holds ``n`` bytes, capped at the preset's dictionary."""
    cap = XZ_PRESET_DICT_KIB[max(0, min(9, preset))] << 10
    size = 4096
    while size < n and size < cap:
        size <<= 1
    return size


def encode(codec: str, data: bytes, preset: int = 6) -> bytes:
    if codec == "store":
        return bytes(data)
    if codec == "zlib":
        return zlib.compress(data, preset)
    if codec == "bz2":
        return bz2.compress(data, max(1, min(9, preset)))
    if codec == "lzma":
        # The preset's dictionary is capped at the input size: the output is the same standard
        # xz stream, but a small file no longer pays for allocating an 8 MiB dictionary.
        filters = [{"id": lzma.FILTER_LZMA2, "preset": preset, "dict_size": _dict_size(len(data), preset)}]
        return lzma.compress(data, format=lzma.FORMAT_XZ, filters=filters)
    raise ValueError(f"unknown codec {codec!r}")
