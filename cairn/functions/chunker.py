"""Content-defined chunking of one file's bytes (a per-file helper run inside Arrow tasks).

Boundary rule. Every chunk starts with hash ``h = 0``, previous byte ``p = 0`` and a 256-entry
table ``T`` of zeros ("the byte that last followed byte p"). For each byte ``c``:
``h = (h + c + 1) * K mod 2^32`` with ``K = 314159265`` when ``T[p] == c`` (predicted) and
``271828182`` otherwise; then ``T[p] = c`` and ``p = c``. The chunk ends after ``c`` once its size
reaches ``8128 * 2^n``, or once its size is at least ``64 * 2^n`` and ``h < 2^(22 - n)``.
Chunks average about ``1024 * 2^n`` bytes, and an inserted byte only moves nearby boundaries.

The loop is inherently sequential within a file; Spark parallelises across files.
"""

from __future__ import annotations

import codecs
import hashlib
import zlib
from operator import length_hint

# Multipliers of the rolling hash: predicted byte, unpredicted byte.
K_PREDICTED = 314159265
K_MISSED = 271828182
MASK32 = 0xFFFFFFFF


def limits(n: int) -> tuple[int, int, int]:
    """(minimum size, maximum size, hash threshold) for chunk parameter ``n``."""
    if not 0 <= n <= 22:
        raise ValueError("n must be between 0 and 22")
    return 64 << n, 8128 << n, 1 << (22 - n)


def chunk_lengths(data: bytes, n: int = 6) -> list[int]:
    """Lengths of the chunks of ``data``; empty input has no chunks."""
    return list(_chunks(data, n))


def _chunks(data: bytes, n: int):
    min_size, max_size, threshold = limits(n)
    start = 0
    while start < len(data):
        h = p = 0
        table = [0] * 256
        # Two loops, so that no byte needs a look at the size: before the minimum no chunk ends.
        for c in data[start : start + min_size - 1]:
            h = ((h + c + 1) * (K_PREDICTED if table[p] == c else K_MISSED)) & MASK32
            table[p] = p = c
        rest = iter(data[start + min_size - 1 : start + max_size])
        for c in rest:
            h = ((h + c + 1) * (K_PREDICTED if table[p] == c else K_MISSED)) & MASK32
            if h < threshold:
                break
            table[p] = p = c
        end = min(start + max_size, len(data)) - length_hint(rest)
        yield end - start
        start = end


def split(data: bytes, n: int = 6, profile: bool = False):
    """Yield ``(seq, offset, size, sha1_hex, profile_or_None)`` for each chunk of ``data``."""
    offset = 0
    for seq, size in enumerate(_chunks(data, n)):
        piece = data[offset : offset + size]
        yield seq, offset, size, hashlib.sha1(piece).hexdigest(), (profile_piece(piece) if profile else None)
        offset += size


# Control characters that ordinary text does not hold: all but tab, LF, FF and CR.
_CONTROLS = bytes(b for b in (*range(32), 127) if b not in b"\t\n\f\r")


def profile_piece(piece: bytes) -> tuple[int, bool, bool]:
    """(bytes left by a quick compression, is text, starts a program) for one chunk.

    Text is valid UTF-8 without control characters; a character cut in two at either end of the
    chunk is no fault. A program starts with the header of an ELF or a Windows executable.
    """
    packed = min(len(piece), len(zlib.compress(piece, 1)))
    return packed, _is_text(piece), _starts_program(piece)


def _is_text(piece: bytes) -> bool:
    if len(piece.translate(None, _CONTROLS)) < len(piece):
        return False
    start = 0
    while start < min(3, len(piece)) and 0x80 <= piece[start] < 0xC0:
        start += 1
    try:
        # An incremental decoder keeps an unfinished last character back instead of failing.
        codecs.getincrementaldecoder("utf-8")().decode(piece[start:])
    except UnicodeDecodeError:
        return False
    return True


def _starts_program(piece: bytes) -> bool:
    if piece.startswith(b"\x7fELF"):
        return True
    header = int.from_bytes(piece[60:64], "little")
    return piece.startswith(b"MZ") and piece[header : header + 4] == b"PE\0\0"
