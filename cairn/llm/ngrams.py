"""Hashed character n-grams of whole texts, computed on arrays of code points."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

_PIECE = 1 << 20
# Odd multipliers, one for each place in an n-gram.
_FACTORS = tuple(np.uint32(x) for x in (2654435761, 2246822519, 3266489917, 668265263))
SPACE = 32


@cache
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space for anything but letters."""
    table = np.full(0x110000, SPACE, np.uint32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def code_points(text: str, overlap: int) -> Iterator[np.ndarray]:
    """The text's code points in pieces; each piece repeats ``overlap`` of the next."""
    for at in range(0, max(len(text) - overlap, 1), _PIECE):
        yield np.frombuffer(text[at : at + _PIECE + overlap].encode("utf-32-le", "surrogatepass"), np.uint32)


def hashed(codes: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The hash, below ``2 ** bits``, of each n-gram of ``size`` code points."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint32)
    mixed = codes[:n] * _FACTORS[0] + np.uint32(size)
    for k in range(1, size):
        mixed ^= codes[k : n + k] * _FACTORS[k]
        mixed *= _FACTORS[k - 1]
    return mixed >> np.uint32(32 - bits)
