"""Keyed permutations of integers as column expressions.

A number below ``left * right`` is split into a pair, and each round adds to one half a keyed
hash of the other. Every round can be undone, so the whole is a permutation whatever the hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
# Steps a walk may take. A walk longer than this has odds below 2^-300 once it is possible at all.
MAX_WALK = 64


def whole_division(value: Column, by: Column) -> Column:
    return F.call_function("div", value, by)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def fast_hash(half: Column, round_key: Column) -> Column:
    """Mixes well, keeps no secret: for shuffles."""
    return F.xxhash64(half, round_key)


def secret_hash(half: Column, round_key: Column) -> Column:
    """Cannot be turned back without the key: for pseudonyms."""
    digest = F.sha2(F.concat_ws("|", round_key, half.cast("string")).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute_pair(
    value: Column, left: Column, right: Column, key: str, mix: Callable[[Column, Column], Column] = fast_hash
) -> Column:
    """A keyed permutation of the numbers from 0 to ``left * right - 1``."""
    rounds = F.array(*[F.struct(F.lit(i % 2).alias("side"), F.lit(f"{key}|{i}").alias("key")) for i in range(ROUNDS)])
    start = F.struct(whole_division(value, right).alias("l"), (value % right).alias("r"))

    def step(pair: Column, rnd: Column) -> Column:
        even = rnd["side"] == 0
        return F.struct(
            F.when(even, F.pmod(pair["l"] + F.pmod(mix(pair["r"], rnd["key"]), left), left)).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise(F.pmod(pair["r"] + F.pmod(mix(pair["l"], rnd["key"]), right), right)).alias("r"),
        )

    return F.aggregate(rounds, start, step, lambda pair: pair["l"] * right + pair["r"])


def permute_below(value: Column, size: int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``size - 1``, for any ``size``.

    The pair's domain is slightly larger than ``size``. A result outside ``size`` is permuted
    again until it falls inside (cycle walking), which keeps the mapping one to one.
    """
    left = max(1, math.isqrt(max(size - 1, 0)) + 1)
    right = max(1, -(-size // left))
    a, b, end = (F.lit(x).cast("long") for x in (left, right, size))

    def once(x: Column) -> Column:
        return permute_pair(x, a, b, key)

    def walk(x: Column) -> Column:
        inside = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), x, lambda y, _: F.when(y < end, y).otherwise(once(y)))
        failed = F.raise_error(F.lit("cycle walk did not end")).cast("long")
        return bound(inside, lambda y: F.when(y < end, y).otherwise(failed))

    return bound(once(value), lambda x: F.when(x < end, x).otherwise(walk(x)))
