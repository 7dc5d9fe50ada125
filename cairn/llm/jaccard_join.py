"""Exact similarity join of texts on word shingles, by dividing the universe of shingles.

Two sets with a Jaccard similarity of 0.85 differ in a share of their elements at most. All shingles
are dealt into segments by hash, so many that a similar pair must agree in some segment. How many
depends on the size, so sets are dealt once for each band of sizes that their partners can have.
A segment's elements make one index key. Where sets are small, fewer and larger segments are
cheaper, which may differ in one element: there, the segment without each one of its elements is a
key too. Elsewhere every set has a few segments to spare and leaves out its most frequent keys.

Sets that share a key are candidates. First all sets of a key are compared with one of them, then
only those that this left in different components. Every link is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.batches import map_batches, saved
from cairn.llm.components import components_of_links
from cairn.operators.joins import broadcast_if_small
from cairn.session import ship_package

SHINGLE_WORDS = 4
# Similar: PERCENT of the union is common. Then at most the share LESS / MORE of both sizes differs.
PERCENT = 85
LESS, MORE = 100 - PERCENT, 100 + PERCENT
# Keys to spare for each segment that may differ.
SLACK = 0.2
# What a chance match costs, in keys, and how often a shingle is one that many texts have.
MATCH_COST, COMMON = 20, 0.5
BANDS = 256
_HASH_BITS = 56
_MIX = np.uint64(0xBF58476D1CE4E5B9)
SIGNATURE_WORDS = 8


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of a whole text's shingles, ascending.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words than a
    shingle has its whole sequence as its only one; a text without words, and null, have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    count = max(1, len(words) - size + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if count > 1 else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, count))


class Band(NamedTuple):
    """How sets up to ``largest`` and their larger partners are dealt into segments."""

    largest: int
    segments: int
    neighbours: bool  # keys also for each segment without one of its elements
    spare: int  # keys that a set may leave out


def plan_band(largest: int, partner: int) -> Band:
    """Spend on segments what finds every pair of these sizes at the least cost.

    At most ``differ`` elements are in one set only. More than ``differ`` segments leave one equal;
    more than half as many leave one with a single difference at most.
    """
    differ = LESS * (largest + partner) // MORE
    spare = int(np.ceil(SLACK * differ))
    plans = [Band(largest, differ + 1 + spare, False, spare), Band(largest, differ // 2 + 1, True, 0)]

    def cost(plan: Band) -> float:
        keys = plan.segments + (largest if plan.neighbours else 0)
        return keys + MATCH_COST * plan.segments * COMMON ** (largest / plan.segments)

    return min(plans, key=cost)


@cache
def bands() -> list[Band]:
    """Bands so wide that a set's similar partners are in its own band or the next one."""
    tops = [1]
    while len(tops) <= BANDS:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // PERCENT))
    return [plan_band(low, high) for low, high in zip(tops, tops[1:])]


def index_keys(elements: np.ndarray) -> np.ndarray:
    """The set's keys, for its own band and the one below; the band is in a key's upper bits."""
    if not len(elements):
        return np.zeros(0, np.int64)
    mixed = (elements ^ elements >> np.uint64(29)) * _MIX
    mixed ^= mixed >> np.uint64(31)
    own = int(np.searchsorted([b.largest for b in bands()], len(elements)))
    found = []
    for number in range(max(0, own - 1), own + 1):
        band = bands()[number]
        segment = (elements >> np.uint64(11)) % np.uint64(band.segments)
        sums = np.zeros(band.segments, np.uint64)
        np.add.at(sums, segment, mixed)
        places = np.arange(band.segments, dtype=np.uint64)
        if band.neighbours:
            sums, places = np.r_[sums, sums[segment] - mixed], np.r_[places, segment]
        keys = (sums + places * _MIX ^ sums >> np.uint64(32)) * _MIX >> np.uint64(64 - _HASH_BITS)
        found.append(np.unique(keys) | np.uint64(number << _HASH_BITS))
    return np.concatenate(found).view(np.int64)


def signature(elements: np.ndarray) -> np.ndarray:
    """A bit for each of 512 groups of elements: whether their number is odd.

    Two signatures differ in no more bits than their sets do in elements.
    """
    odd = np.bincount((elements >> np.uint64(40)).astype(np.int64) % (64 * SIGNATURE_WORDS), minlength=64 * SIGNATURE_WORDS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view(np.int64)


def _print_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sizes, ids, keys and signatures; a set that the batch repeats has its keys in one row only."""
    sizes, ids, keys, signatures, seen = [], [], [], [], set()
    for text in batch.column(1).to_pylist():
        elements = shingle_set(text)
        set_id = xxhash.xxh64_intdigest(elements.tobytes()) if len(elements) else None
        sizes.append(len(elements))
        ids.append(None if set_id is None else set_id - (set_id >> 63 << 64))
        keys.append(np.zeros(0, np.int64) if set_id in seen else index_keys(elements))
        signatures.append(signature(elements))
        seen.add(set_id)
    lists = pa.list_(pa.int64())
    columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, lists), pa.array(signatures, lists)]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "keys", "signature"])


def _shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key and set; keep those whose key another set has too."""
    keys, sets, before = np.zeros(0, np.int64), np.zeros(0, np.int64), None

    def shared(more: bool) -> pa.RecordBatch:
        """Decide on all rows, or all but the last one if ``more`` follow."""
        nonlocal keys, sets, before
        new = np.r_[True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1])] if len(keys) else np.zeros(0, bool)
        keys, sets = keys[new], sets[new]
        same = keys[1:] == keys[:-1]
        both = np.r_[len(keys) > 0 and before == keys[0], same] | np.r_[same, False] if len(keys) else new
        stop = len(keys) - more if len(keys) else 0
        out = [pa.array(x[:stop][both[:stop]]) for x in (keys, sets)]
        if stop:
            before = keys[stop - 1]
        keys, sets = keys[stop:], sets[stop:]
        return pa.RecordBatch.from_arrays(out, ["key", "set_id"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
        sets = np.concatenate([sets, batch.column(1).to_numpy(zero_copy_only=False)])
        yield shared(True)
    yield shared(False)


def _verify(batch: pa.RecordBatch) -> pa.RecordBatch:
    good = []
    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
        a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        common = len(np.intersect1d(a, b, assume_unique=True))
        good.append(100 * common >= PERCENT * (len(a) + len(b) - common))
    return pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(good, pa.bool_()))


def _sets_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [shingle_set(t).tobytes() for t in batch.column(0).to_pylist()]
    ids = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found, pa.binary())], ["set_id", "elements"])


def _may_be_similar() -> Column:
    """Whether two rows' sizes and signatures allow a link."""
    smaller, larger = F.least("l.size", "r.size"), F.greatest("l.size", "r.size")
    bits = [F.bit_count(F.col("l.signature")[i].bitwiseXOR(F.col("r.signature")[i])) for i in range(SIGNATURE_WORDS)]
    differ = sum(bits[1:], bits[0])
    return (100 * smaller >= PERCENT * larger) & (MORE * differ <= LESS * (smaller + larger))


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows that share a key, are not connected yet and may be similar."""
    on = (F.col("l.key") == F.col("r.key")) & (F.col("l.component") != F.col("r.component")) & _may_be_similar()
    a, b = F.least("l.set_id", "r.set_id"), F.greatest("l.set_id", "r.set_id")
    return left.alias("l").join(right.alias("r"), on).select(a.alias("a"), b.alias("b")).distinct()


def _candidate_keys(prints: DataFrame) -> DataFrame:
    """``(key, set_id)`` for keys that several sets have, without each set's most frequent ones.

    Similar sets share one more key than either may leave out. Both order keys alike, so the rarest
    key they share is one that neither leaves out.
    """
    ship_package(prints.sparkSession)
    dealt = prints.select(F.explode("keys").alias("key"), "set_id").repartition("key").sortWithinPartitions("key", "set_id")
    shared = saved(dealt.mapInArrow(_shared_keys, "key long, set_id long"), "shared-keys")
    counted = shared.join(shared.groupBy("key").agg(F.count("*").alias("sets")), "key")
    band = F.shiftrightunsigned("key", _HASH_BITS).cast("int")
    by_set = counted.groupBy("set_id", band.alias("band")).agg(F.sort_array(F.collect_list(F.struct("sets", "key")), False).alias("keys"))
    spare = F.array(*[F.lit(b.spare) for b in bands()])[F.col("band")]
    kept = by_set.select("set_id", F.explode(F.slice("keys", spare + 1, F.greatest(F.size("keys") - spare, F.lit(0)))).alias("k"))
    return kept.select("k.key", "set_id")


def link_sets(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """``(node, component)`` for all distinct sets that are linked with another."""
    sets = prints.filter("set_id is not null").groupBy("set_id").agg(
        F.first("n_shingles").alias("size"), F.first("signature").alias("signature"), F.min("doc_id").alias("doc_id")
    )
    sets = saved(sets, "distinct-sets")
    rows = saved(_candidate_keys(prints).join(sets.drop("doc_id"), "set_id"), "candidate-sets")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = saved(pairs, "candidate-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets, "set_id")
        wanted = broadcast_if_small(wanted.select(F.col("doc_id").alias("wanted")).distinct())
        texts = docs.join(wanted, F.col("doc_id").cast("long").eqNullSafe(F.col("wanted")), "left_semi").select("text")
        whole = saved(map_batches(texts, _sets_of, "set_id long, elements binary").dropDuplicates(["set_id"]), "whole-sets")
        both = pairs.join(whole.toDF("a", "a_set"), "a").join(whole.toDF("b", "b_set"), "b")
        return saved(map_batches(both.select("a", "b", "a_set", "b_set"), _verify, "a long, b long"), "verified-links")

    alone = rows.withColumn("component", F.col("set_id"))
    pivots = alone.groupBy("key").agg(F.min_by(F.struct("set_id", "size", "signature", "component"), "set_id").alias("p"))
    links = verified(_pairs(alone, pivots.select("key", "p.*")))

    groups = saved(components_of_links(links), "components").withColumnRenamed("node", "set_id")
    placed = rows.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = saved(placed, "placed-sets")
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = counts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    others = placed.join(mixed.filter("parts > 1"), "key").filter("component <> main").drop("main", "parts")
    more = verified(_pairs(others, placed))
    return components_of_links(links.unionByName(more))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    Rows are linked if their sets of word shingles have a Jaccard similarity of 0.85 or more;
    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included. Texts
    without words, and null, have an empty set, are linked with nothing and keep their own id. Null
    ids are passed over when the smallest is sought; a group with no other id has a null
    ``component_id``. Repeated rows each have a result row. Other columns are ignored. Shingles
    and whole sets are compared by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_id long, keys array<long>, signature array<long>"
    prints = saved(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), _print_sets, schema), "shingle-sets")
    groups = saved(link_sets(docs, prints), "linked-sets").withColumnRenamed("node", "set_id")
    rows = prints.select("doc_id", "n_shingles", "set_id")
    placed = rows.filter("set_id is not null").join(groups, "set_id", "left")
    placed = saved(placed.select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")), "placed-documents")
    found = placed.join(placed.groupBy("component").agg(F.min("doc_id").alias("component_id")), "component").drop("component")
    return found.unionByName(rows.filter("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
