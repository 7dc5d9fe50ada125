"""Near-duplicate documents by SimHash, compared in bit planes.

Distinct fingerprints are dealt into buckets that share half of their bits: of four parts of a
fingerprint, two must be equal in any pair that differs in two bits or fewer. In a bucket the
fingerprints are stored vertically, one bit string per bit position. A query fingerprint is
compared with all of them at once: each position adds one to the distance counters of the
fingerprints that differ there, and the comparison stops once every distance is too large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.batches import map_batches, saved
from cairn.llm.components import components_of_links
from cairn.operators.joins import broadcast_if_small
from cairn.session import ship_package

BITS = 64
SEED = 42
# The bucket scheme below finds every pair up to this distance.
MAX_DISTANCE = 2
# A bucket with more fingerprints than this is dealt again by 16 more shared bits.
LARGE_BUCKET = 1024
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a whole text: a bit is set if over half of the shingle hashes set it.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer words
    than a shingle is one shingle. A text without words, and null, give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, _BLOCK):
        block = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += block.sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row; the fingerprint's 64 bits as a signed long."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.fromiter((fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()), np.uint64, batch.num_rows)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def close_pairs(block: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join every group of ``block`` (distinct uint64) within ``distance`` bits.

    Positions in a group are linked as a tree, not in all pairs.
    """
    n = len(block)
    full = (1 << n) - 1
    bits = np.unpackbits(block.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(p.tobytes(), "little") for p in np.packbits(bits.T, axis=1, bitorder="little")]
    planes = [p for p in planes if p not in (0, full)]  # elsewhere nobody differs
    width = distance.bit_length()
    start = (1 << width) - 1 - distance  # a counter overflows at distance + 1
    links, unseen = [], full
    while unseen:
        first = (unseen & -unseen).bit_length() - 1
        unseen ^= 1 << first
        queue = [first]
        while queue and unseen:
            at = queue.pop()
            too_far = full & ~unseen
            counters = [full if start >> k & 1 else 0 for k in range(width)]
            for plane in planes:
                carry = plane ^ full if plane >> at & 1 else plane
                for k in range(width):
                    counters[k], carry = counters[k] ^ carry, counters[k] & carry
                too_far |= carry
                if too_far == full:
                    break
            close = full & ~too_far
            unseen &= ~close
            while close:
                low = close & -close
                close ^= low
                other = low.bit_length() - 1
                links.append((at, other))
                queue.append(other)
    return links


def _parts(value: Column, shift: int, width: int) -> list[Column]:
    """Four neighbouring parts of ``width`` bits from bit ``shift`` up."""
    return [F.shiftrightunsigned(value, shift + i * width).bitwiseAND(F.lit((1 << width) - 1)) for i in range(4)]


def _buckets(value: Column) -> Column:
    """One entry for each two of four 16-bit parts: the bucket, and the bits that are left."""
    parts = _parts(value, 0, 16)
    out = []
    for n, (i, j) in enumerate(combinations(range(4), 2)):
        k, m = (x for x in range(4) if x not in (i, j))
        bucket = F.lit(n << 32).bitwiseOR(F.shiftleft(parts[i], 16)).bitwiseOR(parts[j])
        out.append(F.struct(bucket.alias("bucket"), F.shiftleft(parts[k], 16).bitwiseOR(parts[m]).alias("rest")))
    return F.array(*out)


def _smaller_buckets(bucket: Column, rest: Column) -> Column:
    """The same again inside a bucket: two of the four 8-bit parts of the bits that are left.

    At most 65,536 distinct fingerprints share such a bucket.
    """
    parts = _parts(rest, 0, 8)
    return F.array(*[F.xxhash64(bucket, F.lit(n), parts[i], parts[j]) for n, (i, j) in enumerate(combinations(range(4), 2))])


def _links_in_buckets(distance: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by bucket; a bucket may span batches."""
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]) if len(keys) else np.zeros(1, np.int64)
            a, b = [], []
            for k in np.flatnonzero(np.diff(edges) > 1):
                block = np.unique(prints[edges[k] : edges[k + 1]])
                for i, j in close_pairs(block, distance) if len(block) > 1 else ():
                    a.append(block[i])
                    b.append(block[j])
            cols = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
            return pa.RecordBatch.from_arrays(cols, ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            if len(keys):
                done = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on
                yield linked(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        yield linked(keys, prints)

    return run


def link_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join all of ``distinct(fingerprint)`` within ``distance`` bits."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    ship_package(distinct.sparkSession)
    dealt = distinct.select("fingerprint", F.explode(_buckets(F.col("fingerprint"))).alias("x")).select("x.*", "fingerprint")
    large = saved(dealt.groupBy("bucket").agg(F.count("*").alias("n")).filter(F.col("n") > LARGE_BUCKET).select("bucket"), "large-buckets")
    marked = dealt.join(broadcast_if_small(large.withColumn("large", F.lit(True))), "bucket", "left")
    keys = F.when(F.col("large"), _smaller_buckets(F.col("bucket"), F.col("rest"))).otherwise(F.array("bucket"))
    rows = marked.select(F.explode(keys).alias("key"), "fingerprint").repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(_links_in_buckets(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links of ``distance`` bits or fewer reach,
    the row's own included. Texts without words, and null, all have fingerprint 0 and link like
    others. Null ids are passed over when the smallest is sought; a group with no other id has a
    null ``component_id``. Repeated rows each have a result row. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = saved(components_of_links(saved(link_fingerprints(distinct.select("fingerprint"), distance), "close-fingerprints")), "components")
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    placed = saved(placed, "placed-fingerprints")
    firsts = saved(placed.groupBy("component").agg(F.min("first").alias("component_id")), "first-documents")
    named = saved(placed.join(firsts, "component").select("fingerprint", "component_id"), "named-fingerprints")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near-duplicates: of each group, the document with the smallest id stays.

    Rows that repeat an id count as one document, of which one row stays. Rows with a null id
    stay, because no result can name them as copies. All columns are kept.
    """
    found = saved(near_duplicates(docs, shingle_words, distance), "near-duplicates").filter("doc_id is not null")
    by_id = found.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("doc_id") == F.col("component_id")), F.lit(False)).alias("first"), F.count("*").alias("n")
    )
    by_id = saved(by_id.filter("n > 1 or not first"), "copied-documents")
    # Few documents are copies. While their ids are few enough to send out, no text is shuffled.
    copies = broadcast_if_small(by_id.filter("not first").select(F.col("doc_id").alias("_copy_id")))
    rows = docs.join(copies, F.col("doc_id").cast("long") == F.col("_copy_id"), "left_anti")
    if by_id.filter("n > 1").isEmpty():
        return rows
    return rows.filter("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(rows.filter("doc_id is null"))
