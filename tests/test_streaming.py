"""The feed catalog kept by Structured Streaming equals the batch answer, however the stream is cut.

The feed is split into three files by arrival time. The catalog built one file per
micro-batch, and the one built after a stop and restart from the same checkpoint, must both
equal the reference SQL over the whole feed.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cairn.operators import feed as feed_ops
from cairn.sources.tables import read_table
from cairn.streaming import feed as feed_streams
from cairn.streaming import history

from oracle import assert_same, duck


def _split_feed(spark, root: str) -> tuple[str, list[str]]:
    """Write the feed as three files ordered by arrival; returns (folder, parts not yet visible)."""
    work = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    raw = read_table(spark, root, "change_feed")
    cut = raw.select(F.percentile_approx(F.unix_micros("arrived_at"), [0.33, 0.66]).alias("q")).first().q
    parts = [
        raw.filter(F.unix_micros("arrived_at") <= cut[0]),
        raw.filter((F.unix_micros("arrived_at") > cut[0]) & (F.unix_micros("arrived_at") <= cut[1])),
        raw.filter(F.unix_micros("arrived_at") > cut[1]),
    ]
    staged = []
    for i, part in enumerate(parts):
        path = os.path.join(work, f"stage-{i}")
        part.coalesce(1).write.parquet(path)
        (name,) = [n for n in os.listdir(path) if n.endswith(".parquet")]
        staged.append(os.path.join(path, name))
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    return inbox, staged


def _publish(inbox: str, staged: str, i: int) -> None:
    os.link(staged, os.path.join(inbox, f"part-{i}.parquet"))


def test_micro_batches_equal_batch(spark, sf0001):
    inbox, staged = _split_feed(spark, sf0001)
    for i, s in enumerate(staged):
        _publish(inbox, s, i)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    q = feed_streams.stream_catalog(feed_streams.read_feed(spark, inbox, max_files_per_trigger=1), f"{store}/s", f"{store}/ck")
    q.awaitTermination()
    assert_same(feed_streams.read_catalog(spark, f"{store}/s"), duck(sf0001), feed_ops.FEED_CATALOG_SQL)


def test_restart_from_checkpoint_equals_batch(spark, sf0001):
    inbox, staged = _split_feed(spark, sf0001)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    for i in range(2):
        _publish(inbox, staged[i], i)
    feed_streams.stream_catalog(feed_streams.read_feed(spark, inbox), f"{store}/s", f"{store}/ck").awaitTermination()
    first = feed_streams.read_catalog(spark, f"{store}/s").count()
    assert first > 0
    # A restart with nothing new changes nothing.
    feed_streams.stream_catalog(feed_streams.read_feed(spark, inbox), f"{store}/s", f"{store}/ck").awaitTermination()
    assert feed_streams.read_catalog(spark, f"{store}/s").count() == first
    _publish(inbox, staged[2], 2)
    feed_streams.stream_catalog(feed_streams.read_feed(spark, inbox), f"{store}/s", f"{store}/ck").awaitTermination()
    assert_same(feed_streams.read_catalog(spark, f"{store}/s"), duck(sf0001), feed_ops.FEED_CATALOG_SQL)


def test_landing_drops_replays_and_quarantines(spark, odd):
    out = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    pattern = f"{odd.rstrip('/')}/{{change_feed.parquet}}"
    feed_streams.land_feed(feed_streams.read_feed(spark, pattern), f"{out}/t", f"{out}/ck").awaitTermination()
    landed = feed_streams.read_landed(spark, f"{out}/t")
    assert landed.count() == landed.select("feed_id").distinct().count()
    assert_same(landed, duck(odd), feed_ops.LANDED_FEED_SQL)
    quarantine = spark.read.parquet(f"{out}/t/quarantine")
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_landing_in_micro_batches_and_after_restart(spark, sf0001):
    inbox, staged = _split_feed(spark, sf0001)
    out = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for i in range(2):
        _publish(inbox, staged[i], i)
    feed_streams.land_feed(feed_streams.read_feed(spark, inbox, max_files_per_trigger=1), f"{out}/t", f"{out}/ck").awaitTermination()
    _publish(inbox, staged[2], 2)
    feed_streams.land_feed(feed_streams.read_feed(spark, inbox, max_files_per_trigger=1), f"{out}/t", f"{out}/ck").awaitTermination()
    assert_same(feed_streams.read_landed(spark, f"{out}/t"), duck(sf0001), feed_ops.LANDED_FEED_SQL)


def test_compacted_catalog_equals_batch(spark, sf0001):
    inbox, staged = _split_feed(spark, sf0001)
    for i, s in enumerate(staged):
        _publish(inbox, s, i)
    store = tempfile.mkdtemp(prefix="store-", dir="/tmp")
    # Fold after every second micro-batch, so reads combine a base with later change rows.
    q = feed_streams.stream_catalog(
        feed_streams.read_feed(spark, inbox, max_files_per_trigger=1), f"{store}/s", f"{store}/ck", compact_every=2
    )
    q.awaitTermination()
    assert os.path.isdir(f"{store}/s/catalog_base/upto=1")
    assert_same(feed_streams.read_catalog(spark, f"{store}/s"), duck(sf0001), feed_ops.FEED_CATALOG_SQL)
    assert feed_streams.compact_catalog(spark, f"{store}/s") == 2
    assert_same(feed_streams.read_catalog(spark, f"{store}/s"), duck(sf0001), feed_ops.FEED_CATALOG_SQL)


def test_history_corrects_itself_and_restores_any_day(spark, sf0001):
    """The newest part of the feed comes first, the oldest after a restart, and one part twice."""
    inbox, staged = _split_feed(spark, sf0001)
    work = tempfile.mkdtemp(prefix="history-", dir="/tmp")

    def drain():
        stream = feed_streams.read_feed(spark, inbox, max_files_per_trigger=1)
        history.record_history(stream, f"{work}/store", f"{work}/checkpoint").awaitTermination()

    _publish(inbox, staged[2], 2)
    drain()
    for part, name in ((1, 1), (0, 0), (1, 3)):
        _publish(inbox, staged[part], name)
    drain()
    assert_same(history.read_history(spark, f"{work}/store", "month"), duck(sf0001), history.MONTHLY_HISTORY_SQL)

    feed = [r for r in read_table(spark, sf0001, "change_feed").withColumn("day", F.to_date("emitted_at")).collect()]
    days = sorted({r.day for r in feed})
    for day in (days[0], days[len(days) // 2], days[-1]):
        want = {}
        for r in sorted((r for r in feed if r.day <= day), key=lambda r: (r.seq, r.feed_id)):
            want[r.source, r.path] = r.content if r.op == "upsert" else None
        restored = history.restore_day(spark, f"{work}/store", day).collect()
        assert {(r.source, r.path): r.content for r in restored} == {k: v for k, v in want.items() if v is not None}
        assert len(restored) == len({(r.source, r.path) for r in restored})
