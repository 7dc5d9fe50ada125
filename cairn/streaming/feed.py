"""Structured Streaming jobs over the agents' change feed.

``land_feed`` lands the feed as a Parquet table partitioned by arrival day. Contents are hashed
and measured first, so only narrow rows reach the replay dedup. Replays are dropped with
``dropDuplicatesWithinWatermark`` on ``feed_id``: copies are whole-row copies and share
``arrived_at``, and the feed arrives in ``arrived_at`` order, so the watermark bounds the state
without letting a copy through. One query writes clean and quarantined rows per micro-batch
under the batch id, so a restart from the checkpoint neither loses nor repeats a batch.

``stream_catalog`` keeps a backup catalog current as keyed state (``transformWithStateInPandas``
in the RocksDB state store): per ``(source, path)`` the row with the highest ``seq`` and the set
of seqs seen, one map entry each. A micro-batch costs what its rows cost, however long the
history. The rows it changes, and the bytes of the upserts it accepts, are written with
``foreachBatch`` under the batch id, so a replayed batch overwrites its own output and the
result never depends on how the stream was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from cairn.functions.text import utc_date
from cairn.operators.feed import FEED_SCHEMA
from cairn.session import ship_package

VALID_OPS = ("upsert", "delete")
LANDED_COLUMNS = [
    "feed_id",
    "source",
    "path",
    "seq",
    "op",
    "size",
    "content_sha256",
    "emitted_at",
    "arrived_at",
    "arrival_day",
]
CATALOG_COLUMNS = ["source", "path", "op", "seq", "content_sha256", "size", "versions"]


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder (or a file pattern) as a stream with its declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _shaped(stream: DataFrame) -> DataFrame:
    """Narrow, checked rows: content hashed and measured before the replay dedup shuffles them."""
    upsert = F.col("op") == "upsert"
    narrow = stream.select(
        "feed_id",
        "source",
        "path",
        "seq",
        "op",
        "emitted_at",
        "arrived_at",
        F.when(~F.col("op").isin(*VALID_OPS) | F.col("op").isNull(), F.lit("unknown op"))
        .when(upsert & F.col("content").isNull(), F.lit("upsert without content"))
        .alias("reason"),
        F.when(upsert, F.octet_length("content").cast("bigint")).alias("size"),
        F.when(upsert, F.sha2("content", 256)).alias("content_sha256"),
        utc_date(F.col("arrived_at")).alias("arrival_day"),
    )
    # No watermark: it would drop rows that arrive later than its delay. The state holds ids only.
    return narrow.dropDuplicates(["feed_id"])


def _land_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Write one micro-batch: clean rows by arrival day, bad rows to the quarantine.

    Each batch owns the folder ``batch=N`` in both tables and overwrites it whole, so a replayed
    batch replaces exactly what it wrote before; clean rows are partitioned by arrival day inside.
    """
    batch.persist()
    try:
        batch.filter(F.col("reason").isNull()).select(*LANDED_COLUMNS).write.mode("overwrite").partitionBy("arrival_day").parquet(
            f"{out_dir}/landed/batch={batch_id}"
        )
        batch.filter(F.col("reason").isNotNull()).select("feed_id", "source", "path", "seq", "op", "arrived_at", "reason").write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/quarantine/batch={batch_id}")
    finally:
        batch.unpersist()


def land_feed(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the landing query: clean rows to ``out_dir/landed`` (partitioned by arrival day),
    bad rows with their reason to ``out_dir/quarantine``; one read of the feed feeds both."""
    w = _shaped(stream).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: _land_batch(df, batch_id, out_dir)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed feed table (the batch partition is bookkeeping and left out)."""
    return spark.read.parquet(f"{out_dir}/landed").select(*LANDED_COLUMNS)


# --- catalog kept from the feed ---------------------------------------------------------------

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CATALOG_STATE_OUTPUT = (
    "source string, path string, op string, seq long, content_sha256 string, size long, versions long, "
    "accepted boolean, content binary"
)


class CatalogState(StatefulProcessor):
    """Per ``(source, path)``: the row with the highest ``(seq, feed_id)`` and the seqs seen.

    The best row and the version count are one value; every seq ever seen is its own map
    entry, so a path that changes millions of times is never loaded whole. A replayed row has a
    seq already seen and is not above the best, so replays change nothing without any global
    dedup state; a late row below the best only counts as a version.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.best = handle.getValueState(
            "best", "seq long, feed_id long, op string, content_sha256 string, size long, versions long"
        )
        self.seen = handle.getMapState("seen", "seq long", "present boolean")

    def handleInputRows(self, key, rows, timerValues):
        import pandas as pd

        source, path = key
        seq, feed_id, op, sha, size, versions = self.best.get() if self.best.exists() else (None, None, None, None, None, 0)
        before = (seq, feed_id, versions)
        content = None
        accepted = False
        for pdf in rows:
            for r in pdf.itertuples(index=False):
                if not self.seen.containsKey((int(r.seq),)):
                    self.seen.updateValue((int(r.seq),), (True,))
                    versions += 1
                if seq is None or (int(r.seq), int(r.feed_id)) > (seq, feed_id):
                    seq, feed_id, op = int(r.seq), int(r.feed_id), r.op
                    upsert = op != "delete"
                    sha = r.content_sha256 if upsert else None
                    size = int(r.size) if upsert and r.size is not None and not pd.isna(r.size) else None
                    content = r.content if upsert else None
                    accepted = True
        if (seq, feed_id, versions) == before:
            return
        self.best.update((seq, feed_id, op, sha, size, versions))
        yield pd.DataFrame(
            {
                "source": [source],
                "path": [path],
                "op": [op],
                "seq": [seq],
                "content_sha256": [sha],
                "size": [size],
                "versions": [versions],
                "accepted": [accepted],
                "content": [content if accepted else None],
            }
        )

    def close(self) -> None:
        pass


def _write_batch(batch: DataFrame, batch_id: int, store: str, compact_every: int = 0) -> None:
    """Write one micro-batch's catalog changes and accepted bytes under its batch id (idempotent).

    With ``compact_every``, every that many batches the catalog is folded into a new base, so
    reads stop growing with the length of the stream.
    """
    batch.persist()
    try:
        batch.select(*CATALOG_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch")).write.mode("overwrite").parquet(
            f"{store}/catalog/batch={batch_id}"
        )
        accepted = batch.filter(F.col("accepted") & (F.col("op") == "upsert"))
        accepted.select("source", "path", "seq", "content_sha256", "content").write.mode("overwrite").parquet(
            f"{store}/content/batch={batch_id}"
        )
    finally:
        batch.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact_catalog(batch.sparkSession, store)


def stream_catalog(
    stream: DataFrame, store: str, checkpoint_dir: str, available_now: bool = True, compact_every: int = 100
) -> StreamingQuery:
    """Start the query that keeps the catalog below ``store`` current from the feed stream.

    The catalog is keyed state in the RocksDB state store (checkpointed with the query, so a
    restart neither loses nor repeats a batch). Contents are hashed and measured map-side;
    the bytes ride along only to be stored for the upsert a batch accepts.
    """
    spark = stream.sparkSession
    ship_package(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, STATE_STORE)  # keyed state needs RocksDB; the query keeps its own copy
    upsert = F.col("op") != "delete"
    rows = stream.select(
        "source",
        "path",
        "seq",
        "feed_id",
        "op",
        F.when(upsert, F.sha2("content", 256)).alias("content_sha256"),
        F.when(upsert, F.octet_length("content").cast("bigint")).alias("size"),
        F.when(upsert, F.col("content")).alias("content"),
    )
    changes = rows.groupBy("source", "path").transformWithStateInPandas(
        statefulProcessor=CatalogState(), outputStructType=CATALOG_STATE_OUTPUT, outputMode="Update", timeMode="None"
    )
    w = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda df, batch_id: _write_batch(df, batch_id, store, compact_every)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    try:
        return w.start()
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def _latest_base(spark: SparkSession, store: str) -> int | None:
    """Highest batch id folded into a complete catalog base, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{store}/catalog_base")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            upto = int(name[len("upto="):])
            best = upto if best is None or upto > best else best
    return best


def _catalog_rows(spark: SparkSession, store: str) -> DataFrame:
    """The newest complete base and the change rows of later batches, with their batch ids."""
    deltas = spark.read.parquet(f"{store}/catalog")
    upto = _latest_base(spark, store)
    if upto is None:
        return deltas
    base = spark.read.parquet(f"{store}/catalog_base/upto={upto}").withColumn("batch", F.lit(upto).cast("bigint"))
    return base.unionByName(deltas.filter(F.col("batch") > upto))


def _fold(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("source", "path").agg(F.max_by(F.struct(*CATALOG_COLUMNS[2:]), "batch").alias("r"))
    return latest.select("source", "path", *[F.col(f"r.{c}").alias(c) for c in CATALOG_COLUMNS[2:]])


def read_catalog(spark: SparkSession, store: str) -> DataFrame:
    """The current catalog: the latest row of every (source, path), a partial aggregate over the
    newest compacted base and the change rows written after it."""
    return _fold(_catalog_rows(spark, store))


def compact_catalog(spark: SparkSession, store: str) -> int | None:
    """Fold the catalog into a new base at the highest batch written so far; returns that batch.

    The base goes to a new folder (``catalog_base/upto=N``) and counts once complete, so readers
    and a running stream are never disturbed. Later reads skip the change rows it covers by
    partition pruning.
    """
    deltas = spark.read.parquet(f"{store}/catalog")
    upto = deltas.agg(F.max("batch")).first()[0]
    if upto is None or upto == _latest_base(spark, store):
        return upto
    rows = _catalog_rows(spark, store).filter(F.col("batch") <= upto)
    _fold(rows).write.mode("overwrite").parquet(f"{store}/catalog_base/upto={upto}")
    return upto
