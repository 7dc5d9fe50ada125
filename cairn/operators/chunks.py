"""Chunk-level deduplication: split files, keep first occurrences, lay chunks out in blocks.

The chunker runs per file inside ``mapInArrow`` (files are spread over tasks; chunking within a
file is sequential). Everything after it is DataFrame work keyed by chunk hash:

* First occurrences are a partial ``min(struct(...))`` per ``(host, root, chunk_hash)``: a chunk
  shared by a third of all files (zero blocks, common headers) is combined per task before the
  shuffle, never collected in one place.
* Block layout needs a running byte offset in a global sort order per tree; it uses
  :func:`cairn.operators.sequence.running_total` rather than a one-task window per tree.
* Reassembly joins recipe positions to chunk bytes and concatenates them per file in order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions import chunker
from cairn.functions.paths import ext_of
from cairn.operators.assemble import EMPTY_SHA256, ordered_digest
from cairn.operators.payloads import spread
from cairn.operators.sequence import running_total
from cairn.session import many_tasks, ship_package

PIECE_SCHEMA = "run_id long, path string, seq int, offset long, size int, chunk_hash string"
PROFILE_FIELDS = ", packed_size int, is_text boolean, is_program boolean"


def _pieces_factory(n: int, with_data: bool, with_profile: bool):
    def run(batches):
        for batch in batches:
            runs = batch.column("run_id").to_pylist()
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            cols = {k: [] for k in ("run_id", "path", "seq", "offset", "size", "chunk_hash", "data", "packed_size", "is_text", "is_program")}
            for run_id, path, content in zip(runs, paths, contents):
                if not content:
                    continue
                for seq, offset, size, digest, prof in chunker.split(content, n, with_profile):
                    cols["run_id"].append(run_id)
                    cols["path"].append(path)
                    cols["seq"].append(seq)
                    cols["offset"].append(offset)
                    cols["size"].append(size)
                    cols["chunk_hash"].append(digest)
                    if with_data:
                        cols["data"].append(content[offset : offset + size])
                    if with_profile:
                        cols["packed_size"].append(prof[0])
                        cols["is_text"].append(prof[1])
                        cols["is_program"].append(prof[2])
            arrays = [
                pa.array(cols["run_id"], pa.int64()),
                pa.array(cols["path"], pa.string()),
                pa.array(cols["seq"], pa.int32()),
                pa.array(cols["offset"], pa.int64()),
                pa.array(cols["size"], pa.int32()),
                pa.array(cols["chunk_hash"], pa.string()),
            ]
            names = ["run_id", "path", "seq", "offset", "size", "chunk_hash"]
            if with_data:
                arrays.append(pa.array(cols["data"], pa.binary()))
                names.append("data")
            if with_profile:
                arrays += [pa.array(cols["packed_size"], pa.int32()), pa.array(cols["is_text"], pa.bool_()), pa.array(cols["is_program"], pa.bool_())]
                names += ["packed_size", "is_text", "is_program"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def chunk_content(files: DataFrame, n: int = 6, with_data: bool = False, with_profile: bool = False) -> DataFrame:
    """One row per chunk of every file (``run_id, path, content``): seq, offset, size, SHA-1."""
    ship_package(files.sparkSession)
    schema = PIECE_SCHEMA + (", data binary" if with_data else "") + (PROFILE_FIELDS if with_profile else "")
    src = spread(files.select("run_id", "path", "content"), "run_id", "path")
    return src.mapInArrow(_pieces_factory(n, with_data, with_profile), schema)


RECIPE_SCHEMA = "run_id long, path string, recipe array<string>, n_chunks int, size long"


def _recipes_factory(n: int):
    def run(batches):
        for batch in batches:
            runs = batch.column("run_id").to_pylist()
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            recipes, counts, sizes = [], [], []
            for content in contents:
                recipe, total = [], 0
                for _, _, size, digest, _ in chunker.split(content or b"", n):
                    recipe.append(digest)
                    total += size
                recipes.append(recipe)
                counts.append(len(recipe))
                sizes.append(total)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(runs, pa.int64()),
                    pa.array(paths, pa.string()),
                    pa.array(recipes, pa.list_(pa.string())),
                    pa.array(counts, pa.int32()),
                    pa.array(sizes, pa.int64()),
                ],
                names=["run_id", "path", "recipe", "n_chunks", "size"],
            )

    return run


def build_recipes(files: DataFrame, n: int = 6) -> DataFrame:
    """Ordered chunk list per file, made in the same task that chunks it (no shuffle, no regrouping).

    Empty files keep an empty recipe and size 0.
    """
    ship_package(files.sparkSession)
    src = spread(files.select("run_id", "path", "content"), "run_id", "path")
    return src.mapInArrow(_recipes_factory(n), RECIPE_SCHEMA)


def first_occurrences(pieces: DataFrame, runs: DataFrame) -> DataFrame:
    """Per tree and hash, the completed run (in tree order) that first holds it, and where.

    ``pieces`` are chunk rows; ``runs`` is :func:`cairn.operators.listing.ordered_runs`.
    """
    done = runs.filter(F.col("completed")).select("run_id", "host", "root", "wave")
    tagged = pieces.join(done, "run_id")
    firsts = tagged.groupBy("host", "root", "chunk_hash").agg(
        F.min(F.struct("wave", "path", "seq", "run_id", "size")).alias("f")
    )
    return firsts.select(
        "host",
        "root",
        "chunk_hash",
        F.col("f.run_id").alias("run_id"),
        F.col("f.size").alias("size"),
        F.col("f.path").alias("first_path"),
        F.col("f.seq").alias("first_seq"),
    )


def new_bytes_per_file(pieces: DataFrame, firsts: DataFrame, files: DataFrame) -> DataFrame:
    """Per ``(run_id, path)`` of completed runs: bytes of its pieces that are first occurrences."""
    marks = firsts.select("run_id", F.col("first_path").alias("path"), F.col("first_seq").alias("seq"), F.col("size").alias("new_size"))
    hit = pieces.select("run_id", "path", "seq").join(marks, ["run_id", "path", "seq"])
    per_file = hit.groupBy("run_id", "path").agg(F.sum("new_size").cast("bigint").alias("new_bytes"))
    out = files.filter(F.col("completed")).select("run_id", "path").join(per_file, ["run_id", "path"], "left")
    return out.select("run_id", "path", F.coalesce("new_bytes", F.lit(0)).cast("bigint").alias("new_bytes"))


def pack_blocks(firsts: DataFrame, files: DataFrame, block_size: int = 16 << 20) -> DataFrame:
    """Block number and position of each new chunk, clustered by extension and file size."""
    sized = files.select("run_id", F.col("path").alias("first_path"), "content_size")
    keyed = firsts.join(sized, ["run_id", "first_path"], "left").select(
        "host",
        "root",
        "chunk_hash",
        "size",
        F.substring(ext_of("first_path"), 1, 5).alias("ext5"),
        (-F.floor(F.coalesce("content_size", F.lit(0)) / F.lit(16384))).cast("bigint").alias("neg_bucket"),
        "first_path",
        "first_seq",
    )
    placed = running_total(keyed, ["host", "root"], ["ext5", "neg_bucket", "first_path", "first_seq"], "size", "end")
    start = F.col("end") - F.col("size")
    block_no = F.floor(start / F.lit(block_size)).cast("bigint")
    return placed.select(
        "host", "root", "chunk_hash", block_no.alias("block_no"), (start - block_no * F.lit(block_size)).cast("bigint").alias("position"),
        "size", "ext5",
    )


# A block that a quick compression shrinks by less than this share is stored as it is: JPEG, MP3
# and archives shrink by 0 to 4 %, everything else among scanned files by 10 % or more.
MIN_SAVING = 0.05


def choose_block_method(blocks: DataFrame, level: int = 2) -> DataFrame:
    """Codec per block, from the profiles of its chunks and how much time a ``level`` allows.

    ``blocks`` has per-chunk ``host, root, block_no, size, packed_size, is_text, is_program``.
    Level 0 stores everything. At the other levels a block is stored raw unless it saves
    :data:`MIN_SAVING`; else level 1 takes zlib, level 2 takes bz2 where most bytes are text and
    zlib elsewhere, and level 3 takes lzma.
    """
    if level not in (0, 1, 2, 3):
        raise ValueError("level must be 0 to 3")
    per = blocks.groupBy("host", "root", "block_no").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.sum("packed_size").cast("bigint").alias("packed_bytes"),
        F.coalesce(F.sum(F.when(F.col("is_text"), F.col("size"))), F.lit(0)).cast("bigint").alias("text_bytes"),
        F.count(F.when(F.col("is_program"), 1)).alias("programs"),
    )
    saving = 1 - F.col("packed_bytes") / F.col("bytes")
    by_level = {
        0: F.lit("store"),
        1: F.lit("zlib"),
        2: F.when(F.col("text_bytes") * 2 > F.col("bytes"), "bz2").otherwise("zlib"),
        3: F.lit("lzma"),
    }
    return per.withColumn("saving", saving).withColumn("codec", F.when(saving < MIN_SAVING, "store").otherwise(by_level[level]))


def reassemble(recipes: DataFrame, chunk_bytes: DataFrame, files: DataFrame) -> DataFrame:
    """Rebuild each file from its recipe and stored chunk bytes; compare with the scanned hash.

    ``recipes``: ``run_id, path, recipe`` with the tree columns; ``chunk_bytes``: ``host, root,
    chunk_hash, data``; ``files``: the listing (``run_id, path, content_sha256``). The bytes are
    hashed in recipe order by :func:`cairn.operators.assemble.ordered_digest`, so no file is
    held whole; a file with a chunk missing from the store has no size or hash.
    """
    pos = recipes.select("run_id", "host", "root", "path", F.posexplode("recipe").alias("seq", "chunk_hash"))
    pos = pos.join(
        chunk_bytes.select("host", "root", "chunk_hash", "data", F.lit(True).alias("stored")), ["host", "root", "chunk_hash"], "left"
    )
    digests = ordered_digest(pos, ["run_id", "path"], "seq", "data", good="stored")
    j = files.select("run_id", "path", F.col("content_sha256").alias("want_sha")).join(digests, ["run_id", "path"], "left")
    whole = F.coalesce(F.col("missing_pieces"), F.lit(0)) == 0
    size = F.when(whole, F.coalesce("size", F.lit(0))).cast("bigint")
    sha = F.when(whole, F.coalesce("content_sha256", F.lit(EMPTY_SHA256)))
    return j.select(
        "run_id", "path", size.alias("size"), sha.alias("content_sha256"), F.coalesce(sha == F.col("want_sha"), F.lit(False)).alias("matches")
    )


SWEEP_SCHEMA = "n int, host string, root string, chunk_hash string, size int, copies long"


def _sweep_factory(ns):
    def run(batches):
        for batch in batches:
            files = zip(*(batch.column(c).to_pylist() for c in ("host", "root", "content", "copies")))
            out_n, out_host, out_root, out_hash, out_size, out_copies = [], [], [], [], [], []
            for host, root, content, copies in files:
                if not content:
                    continue
                for n in ns:
                    for _, _, size, digest, _ in chunker.split(content, n):
                        out_n.append(n)
                        out_host.append(host)
                        out_root.append(root)
                        out_hash.append(digest)
                        out_size.append(size)
                        out_copies.append(copies)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(out_n, pa.int32()), pa.array(out_host, pa.string()), pa.array(out_root, pa.string()),
                    pa.array(out_hash, pa.string()), pa.array(out_size, pa.int32()), pa.array(out_copies, pa.int64()),
                ],
                names=["n", "host", "root", "chunk_hash", "size", "copies"],
            )

    return run


def chunk_size_sweep(files: DataFrame, ns=(0, 1, 2, 3, 4)) -> DataFrame:
    """Deduplication per chunk parameter ``n``, reading each file's bytes once for all ``n``.

    A file that several scans of a tree found unchanged is split once and counted for each of them.
    ``files``: ``host, root, content, content_sha256``. Chunks of different ``n`` never deduplicate
    against each other; distinct chunks are counted per tree.
    """
    spark = files.sparkSession
    ship_package(spark)
    contents = files.groupBy("host", "root", "content_sha256").agg(F.first("content").alias("content"), F.count(F.lit(1)).alias("copies"))
    contents = contents.repartition(many_tasks(spark), "host", "root", "content_sha256")
    pieces = contents.select("host", "root", "content", "copies").mapInArrow(_sweep_factory(list(ns)), SWEEP_SCHEMA)
    # All totals come from one row per distinct chunk, so that no file is split twice.
    distinct = pieces.groupBy("n", "host", "root", "chunk_hash").agg(F.sum("copies").alias("copies"), F.max("size").cast("bigint").alias("size"))
    per_n = distinct.groupBy("n").agg(
        F.sum("copies").alias("chunks"),
        F.count(F.lit(1)).alias("distinct_chunks"),
        F.sum(F.col("copies") * F.col("size")).alias("logical_bytes"),
        F.sum("size").alias("dedup_bytes"),
    )
    grid = files.sparkSession.createDataFrame([(int(n),) for n in ns], "n int")
    out = grid.join(per_n, "n", "left")
    return out.select(
        "n",
        F.coalesce("chunks", F.lit(0)).cast("bigint").alias("chunks"),
        F.coalesce("distinct_chunks", F.lit(0)).cast("bigint").alias("distinct_chunks"),
        F.coalesce("logical_bytes", F.lit(0)).cast("bigint").alias("logical_bytes"),
        F.coalesce("dedup_bytes", F.lit(0)).cast("bigint").alias("dedup_bytes"),
        (F.col("logical_bytes") / F.col("chunks")).cast("double").alias("avg_chunk"),
    )
