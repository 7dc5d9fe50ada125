"""The operators applied to whole tables with production parameters.

Every function takes ``(spark, root)``, where ``root`` holds the tables as ``<root>/<name>.parquet``,
and returns a DataFrame. Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import (
    alignment,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    prefix_trie,
    pseudonyms,
    quality_classifier,
    quality_rules,
    shards,
    simhash,
    token_counts,
)
from cairn.llm.batches import fold_of
from cairn.llm.digests import digest_groups
from cairn.sources.tables import read_table

LANGUAGE_FOLDS = 5
QUALITY_FOLDS, HELD_OUT_QUALITY_FOLD = 3, 1
SHARDS = 8
SHUFFLE_KEY = "corpus"
MAX_TOKENS = 4096
PSEUDONYM_KEY_SETTING = "spark.cairn.pseudonymKey"
EMPTY_DIGEST = hashlib.sha256().hexdigest()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def judge_by_rules(spark: SparkSession, root: str) -> DataFrame:
    """Per document: word counts, whether basic checks fail, and the rules' joint verdict."""
    judged = quality_rules.judge_quality(read_table(spark, root, "documents"))
    basic = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*basic, "base_failed", "kept", "quality")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its language, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    held_out = fold_of("doc_id", LANGUAGE_FOLDS) == 0
    model = language_id.fit_languages(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = language_id.identify_languages(docs, model)
    return found.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        F.col("cosine").alias("score"),
        "rejected",
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its shard and slot in a reproducible shuffle into equal shards."""
    placed = shards.assign_shards(read_table(spark, root, "documents"), SHARDS, SHUFFLE_KEY)
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return placed.select(
        F.col("row.doc_id").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a model's window."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> quality_classifier.QualityModel:
    """The classifier learned from the labelled documents outside the held-out fold."""
    labels = read_table(spark, root, "labels").filter(fold_of("doc_id", QUALITY_FOLDS) != HELD_OUT_QUALITY_FOLD)
    return quality_classifier.fit_quality(docs, labels)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how likely it is of good quality."""
    docs = read_table(spark, root, "documents")
    scored = quality_classifier.score_quality(docs, quality_model(spark, docs, root))
    held_out = F.coalesce(fold_of("doc_id", QUALITY_FOLDS) == HELD_OUT_QUALITY_FOLD, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence, and a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document and benchmark item in it: how much of the item the document holds."""
    return decontamination.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text with pseudonyms for private values, and how many of each kind it had.

    The key comes from the session setting ``spark.cairn.pseudonymKey``. Set it to a secret.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, "unset")
    done = pseudonyms.replace_private_values(read_table(spark, root, "documents").select("doc_id", "text"), key)
    return done.select("row.*", "found.*")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint, and the first document of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    printed = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", printed.alias("fingerprint"), "component_id")


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without its site's boilerplate lines, and how many were removed."""
    done = line_dedup.drop_boilerplate(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return done.select("row.*", "n_dropped")


def align_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers line up, and how common its linked ids are."""
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_tokenizers(read_table(spark, root, "documents"), *files, digest=True)
    return aligned.documents.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )


def describe_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per distinct beginning of conversations: who shares it, what it saves, and who ends there."""
    trie = prefix_trie.build_trie(turns, conversations)
    ends = digest_groups(trie.ends, "end_id", "conv_id").withColumnRenamed("digest", "ends_sha256")
    passed = trie.nodes.filter("end_id is null").withColumn("ends_sha256", F.lit(EMPTY_DIGEST))
    ended = trie.nodes.filter("end_id is not null").join(ends, "end_id", "left").fillna(EMPTY_DIGEST, "ends_sha256")
    return passed.unionByName(ended).drop("end_id").withColumnRenamed("saved_chars", "saved_tokens")


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its distinct word shingles, and the first document that links of similar ones reach."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents"))
