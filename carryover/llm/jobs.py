"""Corpus jobs over whole tables: one function per job, each taking ``(spark, tables_dir)``.

The jobs apply the operators of this package with production parameters and return one row per
document (or per answer), with ids and digests that make runs comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm import boilerplate, bpe, collocations, jaccard, lexical, licenses, mixing, passages, quality, sharding, surrogates, topk
from carryover.llm import token_files as files
from carryover.llm.common import words

SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together where they fit."""
    text = F.coalesce(F.col("text"), F.lit(""))
    nodes = _table(spark, tables_dir, "documents").select(
        F.col("doc_id").alias("key"), (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat_ws("-", F.xxhash64(text), F.crc32(text.cast("binary")), F.octet_length(text)).alias("group"))
    placed = sharding.balanced_shards(nodes, SHARDS)
    return placed.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices, tags and expressions in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the rules learned from the labels."""
    judged = quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the weighted mix of sources takes each document."""
    return mixing.mixing_plan(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector among all vectors."""
    vectors = topk.quantised(_table(spark, tables_dir, "embeddings"))
    return topk.search(vectors.where("vec_id % 50 = 0"), vectors)


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum, read back from freshly written token files."""
    docs = _table(spark, tables_dir, "documents")
    shards = files.write_token_files(docs, _vocabulary("byte_bpe_50k.json"))
    return files.read_token_files(docs, shards)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.digests(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: 85 of 100 four-word shingles in common."""
    return jaccard.linked_documents(_table(spark, tables_dir, "documents"), jaccard.Likeness(words=4, percent=85))


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand on many sites."""
    return boilerplate.remove_boilerplate(_table(spark, tables_dir, "documents"))


def without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data.

    The secret key comes from the session setting ``carryover.surrogate.key``; without one, a fixed
    key makes runs comparable but lets anyone who knows it recompute the surrogates.
    """
    key = spark.conf.get("carryover.surrogate.key", "carryover")
    return surrogates.replace_personal_data(_table(spark, tables_dir, "documents"), key)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language over all documents."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that stand elsewhere too."""
    kept = passages.without_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, by weighted words."""
    return lexical.ranked_documents(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))
