"""Corpus jobs over a folder of tables: ``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels``.

Each takes (spark, folder) and returns a DataFrame over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arrivalake.llm import (benchmark_leaks, host_rules, languages, near_vectors, packing, periodic_runs, quality, secret_scan, sharding,
                            similar_texts, token_alignment, token_files, warc)
from arrivalake.llm.tokens import tokenizer_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more, and which one of each group to keep."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, equal payloads stored once."""
    return warc.archived_pages(_table(spark, folder, "pages"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to token files and read back: place, number and checksum."""
    return token_files.read_token_files(token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_path()))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, equal texts together."""
    return sharding.assign_shards(_table(spark, folder, "documents"), 40)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by links of 0.8 or more in the Jaccard similarity of their shingles."""
    return similar_texts.similar_texts(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that aren't held out."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path())


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, with place and similarity."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: numbers by kind and places."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, and the languages it mixes."""
    return languages.language_report(_table(spark, folder, "documents"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source are good enough to keep."""
    return host_rules.rule_report(_table(spark, folder, "documents"))


def repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of every document that repeat the same words over and over, and digests of the text without them."""
    return periodic_runs.run_report(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common their links are."""
    return token_alignment.alignment_report(_table(spark, folder, "documents"), tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model"))
