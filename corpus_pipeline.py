"""Training corpus from raw documents: languages, near duplicates, benchmark leaks, secrets, packing.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame that is stored and
read again for the next stage. All but the last return the columns of ``docs``; the last returns
the places of the documents in training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.llm.benchmark_leaks import find_leaks
from arrivalake.llm.languages import fit_languages, held_out, identify_languages
from arrivalake.llm.packing import pack_documents
from arrivalake.llm.secret_scan import redact_secrets
from arrivalake.llm.shared import join_ids, store
from arrivalake.llm.similar_texts import similar_texts
from arrivalake.llm.tokens import tokenizer_path


def key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def keyed(docs: DataFrame) -> DataFrame:
    """Texts under their id and a hash of the text, so that another text of the same id isn't taken for it."""
    return docs.select(key().alias("doc_id"), "text")


def without(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """``docs`` without the texts that ``found`` lists by their keys."""
    return join_ids(docs.withColumn("_key", key()), store(found.select(F.col("doc_id").alias("_key")), name), "_key", "left_anti").select(*docs.columns)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without any text to tell a language from: null, empty or without a letter.

    The others keep their ``lang``; where it is missing, they get the language they are mostly written in.
    """
    found = identify_languages(docs, fit_languages(docs.where(~held_out()))).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.get("languages", F.lit(0))["lang"])).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar texts, and one of rows that repeat an id and its text."""
    groups = store(similar_texts(keyed(docs)), "groups")
    kept = without(docs, groups.where("doc_id <> component_id"), "duplicates")
    repeated = store(groups.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_key")), "repeated")
    if repeated.isEmpty():
        return kept
    kept = kept.withColumn("_key", key())
    once = join_ids(kept, repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return join_ids(kept, repeated, "_key", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return without(docs, find_leaks(keyed(docs), spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")), "leaks")


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets by their kind in brackets and counts characters anew; no document is dropped."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of at most 1024 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("languages", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
