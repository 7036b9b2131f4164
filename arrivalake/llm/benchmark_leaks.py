"""Benchmark items that occur in documents, found with SimHash fingerprints of item-sized windows.

All steps are DataFrame expressions. A window that resembles an item shares word shingles with
it, so only places where a document has a shingle of an item begin a window. Each window has as
many words as the item and gets a 64-bit fingerprint; cut into one block more than the radius,
the fingerprints of all pairs within the radius agree in a block at least. The weighted shingles
of window and item then decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import BROADCAST_ROWS, join_ids, store

SHINGLE = 5
#: Bits that may differ. At a similarity of 0.8, one pair in a thousand differs in more.
RADIUS = 18
_LANES = 0x0001000100010001


def words(text: str) -> Column:
    """Lower-case words of a text column, split at white space."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def shingles(words: str) -> Column:
    """Hash of every run of five words; none for fewer words."""
    at = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    whole = F.transform(at, lambda i: F.xxhash64(*[F.get(F.col(words), i + j) for j in range(SHINGLE)]))
    return F.when(F.size(words) >= SHINGLE, whole).otherwise(F.array().cast("array<bigint>"))


def fingerprints(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SimHash of the array ``shingles`` of every row, as column ``print``; repeated shingles weigh more.

    Bits are counted in 16 sums that hold four counts each.
    """
    sums = [F.sum(F.shiftright("h", b).bitwiseAND(F.lit(_LANES))).alias(f"s{b}") for b in range(16)]
    counted = rows.select(*keys, F.explode("shingles").alias("h")).groupBy(*keys).agg(F.count("*").alias("n"), *sums)
    bit = lambda b, lane: F.when(F.shiftright(f"s{b}", 16 * lane).bitwiseAND(F.lit(0xFFFF)) * 2 > F.col("n"), F.lit(1 << (b + 16 * lane) if b + 16 * lane < 63 else -(1 << 63))).otherwise(F.lit(0))
    return counted.select(*keys, reduce(lambda x, y: x.bitwiseOR(y), [bit(b, lane) for lane in range(4) for b in range(16)]).alias("print"))


def blocks(fingerprint: str, radius: int = RADIUS) -> Column:
    """The fingerprint in ``radius`` + 1 blocks: (number, bits)."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("number"), F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)).alias("bits"))
                     for i, (lo, hi) in enumerate(zip(edges, edges[1:]))])


def similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles; the weight is how often one occurs."""
    often = lambda array, x: F.size(F.filter(F.col(array), lambda y: y == x))
    both = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(often(a, x), often(b, x)))
    return both / (F.size(a) + F.size(b) - both)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Documents that contain a benchmark item: doc_id, item_id, first_word, n_words, distance, similarity.

    One row per document and item, for the most similar window. ``docs`` needs doc_id and text,
    ``benchmark`` item_id and text; other columns are ignored. Null texts contain nothing, items
    of fewer than five words are too short to tell a leak, and rows without an id aren't reported.
    """
    items = benchmark.select("item_id", words("text").alias("words")).where((F.size("words") >= SHINGLE) & F.col("item_id").isNotNull()).distinct()
    items = store(items.select(F.xxhash64("item_id", "words").alias("item"), "item_id", F.size("words").alias("n_words"), shingles("words").alias("shingles")), "items")
    places = store(items.select("n_words", F.posexplode("shingles").alias("within", "h")).distinct(), "item-shingles")
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = docs.select("doc_id", words("text").alias("words")).select("doc_id", F.posexplode(shingles("words")).alias("at", "h"))
    small = places.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    hits = found.join(F.broadcast(places) if small else places, "h")
    windows = store(hits.select("doc_id", "n_words", F.greatest(F.col("at") - F.col("within"), F.lit(0)).alias("first_word")).distinct(), "windows")

    texts = join_ids(docs, windows, "doc_id", "left_semi").select("doc_id", words("text").alias("words"))
    cut = texts.join(windows, "doc_id").select("doc_id", "first_word", "n_words", F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("words"))
    cut = store(cut.select("doc_id", "first_word", "n_words", shingles("words").alias("shingles")).distinct(), "window-shingles")
    texts = cut.select("shingles", "n_words").distinct().withColumn("window", F.xxhash64("shingles", "n_words"))
    texts = store(texts.where(F.size("shingles") > 0), "window-texts")  # equal windows are compared once

    mine = fingerprints(texts, ["window", "n_words"]).select("window", "n_words", F.col("print").alias("x"), F.explode(blocks("print", radius)).alias("block"))
    theirs = fingerprints(items, ["item", "n_words"]).select("item", "n_words", F.col("print").alias("y"), F.explode(blocks("print", radius)).alias("block"))
    near = (mine.join(theirs, ["n_words", "block"]).withColumn("distance", F.bit_count(F.col("x").bitwiseXOR(F.col("y"))))
            .where(F.col("distance") <= radius).select("window", "item", "distance").distinct())
    pairs = near.join(texts.select("window", F.col("shingles").alias("a")), "window").join(items.select("item", "item_id", F.col("shingles").alias("b")), "item")
    sure = store(pairs.withColumn("similarity", similarity("a", "b")).where(F.col("similarity") >= least).select("window", "item_id", "distance", "similarity"), "matches")
    best = F.max(F.struct("similarity", -F.col("distance"), -F.col("first_word"), "n_words"))
    out = cut.withColumn("window", F.xxhash64("shingles", "n_words")).join(sure, "window").groupBy("doc_id", "item_id").agg(best.alias("best"))
    return out.select("doc_id", "item_id", (-F.col("best.col3")).alias("first_word"), "best.n_words", (-F.col("best.col2")).alias("distance"), "best.similarity")
