"""Languages of texts that may mix several: each text is a mixture of the learned languages.

Character trigrams have a likelihood in every language. Expectation-maximisation estimates the
share of each language in a text; of the sets of its leading languages, from one to all of them,
the one with the best likelihood less a penalty for its size is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import added, split_batch, texts_of
from arrivalake.llm.words import mix

GRAMS = 1 << 14
#: Texts of each language that the model is fitted on, about.
FITTED = 4000
ROUNDS = 8
_LETTER = np.zeros(256, np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)
_FACTORS = (mix(np.arange(3 * 256, dtype=np.uint64), 5) >> np.uint64(40)).astype(np.uint32).reshape(3, 256)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct trigrams of each text, hashed, with their counts. Other characters than letters count as gaps."""
    lower = pc.utf8_lower(texts)
    offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(lower.buffers()[2], np.uint8) if lower.buffers()[2] else np.zeros(0, np.uint8)
    for lo, hi in zip(offsets[:-1], offsets[1:]):
        counts = np.zeros(GRAMS, np.int64)
        for at in range(lo, hi, 1 << 20):
            b = np.concatenate(([0], _LETTER[data[max(lo, at - 2):min(hi, at + (1 << 20))]], [0]))
            g = (_FACTORS[0][b[:-2]] + _FACTORS[1][b[1:-1]] + _FACTORS[2][b[2:]]) & np.uint32(GRAMS - 1)
            counts += np.bincount(g[b[1:-1] > 0], minlength=GRAMS)
        kept = np.flatnonzero(counts)
        yield kept, counts[kept]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, (grams, counts) in zip(batch.column("lang").to_pylist(), _grams(texts_of(batch, "text"))):
            total.setdefault(lang, np.zeros(GRAMS, np.int64))[grams] += counts
    for lang, counts in total.items():
        kept = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(kept)), "gram": pa.array(kept), "n": pa.array(counts[kept])})


def fit_languages(docs: DataFrame, fitted: int = FITTED) -> tuple[list[str], np.ndarray]:
    """Language names and the log-likelihood of each trigram in each, from rows with text and lang.

    About ``fitted`` distinct texts of each language are used, chosen by their hash. Copies of a
    text count once, so that no text outweighs the others of its language.
    """
    docs = docs.select("text", "lang").where("text is not null and lang is not null")
    share = {r["lang"]: min(1.0, fitted / r["count"]) for r in docs.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count")).collect()}
    if not share:
        return [], np.zeros((0, GRAMS), np.float32)
    part = F.element_at(F.create_map(*[F.lit(x) for kv in sorted(share.items()) for x in kv]), F.col("lang"))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < part * (1 << 20)).distinct()
    rows = chosen.mapInArrow(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(share)
    counts = np.full((len(names), GRAMS), 0.5)
    counts[rows["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int), rows["gram"].to_numpy(int)] += rows["n"].to_numpy(float)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(grams: list[tuple[np.ndarray, np.ndarray]], logs: np.ndarray) -> np.ndarray:
    """Share of each language in each text; languages outside the chosen set have none."""
    where = np.concatenate([g for g, _ in grams])
    counts = np.concatenate([c for _, c in grams]).astype(np.float32)
    sizes = np.array([len(g) for g, _ in grams])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    own = np.repeat(np.arange(len(grams)), sizes)
    total = np.add.reduceat(counts, starts)
    top = logs.max(axis=0)
    odds = np.exp(logs - top)[:, where]

    def fitted(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            each = [odds[k] * shares[k][own] for k in range(len(odds))]
            weight = counts / np.maximum(sum(each), 1e-30)
            shares = np.stack([np.add.reduceat(e * weight, starts) / total for e in each])
        mixed = sum(odds[k] * shares[k][own] for k in range(len(odds)))
        return shares, np.add.reduceat(counts * np.log(np.maximum(mixed, 1e-30)), starts)

    shares, likelihood = fitted(np.full((len(odds), len(grams)), 1 / len(odds), np.float32), ROUNDS)
    # The likelihood is concave in the shares, so its slopes bound what any shares can reach.
    weight = counts / np.maximum(sum(odds[k] * shares[k][own] for k in range(len(odds))), 1e-30)
    slope = np.max([np.add.reduceat(o * weight, starts) for o in odds], axis=0) / total
    most = likelihood + total * np.log(np.maximum(slope, 1))
    rank = np.argsort(np.argsort(-shares, axis=0, kind="stable"), axis=0)
    best, value = None, None
    for size in range(1, len(odds) + 1):
        if best is not None and np.all(most - 2 * size * np.log(total + 1) <= value):
            break  # no larger set can be better for any text
        some = np.where(rank < size, np.maximum(shares, 1e-6), 0)
        some, likelihood = fitted(some / some.sum(axis=0), 1 if size == 1 else ROUNDS // 2)
        likelihood = likelihood - 2 * size * np.log(total + 1)
        better = likelihood > value if best is not None else np.ones(len(grams), bool)
        best = np.where(better, some, best) if best is not None else some
        value = np.where(better, likelihood, value) if value is not None else likelihood
    return best


def _identify(names: list[str], logs: np.ndarray):
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_batch(whole, "text", 2 << 20):
                texts = texts_of(batch, "text")
                spoken = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
                grams = list(_grams(texts))
                some = [i for i, (g, _) in enumerate(grams) if len(g) and spoken[i]] if names else []
                found: list[list[dict]] = [[{"lang": names[0], "share": 1 / len(names)}] if s and names else [] for s in spoken]
                if some:
                    shares = mixtures([grams[i] for i in some], logs)
                    for i, x in zip(some, shares.T):
                        order = [k for k in np.argsort(-x, kind="stable") if x[k] > 0]
                        found[i] = [{"lang": names[k], "share": min(1.0, float(x[k]))} for k in order]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "languages"])

    return run


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` with a column ``languages``: (lang, share) by falling share.

    Empty for texts that are null or have no letter, and where no language was learned. A column
    that is already named ``languages`` is replaced.
    """
    docs = docs.drop("languages")
    return docs.mapInArrow(_identify(*model), added(docs, "languages array<struct<lang:string,share:double>>"))


def held_out() -> F.Column:
    """Rows that models never learn from: those whose id has remainder 2 of its CRC-32 by 4."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame, fitted: int = FITTED) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out; ``und`` without letters."""
    model = fit_languages(docs.where(~held_out()), fitted)
    found = identify_languages(docs.select("doc_id", "text"), model)
    first = F.get("languages", F.lit(0))
    return found.select("doc_id", held_out().alias("held_out"), F.coalesce(first["lang"], F.lit("und")).alias("lang_pred"),
                        F.coalesce(first["share"], F.lit(0.0)).alias("score"), "languages")
