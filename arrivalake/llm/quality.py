"""Text quality by a factorisation machine over hashed words, structure statistics and length.

The score adds a weight for each feature and, for each pair of features, the product of their
short factor vectors. The pairs cost no more than the features: their sum is half of the squared
sum of vectors less the sum of squared vectors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.languages import held_out
from arrivalake.llm.shared import added, split_batch, texts_of
from arrivalake.llm.words import hash_words

WORDS = 1 << 15
FACTORS = 6
#: Labelled texts that the model is fitted on, about.
FITTED = 12_000
_LEVELS = 24
_CLASSES = np.full(256, 5, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:'\"?-()")):
    _CLASSES[list(_bytes)] = _kind
_CLASSES[128:] = 6
STATISTICS = 12
FEATURES = WORDS + STATISTICS * _LEVELS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in one row, and where each text's begin."""
    words, bounds = hash_words(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    numbers, values, starts, at = [], [], [], 0
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        own, n = words[lo:hi], max(hi - lo, 1)
        part = data[offsets[i]:offsets[i + 1]]
        kinds = np.bincount(_CLASSES[part], minlength=7) / max(len(part), 1)
        distinct, counts = np.unique(own, return_counts=True)
        repeated = (own[1:] == own[:-1]).sum() / n
        stats = [*kinds, len(distinct) / n, (counts.max() if len(counts) else 0) / n, repeated,
                 np.log2(1 + n) / 20, min(1, sizes[i] / n / 24)]
        levels = np.minimum((np.sqrt(np.array(stats)) * _LEVELS).astype(int), _LEVELS - 1)
        hashed = np.unique((distinct & np.uint64(WORDS - 1)).astype(np.int64))
        numbers += [hashed, WORDS + np.arange(STATISTICS) * _LEVELS + levels]
        values += [np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1)), np.float32), np.full(STATISTICS, 0.5, np.float32)]
        starts.append(at)
        at += len(hashed) + STATISTICS
    return (np.concatenate(numbers), np.concatenate(values), np.array(starts)) if starts else (np.zeros(0, int), np.zeros(0, np.float32), np.zeros(0, int))


def raw_scores(model: np.ndarray, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores before the logistic curve, and the sums of factor vectors. Column 0 holds weights, the last row the bias."""
    x = model[numbers] * values[:, None]
    sums = np.add.reduceat(x, starts)
    squares = np.add.reduceat(x[:, 1:] ** 2, starts).sum(axis=1)
    return model[-1, 0] + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums[:, 1:]


def fit(numbers: np.ndarray, values: np.ndarray, starts: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.1) -> np.ndarray:
    """Logistic loss by adaptive gradient steps over small batches, in a fixed order."""
    rng = np.random.default_rng(7)
    model = np.zeros((FEATURES + 1, 1 + FACTORS), np.float32)
    model[:-1, 1:] = rng.normal(0, 0.05, (FEATURES, FACTORS))
    seen = np.full_like(model, 1e-4)
    ends = np.append(starts[1:], len(numbers))
    for _ in range(epochs):
        order = rng.permutation(len(starts))
        for lo in range(0, len(order), 128):
            rows = order[lo:lo + 128]
            sizes = ends[rows] - starts[rows]
            first = np.concatenate(([0], np.cumsum(sizes)[:-1]))
            at = np.repeat(starts[rows] - first, sizes) + np.arange(sizes.sum())
            n, v = numbers[at], values[at]
            score, sums = raw_scores(model, n, v, first)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]).astype(np.float32)
            e = np.repeat(error, sizes) * v
            step = np.concatenate((e[:, None], e[:, None] * (np.repeat(sums, sizes, axis=0) - model[n, 1:] * v[:, None])), axis=1)
            touched, back = np.unique(n, return_inverse=True)
            total = np.stack([np.bincount(back, step[:, k], len(touched)) for k in range(step.shape[1])], axis=1) / len(rows) + 1e-6 * model[touched]
            seen[touched] += total ** 2
            model[touched] -= (rate * total / np.sqrt(seen[touched])).astype(np.float32)
            seen[-1, 0] += error.mean() ** 2
            model[-1, 0] -= rate * error.mean() / np.sqrt(seen[-1, 0])
    return model


def _fit_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, labels, at = [], [], 0
    for whole in batches:
        for batch in split_batch(whole, "text"):
            numbers, values, starts = features(texts_of(batch, "text"))
            parts.append((numbers.astype(np.int32), values, starts + at))
            labels.append(batch.column("label").to_numpy())
            at += len(numbers)
    if parts:
        model = fit(*(np.concatenate(x) for x in zip(*parts)), np.concatenate(labels))
        yield pa.RecordBatch.from_pydict({"model": pa.array([model.tobytes()], pa.binary())})


def fit_quality(docs: DataFrame, labels: DataFrame, fitted: int = FITTED) -> np.ndarray:
    """A model from about ``fitted`` labelled texts, chosen by a hash of their id; zeros without any.

    ``labels`` has doc_id and label (0 or 1); a doc_id with several labels counts with its smallest.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").cast("double").alias("label"))
    share = min(1.0, fitted / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    found = rows.repartition(1).sortWithinPartitions(F.xxhash64("text"), "label").mapInArrow(_fit_task, "model binary").collect()
    return np.frombuffer(found[0][0], np.float32).reshape(FEATURES + 1, 1 + FACTORS) if found else np.zeros((FEATURES + 1, 1 + FACTORS), np.float32)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """``docs`` with a column ``score``: 0 to 1, higher for better texts. Null texts count as empty ones.

    A column that is already named ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_batch(whole, "text"):
                score, _ = raw_scores(shared.value, *features(texts_of(batch, "text")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(score, -30, 30))), pa.float64())], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, added(docs, "score double"))


def quality_report(docs: DataFrame, labels: DataFrame, fitted: int = FITTED, threshold: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from labelled documents that aren't held out."""
    known = labels.where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, known, fitted))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
