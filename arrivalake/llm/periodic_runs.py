"""Stretches of text that repeat the same words over and over, and texts without those repeats.

A run is a stretch of words with a period that no neighbouring word extends. The last square of
a run (two equal halves side by side) is followed by a word that breaks the period, so its halves
share exactly as many words as the period is long. In a suffix array such halves lie in one
interval of suffixes with that common prefix, in different children of it. It is enough to look up
the suffixes of all but the largest child one period further and one period back. Each square
found is then rotated left as far as its period holds, which gives the whole run.

All texts of a slice share one suffix array; a word counts as another symbol in another text, so
nothing is ever found across texts. Everything is array arithmetic, with no step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import split_batch, texts_of

#: Bytes of text that are searched together; a longer text is searched alone, with about 250 bytes of memory a word.
SLICE = 1 << 20
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _heads(keys: np.ndarray) -> np.ndarray:
    """Marks the first of each group of equal neighbours."""
    return np.concatenate(([True], keys[1:] != keys[:-1]))


def prefix_ranks(symbols: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, and by all of them.

    Equal ranks in item k mean equal first 2**k symbols. The last result is the place of each
    suffix in sorted order. Every array has one more entry, which equals no other.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = _heads(symbols[order])
    rank = np.full(n + 1, -1, np.int32)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    active, width, levels = order[~(first & np.append(first[1:], True))], 1, []
    while len(active):
        levels.append(rank)
        key = rank[active].astype(np.int64) * (n + 2) + rank[np.minimum(active + width, n)]
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old, first, at = rank[active], _heads(key), np.arange(len(active))
        group, whole = (np.maximum.accumulate(np.where(h, at, 0)) for h in (first, _heads(old)))
        rank = rank.copy()
        rank[active] = old + (group - whole)
        active = active[~(first & np.append(first[1:], True))]
        width *= 2
    return levels, rank


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols the suffixes at ``a`` and ``b`` have in common."""
    length = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
    return length


def _intervals(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Around each place in ``at`` the widest stretch of ``common`` without a smaller value, as [lo, hi)."""
    least = [common]
    while least[-1].any() and len(least[-1]) > (half := 1 << (len(least) - 1)):
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    lo, hi, depth = at.copy(), at.copy(), common[at]
    for k in reversed(range(len(least))):
        step, last = 1 << k, len(least[k]) - 1
        hi += np.where((hi <= last) & (least[k][np.minimum(hi, last)] >= depth), step, 0)
        lo -= np.where((lo >= step) & (least[k][np.clip(lo - step, 0, last)] >= depth), step, 0)
    return lo, hi


def squares(levels: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that is followed by a symbol other than its period asks for."""
    n, none = len(place) - 1, np.zeros(0, np.int64)
    if not levels:
        return none, none
    words, suffix = levels[0], np.empty(n, np.int64)
    suffix[place[:n]] = np.arange(n)
    split = np.flatnonzero(words[suffix[1:]] == words[suffix[:-1]]) + 1
    common = np.zeros(n, np.int64)
    common[split] = _common(levels, suffix[split - 1], suffix[split])
    lo, hi = _intervals(common, split)

    # each interval is split into its children where neighbours share no more than the interval's depth
    order = np.argsort(lo * (common.max() + 1) + common[split], kind="stable")
    split, lo, hi = split[order], lo[order] - 1, hi[order]
    depth = common[split]
    first = _heads(lo) | _heads(depth)
    group, heads = np.cumsum(first) - 1, np.flatnonzero(first)
    own = np.arange(len(split)) + group + 1
    starts, owner = np.empty(len(split) + len(heads), np.int64), np.empty(len(split) + len(heads), np.int64)
    starts[own], owner[own] = split, heads[group]
    firsts = heads + np.arange(len(heads))
    starts[firsts], owner[firsts] = lo[heads], heads
    ends = np.append(starts[1:], 0)
    ends[np.append(firsts[1:], len(starts)) - 1] = hi[heads]
    sizes = ends - starts
    largest = np.maximum.reduceat(sizes * len(sizes) + np.arange(len(sizes)), firsts) % len(sizes)
    small = np.ones(len(sizes), bool)
    small[largest] = False
    starts, owner, sizes = starts[small], owner[small], sizes[small]

    at = np.arange(sizes.sum()) + np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    owner = np.repeat(owner, sizes)
    i, d, lo, hi = suffix[at], depth[owner], lo[owner], hi[owner]
    found = []
    for start in (i, i - d):
        other = place[np.minimum(i + d, n)] if start is i else np.where(start >= 0, place[start], -1)
        near = np.flatnonzero((other >= lo) & (other < hi))
        s, p = start[near], d[near]
        breaks = words[s + p] != words[np.minimum(s + 2 * p, n)]
        found.append((s[breaks], p[breaks]))
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(symbols: np.ndarray, exponent: int, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of each run of at least ``exponent`` periods and ``least`` symbols, by start and period."""
    levels, place = prefix_ranks(symbols) if len(symbols) else ([], np.zeros(1, np.int32))
    start, period = squares(levels, place)
    end = start + 2 * period
    back = np.zeros(len(start), np.int64)
    for k in reversed(range(len(levels))):
        to = start - back - (1 << k)
        back += ((to >= 0) & (levels[k][to] == levels[k][to + period])).astype(np.int64) << k
    start = start - back
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    keep = (_heads(start) | _heads(end))[:len(start)]  # the same stretch also has the multiples of its period
    keep &= end - start >= np.maximum(least, exponent * period)
    start, end, period = start[keep], end[keep], period[keep]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _collapse(exponent: int, least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_batch(whole, "text", SLICE):
                texts = [t.split() for t in texts_of(batch, "text").cast(pa.large_binary()).to_pylist()]
                bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
                words = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode()
                ids = words.indices.to_numpy().astype(np.int64)
                text = np.repeat(np.arange(len(texts)), np.diff(bounds))
                start, end, period = find_runs(text * (len(words.dictionary) + 1) + ids, exponent, least)
                repeats = np.zeros(len(ids) + 1, np.int64)
                np.add.at(repeats, start + period, 1)
                np.add.at(repeats, end, -1)
                drop = np.cumsum(repeats) > 0
                owner = text[start] if len(start) else start
                for i in np.unique(owner):
                    texts[i] = [w for w, d in zip(texts[i], drop[bounds[i]:bounds[i + 1]].tolist()) if not d]
                runs = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(end - start), pa.array(period)], fields=list(RUNS.value_type))
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)), runs)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())],
                                                 names=["doc_id", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """Runs of each text, and the text with only the first period of each.

    ``docs`` needs doc_id and text; other columns are ignored and every row counts by itself, also
    where a doc_id is null or repeats. Words are separated by ASCII white space. Returns doc_id,
    ``runs`` (start and length in words, and smallest period, by start and period) for stretches of
    at least ``exponent`` periods and ``least`` words, and ``collapsed``: the kept words joined by
    single spaces. A text that is null, empty or without words has no runs and collapses to ''.
    """
    if exponent < 2:
        raise ValueError("a run repeats its period at least twice")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse(exponent, least), f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def longest_run() -> Column:
    """The longest item of ``runs``; of equally long ones the first, then the one with the smaller period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(F.size("runs") > 0, F.struct((-longest["start"]).alias("start"), longest["length"].alias("length"), (-longest["period"]).alias("period")))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest_run())
    exact = F.floor(F.lit(1000) * F.col("longest.length") / F.col("longest.period"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"), exact.cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
