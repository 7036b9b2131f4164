"""Best-fit packing of documents into training sequences by linear grouping.

Only the number of pieces of each length matters for a plan, so the plan is made from a table of
at most ``capacity`` rows, whatever the number of documents. Large lengths are rounded up within
groups of equal cardinality; few sizes remain, for which whole configurations (sets of sizes that
fill a sequence) are chosen; actual pieces then take the places of their group, and small pieces
go where they leave the least room. A place in the plan covers a run of pieces and of sequences.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import numbered, split_batch, store, texts_of
from arrivalake.llm.tokens import encoder

#: Pieces up to this share of a sequence are small.
SMALL = 1 / 4
#: Groups of equal cardinality; more of them waste less by rounding up.
GROUPS = 1000


def configuration(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """Sizes that fill a sequence best together with size number ``first``: {number: how many}."""
    room = capacity - sizes[first]
    used: list[dict[int, int] | None] = [None] * (room + 1)  # by fill, the sizes that reach it
    used[0] = {}
    for i in range(first, len(sizes)):
        s, free = sizes[i], left[i] - (i == first)
        if free <= 0 or s > room:
            continue
        for fill in range(s, room + 1):
            before = used[fill - s]
            if used[fill] is None and before is not None and before.get(i, 0) < free:
                used[fill] = before | {i: before.get(i, 0) + 1}
        if used[room] is not None:
            break
    chosen = next(used[f] for f in range(room, -1, -1) if used[f] is not None)
    return chosen | {first: chosen.get(first, 0) + 1}


def plan(lengths: dict[int, int], capacity: int, groups: int = GROUPS, small: float = SMALL) -> np.ndarray:
    """Places for all pieces: rows (length, first piece, first sequence, offset, pieces), by length and piece.

    ``lengths`` counts the pieces of each length. Pieces of one length are numbered from 0.
    """
    out: list[tuple[int, int, int, int, int]] = []
    taken: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sequences = 0

    def put(length: int, first: int, offset: int, count: int) -> None:
        out.append((length, taken[length], first, offset, count))
        taken[length] += count

    large = [(n, c) for n, c in sorted(lengths.items(), reverse=True) if n > capacity * small and c]
    each = max(1, -(-sum(c for _, c in large) // groups))
    runs: list[list[list[int]]] = []  # by group, [length, pieces] from long to short
    room = 0
    for n, c in large:
        while c:
            if not room:
                runs.append([])
                room = each
            some = min(c, room)
            runs[-1].append([n, some])
            c, room = c - some, room - some
    sizes, left = [r[0][0] for r in runs], [sum(c for _, c in r) for r in runs]
    for first in range(len(sizes)):
        while left[first]:
            chosen = configuration(sizes, left, first, capacity)
            times = min(left[i] // k for i, k in chosen.items())
            parts = [(sequences, times, 0)]  # first sequence, sequences, tokens placed
            for i in (i for i, k in sorted(chosen.items()) for _ in range(k)):
                after = []
                for start, count, used in parts:
                    while count:
                        run = runs[i][0]
                        some = min(count, run[1])
                        put(run[0], start, used, some)
                        after.append((start, some, used + run[0]))
                        start, count, run[1] = start + some, count - some, run[1] - some
                        if not run[1]:
                            runs[i].pop(0)
                parts = after
                left[i] -= times
            for start, count, used in parts:
                gaps[capacity - used].append((start, count))
            sequences += times
    for n, c in sorted(((n, c) for n, c in lengths.items() if n <= capacity * small and c), reverse=True):
        while c:
            fit = min((g for g, where in gaps.items() if g >= n and where), default=None)
            if fit is None:
                more = -(-c // (capacity // n))
                gaps[capacity].append((sequences, more))
                sequences += more
                continue
            start, count = gaps[fit].pop()
            some = min(c, count)
            put(n, start, capacity - fit, some)
            if count > some:
                gaps[fit].append((start + some, count - some))
            gaps[fit - n].append((start, some))
            c -= some
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def _pieces(tokenizer: str, end: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end).encode
        for whole in batches:
            for batch in split_batch(whole, "text", 1 << 20):
                rows = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(texts_of(batch, "text").to_pylist())):
                    n, at, piece = len(ids) // 4, 0, 0
                    while at < n:
                        size = (n - at) % capacity or capacity  # only the first piece may be shorter
                        rows.append((doc_id, piece, at, size, zlib.crc32(ids[4 * at:4 * (at + size)])))
                        at, piece = at + size, piece + 1
                cols = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _placed(places: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = 1 << 40
        keys = places[:, 0] * wide + places[:, 1]
        for batch in batches:
            number = batch.column("number").to_numpy()
            row = places[np.searchsorted(keys, batch.column("length").to_numpy() * wide + number, "right") - 1]
            cols = {n: batch.column(n) for n in batch.schema.names if n != "number"}
            yield pa.RecordBatch.from_pydict(cols | {"sequence_id": row[:, 2] + number - row[:, 1], "offset": row[:, 3]})

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Places of all documents in sequences of at most ``capacity`` tokens.

    ``docs`` needs doc_id and text; null texts count as empty and take one token, the end id.
    Longer documents are cut into full pieces, the first of which may be shorter. Returns doc_id,
    piece, start, length, ids_crc32, sequence_id and offset.
    """
    kinds = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = store(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, end, capacity), kinds), "pieces")
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    rows = numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number").select(*pieces.columns, "number")
    return rows.mapInArrow(_placed(plan(lengths, capacity)), f"{kinds}, sequence_id bigint, offset bigint")
