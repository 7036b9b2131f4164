"""Similar texts by the Jaccard similarity of their word shingles, found with parity sketches.

Each shingle flips bits of a sketch, so bits that two sketches differ in can only come from
shingles that one text has and the other lacks: the distance of two sketches never exceeds the
symmetric difference of the sets. Sets of similar size share a band; a band splits the shingles
by hash into more parts than a similar pair can have differing shingles, so one part at least has
the same parity in both sketches. Equal parts bring texts together, the distance of their
sketches sorts out most of the rest, and whole shingle sets decide. As only connected groups are
asked for, each text is first compared with the closest one; later rounds look at pairs that are
not connected yet, with longer sketches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import block_pairs, components, join_ids, sorted_groups, split_batch, store, texts_of
from arrivalake.llm.words import hash_shingles, hash_words, mix

#: Shingles of a set that its sketch covers at most; larger sets are thinned by hash, alike in every text.
SKETCHED = 200
#: 64-bit words of the longer sketch that later rounds use.
WIDE = 32
#: Rows of a group that are compared with each other at once.
BLOCK = 2048
#: Of these, how many are held against all others in one step; keeps the numbers of a step to a few megabytes.
TILE = 128


def bands(similarity: float) -> list[tuple[int, int, int]]:
    """(smallest set size, parts, thinning in powers of two) of each band.

    With so many parts, a pair at the limit of similarity agrees in a part that isn't empty but
    for a chance of about one in a hundred million.
    """
    apart = (1 - similarity) / (1 + similarity)
    out, lo = [], 2
    while lo < 2**40:
        hi = max(lo, int(lo * 1.4))
        thin = max(0, math.ceil(math.log2(hi / SKETCHED)))
        differing = max(1.0, 2 * hi * apart / 2**thin)
        shared = (1 - apart) * lo / 2**thin
        out.append((lo, min(4096, math.ceil(max(differing + 1, differing * 10 ** (8 / shared)))), thin))
        lo = hi + 1
    return out


def _sets(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    shingles, bounds = hash_shingles(*hash_words(texts_of(batch, column)))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        yield np.unique(shingles[lo:hi])


def _node(members: np.ndarray) -> int | None:
    """Identifies a set: texts with equal sets have equal nodes."""
    return int(mix(mix(members, 21).sum(keepdims=True), len(members)).view(np.int64)[0]) if len(members) else None


SKETCH_ROWS = pa.schema([("node", pa.int64()), ("n", pa.int64()), ("home", pa.bool_()), ("key", pa.int64()), ("s0", pa.int64()), ("s1", pa.int64())])


def _sketches(similarity: float):
    levels = bands(similarity)
    lows = np.array([b[0] for b in levels])

    def of(members: np.ndarray, node: int) -> tuple[np.ndarray, ...]:
        """Rows of one set: in its band, and in the next band when that has partners for it."""
        n, out = len(members), []
        own = int(np.searchsorted(lows, n, "right")) - 1
        last = int(np.searchsorted(lows, int(n / similarity + 1e-9), "right")) - 1
        for band in range(max(own, 0), last + 1):
            _, parts, thin = levels[band]
            bits = mix(members, 31)
            bits = bits[bits >> np.uint64(64 - thin) == 0] if thin else bits
            if not len(bits):
                continue
            part = (mix(bits, 32) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            first = np.flatnonzero(np.diff(part[order], prepend=-1))
            parity = np.bitwise_xor.reduceat(bits[order], first)
            keys = mix(parity ^ mix(part[order][first].astype(np.uint64), 33 + band), 34)
            place = mix(bits, 35) & np.uint64(127)
            odd = (np.bincount(place.astype(np.int64), minlength=128) & 1).astype(np.uint8)
            sketch = np.packbits(odd).view(np.int64)
            out.append((keys.view(np.int64), band == own, sketch))
        return node, n, out

    return of


def _profile(similarity: float):
    """Per text its node, set size and sketch rows, the last as packed arrays."""
    sketch = _sketches(similarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in split_batch(whole, "text"):
                rows = []
                for members in _sets(batch, "text"):
                    node = _node(members)
                    parts = sketch(members, node)[2] if node is not None else []
                    rows.append((node, len(members), [{"home": bool(home), "s0": int(s[0]), "s1": int(s[1]), "keys": keys} for keys, home, s in parts]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                                  pa.array([r[2] for r in rows], PARTS)], names=["doc_id", "node", "n_shingles", "parts"])

    return run


PARTS = pa.list_(pa.struct([("home", pa.bool_()), ("s0", pa.int64()), ("s1", pa.int64()), ("keys", pa.list_(pa.int64()))]))
PARTS_SQL = "array<struct<home:boolean,s0:bigint,s1:bigint,keys:array<bigint>>>"
MEMBER = "key bigint, node bigint, n bigint, home boolean, s0 bigint, s1 bigint"


def _near(g: dict[str, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which rows may be similar to which, by their sizes and sketches; and the distance of the sketches."""
    n, near, distance = g["n"].astype(np.float32), np.empty((len(g["n"]),) * 2, bool), np.empty((len(g["n"]),) * 2, np.int16)
    sketches = [g[s].view(np.uint64) for s in ("s0", "s1")]
    for rows in _tiles(len(n)):
        small, both = np.minimum(n[rows, None], n[None, :]), n[rows, None] + n[None, :]
        distance[rows] = sum(np.bitwise_count(s[rows, None] ^ s[None, :]).astype(np.int16) for s in sketches)
        most = both * np.float32((1 - similarity) / (1 + similarity))
        thinned = (both - small) * 1.4 > SKETCHED  # such a set holds its share of the differing shingles only on average
        most = np.where(thinned, (mean := most * np.minimum(1, 2 * SKETCHED / both)) + 6 * np.sqrt(mean), most)
        near[rows] = (distance[rows] <= most + 1e-3) & (small >= similarity * (both - small) - 1e-3) & (g["home"][rows, None] | g["home"][None, :])
    np.fill_diagonal(near, False)
    return near, distance


def _tiles(n: int) -> Iterator[slice]:
    return (slice(lo, min(lo + TILE, n)) for lo in range(0, n, TILE))


def _closest(similarity: float):
    """Each member with the closest that it may resemble; all members of groups with more pairs come back, for a second look."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, large in sorted_groups(batches, "key", BLOCK):
            near, distance = _near(g, similarity)
            found = near.any(axis=1)
            if not large and not found.any():
                continue
            pick = np.where(near, distance, 999).argmin(axis=1)
            mutual = (found & (pick[pick] == np.arange(len(pick)))).sum() // 2
            again = large or near.sum() // 2 > found.sum() - mutual
            rows = slice(None) if again else found
            yield pa.RecordBatch.from_arrays(
                [pa.array(g["key"][rows] if again else np.zeros(found.sum(), np.int64)), pa.array(g["node"][rows]), pa.array(g["n"][rows]),
                 pa.array(g["node"][pick][rows], mask=~found[rows]), pa.array(distance[np.arange(len(pick)), pick][rows].astype(np.int32))],
                names=["key", "node", "n", "other", "distance"])

    return run


def _unconnected(similarity: float, every: bool):
    """Pairs of a group that may be similar and aren't connected: all, or as few as would connect it, closest first."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, _ in sorted_groups(batches, "pair", 16 * BLOCK):
            wide, n, side = np.stack(g["wide"]).view(np.uint64), g["n"].astype(np.float32), g["side"]
            near, distance = np.empty((len(n), len(n)), bool), np.empty((len(n), len(n)), np.int16)
            for rows in _tiles(len(n)):
                distance[rows] = sum(np.bitwise_count(wide[rows, k, None] ^ wide[None, :, k]).astype(np.int16) for k in range(WIDE))
                both = n[rows, None] + n[None, :]
                near[rows] = (distance[rows] <= _most(both, similarity)) & (np.minimum(n[rows, None], n[None, :]) * (1 + similarity) >= similarity * both - 1e-3)
                near[rows] &= (side[rows, None] != side[None, :]) | (side[None, :] == 2)
            roots, place = g["root"].copy(), np.arange(len(n))
            while True:
                pick, cost = np.empty(len(n), np.int64), np.empty(len(n), np.int64)
                for rows in _tiles(len(n)):
                    near[rows] &= roots[rows, None] != roots[None, :]
                    if every:
                        i, j = np.nonzero(near[rows] & (place[rows, None] < place[None, :]))
                        yield _pairs(g, i + rows.start, j)
                    away = np.where(near[rows], distance[rows], np.int16(9999))
                    pick[rows], cost[rows] = away.argmin(axis=1), away.min(axis=1)
                if every or cost.min() == 9999:
                    break
                order = np.lexsort((cost, roots))
                first = order[np.diff(roots[order], prepend=roots[order[0]] - 1) != 0]  # the closest pair out of each component
                first = first[cost[first] < 9999]
                yield _pairs(g, first, pick[first])
                for i in first:
                    x, y = roots[i], roots[pick[i]]
                    roots[roots == max(x, y)] = min(x, y)

    return run


def _pairs(g: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    x, y = g["node"][i], g["node"][j]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(np.full(len(x), g["key"][0]))], names=["a", "b", "key"])


def _most(both: np.ndarray, similarity: float) -> np.ndarray:
    """Distance of long sketches that a similar pair with ``both`` shingles in sum doesn't exceed."""
    differing = both * np.float32((1 - similarity) / (1 + similarity))
    bits = 64 * WIDE
    mean = bits / 2 * (1 - np.exp(-2 * differing / bits))
    return np.minimum(differing, mean + 6 * np.sqrt(mean)) + 1e-3


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    percent = round(similarity * 100)
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", F.size(F.array_intersect("x", "y")).alias("i"), (F.size("x") + F.size("y")).alias("n"))
    return both.where(100 * F.col("i") >= percent * (F.col("n") - F.col("i"))).select("a", "b")


def _wide(members: np.ndarray) -> np.ndarray:
    """The longer sketch of a whole set."""
    place = (mix(members, 36) % np.uint64(64 * WIDE)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=64 * WIDE) & 1).astype(np.uint8)).view(np.int64)


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in split_batch(whole, "text"):
            sets = list(_sets(batch, "text"))
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                                              pa.array([_wide(s) for s in sets], pa.list_(pa.int64()))], names=["node", "members", "wide"])


def similar_texts(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Groups of texts connected by links of at least ``similarity``.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, n_shingles (distinct
    five-word shingles; a shorter text is one shingle) and component_id (the smallest doc_id that
    links lead to, its own included). Texts that are null or without words have no shingles and
    no links. Each row counts by itself, also where a doc_id repeats; a null doc_id stays null and
    never names a group that has another.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    profile = store(docs.mapInArrow(_profile(similarity), f"doc_id {kind}, node bigint, n_shingles bigint, parts {PARTS_SQL}"), "profiles")
    one = profile.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "n_shingles", "parts")).alias("one"))
    rows = (one.select("node", F.col("one.n_shingles").alias("n"), F.explode("one.parts").alias("p"))
            .select("node", "n", "p.home", "p.s0", "p.s1", F.explode("p.keys").alias("key")).select("key", "node", "n", "home", "s0", "s1"))
    found = store(rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_closest(similarity), "key bigint, node bigint, n bigint, other bigint, distance int"), "candidates")

    nodes = found.select("node").union(found.where("other is not null").select("other")).distinct()
    wanted = store(profile.select("doc_id", "node").join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "wanted")
    texts = join_ids(docs, wanted, "doc_id", "left_semi")
    sets = store(texts.mapInArrow(_members, "node bigint, members array<bigint>, wide array<bigint>").join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), "sets")

    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]
    closest = found.where("other is not null").groupBy("node").agg(F.min(F.struct("distance", "other")).alias("c")).select("node", "c.other")
    links = store(_verified(closest.select(*pair).distinct(), sets, similarity), "links")
    open_groups = found.where("key <> 0").select("key").distinct()
    for every in (False, True):
        roots = store(components(links), "roots")

        def rooted(df: DataFrame, column: str, name: str) -> DataFrame:
            return df.join(roots.select(F.col("id").alias(column), F.col("root").alias(name)), column, "left").withColumn(name, F.coalesce(name, column))

        again = store(rooted(found.where("key <> 0").join(open_groups, "key", "left_semi").select("key", "node", "n"), "node", "root"), "again")
        groups = again.groupBy("key").agg(F.count("*").alias("size"), F.min("root").alias("r0"), F.max("root").alias("r1")).where("r0 <> r1")
        groups = store(groups.select("key", "size"), "groups")
        rows = again.join(groups.select("key"), "key", "left_semi").join(sets.select("node", "wide"), "node")
        rows = block_pairs(rows, groups, "node", BLOCK).select("pair", "key", "side", "node", "n", "root", "wide")
        pairs = rows.repartition("pair").sortWithinPartitions("pair", "node").mapInArrow(_unconnected(similarity, every), "a bigint, b bigint, key bigint")
        if not every:
            stars = found.where("other is not null").select(*pair).distinct()
            pairs = pairs.union(rooted(rooted(stars, "a", "ra"), "b", "rb").where("ra <> rb").select("a", "b", F.lit(0).cast("bigint")))
        pairs = store(pairs, "pairs")
        more = store(_verified(pairs.select("a", "b").distinct(), sets, similarity), "links")
        links = links.union(more)
        open_groups = store(pairs.join(more, ["a", "b"], "left_anti").select("key").distinct(), "open")  # the others are connected now, or hold no more pairs
    return _labelled(profile, components(links))


def _labelled(profile: DataFrame, roots: DataFrame) -> DataFrame:
    """Names each component by its smallest doc_id."""
    least = profile.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
    least = store(least.join(roots.withColumnRenamed("id", "node"), "node", "left").select("node", "first", F.coalesce("root", "node").alias("root")), "least")
    named = least.groupBy("root").agg(F.min("first").alias("component_id"))
    named = store(least.join(named, "root").select("node", "component_id"), "named")
    out = profile.drop("parts").join(named, "node", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
