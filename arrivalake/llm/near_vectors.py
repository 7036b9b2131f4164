"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by the reference points (pivots) nearest to it, in order of nearness.
Vectors that point the same way share most of them. The inverted lists hold each vector under
every two of its nearest pivots, so vectors meet exactly when they share two pivots or more; the
cosine in double precision then decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import block_pairs, components, sorted_groups, store

#: Reference points at most, picked from a sample of distinct vectors that is chosen by hash.
PIVOTS = 512
SAMPLED = 2048
#: Pivots of a higher cosine would compete for the same vectors and blur their order.
APART = 0.7
#: Nearest pivots that describe a vector.
NEAREST = 6
BLOCK = 1024


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first; ties go to the lower number."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest].astype(np.int16)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spread_pivots(sample: np.ndarray, most: int = PIVOTS, apart: float = APART) -> np.ndarray:
    """The first ``most`` unit vectors of ``sample`` that are not close to one picked before."""
    free = np.ones(len(sample), bool)
    picked = []
    for i in range(len(sample)):
        if free[i] and len(picked) < most:
            picked.append(i)
            free &= sample @ sample[i] < apart
    return sample[picked]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _index(pivots: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                orders = pivot_orders(_unit(_matrix(batch.column("vector"))), pivots)
                lists = np.sort(orders, axis=1)
                keys = [[int(a) * PIVOTS + int(b) for a, b in combinations(row, min(2, len(row)))] if len(row) > 1 else [int(row[0])] for row in lists]
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), batch.column("vector"), pa.array(orders.tolist(), pa.list_(pa.int16())), pa.array(keys, pa.list_(pa.int64()))],
                                                 names=["node", "copies", "vector", "pivots", "keys"])

    return run


def _links(least: float):
    """Per vector and meeting: linked vectors counted with their copies, and the smallest one connected here.

    A pair that shares several lists counts only in the first of them.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g, _ in sorted_groups(batches, "pair", 16 * BLOCK):
            x, lists = _unit(np.stack(g["vector"]).astype(np.float64)), np.stack(g["pivots"])
            low, high = divmod(int(g["key"][0]), PIVOTS)
            earlier = np.zeros((len(x), PIVOTS), np.float32)
            np.put_along_axis(earlier, lists.astype(np.int64), 1, axis=1)
            earlier[:, high:] = 0
            earlier[:, low] = 0
            linked = (x @ x.T >= least) & (earlier @ earlier.T == 0)
            linked &= (g["side"][:, None] != g["side"][None, :]) | (g["side"] == 2)[:, None]
            np.fill_diagonal(linked, False)
            some = np.flatnonzero(linked.any(axis=1))
            if not len(some):
                continue
            linked, nodes = linked[np.ix_(some, some)], g["node"][some]
            roots = nodes
            while True:
                lower = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (lower == roots).all():
                    break
                roots = lower
            yield pa.RecordBatch.from_pydict({"node": nodes, "links": linked @ g["copies"][some], "root": roots})

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.95, pivots: int = PIVOTS) -> DataFrame:
    """Links between vectors of at least ``cosine``, counted, and the groups that they connect.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Returns vec_id, n_links,
    component_id and kept. Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing, and vectors of different lengths never link.
    """
    valid = (F.size("embedding") > 0) & ~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) & F.exists("embedding", lambda v: v != 0)
    vectors = vectors.select("vec_id", "embedding", F.when(F.coalesce(valid, F.lit(False)), F.xxhash64("embedding")).alias("node"))
    base = store(vectors.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("embedding").alias("vector")), "vectors")
    rows, found = None, None
    for (size,) in base.select(F.size("vector")).distinct().collect():
        own = base.where(F.size("vector") == size)
        chosen = own.orderBy(F.xxhash64(F.lit(2), "node")).select("vector").limit(SAMPLED).collect()
        points = spread_pivots(_unit(np.array([r[0] for r in chosen], np.float64)), min(pivots, PIVOTS))
        index = store(own.select("node", "copies", "vector").mapInArrow(_index(points), _index_schema(base)), "index")
        lists = index.select("node", "copies", "vector", "pivots", F.explode("keys").alias("key"))
        sizes = store(lists.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "sizes")
        rows = block_pairs(lists, sizes, "node", BLOCK).repartition("pair").sortWithinPartitions("pair", "node")
        links = rows.mapInArrow(_links(cosine), "node bigint, links bigint, root bigint")
        found = links if found is None else found.union(links)
    if found is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = store(found, "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "node")
    named = store(base.select("node", "copies", "first").join(counts, "node", "left").join(roots, "node", "left")
                  .select("node", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root")), "named")
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    named = store(named.join(least, "root").select("node", "n_links", "component_id"), "named")
    out = vectors.select("vec_id", "node").join(named, "node", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _index_schema(base: DataFrame) -> str:
    return f"node bigint, copies bigint, vector {base.schema['vector'].dataType.simpleString()}, pivots array<smallint>, keys array<bigint>"
