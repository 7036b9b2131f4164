"""Shards of near equal bytes for groups that must stay together, by Karmarkar-Karp differencing.

The method starts with one partial partition per group and keeps combining the two with the
largest spread in opposite order, so that large sums meet small ones. Groups that are large
against a shard take part one by one; the many small ones take part in bundles, so the number of
partial partitions has a bound that doesn't depend on the data.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import numbered, store

#: A group or bundle of less than a shard's share divided by this is small.
FINENESS = 256


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, by multi-way largest differencing; ties go to the earlier item."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    sums = [np.concatenate((np.zeros(shards - 1, np.int64), [int(s)])) for s in sizes]
    heap = [(-int(s[-1]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merged = []  # (left, right, order of the combined sums)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = sums[a] + sums[b][::-1]
        order = np.argsort(total, kind="stable")
        merged.append((a, b, order))
        total = total[order]
        sums[a] = sums[b] = None
        sums.append(total - total[0])
        heapq.heappush(heap, (int(total[0] - total[-1]), len(sums) - 1))
    places: list[np.ndarray | None] = [None] * len(sums)
    places[heap[0][1]] = np.arange(shards)
    for i in range(len(merged) - 1, -1, -1):
        a, b, order = merged[i]
        place = np.empty(shards, np.int64)
        place[order] = places[len(sizes) + i]
        places[a], places[b], places[len(sizes) + i] = place, place[::-1], None
    return np.array([places[i][-1] for i in range(len(sizes))])


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shards 0 to ``shards`` - 1 for all documents, equal texts together, with near equal bytes.

    ``docs`` needs doc_id and text. A document's size is the UTF-8 length of its text plus 16; null
    texts count as empty and form a group with empty texts. Returns doc_id, size, text_crc32, law
    (always ``bytes``), shard, slot (from 0 without gaps in each shard) and grown_shard (null: this
    law doesn't keep documents in place when shards are added). A group larger than a shard's
    share stays whole and makes its shard larger.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = store(docs.select("doc_id", (F.length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "sizes")
    groups = store(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    least = max(1, total // (shards * FINENESS))
    bundle = F.when(F.col("bytes") >= least, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(shards * FINENESS)).cast("string"))
    items = groups.withColumn("item", bundle)
    sums = items.groupBy("item").agg(F.sum("bytes").alias("bytes")).orderBy(F.desc("bytes"), "item").collect()  # at most 2 * shards * FINENESS
    found = difference(np.array([r["bytes"] for r in sums], np.int64), shards)
    placed = docs.sparkSession.createDataFrame([(r["item"], int(s)) for r, s in zip(sums, found)], "item string, shard int")
    placed = store(items.join(F.broadcast(placed), "item").select("group", "shard"), "shards")
    dealt = store(rows.join(placed, "group").select("doc_id", "size", "text_crc32", "shard"), "dealt")
    out = numbered(dealt, "shard", ["doc_id", "text_crc32"], "slot")
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
