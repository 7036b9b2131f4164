"""Helpers shared by the corpus operators: stored intermediate tables, size-checked joins,
groups read from sorted partitions, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake.session import checkpoint_dir

BROADCAST_ROWS = 500_000
#: Bytes of a batch of rows on its way to Python; Spark and the worker each hold one or two.
BATCH = 4 << 20
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path under the cluster's shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs only its own tasks, and fixes the rows of steps
    whose order could change when a task runs again. Python steps get small batches meanwhile.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(BATCH))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_CONF, before)
    return spark.read.schema(df.schema).parquet(path)


def added(df: DataFrame, columns: str) -> T.StructType:
    """The schema of ``df`` followed by ``columns``, in DDL."""
    return T.StructType(df.schema.fields + T.StructType.fromDDL(columns).fields)


def join_ids(df: DataFrame, ids: DataFrame, on: str, how: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """Semi or anti join that broadcasts ``ids`` only when it was counted to hold at most ``most`` rows."""
    small = ids.select(on).distinct()
    return df.join(F.broadcast(small) if small.limit(most + 1).count() <= most else small, on, how)


def split_batch(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts in ``column`` hold about ``most`` bytes (one row at least)."""
    sizes = np.cumsum(pc.binary_length(texts_of(batch, column)).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The texts of a column, null as empty text."""
    return batch.column(column).cast(pa.large_string()).fill_null("")


def sorted_groups(batches: Iterable[pa.RecordBatch], key: str, most: int) -> Iterator[tuple[dict[str, np.ndarray], bool]]:
    """Groups of two or more equal keys from a partition sorted by ``key``, as column arrays.

    A group of more than ``most`` rows comes in pieces of ``most`` rows; the flag says that the
    piece belongs to such a group. Memory stays bounded by one batch and one piece.
    """
    rest: dict[str, np.ndarray] | None = None
    cut = None

    def complete(cols: dict[str, np.ndarray], last: bool):
        nonlocal rest, cut
        keys = cols[key]
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        lengths = np.diff(edges)
        done = len(lengths) if last else len(lengths) - 1
        for i in np.flatnonzero((lengths[:done] > 1) | (keys[edges[:done]] == cut if cut is not None else False)):
            for lo in range(edges[i], edges[i + 1], most):
                hi = min(lo + most, edges[i + 1])
                yield {k: v[lo:hi] for k, v in cols.items()}, lengths[i] > most or keys[lo] == cut
        rest = None if last else {k: v[edges[-2]:] for k, v in cols.items()}
        while rest is not None and len(rest[key]) > most:
            cut = rest[key][0]
            yield {k: v[:most] for k, v in rest.items()}, True
            rest = {k: v[most:] for k, v in rest.items()}

    for batch in batches:
        if batch.num_rows:
            cols = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names}
            if rest is not None:
                cols = {k: np.concatenate((rest[k], v)) for k, v in cols.items()}
            yield from complete(cols, False)
    if rest is not None and len(rest[key]):
        yield from complete(rest, True)


def block_pairs(rows: DataFrame, groups: DataFrame, member: str, block: int) -> DataFrame:
    """Deals the members of each ``key`` into blocks, and every two blocks of a group to one ``pair``.

    ``groups`` has key and size. A large group becomes many pairs of blocks of about ``block``
    rows, so no task meets more than two blocks at a time. ``side`` is 0 and 1 for the two blocks
    of a pair and 2 where a block meets itself.
    """
    blocks = groups.select("key", F.ceil(F.col("size") / block).alias("blocks"))
    dealt = rows.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64(F.lit(1), member), F.col("blocks")))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("pair", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1))
            .drop("own", "other", "blocks"))


def numbered(df: DataFrame, group: str, order: list[str], name: str, rows: int = 100_000) -> DataFrame:
    """Numbers the rows of each group from 0 without gaps, in buckets of about ``rows`` rows.

    ``df`` must be a stored table: it is read twice. A group of any size is spread over its
    buckets, whose first numbers come from their counts.
    """
    buckets = max(1, -(-df.count() // rows))
    df = df.withColumn("bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = df.groupBy(group, "bucket").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    first = store(counts.select(F.col(group).alias("_g"), F.col("bucket").alias("_b"), before.alias("_first")), "firsts")
    place = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order))
    out = df.withColumn(name, place).join(first, F.col(group).eqNullSafe(F.col("_g")) & (F.col("bucket") == F.col("_b")))
    return out.withColumn(name, F.col(name).cast("long") - 1 + F.col("_first")).drop("_g", "_b", "_first", "bucket")


def components(edges: DataFrame) -> DataFrame:
    """(a, b) links to (id, root): the smallest id that each linked id reaches.

    Alternates the large-star and small-star steps, which need a logarithmic number of rounds
    also on long chains; ends when a round changes nothing. Ids without a link don't appear.
    """
    links = store(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == seen:
            break
        seen = now
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = store(large, "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = store(small.union(least).distinct(), "links")
    return links.select(F.col("u").alias("id"), F.col("v").alias("root")).union(links.select("v", "v")).distinct()
