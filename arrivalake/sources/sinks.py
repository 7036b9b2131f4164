"""Writers for the processed zone: snapshot tables, month-partitioned tables and bucketed tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake.session import checkpoint_dir

#: Files that one task keeps open while it writes a partitioned table.
OPEN_FILES = 24


def write_snapshot(df: DataFrame, path: str, max_files: int | None = None) -> None:
    """Replace a whole table. ``max_files`` caps the file count for small dimension tables
    (coalesce, no shuffle); fact tables are never capped."""
    if max_files:
        df = df.coalesce(max_files)
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to a new folder under the shared checkpoint folder, and read back.

    Unlike with a checkpoint, the rows are computed once, take little room, and later steps read
    only the columns they need.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def months_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes inside keep a file open per month instead of sorting each task's rows by month first.

    A task that meets more than ``OPEN_FILES`` months sorts the rest.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    given = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(name, given) if given else spark.conf.unset(name)


def write_months(df: DataFrame, path: str, months: list[str] | None = None,
                 mode: str = "replace", partition_col: str | list[str] = "monthYear") -> None:
    """Write a month-partitioned table.

    ``replace`` (default) overwrites only the months present in ``df`` (dynamic partition
    overwrite), so reruns are idempotent and other months stay intact. Months listed in
    ``months`` that yield no rows are emptied explicitly, because a dynamic overwrite with no
    rows leaves the old partition in place; they are overwritten with no rows. The months that
    do have rows are noted while they are written, so ``df`` is computed once. ``append`` adds
    rows as they are.
    """
    spark = df.sparkSession
    if mode == "append":
        with months_side_by_side(spark):
            df.write.partitionBy(partition_col).mode("append").parquet(path)
        return
    if mode != "replace":
        raise ValueError(f"unknown mode {mode!r}")
    written = Observation()
    if months:
        df = df.observe(written, F.collect_set(partition_col).alias("months"))
    # the per-write option wins over the session setting (and over a stream's cloned session)
    with months_side_by_side(spark):
        (df.write.partitionBy(partition_col).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))
    if months:
        rest = T.StructType([f for f in df.schema.fields if f.name != partition_col])
        for m in sorted(set(months) - set(written.get["months"])):
            # replace the month by no rows (an overwrite, so the month reads as empty)
            spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={m}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly under ``path``; none when it doesn't exist."""
    p, fs = _fs(spark, path)
    return [str(s.getPath()) for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that the caller made itself."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def write_bucketed(df: DataFrame, table: str, key: str, n_buckets: int, path: str | None = None,
                   partition_col: str | None = None) -> None:
    """Save a catalog table bucketed and sorted on ``key`` so joins on it need no shuffle."""
    w = df.write.mode("overwrite").bucketBy(n_buckets, key).sortBy(key)
    if partition_col:
        w = w.partitionBy(partition_col)
    if path:
        w = w.option("path", path)
    w.format("parquet").saveAsTable(table)
