"""Keyed upserts into a Parquet table partitioned by a derived column.

Only the partitions a batch touches are read and replaced. Their new rows are first stored whole
in a folder beside the table; a replacement that was stopped halfway is repeated from there before
the next one, so no row depends on a batch being delivered again. One job at a time may write a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.session import checkpoint_dir
from arrivalake.sources.sinks import create_marker, list_folders, path_exists, remove, write_months


def _pending(table: str) -> str:
    return f"{table.rstrip('/')}_pending"


def replace_partitions(rows: DataFrame, table: str, partition_col: str | list[str]) -> None:
    """Replace the partitions of ``table`` that ``rows`` holds; ``rows`` may be computed from the table."""
    folder = f"{_pending(table)}/{uuid.uuid4().hex}"
    rows.write.parquet(folder)  # Spark marks the folder as complete with its last step
    write_months(rows.sparkSession.read.parquet(folder), table, partition_col=partition_col)
    remove(rows.sparkSession, f"{folder}/_SUCCESS")
    remove(rows.sparkSession, folder)


def finish_replacement(spark: SparkSession, table: str, partition_col: str | list[str]) -> None:
    """Repeat a replacement that was stopped after its rows were stored; other remains are ignored."""
    for folder in list_folders(spark, _pending(table)):
        if path_exists(spark, f"{folder}/_SUCCESS") and not path_exists(spark, f"{folder}/_REPEATED"):
            write_months(spark.read.parquet(folder), table, partition_col=partition_col)
            create_marker(spark, f"{folder}/_REPEATED")


def upsert(batch: DataFrame, table: str, keys: list[str], partition_col: str) -> None:
    """Replace the rows of ``table`` whose keys appear in ``batch`` by the batch's rows and
    insert new keys. ``batch`` holds one row per key and carries ``partition_col``."""
    spark = batch.sparkSession
    finish_replacement(spark, table, partition_col)
    checkpoint_dir(spark)
    batch = batch.checkpoint()
    parts = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not parts:
        return
    merged = batch
    if path_exists(spark, table):
        current = spark.read.parquet(table).where(F.col(partition_col).isin(parts)).select(*batch.columns)
        kept = current.join(batch.select(*keys), [current[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
        merged = kept.unionByName(batch)
    replace_partitions(merged, table, partition_col)
