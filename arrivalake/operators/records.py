"""Record-level cleaning of raw arrival rows: the current version of each record.

A record is identified by its monthly file and its record number ``(source_file, cicid)``.
Files are re-delivered (exact copies) and corrected (a later ``dtadfile`` with departure
filled in), so one record may have several rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.operators.marts import bounded_broadcast
from arrivalake.sources.sinks import stored

RECORD_KEY = ["source_file", "cicid"]


def descending_text(c: Column) -> Column:
    """A text key whose ascending order is the descending byte order of ``c``: every hex digit
    of the UTF-8 bytes is complemented and a terminator greater than any digit is appended,
    so a prefix sorts after its extensions."""
    return F.concat(F.translate(F.hex(c), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))


def version_rank_key(df: DataFrame) -> Column:
    """One struct per row whose minimum over a record's rows is its current version:
    non-null ``dtadfile`` first, greatest first, then every column ascending, nulls first
    (struct comparison is field by field with nulls first, NaN after all numbers)."""
    d = F.col("dtadfile")
    return F.struct(d.isNull().alias("_dnull"), descending_text(d).alias("_ddesc"),
                    *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)])


def dedupe_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``(source_file, cicid)``: the current version, returned unchanged.

    The choice is a ``min`` aggregation over ``version_rank_key``. Few records have several
    versions, so rows are first brought together by record: aggregating before that would sort
    whole scan tasks in memory for nothing. All versions of a record meet in one task. The file name
    comes from the grouping key, so Spark applies filters on it, such as months, to the raw rows.
    """
    cols = raw.columns
    best = raw.repartition(*RECORD_KEY).groupBy(*RECORD_KEY).agg(F.min(version_rank_key(raw.drop("source_file"))).alias("_v"))
    version = {c: f"_v.c{i}" for i, c in enumerate(c for c in cols if c != "source_file")}
    return best.select(*[F.col(version.get(c, c)).alias(c) for c in cols])


def current_values(raw: DataFrame, *columns: str) -> DataFrame:
    """The record key and ``columns`` of every record's current version, as ``dedupe_deliveries`` chooses it.

    Only these columns and the filing day are moved and sorted. They settle the choice unless versions of
    the same latest filing day differ in them; the whole rows of such records are then compared. The
    values are stored once, so what is built on them doesn't repeat the choice.
    """
    d = F.col("dtadfile")
    values = F.struct(*columns).alias("values")
    first = F.min(F.struct(d.isNull(), descending_text(d), values)).alias("first")
    last = F.max(F.struct(d, values)).alias("last")
    found = (raw.select(*dict.fromkeys([*RECORD_KEY, "dtadfile", *columns])).repartition(*RECORD_KEY).groupBy(*RECORD_KEY).agg(first, last)
             .select(*RECORD_KEY, F.col("last.values").alias("values"), (~F.col("first.values").eqNullSafe(F.col("last.values"))).alias("open")))
    found = stored(found.select(*RECORD_KEY, *[F.col(f"values.{c}").alias(c) for c in columns], "open"))
    settled = found.where("not open").drop("open")
    unsettled = found.where("open").select(*[F.col(k).alias(f"_{k}") for k in RECORD_KEY])
    if unsettled.isEmpty():
        return settled
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RECORD_KEY]
    whole = dedupe_deliveries(raw.join(bounded_broadcast(unsettled), same, "left_semi"))
    return settled.unionByName(whole.select(*settled.columns))


def with_month(df: DataFrame, name: str = "monthYear") -> DataFrame:
    """Adds the file month token taken from ``source_file``."""
    return df.withColumn(name, C.file_month("source_file"))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Record keys on two or more rows, with the row count and the number of distinct rows
    (all columns compared, null equal to null).

    Rows are brought together by record key once. Both groupings, of whole rows and of keys, then
    run in place, and a task holds only the distinct rows of its share.
    """
    per_row = raw.repartition(*RECORD_KEY).groupBy(*[F.col(f"`{c}`") for c in raw.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(*RECORD_KEY)
            .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1))
