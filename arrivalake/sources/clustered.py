"""A table stored for many readers: rows that are looked up together lie in few files.

Files follow a space-filling curve over several columns, so a filter on any one of them meets a
small share of the files. An index beside the table names the files that hold each value, and the
files carry Bloom filters of an id column, so a lookup by id skips most row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.operators.marts import bounded_broadcast
from arrivalake.sources.sinks import stored, write_snapshot

#: Bits of each column's place on the curve.
BITS = 10


def _places(df: DataFrame, column: str) -> DataFrame:
    """Each value of a column with its place among all rows in order of the value, as a number of ``BITS`` bits.

    Values are counted first, so frequent values lie as far apart as their rows need.
    """
    counts = df.groupBy(F.col(column).alias(f"_{column}")).agg(F.count("*").alias("n"))
    order = Window.orderBy(f"_{column}")  # one row per value: ports, states or days
    middle = (F.sum("n").over(order) - F.col("n") / 2) / F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select(f"_{column}", F.least(F.floor(middle * (1 << BITS)), F.lit((1 << BITS) - 1)).alias(f"_place_{column}"))


def _curve(columns: list[str]) -> Column:
    """The bits of all places taken in turn, highest first."""
    out = F.lit(0).cast("bigint")
    for bit in reversed(range(BITS)):
        for c in columns:
            out = F.shiftleft(out, 1) + F.shiftright(f"_place_{c}", bit).bitwiseAND(F.lit(1))
    return out


def write_clustered(df: DataFrame, folder: str, columns: list[str], id_column: str, rows_per_file: int = 1_000_000, least_files: int = 64) -> None:
    """Replace the table under ``folder`` by ``df``, clustered by ``columns``, with its index of values.

    The columns are ones with few values for the number of rows, such as codes and days.
    """
    spark = df.sparkSession
    df = stored(df)  # read once per column and once to write
    files = max(least_files, -(-df.count() // rows_per_file))
    placed = df
    for c in columns:
        placed = placed.join(bounded_broadcast(_places(df, c)), F.col(c).eqNullSafe(F.col(f"_{c}")), "left").drop(f"_{c}")
    ordered = placed.withColumn("_curve", _curve(columns)).repartitionByRange(files, "_curve", F.xxhash64(id_column)).sortWithinPartitions("_curve")
    (ordered.select(*df.columns).write.mode("overwrite").option(f"parquet.bloom.filter.enabled#{id_column}", "true")
     .option(f"parquet.bloom.filter.expected.ndv#{id_column}", str(rows_per_file)).option("parquet.bloom.filter.adaptive.enabled", "true").parquet(f"{folder}/rows"))
    written = spark.read.parquet(f"{folder}/rows")
    values = F.array(*[F.struct(F.lit(c).alias("filter"), _text(df, c).alias("value")) for c in columns])
    index = written.select(F.explode(values).alias("v"), F.col("_metadata.file_name").alias("file")).where("v.value is not null")
    write_snapshot(index.groupBy("v.filter", "v.value", "file").agg(F.count("*").alias("n_rows")), f"{folder}/index")


def _text(df: DataFrame, column: str) -> Column:
    return F.date_format(column, "yyyy-MM-dd") if df.schema[column].dataType.typeName() in ("date", "timestamp", "timestamp_ntz") else F.col(column).cast("string")


def read_value(spark: SparkSession, folder: str, column: str, value: str) -> DataFrame:
    """The rows with one value of a clustered column, from the files that hold it. Days are written yyyy-MM-dd."""
    index = spark.read.parquet(f"{folder}/index").where((F.col("filter") == column) & (F.col("value") == value))
    files = [f"{folder}/rows/{r['file']}" for r in index.select("file").collect()]
    whole = spark.read.parquet(f"{folder}/rows")
    return (spark.read.schema(whole.schema).parquet(*files) if files else whole.limit(0)).where(_text(whole, column) == value)


def lookup_costs(spark: SparkSession, folder: str) -> DataFrame:
    """For each value of the clustered columns its rows, the files a reader opens for them, and the files there are."""
    total = spark.read.parquet(f"{folder}/rows").select(F.col("_metadata.file_name").alias("file")).distinct().count()
    index = spark.read.parquet(f"{folder}/index").groupBy("filter", "value")
    return index.agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_files"), F.lit(total).cast("bigint").alias("n_files_total"))
