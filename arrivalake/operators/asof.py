"""As-of join: each row with the latest row of another table that was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, on: list[str], left_day: str, right_day: str, columns: list[str], span: int = 3650) -> DataFrame:
    """``left`` with ``columns`` of the latest ``right`` row of equal keys whose day isn't after its own.

    Both sides are read in one ordered pass per key and span of days, so a key with very many rows
    is spread over several tasks; each span starts with the latest row of the spans before it. Of
    several right rows of one day the one with the greatest values counts. Rows of ``left`` without a
    match stay with nulls; null keys and days match nothing.
    """
    known = right.where(" and ".join(f"`{c}` is not null" for c in [*on, right_day]))
    found = F.struct(F.col(right_day).alias("_day"), *columns)
    part = lambda day: F.floor(F.unix_date(day) / span).alias("_span")
    known = known.select(*on, part(right_day), F.col(right_day).alias("_at"), found.alias("_found"))
    asking = left.select(*on, part(left_day), F.col(left_day).alias("_at"), F.struct(*left.columns).alias("_row"))

    spans = known.groupBy(*on, "_span").agg(F.max("_found").alias("_found"))
    spans = spans.unionByName(asking.select(*on, "_span").distinct(), allowMissingColumns=True).groupBy(*on, "_span").agg(F.max("_found").alias("_found"))
    before = Window.partitionBy(*on).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(*on, "_span", F.last("_found", ignorenulls=True).over(before).alias("_found"))

    rows = carried.unionByName(known, allowMissingColumns=True).unionByName(asking, allowMissingColumns=True)
    order = Window.partitionBy(*on, "_span").orderBy("_at", F.col("_row").isNotNull(), "_found").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.when(F.col("_at").isNotNull(), F.last("_found", ignorenulls=True).over(order))
    return rows.withColumn("_latest", latest).where("_row is not null").select("_row.*", *[F.col(f"_latest.{c}").alias(c) for c in columns])
