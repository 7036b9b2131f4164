"""Different travellers per destination state over any period of months, from small stored summaries.

Each state and month keeps a sketch of its admission numbers. Sketches of several months merge into
one without counting anybody twice, so a period is answered without the arrival records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalake.functions import columns as C

#: Two to this power registers in a sketch: 16 kB at most, and a standard error of 0.8%.
REGISTERS = 14


def monthly_summaries(arrivals: DataFrame) -> DataFrame:
    """One sketch of the admission numbers per state code and file month. Repeated rows don't change it."""
    number = F.when(F.col("admnum").isNotNull(), F.xxhash64("admnum"))
    return (arrivals.groupBy(F.col("i94addr").alias("state_code"), C.file_month("source_file").alias("monthYear"))
            .agg(F.hll_sketch_agg(number, REGISTERS).alias("travellers")).where("monthYear is not null"))


def distinct_travellers(summaries: DataFrame, months: list[str]) -> DataFrame:
    """Estimated different travellers per state over some months, from stored summaries."""
    chosen = summaries.where(F.col("monthYear").isin(months)).groupBy("state_code")
    return chosen.agg(F.hll_sketch_estimate(F.hll_union_agg("travellers")).cast("double").alias("est_travellers"))


def travellers_by_period(summaries: DataFrame, months: list[str]) -> DataFrame:
    """The same for every period between two of ``months``, which are in calendar order.

    For each first month the sketches are merged one month after the other, so a longer period
    takes one more merge and no new pass.
    """
    place = F.array_position(F.lit(months), F.col("monthYear")).cast("int")
    merged = summaries.select("state_code", place.alias("month"), "travellers")
    merged = merged.select("state_code", F.explode(F.sequence(F.lit(1), "month")).alias("first"), "month", "travellers")
    order = Window.partitionBy("state_code", "first").orderBy("month")
    until = F.coalesce(F.lead("month").over(order) - 1, F.lit(len(months)))  # months without rows add nobody
    so_far = merged.select("state_code", "first", "month", until.alias("until"), F.hll_sketch_estimate(F.hll_union_agg("travellers").over(order)).alias("n"))
    token = lambda i: F.element_at(F.lit(months), i)
    return (so_far.withColumn("last", F.explode(F.sequence("month", "until")))
            .select("state_code", token(F.col("first")).alias("first_month"), token(F.col("last")).alias("last_month"), F.col("n").cast("double").alias("est_travellers")))
