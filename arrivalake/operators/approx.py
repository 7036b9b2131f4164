"""Approximate and sampled views of arrival rows: distinct travellers, age quantiles,
heavy-hitter ports and a reproducible sample. All are single aggregations with mergeable
per-partition sketches (HyperLogLog++, quantile summaries) or per-row Bernoulli draws."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalake.functions import columns as C


def approx_distinct_travellers_by_port(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct admission numbers per port, HyperLogLog++ with relative standard deviation ``rsd``."""
    return (raw.groupBy(F.col("i94port").alias("port"))
            .agg(F.approx_count_distinct("admnum", rsd).cast("double").alias("est_travellers")))


def approx_age_quantiles_by_country(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Age quartiles per country of residence; rank error at most 1/``accuracy``."""
    ages = raw.where(F.col("i94bir").isNotNull() & ~F.isnan("i94bir"))
    q = F.percentile_approx("i94bir", [0.25, 0.5, 0.75], accuracy)
    return (ages.groupBy(C.to_int("i94res").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("n_ages"), q.alias("_q"))
            .select("country_code", "n_ages", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def top_ports(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ports holding at least ``min_share`` of all rows, with their row counts.

    Counting per port is a partial aggregation (one row per port and map task), cheaper
    than a sketch and exact; the share threshold is applied to the aggregated counts.
    """
    counts = raw.groupBy(F.col("i94port").alias("port")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("n") >= F.col("_total") * min_share)
            .select("port", F.col("n").cast("double").alias("est_rows")))


def stratified_sample_by_month(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling, the same
    rate in every month). ``raw`` is read from files: a row's draw is a hash of its file, its place
    there and the seed, so the same files give the same sample however they are split into tasks."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return raw.where(draw < int(fraction * (1 << 40))).withColumn("monthYear", C.file_month("source_file"))
