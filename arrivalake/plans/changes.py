"""Bring the stored monthly tables up to date with only the records that changed since the last run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.operators.records import RECORD_KEY, version_rank_key, with_month
from arrivalake.plans.star import Star, read_stored, store_star
from arrivalake.sources.raw import RawTables
from arrivalake.sources.sinks import create_marker, path_exists, stored, write_months

MONTHLY_TABLES = ["immigrant", "immigration", "analytics_immigration"]


def filed_by(last_run: str) -> Column:
    """Rows that were delivered up to the filing day ``last_run``; rows without a filing day always were."""
    return F.col("dtadfile").isNull() | (F.col("dtadfile") <= last_run)


def record_versions(arrivals: DataFrame, last_run: str) -> DataFrame:
    """Every record with its current version ``new``, and how it changed since ``last_run``.

    Both versions come out of one aggregation, so stored and new records are never joined.
    ``change`` is 'new', 'corrected' or null; ``changed_columns`` names what a correction changed.
    ``old`` is the version that was current at ``last_run``, kept only where it was corrected.
    """
    columns, rank = arrivals.columns, version_rank_key(arrivals)
    versions = arrivals.repartition(*RECORD_KEY).groupBy(*RECORD_KEY).agg(F.min(F.when(filed_by(last_run), rank)).alias("old"), F.min(rank).alias("new"))
    names = sorted(range(len(columns)), key=lambda i: columns[i].encode())
    differing = F.filter(F.array(*[F.when(~F.col(f"old.c{i}").eqNullSafe(F.col(f"new.c{i}")), F.lit(columns[i])) for i in names]), lambda x: x.isNotNull())
    changes = versions.withColumn("changed_columns", F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(differing))
    corrected = F.size("changed_columns") > 0

    def row(version: str) -> Column:
        return F.struct(*[F.col(f"{version}.c{i}").alias(c) for i, c in enumerate(columns)])

    return changes.select(*RECORD_KEY, F.when(F.col("old").isNull(), "new").when(corrected, "corrected").alias("change"), "changed_columns",
                          F.when(F.col("old").isNotNull() & corrected, row("old")).alias("old"), row("new").alias("new"))


def month_digests(table: DataFrame) -> dict[str, tuple]:
    """Rows and sum of row hashes of each month; equal for equal rows in any order."""
    rows = table.groupBy("monthYear").agg(F.count("*").alias("n"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).alias("h")).collect()
    return {r["monthYear"]: (r["n"], r["h"]) for r in rows}


def build_as_of(spark: SparkSession, raw: RawTables, lake: str, last_run: str, versions: DataFrame | None = None) -> None:
    """Store the three monthly tables over the records that were current at ``last_run``, and mark them as complete.

    ``versions`` are the stored ``record_versions``, where the caller has them.
    """
    if versions is None:
        versions = stored(record_versions(raw.arrivals(), last_run))
    before = versions.where("change is null or change = 'corrected'").select(F.coalesce("old", "new").alias("row")).select("row.*")
    store_star(spark, RawTables(spark, raw.root, overrides={"i94_arrivals": before}), lake, names=MONTHLY_TABLES)
    create_marker(spark, f"{lake}/_built")


def apply_changes(spark: SparkSession, raw: RawTables, lake: str, last_run: str) -> DataFrame:
    """Rewrite the months of the three monthly tables whose records changed since ``last_run``; return the changes.

    The versions of all records are stored once, and every later step reads them. Tables that aren't
    stored yet are first built as they were at ``last_run``. A month is rewritten
    only where its stored rows differ from those it should have, so months without changes stay as
    they are, a second run writes nothing, and a stopped run is finished by repeating it.
    """
    versions = stored(record_versions(raw.arrivals(), last_run))
    if not path_exists(spark, f"{lake}/_built"):
        build_as_of(spark, raw, lake, last_run, versions)
    changes = versions.where("change is not null").select(*RECORD_KEY, "change", "changed_columns")
    months = sorted(r[0] for r in changes.select(C.file_month("source_file")).distinct().collect() if r[0])
    if months:
        touched = with_month(versions).where(F.col("monthYear").isin(months)).select("new.*")
        current = RawTables(spark, raw.root, overrides={"i94_arrivals": touched})
        done: dict[str, DataFrame] = {}
        for name in MONTHLY_TABLES:
            wanted = stored(Star(current, months, done).table(name))
            done[name] = wanted
            present = month_digests(read_stored(spark, lake, name).where(F.col("monthYear").isin(months)).select(*wanted.columns))
            new = month_digests(wanted)
            behind = [m for m in months if present.get(m) != new.get(m)]
            if behind:
                write_months(wanted.where(F.col("monthYear").isin(behind)), f"{lake}/{name}", months=behind)
    return changes
