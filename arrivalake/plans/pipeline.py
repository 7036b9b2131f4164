"""Monthly pipeline: build the star schema for file months, check the stored tables,
backfill ranges of months, store bucketed fact tables and merge late corrections.

All jobs are idempotent: monthly tables are replaced per month (dynamic partition
overwrite), snapshot tables are replaced whole, so a rerun or a retried task changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrivalake import schemas
from arrivalake.functions import columns as C
from arrivalake.operators import facts
from arrivalake.operators.dimensions import WEATHER_AFTER
from arrivalake.operators.reports import file_months
from arrivalake.plans.star import Star, for_months, require_raw_schemas, store_star
from arrivalake.sources.raw import RawTables
from arrivalake.sources.sinks import path_exists, write_bucketed
from arrivalake.sources.upsert import finish_replacement, replace_partitions

CHECK_SCHEMA = "table_name string, n_columns int, n_rows bigint, status string"


def check_tables(spark: SparkSession, lake: str, month: str) -> DataFrame:
    """For each of the ten stored tables: column count, row count (monthly tables for
    ``month`` only) and status 'ok', 'empty' or 'unreadable'. An unreadable table does not
    stop the other checks. Each count is one distributed aggregation; only ten numbers
    reach the driver."""
    rows = []
    for name, _, monthly in schemas.STORED_TABLES:
        path = f"{lake}/{name}"
        try:
            df = spark.read.parquet(path)
            n_cols = len(df.columns)
            if monthly:
                df = df.where(F.col("monthYear") == month)
            n = df.agg(F.count(F.lit(1))).first()[0]
            rows.append((name, n_cols, n, "ok" if n > 0 else "empty"))
        except (PySparkException, Py4JJavaError):  # a missing table, or files that can't be read
            rows.append((name, None, None, "unreadable"))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


@dataclass
class Expectations:
    """Expected aggregates of the analytics tables: the mean temperature of ``state`` (rounded to
    two places, halves to even) and the youngest and oldest age from ``country`` in ``month``."""
    state: str
    month: str
    country: str
    avg_temperature: float | None
    min_age: float | None
    max_age: float | None
    tolerance: float = 0.01


def check_expectations(analytics_airport: DataFrame, analytics_immigration: DataFrame,
                       exp: Expectations) -> DataFrame:
    """(name, expected, actual, passed): actual is null when no row matches, and passed is
    true only for a non-null actual within the tolerance."""
    temp = analytics_airport.agg(
        C.round_half_even(F.avg(F.when(F.col("state") == exp.state, F.col("avg_temp"))), 2).alias("a"))
    sel = (F.col("monthYear") == exp.month) & (F.col("from_country") == exp.country)
    ages = analytics_immigration.where(F.col("monthYear") == exp.month).agg(
        F.min(F.when(sel, F.col("age"))).cast("double").alias("lo"),
        F.max(F.when(sel, F.col("age"))).cast("double").alias("hi"))
    def rows(agg: DataFrame, items: list[tuple[str, float | None, str]]) -> DataFrame:
        return agg.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("name"), F.lit(e).cast("double").alias("expected"), F.col(c).alias("actual"))
            for n, e, c in items])))

    report = (rows(temp, [("avg_temperature", exp.avg_temperature, "a")])
              .unionByName(rows(ages, [("min_age", exp.min_age, "lo"), ("max_age", exp.max_age, "hi")])))
    passed = F.coalesce(F.round(F.abs(F.col("actual") - F.col("expected")), 6) <= F.lit(exp.tolerance), F.lit(False))
    return report.withColumn("passed", passed)


def enforce(report: DataFrame, what: str) -> None:
    """Raises when any row of a check report failed."""
    if "passed" in report.columns:
        bad = report.where(~F.col("passed")).select("name").collect()
    else:
        bad = report.where(F.col("status") != "ok").select("table_name").collect()
    if bad:
        raise RuntimeError(f"{what} failed: {[r[0] for r in bad]}")


def reconciled_expectations(raw: RawTables, state: str, month: str, country: str) -> Expectations:
    """Expected values recomputed straight from the raw tables, by a join path independent of
    the star-schema builders, so the check reconciles the stored analytics with their inputs."""
    airports = (raw.airports().where(F.col("iso_country") == "US")
                .select(C.region_state("iso_region").alias("code"), F.col("municipality").alias("City")))
    names = raw.state_codes().where(F.col("state") == state).select("code")
    readings = (raw.temperatures().where((F.col("dt") > F.lit(WEATHER_AFTER))
                                         & F.col("AverageTemperature").isNotNull()
                                         & (F.col("Country") == "United States"))
                .select("City", "AverageTemperature"))
    temp = (airports.join(names, "code").join(readings, "City")
            .agg(C.round_half_even(F.avg("AverageTemperature"), 2)).first()[0])
    arr = raw.arrivals_of([month])
    covered = (raw.demographics().where(F.col("city").isNotNull() & F.col("state_code").isNotNull())
               .select(F.col("state_code").alias("i94addr")).distinct())
    label = raw.country_codes().where(F.col("country") == country).select(F.col("code").cast("int").alias("_c"))
    persons = (arr.select(C.to_int("cicid").alias("_id"), C.to_int("i94res").alias("_c"), C.to_int("i94bir").alias("age"))
               .join(label, "_c"))
    trips = arr.select(C.to_int("cicid").alias("_id"), "i94addr").join(covered, "i94addr")
    lo, hi = persons.join(trips, "_id").agg(F.min("age"), F.max("age")).first()
    return Expectations(state, month, country, temp, lo, hi)


def default_expectations(raw: RawTables, month: str, stored: dict[str, DataFrame] | None = None) -> Expectations:
    """Parameters from the data: the state with most airport-weather pairs and the commonest
    labelled origin country of the month (ties by name), with reconciled expected values.
    Analytics tables in ``stored`` are read instead of built anew."""
    star = Star(raw, [month], for_months(stored or {}, [month]))
    top_state = (star.analytics_airport.where(F.col("state").isNotNull()).groupBy("state").count()
                 .orderBy(F.desc("count"), "state").limit(1).collect())
    top_country = (star.analytics_immigration.where(F.col("from_country").isNotNull())
                   .groupBy("from_country").count().orderBy(F.desc("count"), "from_country").limit(1).collect())
    state = top_state[0][0] if top_state else ""
    country = top_country[0][0] if top_country else ""
    return reconciled_expectations(raw, state, month, country)


def monthly_refresh(spark: SparkSession, raw: RawTables, lake: str, month: str,
                    expectations: Expectations | None = None) -> DataFrame:
    """Check the raw schemas, rebuild the six snapshot tables, replace ``month`` in the three
    monthly tables, then run the table and expectation checks and fail if any fails.
    Returns the table check report."""
    require_raw_schemas(spark, raw)
    stored = store_star(spark, raw, lake, months=[month])
    report = check_tables(spark, lake, month)
    enforce(report, "table check")
    exp = expectations or default_expectations(raw, month, stored)
    enforce(check_expectations(stored["analytics_airport"], stored["analytics_immigration"], exp),
            "expectation check")
    return report


def month_number(token: str) -> int | None:
    """Months since year 0 of a token like 'apr16'; None when it names no month."""
    try:
        d = dt.datetime.strptime(token.title(), "%b%y")
    except ValueError:
        return None
    return d.year * 12 + d.month


def months_between(present: list[str], first: str, last: str) -> list[str]:
    """Present month tokens from ``first`` to ``last`` inclusive, in calendar order; tokens that
    name no month are left out."""
    lo, hi = month_number(first), month_number(last)
    if lo is None or hi is None:
        raise ValueError(f"not a month: {first if lo is None else last!r}")
    return [m for m in present if (n := month_number(m)) is not None and lo <= n <= hi]


def backfill_months(spark: SparkSession, raw: RawTables, lake: str, first: str = "jan16",
                    last: str = "dec16") -> DataFrame:
    """Load a range of file months in one job: immigrant, immigration and analytics_immigration
    for every month in range with input, replacing only those months. Returns the stored row
    count per (table_name, monthYear)."""
    require_raw_schemas(spark, raw)
    months = months_between(file_months(raw.arrivals()), first, last)
    names = ["immigrant", "immigration", "analytics_immigration"]
    if months:
        store_star(spark, raw, lake, months=months, names=names)
    parts = []
    for name in names:
        if not path_exists(spark, f"{lake}/{name}"):
            continue
        parts.append(spark.read.parquet(f"{lake}/{name}").where(F.col("monthYear").isin(months))
                     .groupBy("monthYear").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "monthYear", "n_rows"))
    out = spark.createDataFrame([], "table_name string, monthYear string, n_rows bigint")
    for p in parts:
        out = out.unionByName(p)
    return out


# ---- bucketed fact tables ---------------------------------------------------------------

def bucket_fact_tables(spark: SparkSession, raw: RawTables, lake: str, n_buckets: int | None = None,
                       prefix: str = "arrivalake") -> DataFrame:
    """Save immigrant and immigration as catalog tables bucketed and sorted by cicid with the
    same bucket count, and rejoin them on (monthYear, cicid) without shuffling either side.
    By default a bucket holds about a million rows. The rejoin is planned in a session of its
    own, so the caller's options stay as they are.

    The join keys include monthYear, which is not a bucket column; allowing co-partitioning
    on a subset of the join keys lets the planner use the cicid buckets directly.
    """
    arrivals = raw.arrivals()
    n_buckets = n_buckets or max(16, arrivals.count() // 1_000_000)
    person, trip = f"{prefix}_immigrant_bucketed", f"{prefix}_immigration_bucketed"
    write_bucketed(facts.build_immigrant(arrivals), person, "cicid", n_buckets, path=f"{lake}/{person}")
    write_bucketed(facts.build_immigration(arrivals), trip, "cicid", n_buckets, path=f"{lake}/{trip}")
    own = spark.newSession()
    own.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    own.conf.set("spark.sql.sources.bucketing.enabled", "true")
    p = own.table(person).select("monthYear", "cicid", "age", "gender")
    t = own.table(trip).select(F.col("monthYear").alias("_m"), F.col("cicid").alias("_id"),
                                 "admnum", "state_code", "arrival_date")
    # a sort-merge join over the buckets: broadcasting would ship one table instead
    joined = p.hint("merge").join(t, (p["cicid"] == t["_id"]) & (p["monthYear"] == t["_m"]))
    return joined.select("monthYear", "cicid", "age", "gender", "admnum", "state_code", "arrival_date")


# ---- late corrections -------------------------------------------------------------------

MERGED_COLUMNS = [f.name for f in schemas.IMMIGRATION.fields if f.name != "monthYear"] + ["file_date", "monthYear"]


RAW_PREFIX = "_r_"


def _winner(rows: DataFrame) -> DataFrame:
    """The current version per (monthYear, cicid) under the delivery dedupe preference,
    compared on the raw values carried with each stored row. Rows are brought together by key
    first, so that no task sorts its whole input."""
    from arrivalake.operators.records import descending_text
    raw_cols = [RAW_PREFIX + c for c in schemas.I94_ARRIVALS.fieldNames()]
    others = [c for c in rows.columns if c not in raw_cols and c != "monthYear"]
    d = F.col(RAW_PREFIX + "dtadfile")
    key = F.struct(d.isNull().alias("_dnull"), descending_text(d).alias("_ddesc"),
                   *[F.col(c).alias(f"r{i}") for i, c in enumerate(raw_cols)],
                   *[F.col(c).alias(f"o{i}") for i, c in enumerate(others)])
    record = ["monthYear", RAW_PREFIX + "cicid"]
    best = rows.repartition(*record).groupBy(*record).agg(F.min(key).alias("_v"))
    picked = ([F.col(f"_v.r{i}").alias(c) for i, c in enumerate(raw_cols)]
              + [F.col(f"_v.o{i}").alias(c) for i, c in enumerate(others)])
    return best.select(*picked, "monthYear").select(*rows.columns)


def _as_versions(batch: DataFrame) -> DataFrame:
    """Arriving raw rows as trip rows carrying their raw values for later comparisons."""
    df = facts.select_months(batch, None)
    raw_cols = schemas.I94_ARRIVALS.fieldNames()
    return df.select(*facts.trip_columns()[:-1], C.compact_date("dtadfile", "yyyyMMdd").alias("file_date"),
                     *[F.col(f"`{c}`").alias(RAW_PREFIX + c) for c in raw_cols], "monthYear")


def merge_corrections(spark: SparkSession, table: str, batch: DataFrame) -> None:
    """Upsert a batch of raw record versions into the stored trip table at ``table``.

    Only the months the batch touches are read (partition filter) and rewritten (dynamic
    partition overwrite). A key is inserted when new and replaced only by a version that
    wins the dedupe preference, so the order and repetition of batches do not matter.
    A merge that was stopped while it replaced months is finished first.
    """
    finish_replacement(spark, table, "monthYear")
    incoming = _as_versions(batch)
    months = [r[0] for r in incoming.select("monthYear").distinct().collect()]
    if not months:
        return
    combined = incoming
    if path_exists(spark, table):
        current = spark.read.parquet(table).where(F.col("monthYear").isin(months))
        combined = current.select(*incoming.columns).unionByName(incoming)
    replace_partitions(_winner(combined), table, "monthYear")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged trip table with its public columns."""
    return spark.read.parquet(table).select(*MERGED_COLUMNS)


def merge_by_month(spark: SparkSession, raw: RawTables, table: str) -> DataFrame:
    """Merge the raw arrivals of all monthly deliveries into the trip table, which is kept by month.

    Deliveries of different months share no key, so one merge takes them all and reads the arrivals once.
    """
    merge_corrections(spark, table, raw.arrivals().where(C.file_month("source_file").isNotNull()))
    return read_merged(spark, table)

