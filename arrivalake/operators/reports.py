"""Reports over arrival records (the current version of each record unless stated).

Every report is a grouped aggregation or a window over pre-aggregated counts: hot ports,
states or countries are reduced by partial aggregation before any shuffle, and windows
only ever see one row per group and period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.session import checkpoint_dir



def _n():
    return F.count(F.lit(1))


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("monthYear", C.file_month("source_file"))


def late_arrivals_report(records: DataFrame) -> DataFrame:
    """Per file month, records arriving before the month's first day or after its last day."""
    df = _month(records).select("monthYear", C.sas_day("arrdate").alias("day"))
    first = C.month_start("monthYear")
    last = F.last_day(first)
    before = F.col("day") < first
    return (df.groupBy("monthYear").agg(
        _n().alias("n_records"),
        F.count_if(before).alias("n_before_month"),
        F.count_if(F.col("day") > last).alias("n_after_month"),
        F.max(F.when(before, F.datediff(first, F.col("day")))).alias("max_days_before")))


def repeat_visitors(records: DataFrame) -> DataFrame:
    """Travellers (admission numbers) with records in two or more file months."""
    df = _month(records).select(C.to_long("admnum").alias("admnum"), "monthYear",
                                C.sas_day("arrdate").alias("day"))
    return (df.groupBy("admnum").agg(
        F.count_distinct("monthYear").cast("int").alias("n_months"), _n().alias("n_records"),
        F.min("day").alias("first_arrival"), F.max("day").alias("last_arrival"))
        .where(F.col("n_months") >= 2))


def traveller_trip_history(records: DataFrame, bucket_size: int = 1024) -> DataFrame:
    """Each traveller's records numbered in arrival order, with days since the previous trip.

    Ranking is done in two levels so that no traveller's rows need one task, however many
    there are. Rows are cut into buckets that follow the sort order (arrival day, then file
    month, then ranges of ``bucket_size`` record numbers), so a bucket holds at most
    ``bucket_size`` rows. A window over the per-bucket counts (one row per bucket) gives
    each bucket's offset and the previous bucket's day; a window within each bucket numbers
    its rows. Both need the trips, so their few columns are checkpointed and ``records`` is computed once.
    """
    checkpoint_dir(records.sparkSession)
    big = 2 ** 31 - 1
    df = (_month(records)
          .select(C.to_long("admnum").alias("admnum"), "monthYear", C.to_int("cicid").alias("cicid"),
                  C.sas_day("arrdate").alias("arrival_day"), C.month_index("monthYear").alias("_mi")).checkpoint()
          .withColumn("_bd", F.coalesce(F.unix_date("arrival_day"), F.lit(big)))
          .withColumn("_bm", F.coalesce(F.col("_mi"), F.lit(big)))
          .withColumn("_bc", F.floor(F.col("cicid") / bucket_size)))
    bucket = ["admnum", "_bd", "_bm", "_bc"]
    per_bucket = df.groupBy(*bucket).agg(_n().alias("_n"), F.max("arrival_day").alias("_last_day"))
    wb = Window.partitionBy("admnum").orderBy("_bd", "_bm", F.col("_bc").asc_nulls_last())
    offsets = (per_bucket
               .withColumn("_offset", F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_prev_day", F.lag("_last_day").over(wb))
               .select(*bucket, "_offset", "_prev_day"))
    w = Window.partitionBy(*bucket).orderBy(F.col("cicid").asc_nulls_last())
    rn = F.row_number().over(w)
    prev = F.when(rn == 1, F.col("_prev_day")).otherwise(F.lag("arrival_day").over(w))
    joined = df.join(offsets, [df[k].eqNullSafe(offsets[k]) for k in bucket]).drop(*[offsets[k] for k in bucket])
    return joined.select("admnum", "monthYear", "cicid", "arrival_day",
                         (F.col("_offset") + rn).cast("int").alias("trip_no"),
                         F.datediff(F.col("arrival_day"), prev).alias("days_since_previous"))


def port_daily_counts(records: DataFrame) -> DataFrame:
    """Records per port and arrival day (rows with an arrival day only)."""
    return (records.where(F.col("arrdate").isNotNull())
            .select(F.col("i94port").alias("port"), C.sas_day("arrdate").alias("day"))
            .where(F.col("day").isNotNull())
            .groupBy("port", "day").agg(_n().alias("n_records")))


def port_daily_rolling_avg(records: DataFrame) -> DataFrame:
    """Daily records per port with a trailing seven-calendar-day total (a range frame over
    day numbers, so days without records count zero)."""
    daily = port_daily_counts(records).withColumn("_d", F.unix_date("day"))
    w = Window.partitionBy("port").orderBy("_d").rangeBetween(-6, 0)
    return (daily.withColumn("rolling_7d", F.sum("n_records").over(w))
            .withColumn("rolling_avg", F.col("rolling_7d") / 7.0)
            .select("port", "day", "n_records", "rolling_7d", "rolling_avg"))


def _country(df: DataFrame) -> DataFrame:
    return df.withColumn("country_code", C.to_int("i94res"))


def country_rank_by_month(records: DataFrame) -> DataFrame:
    """Countries of residence ranked by records within each month (dense rank)."""
    counts = _country(_month(records)).groupBy("monthYear", "country_code").agg(_n().alias("n_records"))
    w = Window.partitionBy("monthYear").orderBy(F.col("n_records").desc())
    return counts.withColumn("rank", F.dense_rank().over(w))


def file_months(raw: DataFrame) -> list[str]:
    """The file month tokens present, in calendar order.

    Only the ``source_file`` column is scanned and reduced with a partial distinct; the
    result is one token per monthly file, a list bounded by the number of deliveries.
    """
    rows = (raw.select(C.file_month("source_file").alias("m")).where("m is not null").distinct()
            .select("m", C.month_index("m").alias("i")).collect())
    return [r["m"] for r in sorted(rows, key=lambda r: (r["i"] is None, r["i"], r["m"] or ""))]


def state_month_over_month(records: DataFrame, months: list[str]) -> DataFrame:
    """Records per destination state and month for every state and every present month
    (``months``, in calendar order), with change from the previous month and a running total.

    Each state's row is expanded to all months with an array literal of the month list,
    so the state-by-month grid needs no join; the window runs per state over its months.
    """
    counts = _month(records).groupBy(F.col("i94addr").alias("state_code"), "monthYear").agg(_n().alias("n"))
    order = F.array(*[F.struct(F.lit(i).alias("_mi"), F.lit(m).alias("monthYear")) for i, m in enumerate(months)])
    grid = (counts.select("state_code").distinct()
            .select("state_code", F.inline(order)))
    g, c = grid.alias("g"), counts.alias("c")
    on = F.col("g.state_code").eqNullSafe(F.col("c.state_code")) & (F.col("g.monthYear") == F.col("c.monthYear"))
    full = (g.join(c, on, "left")
            .select("g.state_code", "g.monthYear", "g._mi",
                    F.coalesce(F.col("c.n"), F.lit(0)).cast("bigint").alias("n_records")))
    w = Window.partitionBy("state_code").orderBy("_mi")
    return (full.withColumn("prev_n", F.lag("n_records").over(w))
            .withColumn("change", F.col("n_records") - F.col("prev_n"))
            .withColumn("pct_change", F.when(F.col("prev_n") != 0, F.col("change") / F.col("prev_n")))
            .withColumn("ytd", F.sum("n_records").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .select("state_code", "monthYear", "n_records", "prev_n", "change", "pct_change", "ytd"))


def arrivals_rollup(records: DataFrame) -> DataFrame:
    """Record counts by (month, state, visa class), (month, state), month and in total."""
    df = _month(records).select("monthYear", F.col("i94addr").alias("state_code"), "visatype")
    out = (df.rollup("monthYear", "state_code", "visatype")
           .agg(_n().alias("n_records"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return out.select(level.cast("int").alias("level"), "monthYear", "state_code", "visatype", "n_records")


def visa_pivot_by_month(records: DataFrame) -> DataFrame:
    """One row per month with record counts per visa category as columns."""
    v = F.col("i94visa")
    return (_month(records).groupBy("monthYear").agg(
        F.count_if(v == 1).alias("business"), F.count_if(v == 2).alias("pleasure"),
        F.count_if(v == 3).alias("student"),
        F.count_if(v.isNull() | ~v.isin(1, 2, 3)).alias("other"), _n().alias("total")))


def arrivals_per_capita_by_state(records: DataFrame, raw_demographics: DataFrame) -> DataFrame:
    """Records per 100,000 residents for states with demographics, each city counted once."""
    cities = (raw_demographics.where(F.col("city").isNotNull() & F.col("state_code").isNotNull())
              .groupBy("state_code", "city").agg(F.max("total_population").alias("pop"))
              .where(F.col("pop").isNotNull()))
    population = cities.groupBy("state_code").agg(F.sum("pop").cast("bigint").alias("population"))
    counts = records.groupBy(F.col("i94addr").alias("state_code")).agg(_n().alias("n"))
    return (population.join(counts, "state_code", "left")
            .select("state_code", "population",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_records"))
            .withColumn("per_100k", F.col("n_records") * 100000.0 / F.col("population")))


def top_share(counts: DataFrame, group: str, item: str, k: int = 3) -> DataFrame:
    """Top k items per group by n_records (ties by item text), with the item's share of the group."""
    w = Window.partitionBy(group)
    wr = Window.partitionBy(group).orderBy(F.col("n_records").desc(), F.col(item).asc())
    return (counts.withColumn("share", F.col("n_records") / F.sum("n_records").over(w))
            .withColumn("rank", F.row_number().over(wr))
            .where(F.col("rank") <= k))


def airline_port_share(records: DataFrame) -> DataFrame:
    """Top three airlines per port by records, with each airline's share of the port."""
    counts = (records.where(F.col("airline").isNotNull())
              .groupBy(F.col("i94port").alias("port"), "airline").agg(_n().alias("n_records")))
    return top_share(counts, "port", "airline")


def visa_post_by_country(records: DataFrame) -> DataFrame:
    """Top three visa posts per country of residence by records, with their share."""
    counts = (_country(records).where(F.col("visapost").isNotNull())
              .groupBy("country_code", "visapost").agg(_n().alias("n_records")))
    return top_share(counts, "country_code", "visapost")


def arrival_mode_share(records: DataFrame) -> DataFrame:
    """Share of each arrival mode among the records of each file month."""
    df = _month(records).withColumn("mode", C.code_label("i94mode", C.ARRIVAL_MODES, "Unknown"))
    counts = df.groupBy("monthYear", "mode").agg(_n().alias("n_records"))
    return counts.withColumn("share", F.col("n_records") / F.sum("n_records").over(Window.partitionBy("monthYear")))


def visa_mix_by_state(records: DataFrame) -> DataFrame:
    """Share of each visa category among the records of each destination state."""
    df = records.select(F.col("i94addr").alias("state_code"),
                        C.code_label("i94visa", C.VISA_CATEGORIES, "Other").alias("visa_category"))
    counts = df.groupBy("state_code", "visa_category").agg(_n().alias("n_records"))
    return counts.withColumn("share", F.col("n_records") / F.sum("n_records").over(Window.partitionBy("state_code")))


def flight_loads(records: DataFrame) -> DataFrame:
    """Records per (day, airline, flight number), flight numbers compared as text, and ports used."""
    df = (records.where(F.col("airline").isNotNull() & F.col("fltno").isNotNull())
          .select(C.sas_day("arrdate").alias("day"), "airline", "fltno", "i94port")
          .where(F.col("day").isNotNull()))
    return df.groupBy("day", "airline", "fltno").agg(_n().alias("n_records"),
                                                      F.count_distinct("i94port").alias("n_ports"))


def peak_periods(records: DataFrame, grain: str = "day", k: int = 10) -> DataFrame:
    """The k busiest periods (day, week, month...) by records, earlier period first on ties.
    The limit is the feature: a top-k over per-period counts, which are few."""
    day = C.sas_day("arrdate")
    period = day if grain == "day" else F.date_trunc(grain, day).cast("date")
    counts = (records.select(period.alias("period_start")).where(F.col("period_start").isNotNull())
              .groupBy("period_start").agg(_n().alias("n_records")))
    top = counts.orderBy(F.col("n_records").desc(), F.col("period_start").asc()).limit(k)
    w = Window.orderBy(F.col("n_records").desc(), F.col("period_start").asc())
    return top.withColumn("rank", F.row_number().over(w))


def arrivals_by_port_month(raw: DataFrame) -> DataFrame:
    """Rows (repeats included) and distinct record numbers per file month and port."""
    return (_month(raw).groupBy("monthYear", F.col("i94port").alias("port"))
            .agg(_n().alias("n_rows"), F.count_distinct("cicid").alias("n_records")))


def arrivals_by_country_month(records: DataFrame, country_code: DataFrame) -> DataFrame:
    """Records per file month and country of residence, with the label where one exists."""
    counts = _country(_month(records)).groupBy("monthYear", "country_code").agg(_n().alias("n_records"))
    labels = country_code.select(F.col("code").alias("country_code"), "country")
    return counts.join(labels, "country_code", "left").select("monthYear", "country_code", "country", "n_records")


def stay_length_stats(records: DataFrame) -> DataFrame:
    """Stay length in days per visa class; exact median and 90th percentile over stays >= 0.

    The percentiles are found from per-(visatype, stay) counts with a cumulative window,
    so the work per visa class is bounded by its number of distinct stay lengths, not its
    number of records.
    """
    stay = (C.to_int("depdate") - C.to_int("arrdate"))
    df = (records.where(F.col("arrdate").isNotNull() & F.col("depdate").isNotNull())
          .select("visatype", stay.alias("stay")))
    base = df.groupBy("visatype").agg(
        _n().alias("n_stays"), F.count_if(F.col("stay") < 0).alias("n_negative"),
        F.avg(F.when(F.col("stay") >= 0, F.col("stay"))).alias("mean_stay"),
        F.min(F.when(F.col("stay") >= 0, F.col("stay"))).alias("min_stay"),
        F.max(F.when(F.col("stay") >= 0, F.col("stay"))).alias("max_stay"))
    counts = df.where(F.col("stay") >= 0).groupBy("visatype", "stay").agg(_n().alias("c"))
    w = Window.partitionBy("visatype").orderBy("stay")
    cum = (counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("tot", F.sum("c").over(Window.partitionBy("visatype"))))
    pct = cum.groupBy("visatype").agg(
        F.min(F.when(F.col("cum") * 2 >= F.col("tot"), F.col("stay"))).alias("median_stay"),
        F.min(F.when(F.col("cum") * 10 >= F.col("tot") * 9, F.col("stay"))).alias("p90_stay"))
    return (base.join(pct, "visatype", "left")
            .select("visatype", "n_stays", "n_negative", "mean_stay", F.col("min_stay").cast("int"),
                    F.col("median_stay").cast("int"), F.col("p90_stay").cast("int"), F.col("max_stay").cast("int")))


def overstay_report(records: DataFrame, as_of: _dt.date = _dt.date(2016, 12, 31)) -> DataFrame:
    """Records past their admitted-until date: left late, or not left by ``as_of``."""
    df = _month(records).select(
        "monthYear", C.to_int("cicid").alias("cicid"), C.to_long("admnum").alias("admnum"),
        C.compact_date("dtaddto", "MMddyyyy").alias("deadline"), C.sas_day("depdate").alias("departure"))
    df = df.where(F.col("deadline").isNotNull())
    late = F.col("departure") > F.col("deadline")
    missing = F.col("departure").isNull() & (F.col("deadline") < F.lit(as_of))
    status = F.when(late, "late_departure").when(missing, "no_departure")
    end = F.coalesce(F.col("departure"), F.lit(as_of))
    return (df.withColumn("status", status).where(F.col("status").isNotNull())
            .withColumn("days_over", F.datediff(end, F.col("deadline")))
            .select("monthYear", "cicid", "admnum", "deadline", "departure", "days_over", "status"))


def port_traffic_anomalies(records: DataFrame, threshold: int = 3) -> DataFrame:
    """Port-days whose record count is more than ``threshold`` population standard deviations
    from the port's mean daily count (over days with records).

    The test is done exactly on integers: with k days, S1 = sum of counts and S2 = sum of
    squared counts, |n - mean| > t * std is (k*n - S1)^2 > t^2 * (k*S2 - S1^2), so rows on
    the boundary are never decided by rounding.
    """
    daily = port_daily_counts(records)
    dec = "decimal(38,0)"
    stats = daily.groupBy("port").agg(
        F.count(F.lit(1)).cast(dec).alias("_k"), F.sum("n_records").cast(dec).alias("_s1"),
        F.sum(F.col("n_records").cast(dec) * F.col("n_records").cast(dec)).alias("_s2"),
        F.avg("n_records").alias("mean_n"), F.stddev_pop("n_records").alias("std_n"))
    k, s1, s2, n = F.col("_k"), F.col("_s1"), F.col("_s2"), F.col("n_records").cast(dec)
    spread = k * s2 - s1 * s1
    dev = k * n - s1
    return (daily.join(stats, "port")
            .where((spread > 0) & (dev * dev > F.lit(threshold * threshold).cast(dec) * spread))
            .withColumn("z", (F.col("n_records") - F.col("mean_n")) / F.col("std_n"))
            .select("port", "day", "n_records", "mean_n", "std_n", "z"))


def return_visit_cohorts(records: DataFrame) -> DataFrame:
    """Travellers grouped by the month of their first record, counted again in each later month.

    One shuffle by traveller gathers each traveller's set of file months (bounded by the
    number of monthly files, whatever the data volume); offsets from the first month are
    exploded and counted with partial aggregation.
    """
    df = _month(records).select(C.to_long("admnum").alias("admnum"),
                                F.struct(C.month_index("monthYear").alias("i"), F.col("monthYear").alias("m")).alias("mm"))
    per_traveller = df.groupBy("admnum").agg(F.collect_set("mm").alias("months"))
    first = F.array_min("months")
    visits = per_traveller.select(first.getField("m").alias("cohort"),
                                  F.explode(F.transform("months", lambda x: x.getField("i") - first.getField("i")))
                                  .alias("offset"))
    counts = visits.groupBy("cohort", F.col("offset").cast("int").alias("offset")).agg(_n().alias("n_travellers"))
    size = counts.where(F.col("offset") == 0).select("cohort", F.col("n_travellers").alias("_size"))
    return (counts.join(size, "cohort")
            .withColumn("share", F.col("n_travellers") / F.col("_size"))
            .select("cohort", "offset", "n_travellers", "share"))


def departure_match_rate(records: DataFrame) -> DataFrame:
    """Per file month and port: records, departures recorded, matched departures and the match rate."""
    return (_month(records).groupBy("monthYear", F.col("i94port").alias("port")).agg(
        _n().alias("n_records"), F.count_if(F.col("depdate").isNotNull()).alias("n_departed"),
        F.count_if(F.col("matflag") == "M").alias("n_matched"))
        .withColumn("match_rate", F.col("n_matched") / F.col("n_records")))


def file_lag_stats(records: DataFrame) -> DataFrame:
    """Per port: days from arrival to filing (yyyyMMdd filing dates only), mean, maximum and negatives."""
    filed = C.compact_date("dtadfile", "yyyyMMdd")
    df = (records.select(F.col("i94port").alias("port"),
                         F.datediff(filed, C.sas_day("arrdate")).alias("lag"))
          .where(F.col("lag").isNotNull()))
    return df.groupBy("port").agg(_n().alias("n_records"), F.avg("lag").alias("mean_lag"),
                                  F.max("lag").cast("int").alias("max_lag"),
                                  F.count_if(F.col("lag") < 0).alias("n_negative"))


AGE_BANDS = [(0, 17, "0-17"), (18, 29, "18-29"), (30, 44, "30-44"), (45, 64, "45-64")]  # ages in years


def age_band(i94bir: str = "i94bir"):
    """Band of the truncated age; 'unknown' when the raw value is null, NaN or negative."""
    raw, age = F.col(i94bir), C.to_int(i94bir)
    expr = F.when(raw.isNull() | F.isnan(raw) | (raw < 0) | age.isNull(), F.lit("unknown"))
    for lo, hi, name in AGE_BANDS:
        expr = expr.when(age <= hi, F.lit(name))
    return expr.otherwise(F.lit("65+"))


def age_band_histogram(records: DataFrame) -> DataFrame:
    """Records per file month and age band."""
    return (_month(records).groupBy("monthYear", age_band().alias("age_band")).agg(_n().alias("n_records")))


def gender_mix_by_country(records: DataFrame, country_code: DataFrame) -> DataFrame:
    """Recoded gender counts per country of residence, with the country label."""
    g = C.recode_gender("gender")
    counts = _country(records).groupBy("country_code").agg(
        F.count_if(g == "M").alias("male"), F.count_if(g == "F").alias("female"),
        F.count_if(g == "O").alias("other"),
        F.count_if(g.isNull() | ~g.isin("M", "F", "O")).alias("unknown"), _n().alias("total"))
    labels = country_code.select(F.col("code").alias("country_code"), "country")
    return counts.join(labels, "country_code", "left").select(
        "country_code", "country", "male", "female", "other", "unknown", "total")


def track_travellers(raw: DataFrame, admission_numbers: DataFrame) -> DataFrame:
    """Person and trip details of every raw row whose admission number is in the given list.

    The list is a DataFrame of ``admnum`` (64-bit); a left-semi join keeps matching rows
    without repeating them, whatever the list's size.
    """
    df = _month(raw).withColumn("_adm", C.to_long("admnum"))
    ids = admission_numbers.select(F.col("admnum").cast("bigint").alias("_adm")).distinct()
    return (df.join(ids, "_adm", "left_semi").select(
        "monthYear", C.to_int("cicid").alias("cicid"), F.col("_adm").alias("admnum"),
        C.to_int("i94bir").alias("age"), C.recode_gender("gender").alias("gender"),
        C.to_int("i94res").alias("from_country_code"), F.col("i94port").alias("iata_code"),
        F.col("i94addr").alias("state_code"), C.sas_timestamp("arrdate").alias("arrival_date"),
        C.sas_timestamp("depdate").alias("departure_date")))


def port_state_mismatch(records: DataFrame, port_labels: DataFrame) -> DataFrame:
    """Per port of entry: records whose destination state differs from the state named in the
    port's label (travellers entering far from where they go), with the share of the port.

    ``port_labels`` holds one label per port (``port``, ``label``); it is a code list of a few
    hundred rows, joined without hints so Spark broadcasts it by measured size.
    """
    from arrivalake.operators.labels import port_state
    labelled = port_labels.select("port", port_state().alias("port_state"))
    df = (records.select(F.col("i94port").alias("port"), F.col("i94addr").alias("state_code"))
          .join(labelled, "port", "left"))
    known = F.col("state_code").isNotNull() & F.col("port_state").isNotNull()
    return (df.groupBy("port", "port_state").agg(
        _n().alias("n_records"), F.count_if(known).alias("n_comparable"),
        F.count_if(known & (F.col("state_code") != F.col("port_state"))).alias("n_elsewhere"))
        .withColumn("elsewhere_share", F.when(F.col("n_comparable") > 0,
                                              F.col("n_elsewhere") / F.col("n_comparable"))))


def overstay_rate_by_country(records: DataFrame, country_code: DataFrame,
                             as_of: _dt.date = _dt.date(2016, 12, 31)) -> DataFrame:
    """Overstay rate per country of residence and visa class over records whose outcome is
    known by ``as_of``: left after the admitted-until date, or not left by ``as_of`` with the
    date passed, against all records with a valid date that have left or whose date passed."""
    deadline = C.compact_date("dtaddto", "MMddyyyy")
    left = C.sas_day("depdate")
    departure = F.when(left <= F.lit(as_of), left)  # later departures weren't known yet
    known = deadline.isNotNull() & (departure.isNotNull() | (deadline < F.lit(as_of)))
    over = (departure > deadline) | (departure.isNull() & (deadline < F.lit(as_of)))
    counts = (records.where(known)
              .groupBy(C.to_int("i94res").alias("country_code"), "visatype")
              .agg(_n().alias("n_known"), F.count_if(over).alias("n_overstay"))
              .withColumn("overstay_rate", F.col("n_overstay") / F.col("n_known")))
    labels = country_code.select(F.col("code").alias("country_code"), "country")
    return counts.join(labels, "country_code", "left").select(
        "country_code", "country", "visatype", "n_known", "n_overstay", "overstay_rate")


def airline_monthly_share(records: DataFrame) -> DataFrame:
    """Records per file month and airline, with their share of all records of the month; records
    without an airline are a group of their own."""
    counts = _month(records).groupBy("monthYear", "airline").agg(_n().alias("n_records"))
    return counts.withColumn("share", F.col("n_records") / F.sum("n_records").over(Window.partitionBy("monthYear")))


def traveller_status(records: DataFrame, as_of: _dt.date = _dt.date(2016, 12, 31)) -> DataFrame:
    """Whether each traveller who had arrived by ``as_of`` has left, is overdue or is present,
    told from the last arrival. Later departures weren't known yet. The last record is a
    ``max`` over a struct, so a traveller with very many records is reduced before the shuffle."""
    left = C.sas_day("depdate")
    last = F.max(F.struct(
        C.sas_day("arrdate").alias("arrival"), C.month_index("monthYear").alias("month"), F.col("cicid"), F.col("i94addr"),
        F.when(left <= F.lit(as_of), left).alias("departure"), C.compact_date("dtaddto", "MMddyyyy").alias("deadline")))
    found = (_month(records).where(C.sas_day("arrdate") <= F.lit(as_of))
             .groupBy(C.to_long("admnum").alias("admnum")).agg(_n().alias("n_records"), last.alias("l")))
    status = (F.when(F.col("l.departure").isNotNull(), "left").when(F.col("l.deadline") < F.lit(as_of), "overdue").otherwise("present"))
    return found.select("admnum", "n_records", F.col("l.arrival").alias("last_arrival"), F.col("l.i94addr").alias("state_code"),
                        "l.departure", "l.deadline", status.alias("status"))


def stay_conflicts(records: DataFrame) -> DataFrame:
    """Records that contradict others of the same traveller: arrived during a stay that began on an
    earlier day, or never left although the traveller arrived again on a later day.

    The windows see one row per traveller and arrival day, however many records share it.
    """
    stays = _month(records).select("monthYear", C.to_int("cicid").alias("cicid"), C.to_long("admnum").alias("admnum"),
                                   C.sas_day("arrdate").alias("arrival_day"), C.sas_day("depdate").alias("departure"))
    stays = stays.where("arrival_day is not null and admnum is not null")
    order = Window.partitionBy("admnum").orderBy("arrival_day")
    days = (stays.groupBy("admnum", "arrival_day").agg(F.max("departure").alias("until"))
            .select("admnum", "arrival_day", F.lead("arrival_day").over(order).alias("again"),
                    F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("until")))
    days = days.where("until > arrival_day or again is not null")
    overlap = F.when(F.col("until") > F.col("arrival_day"), F.struct(F.lit("overlapping_stay").alias("problem"), F.datediff("until", "arrival_day").alias("days")))
    missing = F.when(F.col("departure").isNull() & F.col("again").isNotNull(),
                     F.struct(F.lit("missing_departure").alias("problem"), F.datediff("again", "arrival_day").alias("days")))
    return (stays.join(days, ["admnum", "arrival_day"]).withColumn("p", F.explode(F.array_compact(F.array(overlap, missing))))
            .select("monthYear", "cicid", "admnum", "arrival_day", "p.problem", "p.days"))


def publish_arrival_counts(records: DataFrame, country_code: DataFrame, k: int = 10) -> DataFrame:
    """Records per file month, destination state and country of residence, none below ``k``.

    Countries with fewer than k records, and records without a country, are pooled as 'OTHER'.
    A pool that is still below k takes in the smallest other country, so that it can't be told
    from the state's total; where there is none, the whole state is left out of that month.
    Windows see one row per country of a month and state.
    """
    counts = (_country(_month(records)).groupBy("monthYear", F.col("i94addr").alias("state_code"), "country_code")
              .agg(_n().alias("n")).withColumn("small", F.col("country_code").isNull() | (F.col("n") < k)))
    group = ["monthYear", "state_code"]
    pool = F.sum(F.when(F.col("small"), F.col("n")).otherwise(0)).over(Window.partitionBy(*group))
    place = F.row_number().over(Window.partitionBy(*group, "small").orderBy("n", "country_code"))
    dealt = counts.withColumn("pool", pool).withColumn("place", place)
    pooled = F.col("small") | ((F.col("pool") > 0) & (F.col("pool") < k) & (F.col("place") == 1))
    rows = (dealt.groupBy(*group, F.when(~pooled, F.col("country_code")).alias("country_code"))
            .agg(_n().alias("n_countries"), F.sum("n").alias("n_records")).where(F.col("n_records") >= k))
    labels = country_code.select(F.col("code").alias("country_code"), "country")
    return rows.join(labels, "country_code", "left").select(
        *group, "country_code", F.when(F.col("country_code").isNull(), "OTHER").otherwise(F.col("country")).alias("country"), "n_countries", "n_records")


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def arrival_drivers(per_capita: DataFrame, demographics: DataFrame, city: DataFrame, temps: DataFrame,
                    country: str = "United States") -> DataFrame:
    """Correlation of the states' arrivals per resident with population, age, foreign-born share and climate.

    ``per_capita`` and ``demographics`` have a row per state. Temperatures are summed per city
    name before they meet the states that have such a city. A state without a finite value is
    left out of that factor; fewer than three states or a constant side give a null correlation.
    """
    readings = (temps.where((F.col("Country") == country) & F.col("AverageTemperature").isNotNull()).groupBy(F.col("City").alias("city"))
                .agg(F.sum("AverageTemperature").alias("total"), _n().alias("n")))
    climate = (city.select("state_code", "city").distinct().join(readings, "city").groupBy("state_code")
               .agg((F.sum("total") / F.sum("n")).alias("mean_temp")))
    people = demographics.select("state_code", "median_age", F.try_divide("foreign_born", "total_population").alias("foreign_born_share"))
    states = per_capita.join(people, "state_code", "left").join(climate, "state_code", "left")
    factors = ["population", "median_age", "foreign_born_share", "mean_temp"]
    states = states.select(F.col("per_100k").cast("double").alias("y"), *[F.col(f).cast("double").alias(f) for f in factors])
    out = []
    for f in factors:
        used = _finite(f) & _finite("y")
        x, y = F.when(used, F.col(f)), F.when(used, F.col("y"))
        varied = (F.count_if(used) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        out.append(F.struct(F.lit(f).alias("factor"), F.count_if(used).alias("n_states"), F.when(varied, F.corr(x, y)).alias("correlation")))
    return states.agg(F.array(*out).alias("rows")).select(F.inline("rows"))
