"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

Analytic jobs compute their result as one Spark plan over the raw tables. Build jobs also
store their table under the processed zone for that input folder (see
``arrivalake.session.lake_for``) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from arrivalake import schemas
from arrivalake.functions import columns as C
from arrivalake.operators import approx, climate, facts, labels, marts, models, periods, quality, records, reports
from arrivalake.operators import stays as stay_reports
from arrivalake.plans import changes, pipeline
from arrivalake.plans.star import Star, read_stored, store_star
from arrivalake.session import checkpoint_dir, lake_for
from arrivalake.sources import clustered
from arrivalake.sources.raw import RawTables, read_raw
from arrivalake.sources.sinks import path_exists, write_months, write_snapshot


def _records(spark: SparkSession, root: str) -> DataFrame:
    return records.dedupe_deliveries(RawTables(spark, root).arrivals())


def _star(spark: SparkSession, root: str, months: list[str] | None = None) -> Star:
    return Star(RawTables(spark, root), months)


# ---- record cleaning -------------------------------------------------------------------

def dedupe_i94_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """One current version per record (source_file, cicid), unchanged."""
    return _records(spark, root)


def store_records(spark: SparkSession, root: str) -> DataFrame:
    """Store the current version of every record once, partitioned by file month, and return
    the stored table. Reports can then read it (``reports.late_arrivals_report(stored)``)
    instead of recomputing the dedupe each, and monthly reports prune to their months."""
    path = f"{lake_for(spark, root)}/records"
    write_months(records.with_month(_records(spark, root)), path)
    return spark.read.parquet(path)


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Record keys on several raw rows, with how many of those rows differ."""
    return records.duplicate_keys(RawTables(spark, root).arrivals())


# ---- arrival reports ---------------------------------------------------------------------

def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file month, records arriving before or after the month: a sign of late filing."""
    return reports.late_arrivals_report(_records(spark, root))


def repeat_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Admission numbers seen in two or more file months, with months, records and first and last arrival."""
    return reports.repeat_visitors(_records(spark, root))


def traveller_trip_history(spark: SparkSession, root: str) -> DataFrame:
    """Each traveller's records numbered in arrival order, with days since the previous trip."""
    return reports.traveller_trip_history(_records(spark, root))


def port_daily_rolling_avg(spark: SparkSession, root: str) -> DataFrame:
    """Daily records per port with a trailing seven-calendar-day total and mean."""
    return reports.port_daily_rolling_avg(_records(spark, root))


def country_rank_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Countries of residence ranked by records within each file month (dense rank)."""
    return reports.country_rank_by_month(_records(spark, root))


def state_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Records per destination state and month, with change from the previous month and a running total."""
    raw = RawTables(spark, root).arrivals()
    return reports.state_month_over_month(records.dedupe_deliveries(raw), reports.file_months(raw))


def arrivals_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Record counts by month, state and visa class; by month and state; by month; and in total."""
    return reports.arrivals_rollup(_records(spark, root))


def visa_pivot_by_month(spark: SparkSession, root: str) -> DataFrame:
    """One row per file month with record counts per visa category as columns."""
    return reports.visa_pivot_by_month(_records(spark, root))


def arrivals_per_capita_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Records per 100,000 residents of each state with demographics, each city counted once."""
    return reports.arrivals_per_capita_by_state(_records(spark, root), RawTables(spark, root).demographics())


def publish_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per month, destination state and country of residence for a wide audience, small counts pooled."""
    return reports.publish_arrival_counts(_records(spark, root), _star(spark, root).country_code)


def arrival_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How closely the states' arrivals per resident follow their size, age, foreign-born share and climate."""
    star, raw = _star(spark, root), RawTables(spark, root)
    return reports.arrival_drivers(arrivals_per_capita_by_state(spark, root), star.state_demographics, star.city, raw.temperatures())


def airline_port_share(spark: SparkSession, root: str) -> DataFrame:
    """Top three airlines of each port by records, with their share of the port."""
    return reports.airline_port_share(_records(spark, root))


def arrival_mode_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of air, sea and land arrivals among each file month's records."""
    return reports.arrival_mode_share(_records(spark, root))


def flight_loads(spark: SparkSession, root: str) -> DataFrame:
    """Records per flight (day, airline, flight number) and the ports they used."""
    return reports.flight_loads(_records(spark, root))


def peak_periods(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest arrival days."""
    return reports.peak_periods(_records(spark, root), "day", 10)


def arrivals_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct record numbers per port and file month, repeats included."""
    return reports.arrivals_by_port_month(RawTables(spark, root).arrivals())


def arrivals_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    """Records per country of residence and file month, with the country label."""
    return reports.arrivals_by_country_month(_records(spark, root), _star(spark, root).country_code)


def visa_mix_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of each visa category among the records of each destination state."""
    return reports.visa_mix_by_state(_records(spark, root))


def stay_length_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stay length distribution per visa class: counts, mean, extremes, median and 90th percentile."""
    return reports.stay_length_stats(_records(spark, root))


def overstay_report(spark: SparkSession, root: str) -> DataFrame:
    """Records that left after the admitted-until date, or had not left by the reporting date past it."""
    return reports.overstay_report(_records(spark, root))


def port_traffic_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Port-days whose record count is more than three standard deviations from the port's usual level."""
    return reports.port_traffic_anomalies(_records(spark, root))


def return_visit_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Travellers grouped by first file month, counted again in each later month."""
    return reports.return_visit_cohorts(_records(spark, root))


def visa_post_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Top three visa-issuing posts of each country of residence, with their share."""
    return reports.visa_post_by_country(_records(spark, root))


def departure_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per file month and port, the share of records with a recorded, matched departure."""
    return reports.departure_match_rate(_records(spark, root))


def file_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Days between arrival and filing of the record, per port."""
    return reports.file_lag_stats(_records(spark, root))


def age_band_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Records per file month and traveller age band."""
    return reports.age_band_histogram(_records(spark, root))


def gender_mix_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Travellers by recoded gender for each country of residence."""
    return reports.gender_mix_by_country(_records(spark, root), _star(spark, root).country_code)


# ---- analytics over the star schema -----------------------------------------------------

def _traveller_counts(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return marts.traveller_counts(star.immigrant, star.immigration, star.country_code, star.state_code, star.state_demographics)


def age_range_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Youngest and oldest traveller per month and origin country of the traveller analytics."""
    return marts.age_range_by_country(_traveller_counts(spark, root))


def state_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean reading temperature per state over the airport analytics rows."""
    return marts.state_mean_temperature(_star(spark, root).analytics_airport)


def top_states(spark: SparkSession, root: str) -> DataFrame:
    """The five destination states with most traveller rows in each month (ties kept)."""
    return marts.top_states(_traveller_counts(spark, root), 5)


def state_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Demographics rolled up to states as the traveller analytics uses them."""
    return _star(spark, root).state_demographics


def dropped_records_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per month, joined traveller rows and why the analytics table drops some of them."""
    star = _star(spark, root)
    return marts.dropped_records_audit(star.immigrant, star.immigration, star.state_demographics)


# ---- star-schema builds (stored) --------------------------------------------------------

def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    tables = store_star(spark, RawTables(spark, root), lake_for(spark, root), names=[name])
    return tables[name]


def build_city(spark: SparkSession, root: str) -> DataFrame:
    """Store the city table (every state and city pair with its stable id); fails on an id collision."""
    return _stored(spark, root, "city")


def build_state_code(spark: SparkSession, root: str) -> DataFrame:
    """Store the state code list."""
    return _stored(spark, root, "state_code")


def build_country_code(spark: SparkSession, root: str) -> DataFrame:
    """Store the country code list, labels unchanged."""
    return _stored(spark, root, "country_code")


def build_airport(spark: SparkSession, root: str) -> DataFrame:
    """Store the US airport dimension with numeric coordinates and city ids."""
    return _stored(spark, root, "airport")


def build_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Store the demographics dimension keyed by city id."""
    return _stored(spark, root, "demographics")


def build_weather(spark: SparkSession, root: str) -> DataFrame:
    """Store recent US temperature readings attached to every city of the same name."""
    return _stored(spark, root, "weather")


def build_immigrant(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly person table, replacing each built month."""
    return _stored(spark, root, "immigrant")


def build_immigration(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly trip table, replacing each built month."""
    return _stored(spark, root, "immigration")


def build_analytics_airport(spark: SparkSession, root: str) -> DataFrame:
    """Store the airport analytics table (airport, city, state and each weather reading)."""
    return _stored(spark, root, "analytics_airport")


def build_analytics_immigration(spark: SparkSession, root: str) -> DataFrame:
    """Store the traveller analytics table per month, replacing each built month."""
    return _stored(spark, root, "analytics_immigration")


def track_travellers(spark: SparkSession, root: str, admission_numbers: list[int] | DataFrame | None = None) -> DataFrame:
    """Person and trip details for a list of admission numbers. Without a list, the travellers
    seen in more than one file month are tracked (a list derived from the data itself)."""
    raw = RawTables(spark, root).arrivals()
    if admission_numbers is None:
        ids = reports.repeat_visitors(records.current_values(raw, "admnum", "arrdate")).select("admnum")
    elif isinstance(admission_numbers, DataFrame):
        ids = admission_numbers
    else:
        ids = spark.createDataFrame([(int(a),) for a in admission_numbers], "admnum bigint")
    return reports.track_travellers(raw, ids)


# ---- code labels -------------------------------------------------------------------------

def extract_code_labels(spark: SparkSession, root: str) -> DataFrame:
    """(format, code, label, line_no) for every entry of the code-label text."""
    return labels.extract_code_labels(RawTables(spark, root).label_lines())


def arrivals_by_port_state(spark: SparkSession, root: str) -> DataFrame:
    """Records per state of the port of entry, the state taken from the port's label."""
    raw = RawTables(spark, root)
    ports = labels.port_labels(labels.extract_code_labels(raw.label_lines()))
    recs = records.dedupe_deliveries(raw.arrivals()).select(F.col("i94port").alias("port"))
    return (recs.join(ports, "port", "left")
            .groupBy(labels.port_state().alias("port_state"))
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("port").alias("n_ports")))


def unknown_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Codes used in arrival rows that no code list labels, with the rows using each."""
    raw = RawTables(spark, root)
    arr = raw.arrivals()
    countries = raw.country_codes().select(F.col("code").cast("double").alias("v"))
    states = raw.state_codes().select(F.col("code").alias("v"))
    ports = (labels.extract_code_labels(raw.label_lines()).where(F.col("format") == "i94prtl")
             .select(F.col("code").alias("v")))
    country_vals = arr.select(F.explode(F.array_distinct(F.filter(F.array("i94res", "i94cit"),
                                                                  lambda x: x.isNotNull()))).alias("v"))
    unknown_country = (country_vals.join(countries, "v", "left_anti").groupBy("v").agg(F.count(F.lit(1)).alias("n_rows"))
                       .select(F.lit("country").alias("code_kind"), C.to_long("v").cast("string").alias("code"), "n_rows"))
    unknown_state = (arr.where(F.col("i94addr").isNotNull()).select(F.col("i94addr").alias("v"))
                     .join(states, "v", "left_anti").groupBy("v").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit("state").alias("code_kind"), F.col("v").alias("code"), "n_rows"))
    unknown_port = (arr.where(F.col("i94port").isNotNull()).select(F.col("i94port").alias("v"))
                    .join(ports, "v", "left_anti").groupBy("v").agg(F.count(F.lit(1)).alias("n_rows"))
                    .select(F.lit("port").alias("code_kind"), F.col("v").alias("code"), "n_rows"))
    return unknown_country.unionByName(unknown_state).unionByName(unknown_port)


# ---- profiles and checks of raw tables -------------------------------------------------

def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, root, name) for name in schemas.RAW_SCHEMAS}


def count_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return quality.count_shape(_raw_tables(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Null counts and an example value of every raw column."""
    return quality.profile_columns(_raw_tables(spark, root))


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty airports by identifier, all columns."""
    return quality.preview(RawTables(spark, root).airports(), 20, ["ident"])


def validate_raw_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each raw table's columns and types against the declared schema."""
    found = {name: read_raw(spark, root, name, declared=False).schema for name in schemas.RAW_SCHEMAS}
    return quality.validate_schema(spark, schemas.RAW_SCHEMAS, found)


def null_profile_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Null rate of every raw arrival column per file month."""
    return quality.null_profile_by_month(RawTables(spark, root).arrivals())


def validate_i94_records(spark: SparkSession, root: str) -> DataFrame:
    """Flags every raw arrival row; valid rows go to a clean table and the others, with their
    reasons, to a quarantine table under the processed zone."""
    raw = RawTables(spark, root)
    flagged = quality.validate_records(raw.arrivals(), raw.country_codes(), raw.state_codes())
    lake = lake_for(spark, root)
    write_snapshot(flagged.where("valid").drop("reasons", "valid"), f"{lake}/i94_clean")
    write_snapshot(flagged.where(~F.col("valid")).drop("valid"), f"{lake}/i94_quarantine")
    key = ["source_file", "cicid", "admnum"]
    clean = spark.read.parquet(f"{lake}/i94_clean").select(*key, F.array().cast("array<string>").alias("reasons"), F.lit(True).alias("valid"))
    held = spark.read.parquet(f"{lake}/i94_quarantine").select(*key, "reasons", F.lit(False).alias("valid"))
    stored = clean.unionByName(held)
    write_snapshot(quality.reason_counts(stored), f"{lake}/i94_validation_counts")
    return stored


def demographics_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Cities whose demographics rows repeat, disagree, or do not add up."""
    return quality.demographics_consistency(RawTables(spark, root).demographics())


# ---- climate and places ----------------------------------------------------------------

def city_monthly_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Monthly temperature normals per temperature place."""
    return climate.city_monthly_climatology(RawTables(spark, root).temperatures())


def city_temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares warming trend per temperature place, in degrees per decade."""
    return climate.city_temperature_trend(RawTables(spark, root).temperatures())


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three standard deviations from their place's usual value for the month."""
    return climate.temperature_anomalies(RawTables(spark, root).temperatures())


def arrival_climate_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records per destination state and calendar month with the state's usual temperature then."""
    star = _star(spark, root)
    return climate.arrival_climate_profile(_records(spark, root), star.city, star.raw.temperatures())


def city_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """City names shared by several states, with the US temperature places of that name."""
    star = _star(spark, root)
    return climate.city_name_conflicts(star.city, star.raw.temperatures())


def unmatched_airports(spark: SparkSession, root: str) -> DataFrame:
    """US airports that cannot receive a city id, with the reason."""
    return climate.unmatched_airports(RawTables(spark, root).airports())


def airport_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every US airport with its city, state, mean temperature, residents and arrival records."""
    star = _star(spark, root)
    return marts.airport_arrival_profile(star.airport, star.city, star.state_code, star.weather,
                                         star.raw.demographics(), _records(spark, root))


def nearest_weather_city(spark: SparkSession, root: str) -> DataFrame:
    """Nearest US temperature place of each US airport by great-circle distance."""
    checkpoint_dir(spark)
    raw = RawTables(spark, root)
    return climate.nearest_weather_city(raw.airports(), raw.temperatures())


# ---- approximate and sampled ------------------------------------------------------------

def approx_distinct_travellers_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct travellers per port (HyperLogLog++, 1% standard error)."""
    return approx.approx_distinct_travellers_by_port(RawTables(spark, root).arrivals())


def approx_age_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate age quartiles per country of residence."""
    return approx.approx_age_quantiles_by_country(RawTables(spark, root).arrivals())


def approx_top_ports(spark: SparkSession, root: str) -> DataFrame:
    """Ports holding at least one percent of all rows, with their row counts."""
    return approx.top_ports(RawTables(spark, root).arrivals())


def stratified_sample_by_month(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible one-percent Bernoulli sample of raw rows, with the file month."""
    return approx.stratified_sample_by_month(RawTables(spark, root).arrivals())




# ---- pipeline jobs -----------------------------------------------------------------------

def _latest_month(raw: RawTables) -> str:
    months = [m for m in reports.file_months(raw.arrivals()) if pipeline.month_number(m) is not None]
    if not months:
        raise ValueError("no monthly arrival files in the input")
    return months[-1]


def monthly_refresh(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Refresh one file month (by default the latest delivered) and return its table checks."""
    raw = RawTables(spark, root)
    return pipeline.monthly_refresh(spark, raw, lake_for(spark, root), month or _latest_month(raw))


def check_tables(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Build the star schema for the input, then report each stored table's state for a month."""
    raw = RawTables(spark, root)
    m = month or _latest_month(raw)
    lake = lake_for(spark, root)
    store_star(spark, raw, lake, months=[m])
    return pipeline.check_tables(spark, lake, m)


def check_table_links(spark: SparkSession, root: str) -> DataFrame:
    """Store the star schema for the input, then count the keys that find no row in the table they refer to."""
    names = sorted({n for link in quality.LINKS for n in (link[0], link[2])})
    return quality.check_links(store_star(spark, RawTables(spark, root), lake_for(spark, root), names=names))


def check_expectations(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Compare the stored analytics tables with values reconciled from the raw tables; raise on failure.

    Tables are built first only where none is stored for the month.
    """
    raw, lake = RawTables(spark, root), lake_for(spark, root)
    m = month or _latest_month(raw)
    if not (path_exists(spark, f"{lake}/analytics_airport") and path_exists(spark, f"{lake}/analytics_immigration/monthYear={m}")):
        store_star(spark, raw, lake, months=[m])
    stored = {name: read_stored(spark, lake, name) for name in ("analytics_airport", "analytics_immigration")}
    exp = pipeline.default_expectations(raw, m, stored)
    report = pipeline.check_expectations(stored["analytics_airport"], stored["analytics_immigration"], exp)
    pipeline.enforce(report, "expectation check")
    return report


def backfill_months(spark: SparkSession, root: str, first: str = "jan16", last: str = "dec16") -> DataFrame:
    """Load a range of file months in one job and report the stored rows per table and month."""
    return pipeline.backfill_months(spark, RawTables(spark, root), lake_for(spark, root), first, last)


def bucket_fact_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store person and trip tables bucketed on record number and rejoin them without a shuffle."""
    lake = lake_for(spark, root)
    return pipeline.bucket_fact_tables(spark, RawTables(spark, root), lake, prefix="t" + lake[-12:])


def merge_i94_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Merge every monthly delivery into the stored trip table, replacing superseded versions."""
    lake = lake_for(spark, root)
    return pipeline.merge_by_month(spark, RawTables(spark, root), f"{lake}/immigration_merged")




# ---- models ------------------------------------------------------------------------------

def overstay_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Overstay risk of every record of the latest file month, from a model trained on the
    labelled records of the earlier months."""
    raw = RawTables(spark, root)
    return models.overstay_risk(records.dedupe_deliveries(raw.arrivals()), [_latest_month(raw)])


def arrival_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next month's records per port from the monthly history of all file months."""
    raw = RawTables(spark, root)
    months = reports.file_months(raw.arrivals())
    checkpoint_dir(spark)
    series = models.monthly_port_counts(records.dedupe_deliveries(raw.arrivals()), months).checkpoint()  # read twice, and small
    return models.volume_forecast(series, models.next_month_token(months[-1]))


def traveller_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Traveller identity of every record, linking admission numbers by identity fields."""
    return models.traveller_identities(records.dedupe_deliveries(RawTables(spark, root).arrivals()), spark)




# ---- added reports -----------------------------------------------------------------------

def port_state_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records per port whose destination state differs from the port's own state."""
    raw = RawTables(spark, root)
    ports = labels.port_labels(labels.extract_code_labels(raw.label_lines()))
    return reports.port_state_mismatch(records.dedupe_deliveries(raw.arrivals()), ports)


def overstay_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Overstay rate per country of residence and visa class, over records with a known outcome."""
    raw = RawTables(spark, root)
    return reports.overstay_rate_by_country(records.dedupe_deliveries(raw.arrivals()), _star(spark, root).country_code)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"DataFrame", "SparkSession", "F", "C", "schemas"}]


def airline_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of arrival records per airline and file month."""
    return reports.airline_monthly_share(_records(spark, root))


def traveller_status(spark: SparkSession, root: str) -> DataFrame:
    """Whether each traveller is present, overdue or has left at the end of 2016."""
    return reports.traveller_status(_records(spark, root))


def stay_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Records that contradict the same traveller's other records."""
    return reports.stay_conflicts(records.current_values(RawTables(spark, root).arrivals(), "admnum", "arrdate", "depdate"))


def travellers_present_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct travellers present on each day of 2016 per destination state, and those without a departure."""
    return stay_reports.travellers_present_by_day(_records(spark, root))


def stay_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Per stay, the stays of other travellers through the same port that overlap it."""
    return stay_reports.stay_contacts(_records(spark, root))


def arrival_weather(spark: SparkSession, root: str) -> DataFrame:
    """Each record with the latest temperature for the time of year known at its port on the arrival day."""
    raw = RawTables(spark, root)
    return climate.arrival_weather(records.current_values(raw.arrivals(), "arrdate", "i94port"), raw.airports(), raw.temperatures())


def distinct_travellers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Store a sketch of travellers per state and file month, and answer every period of months from them."""
    raw, table = RawTables(spark, root), f"{lake_for(spark, root)}/traveller_summaries"
    months = reports.file_months(raw.arrivals())
    write_months(periods.monthly_summaries(raw.arrivals()), table)
    return periods.travellers_by_period(spark.read.parquet(table), months)


def apply_changed_records(spark: SparkSession, root: str, last_run: str = "20161130") -> DataFrame:
    """Records that are new or corrected since ``last_run``, brought into the stored monthly tables of current records."""
    return changes.apply_changes(spark, RawTables(spark, root), f"{lake_for(spark, root)}/current_records", last_run)


def store_trips_for_readers(spark: SparkSession, root: str) -> DataFrame:
    """Store the trips of current records for lookups by port, state, day or traveller, and report the files each lookup opens."""
    folder = f"{lake_for(spark, root)}/trips_for_readers"
    clustered.write_clustered(facts.build_immigration(_records(spark, root)), folder, ["iata_code", "state_code", "arrival_date"], "admnum")
    return clustered.lookup_costs(spark, folder)
