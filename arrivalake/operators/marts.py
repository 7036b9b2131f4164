"""Analytics tables built on the star schema: state demographics, airport analytics and
traveller analytics, plus the small aggregates the checks read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when a count proves it has at most ``max_rows`` rows;
    otherwise returned as is, so the join stays a shuffle join (with adaptive skew splitting).

    Used for per-state aggregates joined to fact rows: without the hint the planner may
    shuffle the fact rows by state, and one state can hold a large share of them.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def state_demographics(demographics: DataFrame, city: DataFrame, per_city: bool = False) -> DataFrame:
    """Demographics rolled up to states: plain mean of median_age and sums of population and
    foreign-born over the demographics rows of each state.

    By default every race row counts, which repeats each city's figures once per race row
    (the table's known overcount). ``per_city=True`` keeps one row per city id first.
    The join to ``city`` is on its unique key and the result has one row per state, so it
    is small enough for Spark to broadcast into later joins.
    """
    rows = demographics.select("city_id", "median_age", "total_population", "foreign_born")
    if per_city:
        rows = rows.groupBy("city_id").agg(F.avg("median_age").alias("median_age"),
                                           F.max("total_population").alias("total_population"),
                                           F.max("foreign_born").alias("foreign_born"))
    return (rows.join(city.select("city_id", "state_code"), "city_id")
            .groupBy("state_code")
            .agg(F.avg("median_age").alias("median_age"),
                 F.sum("total_population").cast("bigint").alias("total_population"),
                 F.sum("foreign_born").cast("bigint").alias("foreign_born")))


def build_analytics_airport(airport: DataFrame, city: DataFrame, state_code: DataFrame,
                            weather: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Each airport with its city, state name and every weather reading of its city id.

    The reading's coordinates are kept, not the airport's. Airports without a reading drop
    out, or stay with null readings when ``keep_unmatched`` is set; this join runs first so the
    decode joins see fewer rows.
    """
    readings = weather.where(F.col("city_id").isNotNull()).select(
        "city_id", "avg_temp", "std_temp", "longitude", "latitude")
    states = state_code.select(F.col("code").alias("state_code"), "state")
    return (airport.select("name", "elevation_ft", "city_id")
            .join(readings, "city_id", "left" if keep_unmatched else "inner")
            .join(city.select("city_id", "city", "state_code"), "city_id", "left")
            .join(states, "state_code", "left")
            .select("name", "elevation_ft", "city", "state", "avg_temp", "std_temp", "longitude", "latitude"))


def airport_arrival_profile(airport: DataFrame, city: DataFrame, state_code: DataFrame, weather: DataFrame,
                            demographics: DataFrame, records: DataFrame) -> DataFrame:
    """Each airport with what is known of its city (state, mean temperature, largest population
    figure) and the arrival records of its code; null or 0 where nothing matches.

    Readings, residents and records are aggregated per key before they are joined, so every
    airport keeps one row.
    """
    labels = state_code.where("code is not null").groupBy(F.col("code").alias("state_code")).agg(F.min("state").alias("state"))
    temperatures = weather.groupBy("city_id").agg(F.avg("avg_temp").alias("avg_temp"))
    residents = demographics.groupBy("city", "state_code").agg(F.max("total_population").alias("population"))
    arrived = records.groupBy(F.col("i94port").alias("iata_code")).agg(F.count(F.lit(1)).alias("n_records"))
    return (airport.select("icao_code", "name", "iata_code", "city_id")
            .join(city.where("city_id is not null").select("city_id", "city", "state_code"), "city_id", "left")
            .join(labels, "state_code", "left").join(temperatures, "city_id", "left")
            .join(residents, ["city", "state_code"], "left").join(arrived, "iata_code", "left")
            .select("icao_code", "name", "iata_code", "city", "state_code", "state", "avg_temp", "population",
                    F.coalesce("n_records", F.lit(0)).alias("n_records")))


def traveller_rows(immigrant: DataFrame, immigration: DataFrame, country_code: DataFrame,
                   state_code: DataFrame) -> DataFrame:
    """Persons paired with every trip of the same month and record number (a person with no
    trip keeps one row), with origin country and destination state names decoded.

    The person-trip join is the only large-to-large join: both sides are keyed by
    (monthYear, cicid), which is near-unique, so the sort-merge join has no hot key.
    """
    persons = immigrant.select("cicid", "from_country_code", "age", "occupation", "gender", "monthYear")
    trips = immigration.select("monthYear", "cicid", "state_code")
    countries = country_code.select(F.col("code").alias("from_country_code"), F.col("country").alias("from_country"))
    states = state_code.select(F.col("code").alias("state_code"), "state")
    return (persons.join(trips, ["monthYear", "cicid"], "left")
            .join(countries, "from_country_code", "left")
            .join(states, "state_code", "left"))


ANALYTICS_IMMIGRATION_COLUMNS = ["cicid", "age", "occupation", "gender", "monthYear", "from_country",
                                 "state", "median_age", "total_population", "foreign_born"]


def build_analytics_immigration(immigrant: DataFrame, immigration: DataFrame, country_code: DataFrame,
                                state_code: DataFrame, state_demo: DataFrame,
                                keep_unmatched: bool = False) -> DataFrame:
    """Traveller analytics: persons with origin country, destination state and that state's
    demographic totals. Rows whose state has no demographics are dropped unless
    ``keep_unmatched``; the state totals are one row per state, a broadcast-sized side."""
    rows = traveller_rows(immigrant, immigration, country_code, state_code)
    how = "left" if keep_unmatched else "inner"
    return rows.join(bounded_broadcast(state_demo), "state_code", how).select(*ANALYTICS_IMMIGRATION_COLUMNS)


def traveller_counts(immigrant: DataFrame, immigration: DataFrame, country_code: DataFrame,
                     state_code: DataFrame, state_demo: DataFrame) -> DataFrame:
    """Rows and age range of the traveller analytics per month, origin country and state.

    Persons and trips of a record number are counted first and their counts multiplied, so a
    record that is repeated many times on both sides never forms its pairs.
    """
    key = ["monthYear", "cicid"]
    persons = immigrant.groupBy(*key, "from_country_code").agg(
        F.count(F.lit(1)).alias("_p"), F.min("age").alias("_lo"), F.max("age").alias("_hi"))
    trips = immigration.groupBy(*key, "state_code").agg(F.count(F.lit(1)).alias("_t"))
    rows = (persons.join(trips, key).join(bounded_broadcast(state_demo.select("state_code")), "state_code")
            .join(country_code.select(F.col("code").alias("from_country_code"), F.col("country").alias("from_country")), "from_country_code", "left")
            .join(state_code.select(F.col("code").alias("state_code"), "state"), "state_code", "left"))
    return rows.groupBy("monthYear", "from_country", "state").agg(
        F.sum(F.col("_p") * F.col("_t")).alias("n_rows"), F.min("_lo").alias("min_age"), F.max("_hi").alias("max_age"))


def age_range_by_country(counts: DataFrame) -> DataFrame:
    """Youngest and oldest non-null age per month and origin country (null a group), from ``traveller_counts``."""
    return (counts.groupBy("monthYear", "from_country")
            .agg(F.min("min_age").alias("min_age"), F.max("max_age").alias("max_age"), F.sum("n_rows").alias("n_rows")))


def state_mean_temperature(analytics_airport: DataFrame) -> DataFrame:
    """Mean reading temperature per state name; every airport-reading row counts once."""
    return (analytics_airport.groupBy("state")
            .agg(F.avg("avg_temp").alias("avg_temp"), F.count(F.lit(1)).alias("n_rows")))


def top_states(counts: DataFrame, k: int = 5) -> DataFrame:
    """Destination states ranked by rows of ``traveller_counts`` within each month; ties share a rank, top k kept."""
    from pyspark.sql import Window
    counts = counts.groupBy("monthYear", "state").agg(F.sum("n_rows").alias("n_rows"))
    w = Window.partitionBy("monthYear").orderBy(F.col("n_rows").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def dropped_records_audit(immigrant: DataFrame, immigration: DataFrame, state_demo: DataFrame) -> DataFrame:
    """Per month, the joined person-trip rows and why the analytics table drops some of them."""
    persons = immigrant.groupBy("monthYear", "cicid").agg(F.count(F.lit(1)).alias("_p"))
    trips = immigration.groupBy("monthYear", "cicid", "state_code").agg(F.count(F.lit(1)).alias("_t"))
    covered = bounded_broadcast(state_demo.select("state_code", F.lit(True).alias("_covered")))
    joined = persons.join(trips, ["monthYear", "cicid"], "left").join(covered, "state_code", "left")
    null_state = F.col("state_code").isNull()
    kept = F.col("_covered").isNotNull()
    pairs = F.col("_p") * F.coalesce("_t", F.lit(1))  # counted, not formed
    return (joined.groupBy("monthYear")
            .agg(F.sum(pairs).alias("joined_rows"),
                 F.sum(F.when(null_state, pairs).otherwise(0)).alias("null_state_rows"),
                 F.sum(F.when(~null_state & ~kept, pairs).otherwise(0)).alias("uncovered_state_rows"),
                 F.sum(F.when(kept, pairs).otherwise(0)).alias("kept_rows")))
