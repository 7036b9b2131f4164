"""Reference and dimension tables of the star schema: city, code lists, airport,
demographics and weather. Builders take and return DataFrames and do no I/O."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.functions import columns as C

WEATHER_AFTER = _dt.date(2013, 8, 1)


def us_airports(raw_airports: DataFrame, country: str = "US") -> DataFrame:
    """Airports of one country (exact ISO code)."""
    return raw_airports.where(F.col("iso_country") == F.lit(country))


def build_city(raw_airports: DataFrame, raw_demographics: DataFrame, country: str = "US") -> DataFrame:
    """Every distinct (state_code, city) of the country's airports and of demographics, null a
    value, each keyed by ``surrogate_key`` of the pair."""
    from_airports = us_airports(raw_airports, country).select(
        C.region_state("iso_region").alias("state_code"), F.col("municipality").alias("city"))
    from_demographics = raw_demographics.select("state_code", "city")
    pairs = from_airports.unionByName(from_demographics).dropDuplicates(["state_code", "city"])
    return pairs.select("state_code", "city", C.surrogate_key("state_code", "city").alias("city_id"))


def id_collisions(city: DataFrame) -> DataFrame:
    """city_id values given to more than one pair; must be empty."""
    return city.groupBy("city_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def build_state_code(raw_state_codes: DataFrame) -> DataFrame:
    """The state code list as stored: code and label as text, unchanged."""
    return raw_state_codes.select(F.col("code").cast("string"), F.col("state").cast("string"))


def build_country_code(raw_country_codes: DataFrame) -> DataFrame:
    """The country code list as stored: 32-bit code, label unchanged."""
    return raw_country_codes.select(C.to_int("code").alias("code"), F.col("country").cast("string"))


def build_airport(raw_airports: DataFrame, country: str = "US") -> DataFrame:
    """The country's airports with numeric coordinates and the id of their (state, city).

    The id is computed from the pair directly: it equals the ``build_city`` id because
    every airport pair is in the city table by construction, and a pair with a null part
    keeps a null id. No join is needed, so airports can never be dropped or repeated.
    """
    lon, lat = C.coordinate_parts("coordinates")
    state = C.region_state("iso_region")
    city_id = F.when(state.isNotNull() & F.col("municipality").isNotNull(),
                     C.surrogate_key(state, F.col("municipality")))
    return us_airports(raw_airports, country).select(
        F.col("ident").alias("icao_code"), "type", "name", F.col("elevation_ft").cast("int"),
        "iata_code", lat.alias("airport_latitude"), lon.alias("airport_longitude"),
        city_id.cast("bigint").alias("city_id"))


DEMOGRAPHIC_FIGURES = {
    "male_population": "male_population",
    "female_population": "female_population",
    "total_population": "total_population",
    "num_veterans": "number_of_veterans",
    "foreign_born": "foreign_born",
}


def build_demographics(raw_demographics: DataFrame) -> DataFrame:
    """One row per demographics row with city and state code; figures as 64-bit integers
    (fractions truncated) and the pair replaced by its city id."""
    rows = raw_demographics.where(F.col("city").isNotNull() & F.col("state_code").isNotNull())
    return rows.select(
        *[C.to_long(src).alias(dst) for dst, src in DEMOGRAPHIC_FIGURES.items()],
        F.col("average_household_size").cast("double").alias("avg_household_size"),
        "race", F.col("median_age").cast("double"),
        C.surrogate_key("state_code", "city").alias("city_id"))


def weather_readings(raw_temperatures: DataFrame, after: _dt.date = WEATHER_AFTER,
                     country: str = "United States") -> DataFrame:
    """Non-null readings of one country strictly after ``after``, coordinates signed."""
    return raw_temperatures.where(
        (F.col("dt") > F.lit(after)) & F.col("AverageTemperature").isNotNull()
        & (F.col("Country") == F.lit(country))
    ).select(
        F.col("AverageTemperature").alias("avg_temp"),
        F.col("AverageTemperatureUncertainty").alias("std_temp"),
        C.signed_degrees("Latitude", "S").alias("latitude"),
        C.signed_degrees("Longitude", "W").alias("longitude"),
        F.col("City").alias("reading_city"))


def build_weather(raw_temperatures: DataFrame, city: DataFrame, after: _dt.date = WEATHER_AFTER,
                  country: str = "United States") -> DataFrame:
    """Readings joined by city name alone to every city of that name (whatever its state);
    a reading with no such city keeps one row with a null city_id."""
    readings = weather_readings(raw_temperatures, after, country)
    names = city.where(F.col("city").isNotNull()).select(F.col("city").alias("reading_city"), "city_id")
    return readings.join(names, "reading_city", "left").select(
        "avg_temp", "std_temp", "latitude", "longitude", "city_id")
