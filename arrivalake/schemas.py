"""Declared schemas of the raw inputs and of the stored tables.

Raw tables are read with these schemas rather than inferred, so a changed delivery is
detected (see ``operators.quality.validate_raw_schema``) instead of silently mislabelled.
"""

from __future__ import annotations

from pyspark.sql import types as T

D, S, I, L = T.DoubleType(), T.StringType(), T.IntegerType(), T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw monthly arrival records, one row per record line; numbers arrive as doubles.
I94_ARRIVALS = _struct([
    ("cicid", D), ("i94yr", D), ("i94mon", D), ("i94cit", D), ("i94res", D), ("i94port", S),
    ("arrdate", D), ("i94mode", D), ("i94addr", S), ("depdate", D), ("i94bir", D), ("i94visa", D),
    ("count", D), ("dtadfile", S), ("visapost", S), ("occup", S), ("entdepa", S), ("entdepd", S),
    ("entdepu", S), ("matflag", S), ("biryear", D), ("dtaddto", S), ("gender", S), ("insnum", S),
    ("airline", S), ("admnum", D), ("fltno", S), ("visatype", S), ("source_file", S),
])

AIRPORT_CODES = _struct([
    ("ident", S), ("type", S), ("name", S), ("elevation_ft", I), ("continent", S), ("iso_country", S),
    ("iso_region", S), ("municipality", S), ("gps_code", S), ("iata_code", S), ("local_code", S),
    ("coordinates", S),
])

CITY_DEMOGRAPHICS = _struct([
    ("city", S), ("state", S), ("median_age", D), ("male_population", L), ("female_population", L),
    ("total_population", L), ("number_of_veterans", L), ("foreign_born", L),
    ("average_household_size", D), ("state_code", S), ("race", S), ("count", L),
])

CITY_TEMPERATURES = _struct([
    ("dt", T.DateType()), ("AverageTemperature", D), ("AverageTemperatureUncertainty", D),
    ("City", S), ("Country", S), ("Latitude", S), ("Longitude", S),
])

STATE_CODES = _struct([("code", S), ("state", S)])
COUNTRY_CODES = _struct([("code", L), ("country", S)])
I94_LABEL_LINES = _struct([("line_no", L), ("text", S)])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "i94_arrivals": I94_ARRIVALS,
    "airport_codes": AIRPORT_CODES,
    "city_demographics": CITY_DEMOGRAPHICS,
    "city_temperatures": CITY_TEMPERATURES,
    "state_codes": STATE_CODES,
    "country_codes": COUNTRY_CODES,
    "i94_label_lines": I94_LABEL_LINES,
}

# Stored star-schema tables.
TS = T.TimestampNTZType()
CITY = _struct([("state_code", S), ("city", S), ("city_id", L)])
STATE_CODE = _struct([("code", S), ("state", S)])
COUNTRY_CODE = _struct([("code", I), ("country", S)])
AIRPORT = _struct([
    ("icao_code", S), ("type", S), ("name", S), ("elevation_ft", I), ("iata_code", S),
    ("airport_latitude", D), ("airport_longitude", D), ("city_id", L),
])
DEMOGRAPHICS = _struct([
    ("male_population", L), ("female_population", L), ("total_population", L), ("num_veterans", L),
    ("foreign_born", L), ("avg_household_size", D), ("race", S), ("median_age", D), ("city_id", L),
])
WEATHER = _struct([("avg_temp", D), ("std_temp", D), ("latitude", D), ("longitude", D), ("city_id", L)])
IMMIGRANT = _struct([
    ("cicid", I), ("from_country_code", I), ("age", I), ("visa_code", I), ("visa_post", S),
    ("occupation", S), ("visa_type", S), ("birth_year", I), ("gender", S), ("monthYear", S),
])
IMMIGRATION = _struct([
    ("cicid", I), ("admnum", L), ("iata_code", S), ("state_code", S), ("airline", S), ("fltno", S),
    ("entdepa", S), ("entdepd", S), ("entdepu", S), ("matflag", S), ("arrival_date", TS),
    ("departure_date", TS), ("deadline_departure", TS), ("monthYear", S),
])
ANALYTICS_AIRPORT = _struct([
    ("name", S), ("elevation_ft", I), ("city", S), ("state", S), ("avg_temp", D), ("std_temp", D),
    ("longitude", D), ("latitude", D),
])
ANALYTICS_IMMIGRATION = _struct([
    ("cicid", I), ("age", I), ("occupation", S), ("gender", S), ("monthYear", S), ("from_country", S),
    ("state", S), ("median_age", D), ("total_population", L), ("foreign_born", L),
])

# The ten stored tables, in build order; the last flag marks month-partitioned tables.
STORED_TABLES: list[tuple[str, T.StructType, bool]] = [
    ("city", CITY, False),
    ("state_code", STATE_CODE, False),
    ("country_code", COUNTRY_CODE, False),
    ("airport", AIRPORT, False),
    ("demographics", DEMOGRAPHICS, False),
    ("weather", WEATHER, False),
    ("immigrant", IMMIGRANT, True),
    ("immigration", IMMIGRATION, True),
    ("analytics_airport", ANALYTICS_AIRPORT, False),
    ("analytics_immigration", ANALYTICS_IMMIGRATION, True),
]
