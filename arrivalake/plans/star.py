"""The star schema as one set of lazily built DataFrames, and the job that stores it.

``Star`` wires the builders together over a folder of raw tables; nothing runs until a
table is written or collected. ``store_star`` writes the tables in dependency order and
re-reads each stored table for the next step, which cuts the lineage between steps the
same way separate monthly jobs would.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arrivalake import schemas
from arrivalake.operators import dimensions as dims
from arrivalake.operators import facts, marts
from arrivalake.operators.quality import validate_schema
from arrivalake.sources.raw import RawTables, read_raw
from arrivalake.sources.sinks import write_months, write_snapshot

# Output file caps of the small snapshot tables; fact and analytics tables are never capped.
FILE_CAPS = {"city": 2, "state_code": 1, "country_code": 1, "airport": 4, "demographics": 4}
#: Raw tables that each stored table is built from, those of the tables it joins included.
RAW_INPUTS = {
    "city": ["airport_codes", "city_demographics"],
    "state_code": ["state_codes"],
    "country_code": ["country_codes"],
    "airport": ["airport_codes"],
    "demographics": ["city_demographics"],
    "weather": ["city_temperatures", "airport_codes", "city_demographics"],
    "immigrant": ["i94_arrivals"],
    "immigration": ["i94_arrivals"],
    "analytics_airport": ["airport_codes", "city_demographics", "city_temperatures", "state_codes"],
    "analytics_immigration": ["i94_arrivals", "country_codes", "state_codes", "airport_codes", "city_demographics"],
}
MONTHLY = {name for name, _, monthly in schemas.STORED_TABLES if monthly}


class Star:
    """Star-schema tables computed from raw inputs (or from stored tables when given)."""

    def __init__(self, raw: RawTables, months: list[str] | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.raw, self.months = raw, months
        self._given = dict(tables or {})

    def _t(self, name: str, build) -> DataFrame:
        return self._given[name] if name in self._given else build()

    @cached_property
    def city(self) -> DataFrame:
        return self._t("city", lambda: dims.build_city(self.raw.airports(), self.raw.demographics()))

    @cached_property
    def state_code(self) -> DataFrame:
        return self._t("state_code", lambda: dims.build_state_code(self.raw.state_codes()))

    @cached_property
    def country_code(self) -> DataFrame:
        return self._t("country_code", lambda: dims.build_country_code(self.raw.country_codes()))

    @cached_property
    def airport(self) -> DataFrame:
        return self._t("airport", lambda: dims.build_airport(self.raw.airports()))

    @cached_property
    def demographics(self) -> DataFrame:
        return self._t("demographics", lambda: dims.build_demographics(self.raw.demographics()))

    @cached_property
    def weather(self) -> DataFrame:
        return self._t("weather", lambda: dims.build_weather(self.raw.temperatures(), self.city))

    @cached_property
    def immigrant(self) -> DataFrame:
        return self._t("immigrant", lambda: facts.build_immigrant(self.raw.arrivals_of(self.months), self.months))

    @cached_property
    def immigration(self) -> DataFrame:
        return self._t("immigration", lambda: facts.build_immigration(self.raw.arrivals_of(self.months), self.months))

    @cached_property
    def state_demographics(self) -> DataFrame:
        return marts.state_demographics(self.demographics, self.city)

    @cached_property
    def analytics_airport(self) -> DataFrame:
        return self._t("analytics_airport", lambda: marts.build_analytics_airport(
            self.airport, self.city, self.state_code, self.weather))

    @cached_property
    def analytics_immigration(self) -> DataFrame:
        return self._t("analytics_immigration", lambda: marts.build_analytics_immigration(
            self.immigrant, self.immigration, self.country_code, self.state_code, self.state_demographics))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def store_table(spark: SparkSession, star: Star, name: str, lake: str,
                months: list[str] | None = None) -> DataFrame:
    """Write one star table under ``lake`` (snapshot or month replacement) and return the stored table."""
    path = f"{lake}/{name}"
    df = star.table(name)
    if name in MONTHLY:
        write_months(df, path, months=months)
    else:
        write_snapshot(df, path, FILE_CAPS.get(name))
    return read_stored(spark, lake, name)


def read_stored(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """A stored table with its columns in declared order (partition columns come last on read)."""
    schema = dict((n, s) for n, s, _ in schemas.STORED_TABLES)[name]
    return spark.read.parquet(f"{lake}/{name}").select(*schema.fieldNames())


def require_raw_schemas(spark: SparkSession, raw: RawTables, names: list[str] | None = None) -> None:
    """Fails when the columns or types of a raw table (all when ``names`` is None) differ from the declared ones."""
    found = {name: read_raw(spark, raw.root, name, declared=False).schema
             for name in names or schemas.RAW_SCHEMAS if name not in raw.overrides}
    declared = {name: schemas.RAW_SCHEMAS[name] for name in found}
    bad = validate_schema(spark, declared, found).where("status <> 'ok'").collect() if found else []
    if bad:
        raise RuntimeError("raw schema check failed: " + ", ".join(
            f"{r['table_name']}.{r['column_name']} {r['status']}" for r in bad))


def store_star(spark: SparkSession, raw: RawTables, lake: str, months: list[str] | None = None,
               names: list[str] | None = None) -> dict[str, DataFrame]:
    """Build and store the star tables in dependency order; each later step reads the stored
    earlier tables. Monthly tables replace only ``months`` (all present months when None).
    Nothing is written when a raw table behind one of them has other columns than declared."""
    order = [n for n, _, _ in schemas.STORED_TABLES]
    wanted = names or order
    require_raw_schemas(spark, raw, sorted({t for n in wanted for t in RAW_INPUTS[n]}))
    stored: dict[str, DataFrame] = {}
    for name in order:
        if name not in wanted:
            continue
        star = Star(raw, months, for_months(stored, months))
        if name == "city":
            check_city_ids(star.city)  # before the stored table is replaced
        stored[name] = store_table(spark, star, name, lake, months)
    return stored


def for_months(stored: dict[str, DataFrame], months: list[str] | None) -> dict[str, DataFrame]:
    """Stored monthly tables restricted to the months being built (a partition filter)."""
    if not months:
        return dict(stored)
    from pyspark.sql import functions as F
    return {n: (df.where(F.col("monthYear").isin(list(months))) if n in MONTHLY else df)
            for n, df in stored.items()}


def check_city_ids(city: DataFrame) -> None:
    """Fails when two different (state_code, city) pairs received the same id."""
    if dims.id_collisions(city).limit(1).count():
        raise RuntimeError("city_id collision: two city pairs hash to the same id")
