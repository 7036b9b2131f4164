"""Temperature analyses per place, and the spatial match of airports to temperature places.

A place is (City, Country, Latitude, Longitude) as given. Aggregations are grouped by
place (and calendar month), so partial aggregation keeps shuffles to one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.operators import dimensions as dims
from arrivalake.operators.asof import asof_join
from arrivalake.operators.marts import bounded_broadcast
from arrivalake.session import checkpoint_dir

PLACE = ["City", "Country", "Latitude", "Longitude"]
EARTH_RADIUS_KM = 6371.0


def _readings(temps: DataFrame) -> DataFrame:
    return temps.where(F.col("AverageTemperature").isNotNull())


def city_monthly_climatology(temps: DataFrame, first_year: int | None = None,
                             last_year: int | None = None) -> DataFrame:
    """Per place and calendar month: readings, mean, minimum and maximum temperature."""
    df = _readings(temps)
    if first_year is not None:
        df = df.where(F.year("dt") >= first_year)
    if last_year is not None:
        df = df.where(F.year("dt") <= last_year)
    t = F.col("AverageTemperature")
    return (df.groupBy(*PLACE, F.month("dt").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings"), F.avg(t).alias("mean_temp"),
                 F.min(t).alias("min_temp"), F.max(t).alias("max_temp")))


def city_temperature_trend(temps: DataFrame) -> DataFrame:
    """Least-squares warming trend per place in degrees per decade (covariance over variance,
    both computed with Spark's numerically stable streaming aggregates)."""
    t = F.year("dt") + (F.month("dt") - 1) / 12.0
    df = _readings(temps).select(*PLACE, "dt", t.alias("t"), F.col("AverageTemperature").alias("y"))
    return (df.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count_distinct("t").alias("_times"), F.covar_pop("t", "y").alias("_cov"), F.var_pop("t").alias("_var"))
        .where(F.col("_times") >= 2)
        .select(*PLACE, "n_readings", "first_dt", "last_dt",
                (F.col("_cov") / F.col("_var") * 10).alias("slope_per_decade")))


def temperature_anomalies(temps: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings beyond ``threshold`` population standard deviations of their place and month."""
    df = _readings(temps).select(*PLACE, "dt", F.month("dt").alias("_m"), F.col("AverageTemperature").alias("temp"))
    stats = df.groupBy(*PLACE, "_m").agg(F.avg("temp").alias("mean_temp"), F.stddev_pop("temp").alias("std_temp"))
    return (df.join(stats, PLACE + ["_m"])
            .where((F.col("std_temp") > 0) & (F.abs(F.col("temp") - F.col("mean_temp")) > threshold * F.col("std_temp")))
            .select(*PLACE, "dt", "temp", "mean_temp", "std_temp",
                    ((F.col("temp") - F.col("mean_temp")) / F.col("std_temp")).alias("z")))


def arrival_climate_profile(records: DataFrame, city: DataFrame, temps: DataFrame,
                            country: str = "United States") -> DataFrame:
    """Records per destination state and arrival calendar month, with the mean temperature of
    the state's named cities in that month (each reading once per state)."""
    day = C.sas_day("arrdate")
    counts = (records.where(F.col("i94addr").isNotNull() & day.isNotNull())
              .groupBy(F.col("i94addr").alias("state_code"), F.month(day).alias("month"))
              .agg(F.count(F.lit(1)).alias("n_records")))
    names = (city.where(F.col("state_code").isNotNull() & F.col("city").isNotNull())
             .select("state_code", F.col("city").alias("City")).distinct())
    readings = (_readings(temps).where(F.col("Country") == country)
                .select("City", F.month("dt").alias("month"), "AverageTemperature"))
    climate = (readings.join(names, "City")
               .groupBy("state_code", "month").agg(F.avg("AverageTemperature").alias("mean_temp")))
    return counts.join(climate, ["state_code", "month"], "left").select(
        "state_code", F.col("month").cast("int"), "n_records", "mean_temp")


def city_name_conflicts(city: DataFrame, temps: DataFrame, country: str = "United States") -> DataFrame:
    """City names found with two or more state codes, and the US temperature places with the name."""
    named = city.where(F.col("city").isNotNull() & F.col("state_code").isNotNull())
    conflicts = (named.groupBy("city").agg(F.count_distinct("state_code").cast("int").alias("n_states"),
                                           F.sort_array(F.collect_set("state_code")).alias("state_codes"))
                 .where(F.col("n_states") >= 2))
    places = (temps.where(F.col("Country") == country)
              .groupBy(F.col("City").alias("city"))
              .agg(F.count_distinct("City", "Latitude", "Longitude").alias("weather_places")))
    return (conflicts.join(places, "city", "left")
            .select("city", "n_states", "state_codes",
                    F.coalesce(F.col("weather_places"), F.lit(0)).cast("bigint").alias("weather_places")))


def unmatched_airports(raw_airports: DataFrame, country: str = "US") -> DataFrame:
    """The country's airports without a city or state part, so without a city id."""
    state = C.region_state("iso_region")
    no_city, no_state = F.col("municipality").isNull(), state.isNull()
    reason = (F.when(no_city & no_state, "no_city_no_state").when(no_city, "no_city").when(no_state, "no_state"))
    return (dims.us_airports(raw_airports, country)
            .select("ident", "municipality", "iso_region", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ---- nearest place by great-circle distance --------------------------------------------

def _unit_vector(lat, lon):
    phi, lam = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def haversine_km(lat1, lon1, lat2, lon2):
    """Great-circle distance in kilometres on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _with_xyz(df: DataFrame, lat: str, lon: str) -> DataFrame:
    x, y, z = _unit_vector(F.col(lat), F.col(lon))
    return df.withColumn("_x", x).withColumn("_y", y).withColumn("_z", z)


def _cells(size: float):
    return [F.floor(F.col(a) / F.lit(size)).cast("bigint").alias(f"_c{a[-1]}") for a in ("_x", "_y", "_z")]


OFFSETS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def nearest_places(airports: DataFrame, places: DataFrame, start_cell: float = 1.0 / 32,
                   checkpoint: bool = True) -> DataFrame:
    """Exact nearest place for each airport, by a multi-resolution grid on the unit sphere.

    Points become 3-D unit vectors; the great-circle distance grows with their straight-line
    (chord) distance, so the nearest by chord is the nearest by great circle. At a level
    with cell size ``s``, an airport is joined only to places in the 27 cells around its own
    (an equi-join on cell ids, never all pairs). Any place outside those cells is more than
    ``s`` away, so a best candidate within ``s`` is the exact answer. Unresolved airports
    move to the next level with doubled cells; once ``s`` exceeds the sphere's diameter
    every place is a candidate. The unresolved set is checkpointed per level to keep the
    plan small.

    ``airports``: (ident, lat, lon); ``places``: (place_city, place_lat_text, place_lon_text,
    place_latitude, place_longitude). Ties go to the smaller City, then Latitude, then
    Longitude text.
    """
    a = _with_xyz(airports, "lat", "lon").select("ident", "lat", "lon", "_x", "_y", "_z")
    p = _with_xyz(places, "place_latitude", "place_longitude")
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k")) for i, j, k in OFFSETS])
    results = []
    size = start_cell
    pending = a
    while True:
        final = size > 2.0
        pc = p.select("*", *_cells(size))
        ac = (pending.select("*", *_cells(size)).select("*", F.inline(offsets))
              .select("ident", "lat", "lon", "_x", "_y", "_z",
                      (F.col("_cx") + F.col("i")).alias("_cx"), (F.col("_cy") + F.col("j")).alias("_cy"),
                      (F.col("_cz") + F.col("k")).alias("_cz")))
        cand = ac.alias("a").join(pc.alias("p"), ["_cx", "_cy", "_cz"])
        chord = F.sqrt(F.pow(F.col("a._x") - F.col("p._x"), 2) + F.pow(F.col("a._y") - F.col("p._y"), 2)
                       + F.pow(F.col("a._z") - F.col("p._z"), 2))
        dist = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("p.place_latitude"), F.col("p.place_longitude"))
        best = (cand.select(F.col("a.ident").alias("ident"),
                            F.struct(dist.alias("distance_km"), F.col("p.place_city").alias("c"),
                                     F.col("p.place_lat_text").alias("lt"), F.col("p.place_lon_text").alias("ln"),
                                     F.col("p.place_latitude").alias("la"), F.col("p.place_longitude").alias("lo"),
                                     chord.alias("chord")).alias("b"))
                .groupBy("ident").agg(F.min("b").alias("b")))
        done = best if final else best.where(F.col("b.chord") <= F.lit(size * (1 - 1e-9)))
        if checkpoint and not final:
            done = done.checkpoint()
        results.append(done.select("ident", F.col("b.c").alias("place_city"), F.col("b.la").alias("place_latitude"),
                                   F.col("b.lo").alias("place_longitude"), F.col("b.distance_km").alias("distance_km")))
        if final:
            break
        pending = pending.join(done.select("ident"), "ident", "left_anti")
        if checkpoint:
            pending = pending.checkpoint()
            if pending.isEmpty():
                break
        size *= 2
    return reduce_union(results)


def reduce_union(parts: list[DataFrame]) -> DataFrame:
    """Union of same-schema DataFrames by column name."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def nearest_weather_city(raw_airports: DataFrame, temps: DataFrame, country_code: str = "US",
                         country: str = "United States") -> DataFrame:
    """Nearest US temperature place for each US airport with parsed coordinates."""
    lon, lat = C.coordinate_parts("coordinates")
    airports = (dims.us_airports(raw_airports, country_code).select("ident", lat.alias("lat"), lon.alias("lon"))
                .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    places = (temps.where(F.col("Country") == country)
              .select(F.col("City").alias("place_city"), F.col("Latitude").alias("place_lat_text"),
                      F.col("Longitude").alias("place_lon_text")).distinct()
              .select("*", C.signed_degrees("place_lat_text", "S").alias("place_latitude"),
                      C.signed_degrees("place_lon_text", "W").alias("place_longitude"))
              .where(F.col("place_latitude").isNotNull() & F.col("place_longitude").isNotNull()))
    return nearest_places(airports, places)



def arrival_weather(records: DataFrame, raw_airports: DataFrame, temps: DataFrame, country_code: str = "US", country: str = "United States") -> DataFrame:
    """Each record with the latest reading, known on its arrival day, for that time of year at its port's temperature place.

    Readings are looked up once per port and day, however many records share them.
    """
    checkpoint_dir(records.sparkSession)
    arrivals = records.select(C.file_month("source_file").alias("monthYear"), C.to_int("cicid").alias("cicid"), C.sas_day("arrdate").alias("arrival_day"),
                              F.col("i94port").alias("port"))
    ports = (raw_airports.where((F.col("iso_country") == country_code) & F.col("iata_code").isNotNull())
             .groupBy(F.col("iata_code").alias("port")).agg(F.min("ident").alias("ident")))
    near = nearest_weather_city(raw_airports.join(ports.select("ident"), "ident", "left_semi"), temps, country_code, country)
    places = ports.join(near, "ident").select("port", "place_city", "place_latitude", "place_longitude")
    readings = temps.where((F.col("Country") == country) & F.col("AverageTemperature").isNotNull() & ~F.isnan("AverageTemperature")).select(
        F.col("City").alias("place_city"), C.signed_degrees("Latitude", "S").alias("place_latitude"), C.signed_degrees("Longitude", "W").alias("place_longitude"),
        F.month("dt").alias("season"), F.col("dt").alias("reading_date"), F.col("AverageTemperature").alias("temp"))
    port_days = arrivals.select("port", "arrival_day").distinct().join(places, "port").withColumn("season", F.month("arrival_day"))
    known = asof_join(port_days, readings, ["place_city", "place_latitude", "place_longitude", "season"], "arrival_day", "reading_date", ["reading_date", "temp"])
    known = known.select(F.col("port").alias("_port"), F.col("arrival_day").alias("_day"), "place_city", "reading_date", "temp")
    same = (F.col("port") == F.col("_port")) & F.col("arrival_day").eqNullSafe(F.col("_day"))
    return arrivals.join(bounded_broadcast(known), same, "left").select("monthYear", "cicid", "arrival_day", "port", "place_city", "reading_date", "temp")
