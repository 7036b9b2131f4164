"""Monthly fact tables split from raw arrival rows: the person (``immigrant``) and the trip
(``immigration``). Both keep one row per input row and are stamped with the file month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.functions import columns as C


def select_months(raw: DataFrame, months: list[str] | None) -> DataFrame:
    """Raw rows of the given file months (all when None), with ``monthYear`` added."""
    df = raw.withColumn("monthYear", C.file_month("source_file"))
    if months:
        df = df.where(F.col("monthYear").isin(list(months)))
    return df


def person_columns() -> list:
    return [
        C.to_int("cicid").alias("cicid"),
        C.to_int("i94res").alias("from_country_code"),
        C.to_int("i94bir").alias("age"),
        C.to_int("i94visa").alias("visa_code"),
        F.col("visapost").alias("visa_post"),
        F.col("occup").alias("occupation"),
        F.col("visatype").alias("visa_type"),
        C.to_int("biryear").alias("birth_year"),
        C.recode_gender("gender").alias("gender"),
        F.col("monthYear"),
    ]


def trip_columns() -> list:
    return [
        C.to_int("cicid").alias("cicid"),
        C.to_long("admnum").alias("admnum"),
        F.col("i94port").alias("iata_code"),
        F.col("i94addr").alias("state_code"),
        "airline", "fltno", "entdepa", "entdepd", "entdepu", "matflag",
        C.sas_timestamp("arrdate").alias("arrival_date"),
        C.sas_timestamp("depdate").alias("departure_date"),
        C.deadline_timestamp("dtaddto").alias("deadline_departure"),
        F.col("monthYear"),
    ]


def build_immigrant(raw: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Person half of each record: codes as integers, gender 'X' recoded to 'O'."""
    return select_months(raw, months).select(*person_columns())


def build_immigration(raw: DataFrame, months: list[str] | None = None) -> DataFrame:
    """Trip half of each record: day counts and the admitted-until text as dates."""
    return select_months(raw, months).select(*trip_columns())
