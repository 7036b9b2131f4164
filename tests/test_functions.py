"""Column expressions on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arrivalake.functions import columns as C


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_region_state(spark):
    got = one_col(spark, ["US-MI", "US-U-A", "US", None, ""], "string").select(C.region_state("v")).collect()
    assert [r[0] for r in got] == ["MI", "U", None, None, None]


def test_coordinates(spark):
    row = one_col(spark, ["-74.25, 40.5", "abc", "-74.25"], "string").select(*C.coordinate_parts("v")).collect()
    assert tuple(row[0]) == (-74.25, 40.5)
    assert tuple(row[1]) == (None, None)
    assert tuple(row[2]) == (-74.25, None)


def test_signed_degrees(spark):
    vals = ["40.07N", "3.5S", "12.25E", "100.53W", "12.25", "N", None]
    got = one_col(spark, vals, "string").select(C.signed_degrees("v", "S"), C.signed_degrees("v", "W")).collect()
    assert [r[0] for r in got[:2]] == [40.07, -3.5]
    assert [r[1] for r in got[2:4]] == [12.25, -100.53]
    assert all(r[0] is None and r[1] is None for r in got[4:])


def test_sas_dates(spark):
    got = one_col(spark, [20573.0, 20513.0, -1.9, float("nan"), None], "double").select(C.sas_day("v")).collect()
    assert [r[0] for r in got] == [dt.date(2016, 4, 29), dt.date(2016, 2, 29), dt.date(1959, 12, 31), None, None]


def test_deadline(spark):
    vals = ["10282016", "12319999", "D/S", "02302016", "1028201", "06292O16", None]
    got = one_col(spark, vals, "string").select(C.deadline_timestamp("v")).collect()
    assert [r[0] for r in got] == [dt.datetime(2016, 10, 28), dt.datetime(9999, 12, 31), None, None, None, None, None]


def test_month_tokens(spark):
    df = one_col(spark, ["i94_apr16_sub.sas7bdat", "i94_dec16_sub.sas7bdat", "other.csv"], "string")
    got = df.select(C.file_month("v").alias("m")).select("m", C.month_start("m"), C.month_index("m")).collect()
    assert tuple(got[0]) == ("apr16", dt.date(2016, 4, 1), 2016 * 12 + 3)
    assert got[1][2] - got[0][2] == 8
    assert tuple(got[2]) == (None, None, None)
    assert spark.range(1).select(C.month_token(F.lit(dt.date(2016, 4, 1)))).first()[0] == "apr16"


def test_integer_casts(spark):
    got = one_col(spark, [2.7, -2.7, float("nan"), 9.5e10, None], "double").select(C.to_int("v"), C.to_long("v")).collect()
    assert [r[0] for r in got] == [2, -2, None, None, None]
    assert got[3][1] == 95000000000


def test_gender_recode(spark):
    got = one_col(spark, ["X", "x", "F", None], "string").select(C.recode_gender("v")).collect()
    assert [r[0] for r in got] == ["O", "x", "F", None]


def test_surrogate_key(spark):
    df = spark.createDataFrame([("MI", "Grant"), ("A", None), (None, "A"), ("MI", "Grant")], "s string, c string")
    ids = [r[0] for r in df.select(C.surrogate_key("s", "c")).collect()]
    assert ids[0] == 459612126045654210 == ids[3]
    assert ids[1] != ids[2]


def test_round_half_even(spark):
    assert spark.range(1).select(C.round_half_even(F.lit(2.125))).first()[0] == 2.12


def test_age_bands(spark):
    from arrivalake.operators.reports import age_band
    vals = [None, float("nan"), -0.5, -1.0, 0.0, 17.9, 18.0, 29.0, 30.0, 44.5, 45.0, 64.0, 65.0, 120.0]
    got = [r[0] for r in one_col(spark, vals, "double").select(age_band("v")).collect()]
    assert got == ["unknown", "unknown", "unknown", "unknown", "0-17", "0-17", "18-29", "18-29", "30-44", "30-44",
                   "45-64", "45-64", "65+", "65+"]
