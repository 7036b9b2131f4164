"""Month replacement, table checks, expectation checks and column profiles on small tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from arrivalake.operators import quality
from arrivalake.plans import pipeline
from arrivalake.sources.sinks import write_months
from arrivalake.sources.upsert import upsert


def test_month_replacement(spark):
    path = tempfile.mkdtemp(prefix="run-months-") + "/t"
    def rows(data):
        return spark.createDataFrame(data, "k int, monthYear string")

    write_months(rows([(1, "apr16"), (2, "apr16")]), path)
    write_months(rows([(3, "may16")]), path)
    write_months(rows([(4, "apr16")]), path)
    write_months(rows([(4, "apr16")]), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(3, "may16"), (4, "apr16")]
    write_months(rows([]), path, months=["apr16"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(3, "may16")]


def test_month_replacement_under_static_session_setting(spark):
    path = tempfile.mkdtemp(prefix="run-static-") + "/t"
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        write_months(spark.createDataFrame([(1, "apr16")], "k int, monthYear string"), path)
        write_months(spark.createDataFrame([(2, "may16")], "k int, monthYear string"), path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "apr16"), (2, "may16")]


def test_upsert_replaces_and_inserts(spark):
    path = tempfile.mkdtemp(prefix="run-upsert-") + "/t"
    def df(data):
        return spark.createDataFrame(data, "k string, v int, p int")

    upsert(df([("a", 1, 0), ("b", 1, 1)]), path, ["k"], "p")
    upsert(df([("a", 2, 0), ("c", 1, 0), (None, 5, 0)]), path, ["k"], "p")
    upsert(df([("a", 2, 0), (None, 6, 0)]), path, ["k"], "p")
    got = sorted((r["k"] or "", r["v"]) for r in spark.read.parquet(path).collect())
    assert got == [("", 6), ("a", 2), ("b", 1), ("c", 1)]


def test_check_tables_statuses(spark):
    lake = tempfile.mkdtemp(prefix="run-lake-")
    spark.createDataFrame([("S1", "A", 1), ("S2", "B", 2)], "state_code string, city string, city_id bigint") \
        .write.parquet(f"{lake}/city")
    spark.createDataFrame([(1, "may16")], "cicid int, monthYear string").write.partitionBy("monthYear") \
        .parquet(f"{lake}/immigrant")
    report = {r["table_name"]: r for r in pipeline.check_tables(spark, lake, "apr16").collect()}
    assert (report["city"]["n_rows"], report["city"]["status"], report["city"]["n_columns"]) == (2, "ok", 3)
    assert (report["immigrant"]["n_rows"], report["immigrant"]["status"]) == (0, "empty")
    assert report["weather"]["status"] == "unreadable" and report["weather"]["n_rows"] is None
    with pytest.raises(RuntimeError):
        pipeline.enforce(pipeline.check_tables(spark, lake, "apr16"), "table check")


def test_expectations_without_rows_fail(spark):
    airport = spark.createDataFrame([("S", 2.125), ("S", 2.125), ("T", None)], "state string, avg_temp double")
    travellers = spark.createDataFrame([("apr16", "C", 5), ("apr16", "C", None), ("may16", "C", 90)],
                                       "monthYear string, from_country string, age int")
    ok = pipeline.Expectations("S", "apr16", "C", 2.12, 5, 5)
    got = {r["name"]: r for r in pipeline.check_expectations(airport, travellers, ok).collect()}
    assert got["avg_temperature"]["actual"] == 2.12 and all(r["passed"] for r in got.values())
    missing = pipeline.Expectations("NOWHERE", "jan16", "C", 1.0, 1, 1)
    got = pipeline.check_expectations(airport, travellers, missing).collect()
    assert all(r["actual"] is None and r["passed"] is False for r in got)
    with pytest.raises(RuntimeError):
        pipeline.enforce(pipeline.check_expectations(airport, travellers, missing), "expectations")


def test_profile_columns(spark):
    t1 = spark.createDataFrame([(1, "b"), (None, "a")], "x int, y string")
    t2 = spark.createDataFrame([(1, float("nan")), (2, 1.0)], "x int, z double")
    got = {(r["table_name"], r["column_name"]): r for r in quality.profile_columns({"t1": t1, "t2": t2}).collect()}
    assert got[("t1", "x")]["contains_null"] is True and got[("t1", "x")]["null_count"] == 1
    assert got[("t1", "x")]["example_value"] is None and got[("t1", "y")]["example_value"] == "a"
    assert got[("t2", "x")]["contains_null"] is False and got[("t2", "z")]["null_count"] == 0
    assert got[("t2", "z")]["position"] == 2


def test_validate_schema(spark):
    from pyspark.sql import types as T
    declared = {"t": T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])}
    found = {"t": T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())])}
    got = {r["column_name"]: r["status"] for r in quality.validate_schema(spark, declared, found).collect()}
    assert got == {"a": "type_mismatch", "b": "missing", "c": "unexpected"}


def test_months_between():
    assert pipeline.months_between(["jan16", "feb16", "nov16", "dec16"], "feb16", "nov16") == ["feb16", "nov16"]


def test_demographics_consistency(spark):
    cols = ("city string, state string, median_age double, male_population bigint, female_population bigint, "
            "total_population bigint, number_of_veterans bigint, foreign_born bigint, "
            "average_household_size double, state_code string, race string, count bigint")
    row = ("A", "S", 30.0, 10, 10, 20, 1, 1, 2.0, "SC", "R1", 5)
    rows = [row, row, row[:2] + (31.0,) + row[3:], ("B", "S", 30.0, 10, 10, 25, 1, None, 2.0, None, "R1", 5),
            ("B", "S", 30.0, 10, 10, 25, 1, None, 2.0, None, "R2", 5)]
    got = sorted(tuple(r) for r in quality.demographics_consistency(spark.createDataFrame(rows, cols)).collect())
    assert got == [("A", "SC", "duplicate_rows", 3), ("A", "SC", "figures_differ", 3), ("B", None, "sum_mismatch", 2)]




def test_merge_is_idempotent_and_order_free(spark, odd):
    from arrivalake.functions import columns as C
    from arrivalake.operators import facts, records
    from arrivalake.sources.raw import RawTables
    raw = RawTables(spark, odd).arrivals()
    months = sorted(r[0] for r in raw.select(C.file_month("source_file")).distinct().collect())
    half_a = raw.where(C.file_month("source_file").isin(months[:6]) | (F.col("cicid") % 3 == 0))
    half_b = raw.where(~C.file_month("source_file").isin(months[:6]))
    table = tempfile.mkdtemp(prefix="run-merge-") + "/trips"
    for batch in (half_b, half_a, half_b):
        pipeline.merge_corrections(spark, table, batch)
    got = pipeline.read_merged(spark, table)
    current = records.dedupe_deliveries(raw)
    expected = facts.select_months(current, None).select(
        *facts.trip_columns()[:-1], C.compact_date("dtadfile", "yyyyMMdd").alias("file_date"), "monthYear")
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0
