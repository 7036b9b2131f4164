"""Round trips through the text formats the raw tables are delivered in: comma CSV with a
header, semicolon CSV whose header has spaces and hyphens, and two-column code lists."""

from __future__ import annotations

import tempfile

from arrivalake import schemas
from arrivalake.sources.raw import RawTables, scan_code_list, scan_csv, scan_delimited

DEMOGRAPHICS_HEADER = ["City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
                       "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count"]


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_round_trip(spark, odd):
    base = tempfile.mkdtemp(prefix="run-csv-")
    raw = RawTables(spark, odd)
    airports = raw.airports()
    airports.write.option("header", True).csv(f"{base}/airports")
    back = scan_csv(spark, f"{base}/airports", schemas.AIRPORT_CODES)
    assert _same(back, airports)


def test_reordered_header_binds_by_name(spark, odd):
    base = tempfile.mkdtemp(prefix="run-csv-")
    codes = RawTables(spark, odd).state_codes()
    codes.select("state", "code").write.option("header", True).csv(f"{base}/codes")
    assert _same(scan_code_list(spark, f"{base}/codes", schemas.STATE_CODES), codes)


def test_semicolon_file_with_spaced_header(spark, odd):
    base = tempfile.mkdtemp(prefix="run-csv-")
    demo = RawTables(spark, odd).demographics()
    demo.toDF(*DEMOGRAPHICS_HEADER).write.option("header", True).option("sep", ";").csv(f"{base}/demo")
    back = scan_delimited(spark, f"{base}/demo", ";", schemas.CITY_DEMOGRAPHICS)
    assert back.columns == schemas.CITY_DEMOGRAPHICS.fieldNames()
    assert _same(back, demo)
    inferred = scan_delimited(spark, f"{base}/demo", ";")
    assert inferred.columns == schemas.CITY_DEMOGRAPHICS.fieldNames()


def test_landing_rejects_mismatched_files_and_lands_each_month_once(spark, sf_small):
    from pyspark.sql import functions as F

    from arrivalake.functions import columns as C
    from arrivalake.sources.landing import land_files, landed_arrivals
    base = tempfile.mkdtemp(prefix="run-land-")
    raw = RawTables(spark, sf_small).arrivals()
    months = sorted(r[0] for r in raw.select(C.file_month("source_file")).distinct().collect())[:3]
    files = []
    for m in months:
        f = f"{base}/in/i94_{m}_sub.parquet"
        raw.where(C.file_month("source_file") == m).write.parquet(f)
        files.append(f)
    # a delivery with one column retyped, made for the test
    bad = f"{base}/in/i94_xyz16_sub.parquet"
    raw.limit(3).withColumn("i94yr", F.col("i94yr").cast("string")).write.parquet(bad)
    report = {r["file"]: r["status"] for r in land_files(spark, files[:2] + [bad], f"{base}/landing").collect()}
    assert report[bad] == "rejected" and all(report[f] == "landed" for f in files[:2])
    report = {r["file"]: r["status"] for r in land_files(spark, files, f"{base}/landing").collect()}
    assert [report[f] for f in files] == ["skipped", "skipped", "landed"]
    landed = landed_arrivals(spark, f"{base}/landing")
    expected = raw.withColumn("monthYear", C.file_month("source_file")).where(F.col("monthYear").isin(months))
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected.select(*landed.columns)).count() == 0
    assert spark.read.parquet(f"{base}/landing/_reports").where("status = 'rejected'").count() == 1
