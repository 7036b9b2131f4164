"""Hot records, long chains, damaged tables and text at the edge of a format. All rows are made up."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from arrivalake import schemas
from arrivalake.functions import columns as C
from arrivalake.operators import labels, marts, models
from arrivalake.plans import pipeline


def test_a_long_chain_is_one_traveller(spark):
    n = 1000  # record i shares its admission number with i + 1 or its identity fields with i - 1
    rows = [("i94_jan16_sub.sas7bdat", float(i), float(i // 2), 20454.0 + i, 20454.0 + i, float(1000 + (i + 1) // 2), "M", float((i + 1) // 2), 1.0, "X") for i in range(n)]
    recs = spark.createDataFrame(rows, "source_file string, cicid double, admnum double, arrdate double, depdate double, biryear double, gender string, i94cit double, i94res double, visapost string")
    assert models.traveller_identities(recs, spark).select("traveller_id").distinct().count() == 1


def test_a_repeated_record_is_counted_without_its_pairs(spark):
    persons = spark.range(3000).select(F.lit("jan16").alias("monthYear"), F.lit(7).alias("cicid"), F.lit(1).alias("from_country_code"), (F.col("id") % 90).cast("int").alias("age"))
    trips = spark.range(5000).select(F.lit("jan16").alias("monthYear"), F.lit(7).alias("cicid"), F.lit("MI").alias("state_code"))
    demo = spark.createDataFrame([("MI",)], "state_code string")
    counts = marts.traveller_counts(persons, trips, spark.createDataFrame([(1, "A")], "code int, country string"), spark.createDataFrame([("MI", "MICHIGAN")], "code string, state string"), demo)
    assert marts.age_range_by_country(counts).first().asDict() == {"monthYear": "jan16", "from_country": "A", "min_age": 0, "max_age": 89, "n_rows": 15_000_000}
    assert marts.dropped_records_audit(persons, trips, demo).first()["kept_rows"] == 15_000_000


def test_a_corrupt_table_does_not_stop_the_other_checks(spark):
    lake = tempfile.mkdtemp(prefix="run-lake-")
    names = [n for n, _, _ in schemas.STORED_TABLES]
    spark.createDataFrame([("MI", "MICHIGAN")], "code string, state string").write.parquet(f"{lake}/state_code")
    os.mkdir(f"{lake}/city")
    with open(f"{lake}/city/part-0.parquet", "w") as f:
        f.write("corrupted for the test")
    found = {r[0]: r["status"] for r in pipeline.check_tables(spark, lake, "jan16").collect()}
    assert found == {n: "ok" if n == "state_code" else "unreadable" for n in names}


def test_a_line_that_closes_and_opens_a_comment(spark):
    text = ["value $x", "/* one", "'A' = 'no' */ 'B' = 'yes' /* more", "'C' = 'no'", "*/ 'D' = 'yes'", "/* a */ 'E' = 'yes'", "/* b", "/* c */ 'F' = 'yes'", ";"]
    lines = spark.createDataFrame(list(enumerate(text, 1)), "line_no long, text string")
    assert sorted(r["code"] for r in labels.extract_code_labels(lines).collect()) == ["B", "D", "E", "F"]


def test_coordinates_are_plain_numbers(spark):
    df = spark.createDataFrame([("40.5d, 12f",), ("-40.5, 1e1",), ("7",)], "v string").select(*C.coordinate_parts("v"))
    assert [tuple(r) for r in df.collect()] == [(None, None), (-40.5, 10.0), (7.0, None)]
