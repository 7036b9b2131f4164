"""Pipeline invariants: a backfill equals its months loaded one by one in any order, a rerun
changes nothing, ids do not depend on partitioning, and fact builders keep every input row."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.operators import dimensions, facts
from arrivalake.plans import pipeline
from arrivalake.plans.star import store_star
from arrivalake.sources.raw import RawTables

MONTHLY = ["immigrant", "immigration", "analytics_immigration"]


def _tables(spark, lake):
    return {n: spark.read.parquet(f"{lake}/{n}") for n in MONTHLY}


def _equal(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).count() == 0


def test_backfill_equals_months_one_by_one(spark, odd):
    raw = RawTables(spark, odd)
    one_job = tempfile.mkdtemp(prefix="run-backfill-")
    report = pipeline.backfill_months(spark, raw, one_job, "feb16", "may16")
    months = sorted({r["monthYear"] for r in report.collect()})
    assert months == sorted(["feb16", "mar16", "apr16", "may16"])
    by_month = tempfile.mkdtemp(prefix="run-monthly-")
    for m in ["may16", "feb16", "apr16", "mar16", "apr16"]:
        store_star(spark, raw, by_month, months=[m], names=MONTHLY)
    a, b = _tables(spark, one_job), _tables(spark, by_month)
    for n in MONTHLY:
        assert _equal(a[n], b[n]), n
    pipeline.backfill_months(spark, raw, one_job, "feb16", "may16")
    again = _tables(spark, one_job)
    for n in MONTHLY:
        assert _equal(again[n], b[n]), n
    counts = {(r["table_name"], r["monthYear"]): r["n_rows"] for r in report.collect()}
    arrivals = raw.arrivals().withColumn("m", C.file_month("source_file"))
    for m, n in arrivals.groupBy("m").count().collect():
        if m in months:
            assert counts[("immigrant", m)] == counts[("immigration", m)] == n


def test_city_ids_do_not_depend_on_partitioning(spark, odd):
    raw = RawTables(spark, odd)
    a = dimensions.build_city(raw.airports(), raw.demographics())
    b = dimensions.build_city(raw.airports().repartition(7, "name"), raw.demographics().repartition(3))
    assert _equal(a, b)
    assert dimensions.id_collisions(a).count() == 0
    assert a.count() == a.select("state_code", "city").distinct().count()


def test_fact_builders_keep_every_row(spark, odd):
    arrivals = RawTables(spark, odd).arrivals()
    n = arrivals.count()
    assert facts.build_immigrant(arrivals).count() == n == facts.build_immigration(arrivals).count()
    only = facts.build_immigration(arrivals, ["apr16"])
    assert {r[0] for r in only.select("monthYear").distinct().collect()} == {"apr16"}
    assert only.count() == arrivals.where(F.col("source_file").contains("_apr16_")).count()
