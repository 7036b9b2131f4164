"""Physical plan shapes: partition pruning, pruned scans, no Python evaluation in the
builders, bucketed rejoin without exchanges, and no cross joins anywhere."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from arrivalake.operators import facts, records, reports
from arrivalake.plans import pipeline, queries
from arrivalake.sources import sinks
from arrivalake.sources.raw import RawTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_prunes_partitions(spark):
    path = tempfile.mkdtemp(prefix="run-prune-") + "/t"
    spark.createDataFrame([(1, "apr16"), (2, "may16")], "k int, monthYear string") \
        .write.partitionBy("monthYear").parquet(path)
    text = plan(spark.read.parquet(path).where(F.col("monthYear") == "apr16"))
    assert "PartitionFilters: [isnotnull(monthYear" in text and "apr16" in text


def test_report_scan_reads_only_needed_columns(spark, sf_small):
    text = plan(queries.arrivals_by_port_month(spark, sf_small))
    assert "ReadSchema: struct<cicid:double,i94port:string,source_file:string>" in text


def test_builders_have_no_python_evaluation(spark, sf_small):
    star = queries._star(spark, sf_small)
    for df in (star.immigration, star.immigrant, star.weather, star.analytics_immigration):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_bucketed_rejoin_has_no_exchange(spark, sf_small):
    lake = tempfile.mkdtemp(prefix="run-bucket-")
    df = pipeline.bucket_fact_tables(spark, RawTables(spark, sf_small), lake, n_buckets=4, prefix="plantest")
    text = plan(df)
    assert "SortMergeJoin" in text and "Exchange" not in text
    raw = RawTables(spark, sf_small).arrivals()
    person, trip = facts.build_immigrant(raw), facts.build_immigration(raw)
    expected = person.join(trip, ["monthYear", "cicid"]).count()
    assert df.count() == expected


def test_no_cross_joins(spark, sf_small):
    for name in ("state_month_over_month", "arrival_climate_profile", "city_name_conflicts",
                 "arrivals_per_capita_by_state", "build_analytics_airport", "age_range_by_country"):
        text = plan(getattr(queries, name)(spark, sf_small))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    from arrivalake.operators.marts import bounded_broadcast
    big = spark.range(1000).withColumn("k", F.col("id") % 7)
    small = spark.range(7).withColumnRenamed("id", "k")
    hinted = big.join(bounded_broadcast(small, max_rows=10), "k")
    unhinted = big.join(bounded_broadcast(small, max_rows=3), "k")
    assert "strategy=broadcast" in hinted._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in unhinted._jdf.queryExecution().analyzed().toString()
    assert hinted.count() == unhinted.count() == 1000


def test_trip_history_computes_the_records_once(spark, sf_small):
    history = reports.traveller_trip_history(records.dedupe_deliveries(RawTables(spark, sf_small).arrivals()))
    assert "i94_arrivals" not in history._jdf.queryExecution().toString() and history.count() > 0


def test_records_are_brought_together_before_they_are_sorted(spark, sf_small):
    text = plan(records.dedupe_deliveries(RawTables(spark, sf_small).arrivals()))
    assert text.count("Exchange") == 1
    assert "Sort" not in text[text.index("Exchange"):]  # what comes after it in the text runs before it


def test_duplicate_keys_move_rows_once(spark, sf_small):
    text = plan(records.duplicate_keys(RawTables(spark, sf_small).arrivals()))
    assert text.count("Exchange") == 1
    assert "Aggregate" not in text[text.index("Exchange"):]


def test_monthly_writes_do_not_sort_their_rows(spark):
    spark.sql("create table if not exists written_by_month (k bigint, monthYear string) using parquet partitioned by (monthYear)")
    query = "explain insert into written_by_month select id, cast(id % 12 as string) from range(100)"
    with sinks.months_side_by_side(spark):
        assert "Sort" not in spark.sql(query).first()[0]
    assert "Sort" in spark.sql(query).first()[0]


def test_all_deliveries_are_merged_at_once(spark, sf_small, monkeypatch):
    merges, merge = [], pipeline.merge_corrections
    monkeypatch.setattr(pipeline, "merge_corrections", lambda *a: (merges.append(a), merge(*a)))
    raw = RawTables(spark, sf_small)
    merged = pipeline.merge_by_month(spark, raw, tempfile.mkdtemp(prefix="run-merge-") + "/t")
    assert len(merges) == 1
    assert merged.count() == raw.arrivals().select("source_file", "cicid").distinct().count()
