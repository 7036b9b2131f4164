"""Jobs over many records read them once and keep only what they need."""

from __future__ import annotations

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.operators import models, quality, records, stays
from arrivalake.plans import changes, queries
from arrivalake.sources import clustered
from arrivalake.sources.raw import RawTables


def counted(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """``df`` with a counter of the rows that were computed from it."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def see(name):
        seen.add(1)
        return name

    return df.withColumn("source_file", F.udf(see, "string").asNondeterministic()("source_file")), seen


def test_changed_records_are_found_in_one_pass(spark, sf_small, tmp_path):
    rows, seen = counted(RawTables(spark, sf_small).arrivals())
    changes.apply_changes(spark, RawTables(spark, sf_small, overrides={"i94_arrivals": rows}), str(tmp_path / "lake"), "20161130")
    assert seen.value == RawTables(spark, sf_small).arrivals().count()


def test_identities_compute_the_records_once(spark, sf_small):
    rows, seen = counted(RawTables(spark, sf_small).arrivals())
    models.traveller_identities(rows, spark).collect()
    assert seen.value == RawTables(spark, sf_small).arrivals().count()


def test_contacts_compute_the_records_once(spark, sf_small):
    rows, seen = counted(RawTables(spark, sf_small).arrivals())
    stays.stay_contacts(rows).collect()
    assert seen.value == RawTables(spark, sf_small).arrivals().count()


def test_clustered_tables_compute_their_rows_once(spark, sf_small, tmp_path):
    rows, seen = counted(RawTables(spark, sf_small).arrivals())
    clustered.write_clustered(rows, str(tmp_path / "trips"), ["i94port", "i94addr"], "admnum", least_files=4)
    assert seen.value == RawTables(spark, sf_small).arrivals().count()


@pytest.mark.parametrize("name", ["stay_conflicts", "track_travellers", "arrival_weather"])
def test_reports_on_few_columns_leave_the_others_alone(spark, sf_small, monkeypatch, name):
    def whole_rows(raw):
        raise AssertionError("compares whole rows although no record needs it")

    monkeypatch.setattr(records, "dedupe_deliveries", whole_rows)
    assert getattr(queries, name)(spark, sf_small).count() > 0


def test_record_links_are_counted_after_they_are_brought_together(spark):
    rows = spark.createDataFrame([(1, "jan16"), (1, "jan16"), (2, "jan16"), (None, "jan16")], "cicid int, monthYear string")
    known = spark.createDataFrame([(1, "jan16"), (1, "jan16"), (3, "jan16")], "cicid int, monthYear string")
    counted = quality._count_records(rows, known, keys_per_task=2)
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")  # printed from the last step to the first
    assert {tuple(r) for r in counted.collect()} == {(1, "jan16", 2, True), (2, "jan16", 1, None), (None, "jan16", 1, None), (3, "jan16", 0, True)}
