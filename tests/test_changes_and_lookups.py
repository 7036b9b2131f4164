"""Jobs that keep stored tables current or answer from them: changes only, sketches, clustered files, as-of joins."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from arrivalake import schemas
from arrivalake.functions import columns as C
from arrivalake.operators import periods
from arrivalake.operators.asof import asof_join
from arrivalake.operators.records import dedupe_deliveries
from arrivalake.operators.stays import stay_contacts, travellers_present_by_day
from arrivalake.plans import changes, queries
from arrivalake.plans.star import Star, read_stored
from arrivalake.session import LAKE_ROOT_CONF, lake_for
from arrivalake.sources import clustered
from arrivalake.sources.raw import RawTables
from arrivalake.sources.sinks import write_months


def arrivals(spark, rows: list[dict]):
    """Arrival rows made up for a test; columns that aren't given are null."""
    names = schemas.I94_ARRIVALS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.I94_ARRIVALS)


def day(d: dt.date) -> float:
    return float((d - dt.date(1960, 1, 1)).days)


def files(folder: str) -> dict[str, float]:
    return {os.path.join(p, f): os.path.getmtime(os.path.join(p, f)) for p, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_stays_of_random_travellers(spark):
    rng, rows = random.Random(5), []
    for i in range(400):
        a = dt.date(2015, 12, 1) + dt.timedelta(rng.randrange(60))
        leaves = rng.choice([None, float("nan"), *[day(a + dt.timedelta(rng.randrange(-3, 40))) for _ in range(6)]])
        rows.append({"source_file": "i94_jan16_sub", "cicid": float(i), "admnum": float(rng.randrange(40)), "i94port": rng.choice(["A", "B", "hot", "hot"]),
                     "i94addr": rng.choice(["X", "Y", None]), "arrdate": rng.choice([None, day(a), day(a), day(a), day(a) + 0.5]), "depdate": leaves})
    stays = []
    for r in rows:
        end = None if r["depdate"] is None or r["depdate"] != r["depdate"] else int(r["depdate"])
        if r["arrdate"] is not None and (end is None or end >= int(r["arrdate"])):
            stays.append((r["cicid"], r["admnum"], r["i94port"], r["i94addr"], int(r["arrdate"]), 10**6 if end is None else end))
    records = arrivals(spark, rows)
    found = {r.cicid: r.n_contacts for r in stay_contacts(records).collect()}
    assert found == {s[0]: sum(o[1] != s[1] and o[2] == s[2] and o[4] <= s[5] and s[4] <= o[5] for o in stays) for s in stays}

    first, last = dt.date(2016, 1, 1), dt.date(2016, 2, 20)
    got = {(r.day, r.state_code): (r.n_present, r.n_open) for r in travellers_present_by_day(records, first, last).collect()}
    assert len(got) == 51 * 3
    for (d, state), counts in got.items():
        there = [s for s in stays if s[3] == state and s[4] <= day(d) <= s[5]]
        assert counts == (len({s[1] for s in there}), len({s[1] for s in there if s[5] == 10**6})), (d, state)


@pytest.mark.parametrize("span", [3, 40, 10_000])
def test_asof_join_takes_the_latest_row_known(spark, span):
    rng, start = random.Random(span), dt.date(2020, 1, 1)
    pick = lambda: start + dt.timedelta(rng.randrange(60))
    left = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, *[pick() for _ in range(9)]])) for i in range(150)]
    right = [(rng.choice(["a", "a", "b", None]), rng.choice([None, *[pick() for _ in range(9)]]), rng.randrange(50)) for _ in range(60)]
    rows = asof_join(spark.createDataFrame(left, "id int, k string, at date"), spark.createDataFrame(right, "k string, since date, v int"),
                     ["k"], "at", "since", ["since", "v"], span).collect()
    assert len(rows) == len(left)
    for r in rows:
        known = [(s, v) for k, s, v in right if k == r.k is not None and s is not None and r.at is not None and s <= r.at]
        assert (r.since, r.v) == (max(known) if known else (None, None))


def test_periods_are_answered_from_sketches(spark, sf_mid, tmp_path):
    raw, table = RawTables(spark, sf_mid).arrivals(), str(tmp_path / "summaries")
    months = ["jan16", "feb16", "mar16", "apr16"]
    rows = raw.withColumn("m", C.file_month("source_file")).where(F.col("m").isin(months))
    write_months(periods.monthly_summaries(rows), table)
    before = files(table)
    write_months(periods.monthly_summaries(rows.where("m = 'feb16'")), table)
    assert {f for f in before if "feb16" not in f} == {f for f in files(table) if "feb16" not in f}
    got = periods.travellers_by_period(spark.read.parquet(table), months)
    seen = rows.select("i94addr", "admnum", (F.array_position(F.lit(months), F.col("m"))).alias("m")).distinct().collect()
    exact: dict[tuple, set] = {}
    for r in seen:
        for i in range(1, r.m + 1):
            for j in range(r.m, len(months) + 1):
                exact.setdefault((r.i94addr, months[i - 1], months[j - 1]), set()).add(r.admnum)
    estimates = {(r.state_code, r.first_month, r.last_month): r.est_travellers for r in got.collect()}
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())
    one = {r.state_code: r.est_travellers for r in periods.distinct_travellers(spark.read.parquet(table), ["feb16", "mar16"]).collect()}
    assert all(one[s] == pytest.approx(estimates[s, "feb16", "mar16"], rel=0.02) for s in one)


def test_only_changed_months_are_rewritten(spark, sf_small, tmp_path, monkeypatch):
    raw, lake = RawTables(spark, sf_small), str(tmp_path / "lake")
    rows = raw.arrivals().where(C.file_month("source_file").isin("jan16", "feb16", "mar16")).checkpoint()
    corrected = rows.where("source_file like '%feb16%'").orderBy("cicid").limit(1)
    corrected = corrected.withColumn("dtadfile", F.lit("20170101")).withColumn("i94bir", F.col("i94bir") + 1)
    rows = rows.where("dtadfile is null or dtadfile < '20170101'")
    raw = RawTables(spark, sf_small, overrides={"i94_arrivals": rows.unionByName(corrected).checkpoint()})
    wanted = Star(RawTables(spark, sf_small, overrides={"i94_arrivals": dedupe_deliveries(raw.arrivals()).checkpoint()}))

    stopped = []

    def stop_once(df, path, **options):
        if not stopped:
            stopped.append(path)
            raise RuntimeError("stopped on purpose")
        write_months(df, path, **options)

    changes.build_as_of(spark, raw, lake, "20161231")
    before = files(lake)
    monkeypatch.setattr(changes, "write_months", stop_once)
    with pytest.raises(RuntimeError, match="on purpose"):
        changes.apply_changes(spark, raw, lake, "20161231")
    found = changes.apply_changes(spark, raw, lake, "20161231").collect()
    assert [(r.change, r.changed_columns) for r in found] == [("corrected", ["dtadfile", "i94bir"])]
    after = files(lake)
    assert {f for f in before if "feb16" not in f} == {f for f in after if "feb16" not in f}
    for name in changes.MONTHLY_TABLES:
        stored = read_stored(spark, lake, name)
        assert changes.month_digests(stored) == changes.month_digests(wanted.table(name).select(*stored.columns))
    assert {f for f in before if "/immigration/" in f} == {f for f in after if "/immigration/" in f}  # age isn't part of the trip
    changes.apply_changes(spark, raw, lake, "20161231")
    assert files(lake) == after


def test_clustered_files_and_lookups(spark, sf_mid, tmp_path):
    folder, trips = str(tmp_path / "trips"), Star(RawTables(spark, sf_mid)).immigration
    clustered.write_clustered(trips, folder, ["iata_code", "state_code", "arrival_date"], "admnum")
    stored = spark.read.parquet(f"{folder}/rows")
    assert stored.exceptAll(trips).isEmpty() and trips.exceptAll(stored).isEmpty()
    costs = clustered.lookup_costs(spark, folder).groupBy("filter").agg(F.avg(F.col("n_files") / F.col("n_files_total")).alias("share")).collect()
    assert len(costs) == 3 and all(r.share < 0.4 for r in costs), costs
    port, n = stored.groupBy("iata_code").count().orderBy(F.desc("count")).first()
    assert clustered.read_value(spark, folder, "iata_code", port).count() == n
    assert clustered.read_value(spark, folder, "iata_code", "no such port").count() == 0

    ids = [r[0] for r in stored.select("admnum").distinct().orderBy(F.xxhash64("admnum")).limit(10).collect()]
    lookup = stored.where(F.col("admnum").isin(ids))
    assert len(lookup.collect()) >= 10
    scanned = lookup._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < scanned < stored.count() / 2  # the other row groups were skipped by their Bloom filters


def test_a_changed_stored_value_fails_the_expectations(spark, sf_small, tmp_path):
    spark.conf.set(LAKE_ROOT_CONF, str(tmp_path))
    try:
        assert queries.check_expectations(spark, sf_small).count() == 3
        path = f"{lake_for(spark, sf_small)}/analytics_airport"
        warmer = spark.read.parquet(path).withColumn("avg_temp", F.col("avg_temp") + 1).checkpoint()
        warmer.write.mode("overwrite").parquet(path)
        with pytest.raises(RuntimeError, match="avg_temperature"):
            queries.check_expectations(spark, sf_small)
    finally:
        spark.conf.unset(LAKE_ROOT_CONF)


def test_a_monthly_table_is_computed_once_per_write(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            seen.add(len(b))
            yield b

    df = spark.range(100).withColumn("monthYear", F.lit("jan16")).mapInPandas(counted, "id long, monthYear string")
    write_months(df, str(tmp_path / "t"), months=["jan16", "feb16"])
    assert seen.value == 100
    stored = spark.read.parquet(str(tmp_path / "t"))
    assert stored.count() == 100
    write_months(df.where("id < 0"), str(tmp_path / "t"), months=["jan16"])
    assert spark.read.schema(stored.schema).parquet(str(tmp_path / "t")).count() == 0
