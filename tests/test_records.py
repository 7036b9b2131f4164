"""Record dedupe and duplicate profiles against a brute-force version in pandas, on the odd
folder (repeated rows and keys) and on a few hand-made versions."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from arrivalake.operators import records
from arrivalake.sources.raw import RawTables


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, 0) if v is None else (2, 0)
    return (1, v)


def brute_force_current(rows: list[dict], columns: list[str]) -> set[tuple]:
    groups: dict = {}
    for r in rows:
        groups.setdefault((r["source_file"], r["cicid"]), []).append(r)
    out = set()
    for versions in groups.values():
        best_file = max((v["dtadfile"] for v in versions if v["dtadfile"] is not None), default=None)
        cands = [v for v in versions if v["dtadfile"] == best_file]
        cands.sort(key=lambda v: tuple(_sort_key(v[c]) for c in columns))
        out.add(tuple(cands[0][c] for c in columns))
    return out


def test_dedupe_matches_brute_force(spark, odd):
    raw = RawTables(spark, odd).arrivals()
    cols = raw.columns
    expected = brute_force_current([r.asDict() for r in raw.collect()], cols)
    got = {tuple(r) for r in records.dedupe_deliveries(raw).collect()}
    assert got == expected


def test_dedupe_prefers_later_filing_then_first_row(spark):
    cols = "source_file string, cicid double, dtadfile string, depdate double"
    df = spark.createDataFrame([
        ("f1", 1.0, "20160101", None), ("f1", 1.0, "20160105", 20500.0), ("f1", 1.0, None, 1.0),
        ("f1", 2.0, "20160101", 3.0), ("f1", 2.0, "20160101", None), ("f1", 2.0, "20160101", 3.0),
        ("f2", 1.0, None, 7.0), ("f2", 1.0, None, None),
    ], cols)
    got = sorted(tuple(r) for r in records.dedupe_deliveries(df).collect())
    assert got == [("f1", 1.0, "20160105", 20500.0), ("f1", 2.0, "20160101", None), ("f2", 1.0, None, None)]


def test_duplicate_keys_match_pandas(spark, odd):
    raw = RawTables(spark, odd).arrivals()
    pdf = pd.DataFrame([r.asDict() for r in raw.collect()]).astype(object).where(lambda d: d.notna(), "<null>")
    n_rows = pdf.groupby(["source_file", "cicid"]).size()
    n_distinct = pdf.drop_duplicates().groupby(["source_file", "cicid"]).size()
    expected = {(k[0], k[1], int(n_rows[k]), int(n_distinct[k])) for k in n_rows.index if n_rows[k] > 1}
    got = {tuple(r) for r in records.duplicate_keys(raw).collect()}
    assert got == expected


def test_trip_history_with_a_hot_traveller(spark):
    """One made-up traveller holds most rows, spread over days, months and record numbers;
    small buckets force ranking across many buckets of the same day."""
    import datetime as dt
    import random

    from arrivalake.operators.reports import traveller_trip_history
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        month = rng.choice(["jan16", "feb16"])
        adm = 10000000000.0 if i % 10 else 10000000000.0 + i
        arr = None if i % 97 == 0 else 20454.0 + rng.randint(0, 5)
        rows.append((f"i94_{month}_sub.sas7bdat", float(i), adm, arr))
    df = spark.createDataFrame(rows, "source_file string, cicid double, admnum double, arrdate double")
    got = {(r["monthYear"], r["cicid"]): (r["trip_no"], r["days_since_previous"])
           for r in traveller_trip_history(df, bucket_size=16).collect()}
    by_traveller = {}
    for f, c, a, d in rows:
        m = f[4:9]
        day = None if d is None else dt.date(1960, 1, 1) + dt.timedelta(days=int(d))
        by_traveller.setdefault(int(a), []).append((day, {"jan16": 0, "feb16": 1}[m], int(c), m))
    for trips in by_traveller.values():
        trips.sort(key=lambda t: (t[0] is None, t[0] or dt.date.min, t[1], t[2]))
        prev = None
        for n, (day, _, c, m) in enumerate(trips, start=1):
            gap = None if n == 1 or day is None or prev is None else (day - prev).days
            assert got[(m, c)] == (n, gap)
            prev = day


def test_stored_records_serve_reports(spark, odd):
    from arrivalake.plans import queries
    from arrivalake.operators import reports
    stored = queries.store_records(spark, odd)
    assert stored.drop("monthYear").exceptAll(records.dedupe_deliveries(RawTables(spark, odd).arrivals())).count() == 0
    a = reports.visa_pivot_by_month(stored)
    b = queries.visa_pivot_by_month(spark, odd)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_month_filters_reach_the_raw_rows(spark, odd):
    current = records.with_month(records.dedupe_deliveries(RawTables(spark, odd).arrivals())).where("monthYear = 'apr16'")
    plan = current._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("apr16")


def test_current_values_equal_those_of_whole_records(spark, odd):
    columns = ["source_file", "cicid", "admnum", "depdate", "i94addr"]
    raw = RawTables(spark, odd).arrivals()
    again = raw.limit(50).checkpoint()
    # made up: versions of one filing day that differ in a column asked for, and in one that sorts before it
    raw = raw.unionByName(again.withColumns({"depdate": F.lit(1.0), "i94yr": F.lit(9999.0)})).unionByName(again.withColumn("i94addr", F.lit("ZZ"))).checkpoint()
    got, expected = records.current_values(raw, *columns[2:]), records.dedupe_deliveries(raw).select(*columns)
    assert got.columns == columns
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
