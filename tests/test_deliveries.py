"""Text deliveries, checks before a build, links between stored tables and interrupted upserts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from arrivalake import schemas
from arrivalake.operators import quality
from arrivalake.plans.star import store_star
from arrivalake.sources import upsert as U
from arrivalake.sources.landing import land_text
from arrivalake.sources.raw import RawTables, scan_csv


def test_text_cells_come_back_unchanged(spark):
    path = tempfile.mkdtemp(prefix="run-text-") + "/codes"
    # cells made up for the test
    cells = [None, "", "NA", 'a "quoted" word', "a,b;c", "two\nlines", "a\r\nb", "  outer ", "back\\slash", '\\"', "#x", "é"]
    rows = spark.createDataFrame([(str(i), c) for i, c in enumerate(cells)], schemas.STATE_CODES)
    rows.write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    back = {r["code"]: r["state"] for r in scan_csv(spark, path, schemas.STATE_CODES).collect()}
    assert back == {str(i): c for i, c in enumerate(cells)}


def test_wrong_headings_leave_the_stored_table(spark):
    base = tempfile.mkdtemp(prefix="run-text-")

    def file(name: str, text: str) -> str:
        with open(f"{base}/{name}", "w") as f:
            f.write(text)
        return f"{base}/{name}"

    # deliveries made up for the test, the later ones with wrong headings
    good = {"state_codes": (file("a", "state,code\nOhio,OH\n"), ","), "country_codes": (file("b", "code,country\n1,X\n"), ",")}
    assert {r["status"] for r in land_text(spark, good, f"{base}/raw").collect()} == {"landed"}
    for heading in ("code", "code,state,more", "code,state,state"):
        bad = {"state_codes": (file("c", f"{heading}\nTX,Texas,x\n"), ","), "country_codes": (file("d", "country,code\nY,2\n"), ",")}
        report = {r["table_name"]: r["status"] for r in land_text(spark, bad, f"{base}/raw").collect()}
        assert report == {"state_codes": "rejected", "country_codes": "landed"}
    raw = RawTables(spark, f"{base}/raw")
    assert [tuple(r) for r in raw.state_codes().collect()] == [("OH", "Ohio")]
    assert [tuple(r) for r in raw.country_codes().collect()] == [(2, "Y")]


def test_a_missing_column_stops_the_build(spark, odd):
    base = tempfile.mkdtemp(prefix="run-gate-")
    raw = RawTables(spark, odd)
    raw.demographics().write.parquet(f"{base}/city_demographics.parquet")
    raw.airports().write.parquet(f"{base}/airport_codes.parquet")
    before = store_star(spark, RawTables(spark, base), f"{base}/lake", names=["city"])["city"].count()
    raw.airports().drop("municipality").write.mode("overwrite").parquet(f"{base}/airport_codes.parquet")
    with pytest.raises(RuntimeError, match="airport_codes.municipality"):
        store_star(spark, RawTables(spark, base), f"{base}/lake", names=["city"])
    assert spark.read.parquet(f"{base}/lake/city").count() == before


def test_month_filter_reaches_the_scan(spark, sf_small):
    raw = RawTables(spark, sf_small)
    month = raw.arrivals().select(F.regexp_extract("source_file", "i94_(.*?)_sub", 1)).first()[0]
    rows = raw.arrivals_of([month])
    assert rows.count() == raw.arrivals().where(F.col("source_file").contains(f"i94_{month}_sub")).count() > 0
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "source_file" in plan.split("PushedFilters: [")[1].split("\n")[0].split("]")[0]


def test_links_count_missing_and_unknown_keys(spark):
    def table(columns: str, *rows):
        return spark.createDataFrame(list(rows), columns)

    tables = {
        "city": table("city_id long", (1,), (None,)), "airport": table("city_id long, iata_code string", (1, "A"), (2, None), (None, "A")),
        "demographics": table("city_id long", (1,), (1,)), "weather": table("city_id long"), "country_code": table("code int", (5,), (5,)),
        "state_code": table("code string", ("OH",)),
        "immigrant": table("cicid int, monthYear string, from_country_code int", (1, "apr16", 5), (1, "may16", 6), (None, "may16", 6)),
        "immigration": table("cicid int, monthYear string, state_code string, iata_code string", (1, "apr16", "oh", "A"), (1, "apr16", "OH", "B")),
    }
    got = {r["link"]: tuple(r)[1:] for r in quality.check_links(tables).collect()}
    assert got == {"airport.city_id": (3, 1, 1), "demographics.city_id": (2, 0, 0), "weather.city_id": (0, 0, 0), "immigrant.from_country_code": (3, 0, 2),
                   "immigration.state_code": (2, 0, 1), "immigration.iata_code": (2, 0, 1), "immigrant.cicid": (3, 1, 1)}


def test_an_interrupted_upsert_loses_nothing(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="run-upsert-") + "/t"

    def df(rows):
        return spark.createDataFrame(rows, "k string, v int, p int")

    U.upsert(df([("a", 1, 0), ("b", 1, 1)]), path, ["k"], "p")
    write = U.write_months

    def stopped(rows, table, **options):  # as if the job ended after one partition was emptied
        write(rows.where("k = 'c'"), table, **options)
        raise KeyboardInterrupt

    monkeypatch.setattr(U, "write_months", stopped)
    with pytest.raises(KeyboardInterrupt):
        U.upsert(df([("c", 2, 0)]), path, ["k"], "p")
    monkeypatch.setattr(U, "write_months", write)
    U.upsert(df([("d", 3, 1)]), path, ["k"], "p")
    U.upsert(df([("a", 4, 0)]), path, ["k"], "p")
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()) == [("a", 4), ("b", 1), ("c", 2), ("d", 3)]
