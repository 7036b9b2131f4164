"""Helpers to compare a Spark result with rows from DuckDB, order-insensitively."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ["i94_arrivals", "airport_codes", "city_demographics", "city_temperatures",
              "state_codes", "country_codes", "i94_label_lines"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = duck(root, sql)
    got = spark_df.select(*cols).collect()
    e, g = normalise(expected), normalise(got)
    assert len(e) == len(g), f"row count differs: expected {len(e)}, got {len(g)}"
    for a, b in zip(e, g):
        assert a == b or _close(a, b), f"first difference: expected {a}, got {b}"


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
