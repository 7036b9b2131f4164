"""Data-quality checks and profiles of raw and stored tables, returned as DataFrames.

Profiles aggregate every column in one pass per table (partial aggregation, no shuffle of
rows) and unpivot the single result row; the driver only assembles per-table metadata.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake.functions import columns as C


def _q(name: str):
    return F.col(f"`{name}`")


def count_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def first_row_order(df: DataFrame) -> list:
    """Sort order by every column ascending, nulls first."""
    return [_q(c).asc_nulls_first() for c in df.columns]


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column: null count (NaN is not null), whether nulls exist, and the value in the
    first row when rows are ordered by all columns ascending, nulls first.

    The first row is the minimum of a struct of all columns (struct ordering compares
    fields left to right, nulls first), found by the same single aggregation.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
        aggs.append(F.min(F.struct(*[_q(c).alias(f"v{i}") for i, c in enumerate(cols)])).alias("first"))
        row = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                                     F.col(f"n{i}").alias("null_count"),
                                     F.col(f"first.v{i}").cast("string").alias("example_value"))
                            for i, c in enumerate(cols)])
        parts.append(row.select(F.lit(name).alias("table_name"), F.inline(entries))
                     .withColumn("contains_null", F.col("null_count") > 0)
                     .select("table_name", "column_name", F.col("position").cast("int"), "null_count",
                             "contains_null", "example_value"))
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None, skip_columns: int = 0) -> DataFrame:
    """The first n rows in a stated order (a top-n, not a sample), optionally without leading columns."""
    keys = [_q(k).asc_nulls_first() for k in (order_by or df.columns)]
    return df.orderBy(*keys).limit(n).select(*[_q(c) for c in df.columns[skip_columns:]])


def validate_schema(spark: SparkSession, declared: dict[str, T.StructType],
                    found: dict[str, T.StructType]) -> DataFrame:
    """Declared against found columns and types of each table (names compared exactly)."""
    rows = []
    for table, decl in declared.items():
        exp = {f.name: f.dataType.simpleString() for f in decl.fields}
        got = {f.name: f.dataType.simpleString() for f in found.get(table, T.StructType()).fields}
        for col in list(exp) + [c for c in got if c not in exp]:
            e, g = exp.get(col), got.get(col)
            status = ("ok" if e == g else "missing" if g is None else "unexpected" if e is None else "type_mismatch")
            rows.append((table, col, e, g, status))
    schema = "table_name string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


def null_profile_by_month(raw: DataFrame) -> DataFrame:
    """Null count and share of every raw column per file month."""
    cols = raw.columns
    df = raw.withColumn("_month", C.file_month("source_file"))
    agg = df.groupBy("_month").agg(F.count(F.lit(1)).alias("n_rows"),
                                   *[F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                        for i, c in enumerate(cols)])
    return (agg.select(F.col("_month").alias("monthYear"), "n_rows", F.inline(entries))
            .withColumn("null_share", F.col("null_count") / F.col("n_rows"))
            .select("monthYear", "column_name", "n_rows", "null_count", "null_share"))


def validate_records(raw: DataFrame, country_codes: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Every raw row with the sorted list of validity rules it breaks and a valid flag.

    The code lists are joined as sets of known codes (one row per code), so a row is never
    repeated by the lookups.
    """
    countries = country_codes.select(F.col("code").cast("double").alias("_cc")).distinct()
    states = state_codes.select(F.col("code").alias("_sc")).distinct()
    df = (raw.join(countries, F.col("i94res") == F.col("_cc"), "left")
          .join(states, F.col("i94addr") == F.col("_sc"), "left"))
    bir, dead = F.col("i94bir"), F.col("dtaddto")
    checks = [
        ("bad_age", bir.isNotNull() & (F.isnan(bir) | (bir < 0) | (bir > 120))),
        ("bad_deadline", dead.isNotNull() & (dead != "D/S") & C.compact_date(dead, "MMddyyyy").isNull()),
        ("bad_state", F.col("i94addr").isNotNull() & F.col("_sc").isNull()),
        ("departs_before_arrival", F.coalesce(F.col("depdate") < F.col("arrdate"), F.lit(False))),
        ("no_arrival", F.col("arrdate").isNull() | F.isnan("arrdate")),
        ("unknown_country", F.col("_cc").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return (df.withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .drop("_cc", "_sc"))


def reason_counts(flagged: DataFrame) -> DataFrame:
    """Rows per broken rule, plus the count of valid rows."""
    per_reason = flagged.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"))
    valid = flagged.where("valid").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("valid").alias("reason"), "n_rows")
    return per_reason.unionByName(valid)


def demographics_consistency(raw_demographics: DataFrame) -> DataFrame:
    """Cities (city, state_code; null a value) with repeated rows, disagreeing city-level
    figures, or male plus female differing from total.

    The three checks are aggregations keyed by an unambiguous text of the city pair (nulls
    included), so they join back without null-safe conditions.
    """
    key = ["city", "state_code"]
    figures = ["median_age", "male_population", "female_population", "total_population",
               "number_of_veterans", "foreign_born", "average_household_size"]
    d = raw_demographics.withColumn("_k", C.key_encoding("city", "state_code"))
    m, f_, t = F.col("male_population"), F.col("female_population"), F.col("total_population")
    base = d.groupBy("_k", *key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(m.isNotNull() & f_.isNotNull() & t.isNotNull() & (m + f_ != t)).alias("_mismatch"))
    dup = (d.groupBy(*[_q(c) for c in d.columns]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
           .select("_k").distinct().withColumn("_dup", F.lit(True)))
    differ = (d.groupBy("_k", *figures).agg(F.count(F.lit(1)).alias("_c"))
              .groupBy("_k").agg(F.count(F.lit(1)).alias("_versions")))
    joined = base.join(dup, "_k", "left").join(differ, "_k", "left")
    problems = F.filter(F.array(
        F.when(F.col("_dup").isNotNull(), F.lit("duplicate_rows")),
        F.when(F.col("_versions") > 1, F.lit("figures_differ")),
        F.when(F.col("_mismatch") > 0, F.lit("sum_mismatch"))), lambda x: x.isNotNull())
    return joined.select(*key, F.explode(problems).alias("problem"), "n_rows")


#: Keys of stored tables and the keys they refer to.
LINKS = [
    ("airport", ["city_id"], "city", ["city_id"]),
    ("demographics", ["city_id"], "city", ["city_id"]),
    ("weather", ["city_id"], "city", ["city_id"]),
    ("immigrant", ["from_country_code"], "country_code", ["code"]),
    ("immigration", ["state_code"], "state_code", ["code"]),
    ("immigration", ["iata_code"], "airport", ["iata_code"]),
    ("immigrant", ["cicid", "monthYear"], "immigration", ["cicid", "monthYear"]),
]


def _count_records(rows: DataFrame, known: DataFrame, keys_per_task: int = 1_000_000) -> DataFrame:
    """Rows per key and whether the key is known, for keys that hardly repeat.

    Counting such keys before they are brought together would hold each task's whole input in
    memory, so both sides are first dealt out by key to tasks of a bounded size.
    """
    keys = rows.columns
    both = rows.withColumns({"_n": F.lit(1), "_known": F.lit(None).cast("boolean")}).unionByName(known.withColumns({"_n": F.lit(0), "_known": F.lit(True)}))
    tasks = -(-max(rows.count(), known.count(), 1) // keys_per_task)
    return both.repartition(tasks, *keys).groupBy(*keys).agg(F.sum("_n").alias("_n"), F.max("_known").alias("_known"))


def check_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link the rows, those without a complete key and those whose key has no row to refer to.

    Rows are counted per key before the join, so a frequent key is one row in it and a key that
    is repeated in the other table multiplies nothing.
    """
    out = None
    for table, keys, other, other_keys in LINKS:
        name = f"{table}.{keys[0]}"
        known = tables[other].select(*[F.col(o).alias(k) for o, k in zip(other_keys, keys)])
        if "monthYear" in keys:
            counted = _count_records(tables[table].select(*keys), known)
        else:
            counted = tables[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).join(known.distinct().withColumn("_known", F.lit(True)), keys, "left")
        no_key = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))
        total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in (
            ("n_rows", F.col("_n")), ("n_null", F.when(no_key, F.col("_n"))),
            ("n_unmatched", F.when(~no_key & F.col("_known").isNull(), F.col("_n"))))]
        link = counted.agg(*total).select(F.lit(name).alias("link"), "n_rows", "n_null", "n_unmatched")
        out = link if out is None else out.unionByName(link)
    return out


def column_counts(name: str, table: DataFrame) -> DataFrame:
    """Per column of ``table`` its type, the table's rows, the column's nulls and its distinct values."""
    cols = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(_q(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
                       *[F.count_distinct(_q(c)).alias(f"d{i}") for i, c in enumerate(cols)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(table.schema[c].dataType.simpleString()).alias("column_type"),
                 "n_rows", F.col(f"n{i}").alias("n_nulls"), F.col(f"d{i}").alias("n_distinct")) for i, c in enumerate(cols)])))
