"""Readers for the raw inputs.

Each raw table is one Parquet dataset ``<root>/<name>.parquet`` (or a folder of files).
Reads use the declared schema from ``arrivalake.schemas`` so that only the projected
columns are scanned and a changed delivery fails loudly instead of being re-typed.
CSV readers cover the original text deliveries of the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake import schemas
from arrivalake.functions import columns as C


def table_path(root: str, name: str) -> str:
    """Location of a raw table under its folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, declared: bool = True) -> DataFrame:
    """One raw table; with ``declared`` the documented schema is imposed on the scan."""
    reader = spark.read
    if declared:
        reader = reader.schema(schemas.RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class RawTables:
    """The seven raw inputs under one folder."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark, self.root = spark, root
        self.overrides = dict(overrides or {})

    def get(self, name: str) -> DataFrame:
        """A raw table; ``overrides`` supply a table from elsewhere (e.g. rows landed by a stream)."""
        if name in self.overrides:
            return self.overrides[name]
        return read_raw(self.spark, self.root, name)

    def arrivals(self) -> DataFrame:
        return self.get("i94_arrivals")

    def arrivals_of(self, months: list[str] | None) -> DataFrame:
        """Arrival rows of the given file months (all when None).

        The names of the months' files are looked up first, which reads one column; the scan of
        the rows then has a plain filter on these names that it can push down.
        """
        arrivals = self.arrivals()
        if not months:
            return arrivals
        files = arrivals.select("source_file").distinct().select("source_file", C.file_month("source_file").alias("month")).collect()
        return arrivals.where(F.col("source_file").isin([r["source_file"] for r in files if r["month"] in set(months)]))

    def airports(self) -> DataFrame:
        return self.get("airport_codes")

    def demographics(self) -> DataFrame:
        return self.get("city_demographics")

    def temperatures(self) -> DataFrame:
        return self.get("city_temperatures")

    def state_codes(self) -> DataFrame:
        return self.get("state_codes")

    def country_codes(self) -> DataFrame:
        return self.get("country_codes")

    def label_lines(self) -> DataFrame:
        return self.get("i94_label_lines")


def _snake(name: str) -> str:
    return "_".join(name.strip().lower().replace("-", " ").split())


def read_text(spark: SparkSession, path: str, sep: str = ",", infer: bool = False) -> DataFrame:
    """Delimited text with a heading line; quoted cells may hold separators, quotes ("") and line breaks.

    An empty cell is null, and a quoted empty cell is empty text. All columns are text unless
    ``infer`` is set. A file is read by one task, so large deliveries should come in several files.
    """
    return spark.read.csv(path, header=True, inferSchema=infer, sep=sep, escape='"', multiLine=True, nullValue="\u0000", emptyValue="",
                          maxCharsPerColumn=-1)


def heading_problems(found: list[str], schema: T.StructType) -> list[str]:
    """Missing, unknown and repeated headings; case, spaces and hyphens don't matter."""
    got, wanted = [_snake(c) for c in found], [_snake(c) for c in schema.fieldNames()]
    return ([f"missing {c}" for c in wanted if c not in got] + [f"unknown {c}" for c in got if c not in wanted]
            + [f"repeated {c}" for c in sorted(set(got)) if got.count(c) > 1])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """A CSV with a header. Columns are read as text by header name and cast to ``schema``
    by name, so a reordered header cannot mislabel columns; without a schema, types are inferred."""
    if schema is None:
        return read_text(spark, path, sep, infer=True)
    df = read_text(spark, path, sep)
    problems = heading_problems(df.columns, schema)
    if problems:
        raise ValueError(f"{path}: {', '.join(problems)}")
    by_key = {_snake(c): c for c in df.columns}
    return df.select(*[F.col(f"`{by_key[_snake(f.name)]}`").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_delimited(spark: SparkSession, path: str, sep: str = ";", schema: T.StructType | None = None) -> DataFrame:
    """A delimited text file whose header has spaces and hyphens ('Median Age', 'Foreign-born');
    header names are normalised to snake case."""
    if schema is not None:
        return scan_csv(spark, path, schema, sep)
    df = read_text(spark, path, sep, infer=True)
    return df.toDF(*[_snake(c) for c in df.columns])


def scan_code_list(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A two-column code and label CSV read by its header."""
    return scan_csv(spark, path, schema)
