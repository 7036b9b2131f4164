"""Landing of monthly arrival files: validate each file's schema against the declared raw
schema, decode the accepted files in parallel and write them as Parquet partitioned by file
month, recording landed months in a manifest so a rerun or restart lands each month once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake import schemas
from arrivalake.functions import columns as C
from arrivalake.sources.raw import heading_problems, read_text, scan_csv, table_path
from arrivalake.sources.sinks import path_exists, write_months, write_snapshot

REPORT_SCHEMA = "file string, monthYear string, status string, detail string"


def schema_problems(found: T.StructType, declared: T.StructType = schemas.I94_ARRIVALS) -> list[str]:
    """Differences between a file's columns and types and the declared ones (exact names)."""
    got = {f.name: f.dataType.simpleString() for f in found.fields}
    exp = {f.name: f.dataType.simpleString() for f in declared.fields}
    out = [f"missing {c}" for c in exp if c not in got]
    out += [f"unexpected {c}" for c in got if c not in exp]
    out += [f"{c}: {got[c]} instead of {t}" for c, t in exp.items() if c in got and got[c] != t]
    return out


def file_month_of(path: str) -> str | None:
    """File month token from a monthly file name, or None."""
    import re
    m = re.search(r"i94_(.*?)_sub", path.rstrip("/").rsplit("/", 1)[-1])
    return m.group(1) if m else None


def land_files(spark: SparkSession, files: list[str], landing: str, fmt: str = "parquet") -> DataFrame:
    """Land monthly files once each; returns one report row per file.

    Schemas are compared from file metadata only (no data read). Accepted files of months
    not yet in the manifest are read together with the declared schema (one scan, split
    across the cluster) and written with dynamic partition overwrite; a month is added to
    the manifest after its data is written, so a stop in between re-lands it on restart.
    """
    manifest = f"{landing}/_manifest"
    done = set()
    if path_exists(spark, manifest):
        done = {r[0] for r in spark.read.parquet(manifest).select("monthYear").distinct().collect()}
    report, accept = [], []
    for f in files:
        month = file_month_of(f)
        found = spark.read.format(fmt).load(f).schema
        problems = schema_problems(found)
        if month is None:
            report.append((f, None, "rejected", "no file month in the name"))
        elif problems:
            report.append((f, month, "rejected", "; ".join(problems)))
        elif month in done:
            report.append((f, month, "skipped", "month already landed"))
        else:
            accept.append((f, month))
    if accept:
        months = sorted({m for _, m in accept})
        rows = (spark.read.format(fmt).schema(schemas.I94_ARRIVALS).load([f for f, _ in accept])
                .withColumn("monthYear", C.file_month("source_file")))
        write_months(rows, f"{landing}/arrivals", months=months)
        counts = (spark.read.parquet(f"{landing}/arrivals").where(F.col("monthYear").isin(months))
                  .groupBy("monthYear").agg(F.count(F.lit(1)).alias("n_rows")))
        counts.write.mode("append").parquet(manifest)
        report += [(f, m, "landed", None) for f, m in accept]
    out = spark.createDataFrame(report, REPORT_SCHEMA).withColumn("reported_at", F.current_timestamp())
    out.write.mode("append").parquet(f"{landing}/_reports")
    return out


def landed_arrivals(spark: SparkSession, landing: str) -> DataFrame:
    """The landed rows: raw columns in declared order plus monthYear."""
    return spark.read.parquet(f"{landing}/arrivals").select(*schemas.I94_ARRIVALS.fieldNames(), "monthYear")


def land_text(spark: SparkSession, files: dict[str, tuple[str, str]], landing: str) -> DataFrame:
    """Land text deliveries, given as {raw table: (path, separator)}, as the raw tables under ``landing``.

    A file with a missing, unknown or repeated heading is rejected and leaves the stored table as
    it is; the other files are landed. Returns one report row per file (table_name, file, status,
    detail), which is also kept in the landing folder.
    """
    report = []
    for name, (path, sep) in files.items():
        problems = heading_problems(read_text(spark, path, sep).columns, schemas.RAW_SCHEMAS[name])
        if not problems:
            write_snapshot(scan_csv(spark, path, schemas.RAW_SCHEMAS[name], sep), table_path(landing, name))
        report.append((name, path, "rejected" if problems else "landed", "; ".join(problems) or None))
    out = spark.createDataFrame(report, "table_name string, file string, status string, detail string")
    out.write.mode("append").parquet(f"{landing}/_text_reports")
    return out
