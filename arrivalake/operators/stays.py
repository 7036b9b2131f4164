"""Stays of travellers: who is in the country on each day, and whose stays overlap.

A stay runs from a record's arrival to its departure, both days included; without a departure it
goes on. Overlaps are counted from sorted starts and ends, so no row is ever made per day of a stay
or per pair of stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.operators.marts import bounded_broadcast
from arrivalake.sources.sinks import stored

#: End of a stay without a departure.
OPEN = dt.date(9999, 12, 31)


def stays(records: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every record with its traveller, arrival, end and whether it counts as a stay:
    it has a traveller and an arrival, and doesn't leave before it arrives."""
    end = F.coalesce(C.sas_day("depdate"), F.lit(OPEN))
    df = records.select(*columns, C.to_long("admnum").alias("admnum"), C.sas_day("arrdate").alias("arrival"), end.alias("end"))
    return df.withColumn("valid", F.coalesce(F.col("admnum").isNotNull() & (F.col("end") >= F.col("arrival")), F.lit(False)))


def travellers_present_by_day(records: DataFrame, first: dt.date = dt.date(2016, 1, 1), last: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    """Distinct travellers present per destination state and day, and those of them without a departure.

    A traveller's stays in a state are put in order of arrival, and each only adds the days that
    the ones before it don't cover; one row per arrival day is the most a traveller can have there.
    """
    valid = F.col("valid")
    by_arrival = (stays(records, "i94addr").groupBy(F.col("i94addr").alias("state_code"), F.when(valid, F.col("admnum")).alias("admnum"), F.when(valid, F.col("arrival")).alias("arrival"))
                  .agg(F.max(F.when(valid, F.col("end"))).alias("end")))
    before = Window.partitionBy("state_code", "admnum").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    covered = by_arrival.withColumn("covered", F.max("end").over(before))

    def event(when, day, present: int, open_: int):
        return F.when(when, F.struct(F.greatest(day, F.lit(first)).alias("day"), F.lit(present).alias("present"), F.lit(open_).alias("open")))

    adds = F.col("covered").isNull() | (F.col("end") > F.col("covered"))
    gone = adds & (F.col("end") < F.lit(last))
    events = F.array(
        event(F.lit(True), F.lit(first), 0, 0),  # every state has a row for the first day
        event(adds & F.col("end").isNotNull(), F.greatest("arrival", F.date_add("covered", 1)), 1, 0),
        event(gone, F.date_add("end", 1), -1, 0),
        event(adds & (F.col("end") == F.lit(OPEN)), F.col("arrival"), 0, 1))
    changes = (covered.select("state_code", F.explode(events).alias("e")).where(F.col("e.day") <= F.lit(last))
               .groupBy("state_code", "e.day").agg(F.sum("e.present").alias("present"), F.sum("e.open").alias("open")))
    days = Window.partitionBy("state_code").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(last))
    running = changes.select("state_code", "day", until.alias("until"), F.sum("present").over(days).alias("n_present"), F.sum("open").over(days).alias("n_open"))
    return running.select(F.explode(F.sequence("day", "until")).alias("day"), "state_code", "n_present", "n_open")


def _by_day(found: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and day: stays that began up to that day, stays that ended before it, and all stays of the group."""
    ends = F.array(F.struct(F.col("arrival").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                   F.struct(F.col("end").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    days = found.select(*keys, F.inline(ends)).groupBy(*keys, "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    group = Window.partitionBy(*keys)
    order = group.orderBy("day")
    return days.select(*keys, "day", F.sum("starts").over(order).alias("started"), (F.sum("ends").over(order) - F.col("ends")).alias("ended"),
                       F.sum("starts").over(group).alias("stays"))


def _overlapping(found: DataFrame, days: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds the number of stays of the same group that overlap each stay, itself included."""
    for day, value in (("end", "started"), ("arrival", "ended")):
        side = days.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("day").alias("_day"), F.col(value).alias(f"_{value}"))
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        found = found.join(side, [*same, F.col(day) == F.col("_day")], "left").drop("_day", *[f"_{k}" for k in keys])
    return found.withColumn(name, F.col("_started") - F.col("_ended")).drop("_started", "_ended")


def stay_contacts(records: DataFrame) -> DataFrame:
    """Per stay the stays of other travellers through the same port that share a day with it.

    A stay overlaps all that began by its end, less those that ended before it began. The same
    count over the traveller's own stays is taken off; only travellers with several stays at the
    port need it.
    """
    port = F.col("i94port").alias("port")
    found = stored(stays(records, "source_file", "cicid", "i94port").where("valid").select(
        C.file_month("source_file").alias("monthYear"), C.to_int("cicid").alias("cicid"), "admnum", port, "arrival", "end"))
    own = ["port", "admnum"]
    several = found.groupBy(*own).agg(F.count("*").alias("n")).where("n > 1").select(F.col("port").alias("_port"), F.col("admnum").alias("_admnum"))
    same = F.col("port").eqNullSafe(F.col("_port")) & (F.col("admnum") == F.col("_admnum"))
    found = _overlapping(found, bounded_broadcast(_by_day(found, ["port"])), ["port"], "all")
    found = stored(found.join(several, same, "left").withColumn("several", F.col("_admnum").isNotNull()).drop("_port", "_admnum"))
    again = found.where("several")
    counted = _overlapping(again, _by_day(again, own), own, "own").unionByName(found.where("not several").withColumn("own", F.lit(1).cast("bigint")))
    return counted.select("monthYear", "cicid", "admnum", "port", (F.col("all") - F.col("own")).alias("n_contacts"))
