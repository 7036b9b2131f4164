"""Models over arrival records: overstay risk, next-month volume per port, and traveller
identities linked across admission numbers. Training and linking run as Spark jobs
(MLlib, grouped aggregates, iterative label propagation); nothing is collected."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.sources.sinks import stored

AS_OF = _dt.date(2016, 12, 31)


# ---- overstay risk -----------------------------------------------------------------------

def overstay_examples(records: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every record with its features and, once its admitted-until date has passed by ``as_of``,
    the label: 1 when the traveller left later than that date or hasn't left. Records whose date
    is still ahead have no label, also if they have left: counting only those would make
    overstays look rare."""
    df = records.select(
        C.file_month("source_file").alias("monthYear"), C.to_int("cicid").alias("cicid"),
        C.to_long("admnum").alias("admnum"), C.sas_day("arrdate").alias("arrival"),
        C.sas_day("depdate").alias("departure"), C.compact_date("dtaddto", "MMddyyyy").alias("deadline"),
        C.to_int("i94bir").alias("age"), F.coalesce(F.col("visatype"), F.lit("?")).alias("visatype"),
        F.coalesce(C.to_int("i94res").cast("string"), F.lit("?")).alias("country"),
        F.coalesce(C.to_int("i94mode").cast("string"), F.lit("?")).alias("mode"),
        F.coalesce(F.col("gender"), F.lit("?")).alias("gender"))
    on_time = F.coalesce(F.col("departure") <= F.col("deadline"), F.lit(False))
    allowed = F.datediff("deadline", "arrival").cast("double")
    return (df.withColumn("allowed_days", F.coalesce(allowed, F.lit(0.0)))
            .withColumn("no_limit", allowed.isNull().cast("double"))
            .withColumn("age_f", F.coalesce(F.col("age"), F.lit(-1)).cast("double"))
            .withColumn("label", F.when(F.col("deadline") < F.lit(as_of), F.when(on_time, 0.0).otherwise(1.0))))


def overstay_pipeline():
    """Feature encoding (indexed and one-hot categories, stay allowance, age) and logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    cats = ["visatype", "country", "mode", "gender"]
    idx = StringIndexer(inputCols=cats, outputCols=[c + "_i" for c in cats], handleInvalid="keep")
    ohe = OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[c + "_v" for c in cats] + ["allowed_days", "no_limit", "age_f"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01)
    return Pipeline(stages=[idx, ohe, vec, lr])


def overstay_score(model) -> Column:
    """Probability of overstaying by a fitted ``overstay_pipeline``, as a plain expression over the
    feature columns: Spark compiles it into the scan, and no model object travels with the tasks."""
    index, one_hot, _, regression = model.stages
    weights, start, total = [float(w) for w in regression.coefficients.toArray()], 0, F.lit(0.0)
    for c, labels, size in zip(index.getInputCols(), index.labelsArray, one_hot.categorySizes):
        of_label = F.map_from_arrays(F.lit(list(labels)), F.lit(weights[start:start + len(labels)]))
        total = total + F.coalesce(F.try_element_at(of_label, F.col(c)), F.lit(weights[start + len(labels)]))
        start += size
    for c, w in zip(["allowed_days", "no_limit", "age_f"], weights[start:]):
        total = total + F.col(c) * F.lit(w)
    return 1 - 1 / (1 + F.exp(total + F.lit(float(regression.intercept))))


def overstay_risk(records: DataFrame, score_months: list[str], as_of: _dt.date = AS_OF) -> DataFrame:
    """Train on labelled records of the other months and score every record of ``score_months``
    with the probability of overstaying."""
    ex = overstay_examples(records, as_of)
    # the optimizer passes over the training rows many times: keep them in executor memory
    # (recomputed from lineage if an executor is lost) only for the duration of the fit
    from pyspark import StorageLevel
    train = (ex.where(~F.col("monthYear").isin(score_months) & F.col("label").isNotNull())
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        model = overstay_pipeline().fit(train)
    finally:
        train.unpersist()
    return ex.where(F.col("monthYear").isin(score_months)).select(
        "monthYear", "cicid", "admnum", overstay_score(model).alias("risk"), F.col("label").cast("int").alias("known_outcome"))


# ---- next-month volume per port ----------------------------------------------------------

def monthly_port_counts(records: DataFrame, months: list[str]) -> DataFrame:
    """Records per port and file month for every port and every month in ``months`` (zeros
    filled), counted in one pass over the records."""
    month = C.file_month("source_file")
    counts = records.groupBy(F.col("i94port").alias("port")).agg(*[F.count_if(month == m).alias(f"n{i}") for i, m in enumerate(months)])
    row = [F.struct(F.lit(m).alias("monthYear"), F.lit(i).alias("t"), F.col(f"n{i}").cast("double").alias("n")) for i, m in enumerate(months)]
    return counts.select("port", F.inline(F.array(*row)))


def volume_forecast(series: DataFrame, next_month: str, decay: float = 0.7) -> DataFrame:
    """Next value per port: its share of all records so far, times the expected total of a month.

    A port's own months are too few and noisy to follow one by one, while the total moves with
    the season: it is the mean over all months, each weighing ``decay`` times the month after it.
    """
    weight = F.pow(F.lit(1 / decay), F.col("t"))
    last_t, everything, level = series.agg(
        F.max("t"), F.sum("n"), F.sum(F.col("n") * weight) / F.sum(weight) * F.count("*") / (F.max("t") + 1)).first()
    ports = series.groupBy("port").agg(F.sum("n").alias("n"), F.max(F.when(F.col("t") == last_t, F.col("n"))).alias("last_n"))
    share = F.col("n") / F.lit(everything)
    return ports.select("port", F.lit(next_month).alias("forecast_month"), (share * F.lit(level)).alias("forecast"),
                        F.col("last_n").cast("bigint").alias("last_month_records"), share.alias("share"))


def next_month_token(month: str) -> str:
    """The month token after ``month`` ('dec16' -> 'jan17')."""
    d = _dt.datetime.strptime(month.title(), "%b%y")
    y, m = (d.year + 1, 1) if d.month == 12 else (d.year, d.month + 1)
    return _dt.date(y, m, 1).strftime("%b%y").lower()


# ---- traveller identities ----------------------------------------------------------------

#: Where a traveller comes from, and what tells two travellers from one place apart.
ORIGIN_FIELDS = ["i94cit", "i94res", "visapost"]
PERSON_FIELDS = ["biryear", "gender"]


def _key(fields: list[str]):
    """The values of ``fields`` as one text; null when any is null."""
    known = reduce(lambda x, y: x & y, [F.col(f).isNotNull() for f in fields])
    return F.when(known, C.key_encoding(*[F.col(f).cast("string") for f in fields]))


def telling_keys(rec: DataFrame, chance: float) -> DataFrame:
    """(origin, person) values held by several admission numbers that are likely one traveller's.

    Strangers agree by chance too, the more often the more travellers there are. For each pair of
    values this expects (others of the same origin) times (share of travellers with the same birth
    year and gender) strangers, and accepts it up to ``chance``. The numbers must also have been
    used one after the other: nobody is in the country twice at a time.
    """
    key = ["origin", "person"]
    used = (rec.where("origin is not null and person is not null and admnum is not null").groupBy(*key, "admnum")
            .agg(F.min("arrival").alias("first"), F.max(F.greatest("arrival", "departure")).alias("last")))
    used = stored(used)
    held = used.groupBy(*key).agg(F.count("*").alias("numbers"))
    total = used.count()
    origins = held.groupBy("origin").agg(F.sum("numbers").alias("same_origin"))
    persons = held.groupBy("person").agg(F.sum("numbers").alias("same_person"))
    rare = (held.where("numbers > 1").join(origins, "origin").join(persons, "person")
            .where((F.col("same_origin") - 1) * F.col("same_person") <= chance * total).select(*key))
    # a key held by n numbers expects n * n / total strangers at least, so those left are held by few
    before = Window.partitionBy(*key).orderBy("first", "last", "admnum").rowsBetween(Window.unboundedPreceding, -1)
    overlap = F.coalesce(F.max("last").over(before) > F.col("first"), F.lit(False))
    return used.join(rare, key).withColumn("overlap", overlap).groupBy(*key).agg(F.bool_or("overlap").alias("overlap")).where("not overlap").select(*key)


def traveller_identities(records: DataFrame, spark: SparkSession, chance: float = 0.02) -> DataFrame:
    """Group records into traveller identities: two records belong together when they share an
    admission number or identity fields that are rare enough to tell one person
    (``telling_keys``), transitively.

    Records of one admission number are a holder and move together; a record without a number is a
    holder of its own. Most holders share no telling key and keep the smallest id of their records.
    The others are connected components on a bipartite graph of holders and keys, solved by
    label propagation: each key takes the smallest label among its holders, and all holders of
    one label move together to the smallest label next to them, and on to where that one moves,
    until nothing changes. Record ids are hashes, so groups merge in a logarithmic number of
    rounds also along chains. A popular key is one aggregate, never a set of pairs, so hot
    keys cannot blow up the work. Labels are checkpointed every round to keep the plan short.
    """
    rec = stored(records.select(
        "source_file", "cicid", C.to_long("admnum").alias("admnum"), C.sas_day("arrdate").alias("arrival"), C.sas_day("depdate").alias("departure"),
        _key(ORIGIN_FIELDS).alias("origin"), _key(PERSON_FIELDS).alias("person"),
        C.surrogate_key("source_file", F.col("cicid").cast("string")).alias("rid")))
    rec = rec.withColumn("holder", F.coalesce(F.concat(F.lit("a:"), F.col("admnum").cast("string")), F.concat(F.lit("r:"), F.col("rid").cast("string"))))
    holders = rec.groupBy("holder").agg(F.min("rid").alias("label"))
    edges = (rec.join(telling_keys(rec, chance), ["origin", "person"])
             .select("holder", C.key_encoding("origin", "person").alias("k")).distinct().checkpoint())
    labels = holders.join(edges.select("holder").distinct(), "holder", "left_semi").checkpoint()
    while True:
        key_label = edges.join(labels, "holder").groupBy("k").agg(F.min("label").alias("kl"))
        near = edges.join(key_label, "k").join(labels, "holder").groupBy("label").agg(F.min("kl").alias("next")).checkpoint()
        if not near.where("next < label").limit(1).count():
            break
        ahead = near.select(F.col("label").alias("next"), F.col("next").alias("far"))
        labels = (labels.join(near.join(ahead, "next").select("label", "far"), "label", "left")
                  .select("holder", F.coalesce("far", "label").alias("label")).checkpoint())
    linked = labels.select("holder", F.col("label").alias("linked"))
    travellers = holders.join(linked, "holder", "left").select("holder", F.coalesce("linked", "label").alias("traveller_id"))
    return (rec.join(travellers, "holder")
            .select(C.file_month("source_file").alias("monthYear"), C.to_int("cicid").alias("cicid"), "admnum", "traveller_id"))
