"""Models and sketches: held-out accuracy on rows with a planted signal, a backtest of the
forecast, identities of planted people, and the error bounds of the sketches."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from arrivalake.functions import columns as C
from arrivalake.operators import approx, models, records
from arrivalake.sources.raw import RawTables

ARRIVAL_COLS = ("source_file string, cicid double, admnum double, arrdate double, depdate double, dtaddto string, "
                "i94bir double, visatype string, i94res double, i94mode double, gender string")


def planted_overstays(spark, n=3000, seed=7):
    """Made-up arrival rows in which student visas overstay far more often than the others."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        month = ["jan16", "feb16", "mar16"][i % 3]
        arr = 20454.0 + 31 * (i % 3) + rng.randint(0, 27)
        visa = rng.choice(["F1", "B2", "WT", "B1"])
        deadline = arr + 90
        overstays = rng.random() < (0.8 if visa == "F1" else 0.05)
        dep = deadline + rng.randint(1, 60) if overstays else arr + rng.randint(1, 80)
        ddate = dt.date.fromordinal(C.SAS_EPOCH.toordinal() + int(deadline))
        rows.append((f"i94_{month}_sub.sas7bdat", float(i), 1e10 + i, arr, float(dep), ddate.strftime("%m%d%Y"),
                     float(rng.randint(18, 70)), visa, float(rng.choice([101, 102, 103])), 1.0, rng.choice(["M", "F"])))
    return spark.createDataFrame(rows, ARRIVAL_COLS)


def test_overstay_model_held_out_auc(spark):
    df = planted_overstays(spark)
    scored = models.overstay_risk(df, ["mar16"]).where(F.col("known_outcome").isNotNull())
    scored = scored.withColumn("label", F.col("known_outcome").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
    assert scored.count() == 1000
    assert auc > 0.8


def test_every_record_gets_a_risk(spark, sf_mid):
    recs = records.dedupe_deliveries(RawTables(spark, sf_mid).arrivals())
    scored = models.overstay_risk(recs, ["dec16"])
    assert scored.where("risk between 0 and 1").count() == recs.where(C.file_month("source_file") == "dec16").count()


def test_score_is_the_models_probability(spark):
    ex = models.overstay_examples(planted_overstays(spark, 600))
    model = models.overstay_pipeline().fit(ex.where("monthYear <> 'mar16' and label is not null and country <> '103'"))
    index, one_hot, _, regression = model.stages
    rows = ex.withColumn("risk", models.overstay_score(model)).collect()
    assert len(rows) == 600 and {r["country"] for r in rows} - set(index.labelsArray[1]) == {"103"}
    for r in rows:
        features = []
        for c, labels, size in zip(index.getInputCols(), index.labelsArray, one_hot.categorySizes):
            at = list(labels).index(r[c]) if r[c] in labels else len(labels)
            features += [float(i == at) for i in range(size)]
        features += [r["allowed_days"], r["no_limit"], r["age_f"]]
        assert abs(r["risk"] - regression.predictProbability(Vectors.dense(features))[1]) < 1e-12
    plan = models.overstay_risk(planted_overstays(spark, 600), ["mar16"])._jdf.queryExecution().toString()
    assert "UDF" not in plan


def test_forecast_beats_the_mean_and_the_last_month(spark, sf_mid):
    months = ["jan16", "feb16", "mar16", "apr16", "may16", "jun16", "jul16", "aug16", "sep16", "oct16", "nov16", "dec16"]
    series = models.monthly_port_counts(records.dedupe_deliveries(RawTables(spark, sf_mid).arrivals()), months).cache()
    errors = dict.fromkeys(("forecast", "mean", "last"), 0.0)
    for t in range(6, 12):
        past = series.where(F.col("t") < t)
        rows = (models.volume_forecast(past, months[t]).join(past.groupBy("port").agg(F.avg("n").alias("mean")), "port")
                .join(series.where(F.col("t") == t).select("port", "n"), "port").collect())
        for name, column in (("forecast", "forecast"), ("mean", "mean"), ("last", "last_month_records")):
            errors[name] += sum(abs(r[column] - r["n"]) for r in rows)
    series.unpersist()
    assert errors["forecast"] < min(errors["mean"], errors["last"])
    assert models.next_month_token("dec16") == "jan17"


def test_port_counts_read_the_records_once(spark, sf_small):
    recs = records.dedupe_deliveries(RawTables(spark, sf_small).arrivals())
    plan = models.monthly_port_counts(recs, ["jan16", "feb16"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_identities_find_people_with_a_new_number(spark):
    """Made-up travellers of many origins, some of whom return with another admission number. With
    few origins strangers agree too often, and most such numbers stay apart."""
    rng = random.Random(4)
    rows, person = [], {}
    for p in range(3000):
        who = (float(rng.randrange(1940, 2005)), rng.choice("MF"), float(rng.randrange(200)), float(rng.randrange(3)), f"P{rng.randrange(12)}")
        day = 20454.0 + rng.randrange(100)
        for number in range(2 if rng.random() < 0.1 else 1):
            for _ in range(rng.choice((1, 2))):
                person[float(len(rows))] = p
                rows.append(("i94_jan16_sub.sas7bdat", float(len(rows)), float(2 * p + number), day, day + 9, *who))
                day += 30
    recs = spark.createDataFrame(rows, "source_file string, cicid double, admnum double, arrdate double, depdate double, biryear double, gender string, i94cit double, i94res double, visapost string")
    groups = {}
    for r in models.traveller_identities(recs, spark).collect():
        groups.setdefault(r["traveller_id"], set()).add((person[float(r["cicid"])], r["admnum"]))
    pairs = [(a[0], b[0]) for g in groups.values() for a in g for b in g if a[1] < b[1]]
    right = sum(a == b for a, b in pairs)
    returned = sum(len({r[2] for r in rows if r[2] // 2 == p}) - 1 for p in {r[2] // 2 for r in rows if r[2] % 2})
    assert right >= 0.9 * len(pairs) and right >= 0.8 * returned


def test_strangers_stay_apart(spark, sf_mid):
    recs = records.dedupe_deliveries(RawTables(spark, sf_mid).arrivals())
    numbers, people = models.traveller_identities(recs, spark).agg(F.count_distinct("admnum"), F.count_distinct("traveller_id")).first()
    assert 0.99 * numbers <= people <= numbers


def test_sketch_error_bounds(spark, sf_mid):
    raw = RawTables(spark, sf_mid).arrivals()
    exact = dict(raw.groupBy("i94port").agg(F.count_distinct("admnum")).collect())
    for port, est in approx.approx_distinct_travellers_by_port(raw).collect():
        assert abs(est - exact[port]) <= 0.05 * exact[port]
    total = raw.count()
    counts = dict(raw.groupBy("i94port").count().collect())
    top = dict(approx.top_ports(raw).collect())
    assert all(p in top for p, c in counts.items() if c >= 0.01 * total)
    assert all(counts[p] >= 0.009 * total and abs(v - counts[p]) <= 0.02 * counts[p] for p, v in top.items())


def test_quantiles_within_rank_error(spark, sf_mid):
    raw = RawTables(spark, sf_mid).arrivals()
    ages = raw.where(F.col("i94bir").isNotNull() & ~F.isnan("i94bir")).select(C.to_int("i94res").alias("c"), "i94bir")
    by_country = {}
    for c, a in ages.collect():
        by_country.setdefault(c, []).append(a)
    for r in approx.approx_age_quantiles_by_country(raw).collect():
        vals = by_country[r["country_code"]]
        assert r["n_ages"] == len(vals)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            below = sum(x < v for x in vals) / len(vals)
            at_or_below = sum(x <= v for x in vals) / len(vals)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_sample_is_reproducible_and_proportional(spark, sf_mid):
    raw = RawTables(spark, sf_mid).arrivals()
    a = approx.stratified_sample_by_month(raw, 0.01, seed=11)
    b = approx.stratified_sample_by_month(raw, 0.01, seed=11)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.drop("monthYear").exceptAll(raw).count() == 0
    sizes = dict(a.groupBy("monthYear").count().collect())
    for m, n in raw.groupBy(C.file_month("source_file")).count().collect():
        mean, sd = n * 0.01, (n * 0.01 * 0.99) ** 0.5
        assert abs(sizes.get(m, 0) - mean) <= 4 * sd + 1
