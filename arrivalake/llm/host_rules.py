"""Text quality rules judged by host: a host whose documents keep breaking rules is left out whole.

Every document is measured by plain counts over its whole text and checked against simple rules.
The rates at which a host's documents break each rule are pulled towards the rate of all hosts by
a beta prior fitted to the hosts themselves, so one bad page doesn't condemn a small host while a
large host is judged by its own documents. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import BROADCAST_ROWS, store

BLANKS = "\t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
#: A host is left out when its documents are likelier than this to break one of the rules.
MOST_FAILING = 0.5
#: The rate of all hosts counts for so many documents at least, so that a few bad pages never condemn a host.
LEAST_WEIGHT = 5.0
#: When a document breaks each rule. The first two are grave enough to leave a document out by itself.
RULES = {
    "short": "n_words < 50",
    "repeated words": "100 * n_repeat_words > 50 * n_words",
    "repeated lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}
GRAVE = ["short", "repeated words"]
#: Pieces that a host's documents are dealt into where the list of rejected hosts is too long to broadcast.
PIECES = 64


def measured(docs: DataFrame, extra: list[str]) -> DataFrame:
    """Counts over each whole text; a null text counts as empty. Keeps doc_id and the columns ``extra``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    spaced = text
    for blank in BLANKS:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    df = docs.select("doc_id", *extra, F.array_remove(F.split(spaced, " "), "").alias("words"), lines.alias("lines"),
                     (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    df = df.select("doc_id", *extra, F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                   F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.transform("words", lambda x: F.xxhash64(x)).alias("words"))
    windows = F.col("words")
    for k in range(2, WINDOW + 1):
        windows = F.zip_with(windows, F.slice("words", k, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    whole = F.greatest(F.size("words") - WINDOW + 1, F.lit(0))  # the last ones are cut short
    df = df.withColumn("windows", F.slice(windows, 1, whole)).drop("words")
    # equal windows become neighbours, which shows the repeated ones without comparing all pairs
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    same = F.filter("windows", lambda x, k: F.get(F.col("windows"), k - 1)["h"].eqNullSafe(x["h"]) | F.get(F.col("windows"), k + 1)["h"].eqNullSafe(x["h"]))
    df = df.withColumn("windows", F.sort_array(F.transform(same, lambda x: x["i"])))
    covered = F.transform("windows", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("windows"), k + 1) - i, F.lit(WINDOW))))
    repeated = F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    return df.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long"))).drop("windows")


def prior_weight(hosts: int, docs: int, squares: int, failed: int, spread: float) -> float:
    """How many documents the rate of all hosts counts for, from how far the hosts' rates lie apart.

    ``squares`` sums the squared numbers of documents of the hosts, and ``spread`` their squared
    numbers of failures over their documents. Compares the variance between hosts with the one
    within them; hosts that differ no more than by chance get the weight of all documents.
    """
    if hosts < 2 or docs == hosts or failed in (0, docs):
        return float(docs)
    between = (spread - failed * failed / docs) / (hosts - 1)
    within = (failed - spread) / (docs - hosts)
    size = (docs - squares / docs) / (hosts - 1)
    alike = between - within
    return float(docs) if alike <= 0 else min(max((between + (size - 1) * within) / alike - 1, LEAST_WEIGHT), float(docs))


def host_verdicts(checked: DataFrame, most_failing: float = MOST_FAILING) -> DataFrame:
    """Per host its documents, its highest rate of broken rules (pulled towards that of all hosts), and whether it is rejected.

    ``checked`` has host and the names of the broken rules in ``broken``. Documents without a host belong to none.
    """
    names = list(RULES)
    hosts = checked.where("host is not null").groupBy("host").agg(
        F.count("*").alias("docs"), *[F.count_if(F.array_contains("broken", name)).alias(f"k{i}") for i, name in enumerate(names)])
    hosts = store(hosts, "hosts")
    sums = [s for i in range(len(names)) for s in (F.sum(f"k{i}"), F.sum(F.col(f"k{i}").cast("double") * F.col(f"k{i}") / F.col("docs")))]
    n, docs, squares, *found = hosts.agg(F.count("*"), F.sum("docs"), F.sum(F.col("docs").cast("double") * F.col("docs")), *sums).first()
    rates = []
    for i in range(len(names) if n else 0):
        failed, spread = found[2 * i:2 * i + 2]
        weight = prior_weight(n, docs, squares, failed, spread)
        rates.append((F.col(f"k{i}") + F.lit(weight * failed / docs)) / (F.col("docs") + F.lit(weight)))
    worst = F.greatest(*rates) if rates else F.lit(0.0)
    return hosts.select("host", "docs", worst.alias("failing")).withColumn("rejected", F.col("failing") > most_failing)


def judge_documents(docs: DataFrame, host: str = "source", most_failing: float = MOST_FAILING) -> DataFrame:
    """Measures of each document, the rules it breaks, and whether it is kept.

    ``docs`` needs doc_id, text and the column named by ``host``; other columns are ignored. Returns
    doc_id, host, the counts of ``measured``, ``broken`` (names of rules), ``base_failed`` (breaks
    a grave rule) and ``kept``: false if base_failed or if the document's host is rejected. Texts
    that are null or empty count as no words. Every row counts by itself, also where a doc_id is null
    or repeats; documents without a host are judged by themselves.
    """
    rules = F.filter(F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in RULES.items()]), lambda x: x.isNotNull())
    docs = docs.select("doc_id", "text", F.col(host).alias("host"))
    checked = store(measured(docs, ["host"]).withColumn("broken", rules), "measures")
    rejected = host_verdicts(checked, most_failing).where("rejected").select("host", F.lit(True).alias("rejected"))
    if rejected.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        judged = checked.join(F.broadcast(rejected), "host", "left")
    else:  # a host may hold a third of all documents
        pieces = rejected.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))))
        judged = checked.withColumn("piece", F.pmod(F.xxhash64("doc_id"), F.lit(PIECES)).cast("int")).join(pieces, ["host", "piece"], "left")
    grave = F.arrays_overlap("broken", F.array(*[F.lit(x) for x in GRAVE]))
    return judged.select(*checked.columns, grave.alias("base_failed"), (~grave & F.col("rejected").isNull()).alias("kept"))


def rule_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, hosts taken from its source."""
    return judge_documents(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                                        "host", "n_lines", "broken")
