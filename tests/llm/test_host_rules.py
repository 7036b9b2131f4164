"""Rule counts against plain Python, and verdicts on hosts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrivalake.llm.host_rules import LEAST_WEIGHT, host_verdicts, judge_documents, prior_weight, rule_report

GOOD = " ".join(f"word{i}" for i in range(60))
BAD = "buy now cheap " * 40  # made up for the test
TEXTS = [None, "", " \t\n", "a", "a b", "a b c a b c", "x y z\nx y z\n\nx y z \n", "one two\u0085three four", "a b a b a b a",
         "# * | <tag> & 100% $5", "line\r\nline\r\nline", "\x0bq\fq\rq", GOOD, BAD, "é ü " * 60, "字" * 500, "w " * 20_000]


def by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    rows = spark.createDataFrame([(i % 12, t, "h") for i, t in enumerate(TEXTS)], "doc_id long, text string, source string")
    found = judge_documents(rows.withColumn("source", F.col("text"))).collect()  # the text comes back as the host
    assert len(found) == len(TEXTS)
    assert sorted((r.host is None, r.host or "", r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == \
        sorted((t is None, t or "", *by_hand(t)) for t in TEXTS)
    assert {r.host: r.base_failed for r in found}[GOOD] is False
    assert {r.host: r.base_failed for r in found}[BAD] is True


def test_a_host_that_keeps_failing_is_left_out_but_one_bad_page_is_not_enough(spark):
    dots = "| " * 30 + GOOD  # breaks the rule on symbols, which is not grave
    rows = [("bad", dots)] * 30 + [("bad", GOOD + " end")] * 3 + [("good", GOOD)] * 200 + [("good", dots)] * 4 + [("small", dots)] + [(None, dots)]
    rows += [(f"host{i}", GOOD) for i in range(50)]
    docs = spark.createDataFrame([(i, t, h) for i, (h, t) in enumerate(rows)], "doc_id long, text string, source string")
    kept = {(r.host, r.kept): r["count"] for r in judge_documents(docs).groupBy("host", "kept").count().collect()}
    assert kept["bad", False] == 33 and kept["good", True] == 204 and kept["small", True] == 1 and kept[None, True] == 1
    assert all(kept[f"host{i}", True] == 1 for i in range(50))


def test_long_lists_of_rejected_hosts_are_joined_in_pieces(spark, monkeypatch):
    from arrivalake.llm import host_rules

    docs = spark.createDataFrame([(i, "| " * 30 + GOOD, "bad") for i in range(50)] + [(50, GOOD, "fine")] * 50, "doc_id long, text string, source string")
    whole = sorted(map(tuple, judge_documents(docs).select("doc_id", "kept").collect()))
    monkeypatch.setattr(host_rules, "BROADCAST_ROWS", 0)
    assert sorted(map(tuple, judge_documents(docs).select("doc_id", "kept").collect())) == whole
    assert sum(not k for _, k in whole) == 50


def test_weight_of_the_prior():
    assert prior_weight(1, 10, 100, 3, 0.9) == 10  # one host tells nothing about others
    assert prior_weight(2, 200, 20_000, 100, 100.0) == LEAST_WEIGHT  # one fails always, one never
    assert prior_weight(4, 400, 40_000, 100, 25.0) == 400  # all fail alike
    # two hosts of 100 documents with 45 and 55 failures
    between, within = 0.5, 49.5 / 198
    assert prior_weight(2, 200, 20_000, 100, 50.5) == pytest.approx((between + 99 * within) / (between - within) - 1)


def test_odd_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, kept int, words string")
    assert rule_report(docs).count() == 0
    assert host_verdicts(spark.createDataFrame([], "host string, broken array<string>")).count() == 0
    clash = spark.createDataFrame([(None, GOOD, "a", 5, "x"), (None, GOOD, "a", 5, "x")], "doc_id long, text string, source string, kept int, words string")
    assert [r.kept for r in rule_report(clash).collect()] == [True, True]


def test_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([(1, GOOD, "a")], "doc_id long, text string, source string")
    plan = rule_report(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
