"""Runs against a search of all places and periods."""

from __future__ import annotations

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from arrivalake.llm.periodic_runs import collapse_runs, find_runs, run_report


def by_hand(words: list, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run, by looking at each period in turn."""
    runs = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p:
                runs.setdefault((i, j + p), p)
            i = j + 1
    return sorted((a, b, p) for (a, b), p in runs.items() if b - a >= max(least, exponent * p))


texts = st.lists(st.one_of(st.lists(st.integers(0, 3), max_size=40),
                           st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9)).map(lambda x: x[0] * x[1] + x[0][:2])), max_size=4)


@settings(max_examples=400, deadline=None)
@given(texts, st.integers(2, 4), st.integers(0, 8))
def test_all_runs_are_found(texts, exponent, least):
    symbols = np.array([i * 10 + w for i, t in enumerate(texts) for w in t], np.int64)
    expected, offset = [], 0
    for t in texts:
        expected += [(a + offset, b + offset, p) for a, b, p in by_hand(t, exponent, least)]
        offset += len(t)
    found = list(zip(*(x.tolist() for x in find_runs(symbols, exponent, least))))
    assert sorted(found) == sorted(expected)


ODD = [None, "", " \n ", "one", "spam " * 30_000, "a b c " * 5 + "a b", "x x x x x", "x x x x x x", "A a " * 4, "a a a a a a a a a a",
       "q " + "to be or not " * 6 + "end end end end end end", "ab" * 200_000]


def test_texts_with_their_runs(spark):
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, runs string")
    rows = collapse_runs(docs.repartition(1)).collect()
    assert len(rows) == len(ODD)
    found = {r.collapsed: [(x.start, x.start + x.length, x.period) for x in r.runs] for r in rows if r.runs}
    expected = {}
    for t in ODD:
        words = (t or "").encode().split()
        runs = by_hand(words, 4, 6) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {i for a, b, p in runs for i in range(a + p, b)}
        if runs:
            expected[b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()] = runs
    assert found == expected
    assert sum(r.collapsed == "" for r in rows) == 3


def test_report(spark):
    docs = spark.createDataFrame([(1, "a b " * 5 + "c c c c c c c c c c"), (2, "plain  text\n"), (3, None)], "doc_id int, text string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (2, 0, 10, 2, 5000)
    assert rows[1].runs_sha256 == digest("0,10,2\n10,10,1\n") and rows[1].collapsed_sha256 == digest("a b c")
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli, rows[2].collapsed_sha256) == (0, None, None, digest("plain text"))
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == digest("")
    assert run_report(docs.limit(0)).count() == 0
