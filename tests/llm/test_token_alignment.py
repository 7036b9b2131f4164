"""Alignments against one made token by token from whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrivalake.llm import token_alignment
from arrivalake.llm.token_alignment import align_texts, alignment_report, byte_level_tokens, piece_tokens
from arrivalake.llm.tokens import tokenizer_path

TEXTS = ["", None, " ", "  ", "a", "The quick brown fox.", "two  spaces   three", " lead and trail ", "line\nbreak \n next\r\n\r\n  end\n", "tab\tand wide space x",
         "▁ low line", "plain ▁x", "<s> and <|endoftext|> and </s> <0x41>", "字字 漢字かな交じり文", "naïve café é Ünïcode", "emoji 👩‍👩‍👧 🇩🇪 ok", "\x00 nul \x1f x",
         "don't they'll I'M 12345 3.14159", "zzqxjk vvkqz ABCDEF0123456789abcdef", "The quick brown fox.", "a b " * 3000, "longword" * 3000, "﻿mark ​ zero", "x \u0085 y"]


def by_hand(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(tokenizer_path()), SentencePieceProcessor(model_file=tokenizer_path(name="piece_bpe_32k.model"))
    a.encode_special_tokens = True
    bytes_a, bytes_b, found = byte_level_tokens(a), piece_tokens(b), []
    for text in texts:
        x, y = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        whole = (" " + text).encode() if text else b""
        if not b"".join(bytes_a[i] for i in x) == whole == b"".join(bytes_b[i] for i in y):
            x = y = []
        links, groups, i, j, end_a, end_b, ga, gb = Counter(), [], 0, 0, 0, 0, [], []
        while i < len(x) or j < len(y):
            if end_a <= end_b:
                ga.append(x[i])
                end_a, i = end_a + len(bytes_a[x[i]]), i + 1
            else:
                gb.append(y[j])
                end_b, j = end_b + len(bytes_b[y[j]]), j + 1
            if end_a == end_b:
                groups.append((ga, gb))
                ga, gb = [], []
        place = 0
        for t in x:
            stop, at = place + len(bytes_a[t]), 0
            for u in y:
                if at < stop and at + len(bytes_b[u]) > place:
                    links[t, u] += 1
                at += len(bytes_b[u])
                if at >= stop:
                    break
            place = stop
        found.append((len(x), len(y), links, ";".join(",".join(map(str, p)) + "|" + ",".join(map(str, q)) for p, q in groups)))
    return found


@pytest.fixture(scope="module")
def expected():
    texts = [t for t in TEXTS if not t or len(t) < 10_000]
    return texts, by_hand(texts)


def paths() -> tuple[str, str]:
    return tokenizer_path(), tokenizer_path(name="piece_bpe_32k.model")


def test_groups_and_links(spark, expected):
    texts, found = expected
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, links int")
    for r in align_texts(docs, *paths()).collect():
        n_a, n_b, links, groups = found[r.doc_id]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups), texts[r.doc_id]
        assert Counter({(x.a, x.b): x.times for x in r.links}) == links
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)


@pytest.mark.parametrize("most", [10**6, 20, 0])
def test_report(spark, expected, monkeypatch, most):
    texts, found = expected
    docs = spark.createDataFrame([(None if i % 7 == 3 else i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    monkeypatch.setattr(token_alignment.rate_links, "__defaults__", (most,))
    docs_with = Counter(pair for _, _, links, _ in found for pair in links)
    best = {}
    for (a, _), n in docs_with.items():
        best[a] = max(best.get(a, 0), n)
    rows = []
    for i, (n_a, n_b, links, groups) in enumerate(found):
        rows.append((None if i % 7 == 3 else i // 2, n_a, n_b, groups.count(";") + 1 if groups else 0, sum(links.values()),
                     sum(n for p, n in links.items() if docs_with[p] == best[p[0]]), sum(n * docs_with[p] for p, n in links.items()),
                     hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    assert sorted(map(str, map(tuple, alignment_report(docs, *paths()).collect()))) == sorted(map(str, rows))


def test_words_are_forgotten_beyond_a_bound(expected, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 3000)
    aligner = token_alignment.WordAligner(*paths())
    texts, found = expected
    for t, (n_a, n_b, _, groups) in zip(texts, found):
        counts, got, *_ = aligner.align([t or ""])
        assert (counts[0, 0], counts[0, 1], got[0]) == (n_a, n_b, groups)
        assert aligner.memory <= 3000


def test_very_long_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "longword" * 100_000), (2, "a b " * 100_000)], "doc_id int, text string")
    rows = {r.doc_id: r for r in alignment_report(docs, *paths()).collect()}
    assert rows[1].n_a > 0 and rows[1].n_groups > 0 and rows[2].n_links >= 200_000
    assert alignment_report(docs.limit(0), *paths()).count() == 0
