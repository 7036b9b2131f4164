"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included.

All texts, secrets, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from arrivalake.llm import benchmark_leaks, languages, near_vectors, packing, quality, secret_scan, sharding, shared, similar_texts, token_files, warc
from arrivalake.llm.tokens import TextEncoder, tokenizer_path

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("", "n", "s", "rel", "dan", "fi")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def some_texts(n: int, seed: int = 1) -> list[str | None]:
    """Random texts with near copies, exact copies and odd ones."""
    r = random.Random(seed)
    out: list[str | None] = [None, "", "   ", "one two", "One  two", "!!! 123", "x" * 20_000]
    while len(out) < n:
        words = [r.choice(WORDS) + str(r.randrange(50)) for _ in range(r.choice((6, 9, 20, 60, 150, 400)))]
        out.append(" ".join(words))
        for _ in range(r.choice((0, 0, 1, 6))):
            copy = list(words)
            for _ in range(r.randrange(0, 1 + len(copy) // 25)):
                copy[r.randrange(len(copy))] = "changed"
            out.append(" ".join(copy[: len(copy) - r.randrange(0, 2)]))
    return out[:n]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa" if t and i % 2 else None, "s", len(t or "")) for i, t in enumerate(some_texts(260))]
    return spark.createDataFrame(rows, DOCS).withColumns({"node": F.lit(1), "key": F.lit("x")}).repartition(3)


def roots(ids, links):
    up = {i: i for i in ids}

    def find(x):
        while up[x] != x:
            x = up[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        up[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else {tuple(words)} - {()}


def test_similar_texts_equal_all_pairs(docs):
    texts = {r["doc_id"]: shingle_set(r["text"]) for r in docs.collect()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if texts[a] and texts[b] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b])]
    assert len(links) > 50
    expected = roots(texts, links)
    for r in similar_texts.similar_texts(docs).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(texts[r["doc_id"]]), expected[r["doc_id"]])


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5)], "a long, b long")
    found = dict(shared.components(links).collect())
    assert found == {i: 0 for i in range(301)} | {900: 900, 901: 900}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 32))
    vectors = np.concatenate([base, base[:20] + rng.normal(0, 0.02, (20, 32)), base[:5], np.repeat(base[:1], 30, axis=0) + rng.normal(0, 0.01, (30, 32))]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [0.0] * 32), (502, [float("nan")] * 32), (503, []), (504, [None] + [1.0] * 31)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    expected = roots(range(len(vectors)), zip(*np.nonzero(linked)))
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert all((found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum(), expected[i]) for i in range(len(vectors)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(500, 505))


def test_salvage_skips_damaged_records():
    r = random.Random(2)
    bodies = [r.randbytes(r.randrange(0, 4000)) for _ in range(40)]
    for packed in (True, False):
        records = [warc.pack_record({"WARC-Type": "response", "WARC-Payload-Digest": "sha256:" + hashlib.sha256(b).hexdigest()}, b, packed) for b in bodies]
        damaged = list(records)
        damaged[7] = records[7][:-20]  # corrupted for the test
        damaged[20] = b"garbage " * 5 + records[20]
        found = list(warc.salvage(io.BytesIO(b"".join(damaged))))
        assert [x.payload for x in found if isinstance(x, warc.Record)] == bodies[:7] + bodies[8:]
        gaps = [x for x in found if isinstance(x, warc.Gap)]
        assert [g.end - g.start for g in gaps] == [len(damaged[7]), 40]
    assert list(warc.salvage(io.BytesIO(b""))) == []


def test_salvage_survives_wrong_lengths():
    good = warc.pack_record({"WARC-Type": "response"}, b"next", False)
    for length in ("7", "3", "999999999999", "9" * 25, "²", "-4", "", "4x"):  # wrong on purpose
        for packed in (True, False):
            bad = warc.pack_record({}, b"page", False).replace(b"Content-Length: 4", b"Content-Length: " + length.encode())
            gap, record = warc.salvage(io.BytesIO(gzip.compress(bad) + gzip.compress(good) if packed else bad + good))
            assert isinstance(gap, warc.Gap) and gap.start == 0 and record.payload == b"next"


def test_salvage_reads_members_of_several_records_and_names_in_any_case():
    bodies = [b"one", b"", b"three" * 50]
    plain = [warc.pack_record({"X-Page-ID": str(i)}, b, False).replace(b"Content-Length", b"content-length") for i, b in enumerate(bodies)]
    found = list(warc.salvage(io.BytesIO(gzip.compress(b"".join(plain)) * 2)))
    assert [x.payload for x in found] == bodies * 2 and found[1].header("x-page-id") == "1"
    plain[1] = plain[1].replace(b"content-length: 0", b"content-length: 5")  # corrupted for the test
    found = list(warc.salvage(io.BytesIO(gzip.compress(b"".join(plain)))))
    assert [x.payload for x in found if isinstance(x, warc.Record)] == [bodies[0], bodies[2]]
    assert [x.reason for x in found if isinstance(x, warc.Gap)] == ["part of a member: length doesn't match"]


def test_salvage_keeps_every_record_that_random_damage_spares():
    r = random.Random(5)
    for trial in range(300):
        packed = trial % 2 == 0
        bodies = [r.randbytes(r.randrange(0, 300)).hex().encode() + str(i).encode() for i in range(8)]
        records = [bytearray(warc.pack_record({"WARC-Type": "response", "WARC-Payload-Digest": "sha256:" + hashlib.sha256(b).hexdigest()}, b, packed)) for b in bodies]
        hit = set(r.sample(range(8), 2))
        for i in hit:  # corrupted for the test: bytes changed, cut out or put in
            at = r.randrange(len(records[i]))
            records[i][at:at + r.randrange(0, 9)] = r.randbytes(r.randrange(0, 9))
        found = list(warc.salvage(io.BytesIO(b"".join(records))))
        payloads = [x.payload for x in found if isinstance(x, warc.Record)]
        assert [b for i, b in enumerate(bodies) if i not in hit] == [p for p in payloads if p in bodies and bodies.index(p) not in hit]


def test_headers_of_any_length_are_read_whole():
    for url in ("http://x.test/" + "a" * 200_000, "http://x.test/" + "a:" * 100_000):
        for packed in (True, False):
            [found] = warc.salvage(io.BytesIO(warc.pack_record({"WARC-Target-URI": url, "X-Page-ID": "1"}, b"page", packed)))
            assert (found.headers["WARC-Target-URI"], found.headers["X-Page-ID"], found.payload) == (url, "1", b"page")


def test_archived_pages_round_trip(spark):
    html = {1: "a" * 200, 2: "a" * 200, 3: None, 4: "", 5: "short", 6: "short", 7: "é" * 90, 8: "a" * 200}
    found = {r["page_id"]: r for r in warc.archived_pages(spark.createDataFrame([(i, "http://x.test/\n", h) for i, h in html.items()], "page_id long, url string, html string")).collect()}
    assert {i: (r["payload_bytes"], r["payload_digest"]) for i, r in found.items()} == {i: (len(b := (h or "").encode()), hashlib.sha256(b).hexdigest()) for i, h in html.items()}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: 1, 8: 1}


def test_token_files_and_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {r["doc_id"]: np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4") for r in docs.collect()}
    written = token_files.write_token_files(docs, tokenizer_path(), most=20_000)
    assert written.count() > written.select("part").distinct().count()
    start = 0
    for r in token_files.read_token_files(written).orderBy("doc_id").collect():
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids[r["doc_id"]]), zlib.crc32(ids[r["doc_id"]].tobytes()))
        start += r["n_tokens"]
    sequences: dict[int, list] = {}
    for r in packing.pack_documents(docs, tokenizer_path(), 256).collect():
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"] and (r["length"] == 256 or r["piece"] == 0)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(n for s in sequences.values() for _, n in s) == start
    for s in sequences.values():
        ends = np.cumsum([n for _, n in sorted(s)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(s)] == [0, *ends[:-1]]
    assert len(sequences) <= 1.03 * start / 256 + 1


def test_a_damaged_frame_is_noticed():
    out = io.BytesIO()
    close, out.close = out.close, lambda: None
    writer = token_files.TokenFileWriter(out, frame=40)
    for i in range(9):
        writer.add(i, np.arange(i + 5, dtype="<u4").tobytes())
    writer.close()
    data = bytearray(out.getvalue())
    assert token_files.TokenFile(io.BytesIO(data)).find({7})[7].tolist() == list(range(12))
    data[3] ^= 1  # corrupted for the test
    found = token_files.TokenFile(io.BytesIO(data))
    assert len(found.ids(8)) == 52
    with pytest.raises(ValueError):
        found.ids(0)
    close()


def test_word_table_gives_the_tokenizer_s_ids():
    e = TextEncoder(tokenizer_path())
    texts = ["a  b", " x", "x ", "", "a\n b", "a \nb c", "é è <|endoftext|> b", "tab\t x", "I'm o'clock 12 3  ", "don't stop  ", *[t or "" for t in some_texts(40)]]
    assert [np.frombuffer(x, "<u4").tolist() for x in e.encode(texts)] == [e.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_shards_are_even_and_keep_groups(docs):
    rows = sharding.assign_shards(docs, 5).collect()
    sizes, slots, groups = {}, {}, {}
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]].encode()) + 16, zlib.crc32(texts[r["doc_id"]].encode()))
    assert len(rows) == len(texts) and all(len(g) == 1 for g in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_secrets_equal_plain_search(spark):
    good = "ghp_" + "Gz" * 15
    token = good + secret_scan.checksum(good[4:].encode()).decode()
    texts = ["password = 'hunter22' é PASSWD:short secret:abc", "AKIA" + "Z9" * 9 + " AKIASHORT", "deadbeef" * 4 + " x" + "0" * 23, f"é {token} {good}000000", None, "",
             "api_key=" + "k" * 30 + " apiKey: \"" + "ab12" * 8, "tokentoken=abcdefgh secret=secret=abcdef", "a" * 50_000 + " token=ſecret1"]
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = {r["doc_id"]: r for r in secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(t or "" for t in texts):
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, kind, p, n in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)) for m in re.finditer(p, text) if len(m[0]) >= n]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()
    assert found[3]["spans"] == f"token:2:{2 + len(token)}"


def test_leaks_found_and_clean_documents_left(spark):
    r = random.Random(5)
    line = lambda n: " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))
    items = [line(n) for n in (12, 20, 33, 33, 50)] + ["too short", None]
    near = items[4].split()
    near[1] = "other"
    texts = [line(90) for _ in range(30)] + [f"{line(40)} {x.upper()}\n{line(9)}" for x in items[:5]] + [items[2], " ".join(near), "too short", None, ""]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(x["doc_id"], x["item_id"]) for x in found} == {(30 + i, i) for i in range(5)} | {(35, 2), (36, 4)}
    assert {x["first_word"] for x in found if 30 <= x["doc_id"] < 35} == {40}


def test_languages_and_quality_on_held_out_rows(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    rows = languages.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    labels = spark.read.parquet(os.path.join(sf_mid, "labels.parquet"))
    rows = quality.quality_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r["quality"] == r["predicted"] for r in rows) >= 0.9 * len(rows)


def test_mixed_languages_are_told_apart(spark):
    a, b = "the quick brown fox jumps over lazy dogs ", "el zorro salta sobre perros flojos y duerme "
    docs = spark.createDataFrame([(i, t, lang) for i in range(40) for t, lang in ((a * 3, "en"), (b * 3, "es"))], "doc_id long, text string, lang string")
    mixed = spark.createDataFrame([(1, a * 4 + b * 4), (2, a), (3, "123"), (4, None)], "doc_id long, text string")
    found = {r["doc_id"]: [x["lang"] for x in r["languages"]] for r in languages.identify_languages(mixed, languages.fit_languages(docs)).collect()}
    assert set(found[1]) == {"en", "es"} and (found[2], found[3], found[4]) == (["en"], [], [])


def test_every_language_of_a_mixed_text_is_named(spark):
    said = {"en": "the quick brown fox jumps over lazy dogs ", "es": "el zorro salta sobre perros flojos y duerme ", "de": "der schnelle fuchs springt durch den wald ",
            "fi": "nopea kettu hyppää laiskan koiran yli ", "pl": "szybki lis przeskakuje nad leniwym psem "}
    model = languages.fit_languages(spark.createDataFrame([(t * 50, lang) for lang, t in said.items()], "text string, lang string"))
    mixed = spark.createDataFrame([(n, "".join(t * 9 for t in list(said.values())[:n])) for n in range(1, 6)], "n int, text string")
    for r in languages.identify_languages(mixed, model).collect():
        assert {x["lang"] for x in r["languages"]} == set(list(said)[:r["n"]])
        assert all(abs(x["share"] - 1 / r["n"]) < 0.1 for x in r["languages"])


def test_copies_of_a_text_do_not_change_the_learned_languages(spark):
    texts = spark.createDataFrame([(" ".join(WORDS[i:i + 9]), f"l{i}") for i in range(8)], "text string, lang string")
    copies = texts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200))))
    (names, once), (same, often) = languages.fit_languages(texts, 10), languages.fit_languages(copies, 10)
    assert names == same and np.array_equal(once, often)


def test_empty_tables(spark, sf_small):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for df in (similar_texts.similar_texts(docs), warc.archived_pages(pages), benchmark_leaks.find_leaks(docs, items), near_vectors.near_vectors(vectors), sharding.assign_shards(docs),
               packing.pack_documents(docs, tokenizer_path()), token_files.read_token_files(token_files.write_token_files(docs, tokenizer_path())), secret_scan.secret_report(docs),
               languages.language_report(docs), quality.quality_report(docs, spark.createDataFrame([], "doc_id long, quality int"))):
        assert df.count() == 0


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = shared.store(stage(spark, docs, odd), "stage")
        assert docs.columns == columns and docs.count() > 0, name
    assert corpus_pipeline.pack_sequences(spark, docs, odd).count() >= docs.count()


def test_pipeline_keeps_documents_without_known_languages(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in corpus_pipeline.drop_unknown_languages(spark, unlabelled, "").collect()}
    assert kept == {r["doc_id"] for r in docs.collect() if re.search("[a-z]", r["text"] or "")}


def test_pipeline_keeps_a_text_that_shares_its_id_with_a_copy(spark):
    """Made-up documents: id 5 has a copy of another text and a text of its own; one row is repeated whole."""
    text = [" ".join(f"{w}{i}" for i in range(60)) for w in ("some", "other", "third")]
    rows = [(1, text[0], None), (5, text[0], "en"), (5, text[1], "en"), (7, text[2], None), (7, text[2], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, text[0]), (5, text[1]), (7, text[2])]


def test_pipeline_fills_missing_languages(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    some = docs.withColumn("lang", F.when(F.pmod("doc_id", F.lit(5)) > 0, F.col("lang")))
    known = {r.doc_id: r.lang for r in docs.collect()}
    found = corpus_pipeline.drop_unknown_languages(spark, some, "").collect()
    filled = [r.lang == known[r.doc_id] for r in found if r.doc_id % 5 == 0]
    assert len(filled) > 150 and sum(filled) >= 0.95 * len(filled)
    assert all(r.lang == known[r.doc_id] for r in found if r.doc_id % 5)
