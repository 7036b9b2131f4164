"""Secrets in texts: one pass of a keyword automaton finds places worth a look, regular expressions
are tried only there, and tokens that carry a checksum count only when it is right.

Kinds: ``assign`` (a value assigned to a password-like name), ``access`` (access key ids), ``hex``
(long runs of hexadecimal digits), ``token`` (prefixed tokens whose last six characters are the
CRC-32 of the rest in base 62).
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrivalake.llm.shared import added, texts_of

KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
TOKEN = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
WORDS = {"assign": ("password", "passwd", "secret", "token", "api_key", "apikey"), "access": ("akia",),
         "token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: bytes) -> bytes:
    """CRC-32 in base 62, six digits."""
    n, out = zlib.crc32(body), ""
    for _ in range(6):
        n, d = divmod(n, 62)
        out = DIGITS[d] + out
    return out.encode()


def _automaton() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for kind, words in WORDS.items():
        for w in words:
            a.add_word(w, (kind, len(w)))
    a.make_automaton()
    return a


def find_secrets(text: str, automaton: ahocorasick.Automaton | None = None) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points; matches of one kind don't overlap."""
    data = text.encode("utf-8", "surrogatepass")
    found, free = [], dict.fromkeys(KINDS, 0)
    hits = sorted((end - n + 1, kind) for end, (kind, n) in (automaton or _automaton()).iter(data.lower().decode("latin-1")))
    for at, kind in hits:
        if at < free[kind]:
            continue
        if kind == "assign":
            m = ASSIGN.match(data, at)
            good = m and len(m[1]) >= 6
        elif kind == "access":
            m = ACCESS.match(data, at)
            good = m and len(m[0]) >= 20
        else:
            m = TOKEN.match(data, at)
            good = m and checksum(m[1]) == m[2]
        if m:
            free[kind] = m.end()
        if good:
            found.append((kind, m.start(), m.end()))
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(data)]
    if len(data) != len(text):
        places, before, count = {}, 0, 0
        for p in sorted({p for _, s, e in found for p in (s, e)}):
            count += len(data[before:p].decode("utf-8", "surrogatepass"))
            places[p], before = count, p
        found = [(k, places[s], places[e]) for k, s, e in found]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t.as_py(), automaton)] for t in texts_of(batch, "text")]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, spans)], names=[*batch.schema.names, "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (kind, start, end), empty where there are none.

    Null and empty texts have no secrets. A column that is already named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    return docs.mapInArrow(_scan, added(docs, "secrets array<struct<kind:string,start:bigint,end:bigint>>"))


def redact(text: str | None, secrets: list[dict]) -> str | None:
    """The text with every secret replaced by its kind in brackets; overlapping ones as one."""
    out, done = [], 0
    for s in secrets:
        if s["start"] >= done:
            out += [text[done:s["start"]], f"[{s['kind']}]"]
        done = max(done, s["end"])
    return text if not secrets else "".join(out) + text[done:]


def _redacted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _scan(batches):
        texts = [redact(t, s) if s else t for t, s in zip(batch.column("text").to_pylist(), batch.column("secrets").to_pylist())]
        cols = {n: batch.column(n) for n in batch.schema.names[:-1]}
        yield pa.RecordBatch.from_pydict(cols | {"text": pa.array(texts, batch.schema.field("text").type)})


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by their kind in brackets; no row is dropped."""
    return docs.mapInArrow(_redacted, docs.schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each kind and their places as text."""
    found = scan_secrets(docs.select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("secrets", lambda s: s["kind"] != "token")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(F.array_join(F.transform(base, place), ",").cast("binary"), 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", place), ",").alias("spans"), count("token"))
