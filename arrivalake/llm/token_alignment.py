"""Which tokens of two tokenizers cover the same text, per document and over the corpus.

A byte-level BPE tokenizer (A) and a sentencepiece BPE model (B) cut the same bytes differently.
Tokens that overlap belong together, so the places where both end cut a text into groups. Each
token points to the token that overlaps it and reaches farthest to the right; following pointers
twice as far in each round leads every token to the last one of its group after a few rounds.

Neither tokenizer joins a word with the space after it, so both start anew at each space that
follows a word. Distinct words are therefore aligned once, all new ones of a slice together, and
remembered up to a bound of memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from arrivalake.llm.shared import BROADCAST_ROWS, split_batch, store, texts_of

#: Bytes of aligned words that a worker remembers at most between slices; then it starts over.
REMEMBERED = 96 << 20
SPACE = "▁"
#: How a byte-level tokenizer splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r" (?<=\S )(?!\Z)")
_OPEN = re.compile(r"\s\Z")


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer.

    Such vocabularies spell printable characters of Latin-1 as themselves, and the other byte
    values, in order, as the characters from number 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelled = {chr(b): b for b in plain}
    spelled.update({chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))})
    out = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab().items():
        out[i] = bytes(spelled[c] for c in token) if all(c in spelled for c in token) else token.encode()
    return out


def byte_level_encoding(path: str, tokens: list[bytes]) -> Encoding:
    """The tokenizer at ``path`` as ranks of byte strings, which encode several times faster.

    Its ids must follow the order of its merges, and it must split words in the usual way.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    ordered = all(vocabulary["".join(m)] == i for i, m in enumerate(merges, 256))
    if not ordered or spec["normalizer"] or spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
        raise ValueError(f"not a plain byte-level tokenizer: {path}")
    return Encoding("byte level", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(tokens[:256 + len(merges)])}, special_tokens={})


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of each id of a sentencepiece model."""
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in pieces]


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B the A token that ends its group. Both must end at the same byte at last."""
    n = len(ends_a)
    over = np.searchsorted(ends_b, ends_a)
    to = np.concatenate((np.where(ends_b[over] > ends_a, n + over, np.arange(n)), np.searchsorted(ends_a, ends_b)))
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to[:n], to[n:]
        to = farther


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WordAligner:
    """Aligned words by number: token, group and link counts, links as codes, and groups as text."""

    def __init__(self, path_a: str, path_b: str):
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_a, self.bytes_b = byte_level_tokens(Tokenizer.from_file(path_a)), piece_tokens(self.b)
        self.a = byte_level_encoding(path_a, self.bytes_a)
        #: Ids of A and B as text with what may follow them within a word's groups; a line ends each word.
        self.spelled = [f"{i}{end}" for tokens, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;\n")) for end in ends for i in range(len(tokens))]
        self.sizes = [np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 3), np.int64)  # A tokens, B tokens, groups; all -1 where the tokens don't give the word back
        self.first, self.codes, self.memory = np.zeros(1, np.int64), np.zeros(0, np.int64), 0

    def _encoded(self, chunks: list[str]) -> Iterator[tuple[list[int], list[int], bool]]:
        """Ids of each chunk with a space before it, and whether they give back its bytes."""
        for text, b in zip(chunks, self.b.encode(chunks, num_threads=1)):
            whole, a = (" " + text).encode(), self.a.encode_ordinary(" " + text)
            yield a, b, b"".join([self.bytes_a[i] for i in a]) == whole == b"".join([self.bytes_b[i] for i in b])

    def learn(self, words: list[str]) -> None:
        """Aligns words that aren't known yet. A word's text begins with one space that isn't part of it."""
        alone = [w for w in words if _OPEN.search(w) or SPACE in w]
        joined = sorted(set(words).difference(alone))
        chunks = [joined[i:i + 1000] for i in range(0, len(joined), 1000)] + [[w] for w in alone]
        found, bad = [], []
        for chunk, (a, b, same) in zip(chunks, self._encoded([" ".join(c) for c in chunks])):
            if same:
                found.append((chunk, a, b))
            elif len(chunk) == 1:
                bad += chunk
            else:
                for w, (a, b, same) in zip(chunk, self._encoded(chunk)):
                    found.append(([w], a, b)) if same else bad.append(w)
        if found:
            self._align([w for c, _, _ in found for w in c], *(np.array([i for f in found for i in f[k]], np.int64) for k in (1, 2)))
        self._add(bad, np.full((len(bad), 3), -1), np.zeros(len(bad), np.int64), np.zeros(0, np.int64), [""] * len(bad))

    def _align(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        group_a, group_b = group_ends(ends_a, ends_b)
        last = np.unique(group_a)
        cut_a, cut_b = last + 1, np.searchsorted(group_b, last, "right")
        in_word = [np.searchsorted(e, ends, "right") for e in (ends_a, ends_b, ends_a[last])]
        follows_a, follows_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        follows_a[last], follows_b[cut_b - 1], follows_b[in_word[1] - 1] = 1, 1, 2
        order = np.empty(len(a) + len(b), np.int64)  # within a group the tokens of A come first
        order[np.arange(len(a)) + np.repeat(np.append(0, cut_b[:-1]), np.diff(cut_a, prepend=0))] = a + follows_a * len(self.bytes_a)
        order[np.arange(len(b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))] = b + follows_b * len(self.bytes_b) + 2 * len(self.bytes_a)
        groups = "".join(map(self.spelled.__getitem__, order.tolist())).split("\n")[:-1]
        first = np.searchsorted(ends_b, ends_a - self.sizes[0][a], "right")
        sizes = np.searchsorted(ends_b, ends_a) - first + 1
        codes = np.repeat(a, sizes) * len(self.bytes_b) + b[_spans(first, sizes)]
        links = np.diff(np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], in_word[0]))])
        self._add(words, np.stack([np.diff(x, prepend=0) for x in in_word], axis=1), links, codes, groups)

    def _add(self, words: list[str], counts: np.ndarray, links: np.ndarray, codes: np.ndarray, groups: list[str]) -> None:
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups
        self.counts, self.codes = np.concatenate((self.counts, counts)), np.concatenate((self.codes, codes))
        self.first = np.concatenate((self.first, self.first[-1] + np.cumsum(links)))
        self.memory += 250 * len(words) + 4 * sum(map(len, words)) + sum(map(len, groups)) + codes.nbytes

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text; and its distinct links: bounds, codes and how often each occurs."""
        split = [_CUT.split(t) if t else [] for t in texts]
        bounds = np.concatenate(([0], np.cumsum([len(s) for s in split])))
        words = [w for s in split for w in s]
        self.learn(list(set(words).difference(self.known)))
        ids = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        counts = np.concatenate((np.zeros((1, 3), np.int64), np.cumsum(self.counts[ids], axis=0)))
        counts = counts[bounds[1:]] - counts[bounds[:-1]]
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        whole = np.bincount(text[self.counts[ids, 0] < 0], minlength=len(texts)) == 0
        counts[~whole] = 0
        groups = [";".join([self.groups[i] for i in ids[lo:hi].tolist()]) if ok else "" for lo, hi, ok in zip(bounds[:-1], bounds[1:], whole)]
        ids, text = ids[whole[text]], text[whole[text]]
        sizes = self.first[ids + 1] - self.first[ids]
        every = len(self.bytes_a) * len(self.bytes_b)
        links, times = np.unique(np.repeat(text, sizes) * every + self.codes[_spans(self.first[ids], sizes)], return_counts=True)
        if self.memory > REMEMBERED:
            self.forget()
        return counts, groups, np.searchsorted(links // every, np.arange(len(texts) + 1)), links % every, times


_aligners: dict[tuple[str, str], WordAligner] = {}


def _aligned(path_a: str, path_b: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (path_a, path_b) not in _aligners:
            _aligners[path_a, path_b] = WordAligner(path_a, path_b)
        aligner = _aligners[path_a, path_b]
        for whole in batches:
            for batch in split_batch(whole, "text"):
                counts, groups, bounds, codes, times = aligner.align(texts_of(batch, "text").to_pylist())
                a, b = np.divmod(codes, len(aligner.bytes_b))
                links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, times)], ["a", "b", "times"])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in counts.T), pa.array(groups, pa.string()),
                                                  pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), links)],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return run


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Tokens of each text under both tokenizers, and which of them overlap.

    ``docs`` needs doc_id and text; other columns are ignored and every row counts by itself, also
    where a doc_id is null or repeats. The text is read with a space before it, and strings of
    special tokens are plain text. Returns doc_id, numbers of tokens and groups, ``groups`` (ids of
    A, '|', ids of B; groups separated by ';') and ``links``: each pair of ids whose tokens overlap,
    with the number of times. A text has no tokens when it is null or empty, or when the tokens of
    either side don't give its bytes back.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _aligned(path_a, path_b), f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<struct<a:int,b:int,times:int>>")


def rate_links(aligned: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Adds to each row of the stored table ``aligned`` how its links are spread over the corpus.

    A pair of ids counts once for each row that links it. ``count_sum`` sums the counts over the
    row's links, and ``n_best`` is the number of links whose pair is the commonest of its A id.
    ``aligned`` needs a unique ``row``. The commonest pairs, ``most`` at most, are sent to all
    tasks; the rest are joined by pair, where none has many rows.
    """
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", "l.times")
    pairs = store(links.groupBy("a", "b").agg(F.count("*").alias("docs")), "pairs")
    best = pairs.groupBy("a").agg(F.max("docs").alias("most"))
    rated = store(pairs.join(best, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")), "rated")
    at_least, held = 1, 0
    for size, n in sorted(((r[0], r[1]) for r in rated.groupBy(F.floor(F.log2("docs")).alias("size")).count().collect()), reverse=True):
        if held + n > most:
            at_least = 2 ** (size + 1)
            break
        held += n
    common, rare = rated.where(F.col("docs") >= at_least), rated.where(F.col("docs") < at_least)
    sums = [F.sum(F.col("times") * F.col("docs")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")]
    found = links.join(F.broadcast(common), ["a", "b"]).groupBy("row").agg(*sums)
    if at_least > 1:
        rest = links.join(F.broadcast(common.select("a", "b")), ["a", "b"], "left_anti").join(rare, ["a", "b"]).groupBy("row").agg(*sums)
        found = found.union(rest).groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    rows = aligned.join(found, "row", "left")
    return rows.select(*aligned.columns, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])


def alignment_report(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document the sizes of its alignment, how common its links are in the corpus, and a digest of its groups."""
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    n_links = F.aggregate("links", F.lit(0).cast("long"), lambda n, x: n + x["times"])
    aligned = align_texts(docs, path_a, path_b).select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", n_links.alias("n_links"),
                                                       digest.alias("groups_sha256"), "links")
    return rate_links(store(aligned, "aligned")).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
