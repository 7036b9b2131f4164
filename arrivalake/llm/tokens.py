"""Token ids of many texts by a byte-level BPE tokenizer, with each distinct word encoded once.

Byte-level BPE never joins a word with the space after it, so a text's ids are the ids of its
space-led words in order. Words seen before come from a table; new ones are encoded together.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

#: Bytes of known words that a worker keeps at most between calls; beyond that it starts over.
REMEMBERED = 40 << 20
#: Words that are encoded in one call; the tokenizer's answer takes far more memory than its ids.
TOGETHER = 8000
_ODD_SPACE = re.compile(r" (?:\s|$)")


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, an end id after each."""

    def __init__(self, path: str, end: int = 2):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.end = np.array([end], "<u4").tobytes()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.leads = np.zeros(size, bool)
        self.leads[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("Ġ")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.memory = 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encodes words joined by single spaces; an id that begins with a space begins a word."""
        joined = [words[i:i + 250] for i in range(0, len(words), 250)]
        for some, e in zip(joined, self.tokenizer.encode_batch_fast([" " + " ".join(x) for x in joined], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            data, starts = ids.tobytes(), (np.flatnonzero(self.leads[ids]) * 4).tolist()
            if len(starts) != len(some):
                self.known.update((w, self._whole(" " + w)) for w in some)
                continue
            self.known.update(zip(some, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)]))))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if _ODD_SPACE.search(t) or any(s in t for s in self.special) else t.split(" ") for t in texts]
        new = {w for words in split if words for w in words[1:]}
        new.difference_update(self.known)
        new = list(new)
        for i in range(0, len(new), TOGETHER):
            self._learn(new[i:i + TOGETHER])
        known = self.known
        self.memory += sum(200 + 4 * len(w) + len(known[w]) for w in new)
        if self.memory > REMEMBERED:
            self.known, self.memory = {}, 0
        return [(self._whole(t) if words is None else self._whole(words[0]) + b"".join([known[w] for w in words[1:]])) + self.end
                for t, words in zip(texts, split)]


_encoders: dict[tuple[str, int], TextEncoder] = {}


def encoder(path: str, end: int = 2) -> TextEncoder:
    """The encoder of this worker process, made once."""
    if (path, end) not in _encoders:
        _encoders[path, end] = TextEncoder(path, end)
    return _encoders[path, end]
