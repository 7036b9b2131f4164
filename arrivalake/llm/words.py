"""Words of many texts hashed at once with array arithmetic.

Words are runs of bytes other than 0x20 and 0x09-0x0D; A-Z count as a-z. A word's 64-bit hash is
a polynomial of its bytes modulo 2**64, taken from prefix sums over the whole column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE = 1 << 19
SHINGLE = 5


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scrambles 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0xD1342543DE82EF95
_BYTES = np.arange(256, dtype=np.uint64)
_BYTES[65:91] += np.uint64(32)
VALUES = mix(_BYTES, 7)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown on demand."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE + 4096)
        _powers[:] = [np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, b, np.uint64))))
                      for b in (BASE, pow(BASE, -1, 2**64))]
    return _powers[0], _powers[1]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a large_string column, and the bounds of each text's words."""
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    if not n or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(n + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, places, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + SLICE, len(data))
        while hi < len(data) and not BLANK[data[hi - 1]]:  # a slice ends between words
            step = np.flatnonzero(BLANK[data[hi:hi + 4096]])
            hi = hi + int(step[0]) + 1 if len(step) else min(hi + 4096, len(data))
        part = data[lo:hi]
        blank = BLANK[part]
        cuts = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi)] - lo
        after = np.concatenate(([True], blank[:-1]))
        after[cuts] = True
        before = np.concatenate((blank[1:], [True]))
        before[cuts[cuts > 0] - 1] = True
        starts, ends = np.flatnonzero(~blank & after), np.flatnonzero(~blank & before) + 1
        up, down = _power_tables(len(part))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(VALUES[part] * up[:len(part)])))
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        places.append(starts + lo)
        lo = hi
    places = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(places, offsets)


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and their bounds.

    A text of fewer words gives its whole sequence as one shingle; a text without words gives none.
    """
    counts = np.diff(bounds)
    factor = [np.uint64(pow(BASE, j + 1, 2**64)) for j in range(size)]
    whole = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for j in range(size):
        whole += words[j:len(words) - size + 1 + j] * factor[j] if len(whole) else whole
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(many)))
    at = np.repeat(bounds[:-1] - out_bounds[:-1], many) + np.arange(out_bounds[-1])
    out = np.zeros(len(at), np.uint64)
    full = np.repeat(counts >= size, many)
    out[full] = whole[at[full]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        run = words[bounds[i]:bounds[i + 1]]
        out[out_bounds[i]] = np.bitwise_xor.reduce(mix(run, 11) * np.array(factor[:len(run)])) + np.uint64(len(run))
    return mix(out, 3), out_bounds
