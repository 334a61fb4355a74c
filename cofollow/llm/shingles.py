"""Word shingles and MinHash signatures of texts, computed a batch at a time with numpy.

Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``, with A-Z lower-cased. A word's
hash is a polynomial of its bytes read off a running sum over the whole batch, so no Python loop
visits a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Texts are hashed in slices of about this many bytes, so that the 8-byte numbers per text byte
# stay small next to a Python worker's memory.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse, extended when a longer slice comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 2**64)
            self.up = np.cumprod(np.r_[1, np.full(n - 1, _BASE, np.uint64)].astype(np.uint64), dtype=np.uint64)
            self.down = np.cumprod(np.r_[1, np.full(n - 1, inverse, np.uint64)].astype(np.uint64), dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow text column (null: empty) into slices: first row, bytes, and row offsets in them."""
    column = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice in order, and each text's offsets among them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    first[edge] = ~space[edge]
    starts = np.flatnonzero(first)
    last = ~space
    last[:-1] &= space[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole sequence as its only shingle, and one without words none.
    """
    for _, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        n = max(0, len(words) - size + 1)
        runs = np.zeros(n, np.uint64)
        for j in range(size):
            runs += words[j : j + n] * _PLACE[j]
        runs = mix(runs)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                short = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def min_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` 16-bit MinHash values per non-empty set, one row per set."""
    joined = np.concatenate(sets)
    starts = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    seeds = np.random.default_rng(7).integers(1, 2**63, (count, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = [np.minimum.reduceat((joined ^ flip) * times, starts) for flip, times in seeds]
    return (mix(np.stack(least, 1)) & np.uint64(0xFFFF)).astype(np.uint16)
