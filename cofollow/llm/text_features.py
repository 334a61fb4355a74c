"""Numeric features of whole texts: what share of their bytes and words is of which kind."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cofollow.llm.shingles import text_slices, word_hashes

_KINDS = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "stop": b".",
    "comma": b",",
    "line": b"\n",
    "shout": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "quote": b"\"'():;-",
    "beyond_ascii": range(128, 256),
}
FEATURES = [*_KINDS, "words", "word_length", "distinct", "repeated", "top_word"]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text of an Arrow column; a null or empty text has zeros.

    Byte kinds are counted per word. ``words`` is the logarithm of the count plus one,
    ``distinct`` the share of different words (by the square root of the count, as long texts
    repeat more), ``repeated`` the share of words equal to the one before, and ``top_word`` the
    share of the most frequent word.
    """
    out = np.zeros((len(texts), len(FEATURES)))
    for first, data, offsets in text_slices(texts):
        words, bounds = word_hashes(data, offsets)
        for i, (a, b, c, d) in enumerate(zip(offsets[:-1], offsets[1:], bounds[:-1], bounds[1:])):
            n = d - c
            if not n:
                continue
            bytes_ = np.bincount(data[a:b], minlength=256)
            own = words[c:d]
            counts = np.unique(own, return_counts=True)[1]
            out[first + i] = [
                *(bytes_[list(kind)].sum() / n for kind in _KINDS.values()),
                np.log1p(n), (b - a) / n, len(counts) / np.sqrt(n), (own[1:] == own[:-1]).mean() if n > 1 else 0, counts.max() / n,
            ]
    return out
