"""Licence notices in documents, by the Dice coefficient of word bigrams.

A text is read as one sequence of lower-case words, across line breaks, and every window of it is
compared with notices and full licence texts. A window reaches the threshold only if enough of its
bigrams occur in the template at all. A running sum over the text tells where that can be, and only
there are windows compared exactly.

Notices of related licences differ in a word or two, which similarity alone overlooks. A window must
therefore have the same names, versions and conditions as the notice, no more and no fewer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm.staging import read_table, start_run

SIMILARITY = 0.8

# Notices by SPDX identifier, as projects and pages commonly word them.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    # A notice that names no version allows any.
    ("GPL-1.0-or-later", "This work is licensed under the GNU General Public License"),
    ("ISC", "Released under the ISC License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Released under the terms of the MIT License"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2"),
    ("LGPL-2.0", "This work is licensed under the GNU Lesser General Public License, version 2"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC-BY-ND-4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    ("CC-BY-NC-SA-4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ("CC-BY-NC-ND-4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
]
# Words that tell related licences apart: names, conditions and the parts of version numbers.
TELLING = frozenset(
    "agpl apache affero bsd cc clause gpl isc lesser lgpl library mit mozilla mpl nc nd noncommercial noderivatives only or sa sharealike "
    "0 1 2 3 4 5".split()
)
# Longer templates are whole texts, which differ in more than a few words.
LONGEST_NOTICE = 60
# The grant that files carry under these licences.
_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; "
    "either version {} of the License, or (at your option) any later version."
)
TEMPLATES += [
    (f"{name}-{version}-or-later", _GRANT.format(title, version.removesuffix(".0")))
    for name, title, version in (
        ("AGPL", "Affero General Public License", "3.0"), ("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"),
        ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"),
    )
]
# The line that names a file's licence by its identifier.
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in TEMPLATES)]
_WORD = re.compile(r"[^\W_]+")

# Pairs of window start and end compared at once: bounds the memory.
_PAIRS = 1 << 20


def word_lines(text: str) -> list[int]:
    """The line of each word of a text."""
    return [i for i, line in enumerate(text.lower().split("\n")) for _ in _WORD.finditer(line)]


def full_texts() -> list[tuple[str, str]]:
    """The licence texts that come with the library, by SPDX identifier."""
    found = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("cofollow.llm").joinpath("license_texts").iterdir()}
    # The Affero licence is the GPL with another name and one section changed.
    found["AGPL-3.0"] = re.sub(r"(?i)GNU(\s+)General", r"GNU\1Affero General", found["GPL-3.0"])
    return sorted(found.items())


class Notices:
    """Finds the windows of word sequences that are similar to a template."""

    def __init__(self, templates: list[tuple[str, str]], similarity: float) -> None:
        self.similarity = similarity
        self.names = [name for name, _ in templates]
        texts = [_WORD.findall(text.lower()) for _, text in templates]
        if any(len(words) < 2 for words in texts):
            raise ValueError("a template has at least two words")
        self.words = {w: i for i, w in enumerate(sorted(TELLING.union(*texts)), 1)}
        self.telling = {self.words[w] for w in TELLING}
        self.told = [self.telling & set(self.numbered(words).tolist()) if len(words) <= LONGEST_NOTICE else None for words in texts]
        pairs = [Counter(self._pairs(self.numbered(words)).tolist()) for words in texts]
        self.known = np.array(sorted({p for counts in pairs for p in counts}), np.int64)
        self.sizes = [counts.total() for counts in pairs]
        self.counts = np.zeros((len(pairs), len(self.known)), np.int32)
        for row, counts in zip(self.counts, pairs):
            row[np.searchsorted(self.known, list(counts))] = list(counts.values())

    def numbered(self, words: list[str]) -> np.ndarray:
        """Words as numbers; 0 for those in no template."""
        return np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))

    def _pairs(self, numbers: np.ndarray) -> np.ndarray:
        both = (numbers[:-1] > 0) & (numbers[1:] > 0)
        return np.where(both, numbers[:-1] * (len(self.words) + 1) + numbers[1:], 0)

    def find(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, float]]:
        """``(text, first word, template, similarity)`` of the notices of numbered texts, in order.

        Of windows that overlap, the one furthest above the threshold counts: its similarity
        beyond the threshold times its length.
        """
        if not self.names or not texts:
            return []
        starts = np.cumsum([0, *(len(t) for t in texts)])
        words = np.concatenate([*texts, [0]])
        pairs = self._pairs(words)
        places = np.flatnonzero(pairs)
        at = np.searchsorted(self.known, pairs[places]).clip(max=max(0, len(self.known) - 1))
        owner = np.searchsorted(starts, places, "right") - 1
        # A pair of the last word of one text and the first of the next is none.
        real = (self.known[at] == pairs[places]) & (places + 1 < starts[owner + 1])
        places, at, owner = places[real], at[real], owner[real]
        # Texts lie so far apart that no window pays for the way between them.
        apart = places + owner * (4 * len(pairs) / self.similarity + 1).__ceil__()
        found = []
        for template, counts in enumerate(self.counts):
            hits = np.flatnonzero(counts[at])
            if len(hits) * (2 - self.similarity) >= self.similarity * self.sizes[template] - 1e-6:
                found += self._windows(template, apart[hits], places[hits], at[hits])
        taken, kept = np.zeros(len(pairs), bool), []
        for _, _, template, first, last, dice in sorted(found):
            told = self.told[template]
            if not taken[first : last + 1].any() and told in (None, self.telling.intersection(words[first : last + 2].tolist())):
                taken[first : last + 1] = True
                text = int(np.searchsorted(starts, first, "right")) - 1
                kept.append((text, int(first - starts[text]), template, dice))
        return sorted(kept)

    def _windows(self, template: int, apart: np.ndarray, places: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
        """For each start the most similar window, if it reaches the threshold.

        Each known pair adds 2 - s and each other pair takes s. A window of similarity s or more
        has a sum of at least s times the template's size, and none such crosses a place where the
        running sum has a new minimum.
        """
        s, size = self.similarity, self.sizes[template]
        before = 2 * np.arange(len(apart)) - s * apart
        least = np.minimum.accumulate(before)
        run = np.cumsum(np.r_[True, before[1:] <= least[:-1]]) - 1
        reached = before + 2 - s - least >= s * size - 1e-6
        bounds = np.searchsorted(run, np.arange(run[-1] + 2))
        for r in np.unique(run[reached]):
            part = slice(bounds[r], bounds[r + 1])
            yield from self._compared(template, places[part], at[part])

    def _compared(self, template: int, places: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
        s, size, n = self.similarity, self.sizes[template], len(places)
        longest = int(size * (2 - s) / s + 1e-6)
        # A pair counts as often as the template has it: not if as many came before it in the window.
        order = np.argsort(at, kind="stable")
        grams, allowed = at[order], self.counts[template][at[order]]
        back = np.arange(n) - allowed
        same = (back >= 0) & (grams[back.clip(0)] == grams)
        full = np.full(n, -1)
        full[order[same]] = order[back[same]]
        # A window that could take in one more counted pair on its left is never the best.
        crowded = np.zeros(n, bool)
        near = (full >= 0) & (places - places[full] <= longest)
        crowded[full[near]] = True
        gap, late = np.r_[True, np.diff(places) > 1], np.flatnonzero(np.r_[False, crowded[:-1]])
        # Copies that adjoin without a gap let a window start anywhere. Those of a long template are
        # tried in steps of a 64th of its size, so such a window can be off by that much.
        gap[late[:: 1 + size // 64]] = True
        first = np.flatnonzero(gap)
        width = min(n, longest)
        step = max(1, _PAIRS // width)
        for a in (first[i : i + step, None] for i in range(0, len(first), step)):
            b = a + np.arange(width)
            inside = b < n
            b = b.clip(max=n - 1)
            length = places[b] - places[a] + 1
            common = np.cumsum(inside & (full[b] < a), 1)
            dice = np.where(inside & (length <= longest), 2 * common / (length + size), 0)
            best = dice.argmax(1)
            for i in np.flatnonzero(dice.max(1) >= s):
                j = best[i]
                above = (dice[i, j] - s) * (length[i, j] + size)
                yield -round(float(above), 6), -int(common[i, j]), template, int(places[a[i, 0]]), int(places[b[i, j]]), float(dice[i, j])


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, license, line, similarity)``: each notice or licence text in ``docs(doc_id, text)``.

    ``line`` is the one where it starts, from 0. ``templates`` are notices of two words or more, by
    default ``TEMPLATES`` and the full texts. Where several match, the longest and most similar
    counts, the first of equals. Null and empty texts, and texts without words, have no notice.
    Repeated rows are each reported.
    """
    notices = Notices(TEMPLATES + full_texts() if templates is None else templates, similarity)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            rows = []
            found = notices.find([notices.numbered(_WORD.findall((t.as_py() or "").lower())) for t in texts])
            for i, own in groupby(found, key=itemgetter(0)):
                lines = word_lines(texts[i].as_py())
                rows += [{"doc_id": ids[i].as_py(), "license": notices.names[t], "line": lines[word], "similarity": dice} for _, word, t, dice in own]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("line", pa.int32()), ("similarity", pa.float64())])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, license string, line int, similarity double"
    )


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of the whole ``documents`` table."""
    start_run(spark, "licenses")
    return license_notices(read_table(spark, root, "documents"))
