"""Token ids of whole texts, with the ids of words met before kept in memory."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# White space as the vocabulary's own split pattern has it (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0  -     　"
# Parts of a text that a byte-level vocabulary encodes one by one: letters and digits with the space
# before them, other signs (an apostrophe keeps the letters after it, as in 's), and white space,
# whose last character is a part of its own.
_PART = re.compile(rf" ?[^\W_]+| ?(?:[^\w{_SPACE}]|_)+(?:(?<=')[^\W_]+)?|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
# Words kept per Python worker, about 150 MB, and the longest one that is kept.
MOST_WORDS, LONGEST_WORD = 1_000_000, 40


class WordEncoder:
    """Encodes texts with a byte-level BPE vocabulary; a control string in a text is ordinary text."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        parts = [_PART.findall(text) for text in texts]
        new = list(set().union(*parts).difference(self._known))
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self._known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(new, found))
        ids = [b"".join(map(self._known.__getitem__, p)) for p in parts]
        for word in new:
            if len(word) > LONGEST_WORD:
                del self._known[word]
        if len(self._known) > MOST_WORDS:
            self._known.clear()
        return ids


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, given as the text of its JSON file."""
    return WordEncoder(vocabulary)
