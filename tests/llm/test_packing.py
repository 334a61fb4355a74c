"""Packing against the exact optimum on small cases, and whole documents back from their sequences."""

import random

import numpy as np
from tokenizers import Tokenizer

from cofollow.llm import packing
from cofollow.llm.staging import start_run
from cofollow.llm.tokens import WordEncoder


def fewest(lengths, room):
    """The true optimum, by trying every sequence for every piece."""
    lengths, best = sorted(lengths, reverse=True), [len(lengths)]

    def place(i, spaces):
        if len(spaces) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(spaces)
            return
        for space in {s for s in spaces if s >= lengths[i]}:
            rest = list(spaces)
            rest[rest.index(space)] -= lengths[i]
            place(i + 1, rest)
        place(i + 1, [*spaces, room - lengths[i]])

    place(0, [])
    return best[0]


def test_small_packings_are_optimal():
    better = 0
    for seed in range(200):
        r = random.Random(seed)
        lengths = [r.randrange(20, 70) for _ in range(11)]
        packed = packing.bin_completion(lengths, 100)
        assert sorted(sum(packed, [])) == sorted(lengths) and max(map(sum, packed)) <= 100
        assert len(packed) == fewest(lengths, 100)
        better += len(packed) < len(packing.best_fit(lengths, 100))
    assert better


def test_words_give_the_ids_of_the_whole_text():
    r, letters = random.Random(5), "ab 's\n\t _-éü²½٣中文\x1c\x85　 .,12'‘tré"
    texts = ["".join(r.choice(letters) for _ in range(r.randrange(40))) for _ in range(3000)] + ["a <|endoftext|>  b", "x" * 500]
    plain = Tokenizer.from_str(packing.default_vocabulary())
    plain.encode_special_tokens = True
    words = WordEncoder(packing.default_vocabulary())
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(texts)]
        assert found == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_documents_come_back_from_their_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_BATCH", 60)
    r = random.Random(1)
    texts = [" ".join(r.choice(("red", "green", "bluish,", "ñandú")) for _ in range(r.randrange(90))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, "x"), (901, "", "x"), (902, "word " * 1000, "x"), (None, "no id", "x"), (None, "no id", "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = packing.pack_documents(docs, packing.default_vocabulary(), start_run(spark, "test"), 64).collect()

    plain = Tokenizer.from_str(packing.default_vocabulary())
    expected = sorted(str((i, [*plain.encode(t or "").ids, 0])) for i, t, _ in rows if i not in (3, None))
    documents, sequences = {}, {}
    for row in got:
        documents.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
        assert len(row.ids) == 4 * row.length
    joined = []
    for i, pieces in documents.items():
        pieces.sort(key=lambda p: p.piece)
        if i not in (3, None):
            assert [p.start for p in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
            assert all(p.length == 64 for p in pieces[1:])
            joined.append(str((i, np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist())))
    assert sorted(joined) == expected
    assert [len(documents[None]), documents[None][0].ids] == [2, documents[None][1].ids]
    for rows in sequences.values():
        rows.sort(key=lambda p: p.offset)
        assert [p.offset for p in rows] == [sum(q.length for q in rows[:n]) for n in range(len(rows))]
        assert sum(p.length for p in rows) <= 64
    assert len(sequences) <= 1.02 * len(packing.best_fit([p.length for p in got], 64))


def test_empty_table_needs_no_sequence(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, packing.default_vocabulary(), start_run(spark, "test")).count() == 0
