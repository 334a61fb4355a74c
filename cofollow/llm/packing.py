"""Documents packed into as few training sequences of a fixed length as possible.

Each task packs its own documents, some thousand at a time, by bin completion: the longest piece left
opens a sequence, and the fillings that leave least room around it are tried. The emptiest sequences of
each such batch are taken apart again; these leftovers are packed in further rounds, each on a small
part of the rows before, until one batch holds them all. Only leftovers are shuffled.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.llm.staging import read_table, saved, start_run
from cofollow.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
VOCABULARY = "byte_bpe_50k.json"
# The id after every document.
END_ID = (0).to_bytes(4, "little")

# Pieces packed together. At 8 kB a piece at most, they take up to 32 MB.
PIECES_PER_BATCH = 4000
# One sequence in so many is taken apart for the next round, if a hundredth of it is empty.
SEQUENCES_PER_LEFTOVER = 16
# Bounds of the search: fillings compared per sequence, steps to find them, and steps per batch.
FILLINGS, FILLING_STEPS, SEARCH_STEPS = 4, 2000, 100_000


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Longest first, each piece into the fullest sequence that still has room for it."""
    spaces, by_space, out = [], {}, []
    for length in sorted(lengths, reverse=True):
        i = bisect_right(spaces, length - 1)
        if i == len(spaces):
            out.append([])
            space, chosen = room, len(out) - 1
        else:
            space = spaces.pop(i)
            chosen = by_space[space].pop()
        out[chosen].append(length)
        by_space.setdefault(space - length, []).append(chosen)
        insort(spaces, space - length)
    return out


def fillings(gap: int, counts: Counter, sizes: list[int], allowed: int, steps: int) -> tuple[list[tuple[int, list[int]]], int]:
    """Undominated sets of pieces for a gap as ``(waste, lengths)``, least waste first, and the steps left.

    Longer pieces are tried first. A piece that closes the gap alone dominates every other way to close
    it. A set is also dominated if another piece fits beside it or could replace a shorter one of it.
    """

    def first_free(start: int, end: int, step: int) -> int | None:
        return next((i for i in range(start, end, step) if counts[sizes[i]] > chosen.count(sizes[i])), None)

    found, stack, enough = [], [(gap, len(sizes), [])], steps - FILLING_STEPS
    while stack and steps > max(0, enough) and len(found) < FILLINGS:
        left, end, chosen = stack.pop()
        steps -= 1
        if not left or counts[left] > chosen.count(left):
            found.append((0, chosen + [left] if left else chosen))
            continue
        fitting = bisect_right(sizes, left)
        i = first_free(min(end, fitting) - 1, -1, -1)
        if i is not None:
            stack += [(left, i, chosen), (left - sizes[i], i + 1, chosen + [sizes[i]])]
        elif left <= allowed and first_free(0, fitting, 1) is None and all(
            first_free(bisect_right(sizes, c), bisect_right(sizes, c + left), 1) is None for c in set(chosen)
        ):
            found.append((left, chosen))
    return sorted(found, key=lambda f: f[0]), steps


def bin_completion(lengths: list[int], room: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """The lengths dealt to as few sequences of ``room`` tokens as the bounded search finds.

    Branch and bound from the best-fit solution: a branch ends when its waste leaves no way to need
    fewer sequences than the best solution so far, and the search when no solution can need fewer.
    """
    best = best_fit(lengths, room)
    least = max(-(-sum(lengths) // room), sum(2 * x > room for x in lengths))
    counts, sizes = Counter(lengths), sorted(set(lengths))
    total, made, waste, open_fillings, steps = sum(lengths), [], 0, [], SEARCH_STEPS

    def take(length: int) -> None:
        counts[length] -= 1
        if not counts[length]:
            del sizes[bisect_right(sizes, length) - 1]

    def put_back(length: int) -> None:
        if not counts[length]:
            insort(sizes, length)
        counts[length] += 1

    while len(best) > least and steps > 0:
        allowed = (len(best) - 1) * room - total - waste
        if not sizes and allowed >= 0:
            best = [list(m) for m in made]
        if sizes and allowed >= 0:
            longest = sizes[-1]
            take(longest)
            found, steps = fillings(room - longest, counts, sizes, allowed, steps)
            open_fillings.append([(w, [longest, *f]) for w, f in reversed(found)])
            put_back(longest)
        else:
            if not made:
                break
            waste -= room - sum(made[-1])
            for length in made.pop():
                put_back(length)
        while open_fillings and not open_fillings[-1]:
            open_fillings.pop()
            if not made:
                return best
            waste -= room - sum(made[-1])
            for length in made.pop():
                put_back(length)
        if not open_fillings:
            break
        more, filling = open_fillings[-1].pop()
        for length in filling:
            take(length)
        made.append(filling)
        waste += more
        steps -= 1
    return best


PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
PACKED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, leftover boolean"


def cut(doc_id: int | None, ids: bytes, room: int) -> Iterator[tuple]:
    """Pieces of one document; if it is too long, all but the first have ``room`` tokens."""
    n = len(ids) // 4
    ends = range((n - 1) % room + 1, n + 1, room)
    for piece, end in enumerate(ends):
        start = max(0, end - room) if piece else 0
        yield doc_id, piece, start, end - start, ids[4 * start : 4 * end]


def placed(pieces: list[tuple], first_id: int, room: int) -> tuple[list[tuple], int]:
    """Rows of ``PACKED`` for a batch of pieces, and the next free sequence number."""
    by_length: dict[int, list[tuple]] = {}
    for piece in pieces:
        by_length.setdefault(piece[3], []).append(piece)
    sequences = bin_completion([p[3] for p in pieces], room)
    emptiest = sorted(range(len(sequences)), key=lambda i: sum(sequences[i]))[: len(sequences) // SEQUENCES_PER_LEFTOVER + 1]
    leftover = {i for i in emptiest if sum(sequences[i]) < 0.99 * room}
    rows = []
    for i, lengths in enumerate(sequences):
        offset = 0
        for length in lengths:
            rows.append((*by_length[length].pop(), first_id + i, offset, i in leftover))
            offset += length
    return rows, first_id + len(sequences)


def _packer(read, number: int, room: int):
    """A function for ``mapInArrow`` that packs the pieces ``read`` finds in each batch of rows."""
    schema = pa.schema([*PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64()), ("leftover", pa.bool_())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sequence numbers are unique by round, task and order in the task; a repeated task gives the same ones.
        next_id, waiting = (number << 58) + (TaskContext.get().partitionId() << 33), []

        def packed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal next_id
            rows, next_id = placed(pieces, next_id, room)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for piece in read(batch):
                waiting.append(piece)
                if len(waiting) == PIECES_PER_BATCH:
                    yield packed(waiting)
                    waiting = []
        if waiting:
            yield packed(waiting)

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, folder: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(doc_id, piece, start, length, ids, sequence_id, offset)``: the pieces of ``docs(doc_id, text)``.

    ``vocabulary`` is the text of a byte-level ``tokenizers`` file. A document's ids are followed by id
    0; null texts count as empty. Only documents longer than ``room`` are cut. ``start`` counts the
    document's ids before the piece, ``offset`` the sequence's, and ``ids`` holds little-endian unsigned
    32-bit numbers. Rows that repeat a doc_id, or have none, are documents of their own. Other columns
    are left out.
    """

    def tokenized(batch: pa.RecordBatch) -> Iterator[tuple]:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(vocabulary).encode(texts)):
            yield from cut(doc_id, ids + END_ID, room)

    def again(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(batch.column(c).to_pylist() for c in PIECES.names))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rounds = [saved(rows.mapInArrow(_packer(tokenized, 0, room), PACKED), folder, "round-0")]
    batches = None
    while batches != 1:
        leftover = rounds[-1].where("leftover").select(*PIECES.names)
        batches = max(1, leftover.count() // PIECES_PER_BATCH)
        rounds.append(saved(leftover.repartition(batches).mapInArrow(_packer(again, len(rounds), room), PACKED), folder, f"round-{len(rounds)}"))
    return reduce(DataFrame.unionByName, [*(r.where("not leftover") for r in rounds[:-1]), rounds[-1]]).drop("leftover")


def default_vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids instead of the ids."""
    packed = pack_documents(read_table(spark, root, "documents"), default_vocabulary(), start_run(spark, "packing"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
