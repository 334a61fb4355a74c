"""Conversations as token ids with a loss mask.

Roles and texts are encoded one by one and joined by reserved ids that no text can produce, so a
text cannot open or close a turn. Control strings inside texts are also escaped, since the ids may
later be decoded to plain text. The loss mask covers exactly the assistant's texts. Every turn is a
row of its own with its place in the conversation, so a conversation may be of any length.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

# Reserved markers, numbered from the end of the vocabulary.
TURN, TEXT, END = range(3)
MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROL = (*MARKERS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL_START = re.compile("(.)(?<=(?=" + "|".join(map(re.escape, CONTROL)) + ").)", re.S)


def escaped(text: str) -> str:
    """Break every control string by a backslash after its first character; backslashes are doubled."""
    return _CONTROL_START.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_turn(role: str | None, text: str | None, coder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of one turn (null: empty)."""
    first = coder.n_vocab
    name, said = (coder.encode_ordinary(escaped(x or "")) for x in (role, text))
    ids = np.array([first + TURN, *name, first + TEXT, *said, first + END], np.int32)
    mask = np.zeros(len(ids), np.int32)
    if role == "assistant":
        mask[len(name) + 2 : -1] = 1
    return ids, mask


def read_turns(ids: np.ndarray, coder: tiktoken.Encoding) -> list[tuple[str, str]]:
    """Role and text of each turn, back from token ids."""
    first, turns = coder.n_vocab, []
    starts, texts, ends = (np.flatnonzero(ids == first + marker) for marker in (TURN, TEXT, END))
    for a, b, c in zip(starts, texts, ends):
        turns.append(tuple(unescaped(coder.decode(ids[x + 1 : y].tolist())) for x, y in ((a, b), (b, c))))
    return turns


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def formatted(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """``(conv_id, place, start, input_ids, loss_mask)``: each turn of ``conversations(conv_id, turn, role, text)``.

    ``place`` numbers the turns of a conversation from 0, and ``start`` is the number of token ids
    before the turn; the ids of all turns by ``place`` are the conversation. Turns go by ``turn``,
    ties by role and text, null turns first. Rows with a null role or text count as empty there, and
    rows without a conv_id form one conversation. Repeated rows stay.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        current, place, start = (), 0, 0
        for batch in batches:
            places, starts, ids, masks = [], [], [], []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if (conv,) != current:
                    current, place, start = (conv,), 0, 0
                own, mask = encode_turn(role, text, coder)
                for column, value in ((places, place), (starts, start), (ids, own), (masks, mask)):
                    column.append(value)
                place, start = place + 1, start + len(own)
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(places, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, kind), pa.array(masks, kind)],
                names=["conv_id", "place", "start", "input_ids", "loss_mask"],
            )

    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        encode, "conv_id long, place long, start long, input_ids array<int>, loss_mask array<int>"
    )


def read_back(chats: DataFrame, vocabulary: str) -> DataFrame:
    """Digests of what formatted conversations say, decoded from their ids and masks alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break per
    turn), ``loss_chars`` and ``loss_sha256`` (text under the mask) and ``formatted_chars`` (length
    of the ids as plain text with their markers). The digests grow turn by turn.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(vocabulary)
        row, said, learnt = None, sha256(), sha256()

        def finished() -> dict:
            return row | {"turns_sha256": said.hexdigest(), "loss_sha256": learnt.hexdigest()}

        for batch in batches:
            rows = []
            for conv, ids, mask in zip(batch.column("conv_id").to_pylist(), batch.column("input_ids"), batch.column("loss_mask")):
                if row is None or row["conv_id"] != conv:
                    if row is not None:
                        rows.append(finished())
                    row, said, learnt = {"conv_id": conv, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}, sha256(), sha256()
                ids, mask = (x.values.to_numpy(zero_copy_only=False) for x in (ids, mask))
                for role, text in read_turns(ids, coder):
                    row["n_turns"] += 1
                    said.update(f"{role}\n{text}\n".encode())
                loss = unescaped(coder.decode(ids[mask == 1].tolist()))
                learnt.update(loss.encode())
                row["loss_chars"] += len(loss)
                markers = sum((ids == coder.n_vocab + i).sum() * len(m) for i, m in enumerate(MARKERS))
                row["formatted_chars"] += int(markers) + len(coder.decode(ids[ids < coder.n_vocab].tolist()))
            yield pa.RecordBatch.from_pylist(rows, batch_schema)
        if row is not None:
            yield pa.RecordBatch.from_pylist([finished()], batch_schema)

    batch_schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    turns = chats.select("conv_id", "place", "input_ids", "loss_mask")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        decode, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
