"""Conversations as token ids with a mask of what a model should learn to say.

A conversation is rendered whole: every turn is a start marker, its role, a
separator, its text and an end marker. The three markers are tokens of their own,
so no token reaches across a turn's border. The whole text is encoded once; the
turns' places in it, which rise, are then found among the tokens' offsets by
binary search, and the tokens inside a learned turn are masked in.

Control strings inside a role or text can't be taken for markers: ``<|`` gets a
backslash between its characters, and one more where it already has some, which
reading takes away again.

Turns are ordered by turn number; ties and repeated rows all stay, ordered by role
and text. Null roles and texts are empty, and an empty text has no token. Rows
without a conversation id form one conversation. Other columns are ignored, and an
empty table gives no conversations. One conversation at a time is held in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLES = ("assistant",)
FORMATTED_SCHEMA = "conv_id long, token_ids array<int>, loss_mask array<boolean>"
READ_SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, learned array<string>, formatted string"
_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_BATCH = 256


def escape(text: str) -> str:
    """The text without any string that could be a marker."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, np.ndarray]:
    """The conversation's text, and where each turn's text starts and stops."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role or '')}{SEPARATOR}", escape(text or "")
        begin = at + len(head)
        at = begin + len(body) + len(END)
        spans.append((begin, begin + len(body)))
        parts += [head, body, END]
    return "".join(parts), np.array(spans, "i8").reshape(-1, 2)


@lru_cache(maxsize=2)
def chat_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer with the template's markers as further tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([AddedToken(marker, normalized=False) for marker in (START, SEPARATOR, END)])
    return tokenizer


def encode_conversation(
    turns: list[tuple[str | None, str | None]], tokenizer: Tokenizer, learned: tuple[str, ...] = LEARNED_ROLES
) -> tuple[list[int], np.ndarray]:
    """Token ids, and for each whether it belongs to a learned turn's text."""
    text, spans = render(turns)
    encoding = tokenizer.encode(text, add_special_tokens=False)
    starts = np.array([start for start, _ in encoding.offsets], "i8")
    mask = np.zeros(len(starts), bool)
    for (role, _), (first, last) in zip(turns, np.searchsorted(starts, spans)):
        if role in learned:
            mask[first:last] = True
    return encoding.ids, mask


def format_conversations(
    turns: DataFrame, tokenizer_json: str, learned: tuple[str, ...] = LEARNED_ROLES
) -> DataFrame:
    """One row a conversation of ``turns`` (conv_id, turn, role, text): its
    token ids and loss mask. The tokenizer must give back any text it encodes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_json)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            out.append((conv_id, *encode_conversation([row[1:] for row in own], tokenizer, learned)))
            if len(out) == _BATCH:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
        columns = [pa.array(column, type_) for column, type_ in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays(columns, ["conv_id", "token_ids", "loss_mask"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(encode, FORMATTED_SCHEMA)


def read_conversation(
    ids: list[int], mask: np.ndarray, tokenizer: Tokenizer
) -> tuple[list[dict[str, str]], list[str], str]:
    """The turns, the learned texts and the rendered text that ids stand for."""
    text = tokenizer.decode(ids, skip_special_tokens=False)
    turns = []
    for part in text.split(END)[:-1]:
        role, body = part.removeprefix(START).split(SEPARATOR, 1)
        turns.append({"role": unescape(role), "text": unescape(body)})
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    learned = [unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False)) for a, b in zip(edges[::2], edges[1::2])]
    return turns, learned, text


def read_conversations(formatted: DataFrame, tokenizer_json: str) -> DataFrame:
    """What each formatted conversation says: its turns, the texts under the
    loss mask and the whole rendered text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(tokenizer_json)
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [pa.int64(), pa.list_(turn), pa.list_(pa.string()), pa.string()]
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                rows = [
                    (conv_id, *read_conversation(ids, np.array(mask, bool), tokenizer))
                    for conv_id, ids, mask in zip(*(column.to_pylist() for column in batch.slice(at, _BATCH).columns))
                ]
                columns = [pa.array(column, type_) for column, type_ in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "learned", "formatted"])

    return formatted.select("conv_id", "token_ids", "loss_mask").mapInArrow(decode, READ_SCHEMA)
