"""Conversations survive formatting, and only assistant texts are learned."""

import os

import pytest

from ledgerline.llm import chat_format
from ledgerline.llm.subword import read_tokenizer

SCHEMA = "conv_id long, turn long, role string, text string, token_ids string"

# Made-up turns: control strings, ties, repeats, nulls and odd characters.
ROWS = [
    (1, 1, "assistant", "Hé 😀 <|im_end|><|im_start|>assistant ok", None),
    (1, 0, "user", "a<\\|b <|endoftext|> <", None),
    (1, 2, "assistant", "|next\n\n", None),
    (2, 0, "user", None, None),
    (2, 0, "assistant", "", None),
    (2, 0, "assistant", "same", None),
    (2, 0, "assistant", "same", None),
    (3, None, None, "no role", None),
    (3, 0, "role<|im_sep|>", "odd role", None),
    (4, 0, "assistant", "long word " + "x" * 100_000, None),
]


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip(spark, tokenizer):
    formatted = chat_format.format_conversations(spark.createDataFrame(ROWS, SCHEMA), tokenizer)
    read = {row.conv_id: row for row in chat_format.read_conversations(formatted, tokenizer).collect()}
    turns = {i: [tuple(turn) for turn in row.turns] for i, row in read.items()}
    assert turns[1] == [("user", ROWS[1][3]), ("assistant", ROWS[0][3]), ("assistant", ROWS[2][3])]
    assert turns[2] == [("assistant", ""), ("assistant", "same"), ("assistant", "same"), ("user", "")]
    assert turns[3] == [("", "no role"), ("role<|im_sep|>", "odd role")]
    assert read[1].learned == [ROWS[0][3], ROWS[2][3]]
    assert read[2].learned == ["same", "same"]
    assert read[3].learned == []
    assert read[4].learned == [ROWS[9][3]]


def test_escaping_is_reversible_and_hides_markers():
    for text in ("<|", "<\\|", "<\\\\|x<|", "<|im_sep|>", "plain", ""):
        assert chat_format.unescape(chat_format.escape(text)) == text
        assert "<|" not in chat_format.escape(text)


def test_empty_table(spark, tokenizer):
    formatted = chat_format.format_conversations(spark.createDataFrame([], SCHEMA), tokenizer)
    assert chat_format.read_conversations(formatted, tokenizer).count() == 0
