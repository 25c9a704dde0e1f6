"""Encoding, packed blocks and training sequences: exact round trips."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bitpack import id_width, pack_ids, unpack_ids
from ledgerline.llm.packing import pack_sequences
from ledgerline.llm.subword import PieceEncoder, read_tokenizer
from ledgerline.llm.token_blocks import read_token_blocks, write_token_blocks

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXTS = [(5, "one two  three\n\n four"), (2, None), (9, ""), (7, "wörter | 12 " * 900), (7, "wörter | 12 " * 900), (None, "no id")]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _direct(name, text):
    return Tokenizer.from_file(_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(name):
    encoder = PieceEncoder(read_tokenizer(_path(name)))
    tokenizer = Tokenizer.from_file(_path(name))

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(list("ab'sST12.#é́ß\n\t\r  　\x1c<|>")) | st.characters(exclude_categories=["Cs"]), max_size=40))
    def same(text):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    same()
    many = ["", "a b", None, "x\n", "\n y  ", "long words and  spaces " * 60_000, "tab\there", "b" * 20, "end <|endoftext|> next", "a<|startoftext|>b"]
    for text, ids in zip(many, encoder.encode(many)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 1001).astype("u4")
    packed = pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    for start, count in ((0, 1001), (13, 500), (1000, 1), (5, 0)):
        assert (unpack_ids(packed, width, start, count) == ids[start : start + count]).all()
    assert id_width(1 << width) == width


def test_blocks_hold_all_documents_in_order(spark, tmp_path):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("start", F.lit("clash")).repartition(3)
    path = str(tmp_path / "blocks")
    write_token_blocks(docs, path, read_tokenizer(_path(FILES[0])), 2, block_tokens=64)
    rows = sorted(read_token_blocks(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 2, 5, 7, 7, 9]
    texts = dict(TEXTS)
    place = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, ids) == (place, len(ids), _direct(FILES[0], texts[row.doc_id]) + [2])
        place += len(ids)


def test_empty_corpus(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_token_blocks(docs, str(tmp_path / "none"), read_tokenizer(_path(FILES[0])), 2)
    assert read_token_blocks(spark, str(tmp_path / "none")).count() == 0
    assert pack_sequences(docs, read_tokenizer(_path(FILES[1])), 2).count() == 0


def test_sequences_hold_every_id_once_without_gaps(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").repartition(3)
    pieces = pack_sequences(docs, read_tokenizer(_path(FILES[1])), 2, sequence_tokens=100).collect()
    stream = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    place = 0
    for piece in stream:
        assert piece.sequence_id * 100 + piece.offset == place and piece.offset + piece.length <= 100
        assert len(piece.ids) == 4 * piece.length
        place += piece.length
    wanted = sorted(_direct(FILES[1], text) + [2] for _, text in TEXTS)
    found, ids = [], []
    for piece in stream:
        ids += np.frombuffer(piece.ids, "<u4").tolist()
        if piece.start + piece.length == piece.doc_tokens:
            found.append(ids)
            ids = []
    assert sorted(found) == wanted
