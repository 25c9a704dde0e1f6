"""Fast exact encoding of many whole texts with one tokenizer file.

A tokenizer whose pre-tokenizer never joins characters across the start of a
run of white space, nor an ASCII letter or digit to a mark after it, gives a text
the ids of the pieces between those places in a row. Most pieces of a corpus repeat, so each worker keeps the ids of pieces it
has seen, found by a 64-bit hash, and hands only new ones to the tokenizers
library; numpy strings the ids of a whole batch together. The byte-level and
word-end BPE files that split on white space and marks have this property.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.word_hash import SEGMENT, span_hashes

MAX_KNOWN_PIECES = 1_500_000
#: White space other than the two kinds that pieces start with; it may join
#: them into one run, so texts that hold any are encoded in one go.
_OTHER_SPACE = re.compile(r"[^\S \n]")
_SPACE = np.isin(np.arange(256), list(b" \n"))
_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
#: Without the apostrophe, which may belong to the letters after it.
_MARK = np.isin(np.arange(256), list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))
_CUT = re.compile(rb"[^ \n] ")


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._literals = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.vocab_size = self._tokenizer.get_vocab_size()
        self._forget()

    def _forget(self) -> None:
        """Known pieces, in order of their hashes, and where the ids of each lie."""
        self._hashes = np.zeros(0, "u8")
        self._starts = np.zeros(0, "i8")
        self._sizes = np.zeros(0, "i4")
        self._ids = np.zeros(0, "<u4")

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Places in ``hashes``, which rise, of those not known yet."""
        if not len(self._hashes):
            return np.arange(len(hashes))
        rows = np.searchsorted(self._hashes, hashes).clip(max=len(self._hashes) - 1)
        return np.flatnonzero(self._hashes[rows] != hashes)

    def _is_joined(self, text: str) -> bool:
        """Whether the text may hold ids that span several pieces: those of
        other white space, or of an added token written out."""
        return bool(_OTHER_SPACE.search(text)) or any(literal in text for literal in self._literals)

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        """Encodes new pieces in one call and keeps the ids of each."""
        encoding = self._tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoding.word_ids, "i8"), minlength=len(pieces))
        places = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._starts = np.insert(self._starts, places, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, places, sizes)
        self._ids = np.append(self._ids, np.array(encoding.ids, "<u4"))

    def _joined(self, parts: list[bytes]) -> list[bytes]:
        """The ids of each of several non-empty parts of texts."""
        data = b"".join(parts)
        codes = np.frombuffer(data, "u1")
        ends = np.cumsum([len(part) for part in parts])
        space = _SPACE[codes]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[1:] |= _MARK[codes[1:]] & _ALPHANUMERIC[codes[:-1]]
        begins[0] = True
        begins[ends[:-1]] = True
        starts = np.flatnonzero(begins)
        stops = np.append(starts[1:], len(data))
        hashes, first, place = np.unique(span_hashes(codes, starts, stops), return_index=True, return_inverse=True)
        if len(self._hashes) + len(hashes) > MAX_KNOWN_PIECES:
            self._forget()
        new = self._unknown(hashes)
        if len(new):
            spans = zip(starts[first[new]].tolist(), stops[first[new]].tolist())
            self._learn(hashes[new], [data[a:b].decode() for a, b in spans])
        rows = np.searchsorted(self._hashes, hashes)[place]
        sizes = self._sizes[rows].astype("i8")
        after = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._starts[rows] - after + sizes, sizes) + np.arange(after[-1])]
        cuts = after[np.searchsorted(starts, ends) - 1].tolist()
        return [ids[a:b].tobytes() for a, b in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids without special tokens; null encodes as empty."""
        out: list[list[bytes]] = [[] for _ in texts]
        owners: list[int] = []
        parts: list[bytes] = []
        held = 0

        def flush() -> None:
            if parts:
                for owner, ids in zip(owners, self._joined(parts)):
                    out[owner].append(ids)
                owners.clear()
                parts.clear()

        for i, text in enumerate(texts):
            if text and self._is_joined(text):
                out[i].append(self._whole(text))
            elif text:
                for part in _parts(text.encode()):
                    if held + len(part) >= SEGMENT:
                        flush()
                        held = 0
                    if len(part) >= SEGMENT:  # a word that long
                        out[i].append(self._whole(part.decode()))
                        continue
                    owners.append(i)
                    parts.append(part)
                    held += len(part)
        flush()
        return [b"".join(ids) for ids in out]


def _parts(data: bytes) -> list[bytes]:
    """A long text cut at the start of white space about every half segment."""
    parts = []
    while len(data) >= SEGMENT and (cut := _CUT.search(data, SEGMENT // 2)):
        parts.append(data[: cut.start() + 1])
        data = data[cut.start() + 1 :]
    return [*parts, data]


@lru_cache(maxsize=4)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The worker's encoder for this tokenizer, kept between tasks."""
    return PieceEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which jobs send to their tasks, so that only
    the calling process needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
