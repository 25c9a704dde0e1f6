"""64-bit hashes of all words of a text at once.

A word's hash is a polynomial of its UTF-8 bytes modulo 2**64, read off prefix
sums over the whole text, then mixed. Words are runs of characters other than
ASCII white space, A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import numpy as np

SEGMENT = 1 << 20
BATCH = 1 << 16
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(SEGMENT, base, "u8")
        out[0] = 1
        return np.multiply.accumulate(out)

    return row(_BASE), row(_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between each start and stop; ``codes`` holds fewer
    than ``SEGMENT`` bytes."""
    powers, inverse = _powers()
    sums = np.zeros(len(codes) + 1, "u8")
    np.cumsum((codes.astype("u8") + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverse[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """One unsigned hash a word, in order; none for null."""
    return _hashes((text or "").encode("utf-8", "surrogatepass").lower())


def words_of_texts(texts: Iterable[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of UTF-8 texts in one array, text after text, and
    each text's number of words. Short texts are hashed together."""
    hashes, numbers, batch, size = [np.empty(0, "u8")], [np.empty(0, int)], [], 0

    def hash_batch() -> None:
        codes = np.frombuffer(b" ".join(batch).lower(), "u1")
        edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
        stops = np.cumsum([len(text) + 1 for text in batch])
        hashes.append(span_hashes(codes, edges[::2], edges[1::2]))
        numbers.append(np.diff(np.searchsorted(edges[::2], stops), prepend=0))

    for text in texts:
        text = text or b""
        if batch and size + len(text) >= BATCH:
            hash_batch()
            batch, size = [], 0
        if len(text) >= BATCH:
            hashes.append(_hashes(text.lower()))
            numbers.append(np.array([len(hashes[-1])]))
        else:
            batch.append(text)
            size += len(text) + 1
    if batch:
        hash_batch()
    return np.concatenate(hashes), np.concatenate(numbers)


def _hashes(data: bytes) -> np.ndarray:
    if len(data) >= SEGMENT:  # cut between words; a word that long is cut itself
        cut = data.rfind(b" ", 1, SEGMENT - 1)
        cut = SEGMENT - 1 if cut < 0 else cut
        parts = []
        while data:
            parts.append(_hashes(data[:cut]))
            data = data[cut:]
            cut = data.rfind(b" ", 1, SEGMENT - 1) if len(data) >= SEGMENT else len(data)
            cut = SEGMENT - 1 if cut < 0 else cut
        return np.concatenate(parts)
    codes = np.frombuffer(data, "u1")
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    return span_hashes(codes, edges[::2], edges[1::2])


def gram_hashes(words: np.ndarray, order: int) -> np.ndarray:
    """Hashes of all runs of ``order`` words; different orders don't meet."""
    count = max(0, len(words) - order + 1)
    out = np.full(count, order, "u8")
    for i in range(order):
        out = mix(out + words[i : i + count])
    return out
