"""Scoring documents with a stupid-backoff n-gram model of the corpus itself.

The corpus is dealt into chunks of documents. Each chunk's distinct n-grams and
their counts are grouped by n-gram hash into the parts of the count tables, which
are summed and joined back to the chunks; each chunk then sums the scores of its
documents. An n-gram is sent once a chunk however often it occurs, so frequent
ones weigh no more than rare ones, and the work grows with the corpus alone.
Nothing is pruned.

Most n-grams are rare, so what they take on disk matters more than the texts. A
chunk's n-grams of one part travel in one row, as the gaps between their ascending
hashes: five bytes and a half each, where a row each takes eleven.

A document never vouches for itself: its own counts are taken off before it is
scored. A word's score is the relative frequency of the longest n-gram ending in
it that other documents hold, times ``BACKOFF`` for each word of context given
up; a word no other document holds counts as seen half a time.

Words are split at ASCII white space with A-Z lowered. Null and empty texts have
no words and a null score. Each row is scored on its own, so repeated rows and
null ids stay, and copies vouch for each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerline.llm.word_hash import gram_hashes, words_of_texts

ORDER = 3
BACKOFF = 0.4
CHUNK_BYTES = 16 << 20
SLICE_BYTES = 2 << 20
SCORE_SCHEMA = "doc_id long, n_words long, n_backed_off long, log_score double"
MOST_PARTS = 1 << 16
RANDOM_BYTES = 5  # of the gap between two of a chunk's n-gram hashes


def _chunk_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all words of a chunk; for each word, its document's place in
    the chunk and how many words that document has from there on."""
    words, sizes = words_of_texts(text.as_py() for text in texts.cast(pa.binary()))
    return words, np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))


def _grams(words: np.ndarray, left: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams that lie within one document start, and their hashes."""
    starts = np.flatnonzero(left >= n)
    return starts, gram_hashes(words, n)[starts]


def _in_order(grams: np.ndarray) -> np.ndarray:
    """``np.argsort(grams, kind="stable")``, several times faster for hashes: one
    sort of their leading bits with the place in the rest leaves little to do."""
    bits = np.uint64(len(grams).bit_length())
    keys = np.sort(grams >> bits << bits | np.arange(len(grams), dtype="u8"))
    places = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(int)
    return places[np.argsort(grams[places], kind="stable")]


def _in_other_documents(grams: np.ndarray, docs: np.ndarray, shared: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """How often documents other than its own hold each n-gram of a chunk.
    ``shared`` are n-grams, ascending, that other chunks hold ``elsewhere`` times."""
    order = _in_order(grams)  # each n-gram's documents stay in order
    grams, docs = grams[order], docs[order]
    new = np.diff(grams, prepend=~grams[:1]) != 0
    first = np.flatnonzero(new)
    first_in_doc = np.flatnonzero(new | (np.diff(docs, prepend=-1) != 0))
    totals, distinct = np.diff(first, append=len(grams)), grams[first]
    places = np.searchsorted(distinct, shared)
    found = np.flatnonzero(distinct[np.minimum(places, len(distinct) - 1)] == shared) if len(distinct) else places[:0]
    totals[places[found]] += elsewhere[found]
    own = np.diff(first_in_doc, append=len(grams))
    others = np.empty(len(grams), int)
    others[order] = np.repeat(totals, np.diff(first, append=len(grams))) - np.repeat(own, own)
    return others


def _chunk_scores(texts: pa.ChunkedArray, order: int, shared: np.ndarray, elsewhere: np.ndarray, corpus_words: int) -> tuple[np.ndarray, ...]:
    """Each document's number of words, of words scored without their full
    context, and the sum of its log scores."""
    words, docs, left = _chunk_words(texts)
    sizes = np.bincount(docs, minlength=len(texts))
    context = _in_other_documents(_grams(words, left, 1)[1], docs, shared, elsewhere)
    score = np.log(np.maximum(context, 0.5) / np.maximum(1, corpus_words - sizes)[docs])
    used = np.ones(len(words), int)
    for n in range(2, order + 1):
        starts, grams = _grams(words, left, n)
        whole = _in_other_documents(grams, docs[starts], shared, elsewhere)
        seen, last = whole > 0, starts + n - 1
        ratio = np.log(np.where(seen, whole, 1) / np.maximum(context[starts], 1))
        score[last] = np.where(seen, ratio, score[last] + np.log(BACKOFF))
        used[last[seen]] = n
        context = np.zeros(len(words), int)
        context[starts] = whole
    backed_off = used < np.minimum(sizes[docs] - left + 1, order)
    return sizes, np.bincount(docs[backed_off], minlength=len(texts)), np.bincount(docs, score, len(texts))


@F.arrow_udf(BinaryType())
def _squeezed(texts: pa.Array) -> pa.Array:
    whole = texts.cast(pa.binary()).to_pylist()
    return pa.array([None if text is None else pa.compress(text, "zstd", asbytes=True) for text in whole], pa.binary())


def _texts(table: pa.Table) -> pa.ChunkedArray:
    pairs = zip(table["text"].to_pylist(), table["size"].to_pylist())
    texts = [None if text is None else pa.decompress(text, size, "zstd", asbytes=True) for text, size in pairs]
    return pa.chunked_array([pa.array(texts, pa.binary())])


def _squeeze(numbers: np.ndarray, random: int = 0) -> bytes:
    """64-bit numbers, equal bytes of all of them together and compressed, as the
    upper ones are mostly alike; the ``random`` lowest bytes stay as they are."""
    planes = numbers.view("u1").reshape(-1, 8).T
    return planes[:random].tobytes() + pa.compress(planes[random:].tobytes(), "zstd", asbytes=True)


def _expand(data: bytes, size: int, random: int = 0) -> np.ndarray:
    planes = data[: random * size] + pa.decompress(data[random * size :], (8 - random) * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(8, size).T).view("i8").ravel()


def _slices(texts: pa.ChunkedArray) -> Iterator[pa.ChunkedArray]:
    """A few of a chunk's documents at a time, so that little memory is needed."""
    slices = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy()) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slices, prepend=-1))
    for start, stop in zip(starts, np.append(starts[1:], len(texts))):
        yield texts.slice(start, stop - start)


def _distinct_grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all orders, ascending, and how often the texts hold each."""

    def occurring(part: pa.ChunkedArray) -> list[np.ndarray]:
        words, _, left = _chunk_words(part)
        return [_grams(words, left, n)[1] for n in range(1, order + 1)]

    grams = np.concatenate([own for part in _slices(texts) for own in occurring(part)])
    grams.sort()
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    return grams[first], np.diff(first, append=len(grams))


def _scores_by_slice(texts: pa.ChunkedArray, order: int, totals: np.ndarray, corpus_words: int) -> tuple[np.ndarray, ...]:
    """What ``_chunk_scores`` returns, where ``totals`` are the corpus's counts of
    the chunk's distinct n-grams, ascending."""
    grams, scores = _distinct_grams(texts, order)[0], []
    for part in _slices(texts):
        own, times = _distinct_grams(part, order)
        scores.append(_chunk_scores(part, order, own, totals[np.searchsorted(grams, own)] - times, corpus_words))
    return tuple(np.concatenate(column) for column in zip(*scores))


def _totals(table: pa.Table) -> pa.Table:
    """Sums up one part of the count tables and joins it back: for each chunk,
    how often the corpus holds each of its n-grams, in their order."""
    sizes = table["size"].to_pylist()
    gaps = [_expand(data, size, RANDOM_BYTES) for data, size in zip(table["gaps"].to_pylist(), sizes)]
    grams = np.concatenate([np.cumsum(own.view("u8")) for own in gaps])
    times = np.concatenate([_expand(data, size) for data, size in zip(table["times"].to_pylist(), sizes)])
    order = _in_order(grams)
    first = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]))
    totals = np.empty(len(grams), int)
    totals[order] = np.repeat(np.add.reduceat(times[order], first), np.diff(first, append=len(grams)))
    counts = [_squeeze(own) for own in np.split(totals, np.cumsum(sizes)[:-1])]
    return table.select(["chunk", "part", "size"]).append_column("counts", pa.array(counts, pa.binary()))


def backoff_scores(docs: DataFrame, order: int = ORDER, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(doc_id, n_words, n_backed_off, log_score) of each row of ``docs``
    (doc_id, text); log_score is the mean natural logarithm a word."""
    size, corpus_words = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)),
        F.coalesce(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))), F.lit(0)),
    ).first()
    chunks = size // chunk_bytes + 1
    # the partition's number parts the copies of a repeated row
    dealt_to = F.pmod(F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(chunks))
    dealt = docs.select(
        dealt_to.alias("chunk"), F.col("doc_id").cast("long"), F.octet_length("text").alias("size"), _squeezed("text").alias("text")
    ).repartition("chunk")
    # parts that grow in number, not in size, up to a number that bounds a chunk's rows
    parts = min(16 * chunks, MOST_PARTS)

    def explode(table: pa.Table) -> pa.Table:
        grams, times = _distinct_grams(_texts(table), order)
        part = (grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(part, prepend=~part[:1]))
        own = [np.split(numbers, starts[1:]) if len(starts) else [] for numbers in (grams, times)]
        return pa.table(
            {
                "chunk": np.full(len(starts), table["chunk"][0].as_py()),
                "part": part[starts].astype(int),
                "size": np.diff(starts, append=len(grams)),
                "gaps": pa.array([_squeeze(np.diff(x, prepend=np.uint64(0)), RANDOM_BYTES) for x in own[0]], pa.binary()),
                "times": pa.array([_squeeze(x) for x in own[1]], pa.binary()),
            }
        )

    grams = dealt.groupBy("chunk").applyInArrow(explode, "chunk long, part long, size long, gaps binary, times binary")
    totals = (
        grams.repartition(2 * chunks, "part")
        .groupBy("part")
        .applyInArrow(_totals, "chunk long, part long, size long, counts binary")
    )

    def score(table: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("part")
        parts = [_expand(data, size) for data, size in zip(counts["counts"].to_pylist(), counts["size"].to_pylist())]
        totals = np.concatenate([np.empty(0, int), *parts])
        del parts
        n_words, backed_off, sums = _scores_by_slice(_texts(table), order, totals, corpus_words)
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": n_words,
                "n_backed_off": backed_off,
                "log_score": pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0),
            }
        )

    return dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, SCORE_SCHEMA)
