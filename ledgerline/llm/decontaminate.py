"""Finding and removing benchmark passages in training documents.

The normalised words of all benchmark items go into one generalised suffix
automaton. A document's words are streamed through it, which gives at every word
the longest passage ending there that some item holds; passages of at least
``window`` words, and whole items shorter than that, are hits. Words outside the
items' vocabulary end every match, so only runs of known words long enough to
hold a hit are streamed.

Benchmarks are lists for people to read, so one automaton serves up to
``BLOCK_WORDS`` words of items; larger benchmarks are taken in blocks of items
one after another, each against all documents. Null and empty texts have no
words, items without words match nothing, and repeated items count one by one
under their own ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.session import checkpoint_root

WINDOW = 13
BLOCK_WORDS = 500_000
#: A document is contaminated when hits cover at least one in so many words.
COVERAGE = 20
#: Words are runs of letters, digits and non-ASCII characters, A-Z lowered.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_LOWER = {upper: upper + 32 for upper in range(65, 91)}
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Each span's first word and the one after its last, and the same in characters.
HITS = (
    "struct<n_words:bigint,spans:array<struct<start:int,stop:int,first_char:int,end_char:int>>,items:array<string>>"
)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as spans that don't touch, in order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


@dataclass
class PassageIndex:
    """A suffix automaton over the words of many items."""

    window: int = WINDOW
    words: dict[bytes, int] = field(default_factory=dict)
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: list[set[str]] = field(default_factory=lambda: [set()])
    #: For each state, the whole short items that end there.
    short: list[list[tuple[int, str]]] = field(default_factory=lambda: [[]])
    shortest: int = WINDOW
    _added: list[tuple[str, list[int]]] = field(default_factory=list)

    def _state(self, length: int, copy_of: int | None = None) -> int:
        self.next.append({} if copy_of is None else dict(self.next[copy_of]))
        self.link.append(0 if copy_of is None else self.link[copy_of])
        self.length.append(length)
        self.items.append(set())
        self.short.append([])
        return len(self.next) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """The state for what ``p`` + ``word`` spells alone, apart from q's longer passages."""
        clone = self._state(self.length[p] + 1, q)
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: int) -> int:
        q = self.next[last].get(word)
        if q is not None:
            return q if self.length[q] == self.length[last] + 1 else self._split(last, word, q)
        new, p = self._state(self.length[last] + 1), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return new

    def add(self, item_id: str, text: str | None) -> None:
        ids = [self.words.setdefault(word, len(self.words)) for word in normal_words(text)]
        self._added.append((item_id, ids))
        state = 0
        for word in ids:
            state = self._extend(state, word)

    def finish(self) -> PassageIndex:
        """Notes at every state which items its passages occur in."""
        for item_id, ids in self._added:
            state = 0
            for word in ids:
                state = self.next[state][word]
                up = state
                while up > 0 and self.length[up] >= self.window and item_id not in self.items[up]:
                    self.items[up].add(item_id)
                    up = self.link[up]
            if 0 < len(ids) < self.window:
                self.short[state].append((len(ids), item_id))
                self.shortest = min(self.shortest, len(ids))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.short[state] = self.short[state] + self.short[self.link[state]]
        self._added = []
        return self

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of hit words, merged and in order, and the items they come from."""
        get = self.words.get
        ids = [get(word, -1) for word in words]
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        begin = 0
        while begin < len(ids):
            try:
                end = ids.index(-1, begin)
            except ValueError:
                end = len(ids)
            if end - begin >= self.shortest:
                self._match(ids, begin, end, spans, found)
            begin = end + 1
        return merge_spans(spans), found

    def _match(self, ids: list[int], begin: int, end: int, spans: list, found: set[str]) -> None:
        state, size = 0, 0
        for i in range(begin, end):
            word = ids[i]
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.next[state].get(word, 0)
            size = size + 1 if state else 0
            for length, item in self.short[state]:
                if length <= size:
                    spans.append((i + 1 - length, i + 1))
                    found.add(item)
            if size >= self.window:
                spans.append((i + 1 - size, i + 1))
                up = state
                while self.length[self.link[up]] >= self.window:
                    up = self.link[up]
                found |= self.items[up]


def passage_blocks(items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> Iterable[PassageIndex]:
    """One index for each ``block_words`` words of ``items`` (item_id, text)."""
    index, held = PassageIndex(window, shortest=window), 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        index.add("" if item_id is None else item_id, text)
        held += len(normal_words(text))
        if held >= block_words:
            yield index.finish()
            index, held = PassageIndex(window, shortest=window), 0
    yield index.finish()


def _with_characters(text: str, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """The spans of words with their places in the text."""
    places = [m.span() for m in _WORD.finditer(text.translate(_LOWER))] if spans else []
    return [{"start": a, "stop": b, "first_char": places[a][0], "end_char": places[b - 1][1]} for a, b in spans]


def find_passages(text: Column, index: PassageIndex) -> Column:
    """(n_words, spans of hit words, sorted ids of the items hit) of each text."""

    @arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = normal_words(text)
            spans, items = index.find(words)
            rows.append({"n_words": len(words), "spans": _with_characters(text, spans), "items": sorted(items)})
        span = pa.struct([(name, pa.int32()) for name in ("start", "stop", "first_char", "end_char")])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    # Spark copies a deterministic call into every filter on its result, which
    # would search each text again, in a further Python process for each task.
    return hits.asNondeterministic()(text)


def _covered(spans: Column) -> Column:
    """Words under possibly overlapping spans."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")),
        lambda s, x: F.struct(
            F.greatest(s["at"], x["stop"]).alias("at"),
            (s["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(s["at"], x["start"]))).alias("n"),
        ),
        lambda s: s["n"].cast("bigint"),
    )


def mark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, column: str = "passages") -> DataFrame:
    """``docs`` with a struct ``column``: n_words, spans, items, n_hit and
    contaminated. An existing column of that name is replaced."""
    parts = []
    for number, index in enumerate(passage_blocks(items, window)):
        parts.append(f"{column}_{number}")
        docs = docs.withColumn(parts[-1], find_passages(F.col("text"), index))
        if number:
            checkpoint_root(docs.sparkSession)
            docs = docs.checkpoint()  # only one block's index is in use at a time
    spans = F.flatten(F.array(*(F.col(part)["spans"] for part in parts)))
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(part)["items"] for part in parts)))))
    n_words, n_hit = F.col(parts[0])["n_words"], _covered(spans)
    marked = F.struct(
        n_words.alias("n_words"),
        spans.alias("spans"),
        found.alias("items"),
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (COVERAGE * n_hit >= n_words)).alias("contaminated"),
    )
    return docs.withColumn(column, marked).drop(*parts)


def cut_passages(text: Column, spans: Column) -> Column:
    """The text without the characters from the first to the last word of each
    span; what lies between spans that touch goes too."""
    none = F.lit(0)
    start = F.struct(none.alias("word"), none.alias("char"), F.lit("").alias("kept"))

    def step(done: Column, span: Column) -> Column:
        gap = F.when(
            (span["start"] > done["word"]) | (done["char"] == 0),
            F.substring(text, done["char"] + 1, span["first_char"] - done["char"]),
        ).otherwise("")
        return F.struct(
            F.greatest(done["word"], span["stop"]).alias("word"),
            F.greatest(done["char"], span["end_char"]).alias("char"),
            F.concat(done["kept"], gap).alias("kept"),
        )

    def rest(done: Column) -> Column:
        return F.concat(done["kept"], F.substring(text, done["char"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, step, rest)).otherwise(text)


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without contaminated rows, and with ``clean_text``: the text
    without the passages that the other rows share with ``items``."""
    column = "passages"
    while column in docs.columns:
        column += "_"
    marked = mark_passages(docs, items, window, column).where(~F.col(column)["contaminated"])
    return marked.withColumn("clean_text", cut_passages(F.col("text"), F.col(column)["spans"])).drop(column)
