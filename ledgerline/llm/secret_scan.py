"""Finding credentials in texts with patterns and character Markov models.

Three patterns find assigned values, access keys and long hexadecimal strings.
Other long tokens are scored by two first-order Markov models over characters,
one of random strings and one of ordinary identifiers, trained from labelled
samples; a token whose log-likelihood ratio is high enough is a secret too.

Everything is Spark SQL. No secret crosses a line's end, so each line is scanned on
its own: it is split at a pattern's matches, and the lengths of what lies between
give each match's place in code points. Time grows with a text's lines, and texts of
any length are scanned whole. Null and empty texts, and texts without secrets, have
no spans.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Whatever may hold a span: a long run of a value's characters, or of fewer after a keyword.
_ANY = rf"{ASSIGNED}|[A-Za-z0-9+/_=-]{{16}}"
TOKEN_CHARACTERS = 67
MIN_ASSIGNED = 12
KINDS = ("assign", "access", "hex", "random")
SPAN = "struct<start:int,rank:int,stop:int>"
#: Natural-log odds a token needs to count as random.
MIN_LOG_ODDS = 12.0
_CODES = 128


def transition_log_odds(samples: DataFrame) -> list[float]:
    """log P(next | character, random) - log P(next | character, ordinary) for
    each pair of ASCII characters, at 128 * character + next. ``samples``:
    (text, is_random). Pairs are smoothed by how common the second character is
    in the same samples; at most two counts a pair reach the driver."""
    pairs = samples.where(F.length("text") > 1).select(
        F.col("is_random").cast("boolean").alias("is_random"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("text") - 1), lambda i: F.substring("text", i, 2))
        ).alias("pair"),
    )
    counts = pairs.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).groupBy("is_random", "pair").count()
    seen: dict[bool, dict[tuple[int, int], int]] = {True: {}, False: {}}
    for is_random, pair, count in counts.collect():
        if is_random is not None:
            seen[is_random][ord(pair[0]), ord(pair[1])] = count
    leaving = {kind: [0] * _CODES for kind in seen}
    entering = {kind: [0] * _CODES for kind in seen}
    for kind, table in seen.items():
        for (first, second), count in table.items():
            leaving[kind][first] += count
            entering[kind][second] += count

    def log_p(kind: bool, a: int, b: int) -> float:
        common = (entering[kind][b] + 0.5) / (sum(entering[kind]) + 0.5 * TOKEN_CHARACTERS)
        return math.log((seen[kind].get((a, b), 0) + 5 * common) / (leaving[kind][a] + 5))

    return [log_p(True, a, b) - log_p(False, a, b) for a in range(_CODES) for b in range(_CODES)]


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _matches(text: Column, pattern: str, rank: int) -> Column:
    """Spans of the pattern's matches, left to right without overlap."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(
        F.split(text, pattern, -1),
        found,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")),
    )
    start = F.struct(F.lit(0).alias("at"), _no_spans().alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        stop = begin + x["size"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(steps, lambda x: x["size"].isNotNull()), start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(_no_spans())


def _log_odds(token: Column, table: Column) -> Column:
    """The sum over the token's pairs of characters, in one pass."""
    start = F.struct(F.lit(None).cast("int").alias("last"), F.lit(0.0).alias("total"))

    def step(state: Column, character: Column) -> Column:
        code = F.ascii(character)
        more = F.coalesce(F.element_at(table, state["last"] * _CODES + code + 1), F.lit(0.0))
        return F.struct(code.alias("last"), (state["total"] + more).alias("total"))

    return F.aggregate(F.split(token, ""), start, step, lambda state: state["total"])


def _line_spans(line: Column, table: Column, min_log_odds: float) -> Column:
    """The spans of one line, in order."""
    values = F.regexp_extract_all(line, F.lit(ASSIGNED), F.lit(2))
    long_values = F.filter(
        F.zip_with(_matches(line, ASSIGNED, 0), values, lambda span, value: F.when(F.length(value) >= MIN_ASSIGNED, span)),
        lambda span: span.isNotNull(),
    )
    assigned = F.when(line.rlike(ASSIGNED), long_values).otherwise(_no_spans())
    fixed = F.concat(_matches(line, ACCESS_KEY, 1), _matches(line, HEXADECIMAL, 2))
    tokens = F.zip_with(
        _matches(line, TOKEN, 3),
        F.regexp_extract_all(line, F.lit(TOKEN), F.lit(0)),
        lambda span, token: F.struct(span.alias("span"), token.alias("token")),
    )

    def random(own: Column) -> Column:
        """Tokens that hold no key or hexadecimal string, touch no assigned
        value and look random."""
        alone = lambda x: ~x["token"].rlike(f"{ACCESS_KEY}|{HEXADECIMAL}") & ~F.exists(
            own, lambda b: (b["start"] < x["span"]["stop"]) & (x["span"]["start"] < b["stop"])
        )
        chosen = F.filter(tokens, lambda x: alone(x) & (_log_odds(x["token"], table) >= min_log_odds))
        return F.array_sort(F.concat(own, fixed, F.transform(chosen, lambda x: x["span"])))

    return F.when(line.rlike(_ANY), _let(assigned, random)).otherwise(_no_spans())


def _table(log_odds: list[float]) -> Column:
    return F.split(F.lit(",".join(f"{x:.4f}" for x in log_odds)), ",").cast("array<double>")


def secret_spans(text: Column, log_odds: list[float], min_log_odds: float = MIN_LOG_ODDS) -> Column:
    """An array of (start, rank, stop) in order: code points, end exclusive;
    rank is the position of the span's kind in ``KINDS``. Random tokens that
    overlap a pattern's span are left out."""
    start = F.struct(
        F.lit(0).alias("at"), F.array().cast(f"array<struct<at:int,spans:array<{SPAN}>>>").alias("lines")
    )

    def step(state: Column, line: Column) -> Column:
        own = F.struct(state["at"].alias("at"), line["spans"].alias("spans"))
        lines = F.when(F.size(line["spans"]) > 0, F.concat(state["lines"], F.array(own))).otherwise(state["lines"])
        return F.struct((state["at"] + line["size"]).alias("at"), lines.alias("lines"))

    def placed(line: Column) -> Column:
        return F.transform(
            line["spans"],
            lambda s: F.struct(
                (s["start"] + line["at"]).alias("start"), s["rank"].alias("rank"), (s["stop"] + line["at"]).alias("stop")
            ),
        )

    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n", -1),
        lambda line: F.struct(
            (F.length(line) + 1).alias("size"), _line_spans(line, _table(log_odds), min_log_odds).alias("spans")
        ),
    )
    spans = F.flatten(F.transform(F.aggregate(lines, start, step, lambda state: state["lines"]), placed))
    return F.when(text.rlike(_ANY), spans).otherwise(_no_spans())


def describe_spans(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["stop"])), ","
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] >= state["at"], F.concat(kept, F.lit(mark))).otherwise(F.lit(""))
        return F.struct(F.greatest(span["stop"], state["at"]).alias("at"), F.concat(state["out"], new).alias("out"))

    return F.aggregate(
        spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    )


def mask_secrets(text: Column, log_odds: list[float], mark: str = "[secret]") -> Column:
    """The text with its secrets replaced by ``mark``; null stays null."""

    def masked(line: Column) -> Column:
        spans = _line_spans(line, _table(log_odds), MIN_LOG_ODDS)
        return _let(spans, lambda own: F.when(F.size(own) > 0, redact(line, own, mark)).otherwise(line))

    return F.when(text.rlike(_ANY), F.array_join(F.transform(F.split(text, "\n", -1), masked), "\n")).otherwise(text)
