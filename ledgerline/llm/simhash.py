"""Near-duplicate documents by SimHash fingerprints.

A bit of a document's 64-bit fingerprint is set when more than half of its word
shingles' XXH64 hashes (seed 42) have it set. Fingerprints that differ in few
bits are linked, and linked documents form one group.

Links are searched among distinct fingerprints with a pigeonring filter: the
bits form a ring of equal segments, and when two fingerprints differ in at most
``distance`` bits, some segment starts a chain whose first l segments differ in at
most l * distance / segments bits together, for every l. The first segments of
that chain, whose budget is zero, are the join key; the other budgets prune
pairs before the full comparison. Where more than ``DENSE`` fingerprints share a
key, pairs would grow with the square of their number, so those are linked
through their midpoints instead: two fingerprints within two bits share one that
is within a bit of both. Both ways find every link up to distance two; larger
distances always use pairs.

A text with fewer words than a shingle is one shingle, and null and empty texts
have the fingerprint zero, which links like any other. Rows without an id get a
fingerprint but no say in naming a group; repeated ids count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.components import connected_components, written

SHINGLE_WORDS = 3
DISTANCE = 2
SEGMENTS = 8
DENSE = 64
#: Up to so many ids of dropped documents, 8 bytes each, go to every executor.
BROADCAST_IDS = 500_000
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned integer. Words are split at ASCII
    white space, with A-Z lowered."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: max(1, len(words) - shingle_words + 1)].tolist()
    stops = ends[min(len(words), shingle_words) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, "i8")
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at : at + _BLOCK].view("u1").reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Each text's fingerprint as a signed long with the same bits."""

    @arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text.as_py(), shingle_words) for text in texts], "u8").view("i8"))

    return compute(text)


def _rotated(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def near_fingerprints(distinct: DataFrame, distance: int = DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) between distinct values of ``fingerprint`` that tie all
    those together that differ in at most ``distance`` bits."""
    if 64 % segments or segments <= distance:
        raise ValueError("segments must divide 64 and be more than the distance")
    width = 64 // segments
    budgets = [length * distance // segments for length in range(segments + 1)]
    exact = max(length for length, budget in enumerate(budgets) if not budget)
    rings = F.array(*(F.struct(F.lit(i).alias("turn"), _rotated(F.col("fingerprint"), i * width).alias("ring")) for i in range(segments)))
    keyed = (
        distinct.select(F.col("fingerprint").alias("a"), F.explode(rings).alias("r"))
        .select("a", "r.turn", "r.ring")
        .withColumn("chain", F.shiftrightunsigned("ring", 64 - exact * width))
    )
    dense = keyed.groupBy("turn", "chain").count().where(F.col("count") > (DENSE if distance == 2 else 1 << 62))
    sparse = keyed.join(dense, ["turn", "chain"], "left_anti")
    other = sparse.select("turn", "chain", F.col("a").alias("b"), F.col("ring").alias("other"))
    differing = F.col("ring").bitwiseXOR(F.col("other"))
    within = F.bit_count(differing) <= distance
    for length in range(exact + 1, segments):
        if budgets[length + 1] > budgets[length]:  # the longest chain of each budget implies the shorter ones
            within = (F.bit_count(F.shiftrightunsigned(differing, 64 - length * width)) <= budgets[length]) & within
    pairs = sparse.join(other, ["turn", "chain"]).where((F.col("a") < F.col("b")) & within)
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit).cast("long") for bit in range(64 - exact * width)))
    middles = keyed.join(dense, ["turn", "chain"], "left_semi").select(
        "turn", F.explode(F.transform(flips, lambda flip: F.col("ring").bitwiseXOR(flip))).alias("middle"), "a"
    )
    hubs = middles.groupBy("turn", "middle").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    through = middles.join(hubs, ["turn", "middle"]).where("a <> b")
    return pairs.select("a", "b").union(through.select("a", "b")).distinct()


def _grouped(docs: DataFrame, shingle_words: int, distance: int, segments: int) -> DataFrame:
    """(doc_id, fingerprint, component, component_id) of each row: a group's
    smallest fingerprint tells it from others, its smallest id names it."""
    columns = F.col("doc_id").cast("long"), fingerprints(F.col("text"), shingle_words).alias("fingerprint")
    marked = written(docs.select(*columns), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct, distance, segments))
    group = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = group.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = group.join(names, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each row of ``docs`` (doc_id,
    text): 16 hexadecimal digits, and the smallest id of its group."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return _grouped(docs, shingle_words, distance, segments).select("doc_id", digits, "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """``docs`` with one row of each group, one with the smallest id. Rows
    without an id stay. Rows that share an id are told apart by fingerprint."""
    groups = written(_grouped(docs, shingle_words, distance, segments), "near-duplicate-groups")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    others = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-duplicate-ids")
    if others.count() <= BROADCAST_IDS:  # spares the texts a shuffle
        others = F.broadcast(others)
    repeated = written(repeated, "repeated-ids")
    if repeated.isEmpty():
        return docs.join(others, "doc_id", "left_anti").select(docs.columns)
    once = docs.join(repeated, "doc_id", "left_anti").join(others, "doc_id", "left_anti")
    key = "own_key"
    while key in docs.columns:
        key += "_"
    first = groups.where("doc_id = component_id").join(repeated, "doc_id", "left_semi")
    first = first.groupBy("component").agg(F.min(F.struct("doc_id", "fingerprint")).alias(key)).select(key)
    same = F.struct(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    chosen = docs.join(repeated, "doc_id", "left_semi").withColumn(key, same).join(first, key, "left_semi").dropDuplicates([key])
    return once.select(docs.columns).unionByName(chosen.select(docs.columns))
