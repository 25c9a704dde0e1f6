"""Rare spellings grouped under the common word they are one letter away from.

A word's letters are a multiset, which is a vector of zeros and ones with a place
for each letter's first, second, ... occurrence. One inserted, deleted or replaced
letter changes at most two places. The letters are dealt into a few parts; two such
vectors agree exactly in all but two parts, so a word's signatures are its letters
without each pair of parts. The change also leaves the word's first letters or its
last ones as they were, and those join the signature. Words that share a signature
meet in an equi-join, and their edit distance decides.

Words are maximal runs of Latin letters, with A-Z lowered and other letters as they
are. Null and empty texts have none, repeated rows count every time, and other
columns are ignored. Of equally common near words, the first in code-point order
is a word's form.

All joins are merge joins: the tables grow with the vocabulary, and a word list that
looks small enough to broadcast has twelve signatures a word.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import written

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is at least this many times as common as its variant.
MIN_RATIO = 5
PARTS = 4
#: The alphabet, common letters first, so that dealing it out makes even parts.
_COMMON = "enatiorhsulcdgbfmwyzxvqpkj"
_ALPHABET = _COMMON + "".join(map(chr, range(0xC0, 0x100)))


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the words in ``docs`` (text) that are long and common enough."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    spelled = docs.select(F.explode(runs).alias("run")).groupBy("run").count()
    capitals = "".join(map(chr, range(65, 91)))
    words = spelled.groupBy(F.translate("run", capitals, capitals.lower()).alias("word")).agg(F.sum("count").alias("n"))
    return words.where(F.col("n") >= min_count)


def _signatures(word: Column, parts: int, ends: int) -> Column:
    """One hash for each pair of parts left out and each end of the word."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    out = []
    for number, (i, j) in enumerate(combinations(range(parts), 2)):
        rest = F.translate(letters, _ALPHABET[i::parts] + _ALPHABET[j::parts], "")
        out.append(F.xxhash64(F.lit(number), rest, F.substring(word, 1, ends)))
        out.append(F.xxhash64(F.lit(-1 - number), rest, F.substring(word, -ends, ends)))
    return F.array(*out)


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """(a, b), a before b: all pairs of ``words`` (word, each once, of six
    letters or more) that differ in exactly one inserted, deleted or replaced
    letter."""
    signed = words.select("word", F.explode(_signatures(F.col("word"), parts, MIN_LENGTH // 2)).alias("signature"))
    a = signed.select("signature", F.col("word").alias("a"))
    b = signed.select("signature", F.col("word").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return a.join(b.hint("merge"), "signature").where(near).select("a", "b").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends. Every round
    doubles how far a word has come; forms rise in count, so there is no ring."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = roots.join(further.hint("merge"), "root", "left")
        roots = written(longer.select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        if roots.where("further is not null").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("further")


def spelling_variants(docs: DataFrame, min_ratio: int = MIN_RATIO, min_count: int = MIN_COUNT) -> DataFrame:
    """One row a word of ``docs`` (text) with six letters or more: its ``form``
    (the commonest near word, if common enough), the ``root`` that forms lead to,
    its count ``n``, the number of near words ``n_near`` and the form's ``form_n``."""
    words = written(count_words(docs, min_count=min_count), "word-counts")
    pairs = written(near_words(words.select("word")), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"))
    )
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("best")
    nearest = both.join(counts.hint("merge"), "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.order") >= min_ratio * F.col("n")
    known = written(
        words.join(nearest.hint("merge"), "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.word")).alias("form"),
            F.when(common, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _last_forms(known.where("form is not null").select("word", "form"))
    return known.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
