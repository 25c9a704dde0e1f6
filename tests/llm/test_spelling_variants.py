"""Near words and forms against a comparison of all pairs."""

import random

from ledgerline.llm import spelling_variants as spelling


def _near(a, b):
    """Exactly one inserted, deleted or replaced character."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(a) == len(b)) :] == long[same + 1 :]


def test_near_words_equal_all_pairs(spark):
    random.seed(3)
    words = {"".join(random.choices("abcé÷", k=random.randint(6, 8))) for _ in range(500)}
    words |= {"banana", "bananas", "bananna", "banane", "ananas", "x" * 3000, "x" * 3001}
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    ordered = sorted(words)
    assert {tuple(row) for row in found.collect()} == {
        (a, b) for i, a in enumerate(ordered) for b in ordered[i + 1 :] if _near(a, b)
    }


def test_forms_counts_and_roots(spark):
    """Counts fall fivefold along a chain; equally common near words tie."""
    texts = ["Analysis, " * 125, "analysi5 analysis", "analysie " * 25 + "analyzie " * 5, None, ""]
    texts += ["kitten-" * 25 + "mitten " * 25 + "Kitten bitten " * 5, "rarely"]
    rows = [(text, 1) for text in texts]
    out = spelling.spelling_variants(spark.createDataFrame(rows, "text string, n long"))
    found = {row.word: tuple(row)[1:] for row in out.collect()}
    assert found == {
        "analysis": (None, "analysis", 126, 1, None),
        "analysie": ("analysis", "analysis", 25, 2, 126),
        "analyzie": ("analysie", "analysis", 5, 1, 25),
        "kitten": (None, "kitten", 25, 2, None),
        "mitten": (None, "mitten", 25, 2, None),
        "bitten": ("kitten", "kitten", 5, 2, 25),
    }


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_no_word_list_is_broadcast(spark, capsys):
    """A broadcast gathers all of a table in the driver, however small it looks."""
    words = spark.createDataFrame([("banana",), ("bananas",)], "word string").coalesce(1)
    spelling.near_words(words).explain()
    spelling.spelling_variants(spark.createDataFrame([("banana bananas " * 5,)], "text string")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
