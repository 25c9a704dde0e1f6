"""Manifests against a tree built level by level on one machine."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle_manifest as merkle


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 13, 16])
def test_growing_tree_equals_levels(size):
    leaves = [_hash(str(i)) for i in range(size)]
    tree = merkle.GrowingTree()
    for leaf in leaves:
        tree.append(leaf)
    assert tree.close() == _root(leaves)


@pytest.mark.parametrize("block_height", [2, 12])
def test_manifest_over_blocks(spark, block_height):
    """Trees of 1 to 21 leaves, one of them under null, over several blocks;
    the extra columns bear names that the operator uses itself."""
    rows = [(tree, i, "x", 0) for tree, size in ((None, 3), ("a", 1), ("é", 21), ("b", 6)) for i in range(size)]
    rows += [("b", 2, "x", 0), ("b", None, "x", 0)]  # a repeated row and one without a key
    frame = spark.createDataFrame(rows, "lang string, doc_id long, witness string, size long")
    frame = frame.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("lang")))
    out = merkle.build_manifest(frame, "leaf", "lang", "doc_id", block_height)
    folded = merkle.folded_root(F.col("row.leaf"), F.col("witness"))
    other = merkle.folded_root(F.lit(_hash("other")), F.col("witness"))
    found = out.select("row.*", "subroot", "root", folded.alias("folded"), other.alias("other")).collect()
    assert len(found) == len(rows)

    def text(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for lang, i, *_ in rows:
        trees.setdefault(lang, []).append((i is not None, i or 0, _hash(text(i), text(lang))))
    subroots = {lang: _root([leaf for *_, leaf in sorted(leaves)]) for lang, leaves in trees.items()}
    root = _root([subroots[lang] for lang in (None, "a", "b", "é")])
    for row in found:
        assert (row.subroot, row.root, row.folded) == (subroots[row.lang], root, root)
        assert row.other != root


def test_empty_manifest(spark):
    frame = spark.createDataFrame([], "lang string, doc_id long, leaf string")
    assert merkle.build_manifest(frame, "leaf", "lang", "doc_id").count() == 0
