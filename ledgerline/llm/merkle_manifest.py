"""A manifest of a dataset as Merkle trees, with a witness for every row.

Every row's digest is a leaf. The leaves of one tree (say, one language) stand in
order, two neighbours at a time are hashed into their parent, one without a
neighbour is hashed alone, and so on up to the tree's root; the trees' roots form a
tree of their own. A witness lists what a leaf was hashed with on the way up, so
anybody who holds the dataset's root can check one row without the others.

Leaves are appended one after another. Appending closes subtrees of equal size;
each keeps the partial witnesses of its leaves, and a sibling that is completed
later extends them all. Tasks do this over aligned blocks of leaves, whatever the
tree's size; the blocks' roots are then appended in the same way, and their
witnesses continue those of the leaves.

Rows with equal keys are leaves of their own, ordered by their digests; null keys
come first. Other columns are carried along whatever their names, and an empty table
gives an empty manifest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.components import written

#: A block holds 2 ** BLOCK_HEIGHT leaves.
BLOCK_HEIGHT = 12
#: A step up: hashed after a left sibling, before a right one, or alone.
LEFT, RIGHT, ALONE = "<", ">", "."


def row_digest(*values: Column) -> Column:
    """The lowercase hexadecimal SHA-256 of a row's values, each with its length
    in bytes, so that no other row reads the same; null differs from any value."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts), 256)


def _digest(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


class GrowingTree:
    """A tree that leaves are appended to, with every leaf's witness so far."""

    def __init__(self) -> None:
        self.witnesses: list[list[str]] = []
        #: Complete subtrees from left to right: height, digest, first leaf.
        self._open: list[tuple[int, str, int]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._open.append((0, leaf, len(self.witnesses) - 1))
        self._join()

    def _join(self) -> None:
        """Joins the last two subtrees while they are of one height."""
        while len(self._open) > 1 and self._open[-2][0] == self._open[-1][0]:
            _, right, middle = self._open.pop()
            height, left, first = self._open.pop()
            for witness in self.witnesses[first:middle]:
                witness.append(RIGHT + right)
            for witness in self.witnesses[middle:]:
                witness.append(LEFT + left)
            self._open.append((height + 1, _digest(left, right), first))

    def close(self, height: int = 0) -> str:
        """The root over all leaves, at ``height`` or above: subtrees that
        wait for a sibling that won't come are hashed alone."""
        while len(self._open) > 1 or self._open[0][0] < height:
            own, digest, first = self._open.pop()
            for witness in self.witnesses[first:]:
                witness.append(ALONE)
            self._open.append((own + 1, _digest(digest), first))
            self._join()
        return self._open[0][1]


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, key, digest, item) with each one's ``place`` in its tree
    and the tree's ``size``: a global sort, and one count a task and tree."""
    nodes = written(nodes.withColumn("copy", F.monotonically_increasing_id()), "manifest-leaves")
    ordered = nodes.orderBy("tree", "key", "digest", "copy").withColumn("row", F.monotonically_increasing_id())
    ordered = written(ordered.withColumn("task", F.shiftright("row", 33)).drop("key", "copy"), "manifest-order")
    own = Window.partitionBy("tree")
    before = own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ordered.groupBy("tree", "task").agg(F.min("row").alias("first_row"), F.count("*").alias("held"))
    tasks = tasks.select(
        F.col("tree").alias("own_tree"),
        F.col("task").alias("own_task"),
        (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first_row")).alias("shift"),
        F.sum("held").over(own).alias("size"),
    )
    same = ordered["tree"].eqNullSafe(tasks["own_tree"]) & (ordered["task"] == tasks["own_task"])
    return ordered.join(tasks, same).select("tree", "digest", "item", (F.col("row") + F.col("shift")).alias("place"), "size")


def _grown(nodes: DataFrame, block_height: int) -> DataFrame:
    """``nodes`` (tree, digest, item, place, size) with the ``witness`` of each
    up to its tree's ``root``."""

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = GrowingTree()
        for digest in table["digest"].to_pylist():
            tree.append(digest)
        top = tree.close(block_height if table["size"][0].as_py() > 1 << block_height else 0)
        witnesses = pa.array(["".join(witness) for witness in tree.witnesses], pa.string())
        return table.drop_columns(["block"]).append_column("witness", witnesses).append_column(
            "root", pa.array([top] * len(table), pa.string())
        )

    blocked = nodes.withColumn("block", F.shiftright("place", block_height))
    schema = T.StructType([*nodes.schema.fields, T.StructField("witness", T.StringType()), T.StructField("root", T.StringType())])
    grown = written(blocked.groupBy("tree", "block").applyInArrow(grow, schema), "manifest-witnesses")
    roots = grown.where((F.col("place") % (1 << block_height) == 0) & (F.col("size") > 1 << block_height))
    if roots.isEmpty():
        return grown
    places = F.shiftright("place", block_height), F.shiftright(F.col("size") - 1, block_height) + 1
    nothing = F.lit(None).cast("string").alias("item")
    above = _grown(roots.select("tree", F.col("root").alias("digest"), nothing, places[0].alias("place"), places[1].alias("size")), block_height)
    above = above.select(*(F.col(name).alias(f"above_{name}") for name in ("tree", "place", "witness", "root")))
    same = F.col("tree").eqNullSafe(F.col("above_tree")) & (F.shiftright("place", block_height) == F.col("above_place"))
    return grown.join(above, same, "left").select(
        *nodes.columns,
        F.concat("witness", F.coalesce("above_witness", F.lit(""))).alias("witness"),
        F.coalesce("above_root", "root").alias("root"),
    )


def build_manifest(rows: DataFrame, digest: str, tree: str, key: str, block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """The columns of ``rows`` in a struct ``row``, with the ``subroot`` of each
    one's tree, the ``root`` of all trees and the ``witness`` from the row's
    digest up to that root. ``digest``, ``tree`` and ``key`` name columns: the
    leaves, what tells trees apart, and the order in a tree. Trees are ordered by
    their text's bytes, null first."""
    items = rows.select(F.struct("*").alias("item"))
    named = (F.col("item")[name].alias(to) for name, to in ((tree, "tree"), (key, "key"), (digest, "digest")))
    leaves = _grown(_numbered(items.select(*named, "item")), block_height)
    subroots = leaves.where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"), F.col("tree").alias("item")
    )
    upper = _grown(_numbered(subroots), block_height).select(
        F.col("item").alias("upper_tree"), F.col("witness").alias("upper_witness"), F.col("root").alias("top")
    )
    return leaves.join(upper, F.col("tree").eqNullSafe(F.col("upper_tree"))).select(
        F.col("item").alias("row"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("witness", "upper_witness").alias("witness"),
    )


def siblings(witness: Column) -> Column:
    """The digests a leaf is hashed with, from the leaf to the root, joined."""
    return F.translate(witness, LEFT + RIGHT + ALONE, "")


def folded_root(digest: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    steps = F.regexp_extract_all(witness, F.lit(r"[.]|[<>][0-9a-f]+"), F.lit(0))

    def up(own: Column, step: Column) -> Column:
        other = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(other, own)).otherwise(F.concat(own, other)), 256)

    return F.aggregate(steps, digest, up)
