"""A tamper-evident manifest of a table: a hash tree over all rows, and the version of it that each changed row makes.

Every row is a leaf. The leaves of a group (a language, say) form a tree in order
of their id, eight nodes to a parent, and the groups' roots, in order of the
group, form the top tree with the root of the whole table.

The tree is persistent. A changed leaf makes a new version that copies only the
leaf's ancestors and shares every other node with the original, so checking any
number of changed rows costs a few hashes for each and no new tree.

Trees are built in aligned blocks of 4,096 nodes, which is four levels: one task
group holds a block, and the blocks' roots are the leaves of the next, much
smaller round. From the top down, each block then gets its path to the root, the
only part of the upper tree that its leaves and their versions need.

Rules: a digest is the lower-case hex SHA-256 of a text; a node's text is its
children's digests in order. The last node of a level may have fewer than eight
children, even one; a single leaf is its group's root. Rows with equal ids stand
in order of their digests. NULL is a group of its own, the first; rows with a
NULL id come first in their group. An empty table gives an empty result. Columns
that are not named don't count.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrisk.llm.tables import store

FANOUT_BITS = 3
#: Levels of a block, which has FANOUT ** LEVELS nodes.
LEVELS = 4
FANOUT = 1 << FANOUT_BITS

#: From a node to the root: the digests that stand before and after the copied node on each level.
PATH = "array<struct<before: string, after: string>>"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over the columns as texts, each with its length in bytes, ``-`` for NULL."""

    def framed(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


class Block:
    """Some levels of a hash tree over consecutive nodes. Its versions share every node that they don't copy."""

    def __init__(self, leaves: list[str], levels: int):
        self.levels = [leaves]
        for _ in range(levels):
            below = self.levels[-1]
            self.levels.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])

    def path(self, leaf: int) -> list[tuple[str, str]]:
        """The untouched neighbours of a leaf and of its ancestors, level by level."""
        found = []
        for level in self.levels[:-1]:
            run = leaf // FANOUT * FANOUT
            found.append(("".join(level[run:leaf]), "".join(level[leaf + 1 : run + FANOUT])))
            leaf //= FANOUT
        return found


def copied_nodes(digest: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version copies, from the changed leaf to its root."""
    nodes = [digest]
    for before, after in path:
        nodes.append(_hash(before + nodes[-1] + after))
    return nodes


def _levels(count: int) -> int:
    """Levels that a block has in a tree of ``count`` leaves."""
    levels = 0
    while count > 1 and levels < LEVELS:
        count = -(-count // FANOUT)
        levels += 1
    return levels


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds each node's place in its ``tree`` and the tree's number of nodes; the nodes are stored in order.

    Sorted by range, every task has consecutive nodes; their places follow from the counts of the tasks before.
    """
    dealt = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = store(dealt.withColumn("row", F.monotonically_increasing_id()))
    task = F.shiftright("row", 33)
    counts = rows.groupBy("tree", task.alias("task")).agg(F.count("*").alias("n"), F.min("row").alias("first_row"))
    every = Window.partitionBy("tree")
    before = F.sum("n").over(every.orderBy("task")) - F.col("n")
    starts = counts.select("tree", "task", (before - F.col("first_row")).alias("shift"), F.sum("n").over(every).alias("count"))
    return rows.withColumn("task", task).join(starts, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _block() -> Column:
    return F.shiftright("place", FANOUT_BITS * LEVELS)


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks of (tree, place, count, digest), as the nodes of the next round."""

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        count = table.column("count")[0].as_py()
        block = Block(table.column("digest").to_pylist(), _levels(count))
        size = FANOUT**LEVELS
        return pa.table({
            "tree": table.column("tree")[:1],
            "place": [table.column("place")[0].as_py() // size],
            "count": [-(-count // size)],
            "digest": [block.levels[-1][0]],
        })

    nodes = nodes.select("tree", "place", "count", "digest", _block().alias("block"))
    return store(nodes.groupBy("tree", "block").applyInArrow(root, "tree string, place long, count long, digest string"))


def _paths(nodes: DataFrame, above: DataFrame | None) -> DataFrame:
    """(tree, place, path, root): the way of each node up its tree; ``above`` has that of the blocks' roots."""

    def paths(table: pa.Table, upper: pa.Table | None) -> pa.Table:
        table = table.sort_by("place")
        block = Block(table.column("digest").to_pylist(), _levels(table.column("count")[0].as_py()))
        rest = upper.column("path")[0].as_py() if upper else []
        rest = [(p["before"], p["after"]) for p in rest]
        root = upper.column("root")[0].as_py() if upper else block.levels[-1][0]
        found = [[{"before": b, "after": a} for b, a in block.path(i) + rest] for i in range(table.num_rows)]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": table.column("tree"), "place": table.column("place"), "path": pa.array(found, kind), "root": [root] * table.num_rows})

    schema = f"tree string, place long, path {PATH}, root string"
    grouped = nodes.withColumn("block", _block()).groupBy("tree", "block")
    if above is None:
        return store(grouped.applyInArrow(lambda table: paths(table, None), schema))
    upper = above.withColumnRenamed("place", "block").groupBy("tree", "block")
    return store(grouped.cogroup(upper).applyInArrow(paths, schema))


def _upper_paths(nodes: DataFrame) -> DataFrame:
    """(tree, place, path, root) for the roots of all blocks of ``nodes``."""
    rounds = [_block_roots(nodes)]
    while not rounds[-1].where(F.col("count") > 1).isEmpty():
        rounds.append(_block_roots(rounds[-1]))
    above = None
    for level in reversed(rounds):
        above = _paths(level, above)
    return above


def _audited(leaves: pa.Table, upper: pa.Table) -> pa.Table:
    """A block's leaves with their proofs, and the root of each changed leaf's version."""
    leaves = leaves.sort_by("place")
    digests = leaves.column("digest").to_pylist()
    block = Block(digests, _levels(leaves.column("count")[0].as_py()))
    rest = [(p["before"], p["after"]) for p in upper.column("path")[0].as_py()]
    proofs, roots = [], []
    for i, (digest, changed) in enumerate(zip(digests, leaves.column("changed").to_pylist())):
        path = block.path(i) + rest
        proofs.append(_hash("".join(before + after for before, after in path)))
        roots.append(copied_nodes(changed or digest, path)[-1])
    n = len(digests)
    return pa.table({
        "id": leaves.column("id"), "leaf": digests, "subroot": [upper.column("subroot")[0].as_py()] * n,
        "root": [upper.column("root")[0].as_py()] * n, "proof_sha256": proofs, "folded_root": roots,
    })


def audit_changes(rows: DataFrame, group: str, key: str, leaf: Column, changed: Column) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root) of every row.

    ``leaf`` is the digest that the manifest has of a row and ``changed`` that of
    the row as it is found now, NULL if nobody touched it. ``folded_root`` is the
    root of the version with the changed leaf; it equals ``root`` exactly if the
    row is as it was. ``proof_sha256`` is the digest of the row's proof: all
    digests that are needed to get from the leaf to the root.
    """
    # A text that is never NULL and sorts like the group, NULL first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(key).cast("long").alias("id"), leaf.alias("digest"), changed.alias("changed"))
    leaves = store(_numbered(leaves, ["id", "digest"]))
    blocks = _upper_paths(leaves)
    subroots = blocks.where("place = 0").select(F.col("tree").alias("name"), F.col("root").alias("digest"), F.lit("").alias("tree"))
    top = store(_numbered(subroots, ["name"]))
    tops = _paths(top, _upper_paths(top)).select("place", F.col("path").alias("top"), F.col("root").alias("whole"))
    tops = top.join(tops, "place").select(F.col("name").alias("tree"), "top", "whole")
    upper = blocks.join(tops, "tree").select(
        "tree", F.col("place").alias("block"), F.concat("path", "top").alias("path"), F.col("root").alias("subroot"), F.col("whole").alias("root")
    )
    return (
        leaves.withColumn("block", _block()).groupBy("tree", "block")
        .cogroup(upper.groupBy("tree", "block"))
        .applyInArrow(_audited, "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    )
