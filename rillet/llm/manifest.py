"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Each group of rows (a source, say) has a tree of hashes over its rows in order,
and one more tree joins the roots of the groups.  A node is the SHA-256 of up
to three nodes below it.

Only every fourth level is stored: a stored row is a block of up to 81 nodes
that stand under one node of the next stored level.  Proofs need the levels
between too; each block makes them again from its own nodes, hands out the
neighbours on every way up and drops them.  So no task holds more than a block,
whatever the size of a group, and a block's way to the root is looked up once
for all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.operators.scans import ranged_running_sums

FAN = 3
LEVELS = 4  # from one stored level to the next
BLOCK = FAN**LEVELS
PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values in turn: byte count, colon and value, or a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to: the manifest's own, unless the row has changed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all neighbours on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def proofs(docs: DataFrame, leaf: Column, group: str = "source", order: Sequence[str] = ("doc_id",), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The proof of every row: what it takes to get from its leaf to the root of all.

    ``leaf`` is the digest of a row.  Rows of a group are in the order of the
    columns ``order``, nulls first; rows with equal ones, in the order of their
    leaves.  Groups are in the order of their UTF-8 bytes, null first.

    Returns ``row`` (a struct of the columns ``keep``, so that no name clashes),
    ``leaf``, ``subroot`` (the group's root), ``root`` and ``path``: for each
    level the digests left and right of the way up.  Repeated rows have a place
    and a proof each.  An empty table has no rows and no root.
    """
    rows = docs.select(F.struct(group).alias("tree"), F.struct(*order).alias("order"), leaf.alias("digest"), F.struct(*keep).alias("row"))
    groups = grow(rows, ["order", "digest"])
    subroots = top(groups[-1]).select(F.struct(F.lit(0).alias("all")).alias("tree"), "digest", F.col("tree").alias("row"))
    whole = grow(subroots, ["row"])
    root = top(whole[-1]).select("tree", F.lit(0).cast("long").alias("at"), F.struct(F.col("digest").alias("root")).alias("roots"), F.array().cast(PATH).alias("path"))
    tops = ways_up(whole, root).select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("at"), F.struct(F.col("digest").alias("subroot"), "roots.root").alias("roots"), "path")
    return ways_up(groups, tops).select("row", F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "path")


def grow(rows: DataFrame, order: Sequence[str]) -> list[DataFrame]:
    """The stored levels of the trees over (tree, digest, row), from the leaves up.

    Each level has a row for each block: tree, block (its number), height (levels
    from its nodes to the one above) and nodes (at, digest, row).
    """
    nodes = ranged_running_sums(rows, ["tree"], order, []).select("tree", (F.col("run_n") - 1).alias("at"), "digest", "row")
    levels: list[DataFrame] = []
    while not levels or not levels[-1].where("block > 0").isEmpty():
        if levels:
            nodes = top(levels[-1])
        # The first node of the second block also visits the first block, which so learns that it isn't alone.
        homes = F.when(F.col("at") == BLOCK, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.floor(F.col("at") / BLOCK)))
        blocks = nodes.withColumn("block", F.explode(homes.cast("array<long>"))).groupBy("tree", "block").agg(F.array_sort(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
        height = F.lit(LEVELS)
        for lower in reversed(range(LEVELS)):
            height = F.when((F.col("block") == 0) & (F.size("nodes") <= FAN**lower), lower).otherwise(height)
        levels.append(stored(blocks.select("tree", "block", height.alias("height"), F.slice("nodes", 1, BLOCK).alias("nodes")), "manifest"))
    return levels


def with_levels(level: DataFrame) -> DataFrame:
    """Blocks with the levels between their nodes and the one above: columns up0 to up4."""
    blocks = level.withColumn("up0", F.col("nodes.digest"))
    for k in range(LEVELS):
        below = F.col(f"up{k}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int"))
        blocks = blocks.withColumn(f"up{k + 1}", F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(F.col(f"up{k}"), run * FAN + 1, FAN), ""), 256)))
    return blocks


def top(level: DataFrame) -> DataFrame:
    """The node above each block, as a node of the next stored level."""
    digest = F.get(F.get(F.array(*(f"up{k}" for k in range(LEVELS + 1))), F.col("height")), F.lit(0))
    return with_levels(level).select("tree", F.col("block").alias("at"), digest.alias("digest"), F.lit(None).cast("int").alias("row"))


def ways_up(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, at, digest, row, roots, path) of every leaf, from those of the trees' tops."""

    def step(k: int, at: Column) -> Column:
        """The neighbours of the node over the block's node ``at``, k levels up."""
        node = F.floor(at / FAN**k).cast("int")
        place = node % FAN
        left = F.slice(F.col(f"up{k}"), node - place + 1, place)
        right = F.slice(F.col(f"up{k}"), node + 2, FAN - 1 - place)
        return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))

    for level in reversed(levels):
        # Joined first, so that only the stored nodes are shuffled.
        blocks = with_levels(level.join(above.withColumnRenamed("at", "block").select("tree", "block", "roots", "path"), ["tree", "block"]))

        def climb(node: Column, at: Column) -> Column:
            return F.struct(node.alias("node"), F.slice(F.array(*(step(k, at) for k in range(LEVELS))), F.lit(1), F.col("height")).alias("steps"))

        nodes = blocks.select("tree", "roots", "path", F.explode(F.transform("nodes", climb)).alias("n"))
        above = nodes.select("tree", "n.node.at", "n.node.digest", "n.node.row", "roots", F.concat("n.steps", "path").alias("path"))
    return above
