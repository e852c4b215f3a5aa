"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import stored

# Hubs of a bucket in the last pass before ``finish`` takes what is left, by default.
LAST_HUBS = 4


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link; root is the component's smallest node.

    ``links`` has the columns a and b, both long; order, repeats and links of
    a node with itself don't matter.  Alternates two steps until nothing
    changes: every node ties its larger neighbours, then its smaller ones, to
    the smallest node around it.  That takes about the logarithm of a
    component's length in steps, moves no more rows than there are links, and
    never gathers a component in one task.
    """
    pairs = stored(_downward(links.select("a", "b")), "links")
    before = None
    while (now := _checksum(pairs)) != before:
        before = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(around, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        pairs = stored(_downward(smaller), "links")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _downward(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _checksum(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def bucket_groups(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], finish: Callable[[DataFrame], DataFrame] | None = None, last_hubs: int = LAST_HUBS) -> DataFrame:
    """(node, root) for every item that confirmed links tie to another, as in ``components``.

    ``members`` has the columns item (long) and bucket; ``confirm`` keeps the
    pairs (a, b) that hold.  No pair that shares a bucket is lost: either it is
    compared, or other links have connected it before.

    In each pass a bucket has a few hubs, and only pairs with a hub are
    compared.  The first hub is the item that meets most others over all its
    buckets: in a family of edited copies, the text that they stem from, which
    ties the family together at once.  A hub has met all of its bucket and
    leaves it; a bucket whose items are all connected is done.  What is left
    are items that resemble nothing in their bucket, so the number of hubs
    doubles from pass to pass.  After the pass with ``last_hubs``, ``finish``, if
    given, takes all that is left (bucket, item, root) and returns the links that
    connect it.
    """
    members = shared_buckets(members).withColumn("root", F.col("item"))
    groups = compared = None
    hubs = 1
    while not members.isEmpty():
        if finish and hubs > last_hubs:
            found = stored(finish(members.select("bucket", "item", "root")), "confirmed")
            return components(found.union(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        popular = members.groupBy("item").agg(F.sum("size").alias("met"))
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("met"), "item"))
        chosen = members.join(popular, "item").withColumn("rank", rank).where(F.col("rank") <= hubs)
        chosen = stored(chosen.select("bucket", F.col("item").alias("hub"), F.col("root").alias("to")), "hubs")
        pairs = members.join(chosen, "bucket").where("root <> to").select(F.least("item", "hub").alias("a"), F.greatest("item", "hub").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        compared = pairs if compared is None else compared.union(pairs)
        found = stored(confirm(pairs), "confirmed")
        groups = components(found if groups is None else found.union(groups.select(F.col("node").alias("a"), F.col("root").alias("b"))))
        rest = members.join(chosen.select("bucket", F.col("hub").alias("item")), ["bucket", "item"], "left_anti").drop("root")
        rest = rest.join(groups.withColumnRenamed("node", "item"), "item", "left").select("bucket", "item", "size", F.coalesce("root", "item").alias("root"))
        rest = stored(rest, "rest")
        unsettled = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
        members = stored(rest.join(unsettled, "bucket"), "buckets")
        hubs *= 2
    return groups if groups is not None else members.select(F.col("item").alias("node"), "root")


def shared_buckets(members: DataFrame) -> DataFrame:
    """(bucket, item, size): the members of buckets with two items at least."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    return stored(members.join(sizes, "bucket").select("bucket", "item", "size"), "buckets")
