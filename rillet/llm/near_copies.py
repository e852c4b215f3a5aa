"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One-permutation MinHash: the hashes of a document's shingles fall into bins by
value, and the smallest of each bin is kept.  Empty bins take the value of
another bin, which each bin looks for in an order of its own, so short texts
compare as well as long ones.  Bands of bins give buckets; in each bucket the
documents are paired with hubs until all are connected or have met, so a large
group of copies costs one pair a document.  Pairs whose bins make the
wanted similarity possible are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import lists, small_batches, stored, texts_of
from rillet.llm.components import bucket_groups, shared_buckets

BINS = 160
# Bins in a band at most, and the share of pairs at the wanted similarity that may share no band.
WIDEST, MISSED = 5, 4e-6
REMEMBERED = 500_000
# Documents and shingles on either side of a tile, about.  Comparing a tile takes
# far longer than moving it, so tiles are small and many tasks share a bucket.
TILE, TILE_SHINGLES = 256, 2_000_000
# How far the share of equal bins may lie below the wanted similarity.
MARGIN = 0.2


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = WordHashes()
_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_ROUTES = np.array([[b, *(x for x in np.random.default_rng(b).permutation(BINS) if x != b)] for b in range(BINS)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambled 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of so many words.

    Words are what white space (space, tab to carriage return) separates,
    with A-Z in lower case.  A text with fewer words has one shingle, the whole.
    """
    found = text.encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(_WORDS.__getitem__, found), np.uint64, len(found))
    size = min(words, len(each))
    runs = np.full(len(each) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs * np.uint64(3) + each[i : i + len(runs)])
    return np.unique(runs)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty shingle set."""
    first = np.searchsorted(hashes, _EDGES)
    filled = first < np.append(first[1:], len(hashes))
    empty = np.flatnonzero(~filled)
    if len(empty):
        routes = _ROUTES[empty]
        first[empty] = first[routes[np.arange(len(empty)), filled[routes].argmax(axis=1)]]
    return hashes[first]


def band_width(percent: int) -> int:
    """Bins in a band: as many as still bring pairs of so much similarity together.

    At 80 percent that makes 32 bands of 5 bins; less similar pairs need
    narrower bands, of which there are more.
    """
    for width in range(WIDEST, 0, -1):
        if (1 - (percent / 100) ** width) ** (BINS // width) <= MISSED:
            return width
    raise ValueError(f"percent is {percent}, but pairs that share so little can't be found reliably")


def bands(signatures: np.ndarray, width: int) -> np.ndarray:
    """One bucket key for each band of each row."""
    count = BINS // width
    keys = np.broadcast_to(np.arange(count, dtype=np.uint64), (len(signatures), count))
    for i in range(width):
        keys = mixed(keys * np.uint64(3) + signatures[:, i : count * width : width])
    return keys.view(np.int64)


def sketch(text: Column, words: int, width: int) -> Column:
    """A struct: n (shingles), set_id (a hash of the set, null if empty), bands
    and bins (16 bits of each bin's smallest hash)."""

    def run(texts: pa.Array) -> pa.Array:
        import xxhash

        sizes, ids, found = [], [], []
        for text in texts_of(texts):
            hashes = shingles(text, words)
            sizes.append(len(hashes))
            ids.append(xxhash.xxh3_64_intdigest(hashes) - (1 << 63) if len(hashes) else None)
            if len(hashes):
                found.append(signature(hashes))
        found = np.array(found, np.uint64).reshape(-1, BINS)
        has = np.array(sizes) > 0
        bins = iter(row.tobytes() for row in (found & np.uint64(0xFFFF)).astype(np.uint16))
        buckets = lists(bands(found, width).ravel(), BINS // width * has, pa.int64())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), buckets, pa.array([next(bins) if x else None for x in has], pa.binary())], ["n", "set_id", "bands", "bins"])

    return F.arrow_udf(run, "n long, set_id long, bands array<long>, bins binary")(text)


def bin_rows(bins: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bins), np.uint16).reshape(-1, BINS)


def possible(a: Column, b: Column, percent: int) -> Column:
    """Whether two texts' bins allow so much similarity.

    The share of equal bins estimates it with a standard error under 0.04; pairs
    go on from 0.2 below the wanted similarity, five standard errors.
    """

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (bin_rows(side.to_pylist()) for side in (left, right))
        return pa.array((x == y).mean(axis=1) >= percent / 100 - MARGIN)

    return F.arrow_udf(run, "boolean")(a, b)


def rare_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, item, root, n, most): the rarest shingles of each set, as buckets.

    ``sets`` has the columns item, root, n and shingles.  With the shingles of
    all sets in one order, two similar sets share one among the first few of
    each.  Shingles that only one root has come first, as they can't connect
    anything, then rare ones, so texts that have much in common but are not
    similar seldom meet.  The later a shingle's place in a set, the less can
    follow it; ``most`` is the size of the largest similar set for which it can
    be the first that both have.
    """
    each = sets.select("item", "root", "n", F.explode(_numbers(F.col("shingles"))).alias("bucket"))
    uses = each.groupBy("bucket").agg(F.count("*").alias("uses"), F.min("root").alias("low"), F.max("root").alias("high"))
    shared = each.join(uses.where("low < high").select("bucket", "uses"), "bucket")
    own = Window.partitionBy("item")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("uses", "bucket"))
    most = F.expr(f"floor((n - place + 1) * {100 + percent} / {percent}) - n")
    members = shared.withColumn("place", place).withColumn("most", most).where(f"100 * most >= {percent} * n")
    members = stored(members.select("bucket", "item", "root", "n", "most"), "rare")
    sizes = members.groupBy("bucket").agg(F.min("n").alias("smallest"), F.max("most").alias("largest"))
    members = members.join(sizes, "bucket").where("most >= smallest and n <= largest").drop("smallest", "largest")
    roots = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return members.join(roots.where("low < high").select("bucket"), "bucket")


def _numbers(shingles: Column) -> Column:
    def run(sets: pa.Array) -> pa.Array:
        rows = [np.frombuffer(s, np.int64) for s in sets.to_pylist()]
        return lists(np.concatenate([np.zeros(0, np.int64), *rows]), [len(r) for r in rows], pa.int64())

    return F.arrow_udf(run, "array<long>")(shingles)


def tile_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of each bucket.

    ``members`` has the columns of ``rare_buckets``, bins and shingles.
    Buckets are cut into parts of bounded size, and each task compares two
    parts, so pairs are never rows.  Documents that have one root already, or
    that an earlier link of the tile connects, need no link.
    """
    size = F.greatest(F.count("*") / TILE, F.sum("n") / TILE_SHINGLES)
    parts = members.groupBy("bucket").agg(F.ceil(size).alias("parts"))
    dealt = members.join(parts, "bucket").withColumn("part", F.expr("pmod(xxhash64(item), parts)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
    tiles = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        left, right = (tile[tile["part"] == tile[side].iloc[0]] for side in ("low", "high"))
        x, y = bin_rows(left["bins"]), bin_rows(right["bins"])
        sets = [np.frombuffer(s, np.uint64) for s in right["shingles"]]
        b, m, others, limits = (right[c].to_numpy() for c in ("item", "n", "root", "most"))
        joined, links = {}, []

        def top(root: int) -> int:
            while root in joined:
                root = joined[root]
            return root

        for a, n, root, most, bins, own in zip(left["item"], left["n"], left["root"], left["most"], x, left["shingles"]):
            fits = (others != root) & (m <= most) & (n <= limits)
            near = np.flatnonzero(fits)
            near = near[(y[near] == bins).mean(axis=1) >= percent / 100 - MARGIN]
            if not len(near):
                continue
            own, theirs = np.frombuffer(own, np.uint64), np.concatenate([sets[j] for j in near])
            shared = own[np.minimum(np.searchsorted(own, theirs), n - 1)] == theirs
            both = np.add.reduceat(shared.astype(np.int64), np.cumsum(m[near]) - m[near])
            for j in near[100 * both >= percent * (n + m[near] - both)]:
                if (low := top(root)) != (high := top(others[j])):
                    joined[high] = low
                    links.append((a, b[j]))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return tiles.groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long")


def shingle_set(text: Column, words: int) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t, words).tobytes() for t in texts_of(texts)], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two shingle sets share at least so many percent of their union."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        good = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            good.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(good, pa.bool_())

    return F.arrow_udf(run, "boolean")(a, b)


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of documents that near copies connect.

    Returns a row for each row of ``docs``: the key, text_key (a hash of the
    text), n_shingles, component_id (the smallest key of the group) and kept,
    which is true where the key is the group's smallest.  Null and empty texts
    have no shingles and stand alone.  Rows with a null key take part; their
    group's smallest other key counts, or null if there is none, and then kept
    is true.  Other columns are left out, whatever their names.  A ``percent``
    too low to find its pairs reliably, under 8, is refused.
    """
    width = band_width(percent)
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    rows = stored(
        docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), sketch(F.col(text), words, width).alias("s")).select("key", "text_key", "s.*"),
        "sketches",
    )
    sets = rows.where("n > 0").groupBy("set_id").agg(F.min("text_key").alias("text_key"), F.min("key").alias("key"), F.any_value("bands").alias("bands"), F.any_value("bins").alias("bins"), F.any_value("n").alias("n"))
    groups = _groups(sets, texts, words, percent)

    one = sets.select("set_id", "key").join(groups, F.col("set_id") == F.col("node"), "left")
    one = one.select("set_id", "key", F.coalesce("root", "set_id").alias("root"))
    named = one.join(one.groupBy("root").agg(F.min("key").alias("component_id")), "root").select("set_id", "component_id")
    out = rows.join(named, "set_id", "left").withColumn("component_id", F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")))
    return out.select(F.col("key").alias(key), "text_key", F.col("n").alias("n_shingles"), "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))


def _groups(sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root) for the shingle sets that confirmed links tie to another."""
    members = shared_buckets(sets.select(F.col("set_id").alias("item"), F.explode("bands").alias("bucket"))).select("item", "bucket")
    # The bins and full sets of all that share a bucket, made once for every comparison.
    wanted = members.select(F.col("item").alias("set_id")).distinct().join(sets.select("set_id", "text_key", "n", "bins"), "set_id")
    wanted = stored(wanted, "wanted")
    full = texts.join(wanted.select("set_id", "text_key"), "text_key").dropDuplicates(["text_key"])
    full = stored(full.select("set_id", shingle_set(F.col("text"), words).alias("shingles")), "shingles")

    def confirm(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(wanted.select(F.col("set_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bins").alias(f"bins_{side}")), side)
        pairs = pairs.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        pairs = pairs.where(possible(F.col("bins_a"), F.col("bins_b"), percent)).select("a", "b")
        for side in "ab":
            pairs = pairs.join(full.select(F.col("set_id").alias(side), F.col("shingles").alias(f"of_{side}")), side)
        return pairs.where(similar(F.col("of_a"), F.col("of_b"), percent)).select("a", "b")

    def finish(rest: DataFrame) -> DataFrame:
        sets = full.join(wanted.select("set_id", "n", "bins"), "set_id").withColumnRenamed("set_id", "item")
        members = rare_buckets(rest.select("item", "root").distinct().join(sets, "item"), percent)
        return tile_links(members.join(sets.drop("n"), "item"), percent)

    return bucket_groups(members, confirm, finish)
