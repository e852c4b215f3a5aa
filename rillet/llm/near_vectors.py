"""Near-duplicate embeddings by cosine, by a subspace pigeonhole join.

Unit vectors at cosine c lie at a squared distance of 2 - 2c.  The vectors are
rotated onto their principal axes and split into blocks of a few axes each;
every block gets a share of that squared distance in proportion to its spread.
Vectors that are close enough must keep to the share in one block at least, so
joining each block within its own radius finds every link.  In a block, only
vectors in the same or the next strip along its widest axis are compared, by
matrix products over tiles of bounded size, and what a block finds is confirmed
on the whole vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import stored
from rillet.llm.components import components

# Every vector is sent out, and compared, once for each block.  More blocks don't
# narrow their strips enough to make up for that.
BLOCKS = 2
# Vectors on either side of a tile.
TILE = 16384
# Rows and columns of one matrix product within it, which stays in a core's cache.
SLICE, WIDTH = 256, 2048
SLACK = 1e-5  # for single precision in the search; links are confirmed in double


def near_vectors(table: DataFrame, cosine: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and groups of near-duplicate vectors.

    Returns a row for each row of ``table``: the key, n_links (other vectors at
    ``cosine`` or more), component_id (the smallest key that links reach) and
    kept (whether that is its own).  Vectors that are null or zero, or hold null
    or non-finite numbers, link with nothing; others link with vectors of their
    own length.  Exact copies are compared once, whatever their number.  Other
    columns are left out.
    """
    sound = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    rows = rows.withColumn("copy", F.when(F.col("sound"), F.xxhash64("vector")))
    distinct = rows.where("copy is not null").groupBy("copy").agg(F.any_value("vector").alias("vector"), F.count("*").alias("n"), F.min("key").alias("key"))
    distinct = stored(distinct, "vectors")
    lengths = [r[0] for r in distinct.groupBy(F.size("vector")).count().where("count > 1").collect()]
    named = distinct.select("copy", "n", "key")
    if lengths:
        found = [_links(distinct.where(F.size("vector") == length), length, cosine) for length in lengths]
        found = stored(reduce(DataFrame.union, found), "vector-links")
        groups = components(found.select(F.col("copy").alias("a"), F.col("root").alias("b")))
        linked = found.groupBy("copy").agg(F.sum("links").alias("links"))
        named = named.join(linked, "copy", "left").join(groups, F.col("copy") == F.col("node"), "left")
        named = named.select("copy", "key", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("root", "copy").alias("root"))
        lowest = named.groupBy("root").agg(F.min("key").alias("component_id"))
        named = named.join(lowest, "root").select("copy", "n_links", "component_id")
    else:
        named = named.select("copy", (F.col("n") - 1).alias("n_links"), F.col("key").alias("component_id"))
    out = rows.select("key", "copy").join(named, "copy", "left")
    group = F.when(F.col("copy").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return out.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), F.col("key").eqNullSafe(group).alias("kept"))


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    found = flat.reshape(len(vectors), -1).astype(np.float64)
    found = found / np.abs(found).max(axis=1, keepdims=True)  # so that squares stay finite
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _axes(distinct: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Principal axes as columns, widest first, and the variance along each.

    Tasks send sums of products; their totals, length x length numbers, are all
    that the driver sees.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1, length + 1))
        for batch in batches:
            unit = np.column_stack([_unit(batch.column(0)), np.ones(batch.num_rows)])
            total += unit.T @ unit
        at = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(total.ravel())], ["i", "j", "x"])

    total = np.zeros((length + 1, length + 1))
    for i, j, x in distinct.select("vector").mapInArrow(sums, "i long, j long, x double").groupBy("i", "j").agg(F.sum("x")).collect():
        total[i, j] = x
    mean = total[-1, :-1] / max(total[-1, -1], 1)
    spread, axes = np.linalg.eigh(total[:-1, :-1] / max(total[-1, -1], 1) - np.outer(mean, mean))
    return axes[:, ::-1], np.maximum(spread[::-1], 0)


def _links(distinct: DataFrame, length: int, cosine: float) -> DataFrame:
    """(copy, links, root): per tile, a vector's confirmed links, copies counted,
    and the smallest vector that they connect it with."""
    axes, spread = _axes(distinct, length)
    count = min(BLOCKS, length)
    blocks = [np.arange(b, length, count) for b in range(count)]
    far = max(2 - 2 * cosine, 0) + SLACK
    share = np.array([spread[b].sum() for b in blocks]) + 1e-3 * spread.sum() + 1e-9
    budgets = far * share / share.sum()
    width = np.sqrt(budgets + SLACK)

    def strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _unit(batch.column("vector")) @ axes
            for b in range(count):
                strip = np.floor(turned[:, b] / width[b]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("copy"), pa.array(np.full(len(strip), b)), pa.array(strip)], ["copy", "block", "strip"])

    placed = distinct.select("copy", "vector").mapInArrow(strips, "copy long, block long, strip long")
    # A strip is a step of fixed width within -1 to 1, so there are few, whatever the input.
    sizes = {(r.block, r.strip): -(-r["count"] // TILE) for r in placed.groupBy("block", "strip").count().collect()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send a vector to each tile that compares its part of a strip."""
        for batch in batches:
            unit = _unit(batch.column("vector"))
            turned = unit @ axes
            payload = np.array([x.tobytes() for x in turned], object)
            copies = batch.column("copy").to_numpy()
            for b in range(count):
                strip = np.floor(turned[:, b] / width[b]).astype(np.int64)
                for s in np.unique(strip).tolist():
                    own = sizes[b, s]
                    part = (copies.view(np.uint64) % np.uint64(own)).astype(np.int64)
                    for i in range(own):
                        rows = np.flatnonzero((strip == s) & (part == i))
                        if not len(rows):
                            continue
                        tiles = [(f"{b}/{s}/{min(i, j)}/{s}/{max(i, j)}", int(i > j)) for j in range(own)]
                        tiles += [(f"{b}/{s}/{i}/{s + 1}/{j}", 0) for j in range(sizes.get((b, s + 1), 0))]
                        tiles += [(f"{b}/{s - 1}/{j}/{s}/{i}", 1) for j in range(sizes.get((b, s - 1), 0))]
                        for tile, side in tiles:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([tile] * len(rows)), pa.array(np.full(len(rows), side, np.int32)), batch.column("copy").take(pa.array(rows)), batch.column("n").take(pa.array(rows)), pa.array(payload[rows], pa.binary())],
                                ["tile", "side", "copy", "n", "turned"],
                            )

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        block, s, i, t, j = map(int, tile["tile"].iloc[0].split("/"))
        tile = tile.sort_values("copy")
        left = tile if (s, i) == (t, j) else tile[tile["side"] == 0]
        right = left if (s, i) == (t, j) else tile[tile["side"] == 1]
        return tile_links(left, right, block, blocks, budgets, cosine, left is right)

    dealt = distinct.select("copy", "n", "vector").mapInArrow(deal, "tile string, side int, copy long, n long, turned binary")
    return dealt.groupBy("tile").applyInPandas(compare, "copy long, links long, root long")


def tile_links(left: pd.DataFrame, right: pd.DataFrame, block: int, blocks: list, budgets: np.ndarray, cosine: float, same: bool) -> pd.DataFrame:
    """Links between two sides of a tile that no earlier block has found."""
    if left.empty or right.empty:
        return pd.DataFrame({"copy": [], "links": [], "root": []}).astype(np.int64)
    x, y = (np.frombuffer(b"".join(side["turned"]), np.float64).reshape(len(side), -1) for side in (left, right))
    a, b = (side[:, blocks[block]].astype(np.float32) for side in (x, y))
    # With the sizes as two more columns, the product is minus half the squared distance.
    a = np.column_stack([a, (a * a).sum(axis=1) / -2, np.ones(len(a), np.float32)])
    b = np.column_stack([b, np.ones(len(b), np.float32), (b * b).sum(axis=1) / -2])
    least = np.float32((budgets[block] + SLACK) / -2)
    copies = np.concatenate([left["copy"], right["copy"]])
    ids, at = np.unique(copies, return_inverse=True)
    left_at, right_at = at[: len(left)], at[len(left) :]
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    left_n, right_n = left["n"].to_numpy(), right["n"].to_numpy()
    ties = []
    # Within one side, each pair is met once: columns before the row's slice are left out.
    for start, other in ((r, c) for r in range(0, len(x), SLICE) for c in range(r if same else 0, len(y), WIDTH)):
        nearness = a[start : start + SLICE] @ b[other : other + WIDTH].T
        i = np.flatnonzero(nearness.max(axis=1) >= least)
        if not len(i):
            continue
        close = nearness[i] >= least
        j = np.flatnonzero(close.any(axis=0))
        close, i, j = close[:, j], start + i, other + j
        u, v = x[i], y[j]
        good = close & (u @ v.T >= cosine)
        if same:
            good &= i[:, None] < j
        for k in range(block + 1):
            p, q = u[:, blocks[k]], v[:, blocks[k]]
            kept = (p * p).sum(axis=1)[:, None] + (q * q).sum(axis=1) - 2 * p @ q.T <= budgets[k]
            good &= kept if k == block else ~kept
        np.add.at(links, left_at[i], good @ right_n[j])
        np.add.at(links, right_at[j], left_n[i] @ good)
        # What connects the slice: each row's first partner, and each column's first row.
        has = good.any(axis=1)
        ties.append(spanning(good[has], left_at[i[has]], right_at[j]))
    ties = np.concatenate(ties) if ties else np.zeros((0, 2), np.int64)
    while len(ties):
        low = np.minimum(label[ties[:, 0]], label[ties[:, 1]])
        new = label.copy()
        for side in (0, 1):
            np.minimum.at(new, ties[:, side], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    found = links > 0
    return pd.DataFrame({"copy": ids[found], "links": links[found], "root": ids[label[found]]})


def spanning(good: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Pairs that connect what the true cells of a matrix connect: at most as
    many as it has rows and columns, found by merging rows that share a column."""
    ties, left = [], good.copy()
    while len(left):
        reached = left[0].copy()
        inside = np.zeros(len(left), bool)
        while True:
            more = (left & reached).any(axis=1)
            if (more == inside).all():
                break
            inside = more
            reached = left[inside].any(axis=0)
        ties += [(rows[0], r) for r in rows[inside]] + [(rows[0], c) for c in columns[reached]]
        left, rows = left[~inside], rows[~inside]
    return np.array(ties, np.int64).reshape(-1, 2)
