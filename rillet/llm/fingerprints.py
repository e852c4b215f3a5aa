"""Text fingerprints whose likeness follows edit distance.

A randomised embedding turns edit distance into Hamming distance.  A walk reads
a text from its start; at every step it notes the character it stands on and
then, by a coin that depends on the step and that character alone, stays or
moves on.  All texts share the coins, so two walks that come to the same place
stay together until the texts differ, and soon meet again after an edit.  The
fingerprint samples the walk's notes at even steps, wider apart for longer
texts, as one hexadecimal digit each.  Near texts are found by bands of these
digits and confirmed by the likeness of their whole fingerprints.

Walks start anew every few thousand characters, so that all parts of a batch
of texts, however long, are walked side by side.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.common import lists, small_batches, stored, texts_of
from rillet.llm.components import bucket_groups
from rillet.llm.near_vectors import spanning

# Characters of a walk, the steps it has room for, and walks side by side.
PART, ROOM, ABREAST = 4096, 3 * 4096, 512
# A fingerprint has from so many digits to twice as many, unless the text is short.
DIGITS = 128
# Digits of a band at least, and the share of pairs at the wanted likeness that bands find.
WIDTH, FOUND = 10, 0.95
# Texts of a bucket on one side of a tile, and rows of it compared at once.
TILE, ROWS = 2048, 32
# Buckets with so many texts at most share a tile with others.
FEW = 16
COINS = np.random.default_rng(7).integers(0, 2, (512, 256))
COINS[:, 0] = 0  # 0 stands for the end of the text, where a walk stays


def notes(parts: list[np.ndarray]) -> np.ndarray:
    """What walks over parts of texts, as symbols 1 to 255, note at each step: a row for each step."""
    text = np.concatenate([x for part in parts for x in (part, [0])]).astype(np.uint8)
    at = np.cumsum([0, *(len(p) + 1 for p in parts[:-1])])
    found = np.zeros((ROOM, len(parts)), np.uint8)
    for step in range(ROOM):
        symbols = text.take(at)
        found[step] = symbols
        if not step % 64 and not symbols.any():
            break
        at += COINS[step % len(COINS)].take(symbols)
    return found


def fingerprints(texts: list[str]) -> list[str]:
    """Each text's fingerprint: a letter for the distance of the samples, then their digits.

    Equal texts have equal fingerprints; an empty text has the letter alone.
    """
    parts, owner, gap, base = [], [], [], []
    for i, text in enumerate(texts):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = (codes * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(255) + 1
        steps = len(codes) // PART * ROOM + 2 * (len(codes) % PART)
        gap.append(max(int(steps // DIGITS).bit_length() - 1, 0))
        for start in range(0, len(codes), PART):
            parts.append(symbols[start : start + PART].astype(np.uint8))
            owner.append(i)
            base.append(start // PART * ROOM)
    found: list[list[bytes]] = [[] for _ in texts]
    pieces: list[bytes] = [b""] * len(parts)
    order = sorted(range(len(parts)), key=lambda p: len(parts[p]))
    for start in range(0, len(order), ABREAST):
        chosen = order[start : start + ABREAST]
        seen = notes([parts[p] for p in chosen])
        for column, p in enumerate(chosen):
            every = 1 << gap[owner[p]]
            pieces[p] = seen[-base[p] % every :: every, column].tobytes()
    for p, piece in enumerate(pieces):
        found[owner[p]].append(piece)
    digits = bytes([48, *(b"123456789abcdef"[x % 15] for x in range(255))])
    return [chr(97 + g) + b"".join(f).rstrip(b"\0").translate(digits).decode() for g, f in zip(gap, found)]


def coarser(print_: str, gap: int) -> str:
    """A fingerprint's digits at a wider distance."""
    return print_[1 :: 1 << gap - ord(print_[0]) + 97]


def alike(a: str, b: str) -> float:
    """Share of equal digits, 0 to 1, where either text has one; 1 for equal fingerprints."""
    if a == b:
        return 1.0
    gap = max(ord(a[0]), ord(b[0])) - 97
    x, y = (np.frombuffer(coarser(p, gap).encode(), np.uint8) for p in (a, b))
    both = min(len(x), len(y))
    inked = np.count_nonzero((x[:both] != 48) | (y[:both] != 48)) + np.count_nonzero(x[both:] != 48) + np.count_nonzero(y[both:] != 48)
    return np.count_nonzero((x[:both] == y[:both]) & (x[:both] != 48)) / inked if inked else 1.0


def shape(count: int, least: float) -> tuple[int, int]:
    """Number and width of the bands for so many fingerprints.

    Unrelated texts agree in about one digit of six, so bands get longer with the
    number of texts, and chance meetings don't outgrow it.  There are as many
    bands as it takes to find most pairs that are just alike enough.
    """
    width = max(WIDTH, math.ceil(math.log(max(count, 1), 6)))
    return math.ceil(math.log(1 - FOUND) / math.log1p(-min(least, 0.99) ** width)), width


@cache
def orders(bands: int, width: int) -> np.ndarray:
    """For each digit of each band, an order of its own over all places that a fingerprint can have."""
    places = np.tile(np.arange(4 * DIGITS, dtype=np.int16), (bands * width, 1))
    return np.random.default_rng(8).permuted(places, axis=1).T.copy()


@cache
def first_places(length: int, bands: int, width: int) -> np.ndarray:
    """For each digit of each band, the first in its order of so many places without a gap."""
    return orders(bands, width)[:length].argmin(axis=0)


def bands(print_: str, count: int, width: int) -> list[int]:
    """Bucket keys: bands of sampled digits, at the fingerprint's own distance and the next wider one.

    Each digit of a band is the first, in an order of its own, of the places
    where the text has one.  So two texts agree in it as often as they are
    alike, whatever their length and wherever they differ.
    """
    import xxhash

    keys, order = [], orders(count, width)
    for gap in (ord(print_[0]) - 97, ord(print_[0]) - 96):
        digits = np.frombuffer(coarser(print_, gap).encode(), np.uint8)[: len(order)]
        places = np.flatnonzero(digits != 48)
        whole = places[-1] == len(places) - 1
        chosen = first_places(len(places), count, width) if whole else places[order[places].argmin(axis=0)]
        for band, marks in enumerate((chosen << 8 | digits[chosen]).reshape(count, width)):
            keys.append(xxhash.xxh3_64_intdigest(f"{gap}/{band}/".encode() + marks.tobytes()) - (1 << 63))
    return keys


def alike_pairs(a: list[str], b: list[str], least: float) -> np.ndarray:
    """A matrix that is true where a fingerprint of ``a`` is so much alike one of ``b``."""
    good = np.zeros((len(a), len(b)), bool)
    starts = [np.array([p[0] for p in side]) for side in (a, b)]
    for x in np.unique(starts[0]):
        for y in np.unique(starts[1]):
            i, j = np.flatnonzero(starts[0] == x), np.flatnonzero(starts[1] == y)
            gap = max(ord(x), ord(y)) - 97
            digits = [[coarser(side[k], gap).encode() for k in at] for side, at in ((a, i), (b, j))]
            size = max(map(len, digits[0] + digits[1]))
            u, v = (np.frombuffer(b"".join(d.ljust(size, b"0") for d in side), np.uint8).reshape(-1, size) for side in digits)
            ink_u, ink_v = ((side != 48).astype(np.float32) for side in (u, v))
            either = ink_u.sum(axis=1)[:, None] + ink_v.sum(axis=1) - ink_u @ ink_v.T
            for start in range(0, len(u), ROWS):
                rows = u[start : start + ROWS, None]
                same = ((rows == v) & (rows != 48)).sum(axis=2)
                good[np.ix_(i[start : start + ROWS], j)] = same >= least * either[start : start + ROWS]
    return good


def alike_rows(prints: list[str], a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """:func:`alike_pairs` for single pairs, given by their places in ``prints``."""
    good = np.zeros(len(a), bool)
    starts = np.array([ord(p[0]) for p in prints])
    wider = np.maximum(starts[a], starts[b])
    for gap in np.unique(wider):
        pairs = np.flatnonzero(wider == gap)
        used, at = np.unique(np.concatenate([a[pairs], b[pairs]]), return_inverse=True)
        digits = [coarser(prints[k], gap - 97).encode() for k in used]
        size = max(map(len, digits))
        table = np.frombuffer(b"".join(d.ljust(size, b"0") for d in digits), np.uint8).reshape(-1, size)
        u, v = table[at[: len(pairs)]], table[at[len(pairs) :]]
        same = ((u == v) & (u != 48)).sum(axis=1)
        good[pairs] = same >= least * ((u != 48) | (v != 48)).sum(axis=1)
    return good


def in_tiles(rest: DataFrame) -> DataFrame:
    """The buckets' items (bucket, item) dealt to tiles (few, tile, low, high) of bounded size.

    A large bucket has a tile for each two of its parts.  Most buckets are small,
    so many of them share a tile (few).
    """
    sizes = rest.groupBy("bucket").agg(F.count("*").alias("size"))
    few = F.col("size") <= FEW
    tile = F.when(few, F.pmod(F.xxhash64("bucket"), F.lit(rest.count() // TILE + 1))).otherwise(F.col("bucket"))
    sizes = sizes.select("bucket", F.ceil(F.col("size") / TILE).cast("int").alias("parts"), few.alias("few"), tile.alias("tile"))
    rows = rest.select("bucket", "item").join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return rows.select("*", other.alias("other")).select("few", "tile", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "bucket", "item")


def tile_links(rest: DataFrame, prints: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that connect what is alike among the buckets' items (bucket, item).

    All items of a bucket are compared with one another, in the tiles of
    :func:`in_tiles`; a large bucket's tile returns no more links than it takes to
    connect its items.
    """
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        if tile["few"].iloc[0]:
            return compare_few(tile.sort_values("bucket"))
        low, high = (tile[tile["part"] == tile[side].iloc[0]] for side in ("low", "high"))
        ties = spanning(alike_pairs(low["fingerprint"].tolist(), high["fingerprint"].tolist(), least), low["item"].to_numpy(), high["item"].to_numpy())
        ties = ties[ties[:, 0] != ties[:, 1]]
        return pd.DataFrame({"a": ties[:, 0], "b": ties[:, 1]})

    def compare_few(tile: pd.DataFrame) -> pd.DataFrame:
        bucket, item, prints_ = tile["bucket"].to_numpy(), tile["item"].to_numpy(), tile["fingerprint"].tolist()
        found = []
        # Rows of a bucket are neighbours, at most so far apart.
        for apart in range(1, min(FEW, len(tile))):
            a = np.flatnonzero(bucket[apart:] == bucket[:-apart])
            if not len(a):
                break
            a = a[alike_rows(prints_, a, a + apart, least)]
            found.append(np.stack([item[a], item[a + apart]], axis=1))
        ties = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame({"a": ties[:, 0], "b": ties[:, 1]})

    dealt = in_tiles(rest).join(prints.select("item", "fingerprint"), "item")
    return dealt.groupBy("few", "tile", "low", "high").applyInPandas(compare, "a long, b long")


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; null counts as an empty text."""
    return F.arrow_udf(lambda texts: pa.array(fingerprints(list(texts_of(texts))), pa.string()), "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1."""
    return F.arrow_udf(lambda x, y: pa.array([alike(p.as_py(), q.as_py()) for p, q in zip(x, y)], pa.float64()), "double")(a, b)


def near_texts(docs: DataFrame, least: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of texts whose fingerprints are at least so much alike.

    Returns a row for each row of ``docs``: the key, fingerprint and
    component_id (the smallest key of the group that links connect).  Texts
    with equal fingerprints are one group; null and empty texts stand alone.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), fingerprint(F.col(text)).alias("fingerprint"))
    return near_prints(rows, least, "key").withColumnRenamed("key", key)


def near_prints(prints: DataFrame, least: float = 0.8, key: str = "doc_id") -> DataFrame:
    """The rows of ``prints``, which has a key and the column fingerprint, with
    the component_id of ``near_texts``."""
    rows = stored(prints.withColumn("item", F.when(F.length("fingerprint") > 1, F.xxhash64("fingerprint"))), "fingerprints")
    prints = stored(rows.where("item is not null").groupBy("item").agg(F.min("fingerprint").alias("fingerprint"), F.min(key).alias("key")), "prints")
    count, width = shape(prints.count(), least)
    keys = F.arrow_udf(lambda x: lists(np.array([k for p in x for k in bands(p.as_py(), count, width)], np.int64), [2 * count] * len(x), pa.int64()), "array<long>")
    a, b = (prints.select(F.col("item").alias(side), F.col("fingerprint").alias(f"of_{side}")) for side in "ab")

    def confirm(pairs: DataFrame) -> DataFrame:
        return pairs.join(a, "a").join(b, "b").where(likeness(F.col("of_a"), F.col("of_b")) >= least).select("a", "b")

    members = prints.select("item", F.explode(keys("fingerprint")).alias("bucket"))
    # One hub ties most of a family; tiles compare the rest faster than more hubs would.
    found = bucket_groups(members, confirm, lambda rest: tile_links(rest, prints, least), last_hubs=1)
    groups = prints.join(found, F.col("item") == F.col("node"), "left").select("item", "key", F.coalesce("root", "item").alias("root"))
    named = groups.join(groups.groupBy("root").agg(F.min("key").alias("component_id")), "root").select("item", "component_id")
    group = F.when(F.col("item").isNull(), F.col(key)).otherwise(F.col("component_id"))
    return rows.join(named, "item", "left").withColumn("component_id", group).drop("item")
