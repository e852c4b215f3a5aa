"""Copies of documents that give every source its target share of a corpus.

Entropy balancing: each document gets a rate, its expected number of copies,
between 0 and a limit.  Of all rates that give each source the wanted number of
words, those closest to taking every document alike (in relative entropy) tilt
exponentially with a document's size, by one coefficient for each source.
Newton's method finds the coefficients from the slope and curvature of the
dual, which are sums over the documents of a source; Spark computes them for
all sources at once from counts by source and size.  The rates are then rounded
to whole copies so that the words taken keep close to the target all along.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.common import stored

WORDS = r"[^\x20\x09-\x0D]+"
# Documents that are rounded to copies together.
GROUP = 20_000
STEPS = 60


def sized(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, source, size, tie): size is the number of words, 0 for null or empty
    texts, and tie a hash of the text that orders rows with the same key."""
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"), F.xxhash64(text).alias("tie"))


def targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Sources in code point order, null last, have the weights in turn and share
    ``share`` times all words.  No target exceeds ``limit`` times its source's
    size; the rest goes to the other sources by weight until none does.  Each
    pass caps one source at least, and sources are few beside documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = (F.row_number().over(order) - 1) % len(weights)
    totals = stored(totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))), "sources")
    every = totals.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        # Sources capped at this level of words per unit of weight, and what is left to the others.
        capped = F.col("weight") * level > limit * F.col("source_size")
        full, weight = totals.agg(F.sum(F.when(capped, limit * F.col("source_size")).otherwise(0.0)), F.sum(F.when(capped, 0.0).otherwise(F.col("weight")))).first()
        new = (share * every - full) / weight if weight else level
        if new <= level * (1 + 1e-12):
            break
        level = new
    return totals.select("source", "source_size", F.least(F.col("weight") * level, limit * F.col("source_size")).cast("double").alias("target"))


def tilts(sizes: DataFrame, wanted: DataFrame, limit: float = 2) -> DataFrame:
    """(source, mean, tilt): the coefficient of each source.

    A document's rate is limit / (1 + exp(-tilt * size / mean)).  Newton steps
    stay within bounds that halve whenever a step would leave them, so they
    settle for any sizes.  Sums are of whole numbers: reruns agree exactly.
    """
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    means = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    same = F.col("w.source").eqNullSafe(F.col("m.source"))
    state = wanted.alias("w").join(means.alias("m"), same).select("w.source", "mean", "target", (F.col("target") >= limit * F.col("source_size")).alias("full"))
    state = stored(state.selectExpr("source", "mean", "target", "case when full then 700D else 0D end as tilt", "-700D as low", "700D as high", "full or target <= 0 as done"), "tilts")
    for _ in range(STEPS):
        if state.where("not done").isEmpty():
            break
        rate = F.lit(limit) / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
        words = F.col("n") * F.col("size")
        at = counts.alias("c").join(state.where("not done").alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).select("s.source", "mean", "size", "n", "tilt")
        sums = at.groupBy("source").agg(_exact_sum(words * rate).alias("taken"), _exact_sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / limit)).alias("slope"))
        s = state.alias("s").join(sums.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")), "left").select("s.*", "taken", "slope")
        s = s.withColumn("low", F.expr("if(taken < target, tilt, low)")).withColumn("high", F.expr("if(taken > target, tilt, high)"))
        s = s.withColumn("next", F.expr("tilt + (target - taken) / greatest(slope, 1e-9D)"))
        s = s.withColumn("next", F.expr("if(next > low and next < high, next, (low + high) / 2)"))
        near = F.expr("abs(taken - target) <= 1e-6D * target or high - low < 1e-12D")
        state = stored(s.select("source", "mean", "target", F.expr("if(done, tilt, next)").alias("tilt"), "low", "high", (F.col("done") | near).alias("done")), "tilts")
    return state.select("source", "mean", "tilt")


def _exact_sum(x: Column) -> Column:
    """A sum to six decimals that doesn't depend on the order of the rows."""
    return F.sum(F.round(x * 1e6).cast("decimal(38,0)")).cast("double") / 1e6


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2, source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """Copies of each document in a mix of the sources.

    Returns a row for each row of ``docs``: the key, text_key (a hash of the
    text), size (words), source_size, target (the words wanted from its source), copies (0 to ``limit``) and
    taken (size times copies).  Documents without words get no copies.  The
    result depends on the rows alone, not on their order or partitions.
    """
    rows = stored(sized(docs, source, text, key), "sized")
    wanted = stored(targets(rows, weights, share, limit), "targets")
    tilted = tilts(rows, wanted, limit)
    per = wanted.alias("w").join(tilted.alias("t"), F.col("w.source").eqNullSafe(F.col("t.source")), "left").select("w.*", "mean", "tilt")
    rate = F.when((F.col("size") == 0) | (F.col("target") <= 0), 0.0).otherwise(limit / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))))
    # A source is rounded in groups of bounded size, so a large one is many tasks' work.
    parts = rows.groupBy("source").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    per = per.alias("p").join(parts.alias("q"), F.col("p.source").eqNullSafe(F.col("q.source"))).select("p.*", "parts")
    found = rows.alias("r").join(per.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
    found = found.select("key", "tie", "size", "source_size", "target", "r.source", rate.alias("rate"), F.pmod(F.xxhash64("key", "tie"), F.col("parts")).alias("part"))
    found = found.groupBy("source", "part").applyInPandas(_round, "key long, tie long, size long, source_size long, target double, copies int")
    return found.select(F.col("key").alias(key), F.col("tie").alias("text_key"), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def _round(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["size", "key", "tie"], ascending=[False, True, True], kind="stable")
    group["copies"] = rounded(group["size"].to_numpy(), group["rate"].to_numpy())
    return group[["key", "tie", "size", "source_size", "target", "copies"]]


def rounded(size: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Whole copies next to the rates, largest documents first: each is rounded
    down or up, whichever brings the words taken so far closer to their expected number."""
    copies, short = np.floor(rate + 1e-9).astype(np.int32), 0.0
    for i, (n, extra) in enumerate(zip(size.tolist(), (rate - copies).tolist())):
        short += n * extra
        if extra > 1e-9 and 2 * short > n:
            copies[i] += 1
            short -= n
    return copies
