"""Joins and groups along a key's timeline: as-of matches, sessions, waiting times.

None of them sorts all rows of a key in one task, so a key that holds a large
share of the data is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.scans import BUCKET_ROWS, KEY, in_ranges, prior_value, range_bucket, range_count


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    take: Sequence[str],
    tie: str | None = None,
    range_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Each row of ``left`` with ``take`` of the latest ``right`` row not after it.

    Rows match when they are equal in the columns ``on`` and ``right_time`` is at
    or before ``left_time``; among rows of the latest time, the one with the
    largest ``tie`` counts.  Every left row comes back once, with nulls where
    nothing matches: before a key's first right row, and for null keys or times.

    Both sides are laid out on one timeline per key, which is cut into ranges of
    about ``range_rows`` rows; each range also gets the last match of those before it.
    """
    if clash := set(take) & set(left.columns):
        raise ValueError(f"both sides have the columns {sorted(clash)}; rename them first")
    order = F.col(tie) if tie else F.lit(0)
    known = right.where(F.col(right_time).isNotNull()).dropna(subset=list(on))
    found = known.select(F.struct(*on).alias("key"), F.col(right_time).alias("at"), F.lit(0).alias("side"), order.alias("tie"), F.struct(*take).alias("found"))
    asked = left.select(F.struct(*on).alias("key"), F.col(left_time).alias("at"), F.lit(1).alias("side"), F.struct(*left.columns).alias("row"))
    line = in_ranges(asked.unionByName(found, allowMissingColumns=True), ["key"], ["at", "side", "tie"], range_rows)
    places = [F.col(c) for c in ("at", "side", "tie", "_rid")]
    matched = prior_value(line, ["key"], F.col("_range"), places, F.col("found"), F.col("side") == 0, out="match", ranges=range_count(line))
    return matched.where("side = 1").select("row.*", "match.*")


def sessions(df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int, values: Sequence[str]) -> DataFrame:
    """Groups of a key's rows with no pause of more than ``gap_seconds`` between them.

    Returns the keys, ``session_start``, ``session_end``, ``records`` and the 64-bit
    ``sum_v`` of each value column.  A pause of exactly the gap doesn't split a
    session.  Rows without a time belong to none.

    Rows whose times fall into the same stretch of ``gap_seconds`` always share a
    session, so they are added up first, before the shuffle.  What is left is
    one row for each stretch with records, and sessions are joined from
    neighbouring stretches: a key has as many as fit into its time span, however
    many records it has.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros(time)
    stretches = df.where(F.col(time).isNotNull()).groupBy(*keys, F.floor(micros / gap).alias("_stretch")).agg(
        F.min(time).alias("_from"), F.max(time).alias("_to"), F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(v).cast("long")).alias(f"_sum_{v}") for v in values],
    )
    line = Window.partitionBy(*keys).orderBy("_stretch")
    pause = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(line))
    begins = stretches.withColumn("_begins", F.when(pause <= gap, 0).otherwise(1))
    numbered = begins.withColumn("_session", F.sum("_begins").over(line))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("records"),
        *[F.sum(f"_sum_{v}").alias(f"sum_{v}") for v in values],
    ).drop("_session")


def earliest_from(records: DataFrame, keys: Sequence[str], position: str, time: str, asked: DataFrame, out: str, width: int = BUCKET_ROWS) -> DataFrame:
    """``asked`` with ``out``: the earliest ``time`` of any record at or after its ``position``.

    Both tables have the columns ``keys`` and ``position``.  The result is null where
    no such record exists or the position is null.

    Records are summed up to one minimum for each range of ``width`` positions,
    and the minima are carried backwards.  Only the ranges in which somebody asks
    are read record by record.
    """
    keys, bucket = list(keys), range_bucket(F.col(position), width)
    rows = records.select(F.struct(*keys).alias(KEY), F.col(position).cast("long").alias("_at"), F.col(time).alias("_time"), bucket.alias("_bucket"))
    minima = rows.groupBy(KEY, "_bucket").agg(F.min("_time").alias("_min"))
    places = asked.where(F.col(position).isNotNull())
    asks = places.select(F.struct(*keys).alias(KEY), F.col(position).cast("long").alias("_at"), bucket.alias("_bucket"), F.struct(*asked.columns).alias("_row"))
    # A range in which somebody asks may hold no record at all.
    both = asks.select(KEY, "_bucket").distinct().withColumn("_asked", F.lit(True)).join(minima, [KEY, "_bucket"], "full")
    later = Window.partitionBy(KEY).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = both.withColumn("_later", F.min("_min").over(later)).where("_asked").select(KEY, "_bucket", "_later")
    near = rows.join(carry.select(KEY, "_bucket"), [KEY, "_bucket"], "left_semi")
    line = near.unionByName(asks, allowMissingColumns=True).join(carry, [KEY, "_bucket"], "left")
    # Records at the asked position itself count, so they come first.
    inside = Window.partitionBy(KEY, "_bucket").orderBy(F.desc("_at"), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("_found", F.least(F.min("_time").over(inside), "_later")).where(F.col("_row").isNotNull())
    nowhere = asked.where(F.col(position).isNull()).withColumn(out, F.lit(None).cast("timestamp"))
    return found.select("_row.*", F.col("_found").alias(out)).union(nowhere)
