"""Ranks of very many rows, and ranges of positions laid over records.

A window that ranks all players of a week sorts them in one task.  Here equal
values are counted first, the counts are summed up along ranges that are spread
over tasks, and each row then looks up the rank of its value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.scans import ranged_running_sums, range_bucket

# Positions per bucket when ranges meet records.
RANGE_WIDTH = 1 << 18


def with_rank(df: DataFrame, keys: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Add ``out``: 1 plus the number of rows of the same ``keys`` with a larger ``value``.

    ``keys`` and ``value``, an integer, must not be null.
    """
    tied = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_tied")).withColumn("_down", -F.col(value))
    summed = ranged_running_sums(tied, keys, ["_down"], ["_tied"])
    ranks = summed.select(*keys, value, (F.col("run__tied") - F.col("_tied") + 1).alias(out))
    return df.join(ranks, [*keys, value]).select(*df.columns, out)


def in_position_ranges(
    records: DataFrame, ranges: DataFrame, keys: Sequence[str], position: str, width: int = RANGE_WIDTH
) -> DataFrame:
    """Each record with each range that covers its ``position``, and how often that range occurs.

    ``ranges`` has ``keys``, ``first`` and ``past`` (the position after its last)
    and any columns to add.  Ranges are cut at multiples of ``width`` and equal pieces
    counted as one (``times``), so that records and ranges meet by equal buckets.
    """
    ranges = ranges.where("first < past")
    buckets = F.sequence(range_bucket(F.col("first"), width), range_bucket(F.col("past") - 1, width))
    pieces = ranges.withColumn("_bucket", F.explode(buckets)).withColumns({
        "first": F.greatest("first", F.col("_bucket") * width),
        "past": F.least("past", (F.col("_bucket") + 1) * width),
    })
    pieces = pieces.groupBy(*pieces.columns).agg(F.count(F.lit(1)).alias("times"))
    placed = records.withColumn("_bucket", range_bucket(F.col(position), width))
    met = placed.join(pieces, [*keys, "_bucket"])
    return met.where((F.col(position) >= F.col("first")) & (F.col(position) < F.col("past"))).drop("_bucket", "first", "past")
