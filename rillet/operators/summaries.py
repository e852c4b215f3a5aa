"""Small mergeable summaries of a day's players and points.

A summary holds a HyperLogLog sketch of the day's distinct names and a KLL sketch
of its points.  Both have a bounded size, however many records the day has, and
merge: of late records into their day, and of days into weeks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import utc_date

# 2^14 registers: a standard error of 0.8% of the distinct names.
NAME_BITS = 14
# A rank error of about 0.3% of the points.
POINT_K = 1000
SUMMARY_SCHEMA = "day date, names binary, points binary"


def summarize_days(lines: DataFrame) -> DataFrame:
    """One summary per UTC day of ``lines`` (name, point, timestamp)."""
    # The sketch skips empty text, so it gets the names' hashes.
    return lines.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.hll_sketch_agg(F.xxhash64("name"), NAME_BITS).alias("names"),
        F.kll_sketch_agg_bigint(F.col("point").cast("long"), POINT_K).alias("points"),
    )


def merge_days(summaries: DataFrame) -> DataFrame:
    """One summary per day out of any number of them."""
    return summaries.groupBy("day").agg(
        F.hll_union_agg("names").alias("names"), F.kll_merge_agg_bigint("points", POINT_K).alias("points")
    )


def rolling_activity(summaries: DataFrame, spans: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Per day with records: distinct names in the last ``spans`` days, and the median point of the longest span.

    Columns: ``day``, ``active_<span>`` per span, ``median_point``; all are estimates.
    """
    longest = max(spans)
    # Each summary counts for its own day and those after it.
    spread = summaries.select("*", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"))
    ends = spread.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(
        F.bool_or(F.col("age") == 0).alias("played"),
        *[F.hll_union_agg(F.when(F.col("age") < span, F.col("names"))).alias(f"names_{span}") for span in spans],
        F.kll_merge_agg_bigint("points", POINT_K).alias("points"),
    )
    return ends.where("played").select(
        "day",
        *[F.hll_sketch_estimate(f"names_{span}").cast("double").alias(f"active_{span}") for span in spans],
        F.kll_sketch_get_quantile_bigint("points", F.lit(0.5)).cast("double").alias("median_point"),
    )
