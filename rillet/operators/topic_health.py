"""Reports and clean-ups over raw topic records.

A record is identified by (topic, partition, offset); a repeated delivery is
an identical row.  Removing repeats is a shuffle on that identity, which is
spread evenly whatever the skew of names or keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import micros_between, utc_hour
from rillet.operators.scans import prior_max, range_bucket
from rillet.session import materialize

POSITION = ["topic", "partition", "offset"]

# Offsets per bucket of the ordered scan behind lateness: bounds the rows of
# one topic partition that share a task.
OFFSET_BUCKET = 1 << 20


def dedupe_records(records: DataFrame, identity: list[str] = POSITION) -> DataFrame:
    """One row per record identity (works on a stream, with state)."""
    return records.dropDuplicates(identity)


def latest_per_key(records: DataFrame) -> DataFrame:
    """Compact keyed records: the largest offset per (topic, partition, key).

    Groups whose latest value is NULL (a deletion marker) are dropped.  The
    aggregate is ``max_by``, pre-aggregated per task, so a hot key does not
    gather its rows in one place.
    """
    keyed = records.where(F.col("key").isNotNull())
    latest = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("_l")
    )
    return latest.where(F.col("_l.value").isNotNull()).select(
        "topic", "partition", "key", "_l.offset", "_l.value", "_l.timestamp"
    )


def with_high_watermark(records: DataFrame, bucket_width: int = OFFSET_BUCKET) -> DataFrame:
    """Add ``high_ts``: the latest timestamp at any lower offset of the same
    topic partition.  Expects one row per record."""
    return prior_max(
        records, ["topic", "partition"], range_bucket(F.col("offset"), bucket_width),
        "offset", "timestamp", "high_ts",
    )


def late_records(records: DataFrame) -> DataFrame:
    """Records older than a record at a lower offset, with how late."""
    unique = materialize(dedupe_records(records.select("topic", "partition", "offset", "timestamp")))
    marked = with_high_watermark(unique)
    return marked.where(F.col("timestamp") < F.col("high_ts")).select(
        "topic", "partition", "offset", "timestamp", "high_ts",
        micros_between(F.col("high_ts"), F.col("timestamp")).alias("lateness_us"),
    )


def partition_summary(records: DataFrame) -> DataFrame:
    """Per topic partition: deliveries, repeats, offset range and gaps, time
    range, late records and NULL payloads."""
    per_record = materialize(records.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.first("timestamp").alias("timestamp"),
        F.max(F.col("value").isNull().cast("int")).alias("_null"),
    ))
    marked = with_high_watermark(per_record)
    summary = marked.groupBy("topic", "partition").agg(
        F.sum("_deliveries").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
        F.count(F.when(F.col("timestamp") < F.col("high_ts"), 1)).alias("late"),
        F.sum("_null").cast("long").alias("null_values"),
    )
    return summary.select(
        "topic", "partition", "records", "distinct_offsets",
        (F.col("records") - F.col("distinct_offsets")).alias("repeats"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        "min_ts", "max_ts", "late", "null_values",
    )


def _sizes(records: DataFrame, *extra: str) -> DataFrame:
    """Distinct records with their payload size (NULL for no payload).

    Sizes are taken before repeats are removed, so the shuffle carries a
    number per record instead of the payload; repeats are identical rows,
    so any copy's size is the record's size.
    """
    sized = records.select(*POSITION, *extra, F.octet_length("value").alias("size"))
    return dedupe_records(sized)


def hourly_volume(records: DataFrame) -> DataFrame:
    """Distinct records, payload bytes and NULL payloads per topic and hour."""
    unique = _sizes(records, "timestamp")
    return unique.groupBy("topic", utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(F.col("size").isNull(), 1)).alias("null_values"),
    )


def value_sizes(records: DataFrame) -> DataFrame:
    """Payload size distribution per topic, over distinct records."""
    unique = _sizes(records)
    size = F.col("size")
    return unique.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(size.isNull(), 1)).alias("null_values"),
        F.count(F.when(size == 0, 1)).alias("empty"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
        F.avg(size).alias("mean_size"),
        F.count(F.when(size > 1024, 1)).alias("over_1kb"),
    )
