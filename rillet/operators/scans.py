"""Ordered scans per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in
one task, so a key holding a third of the data would put a third of the data
in one task.  The scans here cut each key's rows into buckets of its ordering
column (a time or sequence range), scan each (key, bucket) on its own, and
carry the state between buckets from a small per-bucket aggregate:

1. aggregate per (key, bucket) - partial aggregation before the shuffle;
2. scan those aggregates per key - one row per bucket, not per record;
3. scan within each bucket and join the carry back on (key, bucket).

The join and the in-bucket window share one hash partitioning on
(key, bucket), so the rows are shuffled once.  When the carry table is small,
adaptive execution turns the join into a broadcast at run time.  The bucket
width bounds how many rows of one key share a task.

Hashing may still put several full buckets into one task.  Where the buckets are
the ranges of :func:`in_ranges`, each range therefore gets a task of its own,
whatever the number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _scan_places(rows: DataFrame, bucket: str, ranges: int | None) -> DataFrame:
    """``rows`` with each of the ``ranges`` in a task of its own; as they are without ranges."""
    return rows.repartitionById(ranges, bucket) if ranges else rows


def _with_carry(scanned: DataFrame, carry: DataFrame, carried: str, bucket: str, ranges: int | None) -> DataFrame:
    """``scanned`` with what each key carries into a bucket; ``carried`` is NULL where nothing came before."""
    if not ranges:
        return scanned.join(carry, [KEY, bucket])
    # Only the first key of a range can have begun in an earlier one, so there is
    # at most one carry for each range and every task can take them all.
    return scanned.join(F.broadcast(carry.where(F.col(carried).isNotNull())), [KEY, bucket], "left")


# The key columns packed in one struct: never NULL itself, and equal when all
# fields are equal, NULL fields included, so NULL keys group and join like
# any other key while the join stays a plain equi-join.
KEY = "_key"


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    values: Sequence[str],
    ranges: int | None = None,
) -> DataFrame:
    """Add, per row, the running sums of ``values`` per ``keys`` in ``order``.

    For each value column ``v`` the output has ``run_v`` (the sum over rows up
    to and including this one) and ``run_n``, the row's 1-based position in
    its key.  ``bucket`` must be non-decreasing in ``order`` within a key.
    Sums are 64-bit.  ``ranges`` is the :func:`range_count` if the buckets are
    the ranges of :func:`in_ranges`.
    """
    keys = list(keys)
    b = "_bucket"
    rows = df.withColumn(b, bucket).withColumn(KEY, F.struct(*keys))
    per_bucket = rows.groupBy(KEY, b).agg(
        *[F.sum(F.col(v).cast("long")).alias(f"_bt_{v}") for v in values],
        F.count(F.lit(1)).alias("_bt_n"),
    )
    before = Window.partitionBy(KEY).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        KEY,
        b,
        *[F.sum(f"_bt_{v}").over(before).alias(f"_base_{v}") for v in values],
        F.sum("_bt_n").over(before).alias("_base_n"),
    )
    inside = (
        Window.partitionBy(KEY, b)
        .orderBy(*_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = _scan_places(rows, b, ranges).select(
        "*",
        *[F.sum(F.col(v).cast("long")).over(inside).alias(f"_in_{v}") for v in values],
        F.row_number().over(inside).alias("_in_n"),
    )

    def total(v: str) -> Column:
        return (F.coalesce(F.col(f"_base_{v}"), F.lit(0)) + F.col(f"_in_{v}")).alias(f"run_{v}")

    return _with_carry(scanned, carry, "_base_n", b, ranges).select(*df.columns, *[total(v) for v in [*values, "n"]])


def prior_value(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: Column,
    candidate: Column | None = None,
    out: str = "prior",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the latest strictly earlier row of the key.

    Only rows where ``candidate`` holds are considered (all rows when None).
    ``order`` must be a total order within a key for the result to be
    deterministic; ``bucket`` must be non-decreasing in ``order``.  ``ranges`` is
    as in :func:`running_sums`.
    """
    keys = list(keys)
    b = "_bucket"
    is_cand = candidate if candidate is not None else F.lit(True)
    rows = df.withColumn(b, bucket).withColumn("_val", value).withColumn("_cand", is_cand)
    rows = rows.withColumn(KEY, F.struct(*keys))
    order_key = F.struct(*order)
    rows = rows.withColumn("_ord", order_key)
    # One aggregate per (key, bucket): the value of its last candidate row
    # (NULL when the bucket has none), then carried over the key's buckets.
    per_bucket = rows.groupBy(KEY, b).agg(
        F.max_by(F.col("_val"), F.when(F.col("_cand"), F.col("_ord"))).alias("_last")
    )
    before = Window.partitionBy(KEY).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(KEY, b, F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    inside = (
        Window.partitionBy(KEY, b)
        .orderBy(F.col("_ord"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = F.last(F.when(F.col("_cand"), F.col("_val")), ignorenulls=True).over(inside)
    scanned = _scan_places(rows, b, ranges).withColumn("_earlier", earlier)
    return _with_carry(scanned, carry, "_carry", b, ranges).select(*df.columns, F.coalesce("_earlier", "_carry").alias(out))


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Bucket number of a timestamp: whole ``width_seconds`` since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def range_bucket(position: Column, width: int) -> Column:
    """Bucket number of an integer position: whole ``width`` ranges."""
    return F.floor(position / F.lit(width)).cast("long")


def prior_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: str,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the key with a
    smaller ``order`` (NULL for the first row).  ``order`` must be unique
    within a key."""
    keys = list(keys)
    b = "_bucket"
    rows = df.withColumn(b, bucket).withColumn(KEY, F.struct(*keys))
    per_bucket = rows.groupBy(KEY, b).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(KEY).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(KEY, b, F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy(KEY, b).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max(value).over(inside)
    joined = rows.join(carry, [KEY, b])
    return joined.select(*df.columns, F.greatest(earlier, F.col("_carry")).alias(out))


# Rows that may share a task in a scan over ranges.
BUCKET_ROWS = 2_000_000


def in_ranges(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``df`` cut into ranges of bounded size, whatever the data, as a stored table.

    Rows are range-partitioned on (key, order, row id) into about
    ``rows / bucket_rows`` contiguous ranges, from a sample of the data.  The
    column ``_range`` holds the number of a row's range and ``_rid`` its id.  A hot
    key spans many ranges, and so does a burst of one key's rows at one instant
    or a record delivered very many times (copies are told apart by their id).
    """
    from rillet.session import materialize

    with_id = materialize(df.withColumn("_rid", F.monotonically_increasing_id()))
    rows_total = with_id.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    ranges = max(cores, -(-rows_total // bucket_rows))
    ranged = with_id.repartitionByRange(ranges, *keys, *order, "_rid")
    return materialize(ranged.withColumn("_range", F.spark_partition_id()))


def range_count(ranged: DataFrame) -> int:
    """The number of ranges of a table that :func:`in_ranges` returned."""
    return ranged.rdd.getNumPartitions()


def ranged_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """:func:`running_sums` with the ranges of :func:`in_ranges` as buckets."""
    bucketed = in_ranges(df, keys, order, bucket_rows)
    out = running_sums(bucketed, keys, F.col("_range"), [*order, "_rid"], values, range_count(bucketed))
    return out.drop("_rid", "_range")
