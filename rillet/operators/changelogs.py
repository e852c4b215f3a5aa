"""Stored changelogs and per-batch snapshots of running totals.

A changelog row is (seq, op, name, sum_point, sum_xp) with op ``+I`` (first
totals of a name), ``-U`` (totals withdrawn) or ``+U`` (totals that replace
them); a ``-U``/``+U`` pair shares its seq.  Within one seq, ``-U`` applies
before ``+U``.  Snapshots are the rows an updating job wrote per micro-batch:
(batch_id, name, totals, event_time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scans import prior_value, range_bucket
from rillet.operators.totals import INSERT, RETRACT, UPDATE
from rillet.session import materialize

KNOWN_OPS = (INSERT, RETRACT, UPDATE)

# Sequence numbers (or batch ids) per bucket of the ordered scans: bounds the
# rows of one name that share a task.
SEQ_BUCKET = 1 << 20


def op_rank(op: Column) -> Column:
    """Order of operations within one seq: -U, then +I, then +U, then others."""
    return F.when(op == RETRACT, 0).when(op == INSERT, 1).when(op == UPDATE, 2).otherwise(3)


def latest_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """The row with the largest batch_id per name (batches written twice hold
    identical rows, so either copy serves)."""
    latest = snapshots.groupBy("name").agg(
        F.max_by(F.struct("batch_id", "sum_point", "sum_xp", "event_time"), F.col("batch_id")).alias("_l")
    )
    return latest.select("name", "_l.*")


def repeated_batches(snapshots: DataFrame) -> DataFrame:
    """Batches with some (batch_id, name) in more than one row, and whether
    all copies agree."""
    per_batch = snapshots.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("names"),
        F.count_distinct("name", "sum_point", "sum_xp", "event_time").alias("_versions"),
    )
    return per_batch.where(F.col("rows") > F.col("names")).select(
        "batch_id", "rows", "names",
        F.floor(F.col("rows") / F.col("names")).cast("long").alias("copies"),
        (F.col("_versions") == F.col("names")).alias("agree"),
    )


def snapshots_to_changelog(snapshots: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Changelog of per-batch totals: ``+I`` for a name's first batch, then a
    ``-U``/``+U`` pair whenever its totals change."""
    unique = materialize(
        snapshots.select("batch_id", "name", "sum_point", "sum_xp").dropDuplicates(["batch_id", "name"]))
    totals = F.struct("sum_point", "sum_xp")
    marked = prior_value(
        unique, ["name"], range_bucket(F.col("batch_id"), bucket_width), [F.col("batch_id")], totals, out="prev"
    )
    first = F.col("prev").isNull()
    changed = (F.col("prev.sum_point") != F.col("sum_point")) | (F.col("prev.sum_xp") != F.col("sum_xp"))

    def entry(op: str, point: Column, xp: Column) -> Column:
        return F.struct(F.lit(op).alias("op"), point.alias("sum_point"), xp.alias("sum_xp"))

    now = entry(INSERT, F.col("sum_point"), F.col("sum_xp"))
    changes = F.when(first, F.array(now)).when(
        changed,
        F.array(entry(RETRACT, F.col("prev.sum_point"), F.col("prev.sum_xp")),
                entry(UPDATE, F.col("sum_point"), F.col("sum_xp"))),
    )
    out = marked.select("batch_id", "name", F.explode(changes).alias("_c"))
    return out.select("batch_id", "_c.op", "name", "_c.sum_point", "_c.sum_xp")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last applicable change per name: (name, op, sum_point, sum_xp, seq).

    Unknown operations do not apply.  ``max_by`` is pre-aggregated per task,
    so a name with many changes is not gathered in one place.
    """
    known = changes.where(F.col("op").isin(*KNOWN_OPS))
    order = F.struct(F.col("seq"), op_rank(F.col("op")))
    last = known.groupBy("name").agg(F.max_by(F.struct("seq", "op", "sum_point", "sum_xp"), order).alias("_l"))
    return last.select("name", "_l.*")


CURRENT_SCHEMA = "name string, sum_point bigint, sum_xp bigint, last_seq bigint, live boolean"


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a changelog into a current-totals table.

    ``current`` has :data:`CURRENT_SCHEMA`; a removed name stays as a row with
    ``live`` false, so that its last seq is remembered.  A change applies only
    when its seq is newer than the stored ``last_seq``, or when it completes a
    withdrawal of that seq, so applying the same changelog twice leaves the table
    unchanged and a changelog may be cut anywhere.  Both sides have one row per
    name, so the outer join carries no hot key.
    """
    last = latest_changes(changes).select(
        "name",
        F.col("seq").alias("_seq"),
        F.col("op").alias("_op"),
        F.col("sum_point").alias("_p"),
        F.col("sum_xp").alias("_x"),
    )
    merged = current.join(last, "name", "full_outer")
    # A stored withdrawal makes way for the new totals with the same seq.
    completes = (F.col("_seq") == F.col("last_seq")) & ~F.col("live") & (F.col("_op") != RETRACT)
    newer = F.col("_seq").isNotNull() & (F.col("last_seq").isNull() | (F.col("_seq") > F.col("last_seq")) | completes)
    return merged.select(
        "name",
        F.when(newer, F.col("_p")).otherwise(F.col("sum_point")).alias("sum_point"),
        F.when(newer, F.col("_x")).otherwise(F.col("sum_xp")).alias("sum_xp"),
        F.when(newer, F.col("_seq")).otherwise(F.col("last_seq")).alias("last_seq"),
        F.when(newer, F.col("_op") != RETRACT).otherwise(F.col("live")).alias("live"),
    )


def live_totals(current: DataFrame) -> DataFrame:
    """The rows of a current-totals table that exist."""
    return current.where(F.col("live")).select("name", "sum_point", "sum_xp", "last_seq")


def check_changes(changes: DataFrame, bucket_width: int = SEQ_BUCKET) -> DataFrame:
    """Every changelog row that breaks a rule, with the rule broken.

    Rules: ``first_not_insert``, ``insert_again``, ``unpaired``,
    ``stale_retract`` and ``op_unknown`` (see the module docstring for the
    order of rows).  Rows identical in all columns count once.
    """
    rows = materialize(changes.select("seq", "op", "name", "sum_point", "sum_xp").distinct())
    rank = op_rank(F.col("op"))
    order = [F.col("seq"), rank, F.col("op")]
    is_set = F.col("op").isin(INSERT, UPDATE)
    # The first row of each name, as its ordering key.
    first = rows.groupBy("name").agg(F.min(F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)])).alias("_first"))
    # Partners: both -U and +U present for the (name, seq).
    pairs = rows.groupBy("name", "seq").agg(
        F.max((F.col("op") == RETRACT).cast("int")).alias("_has_retract"),
        F.max((F.col("op") == UPDATE).cast("int")).alias("_has_update"),
    )
    prior = prior_value(
        rows, ["name"], range_bucket(F.col("seq"), bucket_width), order,
        F.struct("sum_point", "sum_xp"), candidate=is_set, out="_prior",
    )
    full = prior.join(first, "name").join(pairs, ["name", "seq"])
    is_first = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(order)]) == F.col("_first")
    unpaired = (
        (F.col("op") == RETRACT) & (F.col("_has_update") == 0)
    ) | ((F.col("op") == UPDATE) & (F.col("_has_retract") == 0))
    stale = (
        (F.col("op") == RETRACT)
        & F.col("_prior").isNotNull()
        & ((F.col("_prior.sum_point") != F.col("sum_point")) | (F.col("_prior.sum_xp") != F.col("sum_xp")))
    )
    problems = F.array_compact(
        F.array(
            F.when(is_first & (F.col("op") != INSERT), F.lit("first_not_insert")),
            F.when(~is_first & (F.col("op") == INSERT), F.lit("insert_again")),
            F.when(unpaired, F.lit("unpaired")),
            F.when(stale, F.lit("stale_retract")),
            F.when(~F.col("op").isin(*KNOWN_OPS), F.lit("op_unknown")),
        )
    )
    return full.select("seq", "op", "name", F.explode(problems).alias("problem"))


def recent_and_latest(snapshots: DataFrame, days: int) -> DataFrame:
    """Snapshot rows of the last ``days`` whole, and of older ones each name's latest.

    Age is measured from the newest row.  Rows equal in batch_id and name are
    copies and stay once.  Applying this again changes nothing.
    """
    newest = snapshots.agg(F.max(F.unix_micros("event_time"))).first()[0] or 0
    old = F.unix_micros("event_time") < newest - days * 86_400_000_000
    recent = snapshots.where(~old).dropDuplicates(["batch_id", "name"])
    latest = snapshots.where(old).groupBy("name").agg(F.max_by(F.struct(*snapshots.columns), "batch_id").alias("last"))
    return recent.unionByName(latest.select("last.*"))
