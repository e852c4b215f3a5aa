"""Per-key totals: current totals, their changelog, user aggregates, partials.

Current totals are a hash aggregate with a partial (map-side) step before the
shuffle, so a hot key costs one partial row per task, not one row per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scans import ranged_running_sums, running_sums, time_bucket
from rillet.session import materialize

PLAYER_SUMS = {"sum_point": "point", "sum_xp": "xp"}

# Operation codes of a changelog: first totals, withdrawn totals, new totals.
INSERT, RETRACT, UPDATE = "+I", "-U", "+U"


def group_sums(
    df: DataFrame,
    keys: Sequence[str] = ("name",),
    sums: Mapping[str, str] = PLAYER_SUMS,
    count_as: str | None = None,
) -> DataFrame:
    """64-bit sums per key: ``{output: input column}``; optional row count."""
    aggs = [F.sum(F.col(src).cast("long")).alias(dst) for dst, src in sums.items()]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def totals_changelog(
    df: DataFrame,
    key: str = "name",
    order: Sequence[str] = ("timestamp", "partition", "offset"),
    values: Mapping[str, str] = PLAYER_SUMS,
    carry: Sequence[str] = ("partition", "offset"),
    bucket_seconds: int | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """The per-record changelog of running totals.

    Rows are applied per ``key`` in ``order``.  By default the ordered scan
    uses range buckets of bounded size (:func:`ranged_running_sums`), so
    neither a hot key nor a burst of rows at one instant lands in one task;
    with ``bucket_seconds`` it uses fixed time buckets of ``order[0]`` (a
    timestamp) instead, which skips the range sampling.  A key's first row
    gives ``+I`` with the totals after it; each later row that changes a
    total gives ``-U`` with the totals before it and ``+U`` with the totals
    after it; a row that changes nothing gives no row.  Output columns:
    ``carry`` columns of the causing row, ``op``, ``key`` and the totals.

    ``start`` holds the totals that keys have already (``key`` and the totals, one
    row per key); the changelog goes on from them.
    """
    outs = list(values)
    ins = [values[o] for o in outs]
    needed = df.select(*dict.fromkeys([*carry, key, *order, *ins]))
    if start is not None:
        # The totals so far come as one more row, ahead of a key's others.
        so_far = start.select(key, *[F.col(o).alias(v) for o, v in zip(outs, ins)], F.lit(False).alias("_new"))
        needed = needed.withColumn("_new", F.lit(True)).unionByName(so_far, allowMissingColumns=True)
        order = ["_new", *order]
    if bucket_seconds is None:
        scanned = ranged_running_sums(needed, [key], order, ins)
    else:
        # The input feeds the bucket totals and the scan, so it is computed once.
        scanned = running_sums(materialize(needed), [key], time_bucket(F.col(order[0]), bucket_seconds), order, ins)
    if start is not None:
        scanned = scanned.where("_new")
    after = [F.col(f"run_{v}") for v in ins]
    before = [F.col(f"run_{v}") - F.col(v).cast("long") for v in ins]
    changed = F.lit(False)
    for v in ins:
        changed = changed | (F.col(v) != 0)

    def entry(op: str, totals: list[Column]) -> Column:
        return F.struct(F.lit(op).alias("op"), *[t.alias(o) for t, o in zip(totals, outs)])

    # No branch matches a later row that changes nothing: NULL explodes to
    # no rows.
    changes = F.when(F.col("run_n") == 1, F.array(entry(INSERT, after))).when(
        changed, F.array(entry(RETRACT, before), entry(UPDATE, after))
    )
    exploded = scanned.select(*carry, key, F.explode(changes).alias("_c"))
    return exploded.select(*carry, "_c.op", key, *[f"_c.{o}" for o in outs])


def current_from_changelog(changelog: DataFrame, key: str = "name", order: Sequence[str] = ("seq",)) -> DataFrame:
    """Fold a changelog into current totals: the last ``+I``/``+U`` per key."""
    sets = changelog.where(F.col("op").isin(INSERT, UPDATE))
    value_cols = [c for c in changelog.columns if c not in (key, "op", *order)]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return sets.groupBy(key).agg(latest.alias("_v")).select(key, "_v.*")


@dataclass(frozen=True)
class UserAggregate:
    """A user-defined aggregate: accumulators and a finishing expression.

    ``accumulators`` maps a name to an aggregate Column (each must be
    mergeable, like sum, count, min or max, so Spark pre-aggregates before the
    shuffle); ``finish`` maps output names to expressions over the
    accumulator names.
    """

    accumulators: Mapping[str, Column]
    finish: Mapping[str, Column]

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        acc = df.groupBy(*keys).agg(*[c.alias(n) for n, c in self.accumulators.items()])
        return acc.select(*keys, *[c.alias(n) for n, c in self.finish.items()])


def weighted_mean(value: str, weight: str, out: str) -> UserAggregate:
    """sum(value * weight) / sum(weight), exact 64-bit sums, double result.

    NULL when the weights sum to zero.
    """
    return UserAggregate(
        accumulators={
            "_wv": F.sum(F.col(value).cast("long") * F.col(weight)),
            "_w": F.sum(F.col(weight).cast("long")),
        },
        finish={out: F.when(F.col("_w") != 0, F.col("_wv").cast("double") / F.col("_w").cast("double"))},
    )


def partial_totals(
    df: DataFrame,
    slice_keys: Sequence[str],
    keys: Sequence[str] = ("name",),
    sums: Mapping[str, str] = PLAYER_SUMS,
    count_as: str = "lines",
) -> DataFrame:
    """Totals per (slice, key): the partials to store and merge later."""
    return group_sums(df, [*slice_keys, *keys], sums, count_as=count_as)


def merge_partials(
    partials: DataFrame,
    slice_key: str,
    keys: Sequence[str] = ("name",),
    sums: Sequence[str] = ("sum_point", "sum_xp"),
    count_col: str = "lines",
    slices_as: str = "files",
) -> DataFrame:
    """Merge stored partials into totals per key.

    Sums and counts add up; ``slices_as`` counts the distinct slices holding
    the key.  Merging partials of more slices later gives the same result as
    merging everything at once, as long as each slice is stored once.
    """
    return partials.groupBy(*keys).agg(
        *[F.sum(s).alias(s) for s in sums],
        F.sum(count_col).alias(count_col),
        F.count_distinct(slice_key).alias(slices_as),
    )
