"""Bucketed ordered scans against brute force; changelog rules."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from rillet.operators import changelogs as cl
from rillet.operators.scans import prior_max, prior_value, range_bucket, running_sums, time_bucket
from rillet.operators.totals import current_from_changelog, group_sums, totals_changelog

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _records(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot name holds about a third of the rows; ties in time are common.
        name = "hot" if rnd.random() < 0.34 else f"n{rnd.randrange(40)}"
        ts = BASE + dt.timedelta(seconds=rnd.randrange(0, 4000))
        rows.append((rnd.randrange(3), i, ts, name, rnd.randrange(-5, 1000), rnd.choice([0, rnd.randrange(100)])))
    return rows


SCHEMA = "partition int, offset bigint, timestamp timestamp, name string, point int, xp int"


def test_running_sums_match_brute_force(spark):
    rows = _records()
    df = spark.createDataFrame(rows, SCHEMA)
    # Ten-second buckets split every name over hundreds of buckets.
    out = running_sums(df, ["name"], time_bucket(F.col("timestamp"), 10), ["timestamp", "partition", "offset"],
                       ["point", "xp"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["partition", "offset", "timestamp", "name", "point", "xp"])
    pdf = pdf.sort_values(["name", "timestamp", "partition", "offset"])
    pdf["run_point"] = pdf.groupby("name")["point"].cumsum()
    pdf["run_xp"] = pdf.groupby("name")["xp"].cumsum()
    pdf["run_n"] = pdf.groupby("name").cumcount() + 1
    got = out.set_index("offset").sort_index()
    want = pdf.set_index("offset").sort_index()
    assert (got["run_point"] == want["run_point"]).all()
    assert (got["run_xp"] == want["run_xp"]).all()
    assert (got["run_n"] == want["run_n"]).all()


def test_prior_value_and_max_match_brute_force(spark):
    rows = _records(1500, seed=3)
    df = spark.createDataFrame(rows, SCHEMA).dropDuplicates(["offset"])
    got = prior_value(df, ["name"], range_bucket(F.col("offset"), 37), [F.col("offset")], F.col("point"),
                      candidate=F.col("xp") > 50, out="prior").toPandas().set_index("offset").sort_index()
    got_max = prior_max(df, ["partition"], range_bucket(F.col("offset"), 50), "offset", "point", "pmax") \
        .toPandas().set_index("offset").sort_index()
    pdf = pd.DataFrame(rows, columns=["partition", "offset", "timestamp", "name", "point", "xp"]).sort_values("offset")
    last, best = {}, {}
    for r in pdf.itertuples():
        assert got.loc[r.offset, "prior"] == last.get(r.name) or (
            pd.isna(got.loc[r.offset, "prior"]) and r.name not in last)
        expected_max = best.get(r.partition)
        value = got_max.loc[r.offset, "pmax"]
        assert (pd.isna(value) and expected_max is None) or value == expected_max
        if r.xp > 50:
            last[r.name] = r.point
        best[r.partition] = max(best.get(r.partition, r.point), r.point)


def test_changelog_example(spark):
    rows = [(0, 1, BASE, "Mina", 10, 1), (0, 2, BASE + dt.timedelta(seconds=1), "John", 0, 0),
            (0, 3, BASE + dt.timedelta(seconds=2), "Mina", 5, 2), (0, 4, BASE + dt.timedelta(seconds=3), "Mina", 0, 0)]
    out = totals_changelog(spark.createDataFrame(rows, SCHEMA)).orderBy("offset", F.col("op").desc()).collect()
    assert [(r.offset, r.op, r.name, r.sum_point, r.sum_xp) for r in out] == [
        (1, "+I", "Mina", 10, 1), (2, "+I", "John", 0, 0), (3, "-U", "Mina", 10, 1), (3, "+U", "Mina", 15, 3)]


def test_folding_changelog_gives_totals(spark):
    df = spark.createDataFrame(_records(2000, seed=11), SCHEMA)
    changes = totals_changelog(df, bucket_seconds=30, carry=("timestamp", "partition", "offset"))
    changes = changes.withColumn("seq", F.struct("timestamp", "partition", "offset", F.col("op") == "+U"))
    folded = current_from_changelog(changes.drop("timestamp", "partition", "offset"), order=("seq",))
    assert sorted(folded.collect()) == sorted(group_sums(df).collect())


CHANGE_SCHEMA = "seq bigint, op string, name string, sum_point bigint, sum_xp bigint"


def test_apply_changes_is_idempotent_and_ordered(spark):
    changes = spark.createDataFrame([
        (3, "+U", "a", 30, 3), (1, "+I", "a", 10, 1), (3, "-U", "a", 10, 1),
        (2, "+I", "b", 5, 5), (4, "-U", "b", 5, 5),
        (5, "+I", "c", 1, 1), (5, "+I", "c", 1, 1), (6, "??", "c", 9, 9),
    ], CHANGE_SCHEMA)
    empty = spark.createDataFrame([], cl.CURRENT_SCHEMA)
    once = cl.apply_changes(empty, changes)
    twice = cl.apply_changes(once, changes)
    assert sorted(once.collect()) == sorted(twice.collect())
    live = {r.name: (r.sum_point, r.sum_xp, r.last_seq) for r in cl.live_totals(twice).collect()}
    assert live == {"a": (30, 3, 3), "c": (1, 1, 5)}


def test_check_changes_finds_every_rule(spark):
    changes = spark.createDataFrame([
        (1, "+I", "a", 10, 1), (2, "-U", "a", 99, 1), (2, "+U", "a", 20, 2),
        (3, "+I", "a", 1, 1), (4, "+U", "a", 5, 5),
        (1, "-U", "b", 0, 0), (1, "+U", "b", 1, 1), (7, "x", "b", 1, 1),
    ], CHANGE_SCHEMA)
    got = {(r.seq, r.op, r.name, r.problem) for r in cl.check_changes(changes, bucket_width=2).collect()}
    assert got == {
        (2, "-U", "a", "stale_retract"), (3, "+I", "a", "insert_again"), (4, "+U", "a", "unpaired"),
        (1, "-U", "b", "first_not_insert"), (7, "x", "b", "op_unknown"),
    }


def test_snapshots_to_changelog(spark):
    ts = BASE
    snaps = spark.createDataFrame([
        (0, "a", 1, 1, ts), (1, "a", 1, 1, ts), (2, "a", 3, 2, ts), (2, "a", 3, 2, ts), (5, "b", 7, 7, ts),
    ], "batch_id bigint, name string, sum_point bigint, sum_xp bigint, event_time timestamp")
    got = sorted(tuple(r) for r in cl.snapshots_to_changelog(snaps, bucket_width=1).collect())
    assert got == [(0, "+I", "a", 1, 1), (2, "+U", "a", 3, 2), (2, "-U", "a", 1, 1), (5, "+I", "b", 7, 7)]


def test_null_keys_keep_their_rows(spark):
    df = spark.createDataFrame([(None, 1, BASE, 5), (None, 2, BASE, 7), ("a", 3, BASE, 1)],
                               "name string, offset bigint, timestamp timestamp, point int")
    out = running_sums(df, ["name"], time_bucket(F.col("timestamp"), 60), ["timestamp", "offset"], ["point"])
    got = sorted((r.name or "", r.offset, r.run_point) for r in out.collect())
    assert got == [("", 1, 5), ("", 2, 12), ("a", 3, 1)]


def test_ranged_running_sums_split_bursts_and_copies(spark):
    from rillet.operators.scans import ranged_running_sums

    rows = _records(2000, seed=9)
    # A burst: many rows of the hot name at one instant, and one record
    # delivered many times (identical rows).
    rows += [(1, 10_000 + i, BASE, "hot", i % 50, 1) for i in range(400)]
    rows += [(2, 20_000, BASE, "hot", 3, 3)] * 300
    df = spark.createDataFrame(rows, SCHEMA)
    out = ranged_running_sums(df, ["name"], ["timestamp", "partition", "offset"], ["point", "xp"], bucket_rows=50)
    got = out.toPandas()
    assert len(got) == len(rows)
    # Running totals per name: the last one equals the total, and each row's
    # total minus its own value is the total before it (some earlier row's).
    for name, g in got.groupby("name"):
        g = g.sort_values("run_n")
        assert list(g["run_n"]) == list(range(1, len(g) + 1))
        assert g["run_point"].iloc[-1] == g["point"].sum()
        assert (g["run_point"].diff().fillna(g["run_point"].iloc[0]) == g["point"]).all()
        keys = list(zip(g["timestamp"], g["partition"], g["offset"]))
        assert keys == sorted(keys)


def test_each_range_has_a_task_of_its_own(spark):
    from rillet.operators.scans import in_ranges, prior_value, range_count, ranged_running_sums
    from rillet.session import materialize

    def largest_task(df):
        # Stored first: a count alone would leave the scan out.
        return materialize(df).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    # Far more ranges than shuffle partitions; one name holds half of the rows, one is NULL.
    name = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 10 != 1, F.concat(F.lit("n"), F.col("id") % 7))
    df = spark.range(8000).select(name.alias("name"), "id", (F.col("id") % 3).alias("point"))
    sums = ranged_running_sums(df, ["name"], ["id"], ["point"], bucket_rows=200)
    assert largest_task(sums) < 600
    ranged = in_ranges(df, ["name"], ["id"], bucket_rows=200)
    prior = prior_value(ranged, ["name"], F.col("_range"), [F.col("id")], F.col("id"), ranges=range_count(ranged))
    assert largest_task(prior) < 600

    total, last = {}, {}
    want = []
    for r in df.orderBy("id").collect():
        n, before = total.get(r.name, (0, 0))
        total[r.name] = (n + 1, before + r.point)
        want.append((r.id, *total[r.name], last.get(r.name)))
        last[r.name] = r.id
    got = sums.select("id", "run_n", "run_point").join(prior.select("id", "prior"), "id")
    assert sorted(map(tuple, got.collect())) == want
