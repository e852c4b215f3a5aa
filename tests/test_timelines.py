"""As-of joins, sessions and waiting times against plain loops, with small ranges and a hot key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.timelines import as_of_join, earliest_from, sessions

START = dt.datetime(2026, 3, 1)


def at(seconds):
    return None if seconds is None else START + dt.timedelta(seconds=seconds)


def hot(draw):
    """A key that holds more than a third of all rows, among others and null."""
    return draw.choice(["hot", "hot", "hot", "a", "b", "A", None])


def test_as_of_join_equals_a_loop(spark):
    draw = random.Random(5)
    left = [(i, hot(draw), draw.choice([None, *range(60)]), "l") for i in range(900)]
    right = [(hot(draw), draw.choice([None, *range(60)]), draw.randint(0, 9)) for _ in range(300)]
    right = [(k, t, b, f"{k}{t}{b}") for k, t, b in right]
    right += right[:50]  # repeated rows match once
    a = spark.createDataFrame([(i, k, at(t), x) for i, k, t, x in left], "id int, name string, time timestamp, side string")
    b = spark.createDataFrame([(k, at(t), n, v) for k, t, n, v in right], "name string, stored timestamp, batch int, found string")
    got = as_of_join(a, b, ["name"], "time", "stored", ["found", "batch"], tie="batch", range_rows=40).collect()
    assert len(got) == len(left)
    for row, (_, k, t, _) in zip(sorted(got, key=lambda r: r.id), left):
        near = [(s, n, v) for key, s, n, v in right if k is not None and key == k and t is not None and s is not None and s <= t]
        want = max(near)[1:] if near else (None, None)
        assert (row.batch, row.found) == want


def test_as_of_join_spreads_a_hot_key(spark):
    from rillet.operators.scans import in_ranges

    rows = spark.range(4000).select(F.lit("hot").alias("name"), F.lit(1).alias("same"))
    largest = in_ranges(rows, ["name"], ["same"], 500).groupBy("_range").count().agg(F.max("count")).first()[0]
    assert largest < 1500


def test_as_of_join_with_empty_sides_and_clashing_columns(spark):
    a = spark.createDataFrame([("x", START, 1)], "name string, time timestamp, v int")
    b = spark.createDataFrame([], "name string, stored timestamp, w int")
    assert [tuple(r) for r in as_of_join(a, b, ["name"], "time", "stored", ["w"]).collect()] == [("x", START, 1, None)]
    assert as_of_join(a.limit(0), b, ["name"], "time", "stored", ["w"]).count() == 0
    with pytest.raises(ValueError, match="both sides"):
        as_of_join(a, b.withColumn("v", F.lit(1)), ["name"], "time", "stored", ["v"])


def test_sessions_equal_a_loop(spark):
    draw = random.Random(6)
    rows = [(hot(draw), draw.choice([None, *range(0, 40_000, 100)]), draw.randint(-5, 2**31 - 1)) for _ in range(700)]
    df = spark.createDataFrame([(k, at(t), v) for k, t, v in rows], "name string, time timestamp, v int")
    want = []
    for key in {k for k, _, _ in rows}:
        for t, v in sorted((t, v) for k, t, v in rows if k == key and t is not None):
            if want and want[-1][0] == key and t - want[-1][2] <= 600:
                want[-1][2:] = [t, want[-1][3] + 1, want[-1][4] + v]
            else:
                want.append([key, t, t, 1, v])
    got = [[r.name, r.session_start, r.session_end, r.records, r.sum_v] for r in sessions(df, ["name"], "time", 600, ["v"]).collect()]
    assert sorted(got, key=repr) == sorted(([k, at(a), at(b), n, s] for k, a, b, n, s in want), key=repr)


@pytest.mark.parametrize("pause, count", [(1800, 1), (1800.000001, 2)])
def test_a_pause_of_exactly_the_gap_does_not_split(spark, pause, count):
    df = spark.createDataFrame([("a", at(17)), ("a", at(17 + pause))], "name string, time timestamp")
    assert sessions(df, ["name"], "time", 1800, []).count() == count


def test_earliest_time_from_a_position(spark):
    draw = random.Random(7)
    records = [(draw.choice("ab"), n, draw.randint(0, 10_000)) for n in range(500) if draw.random() < 0.7]
    asked = [(i, draw.choice("abc"), draw.choice([None, *range(-5, 520)])) for i in range(200)]
    df = spark.createDataFrame([(p, n, at(t)) for p, n, t in records], "part string, offset long, time timestamp")
    asks = spark.createDataFrame(asked, "id int, part string, offset long")
    got = {r.id: r.since for r in earliest_from(df, ["part"], "offset", "time", asks, "since", width=32).collect()}
    assert len(got) == len(asked)
    for i, part, place in asked:
        times = [t for p, n, t in records if p == part and place is not None and n >= place]
        assert got[i] == (at(min(times)) if times else None)
