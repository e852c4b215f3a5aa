"""Stored daily summaries against exact answers; paced streams and their end."""

import datetime as dt
import random
import time

from pyspark.sql import functions as F

from rillet.operators.summaries import merge_days, rolling_activity, summarize_days
from rillet.plans import stream_queries
from rillet.plans.topic_queries import player_lines
from tests.conftest import tables_dir


def _check(rows, got):
    """``rows`` are (day, name, point); every estimate must be near the exact answer."""
    assert sorted(r.day for r in got) == sorted({day for day, _, _ in rows})
    for r in got:
        for span, found in ((1, r.active_1), (7, r.active_7), (28, r.active_28)):
            exact = len({n for d, n, _ in rows if 0 <= (r.day - d).days < span})
            assert abs(found - exact) <= 0.05 * exact, (r.day, span, found, exact)
        points = [p for d, _, p in rows if 0 <= (r.day - d).days < 28]
        assert sum(p < r.median_point for p in points) <= 0.51 * len(points)
        assert sum(p > r.median_point for p in points) <= 0.51 * len(points)


def test_summaries_of_parts_merge_into_exact_ranges(spark):
    draw = random.Random(5)
    first = dt.date(2026, 1, 1)
    # Some days have no records, and one name is empty.
    days = [first + dt.timedelta(days=d) for d in (0, 1, 2, 9, 10, 30, 45)]
    rows = [(draw.choice(days), "" if i % 50 == 0 else f"n{draw.randrange(3000)}", int(draw.gauss(0, 500))) for i in range(20_000)]
    lines = spark.createDataFrame(rows, "day date, name string, point int").withColumn("timestamp", F.col("day").cast("timestamp"))
    parts = [summarize_days(lines.where(F.abs(F.hash("name", "point")) % 3 == i)) for i in range(3)]
    stored = merge_days(parts[0].union(parts[1]).union(parts[2]))
    assert stored.count() == len(days)
    _check(rows, rolling_activity(stored).collect())


def test_a_day_of_one_empty_name_counts_it(spark):
    line = spark.createDataFrame([("", 3)], "name string, point int").withColumn("timestamp", F.lit("2026-01-01").cast("timestamp"))
    assert [tuple(r)[1:] for r in rolling_activity(summarize_days(line)).collect()] == [(1.0, 1.0, 1.0, 3.0)]
    assert rolling_activity(summarize_days(line.limit(0))).count() == 0


def test_rolling_players_of_the_topic(spark):
    for scale in ("sf0.01", "odd"):
        lines = player_lines(spark, tables_dir(scale)).select(F.to_date("timestamp"), "name", "point").collect()
        _check([tuple(r) for r in lines], stream_queries.rolling_active_players(spark, tables_dir(scale)).collect())
