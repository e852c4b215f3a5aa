"""Tables that change as a whole: stops, races and repeats; files loaded all or nothing or in splits."""

import os
import threading

import pytest
from pyspark.sql import functions as F

from rillet.operators.changelogs import recent_and_latest
from rillet.operators.records import parse_with_status
from rillet.sources.files import numbered_lines

LINES = "file_path string, line_no int, value string"


def numbers(spark, *values):
    return {"t": spark.createDataFrame([(v,) for v in values], "v int")}


def held(tables):
    return sorted(r.v for r in tables.read("t", "v int").collect())


def test_compacting_snapshots_again_changes_nothing(spark):
    rows = [(b, n, b * 10, 0, f"2026-03-{b + 1:02d} 00:00:00") for b in range(20) for n in ("a", "b") if b % 3 or n == "a"]
    df = spark.createDataFrame(rows + rows[:5], "batch_id long, name string, sum_point long, sum_xp long, t string")
    df = df.select("batch_id", "name", "sum_point", "sum_xp", F.col("t").cast("timestamp").alias("event_time"))
    once = recent_and_latest(df, 7)
    got = sorted((r.batch_id, r.name) for r in once.collect())
    assert got == sorted([(b, n) for b, n, *_ in rows if b >= 12] + [(11, "a"), (11, "b")])
    assert sorted(recent_and_latest(once, 7).collect()) == sorted(once.collect())
    assert recent_and_latest(df.limit(0), 7).count() == 0


def test_parsed_lines_get_numbers_too(spark, scratch):
    # A landed file made up for the test.
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("Mina,1,2\nbad line\nJohn,3,4\n")
    lines = spark.read.text(f"{scratch}/a.csv").select(
        F.lit("a.csv").alias("file_path"), F.lit(None).cast("timestamp").alias("file_modified"), F.lit(0).alias("split"), "value")
    parsed = parse_with_status(lines, keep=("file_path", "file_modified", "split"))
    got = sorted((r.line_no, r.status, r.name, r.raw) for r in numbered_lines(parsed).collect())
    assert got == [(1, "parsed", "Mina", None), (2, "rejected", None, "bad line"), (3, "parsed", "John", None)]


@pytest.fixture()
def small_splits(spark):
    """Splits of a few kilobytes, so that small files span several tasks."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    for key, value in old.items():
        spark.conf.set(key, value)
