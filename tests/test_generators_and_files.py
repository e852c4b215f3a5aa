"""Seeded generators and landed-file reports."""

import datetime as dt

from pyspark.sql import functions as F

from rillet.operators import files as landed
from rillet.operators import records as rec
from tests.conftest import tables_dir


def _pool(spark):
    return spark.read.parquet(f"{tables_dir('sf0.001')}/name_pool.parquet")


def test_fan_out_counts(spark):
    names = spark.range(20_000).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("n").alias("name"))
    out = rec.fan_out_seeded(names, ["partition", "offset"], 42)
    per = out.groupBy("offset").count()
    dist = {r[0]: r[1] / 20_000 for r in per.groupBy("count").count().collect()}
    assert set(dist) == {1, 2, 3, 4, 5} and all(abs(v - 0.2) < 0.02 for v in dist.values())
    lo_p, hi_p, lo_x, hi_x = out.agg(F.min("point"), F.max("point"), F.min("xp"), F.max("xp")).first()
    assert 0 <= lo_p and hi_p <= 999 and 0 <= lo_x and hi_x <= 99


def test_levels_fan_out_without_cap(spark):
    df = spark.createDataFrame([("a", 1, 90_000), ("b", 1, 24), ("c", 1, -50)], "name string, point int, xp int")
    out = rec.fan_out_levels(df)
    assert out.count() == 3600 and out.agg(F.max("level")).first()[0] == 3600


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_copied_files_pairs_each_copy_with_its_original(spark):
    # Made-up landed files: c and d copy a; e has a's lines in another order.
    rows = []
    for path, minutes, lines in [("a", 0, ["x", "y"]), ("c", 5, ["x", "y"]), ("d", 9, ["x", "y"]),
                                 ("e", 1, ["y", "x"]), ("f", 2, ["x"])]:
        for i, v in enumerate(lines, 1):
            rows.append((path, T0 + dt.timedelta(minutes=minutes), i, v))
    df = spark.createDataFrame(rows, "file_path string, file_modified timestamp, line_no int, value string")
    got = sorted(tuple(r) for r in landed.copied_files(df).collect())
    assert got == [("c", "a", 2, 300_000_000), ("d", "a", 2, 540_000_000)]


def test_late_files_skip_invalid_dates(spark):
    rows = [("p/dt=2026-03-01/a.csv", T0 + dt.timedelta(days=2), 1, "v"),
            ("p/dt=2026-02-30/b.csv", T0 + dt.timedelta(days=9), 1, "v"),
            ("p/nodate/c.csv", T0, 1, "v"),
            ("p/dt=2026-03-01/d.csv", T0 + dt.timedelta(hours=23), 1, "v")]
    df = spark.createDataFrame(rows, "file_path string, file_modified timestamp, line_no int, value string")
    got = [(r.file_path, r.days_late, r.lines) for r in landed.late_files(df).collect()]
    assert got == [("p/dt=2026-03-01/a.csv", 2, 1)]


def test_partials_of_later_files_merge_to_direct_totals(spark, scratch):
    from rillet.operators.totals import group_sums, merge_partials, partial_totals

    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/line_files.parquet")
    parsed = rec.parse_lines(lines, keep=("file_path",))
    first = parsed.where(F.col("file_path") < "landing/player-lines/dt=2026-03-15")
    later = parsed.where(F.col("file_path") >= "landing/player-lines/dt=2026-03-15")
    path = f"{scratch}/partials"
    partial_totals(first, ["file_path"]).write.parquet(path)
    partial_totals(later, ["file_path"]).write.mode("append").parquet(path)
    merged = merge_partials(spark.read.parquet(path), "file_path")
    direct = group_sums(parsed, count_as="lines").join(
        parsed.groupBy("name").agg(F.count_distinct("file_path").alias("files")), "name")
    assert sorted(merged.select("name", "sum_point", "sum_xp", "lines", "files").collect()) == \
        sorted(direct.select("name", "sum_point", "sum_xp", "lines", "files").collect())
