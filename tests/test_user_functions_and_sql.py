"""User-function operators and SQL over tables and streams."""

import pandas as pd
import pytest

from rillet.operators import records as rec
from rillet.operators.totals import group_sums
from rillet.operators.user_functions import flat_map_batches, map_batches, register_row_generator
from rillet.plans.file_queries import sql_totals, xp_levels_of


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(
        [("f", 1, "a", 10, 60), ("f", 2, "b", 5, 24), ("g", 1, "a", 1, -30), ("g", 2, "c", 2, 75)],
        "file_path string, line_no int, name string, point int, xp int",
    )


def test_map_batches_keeps_rows(spark, lines):
    out = map_batches(lines, lambda b: b.assign(point=b["point"] * 2), "file_path string, line_no int, name string, point int, xp int")
    assert sorted(r.point for r in out.collect()) == [2, 4, 10, 20]


def test_map_batches_rejects_row_count_change(spark, lines):
    out = map_batches(lines.coalesce(1), lambda b: b.head(1), "file_path string, line_no int, name string, point int, xp int")
    with pytest.raises(Exception):
        out.collect()


def test_fan_out_function_matches_builtin_levels(spark, lines):
    via_python = flat_map_batches(lines, xp_levels_of, "file_path string, line_no int, name string, point int, level int")
    via_sql = rec.fan_out_levels(lines).select("file_path", "line_no", "name", "point", "level")
    assert sorted(via_python.collect()) == sorted(via_sql.collect())


def test_fan_out_frames_stay_small():
    """Lines made up for the test, one with a very large xp."""
    batch = pd.DataFrame({"file_path": "f", "line_no": [1, 2, 3, 4], "name": list("abcd"), "point": 1, "xp": [50, 10, 25 * 1000, 75]})
    frames = list(xp_levels_of(batch, most=64))
    assert max(map(len, frames)) == 64
    rows = pd.concat(frames)
    assert list(zip(rows["name"], rows["level"])) == [(n, k + 1) for n, levels in (("a", 2), ("c", 1000), ("d", 3)) for k in range(levels)]


def test_row_generator_in_sql(spark, lines):
    def levels(xp):
        for k in range(1, max(xp // 25, 0) + 1):
            yield (k,)

    register_row_generator(spark, "xp_levels", levels, "level int")
    lines.createOrReplaceTempView("lines_for_udtf")
    out = spark.sql("SELECT l.file_path, l.line_no, t.level FROM lines_for_udtf l, LATERAL xp_levels(l.xp) t")
    assert sorted(tuple(r) for r in out.collect()) == [("f", 1, 1), ("f", 1, 2), ("g", 2, 1), ("g", 2, 2), ("g", 2, 3)]


def test_sql_totals_on_a_stream_equal_the_table(spark, scratch):
    # Lines made up for the test; the last one is deliberately malformed.
    rows = [(f"n{i % 7},{i},{i % 13}",) for i in range(500)] + [("bad line",)]
    src = f"{scratch}/lines"
    for k in range(3):
        spark.createDataFrame(rows[k::3], "value string").coalesce(1).write.parquet(f"{src}/p{k}")
    batch = sql_totals(spark, rec.parse_lines(spark.read.parquet(f"{src}/p*")), view="lines_batch")
    stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(f"{src}/p*")
    totals = sql_totals(spark, rec.parse_lines(stream), view="lines_stream")
    q = totals.writeStream.outputMode("complete").format("memory").queryName("sql_totals_out").start()
    q.processAllAvailable()
    q.stop()
    assert sorted(spark.table("sql_totals_out").collect()) == sorted(batch.collect())
    direct = group_sums(rec.parse_lines(spark.read.parquet(f"{src}/p*")))
    assert sorted(batch.collect()) == sorted(direct.collect())
