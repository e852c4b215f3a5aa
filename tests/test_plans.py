"""Physical plans keep work in the JVM, shuffle only where needed and push
filters and column pruning into the scan."""

import re

from rillet.operators import records as rec
from rillet.operators.totals import group_sums
from rillet.plans import topic_queries as tq
from rillet.plans.tables import PLAYER_TOPIC, topic
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_record_transforms_have_no_shuffle_and_no_python(spark):
    records = topic(spark, tables_dir("sf0.001"), [PLAYER_TOPIC])
    parsed = rec.parse_lines(records, keep=("partition", "offset"))
    for df in (
        parsed,
        rec.encode_csv(parsed, ["name", "point", "xp"]),
        rec.encode_json(parsed, ["name", "point", "xp"]),
        rec.to_tuple(parsed),
        rec.select_alias(parsed, {"name": "player"}),
        rec.multiply(parsed, "point", "xp", "total"),
        rec.fan_out_seeded(parsed, ["partition", "offset"], 1),
        rec.add_processing_time(parsed),
    ):
        plan = plan_of(df)
        assert "Exchange" not in plan, plan
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_totals_shuffle_once_after_a_partial_aggregate(spark):
    parsed = rec.parse_lines(topic(spark, tables_dir("sf0.001"), [PLAYER_TOPIC]))
    plan = plan_of(group_sums(parsed))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_topic_filter_and_columns_reach_the_scan(spark):
    df = tq.total_score_per_name(spark, tables_dir("sf0.001"))
    plan = plan_of(df)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,player-lines\)", plan), plan
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "key" not in schema and "timestamp" not in schema


def test_name_normalization_runs_after_counting_names(spark):
    plan = tq.name_variants(spark, tables_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    python_at = plan.find("ArrowEvalPython")
    assert python_at != -1
    # The Python step sits above the per-name aggregate, not on raw lines.
    assert "HashAggregate" in plan[python_at:]


def test_sizing_scales_with_input():
    from rillet.session import sizing_for

    assert sizing_for(10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
    assert sizing_for(100 * 1024**4)["spark.sql.shuffle.partitions"] == "409600"
    assert sizing_for(1024**4)["spark.sql.shuffle.partitions"] == "4096"


def test_enrich_leaves_the_join_to_sparks_limit_in_bytes(spark):
    from rillet.operators.joins import enrich

    facts = spark.range(1000).selectExpr("id % 10 AS k", "id")
    dim = spark.range(10).selectExpr("id AS k", "id * 2 AS v")
    assert "BroadcastHashJoin" in plan_of(enrich(facts, dim, ["k"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_of(enrich(facts, dim, ["k"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_strict_parse_stops_at_an_invalid_line(spark, scratch):
    """Lines made up for the test; one is deliberately malformed."""
    import pytest

    from rillet.plans.stream_queries import player_totals_job
    from rillet.plans.topic_queries import parse_player_lines

    for name, lines in (("good", ["Mina,1,2", "John,3,4,more"]), ("bad", ["Mina,1,2", "John,x,4"])):
        rows = [(None, line.encode(), "player-lines", 0, i, None, 0) for i, line in enumerate(lines)]
        schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/topic_records.parquet")
    found = parse_player_lines(spark, f"{scratch}/good", f"{scratch}/a", fail_fast=True)
    assert sorted((r.offset, r.name, r.point, r.xp) for r in found.collect()) == [(0, "Mina", 1, 2), (1, "John", 3, 4)]
    totals = player_totals_job(spark, f"{scratch}/good")  # as a stream, from a folder of files
    assert sorted((r.name, r.sum_point) for r in totals.collect()) == [("John", 3), ("Mina", 1)]
    with pytest.raises(Exception, match="John,x,4"):
        parse_player_lines(spark, f"{scratch}/bad", f"{scratch}/b", fail_fast=True)
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/b/lines")
