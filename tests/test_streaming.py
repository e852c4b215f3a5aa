"""Streams equal batches, however the input is cut, and across restarts."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.operators import records as rec
from rillet.operators.scans import in_ranges
from rillet.operators.totals import group_sums, totals_changelog
from rillet.plans.stream_queries import HOURLY_PLAYER_TOTALS_SQL, names_fan_out
from rillet.plans.tables import PLAYER_TOPIC, topic
from rillet.plans.topic_queries import score_lines_total_score
from rillet.sinks.batches import latest_per_key, read_batches
from rillet.sources.files import read_landed_files
from rillet.sources.topics import RecordFolder, read_topic_records
from rillet.streaming import jobs
from tests.compare import assert_same_rows, duck
from tests.conftest import tables_dir


def _run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None, q.exception()


def _split_topic(spark, folder, parts, start=0, redeliver=False):
    """Write the sf0.01 topic as ``parts`` files cut by offset range; with
    ``redeliver`` each later file also repeats some records of the first."""
    records = topic(spark, tables_dir("sf0.01"))
    bounds = records.agg(F.max("offset")).first()[0] + 1
    step = bounds // parts + 1
    first = records.where(F.col("offset") < step)
    for i in range(parts):
        chunk = records.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        if redeliver and i > 0:
            chunk = chunk.unionByName(first.where(F.col("offset") % 7 == i))
        chunk.coalesce(1).write.parquet(f"{folder}/part-{start + i:03d}")
    return records


def _as_flat_folder(folder):
    # The file stream source reads files directly in the folder.
    flat = folder + "-flat"
    os.makedirs(flat, exist_ok=True)
    for sub in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, sub)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, sub, f), os.path.join(flat, f"{sub}-{f}"))
    return flat


def test_stream_totals_equal_batch_and_survive_restart(spark, scratch):
    src = f"{scratch}/topic"
    records = _split_topic(spark, src, 3)
    flat = _as_flat_folder(src)
    out, ck = f"{scratch}/totals", f"{scratch}/ck"
    source = RecordFolder(flat)
    _run(jobs.player_totals(spark, source, out, f"{scratch}/rejects", ck, once=True, max_files_per_trigger=1))
    assert read_batches(spark, out).select("batch_id").distinct().count() == 3
    # Restart with one more file landed: continues, counting each file once.
    extra = records.where(F.col("topic") == PLAYER_TOPIC).limit(500)
    extra.coalesce(1).write.parquet(f"{scratch}/extra")
    for f in os.listdir(f"{scratch}/extra"):
        if f.endswith(".parquet"):
            os.link(f"{scratch}/extra/{f}", f"{flat}/zz-{f}")
    _run(jobs.player_totals(spark, source, out, f"{scratch}/rejects", ck, once=True, max_files_per_trigger=1))
    got = latest_per_key(read_batches(spark, out), ["name"]).select("name", "sum_point", "sum_xp")
    everything = read_topic_records(spark, source, [PLAYER_TOPIC])
    want = group_sums(rec.parse_lines(everything, rec.PLAYER_FIELDS))
    assert sorted(got.collect()) == sorted(want.collect())
    rejects = spark.read.parquet(f"{scratch}/rejects")
    want_rejects = rec.line_rejects(everything, keep=("topic", "partition", "offset"))
    assert rejects.count() == want_rejects.count()


def test_dedup_totals_count_redeliveries_once(spark, scratch):
    src = f"{scratch}/topic"
    _split_topic(spark, src, 3, redeliver=True)
    flat = _as_flat_folder(src)
    out = f"{scratch}/totals"
    _run(jobs.player_totals(spark, RecordFolder(flat), out, f"{scratch}/rejects", f"{scratch}/ck",
                            dedupe_positions=True, once=True, max_files_per_trigger=1))
    got = latest_per_key(read_batches(spark, out), ["name"]).select("name", "lines", "sum_point", "sum_xp")
    unique = topic(spark, tables_dir("sf0.01"), [PLAYER_TOPIC]).dropDuplicates(["partition", "offset"])
    want = group_sums(rec.parse_lines(unique, rec.PLAYER_FIELDS), count_as="lines").select(
        "name", "lines", "sum_point", "sum_xp")
    assert sorted(got.collect()) == sorted(want.collect())


def test_landing_writes_each_position_once(spark, scratch):
    src = f"{scratch}/topic"
    _split_topic(spark, src, 3, redeliver=True)
    flat = _as_flat_folder(src)
    _run([jobs.land_topic(spark, RecordFolder(flat), f"{scratch}/landed", f"{scratch}/ck", once=True,
                          max_files_per_trigger=1)])
    landed = spark.read.parquet(f"{scratch}/landed")
    assert landed.count() == landed.select("topic", "partition", "offset").distinct().count()
    assert landed.count() == topic(spark, tables_dir("sf0.01")).select("topic", "partition", "offset").distinct().count()


def test_landed_files_stream_skips_processed_files_after_restart(spark, scratch):
    # Landed files made up for the test; "bad line" is deliberately malformed.
    root = f"{scratch}/landing"
    os.makedirs(f"{root}/dt=2026-03-01")
    with open(f"{root}/dt=2026-03-01/a.csv", "w") as f:
        f.write("name,point,xp\nMina,1,2\nJohn,3,4\n")
    out, ck = f"{scratch}/totals", f"{scratch}/ck"
    _run(jobs.landed_files_totals(spark, root, out, f"{scratch}/rejects", ck, once=True))
    with open(f"{root}/dt=2026-03-01/b.csv", "w") as f:
        f.write("Mina,10,20\nbad line\n")
    _run(jobs.landed_files_totals(spark, root, out, f"{scratch}/rejects", ck, once=True))
    got = {r.name: (r.lines, r.sum_point, r.sum_xp) for r in latest_per_key(read_batches(spark, out), ["name"]).collect()}
    assert got == {"Mina": (2, 11, 22), "John": (1, 3, 4)}
    rejects = {(r.file_path, r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {("dt=2026-03-01/a.csv", 1, "not_integer"), ("dt=2026-03-01/b.csv", 2, "too_few_fields")}


def test_landed_files_totals_keep_state_per_core(spark, scratch):
    # Landed files made up for the test.
    root, ck, setting = f"{scratch}/landing", f"{scratch}/ck", "spark.sql.shuffle.partitions"
    os.makedirs(root)
    for i in range(2):
        with open(f"{root}/{i}.csv", "w") as f:
            f.write(f"Mina,{i},2\nplayer {i},3,4\n")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "40")
    try:
        _run(jobs.landed_files_totals(spark, root, f"{scratch}/totals", f"{scratch}/rejects", ck, once=True, max_files_per_trigger=1))
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    parts = [p for p in os.listdir(f"{ck}/totals/state/0") if p.isdigit()]
    assert len(parts) == max(8, spark.sparkContext.defaultParallelism)
    got = {r.name: (r.lines, r.sum_point) for r in latest_per_key(read_batches(spark, f"{scratch}/totals"), ["name"]).collect()}
    assert got == {"Mina": (2, 1), "player 0": (1, 3), "player 1": (1, 3)}


def test_landed_files_keep_line_numbers(spark, scratch):
    root = f"{scratch}/landing"
    os.makedirs(f"{root}/x")
    with open(f"{root}/x/f.csv", "w") as f:
        f.write("a,1,2\n\nb,3,4")
    rows = read_landed_files(spark, root).orderBy("line_no").collect()
    assert [(r.file_path, r.line_no, r.value) for r in rows] == [("x/f.csv", 1, "a,1,2"), ("x/f.csv", 2, ""),
                                                                 ("x/f.csv", 3, "b,3,4")]


def test_topic_tail_starts_after_latest_offset(spark, scratch):
    folder = f"{scratch}/topic"
    records = topic(spark, tables_dir("sf0.001"), [PLAYER_TOPIC])
    records.where(F.col("offset") < 100).coalesce(1).write.parquet(f"{folder}/a")
    flat = _as_flat_folder(folder)
    q = jobs.topic_values_to_text(spark, RecordFolder(flat), PLAYER_TOPIC, f"{scratch}/text", f"{scratch}/ck",
                                  starting="latest")
    q.processAllAvailable()
    later = records.where(F.col("offset") >= 100)
    later.coalesce(1).write.parquet(f"{scratch}/b")
    for f in os.listdir(f"{scratch}/b"):
        if f.endswith(".parquet"):
            os.link(f"{scratch}/b/{f}", f"{flat}/b-{f}")
    q.processAllAvailable()
    q.stop()
    printed = spark.read.text(f"{scratch}/text").count()
    assert printed == later.where(F.col("value").isNotNull()).count()


def test_landing_after_restart_writes_no_position_twice(spark, scratch):
    records = topic(spark, tables_dir("sf0.001"))
    flat = f"{scratch}/flat"
    os.makedirs(flat)

    def land_file(df, label):
        df.coalesce(1).write.parquet(f"{scratch}/{label}")
        for f in os.listdir(f"{scratch}/{label}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/{label}/{f}", f"{flat}/{label}-{f}")

    land_file(records.where(F.col("offset") < 50), "a")
    out, ck = f"{scratch}/landed", f"{scratch}/ck"
    _run([jobs.land_topic(spark, RecordFolder(flat), out, ck, once=True)])
    # After the stop, a file arrives that repeats earlier positions and adds new ones.
    land_file(records.where(F.col("offset") < 80), "b")
    _run([jobs.land_topic(spark, RecordFolder(flat), out, ck, once=True)])
    landed = spark.read.parquet(out)
    want = records.where(F.col("offset") < 80).select("topic", "partition", "offset").distinct()
    assert landed.count() == want.count()
    assert landed.select("topic", "partition", "offset").subtract(want).count() == 0


def test_json_messages_decode_to_the_parsed_lines(spark):
    from rillet.plans.stream_queries import player_lines_json_to_topic

    folder = tables_dir("sf0.001")
    published = player_lines_json_to_topic(spark, folder)
    decoded = published.select(
        F.col("key").cast("string").alias("key"),
        F.from_json("value", "name string, point int, xp int").alias("m"),
    )
    assert decoded.where(F.col("key") != F.col("m.name")).count() == 0
    want = rec.parse_lines(topic(spark, folder, [PLAYER_TOPIC]), rec.PLAYER_FIELDS)
    assert sorted(decoded.select("m.*").collect()) == sorted(want.collect())


def _lines(spark, path, rows):
    """Player lines made up for a test, as topic records."""
    frame = spark.createDataFrame(rows, "offset long, value string")
    frame.selectExpr("cast(null as binary) as key", "cast(value as binary) as value", "'player-lines' as topic", "0 as partition",
                     "offset", "timestamp'2026-03-01' as timestamp", "0 as timestampType").coalesce(1).write.mode("append").parquet(path)


def test_a_new_checkpoint_on_old_totals_is_refused(spark, scratch):
    src, out = f"{scratch}/topic", f"{scratch}/totals"
    _lines(spark, src, [(0, "Mina,1,2")])
    _run(jobs.player_totals(spark, RecordFolder(src), out, f"{scratch}/rejects", f"{scratch}/ck", once=True))
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.player_totals(spark, RecordFolder(src), out, f"{scratch}/rejects2", f"{scratch}/ck2", once=True)
    _lines(spark, src, [(1, "Mina,10,20")])
    _run(jobs.player_totals(spark, RecordFolder(src), out, f"{scratch}/rejects", f"{scratch}/ck", once=True))
    assert [(r.sum_point, r.sum_xp) for r in latest_per_key(read_batches(spark, out), ["name"]).collect()] == [(11, 22)]


def test_records_that_arrive_while_a_latest_reader_is_stopped_are_read(spark, scratch):
    src, out = f"{scratch}/topic", f"{scratch}/text"
    _lines(spark, src, [(0, "before")])

    def run():
        _run([jobs.topic_values_to_text(spark, RecordFolder(src), "player-lines", out, f"{scratch}/ck", starting="latest", once=True)])

    run()
    _lines(spark, src, [(1, "meanwhile")])
    run()
    assert [r.value for r in spark.read.text(out).collect()] == ["meanwhile"]


def test_totals_of_empty_input_are_empty(spark):
    empty = spark.createDataFrame([], "name string, point int, xp int")
    assert group_sums(empty).count() == 0


def test_changelog_spreads_a_hot_name_and_goes_on_from_stored_totals(spark):
    # Half of the records are of one name; "b" has stored totals of zero and "c" has none.
    rows = [(0, i, i // 50, "a" if i % 2 else "b" if i % 4 else "c", i % 3, i % 5) for i in range(2000)]
    lines = spark.createDataFrame(rows, "partition int, offset bigint, t int, name string, point int, xp int").withColumn(
        "timestamp", F.timestamp_seconds("t")).drop("t")
    start = spark.createDataFrame([("a", 100, 7), ("b", 0, 0)], jobs.TOTALS_SCHEMA)
    got = totals_changelog(lines, start=start)
    want, totals = [], {"a": (100, 7), "b": (0, 0)}
    for part, offset, _, name, point, xp in rows:
        before = totals.get(name)
        after = totals[name] = ((before or (0, 0))[0] + point, (before or (0, 0))[1] + xp)
        if before is None:
            want.append((part, offset, "+I", name, *after))
        elif point or xp:
            want += [(part, offset, "-U", name, *before), (part, offset, "+U", name, *after)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    ranges = in_ranges(lines, ["name"], ["timestamp", "offset"], bucket_rows=200)
    assert ranges.where("name = 'a'").select("_range").distinct().count() >= 4
    assert ranges.groupBy("_range").count().agg(F.max("count")).first()[0] < 600


def test_hourly_totals_take_records_of_any_age(spark, scratch):
    src = f"{scratch}/topic"
    _split_topic(spark, src, 3)
    source = RecordFolder(_as_flat_folder(src))
    out = f"{scratch}/totals"
    _run(jobs.player_totals(spark, source, out, f"{scratch}/rejects", f"{scratch}/ck", once=True, max_files_per_trigger=1, hourly=True))
    got = latest_per_key(read_batches(spark, out), ["name", "hour"]).select("name", "hour", "lines", "sum_point", "sum_xp")
    assert_same_rows(got, duck(tables_dir("sf0.01"), HOURLY_PLAYER_TOTALS_SQL))


def test_fail_fast_totals_stop_at_an_invalid_line(spark, scratch):
    # "bad line" is made up to be invalid.
    records = spark.createDataFrame([(b"a,1,2", 0), (b"bad line", 1)], "value binary, offset bigint").selectExpr(
        "cast(null as binary) as key", "value", f"'{PLAYER_TOPIC}' as topic", "0 as partition", "offset",
        "timestamp_seconds(offset) as timestamp", "0 as timestampType")
    records.coalesce(1).write.parquet(f"{scratch}/topic")
    _, totals = jobs.player_totals(spark, RecordFolder(f"{scratch}/topic"), f"{scratch}/totals", f"{scratch}/rejects",
                                   f"{scratch}/ck", once=True, fail_fast=True)
    with pytest.raises(Exception, match="bad line"):
        totals.awaitTermination()
