"""Seen positions as ranges: against a plain set, and their state across micro-batches and restarts."""

import random

import numpy as np
from pyspark.sql import functions as F

from rillet.sources.topics import RecordFolder, read_topic_records
from rillet.streaming import positions


def test_ranges_equal_a_set():
    draw = random.Random(8)
    for _ in range(300):
        seen, starts, ends = set(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _ in range(draw.randint(1, 6)):
            offsets = np.array([draw.randint(-3, 40) for _ in range(draw.randint(1, 25))])
            new = positions.unseen(offsets, starts, ends)
            want = []
            for offset in offsets.tolist():
                want.append(offset not in seen)
                seen.add(offset)
            assert new.tolist() == want
            if new.any():
                starts, ends = positions.with_offsets(offsets[new], starts, ends)
            held = [n for a, b in zip(starts, ends) for n in range(a, b + 1)]
            assert held == sorted(seen)
            assert (starts[1:] > ends[:-1] + 1).all()


def write(spark, folder, offsets, name):
    """Records made up for the test, in one file."""
    rows = [(None, f"v{o}".encode(), "t", o % 2, o, 0) for o in offsets]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestampType int")
    df = df.withColumn("timestamp", F.lit("2026-03-01 00:00:00.123456").cast("timestamp"))
    df.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType").coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def drain(spark, folder, scratch):
    records = read_topic_records(spark, RecordFolder(f"{folder}/*"), ["t"], streaming=True, max_files_per_trigger=1)
    query = positions.first_deliveries(records).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    return query


def test_late_first_deliveries_count_and_state_follows_the_gaps(spark, scratch, monkeypatch):
    folder = f"{scratch}/topic"
    write(spark, folder, [*range(200, 3000), *range(200, 300)], "a")
    write(spark, folder, [*range(100, 2500)], "b")
    drain(spark, folder, scratch)
    # A restart, repeats of both files, and offsets that were skipped at first.
    write(spark, folder, [*range(0, 3100)], "c")
    drain(spark, folder, scratch)
    got = spark.read.parquet(f"{scratch}/out")
    assert sorted(r.offset for r in got.select("offset").collect()) == list(range(3100))
    row = got.where("offset = 7").first()
    assert (row.key, bytes(row.value), row.timestamp.microsecond) == (None, b"v7", 123456)
    state = spark.read.format("statestore").load(f"{scratch}/ck")
    assert state.count() == 2  # one row for each partition, not for each record
