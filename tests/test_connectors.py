"""Database, topic-folder and text connectors (embedded Derby, no server)."""

import pytest
from pyspark.sql import functions as F
from rillet.sinks import topics as topic_sink
from rillet.sinks.batches import latest_per_key, read_batches, write_batch
from rillet.sources.topics import KafkaTopics, RecordFolder


def test_topic_folder_publish_and_latest_per_key(spark, scratch):
    folder = RecordFolder(f"{scratch}/topic")
    for batch_id, total in enumerate([1, 5]):
        msgs = spark.createDataFrame([("k", f'{{"t":{total}}}')], "key string, value string")
        topic_sink.write_folder_batch(topic_sink.as_messages(msgs, "t", "key", "value"), folder, "totals", batch_id)
    # A batch that runs again adds nothing.
    msgs = spark.createDataFrame([("k", '{"t":5}')], "key string, value string")
    topic_sink.write_folder_batch(topic_sink.as_messages(msgs, "t", "key", "value"), folder, "totals", 1)
    records = topic_sink.read_folder_topic(spark, folder)
    assert records.count() == 2
    latest = topic_sink.latest_message_per_key(records).first()
    assert bytes(latest.value) == b'{"t":5}'


def test_kafka_options_pass_through():
    opts = KafkaTopics("h:9092", group_id="g", options={"kafka.group.id": "x"}).reader_options(["a", "b"], "latest")
    assert opts == {"kafka.bootstrap.servers": "h:9092", "subscribe": "a,b", "startingOffsets": "latest",
                    "groupIdPrefix": "g", "kafka.group.id": "x"}


def test_batch_publishes_to_one_folder_all_arrive(spark, scratch):
    folder = RecordFolder(f"{scratch}/topic")
    for topic, value in (("a", "1"), ("b", "2"), ("b", "3")):
        topic_sink.publish(spark.createDataFrame([("k", value)], "key string, value string"), folder, topic)
    got = [(r.topic, bytes(r.value)) for r in topic_sink.read_folder_topic(spark, folder).collect()]
    assert sorted(got) == [("a", b"1"), ("b", b"2"), ("b", b"3")]
    latest = {r.topic: bytes(r.value) for r in topic_sink.latest_message_per_key(topic_sink.read_folder_topic(spark, folder)).collect()}
    assert latest == {"a": b"1", "b": b"3"}


def test_streams_and_batches_share_a_folder_without_losing_messages(spark, scratch):
    """Two streams, restarted once, and two batch publishes to one topic; messages are made up for the test."""
    from rillet.streaming.jobs import land_topic

    folder, sent = RecordFolder(f"{scratch}/topic"), []

    def send(label, of, until):
        for i in range(len([m for m in sent if m[0] == label]), until):
            value = f"{label}-{i}"
            spark.createDataFrame([("same", value), (None, value)], of.schema_text).coalesce(1).write.mode("append").parquet(of.path)
            sent.append((label, value))

    class Source:
        def __init__(self, label):
            self.path, self.schema_text = f"{scratch}/{label}", "key string, value string"

    sources = {label: Source(label) for label in ("a", "b")}
    for until in (2, 4):
        for label, source in sources.items():
            send(label, source, until)
        running = [
            topic_sink.publish(spark.readStream.schema(s.schema_text).option("maxFilesPerTrigger", 1).parquet(s.path), folder, "t", f"{scratch}/ck-{label}")
            for label, s in sources.items()
        ]
        for query in running:
            query.processAllAvailable()
            query.stop()
        last = f"batch-{until}"
        topic_sink.publish(spark.createDataFrame([("same", last), (None, last)], "key string, value string"), folder, "t")
        sent.append(("batch", last))
    records = topic_sink.read_folder_topic(spark, folder)
    want = sorted(value for _, value in sent for _ in range(2))
    assert sorted(bytes(r.value).decode() for r in records.collect()) == want
    places = sorted((r.partition, r.offset) for r in records.collect())
    assert len(set(places)) == len(places)
    ends = records.groupBy("partition").agg(F.max("offset").alias("end"), F.count("*").alias("n")).collect()
    assert all(r.end == r.n - 1 for r in ends)  # offsets go on without gaps
    assert bytes(topic_sink.latest_message_per_key(records).first().value) == b"batch-4"
    land_topic(spark, folder, f"{scratch}/landed", f"{scratch}/ck", once=True).awaitTermination()
    assert sorted(bytes(r.value).decode() for r in spark.read.parquet(f"{scratch}/landed").collect()) == want


def test_batch_keyed_table_replaces_a_batch(spark, scratch):
    path = f"{scratch}/snap"
    df = spark.createDataFrame([("a", 1)], "name string, total bigint")
    write_batch(df, path, 0)
    write_batch(df.withColumn("total", F.lit(2).cast("bigint")), path, 1)
    write_batch(df.withColumn("total", F.lit(3).cast("bigint")), path, 1)
    stored = read_batches(spark, path)
    assert sorted((r.batch_id, r.total) for r in stored.collect()) == [(0, 1), (1, 3)]
    assert latest_per_key(stored, ["name"]).first().total == 3


def test_kafka_source_needs_topics(spark):
    from rillet.sources.topics import read_topic_records

    with pytest.raises(ValueError):
        read_topic_records(spark, KafkaTopics("h:9092"), None)
