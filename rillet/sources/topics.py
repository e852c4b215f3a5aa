"""Message-topic records, from a Kafka cluster or from a folder of records.

Both forms yield Spark's Kafka record schema (key, value, topic, partition,
offset, timestamp, timestampType), so every operator downstream works the same
on either.  A *record folder* holds Parquet files in that schema; it is what a
landing job writes, and it can be replayed as a batch table or as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TOPIC_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]


@dataclass(frozen=True)
class KafkaTopics:
    """Connection to a Kafka cluster.

    ``group_id`` becomes Spark's ``groupIdPrefix``; offsets themselves live in
    the streaming checkpoint.  ``options`` passes any further ``kafka.*`` or
    source option through unchanged (``kafka.group.id`` included).
    """

    bootstrap_servers: str
    group_id: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Sequence[str], starting: str) -> dict[str, str]:
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": ",".join(topics),
            "startingOffsets": starting,
        }
        if self.group_id:
            opts["groupIdPrefix"] = self.group_id
        opts.update(self.options)
        return opts


@dataclass(frozen=True)
class RecordFolder:
    """A folder of Parquet files in the topic record schema.

    ``glob`` restricts the files taken from the folder (for example a single
    table file among others).
    """

    path: str
    glob: str | None = None


TopicSource = KafkaTopics | RecordFolder


def read_topic_records(
    spark: SparkSession,
    source: TopicSource,
    topics: Sequence[str] | None = None,
    streaming: bool = False,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    start_offsets: str | None = None,
) -> DataFrame:
    """Records of ``topics`` (all topics when None), as a table or a stream.

    The topic filter is a plain predicate on ``topic`` and reaches the Parquet
    scan as a pushed filter (and prunes directories when the folder is
    partitioned by topic).  ``starting`` is ``earliest`` or ``latest``; for a
    record folder, ``latest`` skips every offset present when the query
    starts, per topic and partition.  ``start_offsets`` is a folder beside the
    checkpoint that keeps those offsets, so a restarted query reads what
    arrived while it was stopped.
    """
    if isinstance(source, KafkaTopics):
        if not topics:
            raise ValueError("a Kafka source needs the topics to subscribe to")
        reader = spark.readStream if streaming else spark.read
        # A batch read covers the whole retained topic.
        opts = source.reader_options(topics, starting if streaming else "earliest")
        if streaming and max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return reader.format("kafka").options(**opts).load().select(*RECORD_COLUMNS)

    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(TOPIC_RECORD_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(source.path).select(*RECORD_COLUMNS)
    if topics:
        records = records.where(F.col("topic").isin(list(topics)))
    if starting == "latest":
        records = _after_latest(spark, source, topics, records, start_offsets)
    return records


def _after_latest(spark, source: RecordFolder, topics, records: DataFrame, kept: str | None) -> DataFrame:
    """Keep records past the highest offset present per topic and partition
    when the query is first defined.

    The start offsets are computed once and stored, in ``kept`` if given, so
    later micro-batches and restarts compare against the same offsets.  The table has one row
    per topic partition, so broadcasting it is bounded by the partition
    count, not by the data.
    """
    from rillet.session import new_work_dir
    from rillet.sinks.batches import is_committed

    kept = kept or new_work_dir(spark, "start-offsets")
    if not is_committed(spark, kept):
        present = read_topic_records(spark, source, topics)
        present.groupBy("topic", "partition").agg(F.max("offset").alias("_start")).write.mode("append").parquet(kept)
    latest = spark.read.schema("topic string, partition int, _start bigint").parquet(kept)
    joined = records.join(F.broadcast(latest), ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") > F.col("_start"))).select(
        *RECORD_COLUMNS
    )
