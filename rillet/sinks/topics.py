"""Publishing (key, value) messages to a topic.

The target is a Kafka cluster (:class:`rillet.sources.topics.KafkaTopics`)
or a record folder.  A record folder receives rows in the topic record
schema and keeps what a broker promises: every message of a topic has a position
of its own, messages of one key share a partition, and offsets go on from
publish to publish, whoever publishes.  Each publisher writes to a sub-folder of
its own.  A micro-batch that runs again after a restart adds nothing.
"""

from __future__ import annotations

import threading
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.scans import running_sums
from rillet.session import materialize
from rillet.sinks.batches import has_batch, write_batch
from rillet.sinks.versions import Versions
from rillet.sources.topics import RECORD_COLUMNS, KafkaTopics, RecordFolder, read_topic_records

# Partitions of a topic held in a record folder.
FOLDER_PARTITIONS = 8
# Publishes of this process reserve offsets one at a time.
RESERVING = threading.Lock()


def as_messages(df: DataFrame, topic: str, key: str | None, value: str) -> DataFrame:
    """(topic, key binary, value binary) columns of the messages to send."""
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    return df.select(F.lit(topic).alias("topic"), key_col.alias("key"), F.col(value).cast("binary").alias("value"))


def _reserve(spark: SparkSession, path: str, topic: str, sizes: dict[str, int]) -> dict[str, int]:
    """The first free offset of each partition of ``topic``, which then belong to the caller.

    A publisher that stops after reserving leaves a gap of offsets.
    """
    ends = Versions(spark, f"{path}/_offsets/{quote(topic, safe='')}")
    return ends.change(lambda free: free | {p: free.get(p, 0) + n for p, n in sizes.items()})


def write_folder_batch(messages: DataFrame, folder: RecordFolder, publisher: str, batch_id: int = 0) -> None:
    """Write one batch of a publisher's messages into ``folder``, unless it is there already."""
    path = f"{folder.path}/publisher={publisher}"
    spread = F.coalesce(F.col("key"), F.col("value"), F.lit(b""))
    partition = F.pmod(F.xxhash64(spread), F.lit(FOLDER_PARTITIONS)).cast("int")
    # Stored first: the batch is computed once and in full, also when it is only repeated.
    rows = materialize(messages.select("*", partition.alias("partition"), F.monotonically_increasing_id().alias("id"), F.spark_partition_id().alias("task")))
    if has_batch(messages.sparkSession, path, batch_id):
        return
    # A row for each topic and partition.
    sizes: dict[str, dict[str, int]] = {}
    for row in rows.groupBy("topic", "partition").count().collect():
        sizes.setdefault(row["topic"], {})[str(row["partition"])] = row["count"]
    with RESERVING:
        free = {topic: _reserve(messages.sparkSession, folder.path, topic, of) for topic, of in sizes.items()}
    first = F.lit(0)
    for topic, of in free.items():
        for number, offset in of.items():
            first = F.when((F.col("topic") == topic) & (F.col("partition") == int(number)), F.lit(offset)).otherwise(first)
    placed = running_sums(rows, ["topic", "partition"], F.col("task"), ["id"], [])
    records = placed.select(
        "key", "value", "topic", "partition", (first + F.col("run_n") - 1).cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    write_batch(records.select(*RECORD_COLUMNS), path, batch_id)


def _this_stream(batch: DataFrame) -> str:
    """The id of the streaming query that calls, which its checkpoint keeps across restarts."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or uuid.uuid4().hex


def batch_publisher(target: KafkaTopics | RecordFolder, topic: str, key: str | None = "key", value: str = "value"):
    """A ``(batch, batch_id)`` function that publishes one micro-batch, for
    ``foreachBatch``; a replayed batch adds nothing to a folder."""

    def send(batch: DataFrame, batch_id: int) -> None:
        messages = as_messages(batch, topic, key, value)
        if isinstance(target, KafkaTopics):
            opts = {"kafka.bootstrap.servers": target.bootstrap_servers, "topic": topic, **target.options}
            messages.drop("topic").write.format("kafka").options(**opts).save()
        else:
            write_folder_batch(messages, target, _this_stream(batch), batch_id)

    return send


def publish(
    df: DataFrame,
    target: KafkaTopics | RecordFolder,
    topic: str,
    checkpoint: str | None = None,
    key: str | None = "key",
    value: str = "value",
) -> StreamingQuery | None:
    """Publish ``df`` (a table or a stream) as messages on ``topic``.

    A stream needs ``checkpoint``; it returns the started query.  No message is
    lost; after a restart, Kafka may get those of the last batch again.
    """
    messages = as_messages(df, topic, key, value)
    if isinstance(target, KafkaTopics):
        opts = {"kafka.bootstrap.servers": target.bootstrap_servers, "topic": topic, **target.options}
        if df.isStreaming:
            return (
                messages.drop("topic").writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).start()
            )
        messages.drop("topic").write.format("kafka").options(**opts).save()
        return None
    if df.isStreaming:
        return (
            messages.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: write_folder_batch(batch, target, _this_stream(batch), batch_id))
            .start()
        )
    write_folder_batch(messages, target, uuid.uuid4().hex)
    return None


def read_folder_topic(spark: SparkSession, folder: RecordFolder) -> DataFrame:
    """All records published to a record folder, in any topic."""
    return read_topic_records(spark, folder)


def latest_message_per_key(records: DataFrame) -> DataFrame:
    """The last message of each key: the one with the highest offset, as a key keeps to one partition."""
    return records.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.max_by("value", "offset").alias("value"))
