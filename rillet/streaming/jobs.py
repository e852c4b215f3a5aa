"""The streaming jobs: topic and file ingestion, running totals, landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.lines import decode_utf8
from rillet.functions.time import utc_date, utc_hour
from rillet.operators import records as rec
from rillet.operators.summaries import merge_days, summarize_days
from rillet.operators.totals import group_sums, totals_changelog
from rillet.session import materialize, state_per_core
from rillet.sinks.batches import has_batch, require_new_output, write_batch
from rillet.sinks.versions import VersionedTables
from rillet.sources.files import numbered_lines, stream_landed_lines
from rillet.sources.topics import TopicSource, read_topic_records
from rillet.streaming.positions import first_deliveries

PLAYER_TOPIC = "player-lines"


def _trigger(writer, once: bool, interval: str | None):
    if once:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def quarantine_topic_lines(
    records: DataFrame, path: str, checkpoint: str, n_ints: int = 2, once: bool = False
) -> StreamingQuery:
    """Append every invalid line of a record stream, with its position, raw
    text and reason, to a Parquet table."""
    rejects = rec.line_rejects(records, n_ints, keep=("topic", "partition", "offset"))
    writer = rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, once, None).start(path)


def player_totals(
    spark: SparkSession,
    source: TopicSource,
    totals_path: str,
    rejects_path: str,
    checkpoint: str,
    topic: str = PLAYER_TOPIC,
    dedupe_positions: bool = False,
    once: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    hourly: bool = False,
    fail_fast: bool = False,
) -> list[StreamingQuery]:
    """Running point and xp totals per name over a topic, from its earliest
    offset.

    Each micro-batch writes the totals that changed, with the batch's
    processing time as ``event_time``, to ``totals_path/batch_id=N``; read the
    current totals with :func:`rillet.sinks.batches.latest_per_key`.  Invalid
    lines go to ``rejects_path``.  With ``dedupe_positions`` a redelivered
    (partition, offset) counts once, also across batches and restarts, and
    the totals carry a ``lines`` count; the seen positions stay in state as ranges.
    With ``hourly`` there are totals, and a ``lines`` count, per name and UTC hour
    of the record's own time; a late record corrects the totals of its hour,
    however late it comes.  With ``fail_fast`` an invalid line stops the totals.
    ``totals_path`` must be new when ``checkpoint`` is.
    """
    def stream():
        return read_topic_records(
            spark, source, [topic], streaming=True,
            max_files_per_trigger=max_files_per_trigger, max_offsets_per_trigger=max_offsets_per_trigger,
        )

    require_new_output(spark, totals_path, f"{checkpoint}/totals")
    quarantine = quarantine_topic_lines(stream(), rejects_path, f"{checkpoint}/rejects", once=once)
    parsed = rec.parse_lines(stream(), rec.PLAYER_FIELDS, keep=("partition", "offset", "timestamp"), fail_fast=fail_fast)
    if dedupe_positions:
        # Repeats are identical rows, so dropping repeated lines equals dropping
        # repeated records, and the shuffle carries no payloads.
        parsed = first_deliveries(parsed, ["partition"])
    keys = ["name"]
    if hourly:
        parsed = parsed.withColumn("hour", utc_hour(F.col("timestamp")))
        keys.append("hour")
    totals = group_sums(parsed, keys, count_as="lines" if dedupe_positions or hourly else None)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(rec.add_processing_time(batch), totals_path, batch_id)

    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(store)
    )
    return [quarantine, _trigger(writer, once, interval).start()]


def totals_to_topic(
    spark: SparkSession,
    source: TopicSource,
    publish_batch,
    checkpoint: str,
    topic: str = PLAYER_TOPIC,
    once: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish the changed totals of each micro-batch as JSON messages keyed
    by name.  ``publish_batch(messages, batch_id)`` sends one batch of
    (key, value) rows.  A key's later messages carry the totals of a longer
    prefix of the input, so the last message per key is the current total."""
    records = read_topic_records(spark, source, [topic], streaming=True, max_files_per_trigger=max_files_per_trigger)
    totals = group_sums(rec.parse_lines(records, rec.PLAYER_FIELDS))

    def send(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(
            F.col("name").cast("binary").alias("key"),
            F.to_json(F.struct("name", "sum_point", "sum_xp")).alias("value"),
        )
        publish_batch(messages, batch_id)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(send)
    return _trigger(writer, once, None).start()


def player_lines_to_json_topic(
    spark: SparkSession,
    source: TopicSource,
    publish_batch,
    checkpoint: str,
    topic: str = PLAYER_TOPIC,
    once: bool = False,
) -> StreamingQuery:
    """Publish each valid player line as a JSON message {name, point, xp}
    keyed by name; ``publish_batch(messages, batch_id)`` sends one batch."""
    records = read_topic_records(spark, source, [topic], streaming=True)
    lines = rec.parse_lines(records, rec.PLAYER_FIELDS)
    messages = lines.select(F.col("name").cast("binary").alias("key"),
                            F.to_json(F.struct("name", "point", "xp")).alias("value"))
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish_batch)
    return _trigger(writer, once, None).start()


def land_topic(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    topics: list[str] | None = None,
) -> StreamingQuery:
    """Land raw records of ``topics`` (a Kafka source needs them; all by default)
    once per (topic, partition, offset) into Parquet partitioned by topic and UTC
    day.

    Seen positions stay in the checkpointed state, so a repeat that arrives
    in a later micro-batch, or after a restart, is dropped; the file sink's
    log makes each batch land exactly once.
    """
    records = read_topic_records(spark, source, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)
    unique = first_deliveries(records).withColumn("day", utc_date(F.col("timestamp")))
    writer = (
        unique.writeStream.format("parquet").partitionBy("topic", "day")
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, once, None).start(output)


def dedupe_topic_to_table(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    topics: list[str] | None = None,
) -> StreamingQuery:
    """Append each (topic, partition, offset) once to a Parquet table, all
    seven record columns unchanged; seen positions stay in checkpointed
    state across restarts."""
    records = read_topic_records(spark, source, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)
    unique = first_deliveries(records)
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(writer, once, None).start(output)


def topic_values_to_text(
    spark: SparkSession,
    source: TopicSource,
    topic: str,
    output: str,
    checkpoint: str,
    starting: str = "earliest",
    once: bool = False,
) -> StreamingQuery:
    """Write each payload of ``topic`` as a UTF-8 text line (invalid bytes
    as U+FFFD); records without a payload give no line."""
    records = read_topic_records(spark, source, [topic], streaming=True, starting=starting, start_offsets=f"{checkpoint}-start")
    values = records.where(F.col("value").isNotNull()).select(decode_utf8(F.col("value")).alias("value"))
    writer = values.writeStream.format("text").option("checkpointLocation", checkpoint)
    return _trigger(writer, once, None).start(output)


def landed_files_to_table(
    spark: SparkSession,
    root: str,
    output: str,
    checkpoint: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append newly landed files to the tables ``lines`` (valid lines) and
    ``rejects`` (path, line number, raw text and reason of the others).

    ``output`` is a folder of :class:`rillet.sinks.versions.VersionedTables`:
    the files of a micro-batch show up in both tables at once, and only once.
    """
    tables = VersionedTables(spark, output)

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch)
        valid = lines.where("status = 'parsed'").select("file_path", "line_no", "file_modified", "name", *rec.PLAYER_FIELDS)
        bad = lines.where("status = 'rejected'").select("file_path", "line_no", "raw", "reason")
        tables.append({"lines": valid, "rejects": bad}, writer=checkpoint, number=batch_id)

    # Parsed in the stream's own plan, which is set up once and not for each micro-batch.
    lines = rec.parse_with_status(stream_landed_lines(spark, root, max_files_per_trigger), keep=("file_path", "file_modified", "split"))
    return _trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), once, None).start()


def landed_files_totals(
    spark: SparkSession,
    root: str,
    totals_path: str,
    rejects_path: str,
    checkpoint: str,
    once: bool = False,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Running totals per name over newly landed files; each micro-batch
    writes its changed totals to ``totals_path/batch_id=N``."""
    def quarantine(batch: DataFrame, batch_id: int) -> None:
        if not has_batch(spark, rejects_path, batch_id):
            write_batch(rec.line_rejects(numbered_lines(batch), 2, keep=("file_path", "line_no")), rejects_path, batch_id)

    require_new_output(spark, totals_path, f"{checkpoint}/totals")
    lines = stream_landed_lines(spark, root, max_files_per_trigger)
    rejects = lines.writeStream.option("checkpointLocation", f"{checkpoint}/rejects").foreachBatch(quarantine)
    totals = group_sums(rec.parse_lines(lines, rec.PLAYER_FIELDS), count_as="lines")
    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, totals_path, batch_id))
    )
    with state_per_core(spark):
        return [_trigger(rejects, once, None).start(), _trigger(writer, once, None).start()]


TOTALS_SCHEMA = "name string, sum_point bigint, sum_xp bigint"
# Writes of stored totals after which they are merged into one row per name.
MERGE_AFTER = 50


def totals_changelog_stream(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    topic: str = PLAYER_TOPIC,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    """The per-record changelog of running totals, on a stream.

    ``output`` is a folder of :class:`rillet.sinks.versions.VersionedTables` with
    the tables ``changes`` (the changelog) and ``totals`` (what each micro-batch
    added per name).  A micro-batch starts from the stored totals of its names and
    adds to both tables at once, so a restarted stream continues the same
    changelog and a micro-batch that runs again adds nothing.  Within a micro-batch
    records apply in (timestamp, partition, offset) order; across batches, in
    arrival order.  The records of a hot name are spread over many tasks.
    """
    tables = VersionedTables(spark, output)

    def store(batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch)
        added = group_sums(lines)
        so_far = group_sums(
            tables.read("totals", TOTALS_SCHEMA).join(added, "name", "left_semi"),
            sums={"sum_point": "sum_point", "sum_xp": "sum_xp"},
        )
        tables.append({"changes": totals_changelog(lines, start=so_far), "totals": added}, writer=checkpoint, number=batch_id)
        if len(tables.folders("totals")) > merge_after:
            tables.compact("totals", lambda rows: group_sums(rows, sums={"sum_point": "sum_point", "sum_xp": "sum_xp"}))

    records = read_topic_records(
        spark, source, [topic], streaming=True,
        max_files_per_trigger=max_files_per_trigger, max_offsets_per_trigger=max_offsets_per_trigger,
    )
    parsed = rec.parse_lines(records, rec.PLAYER_FIELDS, keep=("partition", "offset", "timestamp"))
    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return _trigger(writer, once, None).start()


def daily_summaries(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    topic: str = PLAYER_TOPIC,
    once: bool = False,
    max_files_per_trigger: int | None = None,
    merge_after: int = MERGE_AFTER,
) -> StreamingQuery:
    """Keep one small summary of players and points per UTC day of record time.

    ``output`` is a folder of :class:`rillet.sinks.versions.VersionedTables` with
    the table ``days``.  Each micro-batch adds summaries of its own records, late
    ones to their day, and only once; they are merged into one per day from time to
    time.  :func:`rillet.operators.summaries.rolling_activity` answers from them.
    """
    tables = VersionedTables(spark, output)

    def store(batch: DataFrame, batch_id: int) -> None:
        tables.append({"days": summarize_days(batch)}, writer=checkpoint, number=batch_id)
        if len(tables.folders("days")) > merge_after:
            tables.compact("days", merge_days)

    records = read_topic_records(spark, source, [topic], streaming=True, max_files_per_trigger=max_files_per_trigger)
    lines = rec.parse_lines(records, rec.PLAYER_FIELDS, keep=("timestamp",))
    return _trigger(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), once, None).start()


def score_lines_to_text(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    rejects_path: str,
    checkpoint: str,
    topic: str = "score-lines",
    once: bool = False,
) -> list[StreamingQuery]:
    """``(name,total_score)`` text lines for each valid score line, where
    total_score = score x level in 64 bits; invalid lines are quarantined."""
    def stream():
        return read_topic_records(spark, source, [topic], streaming=True)

    quarantine = quarantine_topic_lines(stream(), rejects_path, f"{checkpoint}/rejects", once=once)
    scored = rec.multiply(rec.parse_lines(stream(), rec.SCORE_FIELDS), "score", "level", "total_score")
    lines = rec.encode_tuple_text(scored, ["name", "total_score"])
    writer = lines.writeStream.format("text").option("checkpointLocation", f"{checkpoint}/text")
    return [quarantine, _trigger(writer, once, None).start(output)]


def names_fan_out_to_text(
    spark: SparkSession,
    source: TopicSource,
    output: str,
    checkpoint: str,
    seed: int,
    topic: str = "names",
    once: bool = False,
) -> StreamingQuery:
    """For each names-topic record, one to five seeded ``(name,point,xp)``
    text lines; draws depend on (seed, partition, offset, i) only."""
    records = read_topic_records(spark, source, [topic], streaming=True).where(F.col("value").isNotNull())
    names = records.select("partition", "offset", decode_utf8(F.col("value")).alias("name"))
    fanned = rec.fan_out_seeded(names, ["partition", "offset"], seed)
    lines = rec.encode_tuple_text(fanned, ["name", "point", "xp"])
    writer = lines.writeStream.format("text").option("checkpointLocation", checkpoint)
    return _trigger(writer, once, None).start(output)


def points_to_database(
    spark: SparkSession,
    source: TopicSource,
    db,
    table: str,
    rejects_path: str,
    checkpoint: str,
    topic: str = "points",
    once: bool = False,
) -> list[StreamingQuery]:
    """Append each decodable JSON point message as (name, point) to an
    existing table by position, in JDBC batches of at most 1,000 rows with
    retries; a micro-batch that runs again adds no row.  Undecodable messages go
    to a quarantine table with their position and raw text."""
    from rillet.functions.json_messages import decode_point_message
    from rillet.sinks.database import append_once, target_columns

    target_columns(spark, db, table)

    def stream():
        return read_topic_records(spark, source, [topic], streaming=True)

    bad_records = stream()
    bad_msg = decode_point_message(F.col("value"))
    bad = bad_records.where(~bad_msg.ok).select(
        "topic", "partition", "offset", decode_utf8(F.col("value")).alias("raw")
    )
    quarantine = _trigger(
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/rejects"), once, None
    ).start(rejects_path)
    records = stream()
    msg = decode_point_message(F.col("value"))
    rows = records.where(msg.ok).select(msg.name.alias("name"), msg.point.alias("point"))
    writer = (
        rows.writeStream.option("checkpointLocation", f"{checkpoint}/rows")
        .foreachBatch(lambda batch, batch_id: append_once(batch, db, table, checkpoint, batch_id))
    )
    return [quarantine, _trigger(writer, once, "200 milliseconds").start()]


def totals_to_database(
    spark: SparkSession,
    source: TopicSource,
    db,
    table: str,
    checkpoint: str,
    topic: str = PLAYER_TOPIC,
    once: bool = False,
) -> StreamingQuery:
    """Upsert running totals per name into an existing table keyed by name.

    Each micro-batch merges its changed totals (absolute values) into the
    table, so a replayed batch leaves the table unchanged.
    """
    from rillet.sinks.database import target_columns, upsert_by_key

    target_columns(spark, db, table)
    records = read_topic_records(spark, source, [topic], streaming=True)
    totals = group_sums(rec.parse_lines(records, rec.PLAYER_FIELDS))
    writer = (
        totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: upsert_by_key(batch, db, table, ["name"], staging=f"{table}_staging"))
    )
    return _trigger(writer, once, None).start()
