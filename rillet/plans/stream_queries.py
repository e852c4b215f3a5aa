"""Streaming jobs run to completion over the standard tables.

Each function starts its streaming job with an ``availableNow`` trigger over
the tables of ``tables_dir``, waits for it to drain the input, and reads its
output back.  Outputs and checkpoints go to a new folder under the session's
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.lines import decode_utf8
from rillet.operators import records as rec
from rillet.operators.summaries import SUMMARY_SCHEMA, merge_days, rolling_activity
from rillet.operators.totals import group_sums
from rillet.plans.tables import NAMES_TOPIC, PLAYER_TOPIC, POINTS_TOPIC, table, topic, topic_source
from rillet.plans.topic_queries import PLAYER
from rillet.session import new_work_dir
from rillet.sinks import topics as topic_sink
from rillet.sinks.batches import latest_per_key, read_batches
from rillet.sinks.text import read_lines, write_lines
from rillet.sinks.versions import VersionedTables
from rillet.sources import generators
from rillet.sources.paced import stop_after
from rillet.sources.topics import RecordFolder, read_topic_records
from rillet.streaming import jobs

DEFAULT_SEED = 42
POINTS_TARGET_TOPIC = "my-topic-name"
CHANGELOG_SCHEMA = "partition int, offset bigint, op string, name string, sum_point bigint, sum_xp bigint"


def run_to_end(queries) -> None:
    """Wait for ``availableNow`` queries to finish; raise their failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def player_totals_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current totals per name with the processing time, as one batch query."""
    lines = rec.parse_lines(topic(spark, tables_dir, [PLAYER_TOPIC]), rec.PLAYER_FIELDS)
    return rec.add_processing_time(group_sums(lines))


def player_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming totals job over the player-lines topic, read back as
    current totals per name with the time each last changed."""
    work = new_work_dir(spark, "player-totals")
    run_to_end(jobs.player_totals(spark, topic_source(tables_dir), f"{work}/totals", f"{work}/rejects",
                                  f"{work}/checkpoint", once=True))
    latest = latest_per_key(read_batches(spark, f"{work}/totals"), ["name"])
    return latest.select("name", "sum_point", "sum_xp", "event_time")


def deduplicated_player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming totals counting each topic position once."""
    work = new_work_dir(spark, "dedup-totals")
    run_to_end(jobs.player_totals(spark, topic_source(tables_dir), f"{work}/totals", f"{work}/rejects",
                                  f"{work}/checkpoint", dedupe_positions=True, once=True))
    latest = latest_per_key(read_batches(spark, f"{work}/totals"), ["name"])
    return latest.select("name", "lines", "sum_point", "sum_xp")


def hourly_player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming totals per name and UTC hour of record time, late records included."""
    work = new_work_dir(spark, "hourly-totals")
    run_to_end(jobs.player_totals(spark, topic_source(tables_dir), f"{work}/totals", f"{work}/rejects",
                                  f"{work}/checkpoint", hourly=True, once=True))
    latest = latest_per_key(read_batches(spark, f"{work}/totals"), ["name", "hour"])
    return latest.select("name", "hour", "lines", "sum_point", "sum_xp")


def player_totals_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-record changelog of running totals, written by the streaming job and read back."""
    work = new_work_dir(spark, "totals-changelog")
    run_to_end([jobs.totals_changelog_stream(spark, topic_source(tables_dir), f"{work}/tables", f"{work}/checkpoint", once=True)])
    return VersionedTables(spark, f"{work}/tables").read("changes", CHANGELOG_SCHEMA)


def totals_json_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed totals published per micro-batch as JSON keyed by name, read
    back as the latest message per key."""
    work = new_work_dir(spark, "totals-topic")
    out = RecordFolder(f"{work}/topic")
    query = jobs.totals_to_topic(spark, topic_source(tables_dir), topic_sink.batch_publisher(out, "player-totals"),
                                 f"{work}/checkpoint", once=True)
    run_to_end([query])
    latest = topic_sink.latest_message_per_key(topic_sink.read_folder_topic(spark, out))
    decoded = F.from_json(F.col("value").cast("string"), "name string, sum_point bigint, sum_xp bigint")
    return latest.select(decoded.alias("m")).select("m.*")


def topic_to_landing_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topic records landed once per position, partitioned by topic and
    day, read back."""
    work = new_work_dir(spark, "landing")
    run_to_end([jobs.land_topic(spark, topic_source(tables_dir), f"{work}/landed", f"{work}/checkpoint", once=True)])
    landed = spark.read.parquet(f"{work}/landed")
    return landed.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType",
                         F.col("day").cast("date").alias("day"))


def topic_to_text(spark: SparkSession, tables_dir: str, topic_name: str = PLAYER_TOPIC) -> DataFrame:
    """Every payload of one topic as a UTF-8 text line, read back."""
    work = new_work_dir(spark, "topic-text")
    run_to_end([jobs.topic_values_to_text(spark, topic_source(tables_dir), topic_name, f"{work}/text",
                                          f"{work}/checkpoint", once=True)])
    return read_lines(spark, f"{work}/text")


def player_lines_json_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid player lines published as JSON messages keyed by name."""
    work = new_work_dir(spark, "lines-topic")
    out = RecordFolder(f"{work}/topic")
    run_to_end([jobs.player_lines_to_json_topic(spark, topic_source(tables_dir),
                                                topic_sink.batch_publisher(out, "player-json"),
                                                f"{work}/checkpoint", once=True)])
    return topic_sink.read_folder_topic(spark, out).select("key", F.col("value").cast("string").alias("value"))


def names_fan_out(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One to five seeded (point, xp) rows per names-topic record; the
    streaming job also writes them as '(name,point,xp)' text lines."""
    work = new_work_dir(spark, "names-fan-out")
    run_to_end([jobs.names_fan_out_to_text(spark, topic_source(tables_dir), f"{work}/text", f"{work}/checkpoint",
                                           seed, once=True)])
    records = topic(spark, tables_dir, [NAMES_TOPIC]).where(F.col("value").isNotNull())
    names = records.select("partition", "offset", decode_utf8(F.col("value")).alias("name"))
    fanned = rec.fan_out_seeded(names, ["partition", "offset"], seed)
    return fanned.select("partition", "offset", "i", "name", "point", "xp")


def dedupe_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records once per (topic, partition, offset), deduplicated by a
    stream with checkpointed state and appended to a table, read back."""
    work = new_work_dir(spark, "dedupe-topic")
    run_to_end([jobs.dedupe_topic_to_table(spark, topic_source(tables_dir), f"{work}/table", f"{work}/checkpoint",
                                           once=True)])
    unique = spark.read.parquet(f"{work}/table")
    return unique.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def _load_size(spark: SparkSession, tables_dir: str, topic_name: str | None = None) -> int:
    """Row count for a load-test generator: as many rows as the topic holds."""
    return topic(spark, tables_dir, [topic_name] if topic_name else None).count()


def generated_player_lines(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded player records, as many as the topic holds."""
    pool = table(spark, tables_dir, "name_pool")
    return generators.player_records(spark, pool, _load_size(spark, tables_dir), seed)


def throttled_generator_stream(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, rows_per_second: int = 100,
                               rows_per_name: int = 20) -> DataFrame:
    """Seeded player records streamed into a table at a fixed rate, read back.

    The stream ends after ``rows_per_name`` rows for each name of the pool table.
    """
    pool = table(spark, tables_dir, "name_pool")
    rows = rows_per_name * pool.count()
    work = new_work_dir(spark, "paced-lines")
    paced = generators.player_records(spark, pool, rows, seed, rows_per_second=rows_per_second)
    query = paced.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint").start(f"{work}/lines")
    stop_after(query, rows)
    return spark.read.schema(paced.schema).parquet(f"{work}/lines")


def rolling_active_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players active in the last 1, 7 and 28 days and their median point, per day, from stored daily summaries alone."""
    work = new_work_dir(spark, "daily-summaries")
    run_to_end([jobs.daily_summaries(spark, topic_source(tables_dir), f"{work}/tables", f"{work}/checkpoint", once=True)])
    tables = VersionedTables(spark, f"{work}/tables")
    return rolling_activity(merge_days(tables.read("days", SUMMARY_SCHEMA)))


def numbered_lines_to_text(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 'name,number' lines written to a text folder."""
    pool = table(spark, tables_dir, "name_pool")
    lines = generators.numbered_lines(spark, pool, _load_size(spark, tables_dir), seed)
    work = new_work_dir(spark, "numbered-lines")
    write_lines(lines, f"{work}/text")
    return lines


def generated_points_to_topic(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded (name, point) pairs published as the producer's JSON text on
    an unkeyed topic, read back."""
    pool = table(spark, tables_dir, "name_pool")
    pairs = generators.name_and_number(spark, pool, _load_size(spark, tables_dir, POINTS_TOPIC), seed, "point", 120)
    messages = rec.encode_point_message(pairs)
    work = new_work_dir(spark, "points-topic")
    out = RecordFolder(f"{work}/topic")
    topic_sink.publish(messages, out, POINTS_TARGET_TOPIC, key=None)
    published = topic_sink.read_folder_topic(spark, out)
    return published.select("topic", "key", F.col("value").cast("string").alias("value"))


def parsed_lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player lines parsed on a stream and exposed as a table (name, point,
    xp): the stream appends to a Parquet table that batch queries read."""
    work = new_work_dir(spark, "lines-table")
    records = read_topic_records(spark, topic_source(tables_dir), [PLAYER_TOPIC], streaming=True)
    parsed = rec.parse_lines(records, rec.PLAYER_FIELDS)
    query = (
        parsed.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True).start(f"{work}/table")
    )
    run_to_end([query])
    return spark.read.parquet(f"{work}/table")


def score_lines_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'(name,total_score)' lines of valid score lines, written by the
    streaming job and read back."""
    work = new_work_dir(spark, "score-text")
    run_to_end(jobs.score_lines_to_text(spark, topic_source(tables_dir), f"{work}/text", f"{work}/rejects",
                                        f"{work}/checkpoint", once=True))
    return read_lines(spark, f"{work}/text")


HOURLY_PLAYER_TOTALS_SQL = f"""WITH {PLAYER}
SELECT name, date_trunc('hour', "timestamp") AS hour, COUNT(*) AS lines,
       CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp
FROM lines GROUP BY ALL"""

DEDUPLICATED_PLAYER_TOTALS_SQL = """WITH t AS (
  SELECT DISTINCT "partition", "offset", try(decode(value)) AS s FROM topic_records WHERE topic = 'player-lines'
), sp AS (SELECT string_split(s, ',') AS f FROM t WHERE s IS NOT NULL
), v AS (
  SELECT f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS point, TRY_CAST(f[3] AS INTEGER) AS xp FROM sp
  WHERE len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)
SELECT name, COUNT(*) AS lines, CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp
FROM v GROUP BY name"""

TOPIC_TO_LANDING_FOLDER_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", "timestampType",
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM topic_records"""
