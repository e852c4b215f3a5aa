"""Command-line entry points for the streaming and export jobs.

    python -m rillet.cli <job> --source S --output O --checkpoint C [options]

``--source`` is a record folder (Parquet files in the topic record schema)
or ``kafka://host:port[,host:port]`` for a Kafka cluster; for file jobs it is
the landing folder, for database jobs a JDBC URL.  Every job resumes from its
checkpoint after a stop.  ``--once`` processes what is available and exits.
"""

from __future__ import annotations

import argparse

from rillet.session import build_session
from rillet.sources.database import Database
from rillet.sources.paced import stop_after
from rillet.sources.topics import KafkaTopics, RecordFolder
from rillet.streaming import jobs


def _setting(text: str) -> tuple[str, str]:
    key, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _topic_source(text: str, connection: dict[str, str]):
    if text.startswith("kafka://"):
        return KafkaTopics(text[len("kafka://"):], options=connection)
    return RecordFolder(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rillet")
    parser.add_argument("job", choices=[
        "player-totals", "dedup-player-totals", "hourly-player-totals", "daily-summaries", "totals-to-topic", "lines-to-json-topic", "land-topic", "topic-to-text", "score-lines-to-text",
        "names-fan-out", "landed-files-to-table", "landed-files-totals", "totals-changelog",
        "points-to-database", "totals-to-database", "people-to-text", "generate-player-lines",
        "generate-numbered-lines", "generate-points", "generate-people",
    ])
    parser.add_argument("--source", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--topic")
    parser.add_argument("--connection", type=_setting, action="append", default=[], metavar="KEY=VALUE",
                        help="setting of the topic or database connection, such as kafka.group.id, kafka.security.protocol, driver or isolationLevel; may be repeated")
    parser.add_argument("--table", help="database table for database jobs")
    parser.add_argument("--slice-column", help="integer column to read a database table in parallel slices")
    parser.add_argument("--rejects", help="quarantine table folder")
    parser.add_argument("--seed", type=int, default=42)
    parser.add_argument("--rows", type=int, help="row count for generators; with --rate, where the stream ends")
    parser.add_argument("--rate", type=int, help="rows per second for generators (stream)")
    parser.add_argument("--starting", default="earliest", choices=["earliest", "latest"])
    parser.add_argument("--fail-fast", action="store_true", help="stop running totals at an invalid line")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    args.connection = dict(args.connection)

    spark = build_session(app_name=f"rillet-{args.job}")
    queries = _start(spark, args)
    for q in queries:
        if args.rate and args.rows:
            stop_after(q, args.rows)
        q.awaitTermination()


def _start(spark, args):
    rejects = args.rejects or f"{args.output.rstrip('/')}_rejects"
    ck = args.checkpoint
    once = args.once
    if args.job in ("player-totals", "dedup-player-totals", "hourly-player-totals"):
        return jobs.player_totals(spark, _topic_source(args.source, args.connection), args.output, rejects, ck,
                                  topic=args.topic or jobs.PLAYER_TOPIC,
                                  dedupe_positions=args.job == "dedup-player-totals", once=once,
                                  hourly=args.job == "hourly-player-totals", fail_fast=args.fail_fast)
    if args.job == "daily-summaries":
        return [jobs.daily_summaries(spark, _topic_source(args.source, args.connection), args.output, ck,
                                     topic=args.topic or jobs.PLAYER_TOPIC, once=once)]
    if args.job in ("totals-to-topic", "lines-to-json-topic"):
        from rillet.sinks.topics import batch_publisher

        publisher = batch_publisher(_topic_source(args.output, args.connection), args.topic or "player-totals")
        start = jobs.totals_to_topic if args.job == "totals-to-topic" else jobs.player_lines_to_json_topic
        return [start(spark, _topic_source(args.source, args.connection), publisher, ck, once=once)]
    if args.job == "land-topic":
        return [jobs.land_topic(spark, _topic_source(args.source, args.connection), args.output, ck, once=once,
                                topics=[args.topic] if args.topic else None)]
    if args.job == "topic-to-text":
        return [jobs.topic_values_to_text(spark, _topic_source(args.source, args.connection), args.topic or jobs.PLAYER_TOPIC,
                                          args.output, ck, starting=args.starting, once=once)]
    if args.job == "score-lines-to-text":
        return jobs.score_lines_to_text(spark, _topic_source(args.source, args.connection), args.output, rejects, ck, once=once)
    if args.job == "names-fan-out":
        return [jobs.names_fan_out_to_text(spark, _topic_source(args.source, args.connection), args.output, ck, args.seed, once=once)]
    if args.job == "landed-files-to-table":
        return [jobs.landed_files_to_table(spark, args.source, args.output, ck, once=once)]
    if args.job == "landed-files-totals":
        return jobs.landed_files_totals(spark, args.source, args.output, rejects, ck, once=once)
    if args.job == "totals-changelog":
        return [jobs.totals_changelog_stream(spark, _topic_source(args.source, args.connection), args.output, ck, once=once)]
    if args.job == "points-to-database":
        return jobs.points_to_database(spark, _topic_source(args.source, args.connection), Database(args.output, args.connection), args.table,
                                       rejects, ck, once=once)
    if args.job == "totals-to-database":
        return [jobs.totals_to_database(spark, _topic_source(args.source, args.connection), Database(args.output, args.connection), args.table,
                                        ck, once=once)]
    return _batch_job(spark, args)


def _batch_job(spark, args):
    from rillet.operators import records as rec
    from rillet.sinks import database as dbsink
    from rillet.sinks import topics as topic_sink
    from rillet.sinks.text import write_lines
    from rillet.sources import generators
    from rillet.sources.database import read_by_position

    if args.job == "people-to-text":
        people = read_by_position(spark, Database(args.source, args.connection), args.table or "people", ["name", "age"],
                                  ["string", "int"], slice_column=args.slice_column)
        write_lines(rec.encode_tuple_text(people, ["name", "age"]), args.output)
        return []
    pool = spark.read.parquet(args.source)
    if args.job == "generate-player-lines":
        rows = generators.player_records(spark, pool, args.rows, args.seed, rows_per_second=args.rate)
        return _emit_lines(rows.select("value"), args)
    if args.job == "generate-numbered-lines":
        rows = generators.numbered_lines(spark, pool, args.rows, args.seed, rows_per_second=args.rate)
        return _emit_lines(rows.select("value"), args)
    if args.job == "generate-points":
        pairs = generators.name_and_number(spark, pool, args.rows, args.seed, "point", 120, rows_per_second=args.rate)
        target = _topic_source(args.output, args.connection)
        query = topic_sink.publish(rec.encode_point_message(pairs), target, args.topic or "my-topic-name",
                                   checkpoint=args.checkpoint, key=None)
        return [query] if query else []
    if args.job == "generate-people":
        people = generators.name_and_number(spark, pool, args.rows, args.seed, "age", 120,
                                            rows_per_second=args.rate).select("name", "age")
        db = Database(args.output, args.connection)
        if people.isStreaming:
            return [dbsink.stream_append_by_position(people, db, args.table, args.checkpoint)]
        dbsink.append_by_position(people, db, args.table)
        return []
    raise ValueError(args.job)


def _emit_lines(lines, args):
    from rillet.sinks.text import write_lines

    query = write_lines(lines, args.output, checkpoint=args.checkpoint)
    return [query] if query else []


if __name__ == "__main__":
    main()
