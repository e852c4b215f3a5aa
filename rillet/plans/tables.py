"""Loading the standard tables of a folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rillet.sources.topics import RecordFolder, read_topic_records

PLAYER_TOPIC = "player-lines"
SCORE_TOPIC = "score-lines"
POINTS_TOPIC = "points"
NAMES_TOPIC = "names"
NUMBERS_TOPIC = "name-numbers"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def topic_source(tables_dir: str) -> RecordFolder:
    """The topic records table, one file or a folder of files, as a record folder (batch or stream)."""
    # Streams take a single file only through a pattern.
    return RecordFolder(f"{tables_dir.rstrip('/')}/topic_records.parquet*")


def topic(spark: SparkSession, tables_dir: str, topics: Sequence[str] | None = None) -> DataFrame:
    return read_topic_records(spark, topic_source(tables_dir), topics)


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the stored table.

    ``path`` must not exist yet; nothing is overwritten.

    Reading the stored table back cuts the lineage: later steps start from
    the files, not from a recomputation.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def store_parsed(tagged: DataFrame, path: str, keep, int_fields) -> tuple[DataFrame, DataFrame]:
    """Store lines tagged by :func:`rillet.operators.records.parse_with_status`
    in one write, partitioned by status, and return the parsed table and the
    quarantine table (``status=parsed`` and ``status=rejected``)."""
    tagged.write.partitionBy("status").parquet(path)
    # With its schema, a table without parsed or without rejected lines can be read too.
    stored = tagged.sparkSession.read.schema(tagged.schema).parquet(path)
    parsed = stored.where("status = 'parsed'").select(*keep, "name", *int_fields)
    rejected = stored.where("status = 'rejected'").select(*keep, "raw", "reason")
    return parsed, rejected
