"""Batch jobs over the topic records: parsing, totals, leaderboards, checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rillet.functions.json_messages import decode_point_message
from rillet.functions.lines import decode_utf8, is_utf8
from rillet.functions.time import utc_date
from rillet.operators import records as rec
from rillet.operators import topic_health as health
from rillet.operators.joins import enrich
from rillet.operators.totals import group_sums, totals_changelog, weighted_mean
from rillet.plans.tables import (
    NAMES_TOPIC,
    NUMBERS_TOPIC,
    PLAYER_TOPIC,
    POINTS_TOPIC,
    SCORE_TOPIC,
    store,
    store_parsed,
    table,
    topic,
)
from rillet.session import materialize, new_work_dir
from rillet.sinks.text import read_lines, write_lines

POSITION = ("partition", "offset")


def player_lines(spark: SparkSession, tables_dir: str, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Valid ``name,point,xp`` records of the player-lines topic."""
    return rec.parse_lines(topic(spark, tables_dir, [PLAYER_TOPIC]), rec.PLAYER_FIELDS, keep=keep)


def parse_player_lines(spark: SparkSession, tables_dir: str, work_dir: str | None = None, fail_fast: bool = False) -> DataFrame:
    """Typed (name, point, xp) rows with the record position and time.

    The parsed rows are written to a table and the invalid lines to a
    quarantine table beside it; the stored parsed table is returned.  With
    ``fail_fast`` an invalid line stops the job instead, with an error that
    shows it, and no table is left.
    """
    work_dir = work_dir or new_work_dir(spark, "parsed-player-lines")
    keep = ("topic", "partition", "offset", "timestamp")
    records = topic(spark, tables_dir, [PLAYER_TOPIC])
    if fail_fast:
        return store(rec.parse_lines(records, rec.PLAYER_FIELDS, keep=keep[1:], fail_fast=True), f"{work_dir}/lines")
    tagged = rec.parse_with_status(records, rec.PLAYER_FIELDS, keep=keep)
    parsed, _rejected = store_parsed(tagged, f"{work_dir}/lines", keep, rec.PLAYER_FIELDS)
    return parsed.drop("topic")


def filter_player_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid player lines with point >= 500 and xp < 50."""
    lines = player_lines(spark, tables_dir, keep=POSITION)
    return lines.where((F.col("point") >= 500) & (F.col("xp") < 50))


def player_lines_with_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid player line joined to every people row of the same name.

    The people table is broadcast when its counted size allows; otherwise a
    shuffle join, where adaptive execution splits the partition of a hot
    name.
    """
    lines = player_lines(spark, tables_dir, keep=POSITION)
    people = table(spark, tables_dir, "people").where(F.col("name").isNotNull())
    joined = enrich(lines, people.select("name", "age"), ["name"])
    return joined.select(
        "partition", "offset", "name", "point", "xp", F.coalesce("age", F.lit(0)).alias("age")
    )


def players_without_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names with valid lines and no people row; lines per name.

    Lines are counted per name before the anti-join, so the join sees one
    row per name.
    """
    counts = player_lines(spark, tables_dir, keep=()).groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    people = table(spark, tables_dir, "people").select("name").where(F.col("name").isNotNull()).distinct()
    return enrich(counts, people, ["name"], how="left_anti")


def total_score_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: lines and the 64-bit sum of point x xp."""
    lines = player_lines(spark, tables_dir, keep=())
    return lines.groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("point").cast("long") * F.col("xp")).alias("total_score"),
    )


def daily_player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and name: lines, point and xp totals."""
    lines = player_lines(spark, tables_dir, keep=("timestamp",))
    return group_sums(lines.withColumn("day", utc_date(F.col("timestamp"))), ["day", "name"], count_as="lines")


def _leaderboard_order():
    return [F.col("sum_point").desc(), F.col("sum_xp").desc(), F.col("name").asc()]


def top_players_by_points(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` names with the largest point totals, ranked.

    ``orderBy().limit()`` plans as a per-task top-k merged once, so only
    ``k`` rows per task reach the final step.
    """
    totals = group_sums(player_lines(spark, tables_dir, keep=()))
    top = totals.orderBy(*_leaderboard_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_leaderboard_order())))
    return ranked.select("rank", "name", "sum_point", "sum_xp")


def top_players_per_day(spark: SparkSession, tables_dir: str, k: int = 3, spread: int = 64) -> DataFrame:
    """Per UTC day, the ``k`` names with the largest point totals.

    A day can hold very many names, so each day is first split into
    ``spread`` slices by name hash; the top ``k`` of each slice are the only
    candidates for the day's top ``k``.
    """
    lines = player_lines(spark, tables_dir, keep=("timestamp",))
    totals = group_sums(lines.withColumn("day", utc_date(F.col("timestamp"))), ["day", "name"])
    slice_ = F.pmod(F.xxhash64("name"), F.lit(spread))
    local = Window.partitionBy("day", slice_).orderBy(*_leaderboard_order())
    candidates = totals.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    daily = Window.partitionBy("day").orderBy(*_leaderboard_order())
    ranked = candidates.withColumn("rank", F.row_number().over(daily)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "name", "sum_point", "sum_xp")


def point_histogram_per_name(spark: SparkSession, tables_dir: str, width: int = 100) -> DataFrame:
    """Lines per (name, point bucket of ``width``)."""
    lines = player_lines(spark, tables_dir, keep=())
    bucket = F.floor(F.col("point") / width).cast("int").alias("bucket")
    return lines.groupBy("name", bucket).agg(F.count(F.lit(1)).alias("lines"))


def weighted_point_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """xp-weighted mean point per name, as a user-defined aggregate."""
    return weighted_mean("point", "xp", "weighted_point").apply(player_lines(spark, tables_dir, keep=()), ["name"])


def player_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: first and last record time and distinct records."""
    lines = player_lines(spark, tables_dir).dropDuplicates(list(POSITION))
    return lines.groupBy("name").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
    )


def player_totals_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-record changelog of running totals per name (batch form)."""
    return totals_changelog(player_lines(spark, tables_dir))


def reshape_player_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed named records as positional tuples (_1, _2, _3)."""
    return rec.to_tuple(player_lines(spark, tables_dir, keep=()), ["name", "point", "xp"])


def score_lines(spark: SparkSession, tables_dir: str, keep=POSITION) -> DataFrame:
    return rec.parse_lines(topic(spark, tables_dir, [SCORE_TOPIC]), rec.SCORE_FIELDS, keep=keep)


def score_lines_total_score(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per valid score line: name and score x level as a 64-bit integer.

    ``work_dir`` gets them as '(name,total_score)' lines in ``text``, and in
    ``lines`` the parsed lines beside the invalid ones with their position.
    """
    work_dir = work_dir or new_work_dir(spark, "total-scores")
    tagged = rec.parse_with_status(topic(spark, tables_dir, [SCORE_TOPIC]), rec.SCORE_FIELDS, keep=POSITION)
    parsed, _rejected = store_parsed(tagged, f"{work_dir}/lines", POSITION, rec.SCORE_FIELDS)
    scored = rec.multiply(parsed, "score", "level", "total_score")
    write_lines(rec.encode_tuple_text(scored, ["name", "total_score"]), f"{work_dir}/text")
    return scored


def score_level_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: lines and 64-bit totals of score, level and score x level."""
    lines = score_lines(spark, tables_dir, keep=())
    return lines.groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("score").cast("long")).alias("sum_score"),
        F.sum(F.col("level").cast("long")).alias("sum_level"),
        F.sum(F.col("score").cast("long") * F.col("level")).alias("sum_total_score"),
    )


def name_numbers(spark: SparkSession, tables_dir: str, keep=POSITION) -> DataFrame:
    return rec.parse_lines(topic(spark, tables_dir, [NUMBERS_TOPIC]), ["number"], keep=keep)


def parse_name_numbers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed (name, number) rows of the name-numbers topic; invalid lines
    go to a quarantine table."""
    work_dir = work_dir or new_work_dir(spark, "name-numbers")
    keep = ("partition", "offset")
    tagged = rec.parse_with_status(topic(spark, tables_dir, [NUMBERS_TOPIC]), ["number"], keep=keep)
    parsed, _rejected = store_parsed(tagged, f"{work_dir}/lines", keep, ["number"])
    return parsed


def name_number_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: count, min, max, 64-bit sum and negatives of the numbers."""
    nums = name_numbers(spark, tables_dir, keep=())
    return nums.groupBy("name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.sum(F.col("number").cast("long")).alias("sum_number"),
        F.count(F.when(F.col("number") < 0, 1)).alias("negatives"),
    )


def decoded_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = topic(spark, tables_dir, [POINTS_TOPIC])
    msg = decode_point_message(F.col("value"))
    return records.where(msg.ok).select("partition", "offset", msg.name.alias("name"), msg.point.alias("point"))


def points_json_decode(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decodable point messages as typed (name, point) rows; the others go
    to a quarantine table with their position and raw text.  Both are
    stored in one pass, partitioned by status."""
    work_dir = work_dir or new_work_dir(spark, "points-decode")
    records = topic(spark, tables_dir, [POINTS_TOPIC])
    msg = decode_point_message(F.col("value"))
    tagged = records.select(
        "topic", "partition", "offset",
        F.when(msg.ok, msg.name).alias("name"),
        F.when(msg.ok, msg.point).alias("point"),
        F.when(~msg.ok, decode_utf8(F.col("value"))).alias("raw"),
        F.when(msg.ok, F.lit("parsed")).otherwise(F.lit("rejected")).alias("status"),
    )
    tagged.write.partitionBy("status").parquet(f"{work_dir}/messages")
    return spark.read.parquet(f"{work_dir}/messages/status=parsed").select("partition", "offset", "name", "point")


def points_totals_per_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and 64-bit point total per name, each position once."""
    points = decoded_points(spark, tables_dir).dropDuplicates(list(POSITION))
    return points.groupBy("name").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("point").cast("long")).alias("sum_point")
    )


def named_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, timestamp, name) of every valid line naming a player.

    Player and score lines contribute their first field; the names topic its
    whole (valid UTF-8) value.
    """
    lines = rec.parse_lines(
        topic(spark, tables_dir, [PLAYER_TOPIC, SCORE_TOPIC]), rec.PLAYER_FIELDS, keep=("topic", "timestamp")
    ).select("topic", "timestamp", "name")
    names = topic(spark, tables_dir, [NAMES_TOPIC]).where(F.coalesce(is_utf8(F.col("value")), F.lit(False)))
    names = names.select("topic", "timestamp", F.col("value").cast("string").alias("name"))
    return lines.unionByName(names)


def distinct_players_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct names and valid lines per topic and UTC day."""
    named = named_lines(spark, tables_dir).withColumn("day", utc_date(F.col("timestamp")))
    return named.groupBy("topic", "day").agg(
        F.count_distinct("name").alias("players"), F.count(F.lit(1)).alias("lines")
    )


def approx_distinct_players_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per topic and UTC day.

    The sketch is a fixed-size, mergeable partial aggregate, so memory does
    not grow with the number of names.
    """
    named = named_lines(spark, tables_dir).withColumn("day", utc_date(F.col("timestamp")))
    return named.groupBy("topic", "day").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("players")
    )


def approx_point_quantiles_per_name(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per name: exact lines and Greenwald-Khanna estimates of the median and
    90th percentile of point (rank error at most 1/accuracy of the lines)."""
    lines = player_lines(spark, tables_dir, keep=())
    q = F.percentile_approx("point", [0.5, 0.9], accuracy)
    agg = lines.groupBy("name").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("name", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_heavy_players(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of valid player lines.

    Counts per name are pre-aggregated in every task, so the shuffle carries
    one row per (task, name); they are stored once, and the number of valid
    lines (one scalar) is summed from them rather than from the lines.  The counts are exact, well inside the error a heavy-hitter
    sketch would be allowed.
    """
    lines = player_lines(spark, tables_dir, keep=())
    counts = materialize(lines.groupBy("name").agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines")).first()[0] or 0
    heavy = counts.where(F.col("lines") >= F.lit(min_share * total))
    return heavy.select(
        "name",
        F.col("lines").cast("double").alias("lines"),
        (F.col("lines") / F.lit(float(max(total, 1)))).alias("share"),
    )


@F.pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    import unicodedata

    return names.map(lambda s: unicodedata.normalize("NFC", s).strip(" \t\r\n").lower())


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names written in several forms that differ only in case, surrounding
    white space or Unicode composition.

    Lines are counted per raw name first; the normalization (a small Python
    helper, Arrow-batched) then runs once per distinct name, not per line.
    """
    per_name = player_lines(spark, tables_dir, keep=()).groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
    keyed = per_name.withColumn("norm", _name_key(F.col("name")))
    grouped = keyed.groupBy("norm").agg(
        F.array_sort(F.collect_list("name")).alias("variants"), F.sum("lines").alias("lines")
    )
    return grouped.where(F.size("variants") >= 2)


def player_line_rejects(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every invalid player or score line with the first rule it breaks,
    written to a quarantine table beside the parsed lines."""
    work_dir = work_dir or new_work_dir(spark, "line-rejects")
    keep = ("topic", "partition", "offset")
    tagged = rec.parse_with_status(topic(spark, tables_dir, [PLAYER_TOPIC, SCORE_TOPIC]), rec.PLAYER_FIELDS, keep=keep)
    _parsed, rejected = store_parsed(tagged, f"{work_dir}/lines", keep, rec.PLAYER_FIELDS)
    return rejected


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects per topic and reason, with their share of all deliveries."""
    from rillet.functions.lines import split_line

    records = topic(spark, tables_dir, [PLAYER_TOPIC, SCORE_TOPIC])
    line = split_line(records["value"].cast("string"), 2, is_utf8(F.col("value")))
    counts = records.groupBy("topic", line.reason.alias("reason")).agg(F.count(F.lit(1)).alias("rejects"))
    share = F.col("rejects") / F.sum("rejects").over(Window.partitionBy("topic"))
    return counts.withColumn("share", share).where(F.col("reason").isNotNull())


def dedupe_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic, partition, offset), all columns unchanged."""
    unique = health.dedupe_records(topic(spark, tables_dir))
    return unique.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType")


def topic_compaction_latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest value per (topic, partition, key), deletions dropped."""
    return health.latest_per_key(topic(spark, tables_dir))


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, repeats, offset gaps, time range and lateness per partition."""
    return health.partition_summary(topic(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records older than a record at a lower offset, with how late."""
    return health.late_records(topic(spark, tables_dir))


def hourly_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records, bytes and NULL payloads per topic and UTC hour."""
    return health.hourly_volume(topic(spark, tables_dir))


def value_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload size distribution per topic."""
    return health.value_sizes(topic(spark, tables_dir))


def player_lines_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid player lines rendered back as canonical ``name,point,xp`` text."""
    return rec.encode_csv(player_lines(spark, tables_dir, keep=()), ["name", "point", "xp"])


def export_player_lines_csv(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Canonical ``name,point,xp`` lines written to a text folder, read back."""
    work_dir = work_dir or new_work_dir(spark, "player-lines-csv")
    player_lines_csv(spark, tables_dir).write.text(f"{work_dir}/text")
    return read_lines(spark, f"{work_dir}/text")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, over the tables
# registered as views under their own names.  Tests compare each job with its
# statement.

def _lines_cte(topics: tuple[str, ...], ints: tuple[str, str] = ("point", "xp"), cte: str = "lines") -> str:
    topic_list = ", ".join(f"'{t}'" for t in topics)
    a, b = ints
    return f"""
{cte}_text AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS s
  FROM topic_records WHERE topic IN ({topic_list})
), {cte}_split AS (
  SELECT *, string_split(s, ',') AS f FROM {cte}_text WHERE s IS NOT NULL
), {cte} AS (
  SELECT topic, "partition", "offset", "timestamp", f[1] AS name,
         TRY_CAST(f[2] AS INTEGER) AS {a}, TRY_CAST(f[3] AS INTEGER) AS {b}
  FROM {cte}_split
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)"""


PLAYER = _lines_cte(("player-lines",))
UTC_DAY = "CAST(timezone('UTC', \"timestamp\") AS DATE)"

PARSE_PLAYER_LINES_SQL = f"""WITH {PLAYER}
SELECT "partition", "offset", "timestamp", name, point, xp FROM lines"""

FILTER_PLAYER_LINES_SQL = f"""WITH {PLAYER}
SELECT "partition", "offset", name, point, xp FROM lines WHERE point >= 500 AND xp < 50"""

PLAYER_LINES_WITH_AGE_SQL = f"""WITH {PLAYER}
SELECT l."partition", l."offset", l.name, l.point, l.xp, COALESCE(p.age, 0) AS age
FROM lines l JOIN people p ON l.name = p.name"""

PLAYERS_WITHOUT_AGE_SQL = f"""WITH {PLAYER}
SELECT name, COUNT(*) AS lines FROM lines
WHERE name NOT IN (SELECT name FROM people WHERE name IS NOT NULL)
GROUP BY name"""

TOTAL_SCORE_PER_NAME_SQL = f"""WITH {PLAYER}
SELECT name, COUNT(*) AS lines, CAST(SUM(CAST(point AS BIGINT) * xp) AS BIGINT) AS total_score
FROM lines GROUP BY name"""

DAILY_PLAYER_TOTALS_SQL = f"""WITH {PLAYER}
SELECT {UTC_DAY} AS day, name, COUNT(*) AS lines,
       CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp
FROM lines GROUP BY 1, 2"""

TOP_PLAYERS_BY_POINTS_SQL = f"""WITH {PLAYER}, totals AS (
  SELECT name, CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp
  FROM lines GROUP BY name
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY sum_point DESC, sum_xp DESC, name COLLATE C ASC) AS INTEGER) AS rank,
         name, sum_point, sum_xp FROM totals
)
SELECT * FROM ranked WHERE rank <= 10"""

TOP_PLAYERS_PER_DAY_SQL = f"""WITH {PLAYER}, totals AS (
  SELECT {UTC_DAY} AS day, name, CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp
  FROM lines GROUP BY 1, 2
), ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY sum_point DESC, sum_xp DESC, name COLLATE C ASC) AS INTEGER) AS rank,
         name, sum_point, sum_xp FROM totals
)
SELECT * FROM ranked WHERE rank <= 3"""

POINT_HISTOGRAM_PER_NAME_SQL = f"""WITH {PLAYER}
SELECT name, CAST(floor(point / 100) AS INTEGER) AS bucket, COUNT(*) AS lines FROM lines GROUP BY 1, 2"""

WEIGHTED_POINT_PER_NAME_SQL = f"""WITH {PLAYER}
SELECT name, CASE WHEN SUM(xp) = 0 THEN NULL
                  ELSE CAST(SUM(CAST(point AS BIGINT) * xp) AS DOUBLE) / CAST(SUM(xp) AS DOUBLE) END AS weighted_point
FROM lines GROUP BY name"""

PLAYER_FIRST_LAST_SEEN_SQL = f"""WITH {PLAYER}, uniq AS (SELECT DISTINCT "partition", "offset", name, "timestamp" FROM lines)
SELECT name, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen, COUNT(*) AS records
FROM uniq GROUP BY name"""

PLAYER_TOTALS_CHANGELOG_SQL = f"""WITH {PLAYER}, run AS (
  SELECT *, row_number() OVER w AS n, SUM(point) OVER w AS p, SUM(xp) OVER w AS x
  FROM lines WINDOW w AS (PARTITION BY name ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", k.op, name,
       CAST(p - k.back * point AS BIGINT) AS sum_point, CAST(x - k.back * xp AS BIGINT) AS sum_xp
FROM run, (VALUES ('+I', 0), ('-U', 1), ('+U', 0)) k(op, back)
WHERE (n = 1 AND k.op = '+I') OR (n > 1 AND k.op <> '+I' AND (point <> 0 OR xp <> 0))"""

RESHAPE_PLAYER_RECORDS_SQL = f"""WITH {PLAYER}
SELECT name AS _1, point AS _2, xp AS _3 FROM lines"""

EXPORT_PLAYER_LINES_CSV_SQL = f"""WITH {PLAYER}
SELECT name || ',' || CAST(point AS VARCHAR) || ',' || CAST(xp AS VARCHAR) AS value FROM lines"""

SCORE = _lines_cte(("score-lines",), ("score", "level"))

SCORE_LINES_TOTAL_SCORE_SQL = f"""WITH {SCORE}
SELECT "partition", "offset", name, CAST(score AS BIGINT) * level AS total_score FROM lines"""

SCORE_LEVEL_TOTALS_SQL = f"""WITH {SCORE}
SELECT name, COUNT(*) AS lines, CAST(SUM(score) AS BIGINT) AS sum_score, CAST(SUM(level) AS BIGINT) AS sum_level,
       CAST(SUM(CAST(score AS BIGINT) * level) AS BIGINT) AS sum_total_score
FROM lines GROUP BY name"""

NAME_NUMBERS_CTE = """
num_text AS (
  SELECT "partition", "offset", try(decode(value)) AS s FROM topic_records WHERE topic = 'name-numbers'
), num_split AS (
  SELECT *, string_split(s, ',') AS f FROM num_text WHERE s IS NOT NULL
), nums AS (
  SELECT "partition", "offset", f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS number FROM num_split
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
)"""

PARSE_NAME_NUMBERS_SQL = f"""WITH {NAME_NUMBERS_CTE}
SELECT "partition", "offset", name, number FROM nums"""

NAME_NUMBER_STATS_SQL = f"""WITH {NAME_NUMBERS_CTE}
SELECT name, COUNT(*) AS lines, MIN(number) AS min_number, MAX(number) AS max_number,
       CAST(SUM(CAST(number AS BIGINT)) AS BIGINT) AS sum_number, COUNT(*) FILTER (WHERE number < 0) AS negatives
FROM nums GROUP BY name"""

POINTS_CTE = """
pt_text AS (
  SELECT "partition", "offset", try(decode(value)) AS s FROM topic_records WHERE topic = 'points'
), pts AS (
  SELECT "partition", "offset", json_extract_string(s, '$.name') AS name,
         TRY_CAST(json_extract(s, '$.point') AS INTEGER) AS point
  FROM pt_text
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.name') = 'VARCHAR' AND json_type(s, '$.point') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract(s, '$.point') AS INTEGER) IS NOT NULL
)"""

POINTS_JSON_DECODE_SQL = f"""WITH {POINTS_CTE}
SELECT "partition", "offset", name, point FROM pts"""

POINTS_TOTALS_PER_NAME_SQL = f"""WITH {POINTS_CTE}, uniq AS (SELECT DISTINCT "partition", "offset", name, point FROM pts)
SELECT name, COUNT(*) AS messages, CAST(SUM(point) AS BIGINT) AS sum_point FROM uniq GROUP BY name"""

DISTINCT_PLAYERS_PER_DAY_SQL = f"""WITH {_lines_cte(("player-lines", "score-lines"))}, named AS (
  SELECT topic, "timestamp", name FROM lines
  UNION ALL
  SELECT topic, "timestamp", try(decode(value)) AS name FROM topic_records
  WHERE topic = 'names' AND try(decode(value)) IS NOT NULL
)
SELECT topic, {UTC_DAY} AS day, COUNT(DISTINCT name) AS players, COUNT(*) AS lines FROM named GROUP BY 1, 2"""

REJECTS_CTE = """
rj_text AS (
  SELECT topic, "partition", "offset", value, try(decode(value)) AS s
  FROM topic_records WHERE topic IN ('player-lines', 'score-lines')
), rj_split AS (
  SELECT *, string_split(s, ',') AS f, string_split(regexp_replace(s, ',+$', ''), ',') AS kept FROM rj_text
), rj AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN s IS NULL THEN 'bad_utf8'
              WHEN s = '' OR len(kept) < 3 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')) THEN 'not_integer'
              WHEN TRY_CAST(f[2] AS INTEGER) IS NULL OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'out_of_range'
         END AS reason
  FROM rj_split
)"""

REJECT_REASON_COUNTS_SQL = f"""WITH {REJECTS_CTE}, counts AS (
  SELECT topic, reason, COUNT(*) AS rejects FROM rj GROUP BY 1, 2
)
SELECT topic, reason, rejects, rejects / SUM(rejects) OVER (PARTITION BY topic) AS share
FROM counts QUALIFY reason IS NOT NULL"""

DEDUPE_TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", "timestampType" FROM topic_records"""

TOPIC_COMPACTION_LATEST_PER_KEY_SQL = """WITH uniq AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_records WHERE key IS NOT NULL
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn FROM uniq
)
SELECT topic, "partition", key, "offset", value, "timestamp" FROM latest WHERE rn = 1 AND value IS NOT NULL"""

LATE_CTE = """
uniq AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value IS NULL AS is_null FROM topic_records),
marked AS (
  SELECT *, MAX("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
  FROM uniq
)"""

LATE_RECORDS_SQL = f"""WITH {LATE_CTE}
SELECT topic, "partition", "offset", "timestamp", high_ts, epoch_us(high_ts) - epoch_us("timestamp") AS lateness_us
FROM marked WHERE "timestamp" < high_ts"""

TOPIC_PARTITION_SUMMARY_SQL = f"""WITH {LATE_CTE}, deliveries AS (
  SELECT topic, "partition", COUNT(*) AS records FROM topic_records GROUP BY 1, 2
), per AS (
  SELECT topic, "partition", COUNT(*) AS distinct_offsets, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
         MIN("timestamp") AS min_ts, MAX("timestamp") AS max_ts,
         COUNT(*) FILTER (WHERE "timestamp" < high_ts) AS late, COUNT(*) FILTER (WHERE is_null) AS null_values
  FROM marked GROUP BY 1, 2
)
SELECT d.topic, d."partition", d.records, p.distinct_offsets, d.records - p.distinct_offsets AS repeats,
       p.min_offset, p.max_offset, p.max_offset - p.min_offset + 1 - p.distinct_offsets AS missing_offsets,
       p.min_ts, p.max_ts, p.late, p.null_values
FROM deliveries d JOIN per p USING (topic, "partition")"""

HOURLY_TOPIC_VOLUME_SQL = """WITH uniq AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM topic_records)
SELECT topic, date_trunc('hour', "timestamp") AS hour, COUNT(*) AS records,
       CAST(COALESCE(SUM(octet_length(value)), 0) AS BIGINT) AS bytes,
       COUNT(*) FILTER (WHERE value IS NULL) AS null_values
FROM uniq GROUP BY 1, 2"""

VALUE_SIZE_SUMMARY_SQL = """WITH uniq AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records)
SELECT topic, COUNT(*) AS records, COUNT(*) FILTER (WHERE value IS NULL) AS null_values,
       COUNT(*) FILTER (WHERE octet_length(value) = 0) AS empty,
       CAST(MIN(octet_length(value)) AS INTEGER) AS min_size, CAST(MAX(octet_length(value)) AS INTEGER) AS max_size,
       AVG(octet_length(value)) AS mean_size, COUNT(*) FILTER (WHERE octet_length(value) > 1024) AS over_1kb
FROM uniq GROUP BY topic"""


def player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current point and xp totals per name (partial, then final aggregate)."""
    return group_sums(player_lines(spark, tables_dir, keep=()))


def player_lines_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid player lines rendered as JSON objects {name, point, xp}."""
    return rec.encode_json(player_lines(spark, tables_dir, keep=()), ["name", "point", "xp"])


def player_names_renamed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid player lines with columns chosen and renamed: player, score."""
    return rec.select_alias(player_lines(spark, tables_dir, keep=()), {"name": "player", "point": "score"})


PLAYER_TOTALS_SQL = f"""WITH {PLAYER}
SELECT name, CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp FROM lines GROUP BY name"""

PLAYER_NAMES_RENAMED_SQL = f"""WITH {PLAYER}
SELECT name AS player, point AS score FROM lines"""
