"""Jobs along the timeline of players and consumers: stored totals at the time of
a record, play sessions, weekly standings and retention, and how long records wait
for their readers or are read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.time import utc_week
from rillet.operators.scans import prior_value, time_bucket
from rillet.operators.standings import in_position_ranges, with_rank
from rillet.operators.timelines import as_of_join, earliest_from, sessions
from rillet.plans.tables import PLAYER_TOPIC, table, topic
from rillet.plans.topic_queries import PLAYER, player_lines
from rillet.session import materialize

SESSION_GAP_SECONDS = 30 * 60
DAY_SECONDS = 24 * 60 * 60


def player_lines_with_stored_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid player line with the totals that were stored for its player by then.

    A line gets the latest snapshot of exactly its name whose batch was not
    after the record; lines before a player's first snapshot keep nulls.
    """
    lines = player_lines(spark, tables_dir)
    snapshots = table(spark, tables_dir, "total_snapshots")
    found = as_of_join(lines, snapshots, ["name"], "timestamp", "event_time", ["batch_id", "sum_point", "sum_xp"], tie="batch_id")
    return found.select("partition", "offset", "timestamp", "name", "point", "xp", "batch_id", "sum_point", "sum_xp")


def player_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play sessions of each player, split by pauses of more than 30 minutes; repeated deliveries count once."""
    lines = player_lines(spark, tables_dir).dropDuplicates(["partition", "offset"])
    return sessions(lines, ["name"], "timestamp", SESSION_GAP_SECONDS, ["point", "xp"])


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group is behind each partition's end, and since when records wait.

    A group's latest stored position counts, also one that was set back or
    removed.  Partitions that a group never read, of topics that it reads, have no position.
    """
    records = topic(spark, tables_dir).withColumn("partition", F.col("partition").cast("long"))
    commits = table(spark, tables_dir, "consumer_offsets").groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct("committed_offset", "committed_at"), "committed_at").alias("last")
    ).select("group_id", "topic", "partition", "last.*")
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    readable = commits.select("group_id", "topic").distinct().join(ends, "topic")
    lag = commits.join(readable, ["group_id", "topic", "partition"], "full")
    lag = lag.withColumn("lag", F.col("end_offset") - F.col("committed_offset")).withColumnRenamed("committed_offset", "offset")
    found = earliest_from(records, ["topic", "partition"], "offset", "timestamp", lag, "waiting_since")
    return found.select("group_id", "topic", "partition", F.col("offset").alias("committed_offset"), "committed_at", "end_offset", "lag", "waiting_since")


def weekly_player_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the players who first appear in a week, how many play in that and each later week."""
    lines = player_lines(spark, tables_dir, keep=("timestamp",))
    # A player's set of weeks is small, however many records there are.
    players = lines.groupBy("name").agg(F.collect_set(utc_week(F.col("timestamp"))).alias("weeks"))
    counts = players.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")).groupBy(
        "cohort_week", "week").agg(F.count(F.lit(1)).alias("players"))
    # All players of a cohort play in its first week, so that is its largest count.
    everyone = F.max("players").over(Window.partitionBy("cohort_week"))
    return counts.withColumn("share", F.col("players") / everyone)


def weekly_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All players ranked by their points so far at the end of each week, and the places each has gained.

    Weeks without any records are left out; players who pause stay listed.
    """
    lines = player_lines(spark, tables_dir).dropDuplicates(["partition", "offset"])
    weekly = materialize(lines.groupBy("name", utc_week(F.col("timestamp")).alias("week")).agg(F.sum("point").alias("points")))
    # One value per calendar week.
    weeks = F.lit(sorted(r.week for r in weekly.select("week").distinct().collect())).cast("array<date>")
    players = weekly.groupBy("name").agg(F.collect_list(F.struct("week", "points")).alias("parts"))
    began = F.array_min("parts.week")
    listed = players.select("name", "parts", F.explode(F.filter(weeks, lambda week: week >= began)).alias("week"))
    so_far = F.aggregate(F.filter("parts", lambda part: part.week <= F.col("week")), F.lit(0).cast("long"),
                         lambda total, part: total + part.points)
    ranked = with_rank(materialize(listed.select("week", "name", so_far.alias("sum_point"))), ["week"], "sum_point")
    before = F.lag("rank").over(Window.partitionBy("name").orderBy("week"))
    return ranked.withColumn("places_gained", before - F.col("rank"))


def replayed_player_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much too high each consumer group's totals per player are, because it was set back and read records again."""
    commits = table(spark, tables_dir, "consumer_offsets").where(
        (F.col("topic") == PLAYER_TOPIC) & F.col("committed_offset").isNotNull()
    ).select("group_id", F.col("partition").cast("long").alias("partition"), "committed_at", "committed_offset").dropDuplicates(
        ["group_id", "partition", "committed_at"])
    moves = prior_value(commits, ["group_id", "partition"], time_bucket(F.col("committed_at"), DAY_SECONDS),
                        [F.col("committed_at")], F.col("committed_offset"), out="past")
    set_backs = moves.select("group_id", "partition", F.col("committed_offset").alias("first"), "past")
    records = player_lines(spark, tables_dir).withColumn("partition", F.col("partition").cast("long")).dropDuplicates(["partition", "offset"])
    again = in_position_ranges(records, set_backs, ["partition"], "offset")
    return again.groupBy("group_id", "name").agg(
        F.sum("times").alias("rereads"),
        F.sum(F.col("times") * F.col("point")).alias("extra_point"),
        F.sum(F.col("times") * F.col("xp")).alias("extra_xp"),
    )


PLAYER_LINES_WITH_STORED_TOTALS_SQL = f"""WITH {PLAYER}, snaps AS (SELECT DISTINCT * FROM total_snapshots), numbered AS (
  SELECT row_number() OVER () AS n, * FROM lines
), matched AS (
  SELECT n, max_by(struct_pack(b := batch_id, p := sum_point, x := sum_xp), (event_time, batch_id)) AS s
  FROM numbered JOIN snaps ON snaps.name = numbered.name AND event_time <= "timestamp" GROUP BY n
)
SELECT "partition", "offset", "timestamp", name, point, xp, s.b AS batch_id, s.p AS sum_point, s.x AS sum_xp
FROM numbered LEFT JOIN matched USING (n)"""

PLAYER_SESSIONS_SQL = f"""WITH {PLAYER}, uniq AS (
  SELECT DISTINCT "partition", "offset", name, "timestamp" AS t, point, xp FROM lines
), starts AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM uniq WINDOW w AS (PARTITION BY name ORDER BY t)
), numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY name ORDER BY t) AS session FROM starts
)
SELECT name, MIN(t) AS session_start, MAX(t) AS session_end, COUNT(*) AS records,
       CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp
FROM numbered GROUP BY name, session"""

CONSUMER_LAG_SQL = """WITH last AS (
  SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC) AS r FROM consumer_offsets
  ) WHERE r = 1
), ends AS (
  SELECT topic, CAST("partition" AS BIGINT) AS "partition", MAX("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL
), rows AS (
  SELECT * FROM last UNION ALL
  SELECT group_id, topic, "partition", NULL, NULL FROM (SELECT DISTINCT group_id, topic FROM last) JOIN ends USING (topic)
  WHERE (group_id, topic, "partition") NOT IN (SELECT (group_id, topic, "partition") FROM last)
)
SELECT group_id, topic, "partition", committed_offset, committed_at, end_offset, end_offset - committed_offset AS lag,
       (SELECT MIN("timestamp") FROM topic_records t WHERE t.topic = r.topic AND t."partition" = r."partition" AND t."offset" >= r.committed_offset) AS waiting_since
FROM rows r LEFT JOIN ends USING (topic, "partition")"""

WEEK = "CAST(date_trunc('week', timezone('UTC', \"timestamp\")) AS DATE)"

WEEKLY_PLAYER_RETENTION_SQL = f"""WITH {PLAYER}, plays AS (SELECT DISTINCT name, {WEEK} AS week FROM lines
), cohorts AS (SELECT name, min(week) AS cohort_week FROM plays GROUP BY name
), sizes AS (SELECT cohort_week, COUNT(*) AS everyone FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, week, COUNT(*) AS players, COUNT(*) / any_value(everyone) AS share
FROM plays JOIN cohorts USING (name) JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""

WEEKLY_STANDINGS_SQL = f"""WITH {PLAYER}, once AS (
  SELECT DISTINCT "partition", "offset", {WEEK} AS week, name, point FROM lines
), totals AS (
  SELECT w.week, name, CAST(SUM(point) AS BIGINT) AS sum_point
  FROM (SELECT DISTINCT week FROM once) w JOIN once ON once.week <= w.week GROUP BY ALL
), ranked AS (SELECT *, rank() OVER (PARTITION BY week ORDER BY sum_point DESC) AS rank FROM totals)
SELECT *, lag(rank) OVER (PARTITION BY name ORDER BY week) - rank AS places_gained FROM ranked"""

REPLAYED_PLAYER_TOTALS_SQL = f"""WITH {PLAYER}, once AS (SELECT DISTINCT "partition", "offset", name, point, xp FROM lines
), commits AS (
  SELECT DISTINCT group_id, "partition", committed_at, committed_offset FROM consumer_offsets
  WHERE topic = 'player-lines' AND committed_offset IS NOT NULL
), moves AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, "partition" ORDER BY committed_at) AS past FROM commits
)
SELECT group_id, name, COUNT(*) AS rereads, CAST(SUM(point) AS BIGINT) AS extra_point, CAST(SUM(xp) AS BIGINT) AS extra_xp
FROM once JOIN moves ON once."partition" = moves."partition" AND "offset" >= committed_offset AND "offset" < past
GROUP BY group_id, name"""
