"""Batch jobs over stored outputs: changelogs, snapshots and people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import changelogs as cl
from rillet.plans.tables import store, table
from rillet.session import new_work_dir


def latest_totals_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stored totals per name."""
    return cl.latest_snapshot_rows(table(spark, tables_dir, "total_snapshots"))


def repeated_snapshot_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches stored more than once, and whether the copies agree."""
    return cl.repeated_batches(table(spark, tables_dir, "total_snapshots"))


def snapshots_to_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-batch totals turned into a +I/-U/+U changelog."""
    return cl.snapshots_to_changelog(table(spark, tables_dir, "total_snapshots"))


def apply_total_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The stored changelog upserted into a current-totals table.

    The table starts empty, is stored after the changelog is applied, and
    the same changelog is applied to the stored table once more, which
    leaves it unchanged; the rows that exist are returned.
    """
    work_dir = work_dir or new_work_dir(spark, "current-totals")
    changes = table(spark, tables_dir, "total_changes")
    empty = spark.createDataFrame([], cl.CURRENT_SCHEMA)
    first = store(cl.apply_changes(empty, changes), f"{work_dir}/v1")
    again = store(cl.apply_changes(first, changes), f"{work_dir}/v2")
    return cl.live_totals(again)


def check_total_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog rows that break its rules."""
    return cl.check_changes(table(spark, tables_dir, "total_changes"))


def people_conflicting_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names recorded with two or more distinct non-null ages."""
    people = table(spark, tables_dir, "people").where(F.col("name").isNotNull())
    per_name = people.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("age")).alias("ages"),
        F.count(F.when(F.col("age").isNull(), 1)).alias("null_ages"),
    )
    return per_name.where(F.size("ages") >= 2)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

LATEST_TOTALS_FROM_SNAPSHOTS_SQL = """
SELECT name, arg_max(batch_id, batch_id) AS batch_id, arg_max(sum_point, batch_id) AS sum_point,
       arg_max(sum_xp, batch_id) AS sum_xp, arg_max(event_time, batch_id) AS event_time
FROM total_snapshots GROUP BY name"""

REPEATED_SNAPSHOT_BATCHES_SQL = """WITH per AS (
  SELECT batch_id, COUNT(*) AS rows, COUNT(DISTINCT name) AS names,
         COUNT(DISTINCT (name, sum_point, sum_xp, event_time)) AS versions
  FROM total_snapshots GROUP BY batch_id
)
SELECT batch_id, rows, names, CAST(floor(rows / names) AS BIGINT) AS copies, versions = names AS agree
FROM per WHERE rows > names"""

SNAPSHOTS_TO_CHANGELOG_SQL = """WITH uniq AS (
  SELECT DISTINCT batch_id, name, sum_point, sum_xp FROM total_snapshots
), prev AS (
  SELECT *, lag(sum_point) OVER w AS pp, lag(sum_xp) OVER w AS px, row_number() OVER w AS n
  FROM uniq WINDOW w AS (PARTITION BY name ORDER BY batch_id)
)
SELECT batch_id, '+I' AS op, name, sum_point, sum_xp FROM prev WHERE n = 1
UNION ALL
SELECT batch_id, '-U', name, pp, px FROM prev WHERE n > 1 AND (pp <> sum_point OR px <> sum_xp)
UNION ALL
SELECT batch_id, '+U', name, sum_point, sum_xp FROM prev WHERE n > 1 AND (pp <> sum_point OR px <> sum_xp)"""

APPLY_TOTAL_CHANGES_SQL = """WITH uniq AS (
  SELECT DISTINCT seq, op, name, sum_point, sum_xp FROM total_changes WHERE op IN ('+I', '-U', '+U')
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC,
         CASE op WHEN '-U' THEN 0 WHEN '+I' THEN 1 ELSE 2 END DESC) AS rn
  FROM uniq
)
SELECT name, sum_point, sum_xp, seq AS last_seq FROM ordered WHERE rn = 1 AND op <> '-U'"""

CHECK_TOTAL_CHANGES_SQL = """WITH uniq AS (
  SELECT DISTINCT seq, op, name, sum_point, sum_xp FROM total_changes
), ordered AS (
  SELECT *, row_number() OVER w AS n,
         last_value(CASE WHEN op IN ('+I', '+U') THEN sum_point END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_point,
         last_value(CASE WHEN op IN ('+I', '+U') THEN sum_xp END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_xp
  FROM uniq
  WINDOW w AS (PARTITION BY name ORDER BY seq, CASE op WHEN '-U' THEN 0 WHEN '+I' THEN 1 WHEN '+U' THEN 2 ELSE 3 END, op)
), pairs AS (
  SELECT name, seq, bool_or(op = '-U') AS has_r, bool_or(op = '+U') AS has_u FROM uniq GROUP BY 1, 2
)
SELECT seq, op, name, 'first_not_insert' AS problem FROM ordered WHERE n = 1 AND op <> '+I'
UNION ALL SELECT seq, op, name, 'insert_again' FROM ordered WHERE n > 1 AND op = '+I'
UNION ALL SELECT o.seq, o.op, o.name, 'unpaired' FROM ordered o JOIN pairs p USING (name, seq)
  WHERE (o.op = '-U' AND NOT p.has_u) OR (o.op = '+U' AND NOT p.has_r)
UNION ALL SELECT seq, op, name, 'stale_retract' FROM ordered
  WHERE op = '-U' AND prior_point IS NOT NULL AND (prior_point <> sum_point OR prior_xp <> sum_xp)
UNION ALL SELECT seq, op, name, 'op_unknown' FROM ordered WHERE op NOT IN ('+I', '-U', '+U')"""

PEOPLE_CONFLICTING_AGES_SQL = """
SELECT name, COUNT(*) AS rows, list_sort(list_distinct(list(age) FILTER (WHERE age IS NOT NULL))) AS ages,
       COUNT(*) FILTER (WHERE age IS NULL) AS null_ages
FROM people WHERE name IS NOT NULL GROUP BY name
HAVING COUNT(DISTINCT age) >= 2"""
