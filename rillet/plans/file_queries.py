"""Batch jobs over landed player-line files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import files as landed
from rillet.operators import records as rec
from rillet.operators.loads import load_whole_files
from rillet.operators.totals import merge_partials, partial_totals
from rillet.operators.user_functions import flat_map_batches, map_batches
from rillet.plans.tables import PLAYER_TOPIC, store_parsed, table, topic
from rillet.session import new_work_dir
from rillet.sinks.versions import VersionedTables

LINE_KEEP = ("file_path", "line_no")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "line_files")


def parsed_landed_lines(spark: SparkSession, tables_dir: str, keep=LINE_KEEP) -> DataFrame:
    return rec.parse_lines(landed_lines(spark, tables_dir), rec.PLAYER_FIELDS, keep=keep)


def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that arrived a day or more after their path date."""
    return landed.late_files(landed_lines(spark, tables_dir))


def copied_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier file."""
    return landed.copied_files(landed_lines(spark, tables_dir))


def combine_file_partials(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store partial totals per (file, name), then merge them per name.

    The partials are written as a table first; the merge reads the stored
    table, so later files only need their own partials appended.
    """
    work_dir = work_dir or new_work_dir(spark, "file-partials")
    partials = partial_totals(parsed_landed_lines(spark, tables_dir, keep=("file_path",)), ["file_path"])
    partials.write.parquet(f"{work_dir}/partials")
    stored = spark.read.parquet(f"{work_dir}/partials")
    return merge_partials(stored, "file_path")


def strict_file_load(spark: SparkSession, tables_dir: str, work_dir: str | None = None, fail_fast: bool = False) -> DataFrame:
    """Files loaded all or nothing: a row for each, with the first invalid line of those left out.

    The parsed lines of loaded files are in the table ``lines`` beside the report.
    """
    target = VersionedTables(spark, work_dir or new_work_dir(spark, "file-loads"))
    return load_whole_files(landed_lines(spark, tables_dir), target, fail_fast)


def landed_file_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and reject reason: rejected lines, and the share of
    the file's lines they make up, to find files that need re-delivery."""
    lines = landed_lines(spark, tables_dir)
    rejects = rec.line_rejects(lines, 2, keep=("file_path",))
    counts = rejects.groupBy("file_path", "reason").agg(F.count(F.lit(1)).alias("rejects"))
    sizes = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    joined = counts.join(sizes, "file_path")
    return joined.select("file_path", "reason", "rejects", "lines",
                         (F.col("rejects") / F.col("lines")).alias("share"))


def union_source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point and xp totals per name over topic and landed lines together."""
    from_topic = rec.parse_lines(topic(spark, tables_dir, [PLAYER_TOPIC]), rec.PLAYER_FIELDS)
    from_files = parsed_landed_lines(spark, tables_dir, keep=())
    both = from_topic.withColumn("_t", F.lit(1)).unionByName(from_files.withColumn("_t", F.lit(0)))
    return both.groupBy("name").agg(
        F.sum("_t").cast("long").alias("topic_lines"),
        F.sum(1 - F.col("_t")).cast("long").alias("file_lines"),
        F.sum(F.col("point").cast("long")).alias("sum_point"),
        F.sum(F.col("xp").cast("long")).alias("sum_xp"),
    )


# A user-defined totals question, answered in SQL over a named view.
TOTALS_SQL = """
SELECT name,
       SUM(CAST(point AS BIGINT)) AS sum_point,
       SUM(CAST(xp AS BIGINT))    AS sum_xp
FROM {view}
GROUP BY name
"""


def sql_totals(spark: SparkSession, lines: DataFrame, view: str = "player_lines") -> DataFrame:
    """Expose parsed lines as a view and ask for totals in SQL.

    Works the same when ``lines`` is a stream.
    """
    lines.createOrReplaceTempView(view)
    return spark.sql(TOTALS_SQL.format(view=view))


def sql_totals_over_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-name totals over landed lines, answered in SQL."""
    return sql_totals(spark, parsed_landed_lines(spark, tables_dir, keep=()))


def total_score_of(batch: pd.DataFrame) -> pd.DataFrame:
    """User function: (name, point x xp) per line, 64-bit."""
    return pd.DataFrame({
        "file_path": batch["file_path"],
        "line_no": batch["line_no"],
        "name": batch["name"],
        "total_score": batch["point"].astype("int64") * batch["xp"].astype("int64"),
    })


def stored_landed_lines(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Parse landed lines once, storing the valid lines and the quarantine
    (path, line number, raw text, reason) side by side; returns the valid
    lines from storage."""
    tagged = rec.parse_with_status(landed_lines(spark, tables_dir), rec.PLAYER_FIELDS, keep=LINE_KEEP)
    parsed, _rejected = store_parsed(tagged, f"{work_dir}/lines", LINE_KEEP, rec.PLAYER_FIELDS)
    return parsed


def user_function_map(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Valid landed lines through a one-to-one user function; invalid lines
    are quarantined."""
    lines = stored_landed_lines(spark, tables_dir, work_dir or new_work_dir(spark, "user-map"))
    return map_batches(lines, total_score_of, "file_path string, line_no int, name string, total_score bigint")


def xp_levels_of(batch: pd.DataFrame, step: int = 25, most: int = 50_000) -> Iterator[pd.DataFrame]:
    """User function: one row per full ``step`` xp of each line, in frames of
    at most ``most`` rows, as a single line may give millions."""
    counts = np.maximum(batch["xp"].to_numpy(dtype="int64") // step, 0)
    ends = np.cumsum(counts)
    for start in range(0, int(counts.sum()), most):
        rows = np.arange(start, min(start + most, ends[-1]))
        line = np.searchsorted(ends, rows, side="right")
        out = batch.iloc[line][["file_path", "line_no", "name", "point"]].reset_index(drop=True)
        out["level"] = (rows - (ends - counts)[line] + 1).astype("int32")
        yield out


def user_function_fan_out(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Valid landed lines through a fan-out user function: one row per level;
    invalid lines are quarantined."""
    lines = stored_landed_lines(spark, tables_dir, work_dir or new_work_dir(spark, "user-fan-out"))
    return flat_map_batches(
        lines, xp_levels_of, "file_path string, line_no int, name string, point int, level int",
        columns=["file_path", "line_no", "name", "point", "xp"],
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return.

LANDED_CTE = """
lf_split AS (SELECT file_path, line_no, file_modified, string_split(value, ',') AS f FROM line_files),
landed AS (
  SELECT file_path, line_no, file_modified, f[1] AS name,
         TRY_CAST(f[2] AS INTEGER) AS point, TRY_CAST(f[3] AS INTEGER) AS xp
  FROM lf_split
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
)"""

LATE_LANDED_FILES_SQL = """WITH files AS (
  SELECT file_path, MAX(file_modified) AS file_modified, COUNT(*) AS lines,
         TRY_CAST(regexp_extract(file_path, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS path_date
  FROM line_files GROUP BY file_path
)
SELECT file_path, path_date, file_modified,
       CAST(CAST(timezone('UTC', file_modified) AS DATE) - path_date AS INTEGER) AS days_late, lines
FROM files WHERE path_date IS NOT NULL AND CAST(timezone('UTC', file_modified) AS DATE) > path_date"""

COPIED_LANDED_FILES_SQL = """WITH files AS (
  SELECT file_path, MAX(file_modified) AS file_modified, COUNT(*) AS lines,
         string_agg(value, chr(10) ORDER BY line_no) AS content
  FROM line_files GROUP BY file_path
), ranked AS (
  SELECT *, first_value(file_path) OVER w AS original_path, first_value(file_modified) OVER w AS original_modified
  FROM files WINDOW w AS (PARTITION BY lines, content ORDER BY file_modified, file_path)
)
SELECT file_path, original_path, CAST(lines AS INTEGER) AS lines,
       epoch_us(file_modified) - epoch_us(original_modified) AS delay_us
FROM ranked WHERE file_path <> original_path"""

COMBINE_FILE_PARTIALS_SQL = f"""WITH {LANDED_CTE}
SELECT name, CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp,
       COUNT(*) AS lines, COUNT(DISTINCT file_path) AS files
FROM landed GROUP BY name"""

SQL_TOTALS_OVER_FILES_SQL = f"""WITH {LANDED_CTE}
SELECT name, CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp FROM landed GROUP BY name"""

USER_FUNCTION_MAP_SQL = f"""WITH {LANDED_CTE}
SELECT file_path, line_no, name, CAST(point AS BIGINT) * xp AS total_score FROM landed"""

USER_FUNCTION_FAN_OUT_SQL = f"""WITH {LANDED_CTE}
SELECT file_path, line_no, name, point, CAST(k AS INTEGER) AS level
FROM landed, range(1, CAST(floor(xp / 25) AS BIGINT) + 1) r(k) WHERE xp >= 25"""

LANDED_FILE_REJECT_COUNTS_SQL = """WITH s AS (
  SELECT file_path, value, string_split(value, ',') AS f,
         string_split(regexp_replace(value, ',+$', ''), ',') AS kept FROM line_files
), r AS (
  SELECT file_path,
         CASE WHEN value = '' OR len(kept) < 3 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')) THEN 'not_integer'
              WHEN TRY_CAST(f[2] AS INTEGER) IS NULL OR TRY_CAST(f[3] AS INTEGER) IS NULL THEN 'out_of_range'
         END AS reason
  FROM s
), sizes AS (SELECT file_path, COUNT(*) AS lines FROM line_files GROUP BY 1)
SELECT r.file_path, r.reason, COUNT(*) AS rejects, MAX(sizes.lines) AS lines, COUNT(*) / MAX(sizes.lines) AS share
FROM r JOIN sizes USING (file_path) WHERE r.reason IS NOT NULL GROUP BY 1, 2"""

UNION_SOURCE_TOTALS_SQL = f"""WITH {LANDED_CTE},
tp_text AS (SELECT try(decode(value)) AS s FROM topic_records WHERE topic = 'player-lines'),
tp_split AS (SELECT string_split(s, ',') AS f FROM tp_text WHERE s IS NOT NULL),
tp AS (
  SELECT f[1] AS name, TRY_CAST(f[2] AS INTEGER) AS point, TRY_CAST(f[3] AS INTEGER) AS xp FROM tp_split
  WHERE len(f) >= 3
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
), both_ AS (
  SELECT name, point, xp, 1 AS t FROM tp UNION ALL SELECT name, point, xp, 0 AS t FROM landed
)
SELECT name, CAST(SUM(t) AS BIGINT) AS topic_lines, CAST(SUM(1 - t) AS BIGINT) AS file_lines,
       CAST(SUM(point) AS BIGINT) AS sum_point, CAST(SUM(xp) AS BIGINT) AS sum_xp
FROM both_ GROUP BY name"""

STRICT_FILE_LOAD_SQL = """WITH checked AS (
  SELECT *, string_split(value, ',') AS f FROM line_files
), marked AS (
  SELECT file_path, line_no, value, COALESCE(len(f) >= 3 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND regexp_full_match(f[3], '[+-]?[0-9]+')
    AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false) AS ok FROM checked
)
SELECT file_path, COUNT(*) AS lines, bool_and(ok) AS loaded, MIN(line_no) FILTER (NOT ok) AS bad_line_no,
       arg_min(value, line_no) FILTER (NOT ok) AS bad_value
FROM marked GROUP BY file_path"""
