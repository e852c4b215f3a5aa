"""Reports over landed files, given as rows (file_path, file_modified,
line_no, value): one row per line of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.time import micros_between, utc_date

PATH_DATE = r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def late_files(lines: DataFrame) -> DataFrame:
    """Files that arrived one or more days after the ``dt=`` date in their
    path; paths without a valid date are skipped."""
    files = lines.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"), F.count(F.lit(1)).alias("lines")
    )
    text = F.regexp_extract("file_path", PATH_DATE, 1)
    path_date = F.try_to_date(F.when(text != "", text), "yyyy-MM-dd")
    dated = files.withColumn("path_date", path_date).where(F.col("path_date").isNotNull())
    days = F.datediff(utc_date(F.col("file_modified")), F.col("path_date"))
    return dated.withColumn("days_late", days).where(F.col("days_late") >= 1).select(
        "file_path", "path_date", "file_modified", "days_late", "lines"
    )


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two order-sensitive content hashes.

    Each line's hash covers its line number and text; the file's hash is the
    sum of 31-bit slices of the line hashes, so no file is ever gathered into
    one row or one task.
    """
    def slice31(tag: str):
        return F.pmod(F.xxhash64(F.lit(tag), F.col("line_no"), F.col("value")), F.lit(1 << 31))

    return lines.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(slice31("a")).alias("_ha"),
        F.sum(slice31("b")).alias("_hb"),
    )


def copied_files(lines: DataFrame) -> DataFrame:
    """Files whose full content repeats a file landed earlier.

    Files with equal fingerprints form a group; each file is paired only with
    the group's original (smallest (file_modified, file_path)), never with
    every other member.  Each candidate pair is then confirmed line by line,
    so a hash collision cannot produce a false copy.
    """
    prints = _fingerprints(lines)
    group = ["lines", "_ha", "_hb"]
    originals = prints.groupBy(*group).agg(
        F.min(F.struct("file_modified", "file_path")).alias("_orig")
    )
    candidates = prints.join(originals, group).where(F.col("file_path") != F.col("_orig.file_path")).select(
        "file_path", F.col("_orig.file_path").alias("original_path"), "lines",
        micros_between(F.col("file_modified"), F.col("_orig.file_modified")).alias("delay_us"),
    )
    copy_lines = lines.select("file_path", "line_no", "value").join(candidates.select("file_path", "original_path"), "file_path")
    # Only the lines of files that are some candidate's original are shuffled.
    originals_used = candidates.select(F.col("original_path").alias("file_path")).distinct()
    orig_lines = lines.join(originals_used, "file_path", "left_semi").select(
        F.col("file_path").alias("original_path"), "line_no", F.col("value").alias("_orig_value")
    )
    matched = copy_lines.join(orig_lines, ["original_path", "line_no"]).where(
        F.col("value") == F.col("_orig_value")
    ).groupBy("file_path").agg(F.count(F.lit(1)).alias("_matched"))
    confirmed = candidates.join(matched, "file_path").where(F.col("_matched") == F.col("lines"))
    return confirmed.select("file_path", "original_path", F.col("lines").cast("int").alias("lines"), "delay_us")
