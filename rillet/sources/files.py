"""Landed text files as rows of (file_path, file_modified, line_no, value).

Files are read in splits, so a large file keeps many tasks busy.  A line's number
is its place in its split plus the lines of the splits before it, which are
counted first.  The file stream source takes new files oldest modification
first and records processed files in its checkpoint, so a restart neither
rereads nor skips a file; each micro-batch holds whole files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_path", "file_modified", "line_no", "value"]


def read_landed_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Lines of every file under ``root`` (searched recursively).

    ``file_path`` is the path relative to ``root``.  Lines end at a line feed; a
    final one doesn't start an extra empty line, and an empty file has no lines.
    """
    return numbered_lines(_lines(spark.read, root, glob))


def stream_landed_lines(spark: SparkSession, root: str, max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """New files under ``root`` as a stream of lines; in ``foreachBatch``,
    :func:`numbered_lines` gives them their numbers."""
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader, root, glob)


def _lines(reader, root: str, glob: str | None) -> DataFrame:
    """(value, file_path, file_modified, split), with ``split`` the place in the file where it starts."""
    reader = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    prefix = re.sub(r"^/+", "/", re.sub(r"^[a-zA-Z]+:(//[^/]*)?", "", root.rstrip("/")))
    # Paths are percent-encoded; url_decode would also turn "+" into a space.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    without_scheme = F.regexp_replace(decoded, r"^[a-zA-Z]+:(//[^/]*)?", "")
    return reader.load(root).select(
        "value",
        F.regexp_replace(without_scheme, r"^\Q" + prefix + r"\E/", "").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with their number in their file, from 1, in place of their split.

    ``lines`` must come straight from the files, where one task reads a split from
    start to end: then ids rise by one from line to line.  They may have been parsed
    meanwhile, but none dropped; their further columns stay.
    """
    further = [c for c in lines.columns if c not in ("file_path", "file_modified", "split")]
    lines = lines.withColumn("id", F.monotonically_increasing_id())
    splits = lines.groupBy("file_path", "split").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file_path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.join(splits, ["file_path", "split"])
    return numbered.select("file_path", "file_modified", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), *further)
