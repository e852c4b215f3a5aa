"""Loading landed files all or nothing: one invalid line keeps the whole file out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.records import PLAYER_FIELDS, parse_lines, parse_with_status
from rillet.session import materialize
from rillet.sinks.versions import VersionedTables

FILES = "file_path string, lines bigint, loaded boolean, bad_line_no int, bad_value string"


def load_whole_files(lines: DataFrame, target: VersionedTables, fail_fast: bool = False) -> DataFrame:
    """Append the files of ``lines`` (file_path, line_no, value) whose lines are all valid.

    ``target`` gets two tables that change together: ``lines`` has the parsed lines
    of loaded files, ``files`` a row for each file with its number of ``lines``,
    whether it was ``loaded``, and its first invalid line.  Files that are there
    already are skipped, also when another load added them meanwhile.  With
    ``fail_fast`` an invalid line stops the load with an error that shows the line,
    and nothing is added.  Returns all rows of ``files``.
    """
    added = False
    while not added:
        seen = target.folders("files")
        new = lines.where("file_path is not null").join(target.read("files", FILES).select("file_path"), "file_path", "left_anti")
        if fail_fast:
            parse_lines(new, PLAYER_FIELDS, keep=("file_path", "line_no"), fail_fast=True).write.format("noop").mode("overwrite").save()
        tagged = parse_with_status(new, PLAYER_FIELDS, keep=("file_path", "line_no"))
        bad = F.min(F.when(F.col("status") == "rejected", F.struct("line_no", "raw")))
        files = tagged.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), bad.alias("bad"))
        files = materialize(files.select("file_path", "lines", F.col("bad").isNull().alias("loaded"), F.col("bad.line_no").alias("bad_line_no"), F.col("bad.raw").alias("bad_value")))
        parsed = tagged.where("status = 'parsed'").join(files.where("loaded"), "file_path", "left_semi").select("file_path", "line_no", "name", *PLAYER_FIELDS)
        added = files.isEmpty() or target.append({"lines": parsed, "files": files}, unless=lambda state: state.get("tables", {}).get("files", []) != seen)
    return target.read("files", FILES)
