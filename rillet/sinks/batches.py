"""Tables written per micro-batch, keyed by batch id.

An updating aggregate emits only the rows that changed in each micro-batch.
Each write of a batch goes to a new folder ``batch_id=N/write=T`` and counts
once it holds Spark's ``_SUCCESS`` marker; of several writes of one batch, the
last replaces the others.  So a micro-batch that runs again after a restart is
computed in full, which keeps the job's state whole, and its rows count once.
Nothing is ever deleted.  The current state is read back as the row with the
highest batch id per key.
"""

from __future__ import annotations

import re
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders whose path fits a pattern with ``*``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()) for f in found or []]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` has completed."""
    return bool(list_files(spark, f"{folder}/_SUCCESS"))


def has_batch(spark: SparkSession, path: str, batch_id: int) -> bool:
    """True when a write of this micro-batch has completed."""
    return bool(list_files(spark, f"{path}/batch_id={batch_id}/write=*/_SUCCESS"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows, in place of what an earlier write of it stored."""
    df.write.parquet(f"{path}/batch_id={batch_id}/write={time.time_ns()}")


def require_new_output(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on an output that holds batches of another.

    Batch ids start at 0 again with a new checkpoint, so the old batches with
    higher ids would hide the new totals.
    """
    if not list_files(spark, f"{checkpoint}/metadata") and list_files(spark, f"{path}/batch_id=*/write=*/_SUCCESS"):
        raise ValueError(f"{path} holds batches of another checkpoint than {checkpoint}; write to a new folder, or keep that checkpoint")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All stored rows with their ``batch_id``; of each batch, the last completed write."""
    last: dict[str, tuple[int, str]] = {}
    for marker in list_files(spark, f"{path}/batch_id=*/write=*/_SUCCESS"):
        folder = marker.removesuffix("/_SUCCESS")
        batch, write = re.search(r"batch_id=([^/]+)/write=(\d+)$", folder).groups()
        last[batch] = max(last.get(batch, (0, "")), (int(write), folder))
    if not last:
        raise FileNotFoundError(f"no completed batch in {path}")
    return spark.read.option("basePath", path).parquet(*(folder for _, folder in last.values())).drop("write")


def latest_per_key(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row with the highest batch id per key (pre-aggregated per task)."""
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_l"))
    return latest.select(*keys, "_l.*")
