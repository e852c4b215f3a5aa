"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rillet.session import new_work_dir

# Texts handed to a Python worker at once.  Texts may be long, so a batch is a
# few megabytes rather than Spark's default of 10,000 rows.
TEXTS_PER_BATCH = 1000


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of text columns, unless they are smaller already."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_BATCH:
        spark.conf.set(key, str(TEXTS_PER_BATCH))


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared checkpoint folder
    and return the stored table: later steps read files instead of repeating
    the work, also after an executor is lost.  ``options`` go to the Parquet writer."""
    path = new_work_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow column one by one; null counts as empty."""
    for value in column:
        yield value.as_py() or ""


def lists(values, lengths, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from the flat values and each row's length."""
    import numpy as np

    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text, label): at most ``rows`` labelled documents, by the hash of their key.

    Rows without a key or label are left out; of repeated keys, the texts stay.
    The label side holds at most ``rows`` rows of a few bytes, so it is broadcast.
    """
    from pyspark.sql import functions as F

    found = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).cast("int").alias("label"))
    found = found.orderBy(F.xxhash64("key"), "key").limit(rows)
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(found), "key")
