"""Operators that run user-supplied Python functions over Arrow batches.

The user function receives a pandas DataFrame of input rows (one Arrow batch)
and returns a pandas DataFrame of output rows with the declared schema.  A
one-to-one function returns as many rows as it received; a fan-out function
may return any number, also as an iterator of frames when they are many.  Spark ships the batches to Python workers in
parallel, on tables and on streams alike; only the columns the function reads
cross into Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

BatchFunction = Callable[[pd.DataFrame], pd.DataFrame]
FanOutFunction = Callable[[pd.DataFrame], pd.DataFrame | Iterator[pd.DataFrame]]


def map_batches(df: DataFrame, fn: BatchFunction, schema: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply a one-to-one user function; the output must keep the row count."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            if len(out) != len(batch):
                raise ValueError(f"a one-to-one function returned {len(out)} rows for {len(batch)}")
            yield out

    source = df.select(*columns) if columns else df
    return source.mapInPandas(run, schema)


def flat_map_batches(
    df: DataFrame, fn: FanOutFunction, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Apply a user function that emits zero or more rows per input row.

    Frames are passed on one by one, so a function that yields small frames
    needs little memory however many rows it makes.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = fn(batch)
            for frame in [out] if isinstance(out, pd.DataFrame) else out:
                if len(frame):
                    yield frame

    source = df.select(*columns) if columns else df
    return source.mapInPandas(run, schema)


def register_row_generator(spark, name: str, fn: Callable[..., Iterator[tuple]], schema: str):
    """Register a per-row generator as a SQL table function ``name``.

    ``fn(*args)`` yields output tuples for one input row (zero or more).  The
    function runs as an Arrow-batched Python UDTF, usable from SQL with a
    ``LATERAL`` join, on tables and on streaming views alike::

        SELECT l.file_path, t.* FROM lines l, LATERAL name(l.xp) t
    """
    from pyspark.sql.functions import udtf

    class _Generator:
        def eval(self, *args):
            yield from fn(*args)

    table_function = udtf(_Generator, returnType=schema, useArrow=True)
    spark.udtf.register(name, table_function)
    return table_function
