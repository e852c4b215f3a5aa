"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["topic_records", "line_files", "people", "total_changes", "total_snapshots", "name_pool", "consumer_offsets"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _canon(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time()).isoformat()
    if isinstance(value, (np.floating, float)):
        return round(float(value), 6)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_canon(v) for v in value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_canon(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, duck_frame: pd.DataFrame) -> None:
    left = spark_df.toPandas()
    assert list(left.columns) == list(duck_frame.columns), (list(left.columns), list(duck_frame.columns))
    a, b = rows_of(left), rows_of(duck_frame)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the statement"
    for x, y in zip(a, b):
        assert x == y, f"first difference: {x} != {y}"
