"""Record-level transforms: parse, map, fan out, rename, reshape, encode.

None of these shuffles: each is a projection, filter or generator that Spark
pipelines into the scan's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rillet.functions import seeded
from rillet.functions.lines import decode_utf8, is_utf8, split_line, strict
from rillet.functions.text import csv_line, json_object, point_message, tuple_line

PLAYER_FIELDS = ("point", "xp")
SCORE_FIELDS = ("score", "level")


def _text_and_validity(df: DataFrame, value_col: str) -> tuple[Column, Column | None]:
    value = F.col(value_col)
    if isinstance(df.schema[value_col].dataType, BinaryType):
        return value.cast("string"), is_utf8(value)
    return value, None


def parse_lines(
    df: DataFrame,
    int_fields: Sequence[str] = PLAYER_FIELDS,
    keep: Sequence[str] = (),
    value_col: str = "value",
    fail_fast: bool = False,
) -> DataFrame:
    """Parse ``name,<int>,<int>...`` lines into typed columns.

    ``value_col`` may be text or a binary payload (then it must be valid
    UTF-8).  The result has ``keep`` columns, ``name`` and one int column per
    ``int_fields`` entry.  Invalid lines are dropped; with ``fail_fast`` the
    query fails at the first invalid line instead.
    """
    text, text_ok = _text_and_validity(df, value_col)
    line = split_line(text, len(int_fields), text_ok)
    outputs = [(c, F.col(c)) for c in keep] + [("name", line.name)]
    outputs += list(zip(int_fields, line.ints))
    if fail_fast:
        raw = F.coalesce(decode_utf8(F.col(value_col).cast("binary")), F.lit("NULL"))
        message = F.concat(F.lit("invalid line ("), line.reason, F.lit("): "), raw)
        return df.select(*[strict(c, line.valid, message).alias(n) for n, c in outputs])
    return df.where(line.valid).select(*[c.alias(n) for n, c in outputs])


def line_rejects(
    df: DataFrame,
    n_ints: int = 2,
    keep: Sequence[str] = (),
    value_col: str = "value",
) -> DataFrame:
    """The quarantine side of :func:`parse_lines`.

    One row per invalid line with ``keep`` columns, ``raw`` (the line as text,
    invalid UTF-8 replaced by U+FFFD; NULL for a NULL payload) and ``reason``,
    the first failed rule.
    """
    text, text_ok = _text_and_validity(df, value_col)
    line = split_line(text, n_ints, text_ok)
    raw = decode_utf8(F.col(value_col)) if text_ok is not None else F.col(value_col)
    return (
        df.select(*keep, raw.alias("raw"), line.reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def parse_with_status(
    df: DataFrame,
    int_fields: Sequence[str] = PLAYER_FIELDS,
    keep: Sequence[str] = (),
    value_col: str = "value",
) -> DataFrame:
    """Every line once, parsed or rejected, with a ``status`` column.

    Valid lines carry ``name`` and the int fields; invalid ones carry
    ``raw`` and ``reason``.  Writing this partitioned by ``status`` stores
    the parsed table and its quarantine side by side in one pass over the
    input (see :func:`rillet.plans.tables.store_parsed`).
    """
    text, text_ok = _text_and_validity(df, value_col)
    line = split_line(text, len(int_fields), text_ok)
    raw = decode_utf8(F.col(value_col)) if text_ok is not None else F.col(value_col)
    ok = line.valid
    cols = [F.col(c) for c in keep]
    cols.append(F.when(ok, line.name).alias("name"))
    cols += [F.when(ok, v).alias(n) for v, n in zip(line.ints, int_fields)]
    cols += [F.when(~ok, raw).alias("raw"), F.when(~ok, line.reason).alias("reason")]
    cols.append(F.when(ok, F.lit("parsed")).otherwise(F.lit("rejected")).alias("status"))
    return df.select(*cols)


def multiply(df: DataFrame, left: str, right: str, out: str) -> DataFrame:
    """Replace two int columns by their 64-bit product (no 32-bit wrap)."""
    cols = [c for c in df.columns if c not in (left, right)]
    return df.select(*cols, (F.col(left).cast("long") * F.col(right)).alias(out))


def fan_out_seeded(
    df: DataFrame,
    identity: Sequence[str],
    seed: int,
    max_rows: int = 5,
    point_bound: int = 1000,
    xp_bound: int = 100,
) -> DataFrame:
    """One to ``max_rows`` rows per input row, with seeded ``point`` and ``xp``.

    The count and the values are functions of (seed, identity columns, i)
    alone, so the output does not depend on partitioning.  ``i`` numbers the
    rows of one input row from 0.
    """
    ident = [F.col(c) for c in identity]
    count = seeded.draw_below(max_rows, seed, "count", *ident) + 1
    fanned = df.withColumn("i", F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))))
    i = F.col("i")
    return fanned.withColumn(
        "point", seeded.draw_below(point_bound, seed, "point", *ident, i).cast("int")
    ).withColumn("xp", seeded.draw_below(xp_bound, seed, "xp", *ident, i).cast("int"))


def fan_out_levels(df: DataFrame, xp_col: str = "xp", step: int = 25, out: str = "level") -> DataFrame:
    """One row per full ``step`` of ``xp``: levels 1 .. floor(xp / step).

    A value below ``step`` (zero and negatives included) gives no row; there
    is no cap on the count.
    """
    n = F.floor(F.col(xp_col) / step).cast("int")
    levels = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return df.withColumn(out, F.explode(levels))


def select_alias(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` and rename them to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def add_processing_time(df: DataFrame, name: str = "event_time", clock: Column | None = None) -> DataFrame:
    """Append the processing time as ``name``; refuse to overwrite a column.

    Spark reads the clock once per query (per micro-batch on a stream).
    ``clock`` replaces it, for example to pin the time in a test.
    """
    if name in df.columns:
        raise ValueError(f"input already has a column named {name!r}")
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


def to_tuple(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Named columns to positional fields ``_1, _2, ...`` in the given order."""
    columns = list(columns or df.columns)
    return df.select(*[F.col(c).alias(f"_{i + 1}") for i, c in enumerate(columns)])


def from_tuple(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Positional columns back to named ones, by position."""
    return df.toDF(*names)


def to_record(df: DataFrame, record: str = "record") -> DataFrame:
    """All columns packed into one struct column."""
    return df.select(F.struct(*df.columns).alias(record))


def from_record(df: DataFrame, record: str = "record") -> DataFrame:
    """One column per field of a struct column."""
    return df.select(f"{record}.*")


def encode_csv(df: DataFrame, columns: Sequence[str], out: str = "value") -> DataFrame:
    """Render ``columns`` as one unquoted CSV line per row."""
    return df.select(csv_line(*[F.col(c) for c in columns]).alias(out))


def encode_tuple_text(df: DataFrame, columns: Sequence[str], out: str = "value") -> DataFrame:
    """Render ``columns`` as ``(a,b,c)`` lines."""
    return df.select(tuple_line(*[F.col(c) for c in columns]).alias(out))


def encode_json(df: DataFrame, columns: Sequence[str], out: str = "value") -> DataFrame:
    """Render ``columns`` as one JSON object per row (NULLs kept as null)."""
    return df.select(json_object(*columns).alias(out))


def encode_point_message(df: DataFrame, name: str = "name", point: str = "point", out: str = "value") -> DataFrame:
    """Render (name, point) as the producer's exact JSON text."""
    return df.select(point_message(F.col(name), F.col(point)).alias(out))
