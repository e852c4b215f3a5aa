"""Calendar columns computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_week(ts: Column) -> Column:
    """The Monday of an instant's week in UTC."""
    return F.trunc(utc_date(ts), "week")


def utc_hour(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds, as a bigint."""
    return F.unix_micros(later) - F.unix_micros(earlier)
