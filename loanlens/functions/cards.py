"""Column builders for the card feed: UTC calendar parts and month labels.

Calendar parts are computed from the instant's epoch microseconds, so they are exact UTC
values whatever the session time zone (no local wall-clock step, which would be ambiguous
in a daylight-saving fall-back hour). A ``timestamp_ntz`` column is taken as already
holding UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _is_ntz(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.TimestampNTZType)


def _micros_of_day(df: DataFrame, name: str) -> Column:
    return F.pmod(F.unix_micros(F.col(name)), F.lit(MICROS_PER_DAY))


def utc_date(df: DataFrame, name: str) -> Column:
    """The UTC calendar date of a timestamp column."""
    if _is_ntz(df, name):
        return F.to_date(F.col(name))
    m = F.unix_micros(F.col(name))
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(df: DataFrame, name: str) -> Column:
    """The UTC hour of day, 0-23."""
    if _is_ntz(df, name):
        return F.hour(F.col(name))
    return F.floor(_micros_of_day(df, name) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_month(df: DataFrame, name: str) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(df, name), "MM")


def month_label(month: Column) -> Column:
    """English short month and year, e.g. 'Jan 2024'."""
    return F.date_format(month, "MMM yyyy")


def utc_midnight(day: Column) -> Column:
    """The instant of midnight UTC starting a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))


def as_of_date(as_of) -> Column:
    """The reporting date parameter: a date, 'yyyy-MM-dd' text, or None for today."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def at_or_after_utc_day(df: DataFrame, name: str, day: Column) -> Column:
    """``name`` is at or after midnight UTC starting ``day``.

    The bound folds to a constant, so the comparison is pushed into the Parquet scan.
    """
    if _is_ntz(df, name):
        return F.col(name) >= day.cast("timestamp_ntz")
    return F.col(name) >= utc_midnight(day)
