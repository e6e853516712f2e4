"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the precision of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(n_micros: Column) -> Column:
    """Convert a non-negative duration from microseconds to seconds, rounding down."""
    return F.call_function("div", n_micros, F.lit(to_micros(timedelta(seconds=1))))


def slot(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    epoch_micros = F.unix_micros(time)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(slot(time, timedelta(days=1)).cast("int"))


def utc_week(time: Column) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(time), "week")
