"""Wall-clock timestamp arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_lit(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def interval_lit(**duration: float) -> Column:
    """Return an interval literal from `timedelta` keyword arguments."""
    return F.make_dt_interval(secs=F.lit(timedelta(**duration).total_seconds()))


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval, such as the difference of two timestamps, to fractional seconds."""
    return interval.cast("decimal(18,6)").cast("double")


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    return truncate_to_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))
