"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert these through the session
time zone, which shifts them around daylight-saving transitions. Interval arithmetic does not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400

_YEAR_ONE_TO_EPOCH_S = 62_135_596_800


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_to_interval(seconds: Column | int) -> Column:
    """Convert a whole number of seconds to an interval."""
    return F.lit(seconds).cast("interval second")


def exact_epoch_seconds(ts: Column) -> Column:
    """Return epoch seconds as a decimal with microsecond precision."""
    return (ts - _epoch()).cast("decimal(18,6)")


def epoch_seconds(ts: Column) -> Column:
    """Return whole epoch seconds. Counting from year 1 makes the cast floor pre-1970 times too."""
    year_one = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return (ts - year_one).cast("long") - _YEAR_ONE_TO_EPOCH_S


def from_epoch_seconds(seconds: Column) -> Column:
    return _epoch() + seconds_to_interval(seconds)


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round the integer ``value`` down to a multiple of ``width``."""
    return F.floor(value / width) * width


def period_start(ts: Column, width_s: int) -> Column:
    """Return the start of the ``width_s``-second period containing ``ts``, in epoch seconds."""
    return floor_to_multiple(epoch_seconds(ts), width_s)


def floor_time(ts: Column, width_s: int) -> Column:
    """Floor ``ts`` to the start of its ``width_s``-second period."""
    return from_epoch_seconds(period_start(ts, width_s))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18,6)").cast("double")
