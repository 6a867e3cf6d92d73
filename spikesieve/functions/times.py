"""Arithmetic on plant-local timestamps, which have no time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]`` with a space or T separator; null if invalid."""
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def truncate_time(unit: str, timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its ``minute``, ``hour`` or ``day``."""
    origin = timestamp_ntz_lit(datetime.min)
    return origin + (timestamp - origin).cast(f"interval {unit}")


def elapsed(start: Column, end: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return call_function("div", end - start, lit(unit))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return elapsed(timestamp_ntz_lit(datetime.min), timestamp, width)
