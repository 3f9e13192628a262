"""Plant calendar helpers: date keys, shifts and arithmetic on timezone-naive timestamps."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Start hours of the early, late and night shifts.
SHIFT_STARTS = (6, 14, 22)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def date_key(time: Column) -> Column:
    """Convert a timestamp or date to an integer yyyyMMdd key."""
    return month_key(time) * 100 + F.dayofmonth(time)


def month_key(time: Column) -> Column:
    """Convert a timestamp or date to an integer yyyyMM key."""
    return F.year(time) * 100 + F.month(time)


def date_parts(key: Column) -> dict[str, Column]:
    """Split a date key into ``year``, ``month`` and ``day``."""
    return {
        "year": (key / 10000).cast("int"),
        "month": (key / 100).cast("int") % 100,
        "day": key % 100,
    }


def shift_number(time: Column, starts: Sequence[int] = SHIFT_STARTS) -> Column:
    """Return the 1-based shift number. The last shift spans midnight and is the default for null timestamps."""
    hour = F.hour(time)
    day_shifts = [
        F.when((hour >= start) & (hour < end), number)
        for number, (start, end) in enumerate(pairwise(starts), start=1)
    ]
    return F.coalesce(*day_shifts, F.lit(len(starts)))


def production_date(time: Column, starts: Sequence[int] = SHIFT_STARTS) -> Column:
    """Return the start date of the timestamp's shift, so that night shifts are not split across dates."""
    return (time - F.make_dt_interval(hours=F.lit(starts[0]))).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end`` in plant time, which has no daylight saving."""
    return (end - start).cast("long")


def clock_seconds(time: Column) -> Column:
    """Convert a timestamp to whole seconds since the 1970 epoch in plant time."""
    return seconds_between(F.expr(_EPOCH), time)


def from_clock_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`clock_seconds`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * seconds


def time_slot(time: Column, length: int) -> Column:
    """Return the index of the ``length``-second time bucket that contains the timestamp."""
    return F.floor(clock_seconds(time) / length)
