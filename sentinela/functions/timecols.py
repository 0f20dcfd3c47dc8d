"""Time expressions over epoch-millisecond columns.

Events carry time as epoch milliseconds. Reports format it in an explicit zone
(UTC by default) without depending on the session time zone: the millisecond
count is turned into a zone-free wall-clock timestamp, shifted to the wanted
zone, and only then formatted. Range filters compare the raw millisecond column
against bounds computed once on the driver, so they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"


def wall_clock(ms: Column, tz: str = UTC) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the wall-clock time in `tz`."""
    utc = F.timestamp_add("MILLISECOND", ms, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    if tz == UTC:
        return utc
    return F.convert_timezone(F.lit(UTC), F.lit(tz), utc)


def event_date(ms: Column, tz: str = UTC) -> Column:
    """Calendar date of an epoch-ms instant in `tz`, as a 'yyyy-MM-dd' string."""
    return F.date_format(wall_clock(ms, tz), "yyyy-MM-dd")


def event_minute(ms: Column, tz: str = UTC) -> Column:
    """'yyyy-MM-dd HH:mm' of an epoch-ms instant in `tz`."""
    return F.date_format(wall_clock(ms, tz), "yyyy-MM-dd HH:mm")


def hour_of_day(ms: Column, tz: str = UTC) -> Column:
    """Hour 0-23 of an epoch-ms instant in `tz`, as an integer."""
    return F.hour(wall_clock(ms, tz))


def epoch_ms(day: dt.date | str, hour: int = 0, tz: str = UTC) -> int:
    """Epoch milliseconds of the start of `hour` on `day` in `tz`."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(tz)) + dt.timedelta(hours=hour)
    return int(start.timestamp() * 1000)


def day_range_ms(first_day: dt.date | str, last_day: dt.date | str | None = None, tz: str = UTC) -> tuple[int, int]:
    """Half-open [start, end) epoch-ms range covering whole days in `tz`."""
    if isinstance(first_day, str):
        first_day = dt.date.fromisoformat(first_day)
    if last_day is None:
        last_day = first_day
    if isinstance(last_day, str):
        last_day = dt.date.fromisoformat(last_day)
    return epoch_ms(first_day, 0, tz), epoch_ms(last_day + dt.timedelta(days=1), 0, tz)


def in_range(ms: Column, bounds: tuple[int, int]) -> Column:
    start, end = bounds
    return (ms >= F.lit(start)) & (ms < F.lit(end))
