"""Event-time expressions over epoch milliseconds, all in UTC.

Event times are client epoch milliseconds. Bucket boundaries are computed with
integer arithmetic on the milliseconds (floor division, so negative times
fall in the right bucket) and only then turned into timestamps, which keeps
them independent of the session time zone. Times outside the years 1 to 9999, which a
broken client clock can send, have no timestamp and no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 86_400_000


# 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999 UTC
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _c(c: Column | str) -> Column:
    """The column if its time lies in the supported years, else null."""
    millis = F.col(c) if isinstance(c, str) else c
    return F.when(millis.between(FIRST_MS, LAST_MS), millis)


def event_timestamp(millis: Column | str) -> Column:
    """The instant ``millis`` milliseconds after the epoch, milliseconds kept."""
    return F.timestamp_millis(_c(millis))


def event_date(millis: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond time."""
    m = _c(millis)
    return F.date_from_unix_date(F.floor(m / F.lit(DAY_MS)).cast("int"))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(DAY_MS // 1000)).cast("int"))


def window_start(millis: Column | str, width_ms: int) -> Column:
    """Start of the tumbling window ``[k*width, (k+1)*width)`` holding ``millis``."""
    m = _c(millis)
    return F.timestamp_millis(m - F.pmod(m, F.lit(width_ms).cast("long")))


def minute_start(millis: Column | str) -> Column:
    """Start of the UTC minute holding an epoch-millisecond time."""
    return window_start(millis, MINUTE_MS)


def day_start(millis: Column | str) -> Column:
    """Midnight UTC of the day holding an epoch-millisecond time."""
    return window_start(millis, DAY_MS)
