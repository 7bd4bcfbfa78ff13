"""Event time ``ct`` (epoch milliseconds) as local days and hours.

Pure arithmetic on the long value, so results do not depend on the session
time zone. The serving system's local time is UTC+08:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_OFFSET_MS = 8 * 3600 * 1000
DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ct: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    days = F.floor((_col(ct) + F.lit(offset_ms)) / F.lit(DAY_MS)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def local_day(ct: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Calendar day of ``ct`` in local time as ``yyyyMMdd``."""
    return F.date_format(local_date(ct, offset_ms), "yyyyMMdd")


def local_hour(ct: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Hour of day 0-23 of ``ct`` in local time."""
    return F.pmod(F.floor((_col(ct) + F.lit(offset_ms)) / F.lit(HOUR_MS)), F.lit(24)).cast("int")


def day_date(day: str | Column) -> Column:
    """A ``yyyyMMdd`` text as a date; NULL when it is not a calendar date."""
    return F.try_to_date(_col(day), "yyyyMMdd")


def hour_window_start_ms(ct: str | Column) -> Column:
    """Start of the UTC hour holding ``ct``, as epoch milliseconds."""
    return F.floor(_col(ct) / F.lit(HOUR_MS)) * F.lit(HOUR_MS)
