"""Load-day parameters and predicates.

Days are ``yyyyMMdd`` strings, so they compare correctly as text and the
predicates below prune ``bdp_day`` partitions at the scan.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from adwarehouse.schema import DAY, STATUS

DAY_FORMAT = "%Y%m%d"


def parse_day(day: str) -> datetime.date:
    """Parse a ``yyyyMMdd`` day; anything else, or a non-calendar date, raises ValueError."""
    if not isinstance(day, str) or len(day) != 8 or not day.isascii() or not day.isdigit():
        raise ValueError(f"day must be yyyyMMdd, got {day!r}")
    return datetime.datetime.strptime(day, DAY_FORMAT).date()


def format_day(d: datetime.date) -> str:
    return d.strftime(DAY_FORMAT)


def validate_range(begin: str, end: str) -> tuple[str, str]:
    """Check both bounds before anything is read; returns them unchanged."""
    parse_day(begin)
    parse_day(end)
    return begin, end


def range_days(begin: str, end: str) -> list[str]:
    """The days a range selects: ``[begin, end)``, or just ``begin`` when equal."""
    b, e = parse_day(begin), parse_day(end)
    if b == e:
        return [begin]
    out, d = [], b
    while d < e:
        out.append(format_day(d))
        d += datetime.timedelta(days=1)
    return out


def on_day(day: str) -> Column:
    """Keep one load day."""
    parse_day(day)
    return F.col(DAY) == F.lit(day)


def on_day_stage(day: str, stage: str) -> Column:
    """Keep one stage on one day; codes compare as exact text, NULLs drop out."""
    return on_day(day) & (F.col(STATUS) == F.lit(stage))


def in_range(begin: str, end: str) -> Column:
    """Keep ``begin <= bdp_day < end``, or the one day when begin equals end."""
    validate_range(begin, end)
    if begin == end:
        return F.col(DAY) == F.lit(begin)
    return (F.col(DAY) >= F.lit(begin)) & (F.col(DAY) < F.lit(end))
