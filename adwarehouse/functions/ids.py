"""Age, gender and form of the citizen-style ID text ``idcard``.

The ID is not validated or anchored: the birth year is digits 7-10 of the
first run of at least ten ASCII digits, and the gender digit is the 17th
digit of the first run of at least seventeen. Month and day of birth are
ignored, so age is simply ``as_of_year - birth year``. Without such a run the
value is NULL.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIRTH_YEAR = r"[0-9]{6}([0-9]{4})"
_GENDER_DIGIT = r"[0-9]{16}([0-9])"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def birth_year(idcard: str | Column) -> Column:
    return F.regexp_extract(_col(idcard), _BIRTH_YEAR, 1).try_cast("int")


def age(idcard: str | Column, as_of_year: int | None = None) -> Column:
    """``as_of_year`` minus the birth year; the year defaults to the current one."""
    year = F.lit(int(as_of_year)) if as_of_year is not None else F.year(F.current_date())
    return (year - birth_year(idcard)).cast("int")


def gender(idcard: str | Column) -> Column:
    """Parity of the gender digit: 0, 1 or NULL."""
    return (F.regexp_extract(_col(idcard), _GENDER_DIGIT, 1).try_cast("int") % 2).cast("int")


def idcard_form(idcard: str | Column) -> Column:
    """'missing', 'empty', 'id18' (17 digits then a digit, X or x), 'id15' or 'other'."""
    c = _col(idcard)
    return (
        F.when(c.isNull(), "missing")
        .when(c == "", "empty")
        .when(c.rlike(r"\A[0-9]{17}[0-9Xx]\z"), "id18")
        .when(c.rlike(r"\A[0-9]{15}\z"), "id15")
        .otherwise("other")
    )


def current_year() -> int:
    return datetime.date.today().year
