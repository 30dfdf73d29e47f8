"""Calendar expressions: Sunday-start weeks, periods, dates from text or day counts, ages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.numbers import floor_div


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week(c: str | Column) -> Column:
    """Week of the year with weeks starting on Sunday, numbered 0-53.

    Days before the year's first Sunday are week 0 (2011-12-31 is 52, 2012-01-01 is 1,
    2013-01-01 is 0). Spark's ``weekofyear`` is ISO (Monday) based, so it is not used.
    """
    d = F.to_date(_col(c))
    return floor_div(F.dayofyear(d) + 7 - F.dayofweek(d), F.lit(7)).cast("int")


def label_period(ts: str | Column, cutover: str, before: str, after: str) -> Column:
    """``before`` for times earlier than ``cutover``, ``after`` from it on; NULL time stays NULL."""
    t = _col(ts)
    cut = F.lit(cutover).cast("timestamp")
    return F.when(t < cut, F.lit(before)).when(t >= cut, F.lit(after))


def parse_date(c: str | Column, formats: Sequence[str] = ("yyyy-MM-dd",)) -> Column:
    """Text to a date, trying each format in turn; unparseable text gives NULL."""
    x = _col(c)
    return F.coalesce(*[F.try_to_timestamp(x, F.lit(f)) for f in formats]).cast("date")


def serial_to_date(c: str | Column, origin: str = "1900-01-01") -> Column:
    """A day count after ``origin`` as a date; fractional days are truncated."""
    return F.date_add(F.lit(origin).cast("date"), _col(c).cast("int"))


def age_in_years(dob: str | Column, as_of: str | Column) -> Column:
    """Whole years from ``dob`` to ``as_of``: the year difference, minus one if the birthday
    has not come yet (2000-02-29 to 2023-02-28 is 22)."""
    b = F.to_date(_col(dob))
    a = F.to_date(F.lit(as_of)) if isinstance(as_of, str) else F.to_date(as_of)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_class(age: str | Column) -> Column:
    """Age to its decade, rounding half to even: 25 gives 20, 35 and 45 give 40, 55 gives 60."""
    return (F.bround(_col(age).cast("decimal(10,0)") / 10, 0) * 10).cast("int")
