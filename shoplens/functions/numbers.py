"""Exact ratios and percents, and money parsing.

Percents of counts are rounded half away from zero from the exact quotient, the way a
decimal engine would, using integer arithmetic only (a double ``round`` turns 23/160 into
14.37 instead of 14.38). Every ratio is NULL when its divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, y: Column) -> Column:
    """Exact integer floor division for integral columns (``x div y`` for positive ``y``)."""
    x, y = _col(x).cast("long"), _col(y).cast("long")
    y = F.nullif(y, F.lit(0))
    return F.call_function("div", x - F.pmod(x, y), y)


def pct(a, b) -> Column:
    """100 x a / b for non-negative integers, rounded half up to 2 decimals, as a double."""
    a, b = _col(a).cast("long"), _col(b).cast("long")
    return F.when(b != 0, floor_div(a * 20000 + b, b * 2) / F.lit(100.0))


def round_half_up_2(amount, n) -> Column:
    """amount / n rounded half up to 2 decimals for a non-negative money amount (2 decimals)
    and a positive count; NULL when n is 0 or amount is NULL."""
    cents = (_col(amount) * 100).cast("long")
    n = _col(n).cast("long")
    return F.when(n != 0, floor_div(cents * 2 + n, n * 2) / F.lit(100.0))


def ratio(a, b) -> Column:
    """a / b as a double, NULL when b is 0 or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def parse_currency(c, dtype: str = "double") -> Column:
    """Text such as ``$1,234.56`` to a number; text that is then not a number gives NULL."""
    plain = F.trim(F.translate(_col(c), "$,", ""))
    number = plain.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")  # a cast also accepts 12d and NaN
    return F.when(number, plain.try_cast(dtype))
