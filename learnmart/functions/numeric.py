"""Exact decimal means and ratios.

Spark turns integer division and ``avg`` of integers into doubles, which can
round 14.375 down to 14.37. These helpers keep every quotient in decimals
with ample scale and round half away from zero once, at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnmart.functions.columns import as_col

_WIDE = "decimal(20,0)"


def _dec(c: Column, scale: int) -> Column:
    return c.cast(f"decimal({20 + scale},{scale})") if scale else c.cast(_WIDE)


def exact_ratio(num, den, scale: int = 2, num_scale: int = 0) -> Column:
    """``round(num / den, scale)`` in decimals; NULL when ``den`` is 0 or NULL."""
    n = _dec(as_col(num), num_scale)
    d = as_col(den).cast(_WIDE)
    return F.round(F.try_divide(n, d), scale)


def exact_mean(value, scale: int = 2, in_scale: int = 2, digits: int = 28) -> Column:
    """Aggregate: mean of non-NULL values, rounded half away from zero.

    ``in_scale`` is the number of decimals the values carry (0 for integers),
    ``digits`` that of all their digits. Sums of up to 8 digits are kept as
    longs, which is much faster.
    """
    c = as_col(value).cast(f"decimal({digits},{in_scale})")
    return mean_of(F.sum(c), F.count(c), scale, in_scale)


def mean_of(total: Column, count: Column, scale: int = 2, in_scale: int = 2) -> Column:
    """The mean of ``count`` values that sum to ``total``; NULL for no values.

    Works in whole units of the last place kept: ``(2 |total| + n) div 2 n`` is
    the rounded mean exactly, for sums of up to 28-digit values.
    """
    total, n = total.cast(f"decimal(38,{in_scale})"), F.nullif(count, F.lit(0)).cast(_WIDE)
    units = F.call_function("div", F.abs(total) * F.lit(2 * 10 ** scale) + n, n * F.lit(2))
    return (F.signum(total.cast("double")).cast("int") * units.cast(_WIDE)
            * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(28,{scale})")


def percent(num, den, scale: int = 2, on_zero=None) -> Column:
    """``100 * num / den`` rounded; ``on_zero`` when ``den`` is not positive.

    ``on_zero=None`` gives NULL for a zero denominator.
    """
    n = as_col(num).cast(_WIDE) * F.lit(100)
    d = as_col(den)
    r = F.round(F.try_divide(n.cast(_WIDE), d.cast(_WIDE)), scale)
    if on_zero is None:
        return r
    return F.when(d > 0, r).otherwise(F.lit(on_zero).cast(f"decimal(20,{scale})"))
