"""Exact rounding of ratios and means.

Spark's decimal division keeps a fixed number of places, so rounding its result to
fewer places rounds twice (0.00499975 becomes 0.005000 and then 0.01). These helpers
round once, from the exact ratio: for an integral numerator ``n`` and a positive
integral denominator ``d``, ``round(n / d)`` half away from zero is
``sign(n) * ((2 * |n| + d) div (2 * d))``. All arithmetic is on ``decimal(38,0)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative ``decimal(38,0)`` values."""
    rem = F.pmod(a, b)
    return ((a - rem).cast(WIDE) / b).cast(WIDE)


def rounded_ratio(num: Column | str, den: Column | str, digits: int = 0,
                  num_scale: int = 0, den_scale: int = 0) -> Column:
    """``round(num / den, digits)``, half away from zero, from the exact ratio.

    ``num`` and ``den`` are exact values with at most ``num_scale`` and ``den_scale``
    decimal places (0 for integers). NULL when either is NULL or ``den`` is not
    positive. The result is a decimal with ``digits`` places.
    """
    num, den = _col(num), _col(den)
    # Scale both sides to integers and fold the wanted digits into the numerator:
    # num / den * 10^digits == n / d with n, d integral.
    n = (num * F.lit(10 ** (num_scale + den_scale + digits)).cast(WIDE)).cast(WIDE)
    d = (den * F.lit(10 ** (num_scale + den_scale)).cast(WIDE)).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    q = _int_div((two * F.abs(n) + d).cast(WIDE), (two * d).cast(WIDE))
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed / F.lit(10 ** digits).cast(WIDE)).cast(f"decimal(38,{digits})")
    return F.when(den > 0, value)


def rounded_mean(total: Column | str, count: Column | str, digits: int = 0,
                 scale: int = 0) -> Column:
    """Mean ``total / count`` rounded once to ``digits`` places; NULL for no values."""
    return rounded_ratio(total, count, digits, num_scale=scale)


def growth_percentage(base: Column | str, target: Column | str, digits: int = 2,
                      scale: int = 0) -> Column:
    """``round((target - base) * 100 / base, digits)``; NULL unless ``base > 0``.

    Any NULL operand gives NULL, as does a base of zero or below.
    """
    base, target = _col(base), _col(target)
    change = (target - base) * F.lit(100)
    return F.when(base > 0, rounded_ratio(change, base, digits, num_scale=scale,
                                          den_scale=scale))
