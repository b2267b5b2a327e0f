"""Exact decimal rounding and division.

Ratios are rounded half away from zero from the exact quotient.  Spark's
decimal division first rounds the quotient to a fixed scale, which a second
rounding can push over a half; ``div_round`` instead takes an integer quotient
from the remainder, so the result is exact for any decimal inputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def div_round_sql(num: str, den: str, scale: int = 2, precision: int = 18) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places.

    Null when ``den`` is 0 or either side is null.  With
    ``a = 2|num|·10^s + |den|`` and ``b = 2|den|``, ``floor(a / b)`` is the rounded
    magnitude; it is taken as ``(a - a % b) / b``, an exact integer division.
    """
    n = f"CAST(abs({num}) AS DECIMAL(28,10))"
    d = f"CAST(abs({den}) AS DECIMAL(28,10))"
    a = f"({n} * {2 * 10 ** scale} + {d})"
    b = f"({d} * 2)"
    q = f"CAST(({a} - {a} % {b}) / {b} AS DECIMAL(38,0))"
    sign = f"(CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END)"
    return (f"CASE WHEN {den} <> 0 THEN CAST(CAST({q} * {sign} AS DECIMAL(38,{scale})) "
            f"/ {10 ** scale} AS DECIMAL({precision},{scale})) END")


def pct_sql(part: str, whole: str, scale: int = 2, precision: int = 18) -> str:
    """SQL for ``100 × part / whole`` rounded half away from zero; null when ``whole`` is 0."""
    return div_round_sql(f"({part}) * 100", whole, scale, precision)


def div_round(num: str, den: str, scale: int = 2, precision: int = 18) -> Column:
    return F.expr(div_round_sql(num, den, scale, precision))


def pct(part: str, whole: str, scale: int = 2, precision: int = 18) -> Column:
    return F.expr(pct_sql(part, whole, scale, precision))


def round_half_up(name: str, scale: int = 2) -> Column:
    """Round half away from zero (decimal ``round``)."""
    return F.round(F.col(name), scale)


def round_half_even(name: str, scale: int = 2) -> Column:
    """Round half to even (banker's rounding, as NumPy does)."""
    return F.bround(F.col(name), scale)
