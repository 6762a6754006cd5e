"""Exact money and ratio arithmetic.

Money is ``decimal(18,2)`` and sums are ``decimal(28,2)``, so totals do not
depend on how rows are partitioned. Ratios and averages are rounded half away
from zero from the exact integer quotient, never from a float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schema import MONEY, MONEY_SUM

_WIDE = "decimal(38,0)"


def money(col: Column) -> Column:
    return col.cast(MONEY)


def round_money(col: Column) -> Column:
    """Round a decimal to cents, half away from zero, as decimal(18,2)."""
    return F.round(col, 2).cast(MONEY)


def money_sum(col: Column) -> Column:
    return F.sum(col).cast(MONEY_SUM)


def to_cents(col: Column) -> Column:
    """A decimal amount as a whole number of cents."""
    return (col * 100).cast(_WIDE)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator to ``places`` decimals, half away from zero.

    Both sides must be whole numbers (counts, day sums, cents). The value is
    ``(2|n|*10^p + |d|) div (2|d|)`` scaled back, with the sign applied
    separately, so the result is exact at any magnitude. NULL when the
    denominator is zero or NULL. Returned as double.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    scale = 10**places
    abs_n = F.abs(n)
    abs_d = F.abs(d)
    quotient = F.call_function(
        "div",
        abs_n * F.lit(2 * scale).cast(_WIDE) + abs_d,
        abs_d * F.lit(2).cast(_WIDE),
    )
    signed = quotient * F.signum(n) * F.signum(d)
    return F.when(d != 0, (signed / F.lit(scale)).cast("double"))


def rounded_mean(total: Column, count: Column, places: int = 1) -> Column:
    return rounded_ratio(total, count, places)


def rounded_pct(part: Column, whole: Column, places: int) -> Column:
    """100 * part / whole, rounded; NULL for a zero whole."""
    return rounded_ratio(part.cast(_WIDE) * F.lit(100).cast(_WIDE), whole, places)
