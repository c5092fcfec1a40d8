"""Null-safe arithmetic, flags and rounding as Column expressions.

Missing, NaN and infinite values are all represented as SQL NULL; division never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-9


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value, or NULL when it is NaN or infinite."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def div(num, den) -> Column:
    """Division that gives NULL for a zero or missing divisor instead of raising.

    Inputs are made finite when bars are cleaned, so the quotient is finite too.
    """
    return F.try_divide(col(num), col(den))


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 when it is false or unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def round_half_up(c, places: int) -> Column:
    """Display rounding to ``places`` decimals (ties away from zero on the decimal value)."""
    return F.round(col(c), places)


def positive_part(c) -> Column:
    """max(c, 0), keeping NULL as NULL."""
    c = col(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0.0)))
