"""Exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero on the exact ratio.

    Both inputs are integers; the rounding is done in integer arithmetic, so
    28.5 rounds to 29 and a ratio such as 0.28499... is never nudged across a
    rounding boundary by floating point. NULL when the denominator is 0 or NULL.
    """
    scale = 10 ** places
    wide = "decimal(38,0)"  # integer arithmetic that cannot overflow for counts and sums
    n = numerator.cast(wide)
    d = denominator.cast(wide)
    a = F.abs(n) * F.lit(2 * scale).cast(wide) + d
    b = d * F.lit(2).cast(wide)
    quotient = ((a - F.pmod(a, b)) / b).cast("double")
    return F.when(d != 0, F.signum(n.cast("double")) * quotient / F.lit(float(scale)))


def round_half_even(value: Column, places: int) -> Column:
    """Banker's rounding of a double, as used for published probabilities."""
    return F.bround(value, places)
