"""Exact rounding of ratios.

Rounding a double to a few places differs between engines at halves (1.005 is stored as
1.00499...). Ratios of integers are therefore rounded in integer arithmetic, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded to ``places`` decimals, half away from zero.

    Both sides must be integers. NULL when either is NULL or the denominator is 0.
    """
    scale = 10**places
    n = F.abs(numerator.cast("long"))
    d = F.abs(denominator.cast("long"))
    # Only the remainder is scaled as a long; a large total would overflow.
    whole = F.call_function("div", n, d).cast("decimal(20,0)") * F.lit(scale)
    rest = F.call_function("div", (n % d) * F.lit(2 * scale) + d, d * F.lit(2))
    signed = (whole + rest).cast("double") * F.signum(numerator) * F.signum(denominator)
    return F.when(d != 0, signed / F.lit(float(scale))).cast("double")


def rounded_integer_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to a whole number half away from zero, as an int."""
    n = numerator.cast("long")
    d = denominator.cast("long")
    quotient = F.call_function("div", F.abs(n) * F.lit(2) + F.abs(d), F.abs(d) * F.lit(2))
    return F.when(d != 0, quotient * F.signum(n).cast("long") * F.signum(d).cast("long")).cast("int")
