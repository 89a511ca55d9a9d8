"""Rounding that is half away from zero on the double value itself.

Spark's ``round(x, d)`` rounds the decimal text of a double, so 1.005 becomes
1.01 although its binary value is below 1.005.  Scaling first and rounding to
a whole number rounds the binary value, which is what SQL engines that work on
doubles report (1.005 -> 1.0), while exact ties such as 2.5 still go away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(value: Column, places: int = 0) -> Column:
    """Round ``value`` to ``places`` decimals, half away from zero."""
    if places == 0:
        return F.round(value.cast("double"), 0)
    scale = float(10**places)
    return F.round(value.cast("double") * F.lit(scale), 0) / F.lit(scale)


def rounded_mean(value: Column, places: int) -> Column:
    """Mean of ``value`` rounded to 1 or 2 ``places``, half away from zero.

    For values of at most two decimals, such as rates.  Hundredths are whole
    numbers, so their sum is exact and a mean of 8.185 gives 8.19 in any row order.
    """
    hundredths = F.avg(F.rint(value.cast("double") * F.lit(100.0)))
    return F.round(hundredths / F.lit(float(10 ** (2 - places))), 0) / F.lit(float(10**places))


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round ``value`` to ``places`` decimals, ties to the even neighbour."""
    if places == 0:
        return F.rint(value.cast("double"))
    scale = float(10**places)
    return F.rint(value.cast("double") * F.lit(scale)) / F.lit(scale)
