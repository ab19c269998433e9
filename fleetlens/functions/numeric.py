"""Exact rounding helpers.

Means and sums of values that were already rounded to two decimals are kept in
integer hundredths, so the final half-up or half-even rounding is exact and
does not depend on the order in which a distributed sum adds its terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(col: Column, scale: int = 0) -> Column:
    """Round half away from zero on the value's shortest decimal form."""
    return F.round(col, scale)


def half_even(col: Column, scale: int = 0) -> Column:
    """Banker's rounding."""
    return F.bround(col, scale)


def hundredths(col: Column) -> Column:
    """``round(x, 2)`` as a whole number of hundredths (long); NaN and null give null."""
    rounded = F.round(col, 2)
    return F.when(F.isnan(col), F.lit(None)).otherwise(F.round(rounded * 100).cast("long"))


def div_half_up(num: Column, den) -> Column:
    """``num / den`` rounded half away from zero, for long ``num`` and positive long ``den``."""
    den_col = den if isinstance(den, Column) else F.lit(den)
    mag = F.floor((F.abs(num) * 2 + den_col) / (den_col * 2))
    return F.when(num < 0, -mag).otherwise(mag).cast("long")


def mean_hundredths_half_up(total: Column, count: Column) -> Column:
    """Mean of ``count`` values summing to ``total`` hundredths, rounded half-up to 2 dp."""
    return F.when(count > 0, div_half_up(total, count) / F.lit(100.0))


def hundredths_half_even_int(total: Column) -> Column:
    """A sum held in hundredths, rounded half-even to a whole number (long)."""
    q = F.floor(total / 100)
    r = total - q * 100
    bump = F.when(r > 50, 1).when((r == 50) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return (q + bump).cast("long")


def ms_to_s(ts_ms: Column) -> Column:
    """Epoch milliseconds to whole seconds, rounded half-up (1499 ms -> 1, 1500 ms -> 2)."""
    return div_half_up(ts_ms, 1000)


def truncate_long(col: Column) -> Column:
    """Truncate a double toward zero as a long (−12.7 -> −12)."""
    return F.when(F.isnan(col), F.lit(None)).otherwise(col.cast("long"))
