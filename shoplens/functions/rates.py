"""Ratios, percents and engagement scores as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.config import INTERACTION_WEIGHTS, MONEY_DECIMAL


def conversion_rate(num: Column, den: Column) -> Column:
    """``num / den`` as a double, or 0 when ``den`` is 0 or NULL.

    Used for carts per view and purchases per cart; the ratio may exceed 1.
    """
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """``part / total * 100`` rounded to two decimals, halves to even.

    The rounding scales by 100 and rounds the double to the nearest integer
    (ties to even), the way a NumPy ``round(x, 2)`` does; it is not a decimal
    rounding of the printed value. A zero total gives 0.
    """
    share = part.cast("double") / total * 100
    return F.when(total > 0, F.rint(share * 100) / 100).otherwise(F.lit(0.0))


def interaction_score(
    views: Column, carts: Column, purchases: Column, weights: tuple[int, int, int] = INTERACTION_WEIGHTS
) -> Column:
    """Weighted engagement: ``views * w0 + carts * w1 + purchases * w2``."""
    wv, wc, wp = weights
    return views * F.lit(wv) + carts * F.lit(wc) + purchases * F.lit(wp)


def money(price: Column) -> Column:
    """A price as an exact decimal, so sums do not depend on row order."""
    return price.cast(MONEY_DECIMAL)


def money_to_double(total: Column) -> Column:
    """An exact decimal sum back to double; NULL (no purchases) becomes 0."""
    return F.coalesce(total.cast("double"), F.lit(0.0))
