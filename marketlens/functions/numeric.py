"""Exact decimal rules shared by every price calculation.

Prices are held as ``DECIMAL(18,4)``. Percentages are computed on exact decimals, rounded half away
from zero to 9 places and then, after the scaling by 100, to 4 places. Doubles only appear for
volatility, which is a standard deviation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"
WIDE_TYPE = "decimal(38,9)"
TRADING_DAYS_PER_YEAR = 252


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(x: Column | str) -> Column:
    """The double itself, or NULL when it is NULL, NaN or infinite."""
    x = _col(x)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def stage_price(x: Column | str) -> Column:
    """Float price to ``DECIMAL(18,4)``: round half away from zero to 9 places, then to 4.

    NULL, NaN and infinite inputs, and values too large for the type, give NULL.
    """
    wide = finite(x).try_cast(WIDE_TYPE)
    return F.round(wide, 4).try_cast(PRICE_TYPE)


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` to 4 places; NULL on a NULL input or zero divisor."""
    c, p = _col(current), _col(previous)
    ratio = F.round(F.try_divide(c - p, p), 9)
    return F.round(ratio * F.lit(100), 4).try_cast(PRICE_TYPE)


def price_range_pct(high: Column | str, low: Column | str, close: Column | str) -> Column:
    """``(high - low) / close * 100`` to 4 places; NULL on a zero close."""
    ratio = F.round(F.try_divide(_col(high) - _col(low), _col(close)), 9)
    return F.round(ratio * F.lit(100), 4).try_cast(PRICE_TYPE)


def typical_price(high: Column | str, low: Column | str, close: Column | str) -> Column:
    """``(high + low + close) / 3`` rounded half away from zero to 4 places."""
    return F.round((_col(high) + _col(low) + _col(close)) / F.lit(3), 4).try_cast(PRICE_TYPE)


def rounded_mean(x: Column | str, window=None) -> Column:
    """Exact decimal mean rounded half away from zero to 4 places, over ``window`` if given."""
    mean = F.avg(_col(x))
    if window is not None:
        mean = mean.over(window)
    return F.round(mean, 4).try_cast(PRICE_TYPE)


def annualized(vol: Column | str, periods: int = TRADING_DAYS_PER_YEAR) -> Column:
    """Daily volatility scaled by the square root of the periods per year, to 4 places."""
    return F.round(_col(vol) * F.lit(math.sqrt(periods)), 4)


def cents_to_dollars(cents: Column | str) -> Column:
    """Whole cents to a ``DECIMAL(16,2)`` amount in dollars; NULL when it does not fit."""
    return (_col(cents).try_cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(16,2)")
