"""Label expressions for trend and volatility."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trend labels, first match wins.
STRONG_UPTREND = "strong_uptrend"
UPTREND = "uptrend"
STRONG_DOWNTREND = "strong_downtrend"
DOWNTREND = "downtrend"
NEUTRAL = "neutral"

# Volatility regimes of the daily 20-row volatility, with their lower bounds 1, 2 and 3.
INSUFFICIENT = "insufficient_data"
LOW = "low_volatility"
NORMAL = "normal_volatility"
ELEVATED = "elevated_volatility"
HIGH = "high_volatility"
UNKNOWN = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trend_signal(fast: Column | str, slow: Column | str, long: Column | str) -> Column:
    """Trend label from the 20, 50 and 200-row averages; NULL comparisons never match."""
    f, s, lg = _col(fast), _col(slow), _col(long)
    return (
        F.when((f > s) & (s > lg), STRONG_UPTREND)
        .when(f > s, UPTREND)
        .when((f < s) & (s < lg), STRONG_DOWNTREND)
        .when(f < s, DOWNTREND)
        .otherwise(NEUTRAL)
    )


def crossed_above(fast: Column, slow: Column, prev_fast: Column, prev_slow: Column) -> Column:
    """True when the fast average moved above the slow one on this row; never NULL."""
    return F.coalesce((fast > slow) & (prev_fast <= prev_slow), F.lit(False))


def crossed_below(fast: Column, slow: Column, prev_fast: Column, prev_slow: Column) -> Column:
    """True when the fast average moved below the slow one on this row; never NULL."""
    return F.coalesce((fast < slow) & (prev_fast >= prev_slow), F.lit(False))


def volatility_regime(vol: Column | str) -> Column:
    """Regime of the daily volatility; NaN is sent to ``unknown`` before any comparison."""
    v = _col(vol)
    return (
        F.when(v.isNull(), INSUFFICIENT)
        .when(F.isnan(v), UNKNOWN)
        .when(v < 1, LOW)
        .when(v < 2, NORMAL)
        .when(v < 3, ELEVATED)
        .when(v >= 3, HIGH)
        .otherwise(UNKNOWN)
    )
