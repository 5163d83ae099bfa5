"""Per-symbol indicators over rows in date order: returns, moving averages, crosses, volatility.

Every indicator uses one window ordering, ``partitionBy(stock_symbol).orderBy(price_date)``, so the
whole panel is planned as one shuffle by symbol and one sort, whatever subset of columns a caller
selects. Frames count rows, not calendar days: frame ``n`` is the row and up to ``n - 1`` before it,
and partial frames produce values. Since ``(symbol, date)`` is unique in the input, a symbol holds at
most one row per calendar day, which bounds the size of any window partition by the length of the
history rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import crossed_above, crossed_below, trend_signal, volatility_regime
from marketlens.functions.numeric import annualized, percent_change, price_range_pct, typical_price

SYMBOL, DATE = "stock_symbol", "price_date"
MA_WINDOWS = (20, 50, 200)
VOL_WINDOWS = (20, 50)

PRICE_METRIC_COLUMNS = [
    "price_date", "stock_symbol", "open_price", "high_price", "low_price", "close_price",
    "volume_traded", "daily_return_pct", "intraday_change_pct", "price_range_pct", "typical_price",
    "prev_close_price",
]
TREND_METRIC_COLUMNS = [
    "price_date", "stock_symbol", "close_price", "ma_20", "ma_50", "ma_200", "golden_cross",
    "death_cross", "trend_signal",
]
VOLATILITY_METRIC_COLUMNS = [
    "price_date", "stock_symbol", "close_price", "daily_return_pct", "volatility_20d",
    "volatility_50d", "annualized_volatility_20d", "annualized_volatility_50d", "volatility_regime",
    "trading_days_20d", "trading_days_50d",
]


def _ordered():
    return Window.partitionBy(SYMBOL).orderBy(DATE)


def _last(n: int):
    return _ordered().rowsBetween(-(n - 1), Window.currentRow)


def _running() -> Window:
    return _ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _zero() -> Column:
    return F.lit(0).cast("decimal(38,0)")


def _units(column: str) -> Column:
    """A ``DECIMAL(18,4)`` value in whole units of 0.0001, exactly."""
    return (F.col(column) * F.lit(10_000)).cast("decimal(38,0)")


def _running_sums(column: str, prefix: str, squares: bool = False) -> list[Column]:
    """Running unit sum (and sum of squares) and non-NULL count of ``column`` in date order."""
    cols = [F.sum(_units(column)).over(_running()).alias(f"{prefix}s1")]
    if squares:
        cols.append(F.try_sum(F.try_multiply(_units(column), _units(column))).over(_running()).alias(f"{prefix}s2"))
    cols.append(F.count(F.col(column)).over(_running()).alias(f"{prefix}k"))
    return cols


def _lagged(prefix: str, n: int, squares: bool = False) -> list[Column]:
    """The running sums ``n`` rows back (zero before the first row of the symbol)."""
    w = _ordered()
    names = ["s1", "s2", "k"] if squares else ["s1", "k"]
    return [
        F.coalesce(F.lag(f"{prefix}{x}", n).over(w), _zero() if x != "k" else F.lit(0)).alias(f"{prefix}{x}_{n}")
        for x in names
    ]


def _frame(prefix: str, x: str, n: int) -> Column:
    return F.col(f"{prefix}{x}") - F.col(f"{prefix}{x}_{n}")


def _mean(prefix: str, n: int) -> Column:
    """Frame mean to 4 places (half away from zero) from running unit sums; NULL for no values."""
    mean_units = F.round(F.try_divide(_frame(prefix, "s1", n), _frame(prefix, "k", n)), 0)
    return (mean_units / F.lit(10_000)).try_cast("decimal(18,4)")


def _stddev(prefix: str, n: int) -> Column:
    """Frame sample deviation to 4 places from exact unit sums; NULL below two values.

    Products of absurdly large values don't fit an exact number; they are taken as doubles then.
    """
    s1, s2, k = _frame(prefix, "s1", n), _frame(prefix, "s2", n), _frame(prefix, "k", n)
    exact = F.try_subtract(F.try_multiply(k.cast("decimal(38,0)"), s2), F.try_multiply(s1, s1)).cast("double")
    rough = k.cast("double") * s2.cast("double") - s1.cast("double") * s1.cast("double")
    spread = F.coalesce(exact, F.greatest(rough, F.lit(0.0)))
    var_units = spread / (k * (k - 1)).cast("double")
    return F.when(k >= 2, F.round(F.sqrt(var_units) / F.lit(10_000.0), 4))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def moving_means(df: DataFrame, column: str, windows: tuple[int, ...], prefix: str = "ma_") -> DataFrame:
    """Exact rolling means of a ``DECIMAL(18,4)`` column over the last ``n`` rows, to 4 places.

    Spark re-aggregates a sliding frame for every row, so a 200-row mean costs 200 decimal additions
    per row. Here a running sum and count (one addition per row) minus their values ``n`` rows back
    give the same frame sums exactly, in whole units of 0.0001; the mean is rounded half away from
    zero. NULL values are skipped; a frame without values gives NULL.
    """
    running = df.select("*", *_running_sums(column, "_m"))
    lagged = running.select("*", *[c for n in windows for c in _lagged("_m", n)])
    return _drop_helpers(lagged.select("*", *[_mean("_m", n).alias(f"{prefix}{n}") for n in windows]))


def rolling_volatility(df: DataFrame, column: str, windows: tuple[int, ...]) -> DataFrame:
    """Sample standard deviation and count of a ``DECIMAL(18,4)`` column over the last ``n`` rows.

    Running sums of the values and of their squares, in whole units of 0.0001, minus their values
    ``n`` rows back give each frame's sums exactly, so ``k * sum(x^2) - sum(x)^2`` is exact and only
    the final division and square root are floating point; each row costs O(1) instead of a pass over
    its frame. The deviation is rounded half away from zero to 4 places; NULL below two values.
    Adds ``volatility_{n}d`` (double) and ``trading_days_{n}d`` (non-NULL count).
    """
    running = df.select("*", *_running_sums(column, "_v", squares=True))
    lagged = running.select("*", *[c for n in windows for c in _lagged("_v", n, squares=True)])
    out = lagged.select(
        "*",
        *[c for n in windows for c in (_stddev("_v", n).alias(f"volatility_{n}d"),
                                        _frame("_v", "k", n).alias(f"trading_days_{n}d"))],
    )
    return _drop_helpers(out)


def window_indicators(staged: DataFrame) -> DataFrame:
    """The indicators that need other rows of a symbol: previous close, return, averages, crosses, volatility.

    The window functions are arranged in three dependent layers over one partitioning and order:
    (1) previous close and running sums of the close, (2) running sums of the return and the close
    sums ``n`` rows back, (3) previous averages and the return sums ``n`` rows back. Every frame is
    derived from running sums, so each row costs O(1) whatever the window length.
    """
    w = _ordered()
    layer1 = staged.select("*", F.lag("close_price").over(w).alias("prev_close_price"), *_running_sums("close_price", "_m"))
    priced = layer1.select("*", percent_change("close_price", "prev_close_price").alias("daily_return_pct"))
    layer2 = priced.select(
        "*",
        *[c for n in MA_WINDOWS for c in _lagged("_m", n)],
        *_running_sums("daily_return_pct", "_v", squares=True),
    )
    averaged = layer2.select("*", *[_mean("_m", n).alias(f"ma_{n}") for n in MA_WINDOWS])
    layer3 = averaged.select(
        "*",
        F.lag("ma_20").over(w).alias("_prev_ma_20"),
        F.lag("ma_50").over(w).alias("_prev_ma_50"),
        *[c for n in VOL_WINDOWS for c in _lagged("_v", n, squares=True)],
    )
    return _drop_helpers(layer3.select(
        "*",
        *[_stddev("_v", n).alias(f"volatility_{n}d") for n in VOL_WINDOWS],
        *[_frame("_v", "k", n).alias(f"trading_days_{n}d") for n in VOL_WINDOWS],
        crossed_above(F.col("ma_20"), F.col("ma_50"), F.col("_prev_ma_20"), F.col("_prev_ma_50")).alias("golden_cross"),
        crossed_below(F.col("ma_20"), F.col("ma_50"), F.col("_prev_ma_20"), F.col("_prev_ma_50")).alias("death_cross"),
    ))


def row_indicators(windowed: DataFrame) -> DataFrame:
    """Add the indicators that follow from each row of :func:`window_indicators` alone.

    A job that shuffles the rows first adds these afterwards, so that they are not moved.
    """
    return windowed.select(
        "*",
        percent_change("close_price", "open_price").alias("intraday_change_pct"),
        price_range_pct("high_price", "low_price", "close_price").alias("price_range_pct"),
        typical_price("high_price", "low_price", "close_price").alias("typical_price"),
        trend_signal("ma_20", "ma_50", "ma_200").alias("trend_signal"),
        *[annualized(F.col(f"volatility_{n}d")).alias(f"annualized_volatility_{n}d") for n in VOL_WINDOWS],
        volatility_regime("volatility_20d").alias("volatility_regime"),
    )


def indicator_panel(staged: DataFrame) -> DataFrame:
    """All price, trend and volatility indicators of staged prices in one window pass.

    Input columns: ``stock_symbol, price_date, open_price, high_price, low_price, close_price,
    volume_traded`` (others are carried along). Unused indicators are pruned by the optimizer.
    """
    return row_indicators(window_indicators(staged))


def price_metrics(staged: DataFrame) -> DataFrame:
    """Staged OHLCV with previous close, daily return, intraday change, price range, typical price."""
    return indicator_panel(staged).select(*PRICE_METRIC_COLUMNS)


def trend_metrics(staged: DataFrame) -> DataFrame:
    """Close with 20, 50 and 200-row moving averages, golden and death crosses and a trend label."""
    return indicator_panel(staged).select(*TREND_METRIC_COLUMNS)


def volatility_metrics(staged: DataFrame) -> DataFrame:
    """Close and return with 20 and 50-row volatility, annualized values, regime and return counts."""
    return indicator_panel(staged).select(*VOLATILITY_METRIC_COLUMNS)
