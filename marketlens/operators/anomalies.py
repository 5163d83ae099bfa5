"""Days on which a symbol's return or volume is far from what is normal for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_ROWS, LEAST_VALUES, FLAG_BEYOND = 60, 20, 6.0


def _median(values: Column) -> Column:
    """The median of an array without NULLs; NULL if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return (low + high) / 2


def _distance(value: str, history: str, median: str) -> Column:
    """How many median absolute deviations ``value`` is from the median; NULL if that is 0."""
    spread = _median(F.transform(history, lambda x: F.abs(x - F.col(median))))
    distance = F.try_divide(F.abs(F.col(value) - F.col(median)), spread)
    return F.when(F.size(history) >= LEAST_VALUES, distance)


def price_anomalies(metrics: DataFrame, beyond: float = FLAG_BEYOND) -> DataFrame:
    """Score every row of the price metrics against the symbol's 60 rows before it.

    ``return_score`` and ``volume_score`` are the distances of the daily return and of the logarithm of the volume
    from their medians over those rows, in median absolute deviations. A score is NULL with fewer than 20 values
    before the row, for a missing value, and if the deviation is 0. ``is_anomaly`` tells whether either is beyond
    ``beyond``. Medians are not moved by the jumps themselves, so one jump doesn't hide the next.
    """
    before = Window.partitionBy("stock_symbol").orderBy("price_date").rowsBetween(-HISTORY_ROWS, -1)
    log_volume = F.when(F.col("volume_traded") > 0, F.ln(F.col("volume_traded").cast("double")))
    rows = metrics.select(
        "stock_symbol", "price_date", "daily_return_pct", "volume_traded",
        F.col("daily_return_pct").cast("double").alias("_r"), log_volume.alias("_v"),
    )
    # The lists hold 60 values at most, whatever the length of the history.
    rows = rows.withColumns({f"{c}_past": F.collect_list(c).over(before) for c in ("_r", "_v")})
    rows = rows.withColumns({f"{c}_median": _median(F.col(f"{c}_past")) for c in ("_r", "_v")})
    scored = rows.select(
        "stock_symbol", "price_date", "daily_return_pct", "volume_traded",
        _distance("_r", "_r_past", "_r_median").alias("return_score"),
        _distance("_v", "_v_past", "_v_median").alias("volume_score"),
    )
    far = F.coalesce(F.greatest("return_score", "volume_score") > beyond, F.lit(False))
    return scored.withColumn("is_anomaly", far)
