"""Reports over the indicator panel and the fact: breadth, movers, returns, risk, calendars.

All of them are grouped aggregations or windows keyed by symbol, date or sector. Grouped
aggregations are combined on the map side, so a hot date or sector is reduced before it is shuffled;
per-day rankings keep only the top rows of each group before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.labels import HIGH
from marketlens.functions.numeric import percent_change
from marketlens.operators.joins import join_small


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def sector_daily_performance(fact: DataFrame) -> DataFrame:
    """Per sector and day: stocks, advancers, decliners, mean return and traded volume.

    ``fact`` carries the paired profile's sector as ``_sector``; a NULL sector is its own group.
    """
    ret = F.col("daily_return_pct")
    return fact.groupBy(F.col("_sector").alias("sector"), "price_date").agg(
        F.count(F.lit(1)).alias("stocks"),
        _count_if(ret > 0).alias("advancers"),
        _count_if(ret < 0).alias("decliners"),
        F.avg(ret.cast("double")).alias("mean_return_pct"),
        F.sum("volume_traded").alias("total_volume"),
    )


def market_breadth_daily(panel: DataFrame) -> DataFrame:
    """Per day: symbols, advancers, decliners, unchanged and the equal-weight mean return."""
    ret = F.col("daily_return_pct")
    return panel.groupBy("price_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        _count_if(ret > 0).alias("advancers"),
        _count_if(ret < 0).alias("decliners"),
        _count_if(ret == 0).alias("unchanged"),
        F.avg(ret.cast("double")).alias("mean_return_pct"),
    )


def top_movers(panel: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` biggest gainers and losers by daily return of every day.

    Each row is offered once per direction with a signed sort key, so one window ranks both
    directions; the ``rank <= k`` filter lets Spark keep only ``k`` rows per group before the
    shuffle.
    """
    rows = panel.where(F.col("daily_return_pct").isNotNull()).select(
        "price_date", "stock_symbol", "daily_return_pct",
        F.explode(F.array(F.lit("gainer"), F.lit("loser"))).alias("direction"),
    )
    signed = F.when(F.col("direction") == "gainer", -F.col("daily_return_pct")).otherwise(F.col("daily_return_pct"))
    w = Window.partitionBy("price_date", "direction").orderBy(signed.asc(), F.col("stock_symbol").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("price_date", "direction", F.col("rank").cast("int"), "stock_symbol", "daily_return_pct")
    )


def volatility_heatmap(fact: DataFrame) -> DataFrame:
    """Per sector and month: mean 20-row volatility, distinct symbols and high-volatility days."""
    return fact.groupBy(
        F.col("_sector").alias("sector"), F.trunc("price_date", "month").alias("month")
    ).agg(
        F.avg("volatility_20d").alias("mean_volatility_20d"),
        F.countDistinct("stock_symbol").alias("symbols"),
        _count_if(F.col("volatility_regime") == HIGH).alias("high_days"),
    )


def yearly_returns(staged: DataFrame) -> DataFrame:
    """Per symbol and calendar year: first and last non-NULL close, trading days and the return."""
    known = F.col("close_price").isNotNull()
    point = F.struct(F.col("price_date").alias("d"), F.col("close_price").alias("c"))
    agg = staged.groupBy("stock_symbol", F.year("price_date").alias("year")).agg(
        F.min(F.when(known, point)).alias("_first"),
        F.max(F.when(known, point)).alias("_last"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    return agg.where(F.col("_first").isNotNull()).select(
        "stock_symbol",
        F.col("year").cast("int").alias("year"),
        F.col("_first.d").alias("first_date"),
        F.col("_first.c").alias("first_close"),
        F.col("_last.d").alias("last_date"),
        F.col("_last.c").alias("last_close"),
        "trading_days",
        percent_change(F.col("_last.c"), F.col("_first.c")).alias("return_pct"),
    )


def sharpe_ratios(panel: DataFrame, periods: int = 252) -> DataFrame:
    """Per symbol: return count, mean and sample deviation, and the annualized Sharpe ratio."""
    ret = F.col("daily_return_pct")
    agg = panel.groupBy("stock_symbol").agg(
        F.count(ret).alias("return_days"),
        F.avg(ret.cast("double")).alias("mean_return_pct"),
        F.stddev_samp(ret).alias("stdev_return_pct"),
    )
    sd = F.col("stdev_return_pct")
    return agg.withColumn(
        "sharpe_ratio",
        F.when(sd.isNotNull() & (sd != 0), F.col("mean_return_pct") / sd * F.lit(math.sqrt(periods))),
    )


def max_drawdowns(staged: DataFrame) -> DataFrame:
    """Per symbol: deepest fall of the close below its running peak, with peak and trough dates.

    The running peak carries the earliest date of its value, so one ordered window and one grouped
    minimum give the answer without joins.
    """
    rows = staged.where(F.col("close_price") > 0)
    running = Window.partitionBy("stock_symbol").orderBy("price_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Larger close first; among equal closes the earliest date (largest distance to a far date).
    peak = F.max(F.struct(F.col("close_price").alias("c"), (-F.unix_date("price_date")).alias("nd"))).over(running)
    with_peak = rows.select("stock_symbol", "price_date", "close_price", peak.alias("_peak"))
    dd = ((F.col("_peak.c") - F.col("close_price")) / F.col("_peak.c") * 100).cast("double")
    deepest = with_peak.groupBy("stock_symbol").agg(
        F.min(F.struct((-dd).alias("neg"), F.col("price_date").alias("trough"), (-F.col("_peak.nd")).alias("peak_day"))).alias("_m")
    )
    return deepest.select(
        "stock_symbol",
        (-F.col("_m.neg") + F.lit(0.0)).alias("max_drawdown_pct"),
        F.date_from_unix_date(F.col("_m.peak_day")).alias("peak_date"),
        F.col("_m.trough").alias("trough_date"),
    )


def monthly_bars(staged: DataFrame) -> DataFrame:
    """Per symbol and month: first open, highest high, lowest low, last close, volume, days."""
    return staged.groupBy("stock_symbol", F.trunc("price_date", "month").alias("month")).agg(
        F.min_by("open_price", "price_date").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "price_date").alias("close_price"),
        F.sum("volume_traded").alias("volume_traded"),
        F.count(F.lit(1)).alias("trading_days"),
    )


def crossover_events(trend: DataFrame) -> DataFrame:
    """Every golden or death cross as an event row with that day's averages and trend."""
    return trend.where(F.col("golden_cross") | F.col("death_cross")).select(
        "stock_symbol",
        "price_date",
        F.when(F.col("golden_cross"), "golden").otherwise("death").alias("event"),
        "ma_20",
        "ma_50",
        "trend_signal",
    )


LATEST_SNAPSHOT_COLUMNS = [
    "price_date", "company_key", "close_price", "daily_return_pct", "ma_20", "ma_50", "ma_200",
    "trend_signal", "volatility_regime",
]


def latest_company_snapshot(fact: DataFrame) -> DataFrame:
    """Per symbol, the values of its most recent fact row."""
    latest = F.max_by(F.struct(*LATEST_SNAPSHOT_COLUMNS), "price_date")
    return fact.groupBy("stock_symbol").agg(latest.alias("_l")).select(
        "stock_symbol", *[F.col(f"_l.{c}").alias(c) for c in LATEST_SNAPSHOT_COLUMNS]
    )


def sector_allocation(profiles: DataFrame) -> DataFrame:
    """Market capitalisation per sector and its share of the total (exact repeats counted once)."""
    rows = profiles.dropDuplicates()
    per_sector = rows.groupBy("sector").agg(
        F.countDistinct("symbol").alias("companies"),
        F.sum(F.col("market_cap").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_market_cap"),
    )
    grand = rows.agg(F.sum(F.col("market_cap").cast("decimal(38,0)")).alias("_grand")).withColumn("_one", F.lit(1))
    joined = join_small(per_sector.withColumn("_one", F.lit(1)), grand, "_one", "inner", one_row=True)
    share = F.when(
        F.col("_grand") != 0,
        F.col("total_market_cap").cast("double") / F.col("_grand").cast("double") * 100,
    )
    return joined.select("sector", "companies", "total_market_cap", share.alias("share_pct"))


def spells(df: DataFrame, label: str) -> DataFrame:
    """Collapse each symbol's rows in date order into maximal runs of the same ``label``.

    A change flag and its running sum number the runs inside one ordered window; the grouping by
    ``(stock_symbol, run)`` reuses the window's partitioning, so there is one shuffle in all.
    """
    w = Window.partitionBy("stock_symbol").orderBy("price_date")
    changed = F.coalesce(F.lag(label).over(w) != F.col(label), F.lit(True)).cast("int")
    flagged = df.select("stock_symbol", "price_date", label, changed.alias("_chg"))
    numbered = flagged.withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("stock_symbol", "_run").agg(
        F.first(label).alias(label),
        F.min("price_date").alias("start_date"),
        F.max("price_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
    ).select("stock_symbol", label, "start_date", "end_date", "days")


def date_dimension(current: DataFrame) -> DataFrame:
    """One row per calendar day between the first and last bar, with trading-day markers.

    The calendar is bounded by the span of history (one row per day), so it is built from one
    generated sequence and joined to the per-day symbol counts.
    """
    per_day = current.groupBy(F.col("date").alias("date_day")).agg(F.countDistinct("symbol").alias("symbols"))
    bounds = current.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    cal = days.join(per_day, "date_day", "left")
    dow = F.dayofweek("date_day")  # 1 = Sunday ... 7 = Saturday
    iso = F.when(dow == 1, 7).otherwise(dow - 1)
    symbols = F.coalesce(F.col("symbols"), F.lit(0)).cast("bigint")
    return cal.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day_of_month"),
        iso.cast("int").alias("iso_weekday"),
        iso.isin(6, 7).alias("is_weekend"),
        symbols.alias("symbols"),
        (symbols > 0).alias("is_trading_day"),
    )


# Relative accuracy parameter for approximate percentiles: a reported value's rank is within
# n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000


def daily_return_quantiles(panel: DataFrame) -> DataFrame:
    """Per day: exact count and approximate 5th, 50th and 95th percentile of daily returns."""
    ret = F.col("daily_return_pct").cast("double")
    q = F.percentile_approx(ret, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    agg = panel.where(F.col("daily_return_pct").isNotNull()).groupBy("price_date").agg(
        F.count(F.lit(1)).alias("returns"), q.alias("_q")
    )
    return agg.select("price_date", "returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p05", "p50", "p95"])])


def sector_members(profiles: DataFrame) -> DataFrame:
    """Distinct ``(symbol, sector)`` pairs with a non-NULL sector: a symbol is in each such sector."""
    return profiles.where(F.col("sector").isNotNull()).select("symbol", "sector").distinct()


def sector_volume_quantiles(staged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per sector and year: exact count and approximate median and 90th percentile of volume."""
    members = sector_members(profiles).withColumnRenamed("symbol", "stock_symbol")
    rows = join_small(staged.where(F.col("volume_traded").isNotNull()), members, "stock_symbol", "inner")
    q = F.percentile_approx("volume_traded", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = rows.groupBy("sector", F.year("price_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("volumes"), q.alias("_q")
    )
    return agg.select(
        "sector", "year", "volumes",
        F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"),
    )


def distinct_symbols_per_month(current: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per month: approximate distinct symbols (HyperLogLog++, ``rsd`` standard error) and exact bars."""
    return current.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.approx_count_distinct("symbol", rsd).alias("symbols"),
        F.count(F.lit(1)).alias("bars"),
    )
