"""Report jobs over the indicator panel, the fact and the profile snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import correlation, indicators, reports
from marketlens.plans.models import CLOSE, current, fact_frame, staged, trend_metrics, volatility_metrics
from marketlens.sources.tables import Tables


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.indicator_panel(staged(spark, tables_dir))


def sector_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and day: stocks, advancers, decliners, mean return and volume of the fact."""
    return reports.sector_daily_performance(fact_frame(spark, tables_dir))


def market_breadth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how many symbols rose, fell or stayed flat, and the equal-weight mean return."""
    return reports.market_breadth_daily(_panel(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five biggest gainers and losers by daily return for every trading day."""
    return reports.top_movers(_panel(spark, tables_dir), 5)


def volatility_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 20-row volatility per sector and month."""
    return reports.volatility_heatmap(fact_frame(spark, tables_dir))


def pairwise_return_correlation(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2026, 1, 1),
    end: dt.date = dt.date(2026, 12, 31),
    min_days: int = 60,
) -> DataFrame:
    """Return correlation of every same-sector symbol pair over one year."""
    return correlation.pairwise_return_correlation(
        _panel(spark, tables_dir), Tables(spark, tables_dir).company_profiles, start, end, min_days
    )


def yearly_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and year: first and last close and the year's return."""
    return reports.yearly_returns(staged(spark, tables_dir, CLOSE))


def sharpe_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: mean and deviation of daily returns and the annualized Sharpe ratio."""
    return reports.sharpe_ratios(_panel(spark, tables_dir))


def max_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: deepest fall from a running peak with peak and trough dates."""
    return reports.max_drawdowns(staged(spark, tables_dir, CLOSE))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars rolled up to monthly bars per symbol."""
    return reports.monthly_bars(staged(spark, tables_dir))


def crossover_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every golden and death cross with that day's averages."""
    return reports.crossover_events(trend_metrics(spark, tables_dir))


def latest_company_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's most recent fact row, for a dashboard's current view."""
    return reports.latest_company_snapshot(fact_frame(spark, tables_dir))


def sector_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market capitalisation per sector and its share of the total."""
    return reports.sector_allocation(Tables(spark, tables_dir).company_profiles)


def regime_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days in the same volatility regime per symbol."""
    return reports.spells(volatility_metrics(spark, tables_dir), "volatility_regime")


def trend_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days with the same trend label per symbol."""
    return reports.spells(trend_metrics(spark, tables_dir), "trend_signal")


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days over the span of the price history, marking trading days."""
    return reports.date_dimension(current(spark, tables_dir))


def daily_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of daily returns per day."""
    return reports.daily_return_quantiles(_panel(spark, tables_dir))


def sector_volume_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily volume per sector and year."""
    return reports.sector_volume_quantiles(staged(spark, tables_dir), Tables(spark, tables_dir).company_profiles)


def distinct_symbols_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct symbols and exact bars per month."""
    return reports.distinct_symbols_per_month(current(spark, tables_dir))
