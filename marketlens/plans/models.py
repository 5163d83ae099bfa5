"""Jobs for the staging, intermediate and mart models, each over a folder of raw tables.

Every job takes ``(spark, tables_dir)`` and returns a ``DataFrame``. Jobs that publish a table write
it under the session's shared checkpoint folder and return a scan of what was written, so the work is
done once and the result survives the loss of an executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.keys import surrogate_key
from marketlens.operators import indicators, marts, staging
from marketlens.session import workspace
from marketlens.sources.landed import current_bars
from marketlens.sources.store import read_table, write_monthly, write_table
from marketlens.sources.tables import Tables

STAGED_VALUES = ("open", "high", "low", "close", "volume")
CLOSE = ("close",)


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current bar of every (symbol, date): latest finished load, then greatest row id."""
    t = Tables(spark, tables_dir)
    return current_bars(t.price_bars, t.loads)


def staged(spark: SparkSession, tables_dir: str, values: Sequence[str] = STAGED_VALUES) -> DataFrame:
    """Current bars with staged decimal prices, the input of every indicator.

    ``values`` names the bar columns that the caller needs; the others are not read and stay NULL.
    """
    t = Tables(spark, tables_dir)
    return staging.stage_prices(current_bars(t.price_bars, t.loads, values))


def stage_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars, staged: 4-place decimal prices and a Prague load time."""
    return staged(spark, tables_dir)


def stage_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed profile snapshot with company column names and a decimal market cap."""
    return staging.stage_companies(Tables(spark, tables_dir).company_profiles)


def stage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run audit log with renamed columns and without the error message."""
    return staging.stage_runs(Tables(spark, tables_dir).run_audit)


def price_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day: staged OHLCV, previous close, returns, range and typical price."""
    return indicators.price_metrics(staged(spark, tables_dir))


def trend_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day: moving averages, crosses and trend label."""
    return indicators.trend_metrics(staged(spark, tables_dir, CLOSE))


def volatility_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and day: rolling volatility, annualized values, regime and return counts."""
    return indicators.volatility_metrics(staged(spark, tables_dir, CLOSE))


def company_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the company dimension built from the current profile snapshot."""
    path = workspace(spark, tables_dir, "dim_company")
    write_table(marts.company_dimension(Tables(spark, tables_dir).company_profiles), path)
    return read_table(spark, path, marts.COMPANY_DIMENSION_COLUMNS)


def sector_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the sector dimension (one row per non-NULL sector)."""
    path = workspace(spark, tables_dir, "dim_sector")
    write_table(marts.sector_dimension(Tables(spark, tables_dir).company_profiles), path)
    return read_table(spark, path, marts.SECTOR_DIMENSION_COLUMNS)


def fact_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily performance fact as a lazy frame (with the ``_sector`` helper column)."""
    return marts.daily_performance(staged(spark, tables_dir), Tables(spark, tables_dir).company_profiles)


def daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily performance fact, write it partitioned by month and return the written rows."""
    path = workspace(spark, tables_dir, "fct_daily_performance")
    write_monthly(fact_frame(spark, tables_dir).select(*marts.FACT_COLUMNS), path, "price_date")
    return read_table(spark, path, marts.FACT_COLUMNS)


def performance_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed keys of every current bar and its company."""
    return current(spark, tables_dir).select(
        "symbol",
        "date",
        surrogate_key("symbol", "date").alias("performance_key"),
        surrogate_key("symbol").alias("company_key"),
    )


def fact_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct symbols of the daily performance fact."""
    fact = fact_frame(spark, tables_dir)
    return fact.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("stock_symbol").alias("symbols"))
