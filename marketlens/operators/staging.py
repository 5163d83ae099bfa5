"""Staging models: fixed names and types over the raw tables, plus a read time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import audit_timestamp
from marketlens.functions.numeric import stage_price

STAGED_PRICE_COLUMNS = [
    "price_date", "open_price", "high_price", "low_price", "close_price", "volume_traded",
    "stock_symbol", "loaded_at",
]


def stage_prices(current: DataFrame, clock: Column | None = None) -> DataFrame:
    """Current bars to staged prices: renamed columns, 4-place decimal prices and a load time.

    No filter and no dedupe; ``adj_close`` and the lineage ids are dropped.
    """
    return current.select(
        F.col("date").alias("price_date"),
        stage_price("open").alias("open_price"),
        stage_price("high").alias("high_price"),
        stage_price("low").alias("low_price"),
        stage_price("close").alias("close_price"),
        F.col("volume").alias("volume_traded"),
        F.col("symbol").alias("stock_symbol"),
        audit_timestamp(clock).alias("loaded_at"),
    )


def stage_companies(profiles: DataFrame, clock: Column | None = None) -> DataFrame:
    """Landed profile snapshot to company columns; market cap as ``DECIMAL(38,9)``; lineage kept."""
    return profiles.select(
        F.col("symbol").alias("company_symbol"),
        F.col("company_name"),
        F.col("sector").alias("company_sector"),
        F.col("industry").alias("company_industry"),
        F.col("market_cap").cast("decimal(38,9)").alias("company_market_cap"),
        F.col("country").alias("company_country"),
        F.col("updated_at").alias("last_updated"),
        F.col("load_id"),
        F.col("row_id"),
        audit_timestamp(clock).alias("loaded_at"),
    )


def stage_runs(run_audit: DataFrame, clock: Column | None = None) -> DataFrame:
    """Run audit log with renamed columns; the error message is not selected."""
    return run_audit.select(
        F.col("run_id").alias("pipeline_run_id"),
        F.col("pipeline_name"),
        F.col("symbol").alias("company_symbol"),
        F.col("rows_loaded"),
        F.col("start_time").alias("load_start_time"),
        F.col("end_time").alias("load_end_time"),
        F.col("status").alias("run_status"),
        F.col("data_date_range"),
        F.col("load_id"),
        F.col("row_id"),
        audit_timestamp(clock).alias("loaded_at"),
    )
