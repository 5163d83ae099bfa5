"""Source and extract jobs over the raw tables: bar reads, payload flattening, small conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import as_date, microsecond_timestamp
from marketlens.functions.numeric import cents_to_dollars as dollars_of
from marketlens.operators.loading import active_symbols
from marketlens.plans.models import current
from marketlens.sources import files
from marketlens.sources.tables import Tables


def read_price_bars(
    spark: SparkSession,
    tables_dir: str,
    symbols: list[str] | None = None,
    start: dt.date | str = dt.date(2026, 1, 1),
    end: dt.date | str = dt.date(2026, 7, 1),
    active_on: dt.date | str = dt.date(2026, 6, 30),
) -> DataFrame:
    """Daily bars for a symbol list over ``[start, end)``; defaults to symbols active on ``active_on``."""
    t = Tables(spark, tables_dir)
    if symbols is None:
        wanted = active_symbols(t.watchlist, as_date(active_on))
    else:
        wanted = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    return files.read_price_bars(current(spark, tables_dir), wanted, as_date(start), as_date(end))


def flatten_profile_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per vendor profile response; nested address fields become ``address__*``."""
    return files.flatten_profile_payloads(Tables(spark, tables_dir).profile_payloads)


def profile_officers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Officer lists of profile responses as a child table with the parent's keys and position."""
    return files.profile_officers(Tables(spark, tables_dir).profile_payloads)


def capped_extract(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """At most ``n`` current bars for a quick look, in no order."""
    return files.limit_rows(current(spark, tables_dir).select("symbol", "date", "close", "volume"), n)


def cents_to_dollars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market caps read as whole cents, converted to two-place dollar amounts."""
    return Tables(spark, tables_dir).company_profiles.select(
        "row_id", "market_cap", dollars_of("market_cap").alias("dollars")
    )


def parse_monitoring_timestamps(df: DataFrame, text_column: str = "detected_at_text") -> DataFrame:
    """Replace nine-digit timestamp text with microsecond timestamps (extra digits dropped)."""
    return df.withColumn("detected_at", microsecond_timestamp(F.col(text_column))).drop(text_column)
