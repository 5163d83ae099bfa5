"""Analyses on top of the prices: anomalies, news, multiples, valuations and the direction of the next day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import as_date
from marketlens.operators import anomalies, direction, fundamentals, indicators
from marketlens.plans import models
from marketlens.session import fresh_workspace
from marketlens.sources.store import read_table, write_table
from marketlens.sources.tables import Tables

HELD_OUT_FROM = dt.date(2026, 1, 1)


def price_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's days scored against its previous 60 rows, far returns and volumes flagged."""
    return anomalies.price_anomalies(models.price_metrics(spark, tables_dir))


def news_sentiment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News counts and mean sentiment of every symbol beside its next trading day."""
    return fundamentals.news_beside_prices(models.price_metrics(spark, tables_dir), Tables(spark, tables_dir).news_articles)


def daily_price_multiples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market value, price-earnings and price-sales multiples of every day, from statements known on that day."""
    return fundamentals.price_multiples(models.staged(spark, tables_dir, models.CLOSE), Tables(spark, tables_dir).financials)


def valuation_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per share of every company under the bear, base and bull scenario."""
    closes = models.staged(spark, tables_dir, models.CLOSE).where("close_price IS NOT NULL")
    latest = closes.groupBy(F.col("stock_symbol").alias("symbol")).agg(F.max_by("close_price", "price_date").alias("close_price"))
    return fundamentals.valuations(latest, Tables(spark, tables_dir).financials)


def next_day_direction_model(spark: SparkSession, tables_dir: str, held_out_from: dt.date | str = HELD_OUT_FROM) -> DataFrame:
    """Train on the days before ``held_out_from`` and predict every later day."""
    since, path = as_date(held_out_from), fresh_workspace(spark, "direction")
    write_table(direction.direction_features(indicators.indicator_panel(models.staged(spark, tables_dir))), path)
    features = read_table(spark, path)  # each training step reads the features again
    return direction.predict_direction(direction.fit_direction(features, since), features.where(F.col("price_date") >= F.lit(since)))


DAILY_PRICE_MULTIPLES_SQL = """WITH current_bars AS (
  SELECT b.symbol, b.date, b.close FROM price_bars b JOIN loads l ON b.load_id = l.load_id WHERE l.finished_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.symbol, b.date ORDER BY l.started_at DESC, b.row_id DESC) = 1),
prices AS (SELECT symbol, date, CASE WHEN isfinite(close) THEN round(close::DECIMAL(38,9), 4)::DECIMAL(18,4) END AS close_price
  FROM current_bars),
joined AS (SELECT p.*, f.fiscal_year_end, f.shares_outstanding, f.net_income, f.revenue
  FROM prices p LEFT JOIN financials f ON f.symbol = p.symbol AND f.reported_on <= p.date
  QUALIFY row_number() OVER (PARTITION BY p.symbol, p.date ORDER BY f.fiscal_year_end DESC NULLS LAST, f.reported_on DESC, f.row_id DESC) = 1)
SELECT symbol AS stock_symbol, date AS price_date, close_price, fiscal_year_end,
  close_price::DOUBLE * shares_outstanding AS market_value,
  close_price::DOUBLE * shares_outstanding / nullif(net_income, 0) AS price_earnings,
  close_price::DOUBLE * shares_outstanding / nullif(revenue, 0) AS price_sales
FROM joined"""
