"""Data-check jobs over the raw tables: each returns violations (no rows means the check passes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import as_date
from marketlens.operators import indicators, quality
from marketlens.operators.joins import join_small
from marketlens.operators.loading import active_symbols
from marketlens.plans.models import current, staged
from marketlens.schemas import PRICE_TABLE_COLUMNS
from marketlens.session import workspace
from marketlens.sources.store import read_table, write_monthly
from marketlens.sources.tables import Tables


def null_check_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts per column of the landed bar feed, in one pass."""
    return quality.null_check_counts(Tables(spark, tables_dir).price_bars)


def missing_return_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with a previous close but no daily return (zero previous close or missing close)."""
    pm = indicators.price_metrics(staged(spark, tables_dir))
    return quality.check_not_null_where(pm, "daily_return_pct", F.col("prev_close_price").isNotNull()).select(
        "stock_symbol", "price_date", "prev_close_price", "close_price"
    )


def duplicate_company_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols occurring more than once in the company profile snapshot."""
    return quality.check_unique(Tables(spark, tables_dir).company_profiles, "symbol")


def duplicate_run_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run_id, symbol)`` pairs logged more than once in the run audit."""
    return quality.check_unique(Tables(spark, tables_dir).run_audit, ["run_id", "symbol"])


def orphan_bars_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols with current bars but no company profile; the fact's inner join would drop them."""
    per_symbol = current(spark, tables_dir).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bar_count"), F.max("date").alias("last_date")
    )
    profiled = Tables(spark, tables_dir).company_profiles.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return join_small(per_symbol, profiled, "symbol", "left_anti")


def quarantine_invalid_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write clean current bars to the price table and failing ones to quarantine; return failures."""
    out = workspace(spark, tables_dir, "quarantine")
    clean, failures = quality.quarantine_split(current(spark, tables_dir))
    write_monthly(clean.select(*PRICE_TABLE_COLUMNS), f"{out}/price_table", "date")
    write_monthly(failures, f"{out}/quarantine", "date")
    return read_table(spark, f"{out}/quarantine", ["symbol", "date", "column_name"], failures.schema)


def data_freshness(spark: SparkSession, tables_dir: str, as_of: dt.date | str = dt.date(2026, 12, 31)) -> DataFrame:
    """Latest date and row count of the current price table, and whether it is fresh on ``as_of``."""
    day = as_date(as_of)
    agg = current(spark, tables_dir).agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).alias("row_count"))
    healthy = F.coalesce(
        F.col("latest_date").isin(F.lit(day), F.lit(day - dt.timedelta(days=1))) & (F.col("row_count") > 0),
        F.lit(False),
    )
    return agg.select("latest_date", "row_count", healthy.alias("healthy"))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watchlist symbol: span and count of current bars and whether it has a profile."""
    t = Tables(spark, tables_dir)
    symbols = t.watchlist.select("symbol").distinct()
    stats = current(spark, tables_dir).groupBy("symbol").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("bar_count")
    )
    profiled = t.company_profiles.select("symbol").distinct().withColumn("has_profile", F.lit(True))
    # The per-symbol statistics are derived from all bars; adaptive execution measures them at run
    # time and broadcasts them when small, instead of computing them twice for a size check.
    out = symbols.join(stats, "symbol", "left")
    out = join_small(out, profiled, "symbol", "left")
    return out.select(
        "symbol", "first_date", "last_date",
        F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"),
        F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
    )


def stale_symbol_check(spark: SparkSession, tables_dir: str, as_of: dt.date | str = dt.date(2026, 12, 31)) -> DataFrame:
    """Active symbols whose newest bar lags the market's last day, with the lag in trading days.

    The lag counts distinct market dates after the symbol's last bar; those dates are one row per
    calendar day at most, so ranking them needs no grouping by symbol.
    """
    t = Tables(spark, tables_dir)
    cur = current(spark, tables_dir)
    active = active_symbols(t.watchlist, as_date(as_of))
    last = cur.groupBy("symbol").agg(F.max("date").alias("last_date"))
    dates = cur.select("date").distinct()
    # Dates after each market date; the window spans distinct dates only (bounded by the calendar).
    after = dates.withColumn(
        "_after", F.count(F.lit(1)).over(Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1))
    )
    total = dates.agg(F.count(F.lit(1)).alias("_total"), F.max("date").alias("_m"))
    # Per-symbol and per-date sides are derived from all bars: adaptive execution sizes them at run time.
    rows = active.join(last, "symbol", "left")
    rows = rows.join(after.withColumnRenamed("date", "last_date"), "last_date", "left")
    rows = join_small(rows.withColumn("_one", F.lit(1)), total.withColumn("_one", F.lit(1)), "_one", "inner",
                      one_row=True)
    stale = rows.where(F.col("last_date").isNull() | (F.col("last_date") < F.col("_m")))
    return stale.select(
        "symbol", "last_date",
        F.when(F.col("last_date").isNull(), F.col("_total")).otherwise(F.col("_after")).cast("bigint").alias("lag_days"),
    )


def audit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows reporting a bar count that differs from the bars landed for that load and symbol."""
    t = Tables(spark, tables_dir)
    audit = t.run_audit.dropDuplicates().where(F.col("status") == "success")
    landed = t.price_bars.groupBy("load_id", "symbol").agg(F.countDistinct("row_id").alias("landed_rows"))
    rows = audit.join(landed, ["load_id", "symbol"], "left").withColumn(
        "landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("bigint")
    )
    return rows.where(~F.col("rows_loaded").eqNullSafe(F.col("landed_rows"))).select(
        "run_id", "load_id", "symbol", "rows_loaded", "landed_rows"
    )
