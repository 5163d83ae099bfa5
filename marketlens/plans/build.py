"""The model build: staging views, the written indicator table, dimensions, fact, then the checks.

The indicator panel is written once (partitioned by month) and both the fact and the checks read it,
so the window pass runs once per build and its result survives executor loss. Check outcomes are
appended to a check history keyed by an invocation id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import audit_timestamp
from marketlens.functions.keys import surrogate_key
from marketlens.operators import indicators, marts, quality, staging
from marketlens.operators.marts import attach_company
from marketlens.plans.models import STAGED_VALUES
from marketlens.session import workspace
from marketlens.sources.landed import current_bars
from marketlens.sources.store import MONTH_COLUMN, clustered_by_month, read_table, write_table
from marketlens.sources.tables import Tables

CHECK_RESULT_COLUMNS = ["kind", "model_name", "column_name", "failures", "status"]
COMPRESSION = "zstd"  # halves the hashed keys of the large tables, which the default codec can't shrink


def build_models(
    spark: SparkSession,
    prices: DataFrame,
    profiles: DataFrame,
    run_audit: DataFrame,
    out_dir: str,
    clock: Column | None = None,
) -> dict[str, DataFrame]:
    """Build every model over current ``prices`` (price-table layout) and write the stored ones.

    Returns the model frames by name; stored models are scans of what was written.
    """
    staged = staging.stage_prices(prices, clock)
    panel_path = f"{out_dir}/int_indicators"
    write_table(panel_by_month(staged), panel_path, [MONTH_COLUMN], compression=COMPRESSION)
    panel = read_table(spark, panel_path)

    dim_company_path, dim_sector_path, fact_path = (f"{out_dir}/{n}" for n in ("dim_company", "dim_sector", "fct_daily_performance"))
    write_table(marts.company_dimension(profiles, clock), dim_company_path)
    write_table(marts.sector_dimension(profiles, clock), dim_sector_path)
    write_table(fact_by_month(panel, profiles, clock), fact_path, [MONTH_COLUMN], compression=COMPRESSION)

    return stored_models(spark, out_dir, profiles, run_audit, clock)


def panel_by_month(staged: DataFrame) -> DataFrame:
    """The indicator panel grouped by month; what a row's own values give is added after the shuffle."""
    windowed = indicators.window_indicators(staged.drop("loaded_at"))
    return indicators.row_indicators(clustered_by_month(windowed, "price_date"))


def fact_by_month(panel: DataFrame, profiles: DataFrame, clock: Column | None = None) -> DataFrame:
    """The fact over the stored panel, read month by month as it is stored: it needs no shuffle of its own."""
    paired = attach_company(panel, profiles).sortWithinPartitions(MONTH_COLUMN, "price_date")
    return paired.select(*_fact_columns(clock), MONTH_COLUMN)


def stored_models(
    spark: SparkSession,
    out_dir: str,
    profiles: DataFrame,
    run_audit: DataFrame,
    clock: Column | None = None,
) -> dict[str, DataFrame]:
    """Model frames by name: staging views plus scans of the tables a build wrote to ``out_dir``."""
    panel = read_table(spark, f"{out_dir}/int_indicators").drop("month_start")
    return {
        "stg_prices": panel.select(*[c for c in staging.STAGED_PRICE_COLUMNS if c != "loaded_at"]),
        "stg_companies": staging.stage_companies(profiles, clock),
        "stg_runs": staging.stage_runs(run_audit, clock),
        "int_price_metrics": panel.select(*indicators.PRICE_METRIC_COLUMNS),
        "int_trend_metrics": panel.select(*indicators.TREND_METRIC_COLUMNS),
        "int_volatility_metrics": panel.select(*indicators.VOLATILITY_METRIC_COLUMNS),
        "dim_company": read_table(spark, f"{out_dir}/dim_company", marts.COMPANY_DIMENSION_COLUMNS),
        "dim_sector": read_table(spark, f"{out_dir}/dim_sector", marts.SECTOR_DIMENSION_COLUMNS),
        "fct_daily_performance": read_table(spark, f"{out_dir}/fct_daily_performance", marts.FACT_COLUMNS),
    }


def _fact_columns(clock: Column | None) -> list[Column]:
    cols: list[Column] = []
    for c in marts.FACT_COLUMNS:
        if c == "performance_key":
            cols.append(surrogate_key("stock_symbol", "price_date").alias(c))
        elif c == "built_at":
            cols.append(audit_timestamp(clock).alias(c))
        else:
            cols.append(F.col(c))
    return cols


def run_checks(spark: SparkSession, models: dict[str, DataFrame], history_path: str) -> DataFrame:
    """Evaluate the declared checks, append the outcomes to the history and return this run's rows."""
    invocation = uuid.uuid4().hex
    outcomes = quality.evaluate_checks(models).select(
        F.lit(invocation).alias("invocation_id"), *CHECK_RESULT_COLUMNS,
        F.current_timestamp().alias("detected_at"),
    )
    write_table(outcomes, history_path, mode="append")
    return read_table(spark, history_path).where(F.col("invocation_id") == invocation).select(*CHECK_RESULT_COLUMNS)


def build_and_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all models over the raw tables, write the marts and report each check's violations."""
    t = Tables(spark, tables_dir)
    out = workspace(spark, tables_dir, "build")
    prices = current_bars(t.price_bars, t.loads, STAGED_VALUES)
    models = build_models(spark, prices, t.company_profiles, t.run_audit, out)
    return run_checks(spark, models, f"{out}/check_history")


def check_failure_samples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A few violating rows of each failing check, as JSON, for the data-quality report."""
    t = Tables(spark, tables_dir)
    out = workspace(spark, tables_dir, "build")
    prices = current_bars(t.price_bars, t.loads, STAGED_VALUES)
    models = build_models(spark, prices, t.company_profiles, t.run_audit, out)
    return quality.failure_samples(models, n)
