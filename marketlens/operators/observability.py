"""Observability reports over run logs, check history and the landed feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import local_wall_clock, utc_date
from marketlens.operators.joins import join_small
from marketlens.schemas import BAR_VALUE_COLUMNS
from marketlens.sources.landed import bars_differ, counted_loads


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def check_outcome_history(check_results: DataFrame) -> DataFrame:
    """Per UTC day and status: distinct checks, summed failures (NULL as 0) and distinct models."""
    rows = check_results.dropDuplicates()
    return rows.groupBy(utc_date("detected_at").alias("day"), "status").agg(
        F.countDistinct("invocation_id", "check_name").alias("checks"),
        F.sum(F.coalesce("failures", F.lit(0))).cast("bigint").alias("failing_rows"),
        F.countDistinct("model_name").alias("models"),
    )


def model_health(model_runs: DataFrame) -> DataFrame:
    """Per model: runs, errors, skips, mean successful run time and the last successful finish."""
    ok = F.col("status") == "success"
    return model_runs.groupBy("model_name").agg(
        F.countDistinct("invocation_id").alias("runs"),
        _count_if(F.col("status") == "error").alias("errors"),
        _count_if(F.col("status") == "skipped").alias("skipped"),
        F.avg(F.when(ok, F.col("execution_seconds"))).alias("mean_seconds"),
        F.max(F.when(ok, F.col("finished_at"))).alias("last_success_at"),
    )


def load_run_summary(run_audit: DataFrame) -> DataFrame:
    """Per logged run: distinct symbols, counts by status, rows loaded and the run's span."""
    rows = run_audit.dropDuplicates()
    status = F.col("status")
    return rows.groupBy("run_id").agg(
        F.countDistinct("symbol").alias("symbols"),
        _count_if(status == "success").alias("success"),
        _count_if(status == "no_data").alias("no_data"),
        _count_if(status == "failed").alias("failed"),
        F.sum("rows_loaded").alias("rows_loaded"),
        F.min("start_time").alias("started_at"),
        F.max("end_time").alias("ended_at"),
    )


def error_kind(message: Column) -> Column:
    """The text before the first ``:`` (the whole text if none), without surrounding spaces."""
    return F.trim(F.substring_index(message, ":", 1))


def fetch_error_summary(fetch_errors: DataFrame) -> DataFrame:
    """Failed fetches per UTC day and error kind, with distinct symbols and loads."""
    return fetch_errors.groupBy(utc_date("failed_at").alias("day"), error_kind(F.col("error_message")).alias("error_kind")).agg(
        F.count(F.lit(1)).alias("failures"),
        F.countDistinct("symbol").alias("symbols"),
        F.countDistinct("load_id").alias("loads"),
    )


def load_volume_anomalies(bars: DataFrame, loads: DataFrame, lookback: int = 14, threshold: float = 3.0) -> DataFrame:
    """Per counted load: landed rows and missing-close rate, z-scored against the previous loads.

    Landed rows are counted per load with map-side combining; the z-scores order the load list
    itself (one row per load, a table that grows with time, not with symbols).
    """
    missing = F.col("close").isNull() | F.isnan("close")
    per_load = bars.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("_n"), _count_if(missing).alias("_missing")
    )
    rows = join_small(counted_loads(loads), per_load, "load_id", "left").select(
        "load_id", "started_at",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("landed_rows"),
        F.coalesce(F.col("_missing") / F.col("_n"), F.lit(0.0)).cast("double").alias("null_close_rate"),
    )
    prev = Window.orderBy("started_at", "load_id").rowsBetween(-lookback, -1)

    def z(col: str) -> Column:
        n = F.count(col).over(prev)
        mean = F.avg(col).over(prev)
        sd = F.stddev_samp(col).over(prev)
        return F.when((n >= lookback) & (sd != 0), (F.col(col) - mean) / sd)

    scored = rows.select("*", z("landed_rows").alias("rows_z"), z("null_close_rate").alias("null_rate_z"))
    flagged = F.coalesce(F.abs("rows_z") > threshold, F.lit(False)) | F.coalesce(F.abs("null_rate_z") > threshold, F.lit(False))
    return scored.select("load_id", "landed_rows", "null_close_rate", "rows_z", "null_rate_z", flagged.alias("flagged"))


BAR_FIELDS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]


def schema_drift(bars: DataFrame, load_a: Column, load_b: Column) -> DataFrame:
    """Bar fields observed (some non-NULL value, NaN counting) in exactly one of two loads.

    ``change`` is ``added`` when only load B has the field and ``removed`` when only load A has it.
    """
    rows = bars.where((F.col("load_id") == load_a) | (F.col("load_id") == load_b))
    in_a = F.col("load_id") == load_a
    in_b = F.col("load_id") == load_b
    agg = rows.agg(
        *[F.count(F.when(in_a & F.col(c).isNotNull(), F.lit(1))).alias(f"_a_{c}") for c in BAR_FIELDS],
        *[F.count(F.when(in_b & F.col(c).isNotNull(), F.lit(1))).alias(f"_b_{c}") for c in BAR_FIELDS],
    )
    stack = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("field"), (F.col(f"_a_{c}") > 0).alias("a"), (F.col(f"_b_{c}") > 0).alias("b"))
            for c in BAR_FIELDS
        ])
    )
    fields = agg.select(stack.alias("_f")).select("_f.*")
    return fields.where(F.col("a") != F.col("b")).select(
        "field", F.when(F.col("b"), "added").otherwise("removed").alias("change")
    )


def bar_corrections(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Delivered bars that restate the previous delivery of the same symbol and day differently.

    Exact copies of a row (same ``row_id``) are dropped first with map-side combining, so a hot
    group of copies collapses before the per-key window; NULL equals NULL and NaN equals NaN.
    """
    rows = join_small(bars.dropDuplicates(["row_id"]), counted_loads(loads), "load_id", "inner")
    w = Window.partitionBy("symbol", "date").orderBy("started_at", "row_id")
    vals = F.struct(*[F.col(c) for c in BAR_VALUE_COLUMNS])
    with_prev = rows.select(
        "symbol", "date", "load_id", "row_id", vals.alias("_cur"),
        F.lag(vals).over(w).alias("_prev"), F.lag("load_id").over(w).alias("previous_load_id"),
    )
    return with_prev.where(F.col("_prev").isNotNull() & bars_differ("_cur", "_prev")).select(
        "symbol", "date", "load_id", "row_id", "previous_load_id",
        F.col("_prev.close").alias("previous_close"), F.col("_cur.close").alias("new_close"),
    )


def prague_load_times(loads: DataFrame, zone: str = "Europe/Prague") -> DataFrame:
    """Each load's start and finish as local wall-clock times (daylight saving applied)."""
    return loads.select(
        "load_id",
        local_wall_clock("started_at", zone).alias("started_local"),
        local_wall_clock("finished_at", zone).alias("finished_local"),
    )
