"""Observability jobs over run logs, check history and the landed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import utc_instant
from marketlens.operators import observability
from marketlens.sources.landed import counted_loads
from marketlens.sources.tables import Tables


def check_outcome_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded check outcomes per day and status."""
    return observability.check_outcome_history(Tables(spark, tables_dir).check_results)


def model_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: runs, failures, mean run time and the last successful finish."""
    return observability.model_health(Tables(spark, tables_dir).model_runs)


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged ingest run: symbols by status, rows loaded and run span."""
    return observability.load_run_summary(Tables(spark, tables_dir).run_audit)


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed vendor fetches per day and error kind."""
    return observability.fetch_error_summary(Tables(spark, tables_dir).fetch_errors)


def load_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads whose landed row count or missing-close rate departs from the previous 14 loads."""
    t = Tables(spark, tables_dir)
    return observability.load_volume_anomalies(t.price_bars, t.loads)


def schema_drift_between_loads(
    spark: SparkSession,
    tables_dir: str,
    load_a: str | None = None,
    load_b: str | None = None,
    a_before: str = "2019-06-01 00:00",
) -> DataFrame:
    """Bar fields present in one of two loads but not the other.

    Load A defaults to the latest finished load started before ``a_before`` and load B to the
    latest finished load overall.
    """
    t = Tables(spark, tables_dir)
    counted = counted_loads(t.loads)
    latest = F.max_by("load_id", F.struct("started_at", "load_id"))
    ids = counted.agg(
        F.max_by(F.when(F.col("started_at") < utc_instant(a_before), F.col("load_id")),
                 F.when(F.col("started_at") < utc_instant(a_before), F.struct("started_at", "load_id"))).alias("a"),
        latest.alias("b"),
    ).first()
    return observability.schema_drift(t.price_bars, F.lit(load_a or ids["a"]), F.lit(load_b or ids["b"]))


def bar_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered bars that restate an earlier delivery of the same symbol and day differently."""
    t = Tables(spark, tables_dir)
    return observability.bar_corrections(t.price_bars, t.loads)


def prague_load_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load's start and finish as Europe/Prague wall-clock times."""
    return observability.prague_load_times(Tables(spark, tables_dir).loads)
