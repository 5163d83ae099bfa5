"""The weekday run: ingest new finished loads, refresh profiles and audit, rebuild marts, run checks.

Each step writes its own tables under the run's folder and records its completion in a step log.
A run started again for the same day skips the steps already recorded and resumes at the first
unfinished one; every step is also safe to repeat (ingestion is keyed by load, the profile table is
replaced, audit rows are keyed by load, marts are rebuilt in full), so a stop in the middle of a
step is repaired by running that step again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import loading
from marketlens.operators.joins import join_small
from marketlens.plans.build import build_models, run_checks, stored_models
from marketlens.plans.ingest import PROFILE_COLUMNS, new_load_id
from marketlens.session import workspace
from marketlens.sources.landed import counted_loads
from marketlens.sources.price_store import PriceStore
from marketlens.sources.store import read_table, table_exists, write_table
from marketlens.sources.tables import Tables
from marketlens.streaming.bars import AUDIT_SCHEMA, audit_for_loads

STEPS = ["ingest_prices", "replace_profiles", "append_audit", "build_marts", "run_checks"]
RESULT_COLUMNS = [
    "performance_key", "price_date", "stock_symbol", "close_price", "daily_return_pct", "ma_20",
    "volatility_20d", "volatility_regime", "trend_signal",
]


class DailyRun:
    """One day's run over the raw tables in ``tables_dir``, with its state under ``root``."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, as_of: dt.date = dt.date(2026, 12, 31)):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.root = root.rstrip("/")
        self.as_of = as_of
        # A load that finishes after an earlier run of the day starts the steps anew.
        finished = counted_loads(self.t.loads).agg(F.count(F.lit(1)), F.max("load_id")).first()
        self.key = f"{as_of.isoformat()}/{finished[0]}/{finished[1]}"
        self.steps_path = f"{self.root}/_steps"
        self.prices = PriceStore(spark, f"{self.root}/prices")
        self.profiles_path = f"{self.root}/company_profiles"
        self.audit_path = f"{self.root}/run_audit"
        self.marts_path = f"{self.root}/marts"

    def done_steps(self) -> set[str]:
        if not table_exists(self.spark, self.steps_path):
            return set()
        rows = read_table(self.spark, self.steps_path).where(F.col("run_key") == self.key).select("step").distinct()
        return {r["step"] for r in rows.collect()}

    def _mark(self, step: str) -> None:
        row = self.spark.createDataFrame([(self.key, step)], "run_key string, step string")
        write_table(row.withColumn("finished_at", F.current_timestamp()), self.steps_path, mode="append")

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        """Run the remaining steps and return the fact; with ``stop_after``, stop there (no result)."""
        done = self.done_steps()
        for step in STEPS:
            if step not in done:
                getattr(self, step)()
                self._mark(step)
            if step == stop_after:
                return None
        return self.result()

    # -- steps ---------------------------------------------------------------------------------------
    def ingest_prices(self) -> None:
        self.prices.apply(self.t.price_bars, self.t.loads)

    def replace_profiles(self) -> None:
        symbols = loading.active_symbols(self.t.watchlist, self.as_of)
        rows = loading.profile_rows(symbols, self.t.profile_payloads, F.current_timestamp())
        write_table(loading.stamp_lineage(rows, new_load_id(), ["symbol"]), self.profiles_path)

    def append_audit(self) -> None:
        due = counted_loads(self.t.loads)
        if table_exists(self.spark, self.audit_path):
            audited = self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
            due = join_small(due, audited.where(F.col("batch") != F.lit(self._batch())).select("load_id").distinct(),
                             "load_id", "left_anti")
        audit_for_loads(due, self.t.price_bars, self.t.watchlist, self.t.fetch_errors,
                        f"{self.audit_path}/batch={self._batch()}")

    def _batch(self) -> int:
        return int(self.as_of.strftime("%Y%m%d"))

    def build_marts(self) -> None:
        build_models(self.spark, self.prices.table(), self._profiles(), self.t.run_audit, self.marts_path)

    def run_checks(self) -> None:
        models = self._models()
        run_checks(self.spark, models, f"{self.root}/check_history")

    # -- reads ---------------------------------------------------------------------------------------
    def _profiles(self) -> DataFrame:
        return read_table(self.spark, self.profiles_path)

    def _models(self) -> dict[str, DataFrame]:
        return stored_models(self.spark, self.marts_path, self._profiles(), self.t.run_audit)

    def result(self) -> DataFrame:
        return read_table(self.spark, f"{self.marts_path}/fct_daily_performance", RESULT_COLUMNS)

    def profiles(self) -> DataFrame:
        return read_table(self.spark, self.profiles_path, PROFILE_COLUMNS)


def scheduled_daily_run(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    """Run (or resume) the weekday pipeline for ``as_of`` and return the fact's key columns."""
    return DailyRun(spark, tables_dir, workspace(spark, tables_dir, "daily_run"), as_of).run()
