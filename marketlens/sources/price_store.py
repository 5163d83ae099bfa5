"""The daily price table as a resumable, month-partitioned Parquet table with an applied-load log.

``apply`` ingests the counted loads that the log does not yet hold. Each load's cursor comes from
the log's per-load greatest dates, never from the table, so a stop in the middle of a write is
repaired by running again: the same loads are applied with the same cursors, and the upsert rule
(latest ``started_at``, then greatest ``row_id``, kept in a hidden column) makes a second
application change nothing. Only the months that incoming rows touch are rewritten.

Writes are single-writer. Merged months are complete in a staging folder, and noted in a swap log, before
they replace the stored ones; a swap that a stop interrupted is repeated by the next run. The log entry of a
load is appended only after its rows are in the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.joins import join_small
from marketlens.operators.loading import load_cursors, load_max_dates
from marketlens.schemas import PRICE_TABLE_COLUMNS
from marketlens.sources.landed import counted_loads, latest_per_key
from marketlens.sources.store import (
    PERIOD_COLUMNS,
    overwrite_periods,
    period_of,
    read_table,
    table_exists,
    write_periods,
    write_table,
)

ORDER_COLUMN = "_started_at"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("max_date", T.DateType()),
    ]
)
SWAP_SCHEMA = "token string, finished boolean"


class PriceStore:
    """A price table at ``root/prices`` with its applied-load log at ``root/applied_loads``."""

    def __init__(self, spark: SparkSession, root: str, per_symbol: bool = False, period: str = "month"):
        """``period`` is the partition granularity: ``month`` (default) or ``day``.

        With ``day`` a daily load rewrites only the days it touches, which keeps upserts small when a
        month of the market is large.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.per_symbol = per_symbol
        self.period = period
        self.period_column = PERIOD_COLUMNS[period]
        self.table_path = f"{self.root}/prices"
        self.log_path = f"{self.root}/applied_loads"
        self.swaps_path = f"{self.root}/swaps"

    # -- state ---------------------------------------------------------------------------------------
    def log(self) -> DataFrame:
        if table_exists(self.spark, self.log_path):
            return read_table(self.spark, self.log_path, schema=LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA)

    def table(self) -> DataFrame:
        """The stored rows in the price-table layout (partition column dropped)."""
        return read_table(self.spark, self.table_path).select(*PRICE_TABLE_COLUMNS)

    def exists(self) -> bool:
        return table_exists(self.spark, self.table_path)

    def pending_loads(self, loads: DataFrame) -> DataFrame:
        """Counted loads not yet in the log, with their start times."""
        applied = self.log().select("load_id").distinct()
        return join_small(counted_loads(loads), applied, "load_id", "left_anti")

    # -- ingest --------------------------------------------------------------------------------------
    def apply(self, bars: DataFrame, loads: DataFrame, max_loads: int | None = None) -> int:
        """Ingest pending counted loads in start order; at most ``max_loads`` of them per batch.

        Returns the number of loads applied. Repeated calls continue where the last one stopped.
        """
        self.finish_swaps()
        applied = 0
        while True:
            pending = self.pending_loads(loads).orderBy("started_at", "load_id")
            if max_loads is not None:
                pending = pending.limit(max_loads)
            # The batch's load ids (a short list, at most one per load) select its landed rows.
            ids = [r["load_id"] for r in pending.select("load_id").collect()]
            if not ids:
                return applied
            self._apply_batch(bars, loads, ids)
            applied += len(ids)
            if max_loads is None:
                return applied

    def _apply_batch(self, bars: DataFrame, loads: DataFrame, ids: list[str]) -> None:
        batch_loads = loads.where(F.col("load_id").isin(ids))
        batch_bars = bars.where(F.col("load_id").isin(ids))
        fresh = load_max_dates(batch_bars, batch_loads, self.per_symbol)
        if self.per_symbol:
            # One symbol-less row per load marks it applied even when it landed no rows.
            marker = counted_loads(batch_loads).select(
                "load_id", F.lit(None).cast("string").alias("symbol"), "started_at",
                F.lit(None).cast("date").alias("max_date"),
            )
            fresh = fresh.select(*LOG_SCHEMA.fieldNames()).unionByName(marker)
        else:
            fresh = fresh.withColumn("symbol", F.lit(None).cast("string"))
        # The batch's log rows aggregate its bars; land them once for the cursors and the log append.
        fresh_path = f"{self.root}/_staging/{uuid.uuid4().hex}-log"
        write_table(fresh.select(*LOG_SCHEMA.fieldNames()), fresh_path)
        fresh = read_table(self.spark, fresh_path, schema=LOG_SCHEMA)
        history = self.log().unionByName(fresh)
        if not self.per_symbol:
            history = history.drop("symbol")
        cursors = load_cursors(history, self.per_symbol).where(F.col("load_id").isin(ids))
        keys = ["load_id", "symbol"] if self.per_symbol else ["load_id"]
        if self.per_symbol:
            rows = batch_bars.join(cursors, keys, "inner")
        else:
            rows = join_small(batch_bars, cursors, keys)
        rows = rows.where(F.col("date") >= F.col("cursor"))
        value_cols = [c for c in PRICE_TABLE_COLUMNS if c not in ("symbol", "date")]
        incoming = latest_per_key(rows, ["symbol", "date"], value_cols + ["started_at"]).withColumnRenamed(
            "started_at", ORDER_COLUMN
        )
        self.merge(incoming)
        write_table(fresh, self.log_path, mode="append")
        _remove_own_folder(self.spark, fresh_path)

    def merge(self, incoming: DataFrame) -> None:
        """Upsert rows carrying ``_started_at`` into the months they touch; latest delivery wins.

        The incoming rows are landed once in a staging folder (cutting their lineage). Months that the
        table already has are merged with them into a second staging folder and then swapped in by
        dynamic partition overwrite. Rows of other months, such as a first write, go straight in.
        """
        self.finish_swaps()
        if not self.exists():
            overwrite_periods(incoming.select(*PRICE_TABLE_COLUMNS, ORDER_COLUMN), self.table_path, "date", self.period)
            return
        token = uuid.uuid4().hex
        landed, merged_path = f"{self.root}/_staging/{token}-in", self._merged_path(token)
        write_table(incoming.select(*PRICE_TABLE_COLUMNS, ORDER_COLUMN), landed)
        incoming = read_table(self.spark, landed)
        # The periods the batch touches: at most one value per calendar month (or day).
        month = period_of(F.col("date"), self.period)
        months = {r[0] for r in incoming.select(month).distinct().collect()}
        table = read_table(self.spark, self.table_path)
        held = {r[0] for r in table.where(F.col(self.period_column).isin(list(months))).select(self.period_column).distinct().collect()}
        if months - held:
            is_held = F.coalesce(month.isin(list(held)), F.lit(False))  # false for rows without a date
            overwrite_periods(incoming.where(~is_held), self.table_path, "date", self.period)
        if held:
            stored = table.where(F.col(self.period_column).isin(list(held))).drop(self.period_column)
            incoming = incoming.where(month.isin(list(held)))
            value_cols = [c for c in PRICE_TABLE_COLUMNS if c not in ("symbol", "date")] + [ORDER_COLUMN]
            merged = latest_per_key(
                stored.unionByName(incoming).withColumn("started_at", F.col(ORDER_COLUMN)),
                ["symbol", "date"],
                value_cols,
            )
            write_table(merged.select(*PRICE_TABLE_COLUMNS, ORDER_COLUMN), merged_path)
            self._note_swap(token, finished=False)
            self._swap_in(token)
            _remove_own_folder(self.spark, merged_path)
        _remove_own_folder(self.spark, landed)

    def finish_swaps(self) -> None:
        """Repeat the swap of merged periods that an earlier run began and didn't finish."""
        if table_exists(self.spark, self.swaps_path):
            swaps = read_table(self.spark, self.swaps_path, schema=SWAP_SCHEMA)
            begun = swaps.groupBy("token").agg(F.max("finished").alias("finished")).where("not finished")
            for row in begun.collect():  # at most one: each run finishes what it finds before its own swaps
                self._swap_in(row["token"])

    def _merged_path(self, token: str) -> str:
        return f"{self.root}/_staging/{token}-out"

    def _swap_in(self, token: str) -> None:
        merged = read_table(self.spark, self._merged_path(token))
        overwrite_periods(merged, self.table_path, "date", self.period)
        self._note_swap(token, finished=True)

    def _note_swap(self, token: str, finished: bool) -> None:
        write_table(self.spark.createDataFrame([(token, finished)], SWAP_SCHEMA), self.swaps_path, mode="append")

    # -- replace -------------------------------------------------------------------------------------
    def replace(self, rows: DataFrame, log_rows: DataFrame) -> None:
        """Replace the whole table with ``rows`` (which carry ``started_at``) and reset the log."""
        staged = rows.withColumnRenamed("started_at", ORDER_COLUMN).select(*PRICE_TABLE_COLUMNS, ORDER_COLUMN)
        staging = f"{self.root}/_staging/{uuid.uuid4().hex}"
        write_table(staged, staging)
        write_periods(read_table(self.spark, staging), self.table_path, "date", self.period)
        write_table(log_rows.select(*LOG_SCHEMA.fieldNames()), self.log_path)
        _remove_own_folder(self.spark, staging)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run (kept when out of reach)."""
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Spark Connect) session cannot reach the file system API
        return
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hpath, True)
