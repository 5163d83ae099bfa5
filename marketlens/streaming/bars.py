"""Structured Streaming versions of the incremental load and its per-symbol audit.

Landed bars arrive as Parquet files, one folder per load (``<landing>/load_id=<id>/``). A file
stream with a declared schema reads them; each micro-batch is merged into the price table in
``foreachBatch``. The merge keeps, per ``(symbol, date)``, the row of the latest load by start time
(then greatest ``row_id``), which is order-insensitive and idempotent: a redelivered or replayed
micro-batch changes nothing, and a late correction for an old date lands when its load is later.
There is no cursor here. Bars of a load that hasn't finished wait in a table of their own. Row windows such as ``lag`` are not allowed on a stream, so indicators are
computed by the batch jobs over the merged table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.clock import utc_date
from marketlens.operators import loading
from marketlens.operators.joins import join_small
from marketlens.schemas import PRICE_BARS, PRICE_TABLE_COLUMNS
from marketlens.sources.landed import counted_loads, latest_per_key
from marketlens.sources.price_store import ORDER_COLUMN, PriceStore
from marketlens.sources.store import read_table, table_exists, write_table

_VALUES = [c for c in PRICE_TABLE_COLUMNS if c not in ("symbol", "date")]
AUDIT_STREAM_COLUMNS = ["load_id", "symbol", "status", "rows_loaded"]


def landed_bar_stream(spark: SparkSession, landing_dir: str, loads_per_batch: int = 1) -> DataFrame:
    """Landed bar files as a stream, ``loads_per_batch`` files (one or more per load) per micro-batch."""
    return (
        spark.readStream.schema(PRICE_BARS)
        .option("maxFilesPerTrigger", loads_per_batch)
        .option("basePath", landing_dir)
        .parquet(landing_dir)
    )


class WaitingBars:
    """Landed bars whose load hasn't finished yet, stored beside the price table until it has.

    Each micro-batch has a folder of its own, which a retried batch overwrites. Loads whose bars were merged are
    noted afterwards; a stop in between merges them once more, which changes nothing.
    """

    def __init__(self, store: PriceStore):
        self.store, self.spark = store, store.spark
        self.rows_path, self.merged_path = f"{store.root}/waiting_bars", f"{store.root}/merged_late_loads"

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows that micro-batch ``batch_id`` can't merge yet."""
        write_table(rows.select(*PRICE_BARS.fieldNames()), f"{self.rows_path}/batch={batch_id}")

    def finished(self, loads: DataFrame) -> DataFrame:
        """Those of the waiting loads that have finished by now, with their start times."""
        waiting = read_table(self.spark, self.rows_path, schema=PRICE_BARS).select("load_id").distinct()
        if table_exists(self.spark, self.merged_path):
            waiting = join_small(waiting, read_table(self.spark, self.merged_path).distinct(), "load_id", "left_anti")
        return join_small(counted_loads(loads), waiting, "load_id", "left_semi")

    def merge_finished(self, loads: DataFrame) -> None:
        """Merge the waiting bars of every load that has finished since they arrived."""
        if not table_exists(self.spark, self.rows_path):
            return
        # A few values: loads that finished between two micro-batches.
        due = [tuple(row) for row in self.finished(loads).select("load_id", F.unix_micros("started_at")).collect()]
        if due:
            starts = self.spark.createDataFrame(due, "load_id string, started_us long")
            rows = join_small(read_table(self.spark, self.rows_path, schema=PRICE_BARS), starts, "load_id")
            merge_rows(self.store, rows.withColumn("started_at", F.timestamp_micros("started_us")))
            write_table(starts.select("load_id"), self.merged_path, mode="append")


def merge_rows(store: PriceStore, rows: DataFrame) -> None:
    """Merge landed rows, each with its load's ``started_at``, into the price table."""
    incoming = latest_per_key(rows, ["symbol", "date"], _VALUES + ["started_at"])
    store.merge(incoming.withColumnRenamed("started_at", ORDER_COLUMN))


def merge_bar_batch(store: PriceStore, batch: DataFrame, loads: DataFrame, batch_id: int = 0) -> None:
    """Merge one micro-batch of landed bars into the price table.

    Bars of loads that haven't finished wait; those that waited for a load that has are merged now.
    """
    counted = counted_loads(loads)
    waiting = WaitingBars(store)
    waiting.keep(join_small(batch, counted, "load_id", "left_anti"), batch_id)
    merge_rows(store, join_small(batch, counted, "load_id", "inner"))
    waiting.merge_finished(loads)


def stream_price_bars(
    spark: SparkSession,
    landing_dir: str,
    loads: DataFrame | Callable[[], DataFrame],
    table_root: str,
    checkpoint_dir: str,
    loads_per_batch: int = 1,
    until_caught_up: bool = True,
):
    """Run the bar stream into the price table at ``table_root``; returns the streaming query.

    ``loads`` is the load list, or a function that reads it; the function is called for every micro-batch, so
    that a stream left running sees new loads and which ones have finished. Bars wait for their load to finish.
    With ``until_caught_up`` the query processes what has landed and stops (``availableNow``), and bars whose
    load has finished since are merged even if nothing new has landed; otherwise it keeps running and the caller
    owns the query handle.
    """
    store = PriceStore(spark, table_root)
    read_loads = loads if callable(loads) else lambda: loads
    writer = (
        landed_bar_stream(spark, landing_dir, loads_per_batch)
        .writeStream.foreachBatch(lambda df, batch_id: merge_bar_batch(store, df, read_loads(), batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        WaitingBars(store).merge_finished(read_loads())
    else:
        query = writer.start()
    return query


AUDIT_SCHEMA = "load_id string, symbol string, status string, rows_loaded bigint, batch bigint"


def _audited(spark: SparkSession, audit_path: str, except_batch: int | None = None) -> DataFrame | None:
    """Loads already audited, leaving out the rows of ``except_batch`` (the batch being retried)."""
    if not table_exists(spark, audit_path):
        return None
    rows = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
    if except_batch is not None:
        rows = rows.where(F.col("batch") != except_batch)
    return rows.select("load_id").distinct()


def audit_new_loads(
    spark: SparkSession,
    batch_id: int,
    seen: DataFrame,
    bars: DataFrame,
    loads: DataFrame,
    watchlist: DataFrame,
    errors: DataFrame,
    audit_path: str,
) -> None:
    """Audit counted loads up to the newest load in ``seen`` that earlier batches did not audit.

    Loads that landed no bars never appear on the stream; they are audited as soon as a later
    load's bars arrive (or by the final catch-up). The rows go to the folder of this micro-batch,
    overwritten as a whole, so a retried or replayed batch rewrites its own rows instead of adding
    more.
    """
    counted = counted_loads(loads)
    newest = join_small(seen.select("load_id").distinct(), counted, "load_id", "inner").agg(
        F.max("started_at").alias("_upto")
    )
    due = join_small(counted.withColumn("_one", F.lit(1)), newest.withColumn("_one", F.lit(1)), "_one", "inner",
                     one_row=True).where(
        F.col("started_at") <= F.col("_upto")
    ).select("load_id", "started_at")
    done = _audited(spark, audit_path, batch_id)
    if done is not None:
        due = join_small(due, done, "load_id", "left_anti")
    audit_for_loads(due, bars, watchlist, errors, f"{audit_path}/batch={batch_id}")


def audit_for_loads(due: DataFrame, bars: DataFrame, watchlist: DataFrame, errors: DataFrame, path: str) -> None:
    """Write the per-symbol audit of the ``due`` loads (``load_id, started_at``) to ``path``.

    The pairs of a load and its active symbols are the audit rows themselves; the loads side of that
    interval join is the short list of due loads.
    """
    days = due.select("load_id", utc_date("started_at").alias("_d"))
    pairs = watchlist.join(
        days, (F.col("added_on") <= F.col("_d")) & (F.col("removed_on").isNull() | (F.col("removed_on") > F.col("_d")))
    ).select("load_id", "symbol").distinct()
    bar_rows = bars.join(due.select("load_id"), "load_id", "left_semi")
    error_rows = errors.join(due.select("load_id"), "load_id", "left_semi")
    out = loading.load_audit(pairs, bar_rows, error_rows).select(*AUDIT_STREAM_COLUMNS)
    out.write.mode("overwrite").parquet(path)


def stream_run_audit(
    spark: SparkSession,
    landing_dir: str,
    bars: DataFrame,
    loads: DataFrame,
    watchlist: DataFrame,
    errors: DataFrame,
    audit_path: str,
    checkpoint_dir: str,
    loads_per_batch: int = 1,
) -> DataFrame:
    """Audit each load as its bars arrive on the stream; returns the audit table after catching up."""
    query = (
        landed_bar_stream(spark, landing_dir, loads_per_batch)
        .writeStream.foreachBatch(
            lambda df, epoch: audit_new_loads(spark, epoch, df, bars, loads, watchlist, errors, audit_path)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # Catch up counted loads after the last load that landed any bars, as one more keyed batch.
    due = counted_loads(loads)
    done = _audited(spark, audit_path, -1)
    if done is not None:
        due = join_small(due, done, "load_id", "left_anti")
    audit_for_loads(due, bars, watchlist, errors, f"{audit_path}/batch=-1")
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path).select(*AUDIT_STREAM_COLUMNS)
