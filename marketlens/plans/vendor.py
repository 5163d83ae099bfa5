"""The daily load from a vendor: fetch, merge and audit in one run.

What the vendor answers is landed once, and both the price table and the audit are derived from it, so the
two agree and no symbol is asked twice. A symbol that fails leaves a row with its error and stops no other.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.clock import as_date, utc_instant
from marketlens.operators import loading
from marketlens.plans.ingest import AUDIT_COLUMNS, new_load_id
from marketlens.schemas import BAR_VALUE_COLUMNS, PRICE_TABLE_COLUMNS
from marketlens.sources.landed import bars_differ
from marketlens.sources.price_store import ORDER_COLUMN, PriceStore
from marketlens.sources.store import read_table, write_table

#: Asked for symbols from a start to an end (exclusive), gives rows as ``sources.files.fetch_bars`` does.
Vendor = Callable[[DataFrame, dt.date, dt.date], DataFrame]
OUTCOME_COLUMNS = ["symbol", "status", "rows_loaded", "error_message", "data_date_range", "stored_rows"]


def fetch_start(store: PriceStore, as_of: dt.date) -> dt.date:
    """The latest stored day, which may have been incomplete; the look-back start while nothing is stored."""
    latest = store.table().agg(F.max("date")).first()[0] if store.exists() else None
    return latest or as_of - dt.timedelta(days=loading.LOOKBACK_DAYS)


def news_to(store: PriceStore, answers: DataFrame, start: dt.date) -> DataFrame:
    """The fetched bars that the price table lacks or holds with other values, one per symbol and day."""
    bars = answers.where("error_message IS NULL").groupBy("symbol", "date").agg(F.max(F.struct(*BAR_VALUE_COLUMNS)).alias("_new"))
    if store.exists():
        held = store.table().where(F.col("date") >= F.lit(start))
        held = held.select("symbol", "date", F.struct(*BAR_VALUE_COLUMNS).alias("_old"))
        bars = bars.join(held, ["symbol", "date"], "left").where(F.col("_old").isNull() | bars_differ("_old", "_new"))
    return bars.select("symbol", "date", "_new.*")


def outcomes(symbols: DataFrame, answers: DataFrame) -> DataFrame:
    """Per requested symbol its status, the number of bars returned and the error, if it failed."""
    answered = answers.groupBy("symbol").agg(F.count("date").alias("_bars"), F.max("error_message").alias("error_message"))
    bars = F.when(F.col("error_message").isNull(), F.coalesce("_bars", F.lit(0))).otherwise(0)
    status = F.when(F.col("error_message").isNotNull(), "failed").when(bars > 0, "success").otherwise("no_data")
    return symbols.join(answered, "symbol", "left").select("symbol", status.alias("status"), bars.cast("bigint").alias("rows_loaded"), "error_message")


def load_from_vendor(watchlist: DataFrame, vendor: Vendor, root: str, as_of: dt.date | str) -> DataFrame:
    """Bring the price table below ``root`` up to ``as_of`` from the vendor, and log each symbol's outcome.

    Every symbol active on ``as_of`` is fetched from one cursor, the table's latest day, to ``as_of``. Bars the
    table already holds are left alone, so a second run changes nothing. The audit rows of the run are appended
    to ``root/run_audit`` after the bars are stored; returned are its outcomes, with each symbol's stored rows.
    """
    spark, day = watchlist.sparkSession, as_date(as_of)
    store, load_id, began = PriceStore(spark, root), new_load_id(), dt.datetime.now(dt.timezone.utc)
    store.finish_swaps()
    start = fetch_start(store, day)
    landed = f"{root}/fetched/load={load_id}"
    write_table(vendor(loading.active_symbols(watchlist, day), start, day), landed)
    answers = read_table(spark, landed)
    fresh = loading.stamp_lineage(news_to(store, answers, start), load_id, ["symbol", "date"])
    store.merge(fresh.select(*PRICE_TABLE_COLUMNS, utc_instant(began.replace(tzinfo=None)).alias(ORDER_COLUMN)))

    run_id = secrets.token_hex(4)
    audit = outcomes(loading.active_symbols(watchlist, day), answers).withColumns(
        {
            "run_id": F.lit(run_id),
            "pipeline_name": F.lit(loading.PIPELINE_NAME),
            "start_time": utc_instant(began.replace(tzinfo=None)),
            "end_time": F.current_timestamp(),
            "data_date_range": F.lit(f"{start} to {day}"),
        }
    )
    write_table(audit.select(*AUDIT_COLUMNS, F.lit(load_id).alias("load_id")), f"{root}/run_audit", mode="append")
    logged = read_table(spark, f"{root}/run_audit").where(F.col("run_id") == run_id)
    if not store.exists():
        return logged.withColumn("stored_rows", F.lit(0).cast("bigint")).select(*OUTCOME_COLUMNS)
    stored = store.table().groupBy("symbol").agg(F.count(F.lit(1)).alias("_stored"))
    return logged.join(stored, "symbol", "left").withColumn("stored_rows", F.coalesce("_stored", F.lit(0))).select(*OUTCOME_COLUMNS)
