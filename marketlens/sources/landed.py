"""Landed bars and the loads that delivered them.

A load counts once it has finished (non-NULL ``finished_at``); rows of unfinished loads come again in
a later load and are ignored. The current bar of a ``(symbol, date)`` is the row of the latest
counted load by start time, ties broken by the greatest ``row_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import join_small
from marketlens.schemas import BAR_VALUE_COLUMNS, PRICE_TABLE_COLUMNS


def counted_loads(loads: DataFrame) -> DataFrame:
    """Finished loads with their start time: ``load_id, started_at``."""
    return loads.where(F.col("finished_at").isNotNull()).select("load_id", "started_at")


def with_load_start(bars: DataFrame, loads: DataFrame) -> DataFrame:
    """Landed rows of counted loads, each with its load's ``started_at`` (rows of others dropped)."""
    return join_small(bars, counted_loads(loads), "load_id", "inner")


def latest_per_key(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the latest delivery (needs ``started_at`` and ``row_id``).

    A grouped maximum is combined on the map side, so copies of a row collapse before the shuffle
    however many there are. The order leads the values, so that each is shuffled once.
    """
    order = ["started_at", "row_id"]
    winner = F.max(F.struct(*order, *[c for c in columns if c not in order]))
    return rows.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def current_bars(bars: DataFrame, loads: DataFrame, values: Sequence[str] | None = None) -> DataFrame:
    """The current bar of every ``(symbol, date)`` in the price-table layout, values unchanged.

    With ``values``, only those columns are read and shuffled; the others of the layout are NULL.
    """
    keys = ["symbol", "date"]
    read = [c for c in PRICE_TABLE_COLUMNS if c not in keys and (values is None or c in values)]
    latest = latest_per_key(with_load_start(bars, loads), keys, read)
    unread = {c: F.lit(None).cast(bars.schema[c].dataType) for c in PRICE_TABLE_COLUMNS if c not in keys + read}
    return latest.withColumns(unread).select(*PRICE_TABLE_COLUMNS)


def bars_differ(a: str, b: str) -> Column:
    """True when any bar value differs between struct columns ``a`` and ``b``.

    NULL equals NULL and NaN equals NaN (Spark's ``<=>`` already treats NaN as equal to NaN).
    """
    same = [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in BAR_VALUE_COLUMNS]
    all_same = same[0]
    for s in same[1:]:
        all_same = all_same & s
    return ~all_same
