"""The landed-bar stream: a stop and restart from the checkpoint equals one uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import reference_sql as R
from marketlens.session import fresh_workspace
from marketlens.sources.price_store import PriceStore
from marketlens.sources.store import table_exists
from marketlens.sources.tables import Tables
from marketlens.streaming import bars as streams
from tests.oracle import assert_matches


def _land(df, landing):
    df.repartition("load_id").write.mode("append").partitionBy("load_id").parquet(landing)


def test_stream_restart_equals_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    landing = fresh_workspace(spark, "landing-test")
    root = fresh_workspace(spark, "stream-test")
    cut = "2020-01-01"
    # First part of the feed lands, the stream catches up and stops.
    early = t.price_bars.join(t.loads.where(F.col("started_at") < cut).select("load_id"), "load_id", "left_semi")
    _land(early, landing)
    streams.stream_price_bars(spark, landing, t.loads, root, f"{root}/_checkpoint", loads_per_batch=500)
    # The rest lands later; the restarted stream resumes from its checkpoint.
    late = t.price_bars.join(t.loads.where(F.col("started_at") >= cut).select("load_id"), "load_id", "left_semi")
    unknown = t.price_bars.join(t.loads.select("load_id"), "load_id", "left_anti")
    _land(late.unionByName(unknown), landing)
    streams.stream_price_bars(spark, landing, t.loads, root, f"{root}/_checkpoint", loads_per_batch=500)
    assert os.path.isdir(f"{root}/_checkpoint".replace("file:", ""))
    assert_matches(PriceStore(spark, root).table(), R.STREAM_PRICE_BARS_SQL, sf0001)


def test_replayed_batch_changes_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    root = fresh_workspace(spark, "merge-test")
    store = PriceStore(spark, root)
    streams.merge_bar_batch(store, t.price_bars, t.loads)
    first = sorted(map(str, store.table().collect()))
    streams.merge_bar_batch(store, t.price_bars.where(F.col("date") > "2024-01-01"), t.loads)
    assert sorted(map(str, store.table().collect())) == first


@pytest.mark.parametrize("new_files", [True, False])
def test_bars_wait_for_a_load_that_finishes_later(spark, new_files):
    """Load 2 finishes between two runs of the stream, with and without further bars landing."""
    landing, root = fresh_workspace(spark, "landing-test"), fresh_workspace(spark, "stream-test")
    day, start = dt.date(2026, 1, 5), dt.datetime(2026, 1, 6, 5)

    def bars(load, close):
        return spark.createDataFrame([(f"r{load}", str(load), "AAA", day, close)], "row_id string, load_id string, symbol string, date date, close double")

    def loads(finished):
        rows = [(str(i), start + dt.timedelta(days=i), start if i in finished else None) for i in (1, 2, 3)]
        return lambda: spark.createDataFrame(rows, "load_id string, started_at timestamp, finished_at timestamp")

    def run(finished):
        streams.stream_price_bars(spark, landing, loads(finished), root, f"{root}/_checkpoint")
        return [(r.load_id, r.close) for r in PriceStore(spark, root).table().collect()]

    _land(bars(1, 1.0).unionByName(bars(2, 2.0)), landing)
    assert run({1}) == [("1", 1.0)]
    if new_files:
        _land(bars(3, 3.0), landing)
    assert run({1, 2}) == [("2", 2.0)]
    assert run({1, 2}) == [("2", 2.0)]
    assert run({1, 2, 3}) == [("3", 3.0) if new_files else ("2", 2.0)]


def test_months_new_to_the_table_are_written_once(spark):
    store = PriceStore(spark, fresh_workspace(spark, "merge-test"))

    def merge(load, *days):
        rows = [(f"r{load}", str(load), "AAA", day and dt.date.fromisoformat(day), float(load), dt.datetime(2026, 5, load)) for day in days]
        bars = spark.createDataFrame(rows, "row_id string, load_id string, symbol string, date date, close double, started_at timestamp")
        missing = {c: F.lit(None).cast("double") for c in ("open", "high", "low", "adj_close")} | {"volume": F.lit(None).cast("long")}
        streams.merge_rows(store, bars.withColumns(missing))

    merge(1, "2026-01-05")
    merge(2, "2026-02-05")
    assert not table_exists(spark, store.swaps_path)  # no stored month was merged and swapped
    merge(3, "2026-02-05", "2026-03-05", None)
    assert table_exists(spark, store.swaps_path)
    found = {(r.date and r.date.month, r.load_id) for r in store.table().collect()}
    assert found == {(1, "1"), (2, "3"), (3, "3"), (None, "3")} and store.table().count() == 4
