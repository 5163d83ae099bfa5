"""Build-and-check, profile ingestion, load audit, resumable ingestion and incremental refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from marketlens.plans import build
from marketlens.plans import reference_sql as R
from marketlens.session import fresh_workspace
from marketlens.sources.price_store import PriceStore
from marketlens.sources.tables import Tables
from marketlens.sources.store import read_table, write_table
from tests.oracle import assert_matches


def _canon(rows):
    return sorted(tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in rows)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_build_and_check_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    n = assert_matches(build.build_and_check(spark, tables), R.BUILD_AND_CHECK_SQL, tables)
    assert n == 37


def test_ingest_in_chunks_equals_one_job(spark, sf001):
    t = Tables(spark, sf001)
    chunked = PriceStore(spark, fresh_workspace(spark, "chunked"))
    # Loads applied in three runs with a stop in between equal one run over all loads.
    first = t.loads.orderBy("started_at").limit(1500)
    chunked.apply(t.price_bars, first)
    chunked.apply(t.price_bars, t.loads, max_loads=700)
    applied_again = chunked.apply(t.price_bars, t.loads)
    assert applied_again == 0
    assert_matches(chunked.table(), R.INGEST_PRICE_BARS_SQL, sf001)


def test_replayed_load_changes_nothing(spark, sf001):
    t = Tables(spark, sf001)
    store = PriceStore(spark, fresh_workspace(spark, "replay"))
    store.apply(t.price_bars, t.loads)
    before = store.table().collect()
    # Forget the last applied loads, as after a stop between the table write and the log write.
    log = store.log()
    kept = log.orderBy(F.col("started_at").desc()).offset(5)
    tmp = store.log_path + "_kept"
    write_table(kept, tmp)
    write_table(read_table(spark, tmp), store.log_path)
    assert store.apply(t.price_bars, t.loads) == 5
    assert _canon(store.table().collect()) == _canon(before)


def test_interrupted_month_swap_is_finished_by_the_next_run(spark, sf0001, monkeypatch):
    from marketlens.sources import price_store

    t = Tables(spark, sf0001)
    store = PriceStore(spark, fresh_workspace(spark, "interrupted"))
    store.apply(t.price_bars, t.loads.orderBy("started_at").limit(2000))
    whole = price_store.overwrite_periods

    def stopped(df, *args):
        whole(df.limit(1), *args)  # the month keeps one row, as when the stop comes before the rest is in place
        raise KeyboardInterrupt

    monkeypatch.setattr(price_store, "overwrite_periods", stopped)
    with pytest.raises(KeyboardInterrupt):
        store.apply(t.price_bars, t.loads)
    monkeypatch.setattr(price_store, "overwrite_periods", whole)
    PriceStore(spark, store.root).apply(t.price_bars, t.loads)
    assert_matches(store.table(), R.INGEST_PRICE_BARS_SQL, sf0001)


def test_scheduled_daily_run_resumes(spark, sf0001):
    from marketlens.plans.daily_run import STEPS, DailyRun

    root = fresh_workspace(spark, "daily")
    first = DailyRun(spark, sf0001, root)
    # A run stopped after the profile step, then started again, ends like an uninterrupted run.
    first.run(stop_after="replace_profiles")
    assert first.done_steps() == set(STEPS[:2])
    result = DailyRun(spark, sf0001, root).run()
    assert DailyRun(spark, sf0001, root).done_steps() == set(STEPS)
    assert_matches(result, R.SCHEDULED_DAILY_RUN_SQL, sf0001)
    audit = spark.read.schema("load_id string, symbol string, status string, rows_loaded bigint, batch bigint").parquet(
        first.audit_path)
    assert audit.groupBy("load_id", "symbol").count().where("count > 1").count() == 0


def test_failure_samples_are_real_violations(spark, sf001):
    import json

    samples = build.check_failure_samples(spark, sf001, n=3).collect()
    counts = {(r["kind"], r["model_name"], r["column_name"]): r["failures"]
              for r in build.build_and_check(spark, sf001).collect()}
    per_check: dict = {}
    for s in samples:
        key = (s["kind"], s["model_name"], s["column_name"])
        per_check.setdefault(key, []).append(s)
        row = json.loads(s["violating_row"])
        if s["kind"] == "not_null":
            assert row.get(s["column_name"]) is None
        elif s["kind"] == "unique":
            assert row["row_count"] > 1
    for key, failures in counts.items():
        got = per_check.get(key, [])
        assert len(got) == min(3, failures if key[0] != "unique" else failures)
        assert sorted(r["sample_rank"] for r in got) == list(range(1, len(got) + 1))


def test_day_partitioned_store_equals_month_store(spark, sf0001):
    t = Tables(spark, sf0001)
    month = PriceStore(spark, fresh_workspace(spark, "by-month"))
    day = PriceStore(spark, fresh_workspace(spark, "by-day"), period="day")
    first = t.loads.orderBy("started_at").limit(2000)
    for store in (month, day):
        store.apply(t.price_bars, first)
        store.apply(t.price_bars, t.loads, max_loads=500)
    assert _canon(day.table().collect()) == _canon(month.table().collect())
    assert_matches(day.table(), R.INGEST_PRICE_BARS_SQL, sf0001)
