"""Source helpers on small frames built here: live fetch, missing keys, flattening, schema evolution."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from marketlens.sources import files
from marketlens.session import fresh_workspace


def test_fetch_bars_reports_failures_as_rows(spark):
    def fake_fetcher(symbol, start, end):
        """A made-up vendor: two bars for most symbols, nothing for EMPTY, an exception for BROKEN."""
        if symbol == "BROKEN":
            raise TimeoutError("no answer in 30 s")
        if symbol == "EMPTY":
            return pd.DataFrame()
        days = [start, start + dt.timedelta(days=1)]
        return pd.DataFrame({"date": days, "open": [1.0, 2.0], "high": [1.5, 2.5], "low": [0.5, 1.5],
                             "close": [1.2, float("nan")], "adj_close": [None, None], "volume": [10, 20]})

    symbols = spark.createDataFrame([("AAA",), ("BROKEN",), ("EMPTY",), ("AAA",)], "symbol string")
    got = files.fetch_bars(symbols, fake_fetcher, dt.date(2024, 1, 2), dt.date(2024, 1, 4)).collect()
    bars = [r for r in got if r["error_message"] is None]
    errors = [r for r in got if r["error_message"] is not None]
    assert sorted((r["symbol"], r["date"]) for r in bars) == [("AAA", dt.date(2024, 1, 2)), ("AAA", dt.date(2024, 1, 3))]
    assert [(r["symbol"], r["error_message"]) for r in errors] == [("BROKEN", "TimeoutError: no answer in 30 s")]


def test_missing_keys(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("c",)], "k string")
    records = spark.createDataFrame([("a",), ("c",), ("z",)], "k string")
    assert [r["k"] for r in files.missing_keys(keys, records, "k").collect()] == ["b"]


def test_flatten_struct_and_child_table(spark):
    df = spark.createDataFrame(
        [(1, ("x", ("deep",)), [("p", 1), ("q", 2)])],
        "id int, parent struct<a: string, inner: struct<b: string>>, items array<struct<n: string, v: int>>")
    flat = files.flatten_struct(df.drop("items"))
    assert flat.columns == ["id", "parent__a", "parent__inner__b"]
    assert flat.first()["parent__inner__b"] == "deep"
    child = files.child_table(df, ["id"], "items").select("id", "position", "element.n").collect()
    assert [(r["id"], r["position"], r["n"]) for r in child] == [(1, 0, "p"), (1, 1, "q")]


def test_evolving_schema_admits_new_column(spark):
    folder = fresh_workspace(spark, "evolve-unit")
    spark.createDataFrame([("r1", 1.0)], "row_id string, close double").write.parquet(f"{folder}/a")
    spark.createDataFrame([("r2", 2.0, 2.5)], "row_id string, close double, adj_close double").write.parquet(f"{folder}/b")
    got = files.read_evolving(spark, f"{folder}/*", ["row_id", "close", "adj_close"]).orderBy("row_id").collect()
    assert [tuple(r) for r in got] == [("r1", 1.0, None), ("r2", 2.0, 2.5)]
    u = files.union_batches(spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([(2, "x")], "a int, b string"))
    assert sorted(tuple(r) for r in u.collect()) == [(1, None), (2, "x")]


@pytest.mark.parametrize("bad", ['{"longName": ', "[]", '[{"longName": "B"}]', "7"])
def test_json_records_fail_fast_on_a_bad_line(spark, bad):
    folder = fresh_workspace(spark, "json-unit")
    # Made-up vendor records, the second one deliberately broken or not an object.
    spark.createDataFrame([('{"longName": "A", "marketCap": 5}',), (bad,)], "value string").coalesce(1).write.text(folder)
    with pytest.raises(Exception):
        files.read_profile_json(spark, folder).collect()


def test_vendor_frame_normalized(spark):
    frame = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 0, 0), 1.0, 2.0, 0.5, 1.5, 1.4, 100, None, None, None, None, None, None)],
        "Date timestamp, `Open|AAA` double, `High|AAA` double, `Low|AAA` double, `Close|AAA` double, "
        "`Adj Close|AAA` double, `Volume|AAA` bigint, `Open|BBB` double, `High|BBB` double, `Low|BBB` double, "
        "`Close|BBB` double, `Adj Close|BBB` double, `Volume|BBB` bigint")
    got = files.normalize_vendor_frame(frame).collect()
    assert [tuple(r) for r in got] == [("AAA", dt.date(2024, 1, 2), 1.0, 2.0, 0.5, 1.5, 1.4, 100)]


def test_vendor_frame_with_listed_symbols(spark):
    frame = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2), ["AAA", "BBB"], [1.0, None], [100, None]), (dt.datetime(2024, 1, 3), ["CCC"], None, [7])],
        "Date timestamp, Symbols array<string>, `Adj Close` array<double>, Volume array<bigint>")
    got = files.normalize_vendor_frame(frame, symbols="Symbols").collect()
    assert [(r.symbol, r.date, r.close, r.adj_close, r.volume) for r in got] == [
        ("AAA", dt.date(2024, 1, 2), None, 1.0, 100), ("CCC", dt.date(2024, 1, 3), None, None, 7)]


def test_command_line_runs_a_job(spark, sf0001):
    from marketlens.__main__ import main

    out = fresh_workspace(spark, "cli") + "/breadth"
    assert main(["reports.market_breadth_daily", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["nonsense"]) == 2
