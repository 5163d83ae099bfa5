"""The daily vendor load: failing, empty and repeated symbols, a second run, and later bars. The vendor is made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from marketlens.plans.vendor import load_from_vendor
from marketlens.session import fresh_workspace
from marketlens.sources import files
from marketlens.sources.price_store import PriceStore
from marketlens.sources.store import read_table

AS_OF = dt.date(2026, 3, 5)


def vendor(closes: dict):
    """Bars of the days in ``closes``; BROKEN raises an error and EMPTY has no bars."""

    def fetch(symbol, start, end):
        if symbol == "BROKEN":
            raise files.VendorError("no answer")
        days = [] if symbol == "EMPTY" else [d for d in closes if start <= d < end]
        values = [closes[d] for d in days]
        return pd.DataFrame({"date": days, "open": values, "high": values, "low": values, "close": values, "adj_close": values, "volume": 10})

    return lambda symbols, start, end: files.fetch_bars(symbols, fetch, start, end)


@pytest.fixture
def watchlist(spark):
    added = dt.date(2020, 1, 1)
    rows = [("AAA", added, None), ("AAA", added, None), ("BROKEN", added, None), ("EMPTY", added, None), ("GONE", added, AS_OF)]
    return spark.createDataFrame(rows, "symbol string, added_on date, removed_on date")


def test_load_merges_audits_and_goes_on_after_failures(spark, watchlist):
    root = fresh_workspace(spark, "vendor-test")
    days = {dt.date(2026, 3, 2): 1.0, dt.date(2026, 3, 3): None, dt.date(2020, 1, 1): 9.0}
    found = {r.symbol: tuple(r)[1:] for r in load_from_vendor(watchlist, vendor(days), root, AS_OF).collect()}
    span = "2024-03-05 to 2026-03-05"
    assert found == {"AAA": ("success", 2, None, span, 2), "BROKEN": ("failed", 0, "no answer", span, 0), "EMPTY": ("no_data", 0, None, span, 0)}

    before = sorted(map(str, PriceStore(spark, root).table().collect()))
    again = {r.symbol: tuple(r)[1:] for r in load_from_vendor(watchlist, vendor(days), root, str(AS_OF)).collect()}
    assert again["AAA"] == ("success", 1, None, "2026-03-03 to 2026-03-05", 2)  # the latest day is fetched again
    assert sorted(map(str, PriceStore(spark, root).table().collect())) == before

    days |= {dt.date(2026, 3, 3): 2.0, dt.date(2026, 3, 4): 3.0}  # a late value and a new day
    load_from_vendor(watchlist, vendor(days), root, AS_OF)
    assert sorted((r.date.day, r.close) for r in PriceStore(spark, root).table().collect()) == [(2, 1.0), (3, 2.0), (4, 3.0)]
    audit = read_table(spark, f"{root}/run_audit")
    assert audit.count() == 9 and audit.select("run_id").distinct().count() == 3


def test_nothing_to_fetch(spark, watchlist):
    only_empty = watchlist.where("symbol = 'EMPTY'")
    (row,) = load_from_vendor(only_empty, vendor({}), fresh_workspace(spark, "vendor-test"), AS_OF).collect()
    assert (row.status, row.stored_rows) == ("no_data", 0)


@pytest.mark.parametrize("line", ['{"longName":"A"} trailing', '{"longName":"A"}{"longName":"B"}', "", "[1]", "{}] [{}", "{},{}", '{"longName"'])
def test_json_lines_must_be_one_whole_object(spark, line):
    folder = fresh_workspace(spark, "json-lines")
    spark.createDataFrame([('{"longName":"Z"}',), (line,)], "value string").coalesce(1).write.text(folder)
    with pytest.raises(Exception, match="not a JSON object"):
        files.read_profile_json(spark, folder).collect()
