"""Holdings, missing prices and the complete-or-nothing loads, against SQL and small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import holdings as operators
from marketlens.plans import feeds, holdings
from tests.oracle import assert_matches

CASES = [
    (holdings.missing_bar_ranges, holdings.MISSING_BAR_RANGES_SQL),
    (holdings.crossover_backtest, holdings.CROSSOVER_BACKTEST_SQL),
    (holdings.portfolio_performance, holdings.PORTFOLIO_PERFORMANCE_SQL),
    (feeds.ingest_ticker_news, feeds.TICKER_NEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), sql, tables)


def test_news_loaded_in_parts_equals_one_load(spark, sf0001):
    feeds.ingest_ticker_news(spark, sf0001, until="2022-12-15 20:07:54")
    feeds.ingest_ticker_news(spark, sf0001)
    assert_matches(feeds.ingest_ticker_news(spark, sf0001), feeds.TICKER_NEWS_SQL, sf0001)


def test_a_missing_profile_stops_the_load_and_keeps_the_table(spark, sf0001):
    every = feeds.load_required_profiles(spark, sf0001)
    symbols = sorted(row["symbol"] for row in every.collect())
    assert symbols and len(symbols) == len(set(symbols))
    with pytest.raises(ValueError, match="NONE_1, NONE_2"):
        feeds.load_required_profiles(spark, sf0001, [symbols[0], "NONE_2", "NONE_1"])
    assert sorted(row["symbol"] for row in every.collect()) == symbols
    assert feeds.load_required_profiles(spark, sf0001, symbols[:2] + symbols[:1]).count() == 2


def test_a_second_golden_cross_opens_no_trade(spark):
    day = dt.date(2024, 1, 1)
    signals = ["", "g", "", "g", "d", "d", "g", ""]
    rows = [("A", day + dt.timedelta(days=i), i + 1, s == "g", s == "d") for i, s in enumerate(signals)]
    trend = spark.createDataFrame(rows, "stock_symbol string, price_date date, close_price int, golden_cross boolean, death_cross boolean")
    trades = operators.crossover_trades(trend.withColumn("close_price", trend.close_price.cast("decimal(18,4)"))).collect()
    assert sorted((t.entry_close, t.exit_close, t.rows_held, t.return_pct) for t in trades if t.exit_date) == [(2, 5, 3, 150)]
    assert [(t.entry_close, t.rows_held, t.return_pct) for t in trades if not t.exit_date] == [(7, 1, None)]
