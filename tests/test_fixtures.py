"""Worked values and edge cases on small frames built here, plus plan-shape properties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from marketlens.functions.labels import volatility_regime
from marketlens.functions.numeric import percent_change, stage_price
from marketlens.operators import indicators, quality, staging
from marketlens.schemas import PRICE_BARS

D = Decimal


def bars(spark, symbol, closes, opens=None, highs=None, lows=None, start=dt.date(2024, 1, 1)):
    """Current bars of one symbol on consecutive days (values made up for the test)."""
    rows = []
    for i, c in enumerate(closes):
        o = opens[i] if opens else c
        h = highs[i] if highs else c
        lo = lows[i] if lows else c
        rows.append((f"r{i:04d}", "L1", symbol, start + dt.timedelta(days=i), o, h, lo, c, None, 1000))
    return spark.createDataFrame(rows, PRICE_BARS)


def panel_of(df):
    return indicators.indicator_panel(staging.stage_prices(df)).orderBy("price_date").collect()


def test_five_bars(spark):
    days = [dt.date(2024, 1, 2), dt.date(2024, 1, 3), dt.date(2024, 1, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 8)]
    o, h, lo, c = [100, 100, 101, 99, 0], [102, 103, 102, 101, 105], [99, 100, 98, 99, 99], [100, 102, 99, 99, 104]
    rows = [(f"r{i}", "L", "AAA", d, float(o[i]), float(h[i]), float(lo[i]), float(c[i]), None, 10) for i, d in enumerate(days)]
    p = panel_of(spark.createDataFrame(rows, PRICE_BARS))
    assert [r["daily_return_pct"] for r in p] == [None, D("2.0000"), D("-2.9412"), D("0.0000"), D("5.0505")]
    assert [r["intraday_change_pct"] for r in p] == [D("0.0000"), D("2.0000"), D("-1.9802"), D("0.0000"), None]
    assert [r["price_range_pct"] for r in p] == [D("3.0000"), D("2.9412"), D("4.0404"), D("2.0202"), D("5.7692")]
    assert [r["typical_price"] for r in p] == [D("100.3333"), D("101.6667"), D("99.6667"), D("99.6667"), D("102.6667")]
    assert [r["ma_20"] for r in p] == [D("100.0000"), D("101.0000"), D("100.3333"), D("100.0000"), D("100.8000")]
    assert [r["volatility_20d"] for r in p] == [None, None, 3.494, 2.4855, 3.3634]
    assert [r["annualized_volatility_20d"] for r in p] == [None, None, 55.4655, 39.4561, 53.3923]
    assert [r["trading_days_20d"] for r in p] == [0, 1, 2, 3, 4]
    assert [r["volatility_regime"] for r in p] == [
        "insufficient_data", "insufficient_data", "high_volatility", "elevated_volatility", "high_volatility"]
    assert all(r["trend_signal"] == "neutral" and not r["golden_cross"] and not r["death_cross"] for r in p)
    assert all(r["ma_20"] == r["ma_50"] == r["ma_200"] for r in p)


@pytest.mark.parametrize("last,ma20,ma50,cross,trend", [
    (121.0, D("101.0500"), D("101.0000"), "golden_cross", "uptrend"),
    (79.0, D("98.9500"), D("99.0000"), "death_cross", "downtrend"),
])
def test_crosses(spark, last, ma20, ma50, cross, trend):
    p = panel_of(bars(spark, "AAA", [100.0] * 20 + [last]))
    r = p[20]
    assert (r["ma_20"], r["ma_50"], r[cross], r["trend_signal"]) == (ma20, ma50, True, trend)
    assert sum(x["golden_cross"] or x["death_cross"] for x in p) == 1


def test_rising_series_trends(spark):
    p = panel_of(bars(spark, "AAA", [float(i) for i in range(1, 211)]))
    labels = [r["trend_signal"] for r in p]
    assert set(labels[:20]) == {"neutral"} and set(labels[20:50]) == {"uptrend"} and set(labels[50:]) == {"strong_uptrend"}
    assert (p[-1]["ma_20"], p[-1]["ma_50"], p[-1]["ma_200"]) == (D("200.5000"), D("185.5000"), D("110.5000"))


def test_constant_close_volatility(spark):
    p = panel_of(bars(spark, "AAA", [50.0] * 30))
    assert [r["volatility_regime"] for r in p[:2]] == ["insufficient_data"] * 2
    assert all(r["volatility_20d"] == 0.0 and r["volatility_regime"] == "low_volatility" for r in p[2:])


def test_regime_bounds_and_rounding(spark):
    df = spark.createDataFrame([(0.9999,), (1.0,), (2.0,), (3.0,), (float("nan"),)], "v double")
    assert [r[0] for r in df.select(volatility_regime("v")).collect()] == [
        "low_volatility", "normal_volatility", "elevated_volatility", "high_volatility", "unknown"]
    pc = spark.createDataFrame([("101.5153", "100.5971"), ("100.0350", "100.0904"), ("5", "0")],
                               "c string, p string").select(
        percent_change(F.col("c").cast("decimal(18,4)"), F.col("p").cast("decimal(18,4)")).alias("x"))
    assert [r[0] for r in pc.collect()] == [D("0.9128"), D("-0.0554"), None]
    st = spark.createDataFrame([(1.0000499996,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r[0] for r in st.select(stage_price("x")).collect()] == [D("1.0001"), None, None, None]


def test_zero_previous_close_is_one_violation(spark):
    p = indicators.price_metrics(staging.stage_prices(bars(spark, "AAA", [0.0, 5.0, 6.0])))
    bad = quality.check_not_null_where(p, "daily_return_pct", F.col("prev_close_price").isNotNull())
    assert bad.count() == 1


def test_unique_and_relationship(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [(r["k"], r["row_count"]) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    child = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r["k"] for r in quality.check_relationship(child, "k", parent, "k").collect()] == ["z"]


def test_indicator_plan_has_one_shuffle_and_no_python(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/price_bars.parquet").select(
        F.col("symbol").alias("stock_symbol"), F.col("date").alias("price_date"),
        *[stage_price(c).alias(f"{c}_price") for c in ["open", "high", "low", "close"]],
        F.col("volume").alias("volume_traded"))
    plan = indicators.indicator_panel(staged)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_input_order_does_not_matter(spark, sf0001):
    from marketlens.plans import models
    cur = models.current(spark, sf0001)
    a = indicators.indicator_panel(staging.stage_prices(cur, F.lit(dt.datetime(2024, 1, 1)).cast("timestamp")))
    b = indicators.indicator_panel(staging.stage_prices(cur.repartition(7, F.rand(3)).orderBy(F.rand(5)),
                                                        F.lit(dt.datetime(2024, 1, 1)).cast("timestamp")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
