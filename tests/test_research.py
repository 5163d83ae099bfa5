"""Anomalies, news, multiples, valuations and the direction model on small made-up series."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from marketlens.operators import anomalies, direction, fundamentals
from marketlens.plans import research
from tests.oracle import assert_matches

MONDAY = dt.date(2026, 3, 2)
METRICS = "stock_symbol string, price_date date, close_price decimal(18,4), daily_return_pct decimal(18,4), volume_traded long"


def test_anomalies_equal_a_brute_force_version_and_find_planted_jumps(spark):
    draw, rows = random.Random(1), []
    for i in range(200):
        change = 40.0 if i == 150 else None if i % 17 == 0 else round(draw.gauss(0, 1), 4)
        volume = 9_000_000 if i == 170 else 0 if i % 31 == 0 else int(1000 * math.exp(draw.gauss(0, 0.3)))
        rows.append((MONDAY + dt.timedelta(days=i), change, volume))
    metrics = spark.createDataFrame([("A", d, str(c), v) for d, c, v in rows], "stock_symbol string, price_date date, c string, volume_traded long")
    metrics = metrics.withColumn("daily_return_pct", F.col("c").try_cast("decimal(18,4)"))
    found = {r.price_date: r for r in anomalies.price_anomalies(metrics).collect()}

    def score(values, i):
        past = [x for x in values[max(0, i - 60) : i] if x is not None]
        if len(past) < 20 or values[i] is None:
            return None
        middle = median(past)
        return abs(values[i] - middle) / median(abs(x - middle) for x in past)

    logs = [math.log(v) if v else None for _, _, v in rows]
    for i, (day, _, _) in enumerate(rows):
        assert found[day].return_score == pytest.approx(score([c for _, c, _ in rows], i))
        assert found[day].volume_score == pytest.approx(score(logs, i))
    flagged = {day for day, r in found.items() if r.is_anomaly}
    assert {rows[150][0], rows[170][0]} <= flagged and len(flagged) < 6


def test_news_stand_at_the_next_trading_day(spark):
    """Monday, Tuesday and Thursday trade; Wednesday is a holiday."""
    days = [MONDAY, MONDAY + dt.timedelta(days=1), MONDAY + dt.timedelta(days=3)]
    metrics = spark.createDataFrame([("A", d, None, None, 1) for d in days], METRICS)

    def at(day, hour=12):
        return dt.datetime(2026, 3, day, hour)

    deliveries = [
        ("sat", "A", dt.datetime(2026, 2, 28, 9), at(1), 0.5, "r1"), ("sat", "A", dt.datetime(2026, 2, 28, 9), at(3), -1.0, "r2"),
        ("mon", "A", at(2, 0), at(2), None, "r3"), ("tue", "A", at(3, 23), at(4), 0.2, "r4"), ("wed", "A", at(4), at(4), 0.4, "r5"),
        ("thu", "A", at(5), at(5), 1.0, "r6"), ("other", "B", at(5), at(5), 1.0, "r7"),
    ]
    news = spark.createDataFrame(deliveries, "article_id string, symbol string, published_at timestamp, fetched_at timestamp, sentiment_score double, row_id string")
    found = {(r.stock_symbol, r.price_date): (r.articles, r.mean_sentiment) for r in fundamentals.news_beside_prices(metrics, news).collect()}
    assert found == {
        ("A", days[0]): (1, 0.5), ("A", days[1]): (1, None), ("A", days[2]): (2, pytest.approx(0.3)), ("A", None): (1, 1.0), ("B", None): (1, 1.0),
    }


def test_every_article_is_counted_once(spark, sf0001):
    counted = research.news_sentiment_join(spark, sf0001).agg(F.sum("articles")).first()[0]
    assert counted == spark.read.parquet(f"{sf0001}/news_articles.parquet").select("article_id", "symbol").distinct().count()


def test_multiples_equal_the_reference_sql(spark, sf001):
    assert assert_matches(research.daily_price_multiples(spark, sf001), research.DAILY_PRICE_MULTIPLES_SQL, sf001) > 1000


def test_valuation_equals_a_worked_example(spark):
    prices = spark.createDataFrame([("A", "50"), ("B", "10")], "symbol string, p string").select("symbol", F.col("p").cast("decimal(18,4)").alias("close_price"))
    year = dt.date(2025, 12, 31)
    statement = [("r0", "A", dt.date(2024, 12, 31), year, 1, 1, 1, 1, 1, 1), ("r1", "A", year, year, 900, 80, 100, 200, 50, 10)]
    financials = spark.createDataFrame(statement, "row_id string, symbol string, fiscal_year_end date, reported_on date, revenue long, net_income long, free_cash_flow long, total_debt long, cash long, shares_outstanding long")
    scenario = {"one": {"growth": 0.1, "discount": 0.1, "terminal_growth": 0.0, "price_earnings": 5.0}}
    first, second = fundamentals.valuations(prices, financials, scenario, years=2).orderBy("symbol").collect()
    # Two years of 100, then 100 / 0.1 for ever; less debt, with cash, over ten shares.
    assert first.cash_flow_value == pytest.approx((100 + 100 + 1000 - 200 + 50) / 10)
    assert (first.earnings_value, first.upside_pct) == (pytest.approx(40.0), pytest.approx(110.0))
    assert (second.cash_flow_value, second.earnings_value, second.fiscal_year_end) == (None, None, None)
    with pytest.raises(ValueError, match="discount"):
        fundamentals.valuations(prices, financials, {"one": scenario["one"] | {"discount": 0.0}})


def test_direction_model_never_looks_ahead_and_learns_a_pattern(spark):
    """A made-up market in which a rise follows every fall of more than one percent."""
    draw, rows = random.Random(3), []
    for symbol in "ABCDEF":
        price, change = 100.0, 0.0
        for i in range(200):
            change = abs(draw.gauss(0, 2)) if change < -1 else draw.gauss(-0.5, 2)
            price *= 1 + change / 100
            rows.append((symbol, MONDAY + dt.timedelta(days=i), price, price, price, price, 1.0))
    columns = "stock_symbol string, price_date date, close_price double, open_price double, ma_20 double, ma_50 double, volatility_20d double"
    panel, cut = spark.createDataFrame(rows, columns), MONDAY + dt.timedelta(days=150)
    features = direction.direction_features(panel)
    later = F.when(F.col("price_date") >= F.lit(cut), F.lit(1.0)).otherwise(F.col("close_price"))
    changed = direction.direction_features(panel.withColumn("close_price", later))
    known = ["stock_symbol", "price_date", *direction.FEATURES]
    before = F.col("price_date") < F.lit(cut)
    assert features.where(before).select(known).exceptAll(changed.where(before).select(known)).isEmpty()

    model, other = direction.fit_direction(features, cut), direction.fit_direction(changed, cut)
    assert model.stages[-1].coefficients.toArray() == pytest.approx(other.stages[-1].coefficients.toArray())
    result = direction.direction_accuracy(direction.predict_direction(model, features.where(~before))).first()
    assert result.days == 6 * 49 and result.accuracy > result.base_rate + 0.05
