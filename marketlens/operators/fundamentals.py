"""Company statements and news beside prices, as they were known on each day, and valuations from statements.

Rows of two tables that belong together by date are found by putting both into one ordering per symbol and
carrying the nearest value along, so a symbol's rows are sorted once and no pair of dates is ever joined.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.clock import utc_date

STATEMENT = ["fiscal_year_end", "reported_on", "row_id", "revenue", "net_income", "shares_outstanding"]


def price_multiples(staged: DataFrame, financials: DataFrame) -> DataFrame:
    """Each staged price with the multiples from the latest statement that was known on that day.

    Of the statements reported on or before the day, the one of the latest fiscal year counts, then the latest
    report, then the greatest row id. NULL without a statement or value, or if the divisor is 0.
    """
    statements = financials.select(F.col("symbol").alias("stock_symbol"), F.col("reported_on").alias("price_date"), F.struct(*STATEMENT).alias("_s"))
    prices = staged.select("stock_symbol", "price_date", "close_price", F.lit(True).alias("_is_price"))
    both = prices.unionByName(statements, allowMissingColumns=True)
    known = Window.partitionBy("stock_symbol").orderBy("price_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = both.withColumn("_s", F.max("_s").over(known)).where("_is_price")
    value = F.col("close_price").cast("double") * F.col("_s.shares_outstanding")
    return rows.select(
        "stock_symbol", "price_date", "close_price", F.col("_s.fiscal_year_end").alias("fiscal_year_end"),
        value.alias("market_value"),
        F.try_divide(value, F.col("_s.net_income").cast("double")).alias("price_earnings"),
        F.try_divide(value, F.col("_s.revenue").cast("double")).alias("price_sales"),
    )


def news_beside_prices(metrics: DataFrame, news: DataFrame) -> DataFrame:
    """Each trading day of a symbol with the news published since the trading day before it.

    An article counts once for each symbol it mentions, with its first delivery, on the first trading day after
    the UTC day of its publication; so Friday's and the weekend's news stand at Monday. News after a symbol's
    last trading day stand in one row without a ``price_date``. ``articles`` counts all, ``mean_sentiment`` averages
    those with a score.
    """
    order = F.struct("fetched_at", "row_id")
    first = news.groupBy("article_id", "symbol").agg(F.min_by(F.struct("published_at", "sentiment_score"), order).alias("_n"))
    score = F.col("_n.sentiment_score")
    daily = first.groupBy(F.col("symbol").alias("stock_symbol"), utc_date("_n.published_at").alias("_day")).agg(
        F.count(F.lit(1)).alias("articles"), F.sum(score).alias("_sum"), F.count(score).alias("_scored")
    )
    prices = metrics.select("stock_symbol", F.col("price_date").alias("_day"), "price_date", "close_price", "daily_return_pct")
    both = prices.unionByName(daily, allowMissingColumns=True)
    # From the last day backwards, the trading day seen last is the next one; news come before the bar of their own day.
    backwards = Window.partitionBy("stock_symbol").orderBy(F.col("_day").desc(), F.col("price_date").isNotNull())
    placed = both.withColumn("price_date", F.last("price_date", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return placed.groupBy("stock_symbol", "price_date").agg(
        F.max("close_price").alias("close_price"), F.max("daily_return_pct").alias("daily_return_pct"),
        F.coalesce(F.sum("articles"), F.lit(0)).alias("articles"),
        F.try_divide(F.sum("_sum"), F.sum("_scored")).alias("mean_sentiment"),
    )


#: Yearly growth of the free cash flow, the discount rate, growth after the last year, and a price-earnings multiple.
SCENARIOS = {
    "bear": {"growth": 0.00, "discount": 0.12, "terminal_growth": 0.01, "price_earnings": 10.0},
    "base": {"growth": 0.05, "discount": 0.10, "terminal_growth": 0.02, "price_earnings": 16.0},
    "bull": {"growth": 0.10, "discount": 0.08, "terminal_growth": 0.03, "price_earnings": 24.0},
}


def _discounted_flows(flow: Column, years: int) -> Column:
    """Present value of the flows of ``years`` years, and of those after them at the terminal growth."""
    kept = (1 + F.col("growth")) / (1 + F.col("discount"))
    listed = F.aggregate(F.sequence(F.lit(1), F.lit(years)), F.lit(0.0), lambda total, year: total + flow * F.pow(kept, year))
    after = flow * F.pow(kept, F.lit(years)) * (1 + F.col("terminal_growth")) / (F.col("discount") - F.col("terminal_growth"))
    return listed + after


def valuations(latest_prices: DataFrame, financials: DataFrame, scenarios: Mapping[str, Mapping[str, float]] = SCENARIOS, years: int = 5) -> DataFrame:
    """Value per share of every company with a price, by discounted cash flows and by earnings, per scenario.

    Uses each company's statement of the latest fiscal year (then the latest report, then the greatest row id).
    ``latest_prices`` has ``symbol`` and ``close_price``. A value is NULL without a statement or one of its figures, or
    without shares; ``upside_pct`` compares the cash-flow value with the price. The discount rate of a scenario must
    be above its terminal growth.
    """
    for name, given in scenarios.items():
        if given["discount"] <= given["terminal_growth"]:
            raise ValueError(f"scenario {name}: the discount rate must be above the terminal growth")
    figures = ["free_cash_flow", "net_income", "total_debt", "cash", "shares_outstanding"]
    latest = F.max(F.struct("fiscal_year_end", "reported_on", "row_id", *figures)).alias("_s")
    companies = latest_prices.join(financials.groupBy("symbol").agg(latest), "symbol", "left").select(
        "symbol", "close_price", "_s.fiscal_year_end", *(F.col(f"_s.{c}").cast("double").alias(c) for c in figures)
    )
    parameters = ["growth", "discount", "terminal_growth", "price_earnings"]
    given = F.array(*(F.struct(F.lit(n).alias("scenario"), *(F.lit(float(s[p])).alias(p) for p in parameters)) for n, s in scenarios.items()))
    rows = companies.select("*", F.inline(given))
    equity = _discounted_flows(F.col("free_cash_flow"), years) - F.col("total_debt") + F.col("cash")
    by_flows = F.try_divide(equity, F.col("shares_outstanding"))
    by_earnings = F.try_divide(F.col("net_income") * F.col("price_earnings"), F.col("shares_outstanding"))
    price = F.col("close_price").cast("double")
    return rows.select(
        "symbol", "scenario", "fiscal_year_end", "close_price", by_flows.alias("cash_flow_value"), by_earnings.alias("earnings_value"),
        (F.try_divide(by_flows - price, price) * 100).alias("upside_pct"),
    )
