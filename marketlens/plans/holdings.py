"""Jobs on holdings and missing prices, each with DuckDB SQL that states its result another way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import holdings
from marketlens.plans.models import CLOSE, current, staged, trend_metrics
from marketlens.plans.reference_sql import CURRENT_BARS_CTE, STAGED_CTE, TREND_METRICS_SQL, _dec, _pct_units


def missing_bar_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of trading days on which a symbol has no bar, so that failed fetches can be repeated."""
    return holdings.missing_bar_ranges(current(spark, tables_dir))


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade that follows the crossover signals, with its return."""
    return holdings.crossover_trades(trend_metrics(spark, tables_dir))


def portfolio_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily value of a portfolio that holds the same initial amount of every symbol."""
    return holdings.portfolio_performance(staged(spark, tables_dir, CLOSE))


MISSING_BAR_RANGES_SQL = f"""WITH {CURRENT_BARS_CTE},
days AS (SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT DISTINCT date FROM current_bars)),
span AS (SELECT symbol, min(date) AS first_bar, max(date) AS last_bar FROM current_bars GROUP BY symbol),
missing AS (
  SELECT s.symbol, d.date, d.n FROM span s JOIN days d ON d.date BETWEEN s.first_bar AND s.last_bar
  ANTI JOIN current_bars c ON c.symbol = s.symbol AND c.date = d.date),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY date) AS run FROM missing)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS missing_days
FROM runs GROUP BY symbol, run"""

#: All golden crosses with the same next death cross belong to one trade, which the first of them opens.
CROSSOVER_BACKTEST_SQL = f"""WITH t AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY price_date) AS n FROM ({TREND_METRICS_SQL})),
ends AS (
  SELECT g.stock_symbol, g.n, min(d.n) AS exit_n
  FROM t g LEFT JOIN t d ON d.stock_symbol = g.stock_symbol AND d.n > g.n AND d.death_cross
  WHERE g.golden_cross GROUP BY g.stock_symbol, g.n),
trades AS (SELECT stock_symbol, min(n) AS n, exit_n FROM ends GROUP BY stock_symbol, exit_n),
last AS (SELECT stock_symbol, max(n) AS last_n FROM t GROUP BY stock_symbol)
SELECT e.stock_symbol, e.price_date AS entry_date, e.close_price AS entry_close, x.price_date AS exit_date,
  x.close_price AS exit_close, coalesce(exit_n, last_n) - e.n AS rows_held,
  {_dec(_pct_units('(x.close_price * 10000)::HUGEINT - (e.close_price * 10000)::HUGEINT', '(e.close_price * 10000)::HUGEINT'))} AS return_pct
FROM trades JOIN last USING (stock_symbol)
JOIN t e ON e.stock_symbol = trades.stock_symbol AND e.n = trades.n
LEFT JOIN t x ON x.stock_symbol = trades.stock_symbol AND x.n = exit_n"""

PORTFOLIO_PERFORMANCE_SQL = f"""WITH {STAGED_CTE},
closes AS (SELECT stock_symbol, price_date, close_price::DOUBLE AS close FROM staged WHERE close_price > 0),
bought AS (SELECT stock_symbol, min(price_date) AS since, arg_min(close, price_date) AS paid FROM closes GROUP BY stock_symbol),
held AS (
  SELECT d.price_date, b.stock_symbol, b.paid FROM (SELECT DISTINCT price_date FROM closes) d JOIN bought b ON b.since <= d.price_date)
SELECT h.price_date, count(*) AS holdings, sum(100 * c.close / h.paid) AS value, sum(100 * c.close / h.paid) / count(*) AS mean_value
FROM held h ASOF JOIN closes c ON c.stock_symbol = h.stock_symbol AND h.price_date >= c.price_date
GROUP BY h.price_date"""
