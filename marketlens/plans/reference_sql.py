"""Reference SQL (DuckDB dialect) stating what the model jobs return, used to test them.

The views are the raw tables under their own names. Decimal results are computed in integer units
of 0.0001 (``HUGEINT``) so that DuckDB, which divides decimals in floating point, rounds exactly as
the Spark jobs do: half away from zero at each stated step.
"""

from __future__ import annotations


def _pct_units(n: str, d: str) -> str:
    """Units of 0.0001 of ``round(round(n / d, 9) * 100, 4)`` for integer unit operands."""
    return (
        f"(CASE WHEN ({d}) = 0 OR ({n}) IS NULL OR ({d}) IS NULL THEN NULL ELSE "
        f"sign({n}) * sign({d}) * (((2 * abs({n}) * 1000000000 + abs({d})) // (2 * abs({d})) + 500) // 1000) END)"
    )


def _mean_units(s: str, k: str) -> str:
    """Units of 0.0001 of ``round(s / k, 4)`` where ``s`` is a unit sum over ``k`` values."""
    return f"(CASE WHEN ({k}) = 0 THEN NULL ELSE sign({s}) * ((2 * abs({s}) + ({k})) // (2 * ({k}))) END)"


def _dec(units: str) -> str:
    return f"(({units})::DECIMAL(38,0) * 0.0001::DECIMAL(5,4))::DECIMAL(18,4)"


def _staged_price(x: str) -> str:
    return f"CASE WHEN isfinite({x}) THEN round(({x})::DECIMAL(38,9), 4)::DECIMAL(18,4) END"


PRAGUE_NOW = "timezone('Europe/Prague', now())::TIMESTAMP"

CURRENT_BARS_CTE = """
counted_loads AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
current_bars AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume, load_id, row_id FROM (
    SELECT b.*, row_number() OVER (
      PARTITION BY b.symbol, b.date ORDER BY c.started_at DESC, b.row_id DESC) AS rn
    FROM price_bars b JOIN counted_loads c ON b.load_id = c.load_id) t
  WHERE rn = 1)"""

STAGED_CTE = CURRENT_BARS_CTE + f""",
staged AS (
  SELECT date AS price_date,
    {_staged_price('open')} AS open_price, {_staged_price('high')} AS high_price,
    {_staged_price('low')} AS low_price, {_staged_price('close')} AS close_price,
    volume AS volume_traded, symbol AS stock_symbol
  FROM current_bars)"""

_W = "PARTITION BY stock_symbol ORDER BY price_date"


def _frame(n: int) -> str:
    return f"({_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


PANEL_CTE = STAGED_CTE + f""",
units AS (
  SELECT *, (open_price * 10000)::HUGEINT AS o_u, (high_price * 10000)::HUGEINT AS h_u,
    (low_price * 10000)::HUGEINT AS l_u, (close_price * 10000)::HUGEINT AS c_u
  FROM staged),
w1 AS (
  SELECT *, lag(c_u) OVER ({_W}) AS pc_u,
    sum(c_u) OVER {_frame(20)} AS s20, count(c_u) OVER {_frame(20)} AS k20,
    sum(c_u) OVER {_frame(50)} AS s50, count(c_u) OVER {_frame(50)} AS k50,
    sum(c_u) OVER {_frame(200)} AS s200, count(c_u) OVER {_frame(200)} AS k200
  FROM units),
w2 AS (
  SELECT *,
    {_pct_units('c_u - pc_u', 'pc_u')} AS ret_u,
    {_pct_units('c_u - o_u', 'o_u')} AS intra_u,
    {_pct_units('h_u - l_u', 'c_u')} AS range_u,
    sign(h_u + l_u + c_u) * ((2 * abs(h_u + l_u + c_u) + 3) // 6) AS typ_u,
    {_mean_units('s20', 'k20')} AS ma20_u,
    {_mean_units('s50', 'k50')} AS ma50_u,
    {_mean_units('s200', 'k200')} AS ma200_u
  FROM w1),
w3 AS (
  SELECT *, lag(ma20_u) OVER ({_W}) AS pma20_u, lag(ma50_u) OVER ({_W}) AS pma50_u,
    round(stddev_samp(ret_u::DOUBLE / 10000) OVER {_frame(20)}, 4) AS vol20,
    round(stddev_samp(ret_u::DOUBLE / 10000) OVER {_frame(50)}, 4) AS vol50,
    count(ret_u) OVER {_frame(20)} AS td20, count(ret_u) OVER {_frame(50)} AS td50
  FROM w2),
panel AS (
  SELECT price_date, stock_symbol, open_price, high_price, low_price, close_price, volume_traded,
    {_dec('pc_u')} AS prev_close_price,
    {_dec('ret_u')} AS daily_return_pct, {_dec('intra_u')} AS intraday_change_pct,
    {_dec('range_u')} AS price_range_pct, {_dec('typ_u')} AS typical_price,
    {_dec('ma20_u')} AS ma_20, {_dec('ma50_u')} AS ma_50, {_dec('ma200_u')} AS ma_200,
    coalesce(ma20_u > ma50_u AND pma20_u <= pma50_u, false) AS golden_cross,
    coalesce(ma20_u < ma50_u AND pma20_u >= pma50_u, false) AS death_cross,
    CASE WHEN ma20_u > ma50_u AND ma50_u > ma200_u THEN 'strong_uptrend'
         WHEN ma20_u > ma50_u THEN 'uptrend'
         WHEN ma20_u < ma50_u AND ma50_u < ma200_u THEN 'strong_downtrend'
         WHEN ma20_u < ma50_u THEN 'downtrend' ELSE 'neutral' END AS trend_signal,
    vol20 AS volatility_20d, vol50 AS volatility_50d,
    round(vol20 * sqrt(252), 4) AS annualized_volatility_20d,
    round(vol50 * sqrt(252), 4) AS annualized_volatility_50d,
    CASE WHEN vol20 IS NULL THEN 'insufficient_data' WHEN isnan(vol20) THEN 'unknown'
         WHEN vol20 < 1 THEN 'low_volatility' WHEN vol20 < 2 THEN 'normal_volatility'
         WHEN vol20 < 3 THEN 'elevated_volatility' WHEN vol20 >= 3 THEN 'high_volatility'
         ELSE 'unknown' END AS volatility_regime,
    td20 AS trading_days_20d, td50 AS trading_days_50d
  FROM w3)"""

CURRENT_BARS_SQL = f"WITH {CURRENT_BARS_CTE} SELECT * FROM current_bars"

STAGED_PRICES_SQL = f"""WITH {STAGED_CTE}
SELECT price_date, open_price, high_price, low_price, close_price, volume_traded, stock_symbol,
  {PRAGUE_NOW} AS loaded_at
FROM staged"""

PRICE_METRICS_SQL = f"""WITH {PANEL_CTE}
SELECT price_date, stock_symbol, open_price, high_price, low_price, close_price, volume_traded,
  daily_return_pct, intraday_change_pct, price_range_pct, typical_price, prev_close_price
FROM panel"""

TREND_METRICS_SQL = f"""WITH {PANEL_CTE}
SELECT price_date, stock_symbol, close_price, ma_20, ma_50, ma_200, golden_cross, death_cross,
  trend_signal
FROM panel"""

VOLATILITY_METRICS_SQL = f"""WITH {PANEL_CTE}
SELECT price_date, stock_symbol, close_price, daily_return_pct, volatility_20d, volatility_50d,
  annualized_volatility_20d, annualized_volatility_50d, volatility_regime, trading_days_20d,
  trading_days_50d
FROM panel"""

FACT_CTE = PANEL_CTE + """,
fact AS (
  SELECT md5(p.stock_symbol || '-' || strftime(p.price_date, '%Y-%m-%d')) AS performance_key,
    p.price_date, md5(c.symbol) AS company_key,
    CASE WHEN c.sector IS NOT NULL THEN md5(c.sector) END AS sector_key, c.sector AS sector,
    p.stock_symbol, p.open_price, p.high_price, p.low_price, p.close_price, p.volume_traded,
    p.prev_close_price, p.daily_return_pct, p.intraday_change_pct, p.price_range_pct,
    p.typical_price, p.ma_20, p.ma_50, p.ma_200, p.golden_cross, p.death_cross, p.trend_signal,
    p.volatility_20d, p.volatility_50d, p.annualized_volatility_20d, p.annualized_volatility_50d,
    p.volatility_regime, p.trading_days_20d, p.trading_days_50d
  FROM panel p JOIN company_profiles c ON p.stock_symbol = c.symbol)"""

DAILY_PERFORMANCE_SQL = f"""WITH {FACT_CTE}
SELECT performance_key, price_date, company_key, sector_key, stock_symbol, open_price, high_price,
  low_price, close_price, volume_traded, prev_close_price, daily_return_pct, intraday_change_pct,
  price_range_pct, typical_price, ma_20, ma_50, ma_200, golden_cross, death_cross, trend_signal,
  volatility_20d, volatility_50d, annualized_volatility_20d, annualized_volatility_50d,
  volatility_regime, trading_days_20d, trading_days_50d, {PRAGUE_NOW} AS built_at
FROM fact"""

STAGED_COMPANIES_SQL = f"""
SELECT symbol AS company_symbol, company_name, sector AS company_sector,
  industry AS company_industry, market_cap::DECIMAL(38,9) AS company_market_cap,
  country AS company_country, updated_at AS last_updated, load_id, row_id, {PRAGUE_NOW} AS loaded_at
FROM company_profiles"""

STAGED_RUNS_SQL = f"""
SELECT run_id AS pipeline_run_id, pipeline_name, symbol AS company_symbol, rows_loaded,
  start_time AS load_start_time, end_time AS load_end_time, status AS run_status, data_date_range,
  load_id, row_id, {PRAGUE_NOW} AS loaded_at
FROM run_audit"""

COMPANY_DIMENSION_SQL = f"""
SELECT md5(symbol) AS company_key, symbol AS company_symbol, company_name,
  sector AS company_sector, industry AS company_industry,
  market_cap::DECIMAL(38,9) AS company_market_cap, country AS company_country,
  updated_at AS last_updated, {PRAGUE_NOW} AS built_at
FROM company_profiles"""

SECTOR_DIMENSION_SQL = f"""
SELECT md5(sector) AS sector_key, sector AS sector_name,
  count(DISTINCT industry) AS industry_count, {PRAGUE_NOW} AS built_at
FROM company_profiles WHERE sector IS NOT NULL GROUP BY sector"""

PERFORMANCE_KEYS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, date, md5(symbol || '-' || strftime(date, '%Y-%m-%d')) AS performance_key,
  md5(symbol) AS company_key
FROM current_bars"""

FACT_ROW_COUNT_SQL = f"""WITH {FACT_CTE}
SELECT count(*) AS row_count, count(DISTINCT stock_symbol) AS symbols FROM fact"""

SECTOR_DAILY_PERFORMANCE_SQL = f"""WITH {FACT_CTE}
SELECT sector, price_date, count(*) AS stocks,
  count(*) FILTER (WHERE daily_return_pct > 0) AS advancers,
  count(*) FILTER (WHERE daily_return_pct < 0) AS decliners,
  avg(daily_return_pct::DOUBLE) AS mean_return_pct, sum(volume_traded)::BIGINT AS total_volume
FROM fact GROUP BY sector, price_date"""

MARKET_BREADTH_DAILY_SQL = f"""WITH {PANEL_CTE}
SELECT price_date, count(*) AS symbols,
  count(*) FILTER (WHERE daily_return_pct > 0) AS advancers,
  count(*) FILTER (WHERE daily_return_pct < 0) AS decliners,
  count(*) FILTER (WHERE daily_return_pct = 0) AS unchanged,
  avg(daily_return_pct::DOUBLE) AS mean_return_pct
FROM panel GROUP BY price_date"""

TOP_MOVERS_SQL = f"""WITH {PANEL_CTE},
ranked AS (
  SELECT price_date, 'gainer' AS direction, row_number() OVER (
      PARTITION BY price_date ORDER BY daily_return_pct DESC, stock_symbol::BLOB ASC)::INTEGER AS rank,
    stock_symbol, daily_return_pct
  FROM panel WHERE daily_return_pct IS NOT NULL
  UNION ALL
  SELECT price_date, 'loser', row_number() OVER (
      PARTITION BY price_date ORDER BY daily_return_pct ASC, stock_symbol::BLOB ASC)::INTEGER,
    stock_symbol, daily_return_pct
  FROM panel WHERE daily_return_pct IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 5"""

VOLATILITY_HEATMAP_SQL = f"""WITH {FACT_CTE}
SELECT sector, date_trunc('month', price_date)::DATE AS month,
  avg(volatility_20d) AS mean_volatility_20d, count(DISTINCT stock_symbol) AS symbols,
  count(*) FILTER (WHERE volatility_regime = 'high_volatility') AS high_days
FROM fact GROUP BY sector, date_trunc('month', price_date)::DATE"""

PAIRWISE_RETURN_CORRELATION_SQL = f"""WITH {PANEL_CTE},
members AS (SELECT DISTINCT symbol, sector FROM company_profiles WHERE sector IS NOT NULL),
r AS (
  SELECT m.sector, p.stock_symbol AS symbol, p.price_date, p.daily_return_pct::DOUBLE AS ret
  FROM panel p JOIN members m ON p.stock_symbol = m.symbol
  WHERE p.price_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
    AND p.daily_return_pct IS NOT NULL),
pairs AS (
  SELECT a.sector, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
    CASE WHEN min(a.ret) = max(a.ret) OR min(b.ret) = max(b.ret) THEN NULL
         ELSE corr(a.ret, b.ret) END AS correlation
  FROM r a JOIN r b ON a.sector = b.sector AND a.price_date = b.price_date
    AND a.symbol::BLOB < b.symbol::BLOB
  GROUP BY a.sector, a.symbol, b.symbol)
SELECT * FROM pairs WHERE common_days >= 60"""

YEARLY_RETURNS_SQL = f"""WITH {STAGED_CTE},
u AS (SELECT *, (close_price * 10000)::HUGEINT AS c_u FROM staged),
y AS (
  SELECT stock_symbol, year(price_date)::INTEGER AS year,
    min(price_date) FILTER (WHERE close_price IS NOT NULL) AS first_date,
    arg_min(close_price, price_date) FILTER (WHERE close_price IS NOT NULL) AS first_close,
    max(price_date) FILTER (WHERE close_price IS NOT NULL) AS last_date,
    arg_max(close_price, price_date) FILTER (WHERE close_price IS NOT NULL) AS last_close,
    count(*) AS trading_days
  FROM staged GROUP BY stock_symbol, year(price_date))
SELECT stock_symbol, year, first_date, first_close, last_date, last_close, trading_days,
  {_dec(_pct_units('(last_close * 10000)::HUGEINT - (first_close * 10000)::HUGEINT', '(first_close * 10000)::HUGEINT'))} AS return_pct
FROM y WHERE first_date IS NOT NULL"""

SHARPE_RATIOS_SQL = f"""WITH {PANEL_CTE},
s AS (
  SELECT stock_symbol, count(daily_return_pct) AS return_days,
    avg(daily_return_pct::DOUBLE) AS mean_return_pct,
    stddev_samp(daily_return_pct::DOUBLE) AS stdev_return_pct
  FROM panel GROUP BY stock_symbol)
SELECT *, CASE WHEN stdev_return_pct IS NULL OR stdev_return_pct = 0 THEN NULL
  ELSE mean_return_pct / stdev_return_pct * sqrt(252) END AS sharpe_ratio
FROM s"""

MAX_DRAWDOWNS_SQL = f"""WITH {STAGED_CTE},
p AS (
  SELECT stock_symbol, price_date, close_price,
    max(close_price) OVER (PARTITION BY stock_symbol ORDER BY price_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM staged WHERE close_price > 0),
d AS (SELECT *, ((peak - close_price) / peak * 100)::DOUBLE AS dd FROM p),
m AS (SELECT stock_symbol, max(dd) AS max_dd FROM d GROUP BY stock_symbol),
t AS (
  SELECT d.stock_symbol, min(d.price_date) AS trough_date, arg_min(d.peak, d.price_date) AS peak_value
  FROM d JOIN m ON d.stock_symbol = m.stock_symbol AND d.dd = m.max_dd GROUP BY d.stock_symbol),
pk AS (
  SELECT t.stock_symbol, min(s.price_date) AS peak_date
  FROM t JOIN staged s ON s.stock_symbol = t.stock_symbol AND s.close_price = t.peak_value
  GROUP BY t.stock_symbol)
SELECT m.stock_symbol, m.max_dd + 0.0 AS max_drawdown_pct, pk.peak_date, t.trough_date
FROM m JOIN t USING (stock_symbol) JOIN pk USING (stock_symbol)"""

MONTHLY_BARS_SQL = f"""WITH {STAGED_CTE}
SELECT stock_symbol, date_trunc('month', price_date)::DATE AS month,
  arg_min_null(open_price, price_date) AS open_price, max(high_price) AS high_price,
  min(low_price) AS low_price, arg_max_null(close_price, price_date) AS close_price,
  sum(volume_traded)::BIGINT AS volume_traded, count(*) AS trading_days
FROM staged GROUP BY stock_symbol, date_trunc('month', price_date)::DATE"""

CROSSOVER_EVENTS_SQL = f"""WITH {PANEL_CTE}
SELECT stock_symbol, price_date, CASE WHEN golden_cross THEN 'golden' ELSE 'death' END AS event,
  ma_20, ma_50, trend_signal
FROM panel WHERE golden_cross OR death_cross"""

LATEST_COMPANY_SNAPSHOT_SQL = f"""WITH {FACT_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY price_date DESC) AS rn FROM fact)
SELECT stock_symbol, price_date, company_key, close_price, daily_return_pct, ma_20, ma_50, ma_200,
  trend_signal, volatility_regime
FROM r WHERE rn = 1"""

SECTOR_ALLOCATION_SQL = """WITH p AS (SELECT DISTINCT * FROM company_profiles),
s AS (
  SELECT sector, count(DISTINCT symbol) AS companies,
    sum(market_cap)::DECIMAL(38,0) AS total_market_cap
  FROM p GROUP BY sector),
g AS (SELECT sum(market_cap)::DECIMAL(38,0) AS grand FROM p)
SELECT sector, companies, total_market_cap,
  CASE WHEN grand = 0 THEN NULL ELSE total_market_cap::DOUBLE / grand::DOUBLE * 100 END AS share_pct
FROM s, g"""


def _spells_sql(label: str) -> str:
    return f"""WITH {PANEL_CTE},
f AS (
  SELECT stock_symbol, price_date, {label},
    CASE WHEN lag({label}) OVER (PARTITION BY stock_symbol ORDER BY price_date) = {label}
      THEN 0 ELSE 1 END AS chg
  FROM panel),
n AS (
  SELECT *, sum(chg) OVER (PARTITION BY stock_symbol ORDER BY price_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f)
SELECT stock_symbol, any_value({label}) AS {label}, min(price_date) AS start_date,
  max(price_date) AS end_date, count(*) AS days
FROM n GROUP BY stock_symbol, run"""


REGIME_SPELLS_SQL = _spells_sql("volatility_regime")
TREND_SPELLS_SQL = _spells_sql("trend_signal")

DATE_DIMENSION_SQL = f"""WITH {CURRENT_BARS_CTE},
per_day AS (SELECT date, count(DISTINCT symbol) AS symbols FROM current_bars GROUP BY date),
cal AS (
  SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date_day
  FROM current_bars)
SELECT date_day, year(date_day)::INTEGER AS year, quarter(date_day)::INTEGER AS quarter,
  month(date_day)::INTEGER AS month, day(date_day)::INTEGER AS day_of_month,
  isodow(date_day)::INTEGER AS iso_weekday, isodow(date_day) IN (6, 7) AS is_weekend,
  coalesce(symbols, 0) AS symbols, coalesce(symbols, 0) > 0 AS is_trading_day
FROM cal LEFT JOIN per_day ON per_day.date = cal.date_day"""

# ---- checks ------------------------------------------------------------------------------------------

NULL_CHECK_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
  {f"count(*) FILTER (WHERE isnan({c}))" if c in ("open", "high", "low", "close", "adj_close") else "0::BIGINT"} AS nan_rows,
  count(*) AS total_rows FROM price_bars"""
    for c in ["row_id", "load_id", "symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]
)

MISSING_RETURN_CHECK_SQL = f"""WITH {PANEL_CTE}
SELECT stock_symbol, price_date, prev_close_price, close_price FROM panel
WHERE prev_close_price IS NOT NULL AND daily_return_pct IS NULL"""

DUPLICATE_COMPANY_CHECK_SQL = """SELECT symbol, count(*) AS row_count FROM company_profiles
WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1"""

DUPLICATE_RUN_CHECK_SQL = """SELECT run_id, symbol, count(*) AS row_count FROM run_audit
WHERE run_id IS NOT NULL AND symbol IS NOT NULL GROUP BY run_id, symbol HAVING count(*) > 1"""

ORPHAN_BARS_CHECK_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT symbol, count(*) AS bar_count, max(date) AS last_date FROM current_bars
WHERE symbol NOT IN (SELECT symbol FROM company_profiles WHERE symbol IS NOT NULL)
GROUP BY symbol"""

QUARANTINE_INVALID_BARS_SQL = f"""WITH {STAGED_CTE}
SELECT stock_symbol AS symbol, price_date AS date, c AS column_name FROM (
  SELECT stock_symbol, price_date, 'open' AS c FROM staged WHERE open_price IS NULL
  UNION ALL SELECT stock_symbol, price_date, 'high' FROM staged WHERE high_price IS NULL
  UNION ALL SELECT stock_symbol, price_date, 'low' FROM staged WHERE low_price IS NULL
  UNION ALL SELECT stock_symbol, price_date, 'close' FROM staged WHERE close_price IS NULL
  UNION ALL SELECT stock_symbol, price_date, 'volume' FROM staged WHERE volume_traded IS NULL) t"""

DATA_FRESHNESS_SQL = f"""WITH {CURRENT_BARS_CTE}
SELECT max(date) AS latest_date, count(*) AS row_count,
  coalesce(max(date) IN (DATE '2026-12-31', DATE '2026-12-30') AND count(*) > 0, false) AS healthy
FROM current_bars"""

SYMBOL_COVERAGE_SQL = f"""WITH {CURRENT_BARS_CTE},
w AS (SELECT DISTINCT symbol FROM watchlist),
s AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bar_count
      FROM current_bars GROUP BY symbol)
SELECT w.symbol, s.first_date, s.last_date, coalesce(s.bar_count, 0) AS bar_count,
  w.symbol IN (SELECT symbol FROM company_profiles WHERE symbol IS NOT NULL) AS has_profile
FROM w LEFT JOIN s ON s.symbol = w.symbol"""

STALE_SYMBOL_CHECK_SQL = f"""WITH {CURRENT_BARS_CTE},
active AS (SELECT DISTINCT symbol FROM watchlist
  WHERE added_on <= DATE '2026-12-31' AND (removed_on IS NULL OR removed_on > DATE '2026-12-31')),
d AS (SELECT DISTINCT date FROM current_bars),
last AS (SELECT symbol, max(date) AS last_date FROM current_bars GROUP BY symbol)
SELECT a.symbol, l.last_date,
  (SELECT count(*) FROM d WHERE l.last_date IS NULL OR d.date > l.last_date) AS lag_days
FROM active a LEFT JOIN last l ON l.symbol = a.symbol
WHERE l.last_date IS NULL OR l.last_date < (SELECT max(date) FROM d)"""

AUDIT_RECONCILIATION_SQL = """WITH a AS (SELECT DISTINCT * FROM run_audit WHERE status = 'success'),
l AS (SELECT load_id, symbol, count(DISTINCT row_id) AS landed_rows FROM price_bars GROUP BY load_id, symbol)
SELECT a.run_id, a.load_id, a.symbol, a.rows_loaded, coalesce(l.landed_rows, 0) AS landed_rows
FROM a LEFT JOIN l ON l.load_id = a.load_id AND l.symbol = a.symbol
WHERE a.rows_loaded IS DISTINCT FROM coalesce(l.landed_rows, 0)"""

# ---- observability -----------------------------------------------------------------------------------

CHECK_OUTCOME_HISTORY_SQL = """WITH r AS (SELECT DISTINCT * FROM check_results)
SELECT timezone('UTC', detected_at)::DATE AS day, status,
  count(DISTINCT (invocation_id, check_name)) AS checks,
  sum(coalesce(failures, 0))::BIGINT AS failing_rows, count(DISTINCT model_name) AS models
FROM r GROUP BY 1, status"""

MODEL_HEALTH_SQL = """SELECT model_name, count(DISTINCT invocation_id) AS runs,
  count(*) FILTER (WHERE status = 'error') AS errors,
  count(*) FILTER (WHERE status = 'skipped') AS skipped,
  avg(execution_seconds) FILTER (WHERE status = 'success') AS mean_seconds,
  max(finished_at) FILTER (WHERE status = 'success') AS last_success_at
FROM model_runs GROUP BY model_name"""

LOAD_RUN_SUMMARY_SQL = """WITH r AS (SELECT DISTINCT * FROM run_audit)
SELECT run_id, count(DISTINCT symbol) AS symbols,
  count(*) FILTER (WHERE status = 'success') AS success,
  count(*) FILTER (WHERE status = 'no_data') AS no_data,
  count(*) FILTER (WHERE status = 'failed') AS failed,
  sum(rows_loaded)::BIGINT AS rows_loaded, min(start_time) AS started_at, max(end_time) AS ended_at
FROM r GROUP BY run_id"""

FETCH_ERROR_SUMMARY_SQL = """SELECT timezone('UTC', failed_at)::DATE AS day,
  trim(split_part(error_message, ':', 1), ' ') AS error_kind, count(*) AS failures,
  count(DISTINCT symbol) AS symbols, count(DISTINCT load_id) AS loads
FROM fetch_errors GROUP BY 1, 2"""

LOAD_VOLUME_ANOMALIES_SQL = """WITH counted AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
per AS (SELECT load_id, count(*) AS n, count(*) FILTER (WHERE close IS NULL OR isnan(close)) AS m
        FROM price_bars GROUP BY load_id),
r AS (SELECT c.load_id, c.started_at, coalesce(p.n, 0) AS landed_rows,
        CASE WHEN coalesce(p.n, 0) = 0 THEN 0.0 ELSE p.m::DOUBLE / p.n END AS null_close_rate
      FROM counted c LEFT JOIN per p ON p.load_id = c.load_id),
s AS (SELECT *,
  count(landed_rows) OVER w AS k,
  avg(landed_rows) OVER w AS mr, stddev_samp(landed_rows) OVER w AS sr,
  avg(null_close_rate) OVER w AS mn, stddev_samp(null_close_rate) OVER w AS sn
  FROM r WINDOW w AS (ORDER BY started_at, load_id ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)),
z AS (SELECT load_id, landed_rows, null_close_rate,
  CASE WHEN k >= 14 AND sr != 0 THEN (landed_rows - mr) / sr END AS rows_z,
  CASE WHEN k >= 14 AND sn != 0 THEN (null_close_rate - mn) / sn END AS null_rate_z FROM s)
SELECT *, coalesce(abs(rows_z) > 3, false) OR coalesce(abs(null_rate_z) > 3, false) AS flagged FROM z"""

SCHEMA_DRIFT_BETWEEN_LOADS_SQL = """WITH counted AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
a AS (SELECT load_id FROM counted WHERE started_at < TIMESTAMPTZ '2019-06-01 00:00:00+00'
      ORDER BY started_at DESC, load_id DESC LIMIT 1),
b AS (SELECT load_id FROM counted ORDER BY started_at DESC, load_id DESC LIMIT 1),
obs AS (
  SELECT f.field,
    bool_or(p.load_id = (SELECT load_id FROM a) AND f.present) AS in_a,
    bool_or(p.load_id = (SELECT load_id FROM b) AND f.present) AS in_b
  FROM price_bars p, LATERAL (VALUES ('symbol', p.symbol IS NOT NULL), ('date', p.date IS NOT NULL),
    ('open', p.open IS NOT NULL), ('high', p.high IS NOT NULL), ('low', p.low IS NOT NULL),
    ('close', p.close IS NOT NULL), ('adj_close', p.adj_close IS NOT NULL),
    ('volume', p.volume IS NOT NULL)) f(field, present)
  WHERE p.load_id IN (SELECT load_id FROM a UNION ALL SELECT load_id FROM b)
  GROUP BY f.field)
SELECT field, CASE WHEN in_b THEN 'added' ELSE 'removed' END AS change FROM obs
WHERE coalesce(in_a, false) != coalesce(in_b, false)"""

BAR_CORRECTIONS_SQL = """WITH counted AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
r AS (SELECT DISTINCT b.*, c.started_at FROM price_bars b JOIN counted c ON b.load_id = c.load_id),
p AS (SELECT *,
  lag(load_id) OVER w AS previous_load_id, lag(row_id) OVER w AS prev_row,
  lag(open) OVER w AS p_open, lag(high) OVER w AS p_high, lag(low) OVER w AS p_low,
  lag(close) OVER w AS p_close, lag(adj_close) OVER w AS p_adj, lag(volume) OVER w AS p_vol
  FROM r WINDOW w AS (PARTITION BY symbol, date ORDER BY started_at, row_id))
SELECT symbol, date, load_id, row_id, previous_load_id, p_close AS previous_close, close AS new_close
FROM p WHERE prev_row IS NOT NULL AND (
  open IS DISTINCT FROM p_open OR high IS DISTINCT FROM p_high OR low IS DISTINCT FROM p_low
  OR close IS DISTINCT FROM p_close OR adj_close IS DISTINCT FROM p_adj OR volume IS DISTINCT FROM p_vol)"""

PRAGUE_LOAD_TIMES_SQL = """SELECT load_id, timezone('Europe/Prague', started_at) AS started_local,
  timezone('Europe/Prague', finished_at) AS finished_local FROM loads"""

# ---- loading -----------------------------------------------------------------------------------------

INCREMENTAL_CURSOR_SQL = """SELECT coalesce(max(b.date), DATE '2024-12-31') AS cursor_date
FROM price_bars b JOIN loads l ON b.load_id = l.load_id
WHERE l.finished_at IS NOT NULL AND l.started_at < TIMESTAMPTZ '2026-12-31 00:00:00+00'"""

_LATEST_OF = """SELECT symbol, date, open, high, low, close, adj_close, volume, load_id, row_id FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY started_at DESC, row_id DESC) AS rn
  FROM {rows}) t WHERE rn = 1"""


def _replay_sql(per_symbol: bool) -> str:
    part = "PARTITION BY symbol " if per_symbol else ""
    keys = "load_id, symbol" if per_symbol else "load_id"
    join_keys = "b.load_id = c.load_id AND b.symbol = c.symbol" if per_symbol else "b.load_id = c.load_id"
    lm = (
        "SELECT b.load_id, b.symbol, c.started_at, max(b.date) AS max_date FROM price_bars b JOIN counted c "
        "ON b.load_id = c.load_id GROUP BY b.load_id, b.symbol, c.started_at"
        if per_symbol else
        "SELECT c.load_id, c.started_at, max(b.date) AS max_date FROM counted c LEFT JOIN price_bars b "
        "ON b.load_id = c.load_id GROUP BY c.load_id, c.started_at"
    )
    return f"""WITH counted AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
lm AS ({lm}),
cur AS (SELECT {keys}, started_at, coalesce(max(max_date) OVER ({part}ORDER BY started_at, load_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), timezone('UTC', started_at)::DATE - 730) AS cursor FROM lm),
kept AS (SELECT b.*, c.started_at FROM price_bars b JOIN cur c ON {join_keys} WHERE b.date >= c.cursor)
{_LATEST_OF.format(rows="kept")}"""


INGEST_PRICE_BARS_SQL = _replay_sql(False)
INGEST_WITH_SYMBOL_CURSORS_SQL = _replay_sql(True)

STREAM_PRICE_BARS_SQL = f"""WITH counted AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
rows AS (SELECT b.*, c.started_at FROM price_bars b JOIN counted c ON b.load_id = c.load_id)
{_LATEST_OF.format(rows="rows")}"""

FULL_REFRESH_PRICES_SQL = f"""WITH counted AS (SELECT load_id, started_at FROM loads
  WHERE finished_at IS NOT NULL AND started_at < TIMESTAMPTZ '2026-12-31 00:00:00+00'),
rows AS (SELECT b.*, c.started_at FROM price_bars b JOIN counted c ON b.load_id = c.load_id
  WHERE b.date >= DATE '2024-12-31' AND b.date < DATE '2026-12-31')
{_LATEST_OF.format(rows="rows")}"""

UPSERT_BATCH_SQL = f"""WITH counted AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
tr AS (SELECT b.*, c.started_at FROM price_bars b JOIN counted c ON b.load_id = c.load_id
  WHERE c.started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
br AS (SELECT b.*, c.started_at FROM price_bars b JOIN counted c ON b.load_id = c.load_id
  WHERE c.started_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00'),
t AS ({_LATEST_OF.format(rows="tr")}),
bt AS ({_LATEST_OF.format(rows="br")})
SELECT * FROM t WHERE (symbol, date) NOT IN (SELECT (symbol, date) FROM bt)
UNION ALL SELECT * FROM bt"""


def _nn(model: str, source: str, column: str, where: str = "") -> str:
    cond = f"{column} IS NULL" + (f" AND {where}" if where else "")
    return (
        f"SELECT 'not_null' AS kind, '{model}' AS model_name, '{column}' AS column_name, "
        f"count(*) FILTER (WHERE {cond}) AS failures FROM {source}"
    )


def _uq(model: str, source: str, column: str) -> str:
    return (
        f"SELECT 'unique', '{model}', '{column}', (SELECT count(*) FROM (SELECT {column} FROM {source} "
        f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1) t)"
    )


_BUILD_CHECKS = [
    *[_nn("stg_prices", "staged", c) for c in ["price_date", "open_price", "high_price", "low_price", "close_price",
                                               "volume_traded", "stock_symbol"]],
    _nn("stg_companies", "stg_companies", "company_symbol"), _nn("stg_companies", "stg_companies", "company_name"),
    _nn("stg_runs", "stg_runs", "pipeline_run_id"), _nn("stg_runs", "stg_runs", "pipeline_name"),
    _nn("int_price_metrics", "panel", "price_date"), _nn("int_price_metrics", "panel", "stock_symbol"),
    _nn("int_price_metrics", "panel", "daily_return_pct", "prev_close_price IS NOT NULL"),
    *[_nn("int_trend_metrics", "panel", c) for c in ["price_date", "stock_symbol", "close_price"]],
    *[_nn("int_volatility_metrics", "panel", c) for c in ["price_date", "stock_symbol"]],
    *[_nn("dim_company", "dim_company", c) for c in ["company_key", "company_symbol", "company_name"]],
    *[_nn("dim_sector", "dim_sector", c) for c in ["sector_key", "sector_name"]],
    *[_nn("fct_daily_performance", "fact", c) for c in ["performance_key", "price_date", "company_key",
                                                        "stock_symbol", "close_price"]],
    _uq("stg_companies", "stg_companies", "company_symbol"), _uq("stg_runs", "stg_runs", "pipeline_run_id"),
    _uq("dim_company", "dim_company", "company_key"), _uq("dim_company", "dim_company", "company_symbol"),
    _uq("dim_sector", "dim_sector", "sector_key"), _uq("fct_daily_performance", "fact", "performance_key"),
    "SELECT 'relationships', 'fct_daily_performance', 'company_key', count(*) FROM fact "
    "WHERE company_key IS NOT NULL AND company_key NOT IN (SELECT company_key FROM dim_company WHERE company_key IS NOT NULL)",
    "SELECT 'relationships', 'fct_daily_performance', 'sector_key', count(*) FROM fact "
    "WHERE sector_key IS NOT NULL AND sector_key NOT IN (SELECT sector_key FROM dim_sector WHERE sector_key IS NOT NULL)",
]

BUILD_AND_CHECK_SQL = f"""WITH {FACT_CTE},
stg_companies AS (SELECT symbol AS company_symbol, company_name FROM company_profiles),
stg_runs AS (SELECT run_id AS pipeline_run_id, pipeline_name FROM run_audit),
dim_company AS (SELECT md5(symbol) AS company_key, symbol AS company_symbol, company_name FROM company_profiles),
dim_sector AS (SELECT md5(sector) AS sector_key, sector AS sector_name FROM company_profiles
  WHERE sector IS NOT NULL GROUP BY sector),
checks AS ({" UNION ALL ".join(_BUILD_CHECKS)})
SELECT kind, model_name, column_name, failures::BIGINT AS failures,
  CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks"""


def _profile_field(key: str, default: str, failed: str, value: str) -> str:
    return (
        f"CASE WHEN NOT ok THEN {failed} WHEN json_type(payload, '$.{key}') IS NULL THEN {default} "
        f"ELSE {value} END"
    )


PROFILE_ROWS_CTE = f"""active AS (SELECT DISTINCT symbol FROM watchlist
  WHERE added_on <= DATE '2026-12-31' AND (removed_on IS NULL OR removed_on > DATE '2026-12-31')),
latest AS (SELECT symbol, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol
    ORDER BY fetched_at DESC, (payload IS NOT NULL) DESC, payload DESC) AS rn FROM profile_payloads) t
  WHERE rn = 1),
p AS (SELECT a.symbol, l.payload,
  coalesce(json_valid(l.payload) AND json_type(l.payload) = 'OBJECT', false) AS ok
  FROM active a LEFT JOIN latest l ON l.symbol = a.symbol),
ingested_profiles AS (SELECT symbol,
  {_profile_field('longName', 'symbol', 'symbol', "payload ->> '$.longName'")} AS company_name,
  {_profile_field('sector', "'Unknown'", "'Unknown'", "payload ->> '$.sector'")} AS sector,
  {_profile_field('industry', "'Unknown'", "'Unknown'", "payload ->> '$.industry'")} AS industry,
  {_profile_field('marketCap', '0::BIGINT', '0::BIGINT',
                  "CASE WHEN json_type(payload, '$.marketCap') IN ('BIGINT', 'UBIGINT') "
                  "THEN (payload ->> '$.marketCap')::BIGINT END")} AS market_cap,
  {_profile_field('country', "'US'", "'Unknown'", "payload ->> '$.country'")} AS country
  FROM p)"""

INGEST_COMPANY_PROFILES_SQL = f"""WITH {PROFILE_ROWS_CTE}
SELECT symbol, company_name, sector, industry, market_cap, country, now() AS updated_at
FROM ingested_profiles"""


def load_run_audit_sql(load_id_sql: str = "(SELECT load_id FROM counted ORDER BY started_at DESC, load_id DESC LIMIT 1)") -> str:
    """Per-symbol audit of one load; run id and run clock are left out (they are the run's own)."""
    return f"""WITH counted AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
L AS (SELECT load_id, started_at, timezone('UTC', started_at)::DATE AS d FROM counted
  WHERE load_id = {load_id_sql}),
active AS (SELECT DISTINCT w.symbol FROM watchlist w, L
  WHERE w.added_on <= L.d AND (w.removed_on IS NULL OR w.removed_on > L.d)),
err AS (SELECT symbol, arg_min(error_message, (-epoch_us(failed_at), error_message)) AS msg
  FROM fetch_errors WHERE load_id = (SELECT load_id FROM L) GROUP BY symbol),
bars AS (SELECT symbol, count(DISTINCT row_id) AS n FROM price_bars
  WHERE load_id = (SELECT load_id FROM L) GROUP BY symbol),
reach AS (SELECT max(b.date) AS c FROM price_bars b JOIN counted c ON b.load_id = c.load_id
  WHERE c.started_at < (SELECT started_at FROM L))
SELECT 'market_bars' AS pipeline_name, a.symbol,
  CASE WHEN e.msg IS NOT NULL THEN 0 WHEN coalesce(b.n, 0) > 0 THEN b.n ELSE 0 END AS rows_loaded,
  CASE WHEN e.msg IS NOT NULL THEN 'failed' WHEN coalesce(b.n, 0) > 0 THEN 'success' ELSE 'no_data' END AS status,
  e.msg AS error_message,
  strftime(coalesce((SELECT c FROM reach), (SELECT d FROM L) - 730), '%Y-%m-%d') || ' to ' ||
    strftime((SELECT d FROM L), '%Y-%m-%d') AS data_date_range
FROM active a LEFT JOIN err e ON e.symbol = a.symbol LEFT JOIN bars b ON b.symbol = a.symbol"""


LOAD_RUN_AUDIT_SQL = load_run_audit_sql()

# ---- extracts ----------------------------------------------------------------------------------------

READ_PRICE_BARS_SQL = f"""WITH {CURRENT_BARS_CTE},
active AS (SELECT DISTINCT symbol FROM watchlist
  WHERE added_on <= DATE '2026-06-30' AND (removed_on IS NULL OR removed_on > DATE '2026-06-30'))
SELECT symbol, date, open, high, low, close, adj_close, volume FROM current_bars
WHERE symbol IN (SELECT symbol FROM active) AND date >= DATE '2026-01-01' AND date < DATE '2026-07-01'"""


def _json_int(path: str) -> str:
    return f"CASE WHEN json_type(payload, '{path}') IN ('BIGINT', 'UBIGINT') THEN (payload ->> '{path}')::BIGINT END"


FLATTEN_PROFILE_PAYLOADS_SQL = f"""SELECT symbol, fetched_at,
  payload ->> '$.longName' AS long_name, payload ->> '$.shortName' AS short_name,
  payload ->> '$.sector' AS sector, payload ->> '$.industry' AS industry,
  {_json_int('$.marketCap')} AS market_cap, payload ->> '$.country' AS country,
  payload ->> '$.currency' AS currency, {_json_int('$.fullTimeEmployees')} AS full_time_employees,
  payload ->> '$.website' AS website, payload ->> '$.longBusinessSummary' AS long_business_summary,
  payload ->> '$.address.city' AS address__city, payload ->> '$.address.zip' AS address__zip,
  payload ->> '$.address.country' AS address__country
FROM profile_payloads WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'"""

PROFILE_OFFICERS_SQL = """WITH p AS (SELECT symbol, fetched_at, payload FROM profile_payloads
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.companyOfficers') = 'ARRAY'),
e AS (SELECT symbol, fetched_at, unnest(range(json_array_length(payload, '$.companyOfficers')::BIGINT)) AS position, payload FROM p)
SELECT symbol, fetched_at, position::BIGINT AS position,
  payload ->> ('$.companyOfficers[' || position || '].name') AS name,
  payload ->> ('$.companyOfficers[' || position || '].title') AS title,
  CASE WHEN json_type(payload, '$.companyOfficers[' || position || '].age') IN ('BIGINT', 'UBIGINT')
    THEN (payload ->> ('$.companyOfficers[' || position || '].age'))::BIGINT END AS age
FROM e WHERE json_type(payload, '$.companyOfficers[' || position || ']') = 'OBJECT'"""

CENTS_TO_DOLLARS_SQL = """SELECT row_id, market_cap,
  CASE WHEN abs(market_cap) < 100000000000000000 THEN (market_cap::DECIMAL(18,0) * 0.01::DECIMAL(3,2))::DECIMAL(16,2) END AS dollars
FROM company_profiles"""


# ---- the weekday run -----------------------------------------------------------------------------------

_REPLAY_CTE = """counted_loads AS (SELECT load_id, started_at FROM loads WHERE finished_at IS NOT NULL),
lm AS (SELECT c.load_id, c.started_at, max(b.date) AS max_date FROM counted_loads c
  LEFT JOIN price_bars b ON b.load_id = c.load_id GROUP BY c.load_id, c.started_at),
cur AS (SELECT load_id, started_at, coalesce(max(max_date) OVER (ORDER BY started_at, load_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), timezone('UTC', started_at)::DATE - 730) AS cursor FROM lm),
kept AS (SELECT b.*, c.started_at FROM price_bars b JOIN cur c ON b.load_id = c.load_id WHERE b.date >= c.cursor),
current_bars AS (""" + _LATEST_OF.format(rows="kept") + ")"

SCHEDULED_DAILY_RUN_SQL = (
    "WITH " + _REPLAY_CTE + PANEL_CTE[len(CURRENT_BARS_CTE):] + ",\n" + PROFILE_ROWS_CTE + """
SELECT md5(p.stock_symbol || '-' || strftime(p.price_date, '%Y-%m-%d')) AS performance_key, p.price_date,
  p.stock_symbol, p.close_price, p.daily_return_pct, p.ma_20, p.volatility_20d, p.volatility_regime,
  p.trend_signal
FROM panel p JOIN ingested_profiles c ON p.stock_symbol = c.symbol"""
)
