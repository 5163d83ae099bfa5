"""Declared schemas of the raw tables. Every field is nullable so that faults can be planted."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _F, _L, _TS = T.StringType(), T.DateType(), T.DoubleType(), T.LongType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRICE_BARS = _struct(
    ("row_id", _S), ("load_id", _S), ("symbol", _S), ("date", _D), ("open", _F), ("high", _F),
    ("low", _F), ("close", _F), ("adj_close", _F), ("volume", _L),
)
LOADS = _struct(
    ("load_id", _S), ("pipeline_name", _S), ("started_at", _TS), ("finished_at", _TS), ("mode", _S),
)
WATCHLIST = _struct(("symbol", _S), ("added_on", _D), ("removed_on", _D))
COMPANY_PROFILES = _struct(
    ("symbol", _S), ("company_name", _S), ("sector", _S), ("industry", _S), ("market_cap", _L),
    ("country", _S), ("updated_at", _TS), ("load_id", _S), ("row_id", _S),
)
PROFILE_PAYLOADS = _struct(
    ("symbol", _S), ("fetched_at", _TS), ("payload", _S), ("error_message", _S),
)
FETCH_ERRORS = _struct(("load_id", _S), ("symbol", _S), ("failed_at", _TS), ("error_message", _S))
RUN_AUDIT = _struct(
    ("run_id", _S), ("pipeline_name", _S), ("symbol", _S), ("rows_loaded", _L), ("start_time", _TS),
    ("end_time", _TS), ("status", _S), ("error_message", _S), ("data_date_range", _S),
    ("load_id", _S), ("row_id", _S),
)
MODEL_RUNS = _struct(
    ("invocation_id", _S), ("model_name", _S), ("status", _S), ("started_at", _TS),
    ("finished_at", _TS), ("execution_seconds", _F), ("rows_affected", _L), ("message", _S),
)
CHECK_RESULTS = _struct(
    ("invocation_id", _S), ("check_name", _S), ("model_name", _S), ("column_name", _S),
    ("status", _S), ("failures", _L), ("detected_at", _TS),
)
NEWS_ARTICLES = _struct(
    ("row_id", _S), ("article_id", _S), ("symbol", _S), ("published_at", _TS), ("fetched_at", _TS),
    ("source", _S), ("headline", _S), ("sentiment_score", _F),
)
FINANCIALS = _struct(
    ("row_id", _S), ("symbol", _S), ("fiscal_year_end", _D), ("reported_on", _D), ("revenue", _L),
    ("net_income", _L), ("free_cash_flow", _L), ("total_debt", _L), ("cash", _L), ("shares_outstanding", _L),
)

RAW_TABLES: dict[str, T.StructType] = {
    "price_bars": PRICE_BARS,
    "loads": LOADS,
    "watchlist": WATCHLIST,
    "company_profiles": COMPANY_PROFILES,
    "profile_payloads": PROFILE_PAYLOADS,
    "fetch_errors": FETCH_ERRORS,
    "run_audit": RUN_AUDIT,
    "model_runs": MODEL_RUNS,
    "check_results": CHECK_RESULTS,
    "news_articles": NEWS_ARTICLES,
    "financials": FINANCIALS,
}

# Columns of the stored daily price table (the landed bar layout without lineage order).
PRICE_TABLE_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "load_id", "row_id",
]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
