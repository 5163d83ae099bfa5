"""Model jobs against their reference SQL on generated tables and on the odd-rows copy."""

from __future__ import annotations

import pytest

from marketlens.plans import models
from marketlens.plans import reference_sql as R
from tests.oracle import assert_matches

CASES = [
    (models.stage_prices, R.STAGED_PRICES_SQL, ["stock_symbol", "price_date"]),
    (models.price_metrics, R.PRICE_METRICS_SQL, ["stock_symbol", "price_date"]),
    (models.trend_metrics, R.TREND_METRICS_SQL, ["stock_symbol", "price_date"]),
    (models.volatility_metrics, R.VOLATILITY_METRICS_SQL, ["stock_symbol", "price_date"]),
    (models.stage_companies, R.STAGED_COMPANIES_SQL, None),
    (models.stage_runs, R.STAGED_RUNS_SQL, None),
    (models.company_dimension, R.COMPANY_DIMENSION_SQL, None),
    (models.sector_dimension, R.SECTOR_DIMENSION_SQL, ["sector_name"]),
    (models.performance_keys, R.PERFORMANCE_KEYS_SQL, ["symbol", "date"]),
    (models.daily_performance, R.DAILY_PERFORMANCE_SQL, None),
    (models.fact_row_count, R.FACT_ROW_COUNT_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_model_matches_reference(spark, request, which, job, sql, key):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), sql, tables)
