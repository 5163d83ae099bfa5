"""Report jobs against reference SQL, and approximate reports against exact ranks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from marketlens.plans import reference_sql as R
from marketlens.plans import reports
from tests.oracle import assert_matches, duck

CASES = [
    (reports.sector_daily_performance, R.SECTOR_DAILY_PERFORMANCE_SQL),
    (reports.market_breadth_daily, R.MARKET_BREADTH_DAILY_SQL),
    (reports.top_movers, R.TOP_MOVERS_SQL),
    (reports.volatility_heatmap, R.VOLATILITY_HEATMAP_SQL),
    (reports.pairwise_return_correlation, R.PAIRWISE_RETURN_CORRELATION_SQL),
    (reports.yearly_returns, R.YEARLY_RETURNS_SQL),
    (reports.sharpe_ratios, R.SHARPE_RATIOS_SQL),
    (reports.max_drawdowns, R.MAX_DRAWDOWNS_SQL),
    (reports.monthly_bars, R.MONTHLY_BARS_SQL),
    (reports.crossover_events, R.CROSSOVER_EVENTS_SQL),
    (reports.latest_company_snapshot, R.LATEST_COMPANY_SNAPSHOT_SQL),
    (reports.sector_allocation, R.SECTOR_ALLOCATION_SQL),
    (reports.regime_spells, R.REGIME_SPELLS_SQL),
    (reports.trend_spells, R.TREND_SPELLS_SQL),
    (reports.date_dimension, R.DATE_DIMENSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), sql, tables, tol=1e-7)


def _rank_ok(values: list[float], reported: float, q: float) -> bool:
    """``reported`` is one of ``values`` whose ascending rank is within 1% of ceil(q * n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(vals) if v == reported]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_return_quantiles_are_ranked_values(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["price_date"]: r for r in reports.daily_return_quantiles(spark, tables).collect()}
    _, rows = duck(R.PRICE_METRICS_SQL, tables)
    by_day: dict = {}
    for r in rows:
        if r[7] is not None:
            by_day.setdefault(r[0], []).append(float(r[7]))
    assert set(got) == set(by_day)
    for day, vals in by_day.items():
        g = got[day]
        assert g["returns"] == len(vals)
        for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(vals, g[name], q), (day, name)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sector_volume_quantiles_are_ranked_values(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r["sector"], r["year"]): r for r in reports.sector_volume_quantiles(spark, tables).collect()}
    sql = f"""WITH {R.STAGED_CTE}, m AS (SELECT DISTINCT symbol, sector FROM company_profiles WHERE sector IS NOT NULL)
      SELECT m.sector, year(s.price_date), s.volume_traded FROM staged s JOIN m ON s.stock_symbol = m.symbol
      WHERE s.volume_traded IS NOT NULL"""
    _, rows = duck(sql, tables)
    groups: dict = {}
    for sector, year, vol in rows:
        groups.setdefault((sector, year), []).append(vol)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        assert got[k]["volumes"] == len(vals)
        assert _rank_ok(vals, got[k]["p50"], 0.5) and _rank_ok(vals, got[k]["p90"], 0.9), k


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_symbols_per_month_within_two_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["month"]: r for r in reports.distinct_symbols_per_month(spark, tables).collect()}
    sql = f"""WITH {R.CURRENT_BARS_CTE} SELECT date_trunc('month', date)::DATE, count(DISTINCT symbol), count(*)
      FROM current_bars GROUP BY 1"""
    _, rows = duck(sql, tables)
    assert len(got) == len(rows)
    for month, exact, bars in rows:
        assert got[month]["bars"] == bars
        assert abs(got[month]["symbols"] - exact) <= 0.02 * exact


def test_top_movers_keep_whole_days(spark, sf001):
    df = reports.top_movers(spark, sf001)
    per = df.groupBy("price_date", "direction").agg(F.max("rank").alias("m"), F.count("*").alias("n"))
    assert per.where("m != n OR n > 5").count() == 0
