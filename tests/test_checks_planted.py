"""Each declared check fires on a planted fault and passes on clean rows."""

from __future__ import annotations

import datetime as dt

from marketlens.operators import quality


def _models(spark, faulty: bool):
    """Small model frames built here; with ``faulty`` every checked column carries a planted fault."""
    d = dt.date(2024, 1, 2)

    def frame(cols: dict[str, str], clean: list[tuple], fault: list[tuple]):
        schema = ", ".join(f"{c} {t}" for c, t in cols.items())
        return spark.createDataFrame(clean + (fault if faulty else []), schema)

    stg_prices = frame(
        {"price_date": "date", "open_price": "int", "high_price": "int", "low_price": "int", "close_price": "int",
         "volume_traded": "bigint", "stock_symbol": "string"},
        [(d, 1, 1, 1, 1, 1, "A")],
        [(None, None, None, None, None, None, None)])
    stg_companies = frame({"company_symbol": "string", "company_name": "string"}, [("A", "Aco")],
                          [(None, None), ("A", "Aco again")])
    stg_runs = frame({"pipeline_run_id": "string", "pipeline_name": "string"}, [("r1", "p")], [(None, None), ("r1", "p")])
    int_price = frame({"price_date": "date", "stock_symbol": "string", "daily_return_pct": "int", "prev_close_price": "int"},
                      [(d, "A", 1, 1)], [(None, None, None, 5)])
    int_trend = frame({"price_date": "date", "stock_symbol": "string", "close_price": "int"}, [(d, "A", 1)],
                      [(None, None, None)])
    int_vol = frame({"price_date": "date", "stock_symbol": "string"}, [(d, "A")], [(None, None)])
    dim_company = frame({"company_key": "string", "company_symbol": "string", "company_name": "string"},
                        [("ka", "A", "Aco")], [(None, None, None), ("ka", "A", "Aco")])
    dim_sector = frame({"sector_key": "string", "sector_name": "string"}, [("s1", "Tech")], [(None, None), ("s1", "Tech")])
    fact = frame({"performance_key": "string", "price_date": "date", "company_key": "string", "stock_symbol": "string",
                  "close_price": "int", "sector_key": "string"},
                 [("p1", d, "ka", "A", 1, "s1")],
                 [(None, None, None, None, None, None), ("p1", d, "zz", "A", 1, "s9")])
    return {
        "stg_prices": stg_prices, "stg_companies": stg_companies, "stg_runs": stg_runs,
        "int_price_metrics": int_price, "int_trend_metrics": int_trend, "int_volatility_metrics": int_vol,
        "dim_company": dim_company, "dim_sector": dim_sector, "fct_daily_performance": fact,
    }


def test_every_check_fires_on_planted_faults(spark):
    rows = quality.evaluate_checks(_models(spark, faulty=True)).collect()
    assert len(rows) == 37
    assert [(r["kind"], r["model_name"], r["column_name"]) for r in rows if r["failures"] == 0] == []
    assert {r["status"] for r in rows} == {"fail"}


def test_every_check_passes_on_clean_rows(spark):
    rows = quality.evaluate_checks(_models(spark, faulty=False)).collect()
    assert len(rows) == 37 and {r["status"] for r in rows} == {"pass"}


def test_the_fact_is_written_without_another_shuffle(spark, sf0001):
    from marketlens.plans import build
    from marketlens.session import workspace
    from marketlens.sources.store import read_table
    from marketlens.sources.tables import Tables

    build.build_and_check(spark, sf0001)
    panel = read_table(spark, f"{workspace(spark, sf0001, 'build')}/int_indicators")
    plan = build.fact_by_month(panel, Tables(spark, sf0001).company_profiles)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastExchange" in plan and "hashpartitioning" not in plan


def test_the_panel_is_grouped_by_month_before_row_indicators_are_added(spark):
    from marketlens.operators import indicators
    from marketlens.plans import build

    # Prices made up for the test: two symbols over three months, one close missing.
    rows = [(dt.date(2024, 1, 20) + dt.timedelta(days=i), s, 10 + i % 7, 12 + i % 7, 9, None if i == 5 else 10 + i % 5, 100 + i)
            for s in ("AAA", "BBB") for i in range(60)]
    prices = "decimal(18,4)"
    staged = spark.createDataFrame(rows, "price_date date, stock_symbol string, o int, h int, l int, c int, volume_traded bigint").selectExpr(
        "price_date", "stock_symbol", f"cast(o as {prices}) open_price", f"cast(h as {prices}) high_price",
        f"cast(l as {prices}) low_price", f"cast(c as {prices}) close_price", "volume_traded", "now() loaded_at")
    panel = build.panel_by_month(staged)
    whole = indicators.indicator_panel(staged).drop("loaded_at")
    assert sorted(map(str, panel.select(*whole.columns).collect())) == sorted(map(str, whole.collect()))

    plan = panel._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RebalancePartitions":
        plan = plan.children().head()
    moved = {plan.output().apply(i).name() for i in range(plan.output().size())}
    assert {"close_price", "ma_200", "month_start"} <= moved
    assert not moved & {"intraday_change_pct", "typical_price", "trend_signal", "volatility_regime", "annualized_volatility_20d"}


def test_models_are_built_from_the_price_columns_they_use(spark, sf0001, monkeypatch):
    from marketlens.plans import build

    given = []
    monkeypatch.setattr(build, "build_models", lambda _, prices, *rest: given.append(prices) or _models(spark, faulty=True))
    build.check_failure_samples(spark, sf0001)
    assert not given[0].where("volume IS NOT NULL").isEmpty()
    assert given[0].where("load_id IS NOT NULL").isEmpty()
