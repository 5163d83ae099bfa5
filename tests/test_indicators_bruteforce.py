"""Running-sum indicators against a brute-force Python computation on random series."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from decimal import ROUND_HALF_UP, Decimal

from marketlens.operators import indicators, staging
from marketlens.schemas import PRICE_BARS

Q4 = Decimal("0.0001")


def _round4(x: Decimal) -> Decimal:
    return x.quantize(Q4, rounding=ROUND_HALF_UP)


def _pct(c, p):
    if c is None or p is None or p == 0:
        return None
    ratio = ((c - p) / p).quantize(Decimal("0.000000001"), rounding=ROUND_HALF_UP)
    return _round4(ratio * 100)


def _series(rng: random.Random, n: int):
    """Made-up closes with gaps: some NULL, some zero, values on a 4-place grid."""
    out = []
    price = Decimal(rng.randint(100, 100000)) / 100
    for _ in range(n):
        r = rng.random()
        if r < 0.05:
            out.append(None)
        elif r < 0.07:
            out.append(Decimal(0))
        else:
            price = max(Decimal("0.0100"), price * Decimal(1 + rng.gauss(0, 0.03)).quantize(Q4))
            out.append(_round4(price))
    return out


def test_indicators_match_brute_force(spark):
    rng = random.Random(20240101)
    rows, expected = [], {}
    for s in range(24):
        symbol = f"S{s:02d}"
        closes = _series(rng, rng.randint(1, 320))
        start = dt.date(2020, 1, 1)
        for i, c in enumerate(closes):
            rows.append((f"{symbol}-{i}", "L", symbol, start + dt.timedelta(days=i), 1.0, 2.0, 0.5,
                         float(c) if c is not None else None, None, 1))
        returns = [None] + [_pct(closes[i], closes[i - 1]) for i in range(1, len(closes))]
        for i in range(len(closes)):
            e = {}
            for n in (20, 50, 200):
                frame = [c for c in closes[max(0, i - n + 1): i + 1] if c is not None]
                e[f"ma_{n}"] = _round4(sum(frame) / len(frame)) if frame else None
            for n in (20, 50):
                frame = [float(r) for r in returns[max(0, i - n + 1): i + 1] if r is not None]
                e[f"trading_days_{n}d"] = len(frame)
                e[f"volatility_{n}d"] = statistics.stdev(frame) if len(frame) >= 2 else None
            e["daily_return_pct"] = returns[i]
            expected[(symbol, start + dt.timedelta(days=i))] = e
    panel = indicators.indicator_panel(staging.stage_prices(spark.createDataFrame(rows, PRICE_BARS))).collect()
    assert len(panel) == len(expected)
    off_by_tie = 0
    for r in panel:
        e = expected[(r["stock_symbol"], r["price_date"])]
        assert r["daily_return_pct"] == e["daily_return_pct"]
        for n in (20, 50, 200):
            assert r[f"ma_{n}"] == e[f"ma_{n}"], (r["stock_symbol"], r["price_date"], n)
        for n in (20, 50):
            assert r[f"trading_days_{n}d"] == e[f"trading_days_{n}d"]
            want = e[f"volatility_{n}d"]
            if want is None:
                assert r[f"volatility_{n}d"] is None
            elif r[f"volatility_{n}d"] != round(want, 4):
                # Only a value within float noise of a rounding tie may land one unit away.
                assert abs(want * 10_000 - math.floor(want * 10_000) - 0.5) < 1e-6, (r["stock_symbol"], n, want)
                off_by_tie += 1
    assert off_by_tie <= 2


def test_absurd_prices_of_one_symbol_stop_nothing(spark):
    """Closes that jump between the smallest and a very large price give returns whose squares fit no decimal."""
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    rows = [(f"{s}{i}", "L", s, d, 1.0, 2.0, 0.5, c, None, 1) for i, d in enumerate(days) for s, c in (("BAD", (0.0001, 5e7)[i % 2]), ("OK", 10.0 + i % 2))]
    found = indicators.volatility_metrics(staging.stage_prices(spark.createDataFrame(rows, PRICE_BARS))).collect()
    assert len(found) == 800
    by_day = {(r.stock_symbol, r.price_date): r for r in found}
    returns = [float((Decimal("5e7") - Decimal("0.0001")) / Decimal("0.0001") * 100), -100.0] * 10
    expected = statistics.stdev(returns)
    assert abs(by_day["BAD", days[40]].volatility_20d - expected) < 1e-6 * expected
    assert all(by_day["OK", d].volatility_20d > 0 for d in days[3:])
