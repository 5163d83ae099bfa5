"""Extract jobs against reference SQL, and small column functions against worked values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.functions.clock import local_wall_clock, microsecond_timestamp, utc_instant
from marketlens.functions.numeric import cents_to_dollars
from marketlens.plans import extracts
from marketlens.plans import reference_sql as R
from tests.oracle import assert_matches

CASES = [
    (extracts.read_price_bars, R.READ_PRICE_BARS_SQL),
    (extracts.flatten_profile_payloads, R.FLATTEN_PROFILE_PAYLOADS_SQL),
    (extracts.profile_officers, R.PROFILE_OFFICERS_SQL),
    (extracts.cents_to_dollars, R.CENTS_TO_DOLLARS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_extract_matches_reference(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), sql, tables)


def test_capped_extract_rows_are_current_bars(spark, sf001):
    from tests.oracle import duck

    rows = extracts.capped_extract(spark, sf001).collect()
    assert len(rows) == 1000
    assert len({(r["symbol"], r["date"]) for r in rows}) == 1000
    _, cur = duck(f"WITH {R.CURRENT_BARS_CTE} SELECT symbol, date, close, volume FROM current_bars", sf001)
    index = {(s, d): (c, v) for s, d, c, v in cur}
    for r in rows:
        c, v = index[(r["symbol"], r["date"])]
        assert (c == r["close"] or (c != c and r["close"] != r["close"])) and v == r["volume"]


def test_worked_values(spark):
    df = spark.createDataFrame([(12345, "2026-02-14T19:43:26.693945900Z")], "cents bigint, t string")
    row = df.select(
        cents_to_dollars("cents").alias("d"),
        microsecond_timestamp("t").alias("ts"),
        local_wall_clock(utc_instant("2024-07-01 08:00")).alias("prague"),
        local_wall_clock(utc_instant("2024-01-15 08:00")).alias("winter"),
        F.unix_micros(microsecond_timestamp(F.lit("2026-02-14T19:43:26.693945900Z"))).alias("us"),
    ).first()
    assert row["d"] == Decimal("123.45")
    assert row["prague"] == dt.datetime(2024, 7, 1, 10, 0)
    assert row["winter"] == dt.datetime(2024, 1, 15, 9, 0)
    expected = dt.datetime(2026, 2, 14, 19, 43, 26, 693945, tzinfo=dt.timezone.utc)
    assert row["us"] == int(expected.timestamp()) * 1_000_000 + 693945
