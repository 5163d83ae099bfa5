"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

CLOCK_COLUMNS = {"loaded_at", "built_at", "updated_at"}


def duck(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            path = os.path.join(tables_dir, name)
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple("" if x is None else str(x) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect a Spark result with instants as naive UTC datetimes."""
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_matches(spark_df, sql: str, tables_dir: str, key: list[str] | None = None, tol: float = 1e-9,
                   max_bad: int = 0) -> int:
    """Assert the Spark rows equal the SQL rows as multisets (clock columns ignored).

    Returns the number of rows compared. ``max_bad`` tolerates that many differing rows.
    """
    gcols, graw = spark_rows(spark_df)
    wcols, wraw = duck(sql, tables_dir)
    assert gcols == wcols, (gcols, wcols)
    keep = [i for i, c in enumerate(gcols) if c not in CLOCK_COLUMNS]
    g = [tuple(_norm(r[i]) for i in keep) for r in graw]
    w = [tuple(_norm(r[i]) for i in keep) for r in wraw]
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    g.sort(key=_sort_key)
    w.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(g, w) if not all(_same(x, y, tol) for x, y in zip(a, b))]
    assert len(bad) <= max_bad, f"{len(bad)} of {len(g)} rows differ, first: {bad[:3]}"
    return len(g)
