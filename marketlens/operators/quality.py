"""Data checks: each returns its violating rows, and passes when there are none.

Counting checks share passes: all not-NULL rules of one model are counted in one aggregation, a
uniqueness rule is one grouped count with map-side combining, and a relationship rule is one anti
join against the parent's distinct keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import stage_price
from marketlens.operators.joins import join_small

NOT_NULL, UNIQUE, RELATIONSHIPS = "not_null", "unique", "relationships"


# ---- the four rule kinds, as violation finders ----------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_not_null_where(df: DataFrame, column: str, condition: Column) -> DataFrame:
    """Rows meeting ``condition`` whose ``column`` is NULL."""
    return df.where(condition & F.col(column).isNull())


def check_unique(df: DataFrame, columns: list[str] | str) -> DataFrame:
    """Non-NULL values (or value tuples) occurring more than once, with their ``row_count``."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return (
        df.dropna(subset=cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with ``field`` equal to it."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return join_small(child.where(F.col(column).isNotNull()), keys, column, "left_anti")


# ---- declared checks -------------------------------------------------------------------------------

@dataclass(frozen=True)
class Check:
    kind: str
    model: str
    column: str
    parent: str | None = None
    parent_field: str | None = None
    condition: str | None = None  # SQL condition for a conditional not-NULL rule


def declared_checks() -> list[Check]:
    """The 37 declared checks of the models, in declaration order."""
    def nn(model: str, *cols: str) -> list[Check]:
        return [Check(NOT_NULL, model, c) for c in cols]

    checks = (
        nn("stg_prices", "price_date", "open_price", "high_price", "low_price", "close_price",
           "volume_traded", "stock_symbol")
        + nn("stg_companies", "company_symbol", "company_name")
        + nn("stg_runs", "pipeline_run_id", "pipeline_name")
        + nn("int_price_metrics", "price_date", "stock_symbol")
        + [Check(NOT_NULL, "int_price_metrics", "daily_return_pct", condition="prev_close_price IS NOT NULL")]
        + nn("int_trend_metrics", "price_date", "stock_symbol", "close_price")
        + nn("int_volatility_metrics", "price_date", "stock_symbol")
        + nn("dim_company", "company_key", "company_symbol", "company_name")
        + nn("dim_sector", "sector_key", "sector_name")
        + nn("fct_daily_performance", "performance_key", "price_date", "company_key", "stock_symbol", "close_price")
        + [
            Check(UNIQUE, "stg_companies", "company_symbol"),
            Check(UNIQUE, "stg_runs", "pipeline_run_id"),
            Check(UNIQUE, "dim_company", "company_key"),
            Check(UNIQUE, "dim_company", "company_symbol"),
            Check(UNIQUE, "dim_sector", "sector_key"),
            Check(UNIQUE, "fct_daily_performance", "performance_key"),
            Check(RELATIONSHIPS, "fct_daily_performance", "company_key", "dim_company", "company_key"),
            Check(RELATIONSHIPS, "fct_daily_performance", "sector_key", "dim_sector", "sector_key"),
        ]
    )
    return checks


def _null_condition(check: Check) -> Column:
    cond = F.col(check.column).isNull()
    if check.condition:
        cond = F.expr(check.condition) & cond
    return cond


def violations(check: Check, models: dict[str, DataFrame]) -> DataFrame:
    """The violating rows of one check over the named model frames."""
    df = models[check.model]
    if check.kind == NOT_NULL:
        return df.where(_null_condition(check))
    if check.kind == UNIQUE:
        return check_unique(df, check.column)
    return check_relationship(df, check.column, models[check.parent], check.parent_field)


def evaluate_checks(models: dict[str, DataFrame], checks: list[Check] | None = None) -> DataFrame:
    """One row per check: ``kind, model_name, column_name, failures, status``.

    Not-NULL rules of a model are counted together in one aggregation over that model; the other
    rules each run one grouped count or anti join. ``models`` names views or written tables.
    """
    checks = checks or declared_checks()
    parts: list[DataFrame] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == NOT_NULL:
            by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        counts = models[model].agg(
            *[F.count(F.when(_null_condition(c), F.lit(1))).alias(f"_c{i}") for i, c in enumerate(group)]
        )
        stack = F.explode(
            F.array(*[
                F.struct(F.lit(c.kind).alias("kind"), F.lit(c.model).alias("model_name"),
                         F.lit(c.column).alias("column_name"), F.col(f"_c{i}").alias("failures"))
                for i, c in enumerate(group)
            ])
        )
        parts.append(counts.select(stack.alias("_r")).select("_r.*"))
    for c in checks:
        if c.kind == NOT_NULL:
            continue
        bad = violations(c, models)
        parts.append(
            bad.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(c.kind).alias("kind"), F.lit(c.model).alias("model_name"),
                F.lit(c.column).alias("column_name"), "failures",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("bigint")).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def failure_samples(models: dict[str, DataFrame], n: int = 5, checks: list[Check] | None = None) -> DataFrame:
    """Up to ``n`` violating rows of every failing check, as JSON text in a stable order.

    Rows are ranked per check by their JSON text; the ``sample_rank <= n`` filter keeps only ``n``
    rows per check on each partition before the shuffle, so a check with billions of violations
    still moves only a handful of rows.
    """
    checks = checks or declared_checks()
    parts = []
    for c in checks:
        bad = violations(c, models)
        parts.append(
            bad.select(
                F.lit(c.kind).alias("kind"), F.lit(c.model).alias("model_name"),
                F.lit(c.column).alias("column_name"), F.to_json(F.struct(*bad.columns)).alias("violating_row"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    w = Window.partitionBy("kind", "model_name", "column_name").orderBy("violating_row")
    return rows.withColumn("sample_rank", F.row_number().over(w)).where(F.col("sample_rank") <= n).select(
        "kind", "model_name", "column_name", "sample_rank", "violating_row"
    )


# ---- checks over landed data -----------------------------------------------------------------------

def null_check_counts(bars: DataFrame) -> DataFrame:
    """Per column of the landed bars: NULL count, NaN count (0 for non-float columns), total rows.

    One aggregation pass over the table, then a fixed unpivot of its single row.
    """
    float_cols = {f.name for f in bars.schema.fields if f.dataType.typeName() in ("double", "float")}
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in bars.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_n_{c}"))
        nan = F.count(F.when(F.isnan(F.col(c)), F.lit(1))) if c in float_cols else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"_x_{c}"))
    counts = bars.agg(*aggs)
    stack = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("null_rows"),
                     F.col(f"_x_{c}").cast("bigint").alias("nan_rows"), F.col("_total").alias("total_rows"))
            for c in bars.columns
        ])
    )
    return counts.select(stack.alias("_r")).select("_r.*")


BAR_RULE_COLUMNS = ["open", "high", "low", "close", "volume"]


def quarantine_split(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current bars into clean bars and ``(symbol, date, column_name)`` failures.

    A bar fails on a column when its staged value is NULL: a NULL, NaN or infinite price, or a NULL
    volume. Zero prices and a high below the low are not failures.
    """
    staged_null = {c: stage_price(c).isNull() for c in ["open", "high", "low", "close"]}
    staged_null["volume"] = F.col("volume").isNull()
    failing = F.filter(
        F.array(*[F.when(staged_null[c], F.lit(c)) for c in BAR_RULE_COLUMNS]), lambda x: x.isNotNull()
    )
    tagged = current.withColumn("_failing", failing)
    clean = tagged.where(F.size("_failing") == 0).drop("_failing")
    bad = tagged.where(F.size("_failing") > 0)
    failures = bad.select("symbol", "date", F.explode("_failing").alias("column_name"))
    return clean, failures
