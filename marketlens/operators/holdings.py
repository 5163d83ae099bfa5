"""What prices and signals would have earned, and the trading days for which prices are missing.

Windows are keyed by symbol; those without a key run over the trading days only, one row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.numeric import percent_change
from marketlens.operators.joins import join_small


def missing_bar_ranges(current: DataFrame) -> DataFrame:
    """Longest runs of trading days, between a symbol's first and last bar, on which it has no bar.

    Trading days are numbered, so a gap shows between two neighbouring bars of a symbol and its days
    need not be generated.
    """
    by_day = Window.orderBy("date")
    days = current.select("date").distinct().select(
        "date",
        F.row_number().over(by_day).alias("_day"),
        F.lag("date").over(by_day).alias("_before"),
        F.lead("date").over(by_day).alias("_after"),
    )
    last_bar = F.lag(F.struct("_day", "_after")).over(Window.partitionBy("symbol").orderBy("date"))
    bars = join_small(current.select("symbol", "date"), days, "date").withColumn("_last", last_bar)
    return bars.select(
        "symbol",
        F.col("_last._after").alias("start_date"),
        F.col("_before").alias("end_date"),
        (F.col("_day") - F.col("_last._day") - 1).cast("bigint").alias("missing_days"),
    ).where("missing_days > 0")


def crossover_trades(trend: DataFrame) -> DataFrame:
    """One row per trade that buys at a golden cross and sells at the symbol's next death cross.

    A golden cross while a trade is open starts no other one. The last trade of a symbol may still be
    open: it has no exit and no return, and is held up to the symbol's last row.
    """
    symbol = Window.partitionBy("stock_symbol")
    by_date = symbol.orderBy("price_date")
    rows = trend.select(
        "stock_symbol", "price_date", "close_price", "death_cross",
        F.coalesce("golden_cross", F.lit(False)).alias("_buy"),
        F.row_number().over(by_date).alias("_row"),
        F.count(F.lit(1)).over(symbol).alias("_rows"),
    )
    signals = rows.where("_buy or death_cross").withColumn("_same", F.lag("_buy").over(by_date).eqNullSafe(F.col("_buy")))
    turns = signals.where("not _same").withColumn("_exit", F.lead(F.struct("price_date", "close_price", "_row")).over(by_date))
    return turns.where("_buy").select(
        "stock_symbol",
        F.col("price_date").alias("entry_date"),
        F.col("close_price").alias("entry_close"),
        F.col("_exit.price_date").alias("exit_date"),
        F.col("_exit.close_price").alias("exit_close"),
        (F.coalesce("_exit._row", "_rows") - F.col("_row")).cast("bigint").alias("rows_held"),
        percent_change("_exit.close_price", "close_price").alias("return_pct"),
    )


def portfolio_performance(staged: DataFrame, amount: float = 100.0) -> DataFrame:
    """Daily value of a portfolio that puts ``amount`` into each symbol at its first close and holds it.

    Each close changes the portfolio by what its symbol gained since the last one. The gains are summed per
    day and then over the days, so a symbol without a bar keeps its worth and no row is made for it.
    """
    by_date = Window.partitionBy("stock_symbol").orderBy("price_date")
    close = F.col("close_price").cast("double")
    worth = staged.where("close_price > 0").select(
        "stock_symbol", "price_date", (F.lit(amount) * close / F.first(close).over(by_date)).alias("_worth")
    )
    last = F.lag("_worth").over(by_date)
    gains = worth.select(
        "price_date", (F.col("_worth") - F.coalesce(last, F.lit(0.0))).alias("_gain"), last.isNull().cast("bigint").alias("_bought")
    )
    daily = gains.groupBy("price_date").agg(F.sum("_gain").alias("_gain"), F.sum("_bought").alias("_bought"))
    so_far = Window.orderBy("price_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = daily.select("price_date", F.sum("_bought").over(so_far).alias("holdings"), F.sum("_gain").over(so_far).alias("value"))
    return total.withColumn("mean_value", F.col("value") / F.col("holdings"))
