"""Pairwise Pearson correlation of daily returns between symbols of the same sector.

All pairs of a sector are the result itself, but pairing rows per day (a self-join on sector and
date) would multiply every day's rows by the sector size. Instead each symbol becomes one short
vector of the period's returns, symbols are hashed into blocks of about ``block_size`` per sector,
and each pair of blocks is one group that numpy reduces to its pair statistics. Traffic grows with
symbols times blocks, as in a blocked matrix product, and no group holds more than two blocks.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.joins import join_small
from marketlens.operators.reports import sector_members

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("common_days", T.LongType()),
        T.StructField("correlation", T.DoubleType()),
    ]
)


def _pair_stats(xa: np.ndarray, xb: np.ndarray) -> float | None:
    """Pearson correlation of two equally long series; None when either is constant."""
    if xa.min() == xa.max() or xb.min() == xb.max():
        return None
    da, db = xa - xa.mean(), xb - xb.mean()
    denom = np.sqrt((da * da).sum() * (db * db).sum())
    if denom == 0:
        return None
    return float(max(-1.0, min(1.0, (da * db).sum() / denom)))


def _block_pair_correlations(min_days: int, width: int):
    def frame(out: dict) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "sector": pd.Series(out["sector"], dtype=object),
                "symbol_a": pd.Series(out["symbol_a"], dtype=object),
                "symbol_b": pd.Series(out["symbol_b"], dtype=object),
                "common_days": pd.Series(out["common_days"], dtype="int64"),
                "correlation": pd.Series(out["correlation"], dtype="float64"),
            }
        )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        out = {f.name: [] for f in PAIR_SCHEMA.fields}
        if pdf.empty:
            return frame(out)
        pdf = pdf.drop_duplicates(subset=["symbol"]).sort_values("symbol")
        sector = pdf["sector"].iloc[0]
        symbols = pdf["symbol"].tolist()
        blocks = pdf["_block"].to_numpy()
        lo, hi = int(pdf["_lo"].iloc[0]), int(pdf["_hi"].iloc[0])
        x = np.full((len(symbols), width), np.nan)
        for i, (days, rets) in enumerate(zip(pdf["_days"], pdf["_rets"])):
            x[i, np.asarray(days, dtype=np.int64)] = np.asarray(rets, dtype=np.float64)
        present = ~np.isnan(x)
        common = present.astype(np.float64) @ present.T.astype(np.float64)
        for i in range(len(symbols)):
            for j in range(i + 1, len(symbols)):
                # Same block: pairs inside it; different blocks: only pairs across them.
                if lo != hi and blocks[i] == blocks[j]:
                    continue
                n = int(common[i, j])
                if n < min_days:
                    continue
                mask = present[i] & present[j]
                out["sector"].append(sector)
                out["symbol_a"].append(symbols[i])
                out["symbol_b"].append(symbols[j])
                out["common_days"].append(n)
                out["correlation"].append(_pair_stats(x[i, mask], x[j, mask]))
        return frame(out)

    return run


def pairwise_return_correlation(
    panel: DataFrame,
    profiles: DataFrame,
    start: dt.date,
    end: dt.date,
    min_days: int = 60,
    block_size: int = 256,
) -> DataFrame:
    """Correlation of daily returns for every same-sector pair with at least ``min_days`` common days.

    ``panel`` holds ``stock_symbol, price_date, daily_return_pct`` computed over the whole history;
    only dates in ``[start, end]`` count. Symbols pair in byte order (``symbol_a < symbol_b``).
    """
    width = (end - start).days + 1
    rets = panel.where(
        F.col("price_date").between(F.lit(start), F.lit(end)) & F.col("daily_return_pct").isNotNull()
    ).select(
        F.col("stock_symbol").alias("symbol"),
        F.datediff("price_date", F.lit(start)).alias("_day"),
        F.col("daily_return_pct").cast("double").alias("_ret"),
    )
    members = sector_members(profiles)
    per_symbol = rets.groupBy("symbol").agg(
        F.collect_list("_day").alias("_days"), F.collect_list("_ret").alias("_rets")
    )
    vectors = join_small(per_symbol, members, "symbol", "inner")
    sizes = members.groupBy("sector").agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_size))).cast("int").alias("_nb")
    )
    blocked = join_small(vectors, sizes, "sector", "inner").withColumn(
        "_block", F.pmod(F.xxhash64("symbol"), F.col("_nb")).cast("int")
    )
    # Offer each vector to every block pair that contains its block.
    offered = blocked.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1))).select(
        "sector", "symbol", "_days", "_rets", "_block",
        F.least("_block", "_other").alias("_lo"), F.greatest("_block", "_other").alias("_hi"),
    )
    return offered.groupBy("sector", "_lo", "_hi").applyInPandas(
        _block_pair_correlations(min_days, width), schema=PAIR_SCHEMA
    )
