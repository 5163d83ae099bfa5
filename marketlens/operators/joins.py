"""Joins to a side that is usually small, planned by bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", one_row: bool = False) -> DataFrame:
    """Join ``big`` to ``small``, a side such as the load list, the profiles or a watchlist.

    Spark broadcasts ``small`` when its size in bytes is within the session's broadcast threshold, known
    from its files or, with adaptive execution, measured after its shuffle; otherwise both sides are
    shuffled. Only a side with ``one_row``, such as an aggregate over a whole table, is always broadcast.
    """
    return big.join(F.broadcast(small) if one_row else small, on, how)
