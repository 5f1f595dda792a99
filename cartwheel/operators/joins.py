"""Ranked top-k, over all rows and within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Global top-k with a dense 1..k rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own k best rows and only those reach the final merge.  The rank window then
    runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, keys: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """Top-k rows of every group; Spark plans the filter on ``row_number`` as a
    WindowGroupLimit, so each task trims its groups before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= k))
