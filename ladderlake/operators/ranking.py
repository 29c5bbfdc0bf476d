"""Top-k per group.

``row_number`` over a window followed by a rank filter lets Spark insert a partial
``WindowGroupLimit`` before the exchange, so each map task forwards at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..k of each group under a total order (ties must be broken by ``order_by``)."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)


def top_one(df: DataFrame, partition_by: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each group under ``order_by``."""
    return top_k(df, partition_by, order_by, 1, "_rank").drop("_rank")
