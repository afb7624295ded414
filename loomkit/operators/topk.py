"""Ranked top-k: the k first rows under a total order, numbered 1 to k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` first rows of ``df`` under ``order`` and number them from 1.

    ``order`` must be a total order (break ties with key columns) for the result to be unique.
    ``orderBy(...).limit(k)`` plans as a per-partition bounded top-k merged once, so only ``k``
    rows per partition ever leave the executors; the final numbering runs over those ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_col, *[c for c in df.columns])
