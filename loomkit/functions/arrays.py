"""Exploding arrays whose expression is costly, without evaluating it twice."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_present(df: DataFrame, array: Column, name: str, keep: Sequence[str] = (), pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (with its 0-based position as ``pos`` if given).

    For arrays whose elements are never NULL this equals ``explode``/``posexplode``. Those let the
    optimizer infer a ``size(array) > 0`` filter and push it below the projection that computes
    the array, so the array (a tokenizer, a regex scan) would be computed twice per row; the
    outer generators infer nothing, and the NULL row they emit for an empty array is dropped here.
    """
    if pos is None:
        rows = df.select(*keep, F.explode_outer(array).alias(name))
    else:
        rows = df.select(*keep, F.posexplode_outer(array).alias(pos, name))
    return rows.where(F.col(name).isNotNull())
