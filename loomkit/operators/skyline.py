"""Rows that no other row beats in all of several numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import stage_table

ROWS_PER_BLOCK = 50_000


def beaten(points: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Which ``points`` are nowhere higher and somewhere lower than one of ``by``."""
    lost = np.zeros(len(points), dtype=bool)
    for at in range(0, len(by), 1024):
        other = by[None, at : at + 1024]
        left = np.flatnonzero(~lost)
        own = points[left, None]
        lost[left] = ((other >= own).all(axis=2) & (other > own).any(axis=2)).any(axis=1)
    return lost


def front(points: np.ndarray) -> np.ndarray:
    """The ``points`` that no other beats."""
    # Only a point with a larger sum can beat another, so what is kept stays.
    points = points[np.argsort(-points.sum(axis=1), kind="stable")]
    kept = points[:0]
    for at in range(0, len(points), 256):
        block = points[at : at + 256]
        block = block[~beaten(block, kept)]
        kept = np.concatenate([kept, block[~beaten(block, block)]])
    return kept


def unbeaten(rows: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """The ``rows`` that no other is at least as high as in all ``numbers`` and higher than in one.

    Rows with a NULL there take no part. Equal rows do not beat each other. Every task first drops what its
    own rows beat, which leaves few; these are then held against all that are left, in blocks of bounded size.
    """
    names = list(numbers)
    points = rows.select(*names).dropna().distinct()

    def drop_beaten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((0, len(names)))
        for batch in batches:
            held = front(np.concatenate([held, batch.to_numpy(dtype=float)]))
        yield pd.DataFrame(held, columns=names)

    left = stage_table(points.mapInPandas(drop_beaten, points.schema), "unbeaten")
    blocks = -(-left.count() // ROWS_PER_BLOCK)
    for block in range(blocks):
        others = left.where(F.pmod(F.xxhash64(*names), F.lit(blocks)) == block).toPandas().to_numpy(dtype=float)

        def against(batches: Iterator[pd.DataFrame], others: np.ndarray = others) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield batch[~beaten(batch.to_numpy(dtype=float), others)]

        left = stage_table(left.mapInPandas(against, points.schema), "unbeaten")
    return rows.join(left, names, "left_semi").select(rows.columns)
