"""Running values along long sequences, without sorting a whole sequence in one task.

A sequence (an item's messages in time, the lines of a work) is cut into slots. Each slot is summed up in a
few values, a window over these small sums tells every slot what lies before or after it, and the rows
themselves are ordered within their slot only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(rows: DataFrame, keys: list[str], sums: dict[str, Column], seen: dict[str, Column]) -> DataFrame:
    """Add to each row what the other slots of its ``keys`` hold; ``rows`` have their ``slot``.

    ``sums`` are aggregates of one slot; ``seen`` are window functions over them, in order of slots.
    """
    slots = rows.groupBy(*keys, "slot").agg(*[value.alias(name) for name, value in sums.items()])
    told = slots.select(*keys, "slot", *[value.alias(name) for name, value in seen.items()])
    return rows.join(told, [*keys, "slot"])


def slots_of(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy("slot")


def slots_before(*keys: str) -> Window:
    return slots_of(*keys).rowsBetween(Window.unboundedPreceding, -1)
