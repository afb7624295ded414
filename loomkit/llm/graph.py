"""Connected components of a link table by alternating star contraction.

Every round joins plain staged tables on one node column, so adaptive execution can split the
partition of a hub node, and minima are combined in each task before they are shuffled. No step
gathers a node's links or a component in one row, one task or the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomkit.session import stage_droppable


LINKS_PER_TASK = 200_000


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of one orderable type; direction, repeats, self-links and rows with
    a NULL do not matter. A node that is its component's smallest one is listed too. No links give
    no rows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    links, drop = stage_droppable(links, "links")
    before, now = None, _checksum(links)
    # No round has more rows than twice the links, so every step runs in tasks of bounded size.
    tasks = -(-now[0] // LINKS_PER_TASK) or 1

    def stage(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
        return stage_droppable(df.coalesce(tasks), name)

    while now != before:
        # Large star: everything above a node moves to the smallest node beside it.
        ends = links.select(F.col("high").alias("low"), F.col("low").alias("beside")).union(
            links.select("low", F.col("low").alias("beside"))
        )
        nearest, drop_nearest = stage(ends.groupBy("low").agg(F.min("beside").alias("least")), "nearest")
        large, drop_large = stage(links.join(nearest, "low").select("high", F.col("least").alias("low")), "large-star")
        # Small star: a node's lower neighbours, and the node itself, move to the lowest of them.
        lowest, drop_lowest = stage(large.groupBy("high").agg(F.min("low").alias("least")), "lowest")
        moved = large.join(lowest, "high").where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        small, drop_small = stage(moved.union(lowest.select("high", F.col("least").alias("low"))).distinct(), "small-star")
        for done in (drop, drop_nearest, drop_large, drop_lowest):
            done()
        links, drop = small, drop_small
        before, now = now, _checksum(links)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
