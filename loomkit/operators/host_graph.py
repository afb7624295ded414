"""The web as a graph of hosts: who is beside whom, in which core, and how closely knit.

Two hosts are neighbours if a link leads from one to the other, whichever way and however often. A hub may
have a large share of all neighbours, so nothing ever gathers a host's neighbours in one row or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import stage_bucketed_table, stage_droppable, stage_table


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Each pair of neighbours once, as ``low`` and ``high`` by name, from ``edges`` (``domain``, ``link``)."""
    return edges.where("domain <> link").select(F.least("domain", "link").alias("low"), F.greatest("domain", "link").alias("high")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    ways = F.array(F.struct(F.col("low").alias("host"), F.col("high").alias("beside")), F.struct(F.col("high").alias("host"), F.col("low").alias("beside")))
    return pairs.select(F.inline(ways))


def _degrees(pairs: DataFrame) -> DataFrame:
    return _both_ways(pairs).groupBy("host").agg(F.count("*").alias("n_neighbours"))


def host_cores(edges: DataFrame) -> DataFrame:
    """Per host its ``n_neighbours`` and its ``core`` number.

    That is the largest k for which the host belongs to a group whose members all have k neighbours in it.
    Every host starts with its number of neighbours and then takes, over and over, the largest k such that k
    neighbours have k or more. This peels all layers at once and ends at the core numbers. The links are
    stored by neighbour, so a round moves one number per host and counts, never the links.
    """
    pairs = stage_table(neighbour_pairs(edges), "neighbours")
    degrees = stage_table(_degrees(pairs), "degrees")
    buckets = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = stage_bucketed_table(_both_ways(pairs), "links-by-neighbour", buckets, "beside")
    cores, drop = stage_droppable(degrees.select(F.col("host").alias("beside"), F.col("n_neighbours").alias("core")), "cores")
    total = cores.agg(F.sum("core")).first()[0]
    from_top = Window.partitionBy("host").orderBy(F.desc("core"))
    while total:
        reached = links.join(cores, "beside").groupBy("host", "core").agg(F.count("*").alias("n"))
        reached = reached.withColumn("n", F.sum("n").over(from_top))
        lower = reached.groupBy(F.col("host").alias("beside")).agg(F.max(F.least("core", "n")).alias("core"))
        lower, drop_lower = stage_droppable(lower, "cores")
        drop()
        cores, drop = lower, drop_lower
        before, total = total, cores.agg(F.sum("core")).first()[0]
        # Numbers only ever fall, so an equal sum means that none has changed.
        if total == before:
            break
    return degrees.join(cores.withColumnRenamed("beside", "host"), "host").select("host", "n_neighbours", F.col("core").cast("int").alias("core"))


def host_triangles(edges: DataFrame) -> DataFrame:
    """Per host its ``n_neighbours``, how many pairs of them are neighbours too, and that as a share of all pairs.

    Pairs point from the host with fewer neighbours to the one with more. A triangle then has one path of two
    steps whose ends are a pair as well. Even a hub has few hosts above it, so there are few paths to look at.
    """
    pairs = stage_table(neighbour_pairs(edges), "neighbours")
    degrees = stage_table(_degrees(pairs), "degrees")
    low, high = (degrees.select(F.col("host").alias(end), F.struct("n_neighbours", "host").alias(f"of_{end}")) for end in ("low", "high"))
    known = pairs.join(low, "low").join(high, "high")
    upward = known.select(F.least("of_low", "of_high")["host"].alias("a"), F.greatest("of_low", "of_high")["host"].alias("b"))
    upward = stage_table(upward, "pairs-upward")
    paths = upward.join(upward.toDF("b", "c"), "b")
    triangles = paths.join(upward.toDF("a", "c"), ["a", "c"]).select(F.explode(F.array("a", "b", "c")).alias("host"))
    counts = degrees.join(triangles.groupBy("host").agg(F.count("*").alias("n_triangles")), "host", "left").fillna(0, ["n_triangles"])
    n = F.col("n_neighbours")
    return counts.select("host", "n_neighbours", "n_triangles", F.try_divide(F.col("n_triangles") * 2.0, n * (n - 1.0)).alias("closure"))
