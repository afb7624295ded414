"""Mixing sources to target weights that change over the course of training.

Every source has a schedule: its weight at equally spaced moments of the run, linear in between.
The integral of the schedule is the source's overall weight, which sets its target number of
words. A source repeats at most ``max_repeats`` times; what it cannot take is shared again among
the others by weight. The words a source has delivered by any moment follow the integral of its
schedule up to then, so inverting that integral gives each document, by the number of words before
it in its source, the moment at which training reaches it. Sorting by that moment gives the order.

Running word totals are built in two levels, so no task ever holds a whole source: documents are
dealt by hash into buckets of bounded size, buckets are summed, and only the sums are accumulated
per source.

Defined cases: a NULL text has size zero; a NULL source is a source of its own, after all others;
sources without words have target zero and take nothing; repeated rows are documents in their own
right; ties in the hash are broken by row; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import stage_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights over the run that average 3, 1 and 2: early, late and even.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (2.0, 2.0, 2.0))
ROWS_PER_BUCKET = 2000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def schedule_segments(weights: Sequence[float]) -> list[tuple[float, float, float]]:
    """``(area before, weight at start, slope)`` of each stretch between two moments."""
    width, area, segments = 1 / (len(weights) - 1), 0.0, []
    for start, end in zip(weights, weights[1:]):
        segments.append((area, start, (end - start) / width))
        area += (start + end) / 2 * width
    return segments


def schedule_weight(weights: Sequence[float]) -> float:
    """The integral of the schedule over the run."""
    return (sum(weights) - (weights[0] + weights[-1]) / 2) / (len(weights) - 1)


def moment_of(share: Column, schedule: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The moment (0 to 1) by which a source has delivered ``share`` of its words."""
    out = F.lit(None).cast("double")
    for number, weights in enumerate(schedules):
        area = share * schedule_weight(weights)
        width, moment = 1 / (len(weights) - 1), F.lit(0.0)
        for at, (before, start, slope) in enumerate(schedule_segments(weights)):
            rest = area - before
            root = start + F.sqrt(F.greatest(F.lit(start**2) + 2 * slope * rest, F.lit(0.0)))
            moment = F.when(rest >= 0, at * width + F.when(root > 0, 2 * rest / root).otherwise(0.0)).otherwise(moment)
        out = F.when(schedule == number, F.least(moment, F.lit(1.0))).otherwise(out)
    return out


def source_targets(sizes: DataFrame, budget: float, max_repeats: int, schedules: Sequence[Sequence[float]]) -> DataFrame:
    """One row per source: its size, its place in code-point order, its schedule and its target.

    All targets are the same multiple of the weights, or the source's cap where that is less. The
    multiple is the largest one found by taking the sources with the lowest caps for their weight
    as capped, one after another.
    """
    everywhere, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(schedule_weight(s)) for s in schedules])
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("schedule", (F.col("place") - 1) % len(schedules))
        .withColumn("weight", F.get(weights, F.col("schedule")))
        .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
    )
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    left_words = budget * F.sum("source_size").over(everywhere) - (F.sum("cap").over(capped_first) - F.col("cap"))
    left_weight = F.sum("weight").over(everywhere) - (F.sum("weight").over(capped_first) - F.col("weight"))
    multiple = F.max("multiple").over(everywhere)
    return totals.withColumn("multiple", left_words / left_weight).select(
        "source", "place", "schedule", "source_size", F.least("cap", multiple * F.col("weight")).alias("target")
    )


def place_documents(
    docs: DataFrame,
    row: Column | None = None,
    budget: float = 1.5,
    max_repeats: int = 2,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
) -> DataFrame:
    """Where each document of ``docs`` (``doc_id``, ``text``, ``source``) falls in training.

    Returns ``row``, ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (its words in the
    mix, repeats counted) and ``moments``, one for each time that it is read. ``budget`` is the
    length of the mix as a multiple of all words.
    """
    sizes = stage_table(
        docs.select(
            (F.monotonically_increasing_id() if row is None else row).alias("row"),
            "doc_id",
            "source",
            word_count(F.col("text")).alias("size"),
            F.xxhash64("doc_id").alias("shuffled"),
        ),
        "document-sizes",
    )
    sources = stage_table(source_targets(sizes, budget, max_repeats, schedules), "source-targets")
    bits = max(1, math.ceil(math.log2(max(sizes.count(), 1) / ROWS_PER_BUCKET + 1)))
    dealt = sizes.withColumn("bucket", F.shiftrightunsigned("shuffled", 64 - bits)).alias("d")
    known = dealt.join(sources.alias("s"), F.expr("d.source <=> s.source")).select("d.*", "place", "schedule", "source_size", "target")
    within = Window.partitionBy("place", "bucket").orderBy("shuffled", "row")
    counted = known.withColumn("words_to", F.sum("size").over(within))
    in_order = Window.partitionBy("place").orderBy("bucket")
    sums = known.groupBy("place", "bucket").agg(F.sum("size").alias("words"))
    sums = sums.select("place", "bucket", (F.sum("words").over(in_order) - F.col("words")).alias("words_before"))
    # A document is read in every pass over its source whose target reaches the document's middle.
    middle = F.col("words_before") + F.col("words_to") - F.col("size") / 2
    passes = [middle + n * F.col("source_size") for n in range(max_repeats)]
    moments = F.array(*[F.when(at < F.col("target"), moment_of(at / F.col("target"), F.col("schedule"), schedules)) for at in passes])
    placed = counted.join(sums, ["place", "bucket"]).withColumn("moments", F.array_compact(moments))
    return placed.select(
        "row", "doc_id", "size", "source_size", "target", (F.size("moments") * F.col("size")).alias("taken"), "moments"
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are read, range-sorted by ``position``.

    All columns are kept; the moment is added as ``position`` (as ``position_`` and so on where
    that name is taken).
    """
    name = "position"
    while name in docs.columns:
        name += "_"
    rows = stage_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-docs")
    placed = place_documents(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), F.col("row"), **options)
    read = placed.select("row", F.explode("moments").alias("moment"))
    return rows.join(read, "row").orderBy("moment", "row").select("doc.*", F.col("moment").alias(name))
