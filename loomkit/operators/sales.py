"""Sale-feed operators: parsing, history aggregates, price baseline and below-baseline alerts.

The parsers and the alert join are plain projections and a join, so the same code serves a
batch table and a streaming DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomkit.functions.sales import is_sale, listing_fields, sale_fields

# Start of the live period: rows received before it are history.
DEFAULT_CUTOFF = dt.datetime(2027, 2, 15, tzinfo=dt.timezone.utc)


def cutoff_literal(cutoff: dt.datetime) -> Column:
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    return F.lit(cutoff)


def history(feed: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rows received before ``cutoff`` (a filter that reaches the Parquet scan)."""
    return feed.where(F.col("received_at") < cutoff_literal(cutoff))


def live(feed: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Rows received at or after ``cutoff``."""
    return feed.where(F.col("received_at") >= cutoff_literal(cutoff))


def parse_sales(feed: DataFrame, keep: Sequence[str] = ("msg_id",), value_col: str = "value") -> DataFrame:
    """Material, item and price of each line; unmatched lines give '', '' and NULL and stay."""
    material, item, price = sale_fields(F.col(value_col))
    return feed.select(*keep, material.alias("material"), item.alias("item"), price.alias("price"))


def parse_listings(feed: DataFrame, keep: Sequence[str] = ("msg_id",), value_col: str = "value") -> DataFrame:
    """Full item name and price of each line by the unanchored pattern."""
    item, price = listing_fields(F.col(value_col))
    return feed.select(*keep, item.alias("item"), price.alias("price"))


def well_formed(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that are sale messages: all that ``unparsed`` leaves."""
    return feed.where(is_sale(F.col(value_col)))


def unparsed(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that are not well-formed sale messages, kept aside for inspection."""
    return feed.where(~is_sale(F.col(value_col)))


def material_sales_count(sales: DataFrame, material: str) -> DataFrame:
    """One row: the number of sales of ``material`` (0 if none)."""
    return sales.agg(F.count(F.when(F.col("material") == F.lit(material), 1)).alias("n"))


def item_sales_counts(sales: DataFrame) -> DataFrame:
    """Sales per item, largest first; unparsed lines form the '' group."""
    counts = sales.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("item"))


def item_revenue(sales: DataFrame, item: str) -> DataFrame:
    """One row: the sum of the prices of ``item`` (all materials); NULL when none has a price."""
    return sales.agg(F.sum(F.when(F.col("item") == F.lit(item), F.col("price"))).cast("long").alias("revenue"))


def baseline_parts(sales: DataFrame) -> DataFrame:
    """Per (material, item): row count, and the sum and count of non-null prices."""
    return sales.groupBy("material", "item").agg(
        F.count(F.lit(1)).alias("amount"),
        F.sum("price").cast("long").alias("price_sum"),
        F.count("price").alias("price_n"),
    )


def finish_baseline(parts: DataFrame) -> DataFrame:
    """Baseline rows from ``baseline_parts``: key 'material item', amount, truncated mean.

    The truncated mean is the exact integer quotient of the price sum by the price count, so it
    does not depend on floating-point rounding; the exact mean orders the rows.
    """
    mean = F.col("price_sum") / F.col("price_n")
    return parts.select(
        F.concat(F.col("material"), F.lit(" "), F.col("item")).alias("item"),
        "amount",
        F.when(F.col("price_n") > 0, F.expr("price_sum div price_n")).cast("int").alias("average"),
        mean.alias("_mean"),
    )


def price_baseline(sales: DataFrame) -> DataFrame:
    """Sale count and truncated mean price per material and item, highest mean first."""
    rows = finish_baseline(baseline_parts(sales))
    return rows.orderBy(F.desc_nulls_last("_mean"), F.asc("item")).drop("_mean")


def below_baseline(listings: DataFrame, baseline: DataFrame, keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """Listings priced strictly below their item's baseline average, with the profit.

    An inner equi-join on the item name: unknown items, NULL prices and the baseline row of
    unparsed lines (whose average is NULL) never alert. Pass a baseline that is small and
    materialized (see ``session.stage_table``) and Spark broadcasts it.
    """
    base = baseline.select("item", "average").where(F.col("average").isNotNull())
    joined = listings.join(base, "item", "inner").where(F.col("price") < F.col("average"))
    profit = (F.col("average") - F.col("price")).cast("int")
    return joined.select(
        *keep,
        "item",
        "price",
        "average",
        profit.alias("profit"),
        F.concat(F.lit("Buying item "), F.col("item"), F.lit(" with a profit of "), profit.cast("string"), F.lit(" gold")).alias(
            "message"
        ),
    )


def bargain_summary(alerts: DataFrame) -> DataFrame:
    """One row: number of alerts and their total profit (0 when there are none)."""
    return alerts.agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.coalesce(F.sum("profit"), F.lit(0)).cast("long").alias("total_profit"),
    )


def item_price_profile(sales: DataFrame) -> DataFrame:
    """Per (material, item) with a price: count, extremes, mean and sample stddev of the price."""
    priced = sales.where(F.col("price").isNotNull())
    return priced.groupBy("material", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )


def item_price_quantiles(
    sales: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Approximate price percentiles per (material, item), from mergeable per-task summaries.

    A hot combination is summarized in every task before the shuffle, so its skew costs nothing.
    """
    priced = sales.where(F.col("price").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = priced.groupBy("material", "item").agg(F.percentile_approx("price", qs, accuracy).alias("q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("material", "item", *[F.get("q", i).alias(n) for i, n in enumerate(names)])
