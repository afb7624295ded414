"""Sale-feed queries over the ``trade_messages`` table of a data folder.

History is the part of the feed received before the cutoff; the baseline learned from it is
applied to the live part that follows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loomkit.operators import sales as ops
from loomkit.session import stage_table
from loomkit.sources.tables import read_table

FEED = "trade_messages"
CUTOFF = ops.DEFAULT_CUTOFF


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def history_sales(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return ops.parse_sales(ops.history(feed(spark, data_dir).select("msg_id", "received_at", "value"), cutoff))


def parse_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_sales(feed(spark, data_dir).select("msg_id", "value"))


def parse_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_listings(feed(spark, data_dir).select("msg_id", "value"))


def material_sales_count(spark: SparkSession, data_dir: str, material: str = "Cobalt", cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return ops.material_sales_count(history_sales(spark, data_dir, cutoff), material)


def item_sales_counts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return ops.item_sales_counts(history_sales(spark, data_dir, cutoff))


def item_revenue(spark: SparkSession, data_dir: str, item: str = "Greatsword", cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return ops.item_revenue(history_sales(spark, data_dir, cutoff), item)


def price_baseline(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return ops.price_baseline(history_sales(spark, data_dir, cutoff))


def frozen_baseline(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """The history baseline computed once and written to the scratch area, so joins see its size."""
    return stage_table(ops.price_baseline(history_sales(spark, data_dir, cutoff)), "baseline")


def below_baseline(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    listings = ops.parse_listings(ops.live(feed(spark, data_dir).select("msg_id", "received_at", "value"), cutoff))
    return ops.below_baseline(listings, frozen_baseline(spark, data_dir, cutoff))


def bargain_summary(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    return ops.bargain_summary(below_baseline(spark, data_dir, cutoff))


def unparsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unparsed(feed(spark, data_dir).select("msg_id", "feed", "received_at", "value"))


def item_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_price_profile(ops.parse_sales(feed(spark, data_dir).select("value"), keep=()))


def approx_item_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.item_price_quantiles(ops.parse_sales(feed(spark, data_dir).select("value"), keep=()))
