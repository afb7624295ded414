"""Entity-table queries over the ``creatures`` table of a data folder.

The table holds every field as text, exactly as a headered CSV reads; ``typed_creatures`` applies
the same casts as the CSV load job, so these queries see the job's typed table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.operators import tabular as ops
from loomkit.operators.skyline import unbeaten
from loomkit.sources.tables import read_table

CREATURES = "creatures"
PRODUCT = "against_water_ground"


def typed_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.type_creatures(read_table(spark, data_dir, CREATURES))


def with_product(spark: SparkSession, data_dir: str, a: str = "against_water", b: str = "against_ground") -> DataFrame:
    return ops.derive_product(typed_creatures(spark, data_dir), a, b, PRODUCT)


BASE_STATS = ("hp", "attack", "defense", "sp_attack", "sp_defense", "speed")


def unbeaten_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatures that no other one beats in all base stats; copies of an entry count once."""
    creatures = typed_creatures(spark, data_dir).select("entry_id", "name", "type_1", *BASE_STATS)
    return unbeaten(creatures.dropDuplicates(["entry_id"]), BASE_STATS)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.describe_columns(typed_creatures(spark, data_dir))


def nonnull_count_by_group(spark: SparkSession, data_dir: str, key: str = "type_1", column: str = "type_2") -> DataFrame:
    return ops.nonnull_count_by_group(typed_creatures(spark, data_dir).select(key, column), key, column)


def filtered_value_counts(
    spark: SparkSession, data_dir: str, type_1: str = "Water", column: str = "type_2"
) -> DataFrame:
    df = typed_creatures(spark, data_dir).select("type_1", column)
    return ops.filtered_value_counts(df, F.col("type_1") == F.lit(type_1), column)


def filter_project(
    spark: SparkSession,
    data_dir: str,
    values: Mapping[str, object] | None = None,
    columns: Sequence[str] = ("entry_id", "name"),
) -> DataFrame:
    values = values if values is not None else {"type_1": "Water", "type_2": "Ground"}
    return ops.filter_project(typed_creatures(spark, data_dir), values, columns)


def derive_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_product(spark, data_dir).select("entry_id", "name", PRODUCT)


def classify_threshold(spark: SparkSession, data_dir: str, pivot: float = 1.0) -> DataFrame:
    return ops.classify_threshold(with_product(spark, data_dir), PRODUCT, pivot, keep=("entry_id",))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.value_histogram(with_product(spark, data_dir).select(PRODUCT), PRODUCT)


def class_counts(spark: SparkSession, data_dir: str, pivot: float = 1.0) -> DataFrame:
    return ops.class_counts(ops.classify_threshold(with_product(spark, data_dir), PRODUCT, pivot))


def dual_type_matchups(spark: SparkSession, data_dir: str, pivot: float = 1.0) -> DataFrame:
    return ops.type_matchups(typed_creatures(spark, data_dir), pivot=pivot)


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    columns = ("entry_id", "name", "type_1", "type_2", "total_points")
    return ops.first_rows(typed_creatures(spark, data_dir), n, ["entry_id"], columns)


def approx_stat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stat_percentiles(typed_creatures(spark, data_dir), ops.BASE_STATS)


# A question asked of both registered views, after the creature view was replaced by a derivative
# that carries the damage product.
VIEW_SUMMARY_SQL = """
SELECT 'creatures' AS view_name, type_1 AS grp, COUNT(*) AS n_rows,
       SUM(CASE WHEN against_water_ground > 1.0 THEN 1 ELSE 0 END) AS n_flagged
FROM creatures GROUP BY type_1
UNION ALL
SELECT 'trade_messages' AS view_name, feed AS grp, COUNT(*) AS n_rows,
       SUM(CASE WHEN value LIKE '% was sold for %' THEN 1 ELSE 0 END) AS n_flagged
FROM trade_messages GROUP BY feed
"""


def sql_over_views(spark: SparkSession, data_dir: str, sql: str = VIEW_SUMMARY_SQL) -> DataFrame:
    """Register the typed creatures and the raw feed as views, derive the creature view in place,
    and answer ``sql`` over them."""
    views = {
        "creatures": typed_creatures(spark, data_dir),
        "trade_messages": read_table(spark, data_dir, "trade_messages"),
    }
    ops.register_views(spark, views, cache=("creatures",))
    ops.replace_view(spark, "creatures", lambda v: ops.derive_product(v, "against_water", "against_ground", PRODUCT))
    return spark.sql(sql)
