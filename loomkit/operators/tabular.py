"""Entity-table operators: typing, profiling, grouped counts, a derived score and its classes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomkit.functions.casts import lenient_double, lenient_float, lenient_int

# Typed columns of the creature table: integer and float columns; every other column stays text.
CREATURE_INT_COLUMNS = (
    "dex_number", "generation", "type_number", "abilities_number", "hp", "attack", "defense",
    "sp_attack", "sp_defense", "speed", "catch_rate", "base_friendship", "base_experience",
    "egg_type_number", "egg_cycles",
)
DAMAGE_TYPES = (
    "normal", "fire", "water", "electric", "grass", "ice", "fight", "poison", "ground", "flying",
    "psychic", "bug", "rock", "ghost", "dragon", "dark", "steel", "fairy",
)
CREATURE_FLOAT_COLUMNS = ("height_m", "weight_kg", "percentage_male") + tuple(f"against_{t}" for t in DAMAGE_TYPES)
BASE_STATS = ("hp", "attack", "defense", "sp_attack", "sp_defense", "speed")


def creature_cast_spec() -> dict[str, str]:
    spec = {"entry_id": "bigint"}
    spec.update({c: "int" for c in CREATURE_INT_COLUMNS})
    spec.update({c: "float" for c in CREATURE_FLOAT_COLUMNS})
    return spec


def _lenient(column: Column, source: T.DataType, target: str) -> Column:
    if not isinstance(source, T.StringType):
        return column.try_cast(target)
    if target == "float":
        return lenient_float(column)
    if target == "double":
        return lenient_double(column)
    return lenient_int(column, target)


def cast_columns(df: DataFrame, spec: Mapping[str, str]) -> DataFrame:
    """Cast the named columns in place, in one projection; bad text becomes NULL, never an error."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [
        _lenient(F.col(c), types[c], spec[c]).alias(c) if c in spec else F.col(c) for c in df.columns
    ]
    return df.select(*cols)


def type_creatures(raw: DataFrame) -> DataFrame:
    """The typed creature table: integer and float columns cast, everything else unchanged."""
    return cast_columns(raw, creature_cast_spec())


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile every column: n, mean, sample stddev, min and max (as text), one row per column.

    Numeric columns use their values, and min and max are their extremes as shortest decimal
    text. Text columns average the values that read as numbers, and compare min and max as text
    by code point. All statistics skip NULLs; stddev is NULL for fewer than two values.

    Each row is unfolded into one small record per column (name, number, text, numeric order)
    and one grouped aggregate over the column name finishes the job, so the plan stays the same
    size whatever the width, and partial aggregates are combined before the shuffle.
    """
    cells = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        numeric = _is_numeric(f.dataType)
        num = c.cast("double") if numeric else lenient_double(c)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                num.alias("num"),
                c.cast("string").alias("txt"),
                (num if numeric else F.lit(None).cast("double")).alias("ord"),
            )
        )
    unfolded = df.select(F.inline(F.array(*cells)))
    profile = unfolded.groupBy("column_name").agg(
        F.count("txt").alias("n"),
        F.avg("num").alias("mean"),
        F.stddev_samp("num").alias("stddev"),
        F.min_by("txt", "ord").alias("_nmin"),
        F.max_by("txt", "ord").alias("_nmax"),
        F.min("txt").alias("_tmin"),
        F.max("txt").alias("_tmax"),
        F.count("ord").alias("_n_ord"),
    )
    is_num = F.col("_n_ord") > 0
    # Starting from the list of columns keeps those of an empty table.
    names = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name")) for i, f in enumerate(df.schema.fields)]
    listed = df.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*names)))
    return listed.join(profile, "column_name", "left").orderBy("position").select(
        "column_name",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        "mean",
        "stddev",
        F.when(is_num, F.col("_nmin")).otherwise(F.col("_tmin")).alias("min"),
        F.when(is_num, F.col("_nmax")).otherwise(F.col("_tmax")).alias("max"),
    )


def nonnull_count_by_group(df: DataFrame, key: str, column: str) -> DataFrame:
    """Per value of ``key`` (NULL included), the number of non-null ``column`` values, largest first."""
    counts = df.groupBy(key).agg(F.count(column).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(key))


def filtered_value_counts(df: DataFrame, predicate: Column, column: str) -> DataFrame:
    """Per value of ``column`` among rows matching ``predicate``: its non-null count.

    The NULL group stays, with count 0, because ``count(column)`` skips NULLs.
    """
    counts = df.where(predicate).groupBy(column).agg(F.count(column).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(column))


def equalities(values: Mapping[str, object]) -> Column:
    """Conjunction of exact equalities; a NULL never matches."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def filter_project(df: DataFrame, values: Mapping[str, object], columns: Sequence[str]) -> DataFrame:
    """Rows matching every equality in ``values``, projected to ``columns``."""
    return df.where(equalities(values)).select(*columns)


def derive_product(df: DataFrame, a: str, b: str, name: str | None = None) -> DataFrame:
    """Add ``a * b``; float times float stays float, and a NULL factor gives NULL."""
    return df.withColumn(name or f"{a}_{b.removeprefix('against_')}", F.col(a) * F.col(b))


def classify(value: Column, pivot: float = 1.0) -> Column:
    """'Strong' above the pivot, 'Weak' below, 'Normal' otherwise (NULL included)."""
    return F.when(value > F.lit(pivot), "Strong").when(value < F.lit(pivot), "Weak").otherwise("Normal")


def classify_threshold(df: DataFrame, column: str, pivot: float = 1.0, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, classify(F.col(column), pivot).alias("label"))


def value_histogram(df: DataFrame, column: str) -> DataFrame:
    """Per exact value (NULL included, with count 0), its number of occurrences, ascending."""
    counts = df.groupBy(column).agg(F.count(column).alias("n"))
    return counts.orderBy(F.asc_nulls_first(column))


def class_counts(labels: DataFrame, column: str = "label") -> DataFrame:
    return labels.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def type_matchups(df: DataFrame, types: Sequence[str] = DAMAGE_TYPES, pivot: float = 1.0) -> DataFrame:
    """Per unordered pair of types, how many rows are strong, normal and weak against it.

    A row's multipliers against both types are multiplied and classified as in ``classify``. Every
    pair is listed, also for an empty table.
    """
    pairs = list(combinations(sorted(types), 2))
    products = [
        F.struct(F.lit(a).alias("type_a"), F.lit(b).alias("type_b"), classify(F.col(f"against_{a}") * F.col(f"against_{b}"), pivot).alias("label"))
        for a, b in pairs
    ]
    counts = df.select(F.inline(F.array(*products))).groupBy("type_a", "type_b").agg(
        *[F.count_if(F.col("label") == label).alias(f"n_{label.lower()}") for label in ("Strong", "Normal", "Weak")]
    )
    names = [F.struct(F.lit(a).alias("type_a"), F.lit(b).alias("type_b")) for a, b in pairs]
    listed = df.sparkSession.range(1, numPartitions=1).select(F.inline(F.array(*names)))
    return listed.join(counts, ["type_a", "type_b"], "left").fillna(0)


def first_rows(df: DataFrame, n: int, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The ``n`` first rows under ``order`` (a bounded top-n, not a full sort)."""
    return df.select(*columns).orderBy(*order).limit(n)


def stat_percentiles(
    df: DataFrame,
    columns: Iterable[str],
    quantiles: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
    names: Sequence[str] = ("p25", "p50", "p75"),
) -> DataFrame:
    """Approximate quantiles of several columns in one pass, one row per column.

    ``percentile_approx`` keeps a mergeable summary per task, so the pass needs no shuffle of the
    values; each answer is an actual value whose rank is within ``m / accuracy`` of the exact one.
    """
    cols = list(columns)
    qs = F.array(*[F.lit(q) for q in quantiles])
    wide = df.agg(*[F.percentile_approx(c, qs, accuracy).alias(f"q{i}") for i, c in enumerate(cols)])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("stat"),
                *[F.get(F.col(f"q{i}"), j).alias(names[j]) for j in range(len(quantiles))],
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def register_views(
    spark: SparkSession, views: Mapping[str, DataFrame], cache: Iterable[str] = ()
) -> None:
    """Register DataFrames (batch or streaming) as temporary views, caching the named ones."""
    cached = set(cache)
    for name, df in views.items():
        if name in cached and not df.isStreaming:
            df = df.cache()
        df.createOrReplaceTempView(name)


def replace_view(spark: SparkSession, name: str, derive) -> DataFrame:
    """Replace view ``name`` by ``derive(view)``; the new view keeps its own resolved plan."""
    derived = derive(spark.table(name))
    derived.createOrReplaceTempView(name)
    return derived


def sql_over_views(
    spark: SparkSession, views: Mapping[str, DataFrame], sql: str, cache: Iterable[str] = ()
) -> DataFrame:
    """Register ``views`` and answer ``sql`` over them."""
    register_views(spark, views, cache)
    return spark.sql(sql)
