"""Queries without reference SQL: estimates against exact answers, the table profile against
pandas, the CSV load job as a round trip, and SQL over registered views."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loomkit.operators import sales as sales_ops
from loomkit.operators import tabular as tab_ops
from loomkit.plans import jobs, sales, tabular, text


# ------------------------------------------------------------------------ text estimates


@pytest.fixture(scope="module")
def exact_pairs(spark, sf01):
    return {(r.w1, r.w2): r.n for r in text.cooccurrence_counts(spark, sf01).collect()}


def test_approx_pair_stats_close_to_exact(spark, sf01, exact_pairs):
    row = text.approx_pair_stats(spark, sf01).first()
    assert row.total == sum(exact_pairs.values())
    assert row.n_unique_est == pytest.approx(len(exact_pairs), rel=0.01)
    assert row.pct_unique_est == pytest.approx(100.0 * len(exact_pairs) / row.total, rel=0.01)


def test_approx_top_pairs_match_exact_leaders(spark, sf01, exact_pairs):
    k = 25
    got = text.approx_top_pairs(spark, sf01, k=k).collect()
    assert len(got) == k
    total = sum(exact_pairs.values())
    slack = 3.5 * total / 100_000
    for r in got:
        assert abs(r.n_est - exact_pairs[(r.w1, r.w2)]) <= slack
    # Every pair well clear of the k-th count must be reported.
    kth = sorted(exact_pairs.values(), reverse=True)[k - 1]
    reported = {(r.w1, r.w2) for r in got}
    for pair, n in exact_pairs.items():
        if n > kth + 2 * slack:
            assert pair in reported


# ------------------------------------------------------------------------ table estimates


def _rank_ok(values, answer, q, accuracy=10_000):
    """``answer`` is a value whose rank lies within ``n / accuracy`` (plus one) of ``q * n``."""
    values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    lo = np.searchsorted(values, answer, side="left")
    hi = np.searchsorted(values, answer, side="right")
    target = q * n
    slack = n / accuracy + 1
    return answer in values and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_stat_percentiles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    typed = tabular.typed_creatures(spark, path).toPandas()
    rows = {r.stat: r for r in tabular.approx_stat_percentiles(spark, path).collect()}
    assert list(rows) == list(tab_ops.BASE_STATS)
    for stat in tab_ops.BASE_STATS:
        values = typed[stat].dropna()
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            got = getattr(rows[stat], name)
            if len(values) == 0:
                assert got is None
            else:
                assert _rank_ok(values, got, q), (stat, name, got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_item_price_quantiles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    priced = sales_ops.parse_sales(sales.feed(spark, path), keep=()).where(F.col("price").isNotNull())
    exact = priced.toPandas().groupby(["material", "item"])["price"].apply(list).to_dict()
    got = {(r.material, r.item): r for r in sales.approx_item_price_quantiles(spark, path).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(values, getattr(got[key], name), q), (key, name)


# ------------------------------------------------------------------------ profile


def _profile_expected(pdf):
    out = []
    for name in pdf.columns:
        col = pdf[name]
        numeric = pd.api.types.is_numeric_dtype(col.dtype)
        nonnull = col.dropna()
        nums = pd.to_numeric(nonnull, errors="coerce").dropna() if not numeric else nonnull.astype(float)
        mean = float(nums.mean()) if len(nums) else None
        sd = float(nums.std(ddof=1)) if len(nums) > 1 else None
        if len(nonnull) == 0:
            lo = hi = None
        elif numeric:
            lo, hi = nonnull.min(), nonnull.max()
        else:
            lo, hi = min(nonnull), max(nonnull)
        out.append((name, len(nonnull), mean, sd, lo, hi, numeric))
    return out


def test_describe_columns_small_table(spark):
    # Made-up rows with NULLs, numbers stored as text and a text column that never reads as a number.
    df = spark.createDataFrame(
        [(1, "10", "b", 2.5), (2, None, "a", None), (3, "x", None, -1.0), (3, "7.5", "c", 4.0)],
        "k int, t string, s string, f double",
    )
    rows = [tuple(r) for r in tab_ops.describe_columns(df).collect()]
    assert [r[0] for r in rows] == ["k", "t", "s", "f"]
    k, t, s, f = rows
    assert k[1:] == (4, 2.25, pytest.approx(math.sqrt(0.9166666666666666)), "1", "3")
    assert t[1] == 3 and t[2] == pytest.approx(8.75) and t[4:] == ("10", "x")
    assert s == ("s", 3, None, None, "a", "c")
    assert f[1] == 3 and f[4:] == ("-1.0", "4.0")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_describe_table_against_pandas(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    typed = tabular.typed_creatures(spark, path)
    pdf = typed.toPandas()
    got = {r.column_name: r for r in tabular.describe_table(spark, path).collect()}
    assert list(got) == typed.columns
    for name, n, mean, sd, lo, hi, numeric in _profile_expected(pdf):
        r = got[name]
        assert r.n == n, name
        assert (r.mean is None) == (mean is None) and (mean is None or r.mean == pytest.approx(mean, rel=1e-9)), name
        assert (r.stddev is None) == (sd is None) and (sd is None or r.stddev == pytest.approx(sd, rel=1e-6)), name
        if numeric and lo is not None:
            assert float(r.min) == pytest.approx(float(lo)) and float(r.max) == pytest.approx(float(hi)), name
        else:
            assert (r.min, r.max) == (lo, hi), name


# ------------------------------------------------------------------------ CSV load job


def test_entity_csv_load_round_trip(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/odd/creatures.parquet")
    csv_dir = str(tmp_path / "csv")
    # The index column is written without a header name, as table tools write it.
    header = [("" if c == "entry_id" else c) for c in raw.columns]
    (tmp_path / "csv").mkdir()
    raw.toPandas().to_csv(f"{csv_dir}/part.csv", index=False, header=header)
    out = str(tmp_path / "typed")
    jobs.entity_csv_load_job(spark, csv_dir, out)
    loaded = spark.read.parquet(out)
    expected = tabular.typed_creatures(spark, f"{data_root}/odd")
    assert loaded.schema == expected.schema
    norm = lambda rows: Counter(tuple("" if v is None else v for v in r) for r in rows)
    assert norm(loaded.collect()) == norm(expected.collect())


# ------------------------------------------------------------------------ SQL over views


def test_sql_over_views(spark, sf01):
    got = {(r.view_name, r.grp): (r.n_rows, r.n_flagged) for r in tabular.sql_over_views(spark, sf01).collect()}
    product = tabular.with_product(spark, sf01).toPandas()
    for grp, frame in product.groupby("type_1", dropna=False):
        flagged = int((frame["against_water_ground"] > 1.0).sum())
        key = ("creatures", None if pd.isna(grp) else grp)
        assert got[key] == (len(frame), flagged)
    feed = sales.feed(spark, sf01).toPandas()
    for grp, frame in feed.groupby("feed"):
        flagged = int(frame["value"].str.contains(" was sold for ", regex=False).sum())
        assert got[("trade_messages", grp)] == (len(frame), flagged)
