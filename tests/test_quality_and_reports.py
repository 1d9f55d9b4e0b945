"""Profiling, report and exploration jobs against brute-force pandas computations."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow.operators import explore, reports
from retailflow.operators import quality as checks
from retailflow.plans import gold, quality
from retailflow.plans import reports as report_jobs
from retailflow.plans.silver import silver


def landed(d):
    return pd.read_parquet(os.path.join(d, "pos_transactions.parquet"))


def test_null_counts_raw_layer(spark, odd):
    got = {r["column_name"]: r["null_count"] for r in quality.null_counts(spark, odd).collect() if r["layer"] == "raw"}
    assert got == {c: int(v) for c, v in landed(odd).isna().sum().items()}


def test_value_counts_include_null(spark, sf001):
    got = {(r["column_name"], r["value"]): r["row_count"] for r in quality.value_counts(spark, sf001).collect()}
    df = landed(sf001)
    for col in ["category", "payment_method", "location", "discount_applied"]:
        expected = df[col].value_counts(dropna=False)
        for value, n in expected.items():
            key = (col, None if value is None or (isinstance(value, float) and math.isnan(value)) else value)
            assert got[key] == n


def test_duplicate_row_count(spark, odd):
    df = landed(odd)
    r = quality.duplicate_row_count(spark, odd).first()
    business = df.columns[:11]
    assert r["total_rows"] == len(df)
    assert r["duplicate_rows_all"] == int(df.duplicated(keep="first").sum())
    assert r["duplicate_rows_business"] == int(df[business].duplicated(keep="first").sum())


def test_describe_numeric_quartiles(spark, sf001):
    s = silver(spark, sf001).toPandas()
    got = {r["column_name"]: r for r in quality.describe_numeric(spark, sf001).collect()}
    for col in ["price_per_unit", "quantity", "total_spent"]:
        x = s[col].astype(float).to_numpy()
        r = got[col]
        assert r["count"] == len(x)
        assert r["mean"] == pytest.approx(x.mean())
        assert r["stddev"] == pytest.approx(x.std(ddof=1))
        for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert r[name] == pytest.approx(np.quantile(x, q))


def test_describe_categorical_top_value(spark, sf001):
    s = silver(spark, sf001).toPandas()
    for r in quality.describe_categorical(spark, sf001).collect():
        col = s[r["column_name"]].dropna()
        counts = col.value_counts()
        best = counts.max()
        top = sorted(v for v, n in counts.items() if n == best)[0]
        assert (r["count"], r["distinct_values"], r["top"], r["freq"]) == (len(col), col.nunique(), top, best)


def test_unparsed_dates_are_exactly_the_dropped_dates(spark, odd):
    rows = quality.unparsed_dates(spark, odd).collect()
    cov = quality.date_coverage(spark, odd).first()
    assert sum(r["row_count"] for r in rows) == cov["unparsed_rows"]


def test_text_samples_first_five(spark, sf001):
    df = landed(sf001)
    got = {}
    for r in quality.text_value_samples(spark, sf001).collect():
        got.setdefault(r["column_name"], {})[r["position"]] = r["value"]
    for col in ["category", "payment_method", "location", "discount_applied"]:
        firsts = df.dropna(subset=[col]).groupby(col)["transaction_id"].min().reset_index()
        firsts = firsts.sort_values(["transaction_id", col])[col].tolist()[:5]
        assert [got[col][i] for i in sorted(got[col])] == firsts


def test_top_products_and_customers(spark, sf001):
    pp = gold.product_performance(spark, sf001).toPandas().dropna(subset=["item"])
    top = report_jobs.top_products(spark, sf001).toPandas()
    by_rev = pp.sort_values(["total_revenue", "item", "category"], ascending=[False, True, True]).head(10)
    assert top[top.measure == "revenue"].sort_values("rank")["item"].tolist() == by_rev["item"].tolist()
    ca = gold.customer_analysis(spark, sf001).toPandas().dropna(subset=["customer_id"])
    tc = report_jobs.top_customers(spark, sf001).toPandas()
    best = ca.sort_values(["total_revenue", "customer_id"], ascending=[False, True]).head(10)
    assert tc.sort_values("rank")["customer_id"].tolist() == best["customer_id"].tolist()


def test_spend_bands_cover_every_customer(spark, sf001):
    bands = report_jobs.spend_distribution(spark, sf001).toPandas().sort_values("band")
    ca = gold.customer_analysis(spark, sf001).toPandas().dropna(subset=["customer_id"])
    assert bands["band"].tolist() == list(range(1, 11))
    assert bands["customers"].sum() == len(ca)
    x = ca["total_revenue"].to_numpy()
    lo, hi = x.min(), x.max()
    w = (hi - lo) / 10
    expected = [int(((x >= lo + (b - 1) * w) & ((x < lo + b * w) | ((b == 10) & (x <= hi)))).sum()) for b in range(1, 11)]
    assert bands["customers"].tolist() == expected


def test_histogram_bins_and_single_value(spark):
    one = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    h = reports.equal_width_histogram(one, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 0, 0, 0]
    many = spark.createDataFrame([(float(i),) for i in range(11)], "v double")
    h = reports.equal_width_histogram(many, "v", 5).orderBy("bin").collect()
    assert [r["count"] for r in h] == [2, 2, 2, 2, 3]


def test_correlations_pairwise_and_symmetric(spark, sf001):
    feats = gold.ml_features(spark, sf001).toPandas()
    got = {(r["column_a"], r["column_b"]): r["correlation"] for r in report_jobs.feature_correlations(spark, sf001).collect()}
    assert len(got) == 100
    for a in explore.CORRELATION_COLUMNS:
        for b in explore.CORRELATION_COLUMNS:
            xa, xb = feats[a].astype(float).to_numpy(), feats[b].astype(float).to_numpy()
            both = ~np.isnan(xa) & ~np.isnan(xb)
            xa, xb = xa[both], xb[both]
            if len(xa) < 2 or xa.std() == 0 or xb.std() == 0:
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(np.corrcoef(xa, xb)[0, 1], abs=1e-9)
            assert got[(a, b)] == got[(b, a)]


def test_box_stats_and_outliers(spark, sf001):
    feats = gold.ml_features(spark, sf001).toPandas()
    rows = {r["group_name"]: r for r in report_jobs.revenue_box_stats(spark, sf001).collect()}
    x = feats["daily_revenue"].to_numpy()
    q1, q3 = np.quantile(x, 0.25), np.quantile(x, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    r = rows["all"]
    assert r["lower_whisker"] == x[x >= lo].min() and r["upper_whisker"] == x[x <= hi].max()
    assert r["outliers"] == int(((x < lo) | (x > hi)).sum())
    outliers = report_jobs.revenue_outliers(spark, sf001).count()
    assert outliers == int(((x < lo) | (x > hi)).sum())


def test_month_profile_flags_once(spark, sf001):
    rows = report_jobs.month_profile(spark, sf001).collect()
    assert sum(r["is_best"] for r in rows) == 1 and sum(r["is_slowest"] for r in rows) == 1


def test_dimension_shares_sum_to_one(spark, sf001):
    df = report_jobs.dimension_share(spark, sf001).toPandas()
    for _, g in df.groupby("dimension"):
        assert g["revenue_share"].sum() == pytest.approx(1.0)
        assert g["order_share"].sum() == pytest.approx(1.0)


def test_approximations_within_bounds(spark, sf01):
    exact = {r["date"]: r["unique_customers"] for r in gold.daily_sales_summary(spark, sf01).collect()}
    approx = {r["date"]: r["approx_customers"] for r in report_jobs.approx_daily_customers(spark, sf01).collect()}
    errs = [abs(approx[d] - n) / n for d, n in exact.items() if n]
    assert max(errs) <= 0.10 and sum(errs) / len(errs) <= 0.05
    s = silver(spark, sf01).select("total_spent").toPandas()["total_spent"].sort_values().to_numpy()
    n = len(s)
    for r in report_jobs.approx_spend_quantiles(spark, sf01).collect():
        target = math.ceil(r["quantile"] * n)
        ranks = np.nonzero(s == r["value"])[0] + 1
        assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n


def test_item_reach_within_bounds(spark, sf01):
    rows = silver(spark, sf01).select("item", "customer_id").toPandas()
    named = rows[rows["item"].notna()]
    exact = named.groupby("item")["customer_id"].nunique()
    counts = named.groupby("item").size()
    got = {r["item"]: r for r in report_jobs.approx_item_reach(spark, sf01).collect()}
    assert set(got) == set(exact.index)
    errs = []
    for item, n in exact.items():
        assert got[item]["rows"] == counts[item]
        if n:
            errs.append(abs(got[item]["approx_customers"] - n) / n)
    assert max(errs) <= 0.10 and sum(errs) / len(errs) <= 0.05


def test_gold_row_counts_equal_mart_sizes(spark, odd):
    got = {r["table_name"]: r["row_count"] for r in gold.gold_row_counts(spark, odd).collect()}
    s = silver(spark, odd)
    from retailflow.operators.marts import MART_BUILDERS

    assert got == {name: build(s).count() for name, build in MART_BUILDERS.items()}


def test_exact_quantiles_match_numpy(spark):
    """Both the distributed selection (no column counts as small) and the single-map path."""
    from retailflow.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 2.5), [None] * 20])
    df = spark.createDataFrame([(None if v is None else float(v), float(i % 7)) for i, v in enumerate(vals)], "a double, b double")
    got = {(r["column_name"], r["p"]): r["value"] for r in exact_quantiles(df, ["a", "b"], [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]).collect()}
    a = np.array([v for v in vals if v is not None], dtype=float)
    b = np.array([float(i % 7) for i in range(len(vals))])
    for p in [0.0, 0.1, 0.25, 0.5, 0.99, 1.0]:
        assert got[("a", p)] == pytest.approx(np.quantile(a, p), abs=1e-12)
        assert got[("b", p)] == pytest.approx(np.quantile(b, p), abs=1e-12)


def _rows_without(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda row: tuple(str(v) for v in row))


def test_keyed_profiles_equal_each_series_alone(spark, odd):
    from retailflow.operators import explore
    from retailflow.plans.gold import category_daily_features

    feats = category_daily_features(spark, odd).checkpoint(eager=True)
    series = [r["category"] for r in feats.select("category").distinct().collect()]
    assert None in series
    keyed = {
        "stats": explore.revenue_stats(feats, keys=["category"]),
        "weekday": explore.weekday_profile(feats, keys=["category"]),
        "weekend": explore.weekend_lift(feats, keys=["category"]),
        "month": explore.month_profile(feats, keys=["category"]),
        "outliers": explore.iqr_outliers(feats, keys=["category"]),
    }
    alone = {
        "stats": explore.revenue_stats,
        "weekday": explore.weekday_profile,
        "weekend": explore.weekend_lift,
        "month": explore.month_profile,
        "outliers": explore.iqr_outliers,
    }
    for name in keyed:
        for cat in series:
            own = F.col("category").isNull() if cat is None else (F.col("category") == cat)
            got = keyed[name].where(own)
            expected = alone[name](feats.where(own))
            assert _rows_without(got, ["category"]) == _rows_without(expected, ["category"]), (name, cat)


def test_duplicates_are_found_from_digests_of_exact_values(spark):
    rows = [("a", None, 1), ("a", None, 1), (None, "a", 1), ("a", "", 1), ("a1:b", "c", 1), ("a", "1:bc", 1), ("a", "-", 1), ("A", None, 1)]
    df = spark.createDataFrame(rows, "x string, y string, n bigint")
    assert checks.duplicate_rows(df, df.columns).first().duplicates == 1
    assert checks.duplicate_rows(df, ["x"]).first().duplicates == 4
    assert df.select(checks.row_digest(df.columns).alias("d")).where("length(d) = 32").distinct().count() == 7


@pytest.mark.parametrize("head", [1, 4, 1000])
def test_first_values_come_without_a_table_of_all_values(spark, monkeypatch, head):
    # Made-up values: b and c share their first place, and d has none.
    rows = spark.createDataFrame([("3", "b", "x"), ("3", "c", None), ("1", "a", "x"), ("2", "a", "x"), (None, "d", "x"), ("4", "e", "y")], "k string, v string, w string")
    monkeypatch.setattr(checks, "HEAD_ROWS", head, raising=False)
    got = checks.first_distinct_values(rows, ["v", "w"], "k", 4)
    assert sorted(map(tuple, got.collect())) == [("v", 1, "a"), ("v", 2, "b"), ("v", 3, "c"), ("v", 4, "e"), ("w", 1, "x"), ("w", 2, "y")]
    plan = got._jdf.queryExecution().toString()
    assert "Window" not in plan and "Aggregate" not in plan
