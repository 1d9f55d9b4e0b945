"""Forecasting: split, scaling, metrics and the recursive forecast, against laws and numpy."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from retailflow.models import features as feat
from retailflow.models import training as tr
from retailflow.plans import forecasting


@pytest.fixture(scope="module")
def run(spark, sf001):
    return forecasting.training_run(spark, sf001)


def cases_pd(run):
    return run.cases.orderBy("date").toPandas()


def test_split_is_chronological(run):
    df = cases_pd(run)
    n = len(df)
    assert (df["split"] == "train").sum() == math.floor(0.8 * n)
    assert df[df.split == "train"]["date"].max() < df[df.split == "test"]["date"].min()
    assert not df.isna().any().any()


def test_scaled_features_use_population_deviation(spark, sf001, run):
    df = cases_pd(run)
    train = df[df.split == "train"]
    got = {(r["date"], r["feature"]): r["scaled_value"] for r in forecasting.scaled_features(spark, sf001).collect()}
    for f in feat.FEATURES:
        m, s = train[f].astype(float).mean(), train[f].astype(float).std(ddof=0)
        for _, row in df.head(5).iterrows():
            expected = (row[f] - m) / s if s else row[f] - m
            assert got[(row["date"], f)] == pytest.approx(expected, abs=1e-9)


def test_naive_metrics(spark, sf001, run):
    test = cases_pd(run).query("split == 'test'")
    e = test["lag_1"].to_numpy() - test["daily_revenue"].to_numpy()
    y = test["daily_revenue"].to_numpy()
    r = forecasting.naive_forecast_metrics(spark, sf001).first()
    assert r["test_rows"] == len(test)
    assert r["mae"] == pytest.approx(np.abs(e).mean())
    assert r["rmse"] == pytest.approx(math.sqrt((e ** 2).mean()))
    assert r["r2"] == pytest.approx(1 - (e ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_linear_predictions_match_minimum_norm_least_squares(spark, sf001, run):
    df = cases_pd(run)
    train, test = df[df.split == "train"], df[df.split == "test"]
    X = train[feat.FEATURES].astype(float).to_numpy()
    mu, sd = X.mean(axis=0), X.std(axis=0)
    sd[sd == 0] = 1.0
    Z = (X - mu) / sd
    y = train["daily_revenue"].to_numpy()
    zc, yc = Z - Z.mean(axis=0), y - y.mean()
    beta = np.linalg.pinv(zc) @ yc
    b0 = y.mean() - Z.mean(axis=0) @ beta
    expected = ((test[feat.FEATURES].astype(float).to_numpy() - mu) / sd) @ beta + b0
    got = forecasting.linear_regression_forecast(spark, sf001).orderBy("date").toPandas()
    scale = np.abs(test["daily_revenue"]).mean()
    assert np.max(np.abs(got["prediction"].to_numpy() - expected)) <= 1e-9 * scale
    coefficients = {r["feature"]: r["coefficient"] for r in forecasting.linear_coefficients(spark, sf001).collect()}
    assert len(coefficients) == len(feat.FEATURES)
    for f, b in zip(feat.FEATURES, beta):
        assert coefficients[f] == pytest.approx(b, rel=1e-8, abs=1e-8 * np.abs(beta).max())


def test_linear_fit_splits_collinear_features_evenly(spark):
    # Made-up rows: c is an exact copy of a, so only a + c is determined; the minimum-norm
    # answer splits the weight equally, and b carries its own.
    rows = [(float(i), float(i % 3), float(i), 2.0 * i + 3.0 * (i % 3) + 1.0) for i in range(12)]
    df = spark.createDataFrame(rows, "a double, b double, c double, daily_revenue double")
    intercept, (wa, wb, wc) = tr.linear_terms(df, ["a", "b", "c"])
    assert wa == pytest.approx(1.0) and wc == pytest.approx(1.0) and wb == pytest.approx(3.0)
    assert intercept == pytest.approx(1.0)


def test_forest_predictions_within_training_range(spark, sf001, run):
    y = cases_pd(run).query("split == 'train'")["daily_revenue"]
    p = forecasting.random_forest_forecast(spark, sf001).toPandas()["prediction"]
    assert p.min() >= y.min() - 1e-9 and p.max() <= y.max() + 1e-9


def test_comparison_choice_and_reload(spark, sf001):
    comp = {r["model"]: r for r in forecasting.model_comparison(spark, sf001).collect()}
    assert set(comp) == set(tr.MODEL_ORDER)
    best = forecasting.best_model(spark, sf001).first()
    candidates = sorted(tr.CANDIDATES, key=lambda m: (comp[m]["rmse"], tr.CANDIDATES.index(m)))
    assert best["model"] == candidates[0]
    check = forecasting.saved_model_check(spark, sf001).first()
    assert check["all_match"] and check["model"] == best["model"]
    verdicts = forecasting.model_verdicts(spark, sf001).collect()
    for v in verdicts:
        lower_better = v["metric"] != "r2"
        expect = v["challenger_value"] < v["baseline_value"] if lower_better else v["challenger_value"] > v["baseline_value"]
        assert v["better"] == expect


def test_importances_sum_to_one(spark, sf001):
    df = forecasting.feature_importances(spark, sf001).toPandas()
    for _, g in df.groupby("model"):
        assert g["importance"].min() >= 0
        assert g["importance"].sum() == pytest.approx(1.0)


def _echo_model(col):
    return PipelineModel(stages=[SQLTransformer(statement=f"SELECT *, CAST({col} AS DOUBLE) AS prediction FROM __THIS__")])


def test_forecast_summary_laws(spark, sf001):
    s = forecasting.forecast_summary(spark, sf001).first()
    assert s["mean_30"] == pytest.approx(s["total_30"] / 30)
    assert s["mean_7"] == pytest.approx(s["total_7"] / 7)
    assert s["min_30"] <= s["mean_30"] <= s["max_30"]


def test_training_summary_describes_the_chosen_model(spark, sf001, run):
    row = forecasting.forecast_model_training(spark, sf001).first()
    best = forecasting.best_model(spark, sf001).first()
    assert row["model_used"] == best["model"]
    df = cases_pd(run)
    train, test = df[df.split == "train"], df[df.split == "test"]
    assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
    assert (row["train_start"], row["train_end"]) == (train["date"].min(), train["date"].max())
    assert (row["test_start"], row["test_end"]) == (test["date"].min(), test["date"].max())
    # Unrounded scores: within rounding distance of the comparison table's values.
    assert abs(row["rmse"] - best["rmse"]) <= 0.005 + 1e-9 and abs(row["mae"] - best["mae"]) <= 0.005 + 1e-9
    assert abs(row["r2"] - best["r2"]) <= 0.00005 + 1e-12


def test_error_reports_follow_from_the_predictions(spark, sf001, run):
    test = cases_pd(run).query("split == 'test'").set_index("date")
    residuals = forecasting.prediction_residuals(spark, sf001).toPandas()
    assert len(residuals) == len(tr.MODEL_ORDER) * len(test)
    assert np.allclose(residuals["residual"], residuals["predicted"] - residuals["actual"], atol=0.0051)
    naive = residuals[residuals["model"] == tr.NAIVE].set_index("date")
    assert np.allclose(naive["actual"], test["daily_revenue"].reindex(naive.index))
    assert np.allclose(naive["predicted"], test["lag_1"].reindex(naive.index), atol=0.0051)

    comparison = forecasting.model_comparison(spark, sf001).toPandas().set_index("model")
    error = forecasting.relative_error(spark, sf001).first()
    assert error["mean_daily_revenue"] == pytest.approx(cases_pd(run)["daily_revenue"].mean())
    assert error["best_mae"] == comparison.loc[error["model"], "mae"]
    assert error["error_pct"] == pytest.approx(100 * error["best_mae"] / error["mean_daily_revenue"])
    assert error["band"] == ("production_ready" if error["error_pct"] < 10 else "useful" if error["error_pct"] < 20 else "needs_improvement")

    fit = forecasting.overfit_check(spark, sf001).first()
    chosen = residuals[residuals["model"] == fit["model"]]
    spread = ((chosen["actual"] - chosen["actual"].mean()) ** 2).sum()
    assert fit["test_r2"] == pytest.approx(1 - (chosen["residual"] ** 2).sum() / spread, abs=1e-3)
    assert fit["gap"] == pytest.approx(fit["train_r2"] - fit["test_r2"])
    assert fit["verdict"] == ("small" if fit["gap"] < 0.1 else "moderate" if fit["gap"] < 0.2 else "large")


def test_forecast_reports_show_the_same_forecast(spark, sf001, run):
    ahead = forecasting.recursive_forecast(spark, sf001).toPandas().set_index("date")["prediction"]
    table = forecasting.forecast_table(spark, sf001).toPandas().set_index("date")
    assert np.allclose(table["predicted_revenue"], ahead.reindex(table.index), atol=0.0051)
    assert all(date.strftime("%A") == name for date, name in table["day_name"].items())
    chart = forecasting.history_with_forecast(spark, sf001).toPandas()
    actual = run.features.orderBy(F.col("date").desc()).limit(60).toPandas().set_index("date")["daily_revenue"]
    for kind, expected in (("actual", actual), ("forecast", ahead)):
        part = chart[chart["kind"] == kind].set_index("date")["value"]
        assert len(part) == len(expected) and np.allclose(part, expected.reindex(part.index))
    published = forecasting.forecast_publish(spark, sf001).toPandas().set_index("transaction_date")
    assert np.allclose(published["predicted_daily_revenue"], ahead.reindex(published.index), atol=0.0051)
    assert published["prediction_created_at"].nunique() == 1


def test_backtest_scores_unseen_days_and_reports_short_series(spark, monkeypatch):
    # Made-up series: a has 40 days of history, b too few, c only held-out days.
    import datetime as dt

    rows = [(name, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i % 9)) for name, n in (("a", 70), ("b", 34), ("c", 3)) for i in range(n)]
    table = spark.createDataFrame(rows, "category string, date date, daily_revenue double")
    table = table.withColumns({f: F.lit(1.0) for f in feat.UNKNOWN_FUTURE_FEATURES})
    monkeypatch.setattr(tr, "fit_boosting", lambda train, features: _echo_model("lag_1"))
    got = forecasting.series_backtest(table, ["category"]).collect()
    error = np.array([i % 9 for i in range(40, 70)]) - 39 % 9
    assert [(r["category"], r["days_compared"]) for r in got] == [("a", 30)]
    assert got[0]["mae"] == got[0]["naive_mae"] == pytest.approx(np.abs(error).mean())
    assert got[0]["rmse"] == got[0]["naive_rmse"] == pytest.approx(np.sqrt((error ** 2).mean()))
    short = {r["category"]: r["complete_cases"] for r in spark.table("gold.short_backtest_series").collect()}
    assert short == {"b": 4, "c": 0}
