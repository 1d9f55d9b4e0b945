"""Forecasting jobs: split, scaling, the four forecasters, their comparison, the saved
best model and the 30-day recursive forecast.

Training input is the daily feature table (one row per present day), written
to the checkpoint folder once per run so that each learner's many passes read
a few kilobytes instead of re-deriving silver. Fitted models of one session
and data folder are kept in a small registry, so the reports that describe
one training run (comparison, residuals, verdicts, importances, forecasts)
share it rather than refitting 100-tree ensembles per report.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
import logging
import os
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.functions.numeric import round_half_even
from retailflow.models import features as feat
from retailflow.models import forecast as fc
from retailflow.models import training as tr
from retailflow.operators import marts
from retailflow.operators.reports import attach_global
from retailflow.plans.silver import landed_stamp, sales
from retailflow.schema import FEATURE_TABLE_COLUMNS
from retailflow.session import checkpoint_root, state_dir, work_dir
from retailflow.sources.tables import csv_sink, ensure_namespace, verify_load, write_table

log = logging.getLogger(__name__)

PRESETS = {
    # The parity preset: 18 features, rolling mean including the current day (to the cent).
    "full": (feat.FEATURES, (-6, 0), 2),
    # The leak-free preset: calendar and past revenue, plain mean of up to seven earlier days.
    "causal": (feat.CAUSAL_FEATURES, (-7, -1), None),
}


@dataclass
class TrainingRun:
    """One chronological split with the models fitted on its training rows."""

    features: DataFrame
    cases: DataFrame
    feature_names: list
    models: dict = field(default_factory=dict)
    saved_path: str = None
    forecast: DataFrame = None

    @property
    def train(self) -> DataFrame:
        return self.cases.where(F.col("split") == feat.TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.cases.where(F.col("split") == feat.TEST)

    def require_training_days(self) -> None:
        """Raises ValueError when the split leaves no training or no test day to fit and score on."""
        sizes = {r["split"]: r["n"] for r in self.cases.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        if not sizes.get(feat.TRAIN) or not sizes.get(feat.TEST):
            raise ValueError(f"too few complete feature days to train and test forecasters: {sizes or 'none'}")

    def fitted(self, name: str):
        if name not in self.models:
            if name != tr.NAIVE:
                self.require_training_days()
            if name == tr.NAIVE:
                self.models[name] = tr.naive_pipeline()
            else:
                self.models[name] = tr.FITTERS[name](self.train, self.feature_names)
        return self.models[name]

    def all_models(self) -> dict:
        """Every forecaster, fitting the missing candidates concurrently.

        The fits are independent Spark jobs over the same small cached table, so
        running them from separate driver threads lets the cluster work on all of
        them at once; training then takes as long as the slowest learner.
        """
        missing = [n for n in tr.CANDIDATES if n not in self.models]
        if missing:
            self.require_training_days()
        if len(missing) > 1:
            train = self.train
            with ThreadPoolExecutor(max_workers=len(missing)) as pool:
                fits = {n: pool.submit(tr.FITTERS[n], train, self.feature_names) for n in missing}
                for n, f in fits.items():
                    self.models[n] = f.result()
        return {name: self.fitted(name) for name in tr.MODEL_ORDER}


_RUNS: dict = {}


def split_cases(feature_table: DataFrame, keys=()) -> DataFrame:
    """Complete cases with their chronological split, written once to cut the lineage."""
    checkpoint_root(feature_table.sparkSession)
    return feat.time_split(feat.complete_cases(feature_table), 0.8, keys).checkpoint(eager=True)


def run_from_features(feature_table: DataFrame, preset: str = "full") -> TrainingRun:
    """A training run over a feature table: complete cases with their chronological split."""
    names = PRESETS[preset][0]
    return TrainingRun(features=feature_table, cases=split_cases(feature_table), feature_names=list(names))


def feature_table(spark: SparkSession, data_dir: str, preset: str = "full", keys=()) -> DataFrame:
    """The daily feature table of a preset (per series in keys)."""
    _, frame, places = PRESETS[preset]
    keys = list(keys)
    table = marts.ml_features(sales(spark, data_dir), keys=keys, rolling_frame=frame, rolling_places=places)
    return table.select(*keys, *FEATURE_TABLE_COLUMNS)


def training_run(spark: SparkSession, data_dir: str, preset: str = "full") -> TrainingRun:
    """The session's training run for a data folder, created on first use."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), preset, landed_stamp(spark, data_dir))
    if key not in _RUNS:
        _RUNS[key] = run_from_features(feature_table(spark, data_dir, preset).checkpoint(eager=True), preset)
    return _RUNS[key]


# Columns the forecasters read from the feature table.
REQUIRED_COLUMNS = ["date", "daily_revenue", "daily_order_count", "avg_order_value", "unique_customers",
                    "day_of_week", "weekend_flag", "month", "lag_1", "lag_7", "rolling_avg_7"]


# ---- split, scaling and single-model forecasts ------------------------------------------


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete feature days with their chronological train/test split."""
    return training_run(spark, data_dir).cases.select("date", "split")


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features z-scored with training means and population deviations, one row per (day, feature)."""
    run = training_run(spark, data_dir)
    return feat.scaled_long(run.cases, feat.scaling_stats(run.train, run.feature_names))


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of yesterday's revenue as the forecast."""
    run = training_run(spark, data_dir)
    m = tr.metrics(tr.scored({tr.NAIVE: run.fitted(tr.NAIVE)}, run.test))
    return m.select(F.col("rows").alias("test_rows"), "mae", "rmse", "r2")


def _test_predictions(spark, data_dir, name) -> DataFrame:
    run = training_run(spark, data_dir)
    return tr.predict(run.fitted(name), run.test).select("date", F.col(feat.TARGET).alias("actual"), "prediction")


def linear_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-day predictions of the least-squares model."""
    return _test_predictions(spark, data_dir, tr.LINEAR)


def random_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-day predictions of the regression forest."""
    return _test_predictions(spark, data_dir, tr.FOREST)


def gradient_boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-day predictions of the boosted trees."""
    return _test_predictions(spark, data_dir, tr.BOOSTING)


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and test day: actual, rounded prediction and residual."""
    run = training_run(spark, data_dir)
    s = tr.scored(run.all_models(), run.test)
    predicted = round_half_even("prediction", 2)
    return s.select("model", "date", "actual", predicted.alias("predicted"), round_half_even(predicted - F.col("actual"), 2).alias("residual"))


# ---- comparison and choice ------------------------------------------------------------


def comparison_of(run: TrainingRun) -> DataFrame:
    """Rounded test scores of the four forecasters of a run."""
    return tr.model_comparison(tr.metrics(tr.scored(run.all_models(), run.test)))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAE, RMSE and R-squared of the four forecasters, with an R-squared band."""
    return comparison_of(training_run(spark, data_dir))


def model_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each challenger beats its baseline, metric by metric."""
    return tr.model_verdicts(model_comparison(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate with the lowest rounded test RMSE (never the naive baseline)."""
    return tr.best_model(model_comparison(spark, data_dir))


def best_name(run: TrainingRun) -> str:
    """Name of the chosen candidate of a run."""
    return tr.best_model(comparison_of(run)).first()["model"]


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training against test R-squared of the chosen model, with a verdict on the gap."""
    run = training_run(spark, data_dir)
    name = best_name(run)
    s = tr.predict(run.fitted(name), run.cases, keep=("date", feat.TARGET, "split")).withColumnRenamed(feat.TARGET, "actual")
    m = tr.metrics(s, keys=("split",))
    row = m.agg(
        F.max(F.when(F.col("split") == feat.TRAIN, F.col("r2"))).alias("train_r2"),
        F.max(F.when(F.col("split") == feat.TEST, F.col("r2"))).alias("test_r2"),
    )
    gap = F.col("train_r2") - F.col("test_r2")
    return row.select(F.lit(name).alias("model"), "train_r2", "test_r2", gap.alias("gap"), tr.overfit_verdict(gap).alias("verdict"))


def relative_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chosen model's MAE as a percentage of mean daily revenue, banded."""
    run = training_run(spark, data_dir)
    best = tr.best_model(comparison_of(run)).select("model", F.col("mae").alias("best_mae"))
    mean = run.cases.agg(F.avg(feat.TARGET).alias("mean_daily_revenue"))
    pct = F.col("best_mae") / F.col("mean_daily_revenue") * 100
    return attach_global(best, mean).select("model", "mean_daily_revenue", "best_mae", pct.alias("error_pct"), tr.error_band(pct).alias("band"))


def _ranked(spark: SparkSession, rows, value_name: str, keys=()) -> DataFrame:
    cols = [*keys, "feature", value_name]
    types = {"model": "string", "feature": "string", value_name: "double"}
    df = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in cols))
    w = Window.partitionBy(*keys).orderBy(F.abs(F.col(value_name)).desc(), F.col("feature")) if keys else Window.orderBy(F.abs(F.col(value_name)).desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("bigint"))


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model coefficients in scaled units, largest absolute effect first."""
    run = training_run(spark, data_dir)
    run.require_training_days()
    return _ranked(spark, tr.linear_coefficients(run.train, run.feature_names), "coefficient")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-based importances of the forest and the boosted model."""
    run = training_run(spark, data_dir)
    rows = [(name, f, v) for name in (tr.FOREST, tr.BOOSTING) for f, v in tr.feature_importances(run.fitted(name), run.feature_names)]
    return _ranked(spark, rows, "importance", keys=("model",))


# ---- saving, reloading and training job ---------------------------------------------------


def save_best(run: TrainingRun, path: str) -> str:
    """Saves the chosen pipeline (scaling and feature order included) and, beside it,
    a one-row description with its name and features."""
    name = best_name(run)
    run.fitted(name).write().overwrite().save(path)
    spark = run.cases.sparkSession
    info = spark.createDataFrame([(name, list(run.feature_names))], "model_used string, features array<string>")
    info.coalesce(1).write.mode("overwrite").json(path + "_info")
    run.saved_path = path
    run.models["_saved_name"] = name
    return name


def saved_model_name(run: TrainingRun) -> str:
    """Name of the model saved for a run, if any."""
    return run.models.get("_saved_name")


def reload_check(run: TrainingRun, path: str) -> DataFrame:
    """Scores the test rows with the reloaded model and compares with the in-memory model."""
    name = saved_model_name(run)
    before = tr.predict(run.fitted(name), run.test, keep=("date",)).withColumnRenamed("prediction", "p0")
    after = tr.predict(PipelineModel.load(path), run.test, keep=("date",)).withColumnRenamed("prediction", "p1")
    d = F.abs(F.col("p1") - F.col("p0"))
    return before.join(after, "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_compared"),
        F.max(d).alias("max_abs_difference"),
        F.coalesce(F.bool_and(d <= F.lit(1e-6) + F.lit(1e-5) * F.abs(F.col("p0"))), F.lit(True)).alias("all_match"),
    ).select(F.lit(name).alias("model"), "*")


def ensure_saved(spark: SparkSession, run: TrainingRun) -> str:
    """Saves the chosen model of a run once and returns its path."""
    if run.saved_path is None:
        save_best(run, os.path.join(work_dir(spark, "models"), "best_model"))
    return run.saved_path


def saved_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reloads the saved model and checks it reproduces the test predictions."""
    run = training_run(spark, data_dir)
    return reload_check(run, ensure_saved(spark, run))


def train_and_save(spark: SparkSession, run: TrainingRun, output_dir: str, namespace: str = "gold") -> DataFrame:
    """Scores the naive baseline and the candidates, writes the comparison table, saves the
    chosen model with its scaling and feature order, and checks that it reloads."""
    comparison = comparison_of(run)
    ensure_namespace(spark, namespace)
    write_table(comparison, f"{namespace}.model_comparison", os.path.join(output_dir, "model_comparison"))
    save_best(run, os.path.join(output_dir, "best_model"))
    check = reload_check(run, run.saved_path).first()
    if not check["all_match"]:
        raise RuntimeError("the reloaded model does not reproduce the test predictions")
    name = saved_model_name(run)
    ranges = run.cases.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("start"), F.max("date").alias("end")
    )
    pick = lambda c, s: F.max(F.when(F.col("split") == s, F.col(c)))
    summary = ranges.agg(
        pick("n", feat.TRAIN).cast("bigint").alias("train_rows"),
        pick("n", feat.TEST).cast("bigint").alias("test_rows"),
        pick("start", feat.TRAIN).alias("train_start"),
        pick("end", feat.TRAIN).alias("train_end"),
        pick("start", feat.TEST).alias("test_start"),
        pick("end", feat.TEST).alias("test_end"),
    )
    # The chosen model's own test scores, unrounded (the comparison table holds rounded ones).
    chosen = tr.metrics(tr.scored({name: run.fitted(name)}, run.test)).select("mae", "rmse", "r2")
    return attach_global(summary, chosen).select(
        F.lit(name).alias("model_used"), "train_rows", "test_rows", "train_start", "train_end", "test_start", "test_end", "mae", "rmse", "r2"
    )


def forecast_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains and compares the forecasters, saves the chosen one and describes it."""
    run = training_run(spark, data_dir)
    return train_and_save(spark, run, work_dir(spark, "training"))


# ---- forecasting ahead --------------------------------------------------------------------


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 days after the last feature date, with their calendar features."""
    return fc.future_calendar(training_run(spark, data_dir).features)


def future_feature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical means used for the features unknown in the future."""
    means = fc.mean_fill(training_run(spark, data_dir).cases)
    return means.select(
        F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_value")) for f in feat.UNKNOWN_FUTURE_FEATURES]))
    )


def forecast_of(spark: SparkSession, run: TrainingRun) -> DataFrame:
    """The 30-day recursive forecast of a run's saved model.

    Computed once per run and written with a reliable checkpoint, so the table,
    summary, chart data and publication of one run share the same forecast.
    """
    if run.forecast is None:
        model = PipelineModel.load(ensure_saved(spark, run))
        state = fc.forecast_state(run.cases, run.features)
        run.forecast = fc.recursive_forecast(model, state).checkpoint(eager=True)
    return run.forecast


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days ahead one day at a time, feeding each prediction back as a lag."""
    return forecast_of(spark, training_run(spark, data_dir))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable forecast: date, weekday name and prediction to the cent."""
    return fc.forecast_table(recursive_forecast(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, means and extremes of the 30-day and first 7-day forecast."""
    return fc.forecast_summary(recursive_forecast(spark, data_dir))


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 60 actual days followed by the forecast days."""
    run = training_run(spark, data_dir)
    return fc.history_with_forecast(run.features, forecast_of(spark, run))


def start_time() -> str:
    """The current time as published forecasts carry it."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def publish(spark: SparkSession, run: TrainingRun, output_dir: str, created_at: str,
            namespace: str = "gold", table: str = "sales_predictions") -> DataFrame:
    """Replaces the published predictions table with the next 30 days and checks its size."""
    rows = forecast_of(spark, run).select(
        F.col("date").alias("transaction_date"),
        round_half_even("prediction", 2).alias("predicted_daily_revenue"),
        F.lit(saved_model_name(run)).alias("model_used"),
        F.lit(created_at).alias("prediction_created_at"),
    )
    ensure_namespace(spark, namespace)
    full = f"{namespace}.{table}"
    write_table(rows, full, os.path.join(output_dir, table))
    n = verify_load(spark, full)
    if n != fc.HORIZON:
        raise RuntimeError(f"{full} holds {n} rows, expected {fc.HORIZON}")
    return spark.table(full)


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the next 30 days of forecast, replacing the predictions table."""
    started = start_time()
    run = training_run(spark, data_dir)
    ensure_saved(spark, run)
    return publish(spark, run, work_dir(spark, "publish"), started)


# ---- the leak-free comparison and the per-category forecast ---------------------------------


def model_comparison_export(spark: SparkSession, data_dir: str, output_dir: str = None) -> DataFrame:
    """Writes the comparison of the forecasters as one CSV file, replacing the earlier one, and reads it back."""
    out = output_dir or state_dir(spark, "model-comparison", data_dir)
    comparison = model_comparison(spark, data_dir).select("model", "mae", "rmse", "r2")
    csv_sink(comparison.coalesce(1), out)
    return spark.read.schema(comparison.schema).option("header", True).csv(out)


def causal_forecast_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four forecasters retrained on leak-free features only, compared."""
    return comparison_of(training_run(spark, data_dir, "causal"))


def _category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of every named category, written once."""
    return feature_table(spark, data_dir, "full", ["category"]).where(F.col("category").isNotNull()).checkpoint(eager=True)


def pooled_forecast(table: DataFrame, keys, last_dates: DataFrame = None, short_table: str = "short_series") -> DataFrame:
    """One boosted model over all series of a feature table, then each series forecast 30 days ahead.

    A series continues after its own last date, or after its entry in last_dates (keys, last_date). Series with too
    few complete days are not forecast; the table short_table of the gold namespace lists all of them, including
    those that only last_dates names.
    """
    spark = table.sparkSession
    cases = split_cases(table, keys)
    train = cases.where(F.col("split") == feat.TRAIN)
    if not train.limit(1).count():
        raise ValueError("no series has a complete training day to fit on")
    model = tr.fit_boosting(train, feat.FEATURES)
    ensure_namespace(spark, "gold")
    series = table if last_dates is None else last_dates
    write_table(fc.short_series(series, cases, keys), f"gold.{short_table}", work_dir(spark, "short-series"))
    log.info("%d series are too short to forecast", verify_load(spark, f"gold.{short_table}"))
    state = fc.forecast_state(cases, table, keys)
    if last_dates is not None:
        state = state.drop("last_date").join(last_dates, keys)
    return fc.recursive_forecast(model, state, keys)


def category_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pooled boosted model over every category series, then each series forecast
    30 days past its own last date from its own history and means.

    Series with too few complete days are not forecast; the table gold.short_series lists all of them.
    """
    return pooled_forecast(_category_table(spark, data_dir), ["category"])


def series_backtest(table: DataFrame, keys) -> DataFrame:
    """Scores the pooled forecast of each series on its last 30 calendar days, which the model never sees.

    A forecast that repeats the last revenue before those days is scored beside it. The table
    gold.short_backtest_series lists the series whose history is too short to forecast.
    """
    cut = table.groupBy(*keys).agg(F.date_sub(F.max("date"), fc.HORIZON).alias("last_date"))
    dated = table.join(cut, keys)
    history = dated.where(F.col("date") <= F.col("last_date")).drop("last_date")
    held_out = dated.where(F.col("date") > F.col("last_date")).select(*keys, "date", F.col(feat.TARGET).cast("double").alias("actual"))
    last_known = history.groupBy(*keys).agg(F.max_by(F.col(feat.TARGET).cast("double"), "date").alias("repeated"))
    forecast = pooled_forecast(history, keys, cut, "short_backtest_series")
    error, naive = F.col("prediction") - F.col("actual"), F.col("repeated") - F.col("actual")
    return forecast.join(held_out, [*keys, "date"]).join(last_known, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days_compared"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(naive)).alias("naive_mae"), F.sqrt(F.avg(naive * naive)).alias("naive_rmse"))


def category_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the per-category forecast on the last 30 days of each category, against repeating the last revenue."""
    return series_backtest(_category_table(spark, data_dir), ["category"])
