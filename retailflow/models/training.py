"""Forecasters, their scores and the choice of the best one.

The tree ensembles are MLlib learners; the linear model is least squares solved
from normal equations that Spark aggregates. Every candidate is a PipelineModel
whose stages hold the feature order (and, for the linear model, the fitted
z-scores and coefficients), so a saved model scores a feature table directly.
Metrics are one grouped aggregation over the scored rows.
"""

from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.numeric import round_half_even
from retailflow.models.features import TARGET, scaled_name, scaler_stage, scaling_stats

NAIVE = "Naive (lag_1)"
LINEAR = "Linear Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
MODEL_ORDER = [NAIVE, LINEAR, FOREST, BOOSTING]
# Candidates for the chosen model, in tie-break order; the naive baseline never wins.
CANDIDATES = [LINEAR, FOREST, BOOSTING]

# Learner settings.
FOREST_SETTINGS = dict(numTrees=100, maxDepth=10, featureSubsetStrategy="all", seed=42)
BOOSTING_SETTINGS = dict(maxIter=100, stepSize=0.1, maxDepth=6, seed=42, lossType="squared")
# Directions of the centred cross-product matrix with an eigenvalue below this share of
# the largest carry no variance (exactly collinear features) and get no weight.
NULL_SPACE_TOLERANCE = 1e-10


def naive_pipeline() -> PipelineModel:
    """Yesterday's revenue as the forecast."""
    return PipelineModel(stages=[SQLTransformer(statement="SELECT *, CAST(lag_1 AS DOUBLE) AS prediction FROM __THIS__")])


def linear_terms(scaled_train: DataFrame, columns) -> tuple:
    """(intercept, coefficients) of the minimum-norm least-squares fit of the target on columns.

    Spark computes the column means, then the centred cross-product sums of every
    pair of columns and of each column with the target in one grouped
    aggregation over the rows exploded into (i, j, product) entries, so only
    k(k+1)/2 + k sums for k columns reach the driver. The k x k system is solved
    there by eigen-decomposition, leaving out directions without variance: when
    columns are exactly collinear this gives the coefficient vector of minimum
    Euclidean norm. The intercept is not penalised; it restores the means.
    """
    k = len(columns)
    x = [F.col(c).cast("double") for c in columns]
    y = F.col(TARGET).cast("double")
    means = scaled_train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(x)], F.avg(y).alias("my")).first()
    mx = np.array([means[f"m{i}"] for i in range(k)], dtype=float)
    my = float(means["my"])
    cx = [c - F.lit(float(m)) for c, m in zip(x, mx)]
    cy = y - F.lit(my)
    entries = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), (cx[i] * cx[j]).alias("v")) for i in range(k) for j in range(i, k)]
    entries += [F.struct(F.lit(i).alias("i"), F.lit(-1).alias("j"), (cx[i] * cy).alias("v")) for i in range(k)]
    sums = scaled_train.select(F.inline(F.array(*entries))).groupBy("i", "j").agg(F.sum("v").alias("s")).collect()
    gram, xty = np.zeros((k, k)), np.zeros(k)
    for r in sums:
        if r["j"] < 0:
            xty[r["i"]] = r["s"]
        else:
            gram[r["i"], r["j"]] = gram[r["j"], r["i"]] = r["s"]
    values, vectors = np.linalg.eigh(gram)
    keep = values > NULL_SPACE_TOLERANCE * max(values.max(), 0.0)
    inverse = (vectors[:, keep] / values[keep]) @ vectors[:, keep].T
    beta = inverse @ xty
    return my - float(mx @ beta), [float(b) for b in beta]


def linear_stage(intercept: float, coefficients, columns) -> SQLTransformer:
    """A saveable pipeline stage adding prediction = intercept + coefficients . columns."""
    terms = " + ".join(f"({c!r}) * `{name}`" for c, name in zip(coefficients, columns))
    return SQLTransformer(statement=f"SELECT *, ({intercept!r}) + {terms} AS prediction FROM __THIS__")


def fit_linear(train: DataFrame, features) -> PipelineModel:
    """Least squares on the z-scored features; scaling and formula are both pipeline stages."""
    scaler = scaler_stage(scaling_stats(train, features))
    columns = [scaled_name(f) for f in features]
    intercept, coefficients = linear_terms(scaler.transform(train), columns)
    return PipelineModel(stages=[scaler, linear_stage(intercept, coefficients, columns)])


def fit_forest(train: DataFrame, features) -> PipelineModel:
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestRegressor(featuresCol="features", labelCol=TARGET, **FOREST_SETTINGS),
        ]
    )
    return pipe.fit(train)


def fit_boosting(train: DataFrame, features) -> PipelineModel:
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol=TARGET, **BOOSTING_SETTINGS),
        ]
    )
    return pipe.fit(train)


FITTERS = {LINEAR: fit_linear, FOREST: fit_forest, BOOSTING: fit_boosting}


def predict(model: PipelineModel, rows: DataFrame, keep=("date", TARGET)) -> DataFrame:
    """(kept columns, prediction) for each row."""
    return model.transform(rows).select(*keep, F.col("prediction").cast("double").alias("prediction"))


def scored(models: dict, rows: DataFrame) -> DataFrame:
    """(model, date, actual, prediction) for every model and row."""
    parts = [
        predict(m, rows).select(F.lit(name).alias("model"), "date", F.col(TARGET).alias("actual"), "prediction")
        for name, m in models.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def metrics(scored_rows: DataFrame, keys=("model",)) -> DataFrame:
    """MAE, RMSE and R-squared (1 - SSE/SST about the evaluated rows' own mean) per group."""
    e = F.col("prediction") - F.col("actual")
    agg = scored_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop("actual") * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    return agg.withColumn("r2", r2).drop("_sse", "_sst")


def r2_band(r2) -> F.Column:
    return F.when(r2 > 0.85, F.lit("strong")).when(r2 > 0.70, F.lit("decent")).otherwise(F.lit("weak"))


def model_comparison(test_metrics: DataFrame) -> DataFrame:
    """Rounded MAE and RMSE (2 places) and R-squared (4 places), half to even, with a band."""
    order = F.create_map(*[x for i, m in enumerate(MODEL_ORDER) for x in (F.lit(m), F.lit(i))])
    r2 = round_half_even("r2", 4)
    return test_metrics.select(
        "model",
        round_half_even("mae", 2).alias("mae"),
        round_half_even("rmse", 2).alias("rmse"),
        r2.alias("r2"),
        r2_band(r2).alias("r2_band"),
        order[F.col("model")].alias("_order"),
    ).orderBy("_order").drop("_order")


def model_verdicts(comparison: DataFrame, pairs=((LINEAR, NAIVE), (FOREST, LINEAR))) -> DataFrame:
    """Whether each challenger strictly beats its baseline per metric (lower errors, higher R-squared)."""
    long = comparison.select(
        "model",
        F.inline(
            F.array(
                F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
                F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
            )
        ),
    )
    pair_rows = comparison.sparkSession.createDataFrame(list(pairs), "challenger string, baseline string")
    c = long.select(F.col("model").alias("challenger"), "metric", F.col("value").alias("challenger_value"))
    b = long.select(F.col("model").alias("baseline"), "metric", F.col("value").alias("baseline_value"))
    joined = pair_rows.join(c, "challenger").join(b, ["baseline", "metric"])
    cv, bv = F.col("challenger_value"), F.col("baseline_value")
    better = F.when(F.col("metric") == "r2", cv > bv).otherwise(cv < bv)
    return joined.select("challenger", "baseline", "metric", "challenger_value", "baseline_value", better.alias("better"))


def best_model(comparison: DataFrame) -> DataFrame:
    """The candidate with the smallest rounded RMSE (ties: linear, forest, boosting)."""
    order = F.create_map(*[x for i, m in enumerate(CANDIDATES) for x in (F.lit(m), F.lit(i))])
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), order[F.col("model")])
    return (
        comparison.where(F.col("model").isin(CANDIDATES))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("model", "mae", "rmse", "r2")
    )


def overfit_verdict(gap) -> F.Column:
    return F.when(gap < 0.10, F.lit("small")).when(gap < 0.20, F.lit("moderate")).otherwise(F.lit("large"))


def error_band(pct) -> F.Column:
    return F.when(pct < 10, F.lit("production_ready")).when(pct < 20, F.lit("useful")).otherwise(F.lit("needs_improvement"))


def linear_coefficients(train: DataFrame, features) -> list:
    """(feature, coefficient) pairs of the linear fit on train, in scaled units."""
    scaler = scaler_stage(scaling_stats(train, features))
    _, coefficients = linear_terms(scaler.transform(train), [scaled_name(f) for f in features])
    return list(zip(features, coefficients))


def feature_importances(model: PipelineModel, features) -> list:
    """(feature, importance) pairs of a fitted tree ensemble pipeline."""
    vec = model.stages[-1].featureImportances.toArray()
    return list(zip(features, [float(v) for v in vec]))
