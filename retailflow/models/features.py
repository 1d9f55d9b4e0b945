"""Model inputs: feature presets, complete cases, the chronological split and z-scores.

The feature table has one row per present day (per series), so windows here
run over calendar-bounded inputs. Only fitted statistics (means and
deviations of at most a few dozen features) ever reach the Spark driver.
"""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.schema import FEATURE_TABLE_COLUMNS

TARGET = "daily_revenue"

# The 18 model features: the feature table without date, daily_revenue,
# daily_quantity_sold and year, in table order.
FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in ("date", "daily_revenue", "daily_quantity_sold", "year")]

# Leak-free preset: calendar parts and past revenue only.
CAUSAL_FEATURES = ["month", "day", "day_of_week", "weekend_flag", "lag_1", "lag_7", "rolling_avg_7"]

# Features whose future values are unknown; forecasts fill them with historical means.
UNKNOWN_FUTURE_FEATURES = [
    "daily_order_count",
    "avg_order_value",
    "avg_price_per_unit",
    "unique_customers",
    "unique_items_sold",
    "unique_categories_sold",
    "online_order_ratio",
    "instore_order_ratio",
    "discount_yes_ratio",
    "discount_no_ratio",
    "discount_not_applicable_ratio",
]

TRAIN, TEST = "train", "test"


def complete_cases(features: DataFrame) -> DataFrame:
    """Feature rows without a null in any column (drops the days lacking lag_7)."""
    return features.dropna(how="any")


def time_split(cases: DataFrame, fraction: float = 0.8, keys=()) -> DataFrame:
    """Adds split: the first floor(fraction x n) rows by date of each series train, the rest test."""
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    n = F.count(F.lit(1)).over(whole)
    rn = F.row_number().over(ordered)
    return cases.withColumn("split", F.when(rn <= F.floor(n * F.lit(fraction)), F.lit(TRAIN)).otherwise(F.lit(TEST)))


def scaling_stats(train: DataFrame, features=FEATURES) -> dict:
    """Training mean and population deviation of each feature (one aggregation pass)."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_pop(x).alias(f"{f}__std")]
    row = train.agg(*aggs).first()
    return {f: (row[f"{f}__mean"], row[f"{f}__std"]) for f in features}


def scaled_name(feature: str) -> str:
    return f"z_{feature}"


def zscore_expression(feature: str, mean: float, std: float) -> str:
    """SQL for a z-score; a feature with zero deviation is only centred."""
    if std is None or std == 0:
        return f"(CAST(`{feature}` AS DOUBLE) - ({mean!r}))"
    return f"((CAST(`{feature}` AS DOUBLE) - ({mean!r})) / ({std!r}))"


def scaler_stage(stats: dict) -> SQLTransformer:
    """A saveable pipeline stage adding z_<feature> columns from fitted statistics."""
    cols = ", ".join(f"{zscore_expression(f, m, s)} AS `{scaled_name(f)}`" for f, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def scaled_long(split_cases: DataFrame, stats: dict) -> DataFrame:
    """One row per (date, feature) with the split and the scaled value."""
    entries = []
    for f, (m, s) in stats.items():
        x = F.col(f).cast("double") - F.lit(m)
        value = x if (s is None or s == 0) else x / F.lit(s)
        entries.append(F.struct(F.lit(f).alias("feature"), value.alias("scaled_value")))
    return split_cases.select("date", "split", F.inline(F.array(*entries)))
