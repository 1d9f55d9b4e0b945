"""Exploratory statistics over the daily feature table.

Inputs here are one row per day (per series), so their size is bounded by the
calendar, not by the number of transactions. Quantiles are exact and
interpolated (position p x (n - 1) of the sorted values).
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.calendar import month_abbrev, weekday_name_sunday0
from retailflow.functions.numeric import pearson
from retailflow.operators.reports import attach_global, equal_width_histogram
from retailflow.operators.timeseries import join_series


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5, keys=()) -> DataFrame:
    """q1, q3 and the k x IQR fences of col (per series in keys)."""
    x = F.col(col)
    q = df.groupBy(*keys).agg(
        F.percentile(x, 0.25).alias("q1"), F.percentile(x, 0.5).alias("median"), F.percentile(x, 0.75).alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower_bound": F.col("q1") - k * iqr, "upper_bound": F.col("q3") + k * iqr})


def iqr_outliers(df: DataFrame, col: str = "daily_revenue", k: float = 1.5, keys=()) -> DataFrame:
    """Rows strictly outside the k x IQR fences of their series, with the fences.

    Nothing is removed from df. Without keys the fences are one global row; with
    keys they are one row per series, joined back on the keys.
    """
    keys = list(keys)
    bounds = iqr_bounds(df, col, k, keys).select(*keys, "lower_bound", "upper_bound")
    x = F.col(col)
    joined = join_series(df, bounds, keys) if keys else attach_global(df, bounds)
    return joined.where((x < F.col("lower_bound")) | (x > F.col("upper_bound"))).select(
        *keys, "date", col, "lower_bound", "upper_bound"
    )


def revenue_histogram(features: DataFrame, specs=(("daily_revenue", 30), ("lag_1", 25), ("lag_7", 25))) -> DataFrame:
    """Equal-width bins per column, every bin present."""
    parts = [
        equal_width_histogram(features, c, n, label=c).select(
            "column_name", "bin", "lower_bound", "upper_bound", F.col("count").alias("days")
        )
        for c, n in specs
    ]
    return reduce(DataFrame.unionByName, parts)


def revenue_stats(features: DataFrame, col: str = "daily_revenue", keys=()) -> DataFrame:
    """Days, mean, interpolated median, extremes and sample deviation (per series in keys)."""
    x = F.col(col)
    return features.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.avg(x).alias("mean"),
        F.percentile(x, 0.5).alias("median"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.stddev_samp(x).alias("stddev"),
    )


def weekday_profile(features: DataFrame, keys=()) -> DataFrame:
    """Mean daily revenue and day count per weekday (Sunday 0), per series in keys."""
    keys = list(keys)
    return features.groupBy(*keys, "day_of_week").agg(
        F.avg("daily_revenue").alias("mean_revenue"), F.count(F.lit(1)).cast("bigint").alias("days")
    ).select(*keys, "day_of_week", weekday_name_sunday0("day_of_week").alias("day_name"), "mean_revenue", "days")


def weekend_lift(features: DataFrame, keys=()) -> DataFrame:
    """Weekend against weekday mean revenue: difference, percentage and direction (per series in keys)."""
    keys = list(keys)
    flag, rev = F.col("weekend_flag"), F.col("daily_revenue")
    means = features.groupBy(*keys).agg(
        F.avg(F.when(flag == 0, rev)).alias("weekday_mean"), F.avg(F.when(flag == 1, rev)).alias("weekend_mean")
    )
    diff = F.col("weekend_mean") - F.col("weekday_mean")
    return means.select(
        *keys,
        "weekday_mean",
        "weekend_mean",
        diff.alias("difference"),
        F.when(F.col("weekday_mean") != 0, F.try_divide(diff, F.col("weekday_mean")) * 100).alias("pct_difference"),
        F.when(diff.isNull(), F.lit(None)).when(diff > 0, F.lit("higher")).otherwise(F.lit("lower")).alias("direction"),
    )


def box_stats(features: DataFrame, col: str = "daily_revenue") -> DataFrame:
    """Quartiles, whiskers and outlier counts overall and by weekend flag."""
    grouped = features.select(
        F.col(col).alias("x"),
        F.explode(
            F.array(F.lit("all"), F.when(F.col("weekend_flag") == 1, F.lit("weekend")).otherwise(F.lit("weekday")))
        ).alias("group_name"),
    )
    bounds = iqr_bounds(grouped, "x", 1.5, keys=["group_name"])
    lo, hi, x = F.col("lower_bound"), F.col("upper_bound"), F.col("x")
    # At most three groups: a bounded broadcast of their fences.
    joined = grouped.join(F.broadcast(bounds), "group_name")
    return joined.groupBy("group_name", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo, x)).alias("lower_whisker"),
        F.max(F.when(x <= hi, x)).alias("upper_whisker"),
        F.count_if((x < lo) | (x > hi)).cast("bigint").alias("outliers"),
    )


def month_profile(features: DataFrame, keys=()) -> DataFrame:
    """Mean daily revenue per calendar month across years, flagging the best and slowest
    month of each series in keys."""
    keys = list(keys)
    per = features.groupBy(*keys, "month").agg(
        F.avg("daily_revenue").alias("mean_revenue"), F.count(F.lit(1)).cast("bigint").alias("days")
    )
    # At most twelve rows per series: the ranking windows are partitioned by series.
    series = Window.partitionBy(*keys) if keys else Window.partitionBy()
    best = series.orderBy(F.col("mean_revenue").desc(), F.col("month"))
    slow = series.orderBy(F.col("mean_revenue").asc(), F.col("month"))
    return per.select(
        *keys,
        "month",
        month_abbrev("month").alias("month_name"),
        "mean_revenue",
        "days",
        (F.row_number().over(best) == 1).alias("is_best"),
        (F.row_number().over(slow) == 1).alias("is_slowest"),
    )


CORRELATION_COLUMNS = [
    "daily_revenue",
    "daily_quantity_sold",
    "year",
    "month",
    "day",
    "day_of_week",
    "weekend_flag",
    "lag_1",
    "lag_7",
    "rolling_avg_7",
]


def correlation_matrix(features: DataFrame, cols=CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlations of all ordered pairs.

    Each feature row is exploded into one (pair, x, y) entry per unordered pair,
    and one grouped aggregation computes every pair's co-moments; the other half
    of the matrix is the mirror image. Four aggregates over a handful of groups
    compile to small generated code, where one aggregate column per pair would
    not.
    """
    cols = list(cols)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    entries = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ]
    upper = features.select(F.inline(F.array(*entries))).groupBy("a", "b").agg(pearson("x", "y").alias("r"))
    lower = upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r")
    return upper.unionByName(lower).select(
        F.col("a").alias("column_a"), F.col("b").alias("column_b"), F.col("r").alias("correlation")
    )


def target_correlations(matrix: DataFrame, target: str = "daily_revenue") -> DataFrame:
    """Correlations with the target, strongest absolute value first (nulls last, ties by name)."""
    rows = matrix.where((F.col("column_a") == target) & (F.col("column_b") != target))
    w = Window.orderBy(F.abs(F.col("correlation")).desc_nulls_last(), F.col("column_b"))
    return rows.select(
        F.col("column_b").alias("feature"), "correlation", F.row_number().over(w).cast("bigint").alias("rank")
    )
