"""Window operators over reduced time series (days or months), one window per series.

Lags and rolling frames count present rows, never calendar days. Callers pass
keys to partition by series; with no keys the window covers one series, which
is only ever applied after reducing transactions to one row per period.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.numeric import round_half_away


def _window(order, keys):
    w = Window.orderBy(*order)
    return Window.partitionBy(*keys).orderBy(*order) if keys else w


def previous_period(df: DataFrame, col: str, order, keys=(), name: str = "prev") -> DataFrame:
    """The value of col on the previous present row of the same series."""
    return df.withColumn(name, F.lag(col).over(_window(list(order), list(keys))))


def period_growth(col: str, prev: str) -> Column:
    """(current - previous) / previous x 100, rounded half away from zero to 2 places;
    null when previous is null or 0."""
    change = F.try_divide(F.col(col) - F.col(prev), F.col(prev)) * 100
    return round_half_away(F.when(F.col(prev) != 0, change), 2)


def lag_features(df: DataFrame, col: str, lags=(1, 7), order=("date",), keys=()) -> DataFrame:
    """Adds lag_n columns: col n present rows earlier, null when absent."""
    w = _window(list(order), list(keys))
    return df.withColumns({f"lag_{n}": F.lag(col, n).over(w) for n in lags})


def rolling_average(df: DataFrame, col: str, order=("date",), keys=(), name: str = "rolling_avg_7",
                    frame=(-6, 0), places=2) -> DataFrame:
    """Mean of col over a frame of present rows, rounded half away from zero to places
    (unrounded when places is None).

    The default frame is the current row and up to six before it, which is never
    null. A frame ending before the current row is null on a series' first row.
    """
    w = _window(list(order), list(keys)).rowsBetween(frame[0], frame[1])
    mean = F.avg(col).over(w)
    return df.withColumn(name, mean if places is None else round_half_away(mean, places))


def join_series(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Joins two per-series frames on their series keys, a null key being a series of its own.

    The right side's key columns are matched null-safely and then dropped, so the
    result has the keys once, as in a join on column names.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])
