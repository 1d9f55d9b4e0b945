"""Exact interpolated quantiles of large columns without gathering a column in one task.

The p-quantile sits at position h = p x (n - 1) of the sorted values (from 0)
and interpolates between ranks floor(h) and floor(h) + 1.

1. Values are counted per (column, value), combined map-side.
2. The distinct values are range-partitioned by column and value and written once.
3. A running count inside each partition plus the count of all earlier partitions
   gives every distinct value its range of ranks.
4. Only the values that cover a wanted rank survive, and interpolation uses them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.session import written


def value_ranks(df: DataFrame, cols) -> DataFrame:
    """(column_name, x, first, end, n) for each distinct non-null value x of the columns, as doubles.

    In the sorted column of n values, x takes the ranks from first (from 0) to end, exclusive: first values are
    smaller, and n - end are larger.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols])).alias("v")
    counts = df.select(values).select("v.*").where(F.col("x").isNotNull()).groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c"))
    counts = written(counts.repartitionByRange("column_name", "x").withColumn("part", F.spark_partition_id()), "value-counts")
    # One row per column and partition.
    sizes = counts.groupBy("column_name", "part").agg(F.sum("c").alias("size"))
    column = Window.partitionBy("column_name")
    earlier = column.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("column_name", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(column).alias("n"))
    up_to = Window.partitionBy("column_name", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("before") + F.col("up_to")
    ranked = counts.withColumn("up_to", F.sum("c").over(up_to)).join(sizes, ["column_name", "part"])
    return ranked.select("column_name", "x", (end - F.col("c")).alias("first"), end.alias("end"), "n")


def exact_quantiles(df: DataFrame, cols, probs) -> DataFrame:
    """(column_name, p, value) for each column and p over the column's non-null values.

    A column without values has no rows.
    """
    p = F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    placed = value_ranks(df, cols).select("*", p).withColumn("h", F.col("p") * (F.col("n") - 1))
    low, high = F.floor("h"), F.least(F.floor("h") + 1, F.col("n") - 1)
    holds = lambda rank: (F.col("first") <= rank) & (rank < F.col("end"))
    found = placed.where(holds(low) | holds(high)).groupBy("column_name", "p").agg(
        F.max(F.when(holds(low), F.col("x"))).alias("low"), F.max(F.when(holds(high), F.col("x"))).alias("high"),
        F.first(F.col("h") - low).alias("share"))
    return found.select("column_name", "p", (F.col("low") + (F.col("high") - F.col("low")) * F.col("share")).alias("value"))
