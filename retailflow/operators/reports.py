"""Dashboard datasets: headline totals, rankings, shares and customer distributions."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.functions.numeric import round_half_even
from retailflow.operators.marts import grouped
from retailflow.operators.quantiles import value_ranks
from retailflow.session import written


def attach_global(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Appends the columns of a one-row global aggregate to every row.

    totals must be an aggregate without grouping keys, so it has exactly one row;
    that proven size is what makes broadcasting it safe at any input size.
    """
    return df.join(F.broadcast(totals), how="cross")


def equal_width_band(x, lo, w, n: int):
    """Band 1..n of x in equal-width bands from lo; the top value goes in band n.

    The estimate from division is corrected against the bounds themselves, so a
    value is in band b exactly when lo + (b-1)w <= x < lo + bw.
    """
    raw = F.floor(F.try_divide(x - lo, w)).cast("bigint") + 1
    b = F.least(F.greatest(F.coalesce(raw, F.lit(1)), F.lit(1)), F.lit(n))
    b = F.when(x < lo + (b - 1) * w, b - 1).otherwise(b)
    b = F.when((b < n) & (x >= lo + b * w), b + 1).otherwise(b)
    return F.when(w == 0, F.lit(1).cast("bigint")).otherwise(F.least(F.greatest(b, F.lit(1)), F.lit(n)))


def equal_width_histogram(values: DataFrame, value_col: str, bins: int, label: str = None) -> DataFrame:
    """Counts per equal-width bin from min to max, every bin present (count 0 allowed).

    Nulls are ignored. When min equals max, every value is in bin 1.
    """
    v = values.select(F.col(value_col).cast("double").alias("x")).where(F.col("x").isNotNull())
    bounds = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).withColumn(
        "w", (F.col("hi") - F.col("lo")) / bins
    )
    counted = (
        attach_global(v, bounds)
        .select(equal_width_band(F.col("x"), F.col("lo"), F.col("w"), bins).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = bounds.where(F.col("lo").isNotNull()).select(
        "lo", "w", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(bins).cast("bigint"))).alias("bin")
    )
    out = grid.join(counted, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower_bound"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper_bound"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
    )
    if label is not None:
        out = out.select(F.lit(label).alias("column_name"), "*")
    return out


def executive_kpis(silver: DataFrame) -> DataFrame:
    """Revenue, transactions, mean order value, units and customers over all silver rows."""
    measures = [F.sum("total_spent").alias("total_revenue"), F.avg("total_spent").alias("avg_order_value"),
                F.sum("quantity").cast("bigint").alias("total_quantity")]
    return grouped(silver, [], measures, "total_transactions", {"unique_customers": "customer_id"}).select(
        "total_revenue", "total_transactions", "avg_order_value", "total_quantity", "unique_customers")


def top_products(product_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k best items by revenue and the k best by units (ties: item, then category)."""
    named = product_mart.where(F.col("item").isNotNull())
    long = named.select(
        "item",
        "category",
        F.explode(
            F.array(
                F.struct(F.lit("revenue").alias("measure"), F.col("total_revenue").cast("double").alias("value")),
                F.struct(F.lit("quantity").alias("measure"), F.col("total_quantity_sold").cast("double").alias("value")),
            )
        ).alias("m"),
    ).select("item", "category", "m.measure", "m.value")
    w = Window.partitionBy("measure").orderBy(F.col("value").desc_nulls_last(), "item", "category")
    return (
        long.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("measure", "rank", "item", "category", "value")
    )


def dimension_share(marts: dict, order_cols: dict) -> DataFrame:
    """Share of revenue and of orders per value of each dimension.

    marts maps a dimension name to its mart; order_cols names each mart's order
    count column. Marts hold one row per dimension value, so the per-dimension
    totals window runs over a handful of rows.
    """
    parts = [
        mart.select(
            F.lit(dim).alias("dimension"),
            F.col(dim).cast("string").alias("value"),
            F.col("total_revenue").alias("rev"),
            F.col(order_cols[dim]).cast("double").alias("ord"),
        )
        for dim, mart in marts.items()
    ]
    long = reduce(DataFrame.unionByName, parts)
    w = Window.partitionBy("dimension")
    return long.select(
        "dimension",
        "value",
        F.try_divide(F.col("rev"), F.sum("rev").over(w)).alias("revenue_share"),
        F.try_divide(F.col("ord"), F.sum("ord").over(w)).alias("order_share"),
    )


def discount_impact(silver: DataFrame) -> DataFrame:
    """Mean order value with and without a discount, usage rate and unknown rate."""
    d = F.col("discount_applied")
    agg = silver.agg(
        F.avg(F.when(d == "Yes", F.col("total_spent"))).alias("aov_with_discount"),
        F.avg(F.when(d == "No", F.col("total_spent"))).alias("aov_without_discount"),
        F.count_if(d == "Yes").alias("_yes"),
        F.count_if(d == "No").alias("_no"),
        F.count_if(d == "Not Applicable").alias("_na"),
        F.count(F.lit(1)).alias("_all"),
    )
    with_, without = F.col("aov_with_discount"), F.col("aov_without_discount")
    return agg.select(
        with_,
        without,
        F.when(without != 0, F.try_divide(with_ - without, without) * 100).alias("aov_lift_pct"),
        F.try_divide(F.col("_yes").cast("double"), (F.col("_yes") + F.col("_no")).cast("double")).alias("discount_usage_rate"),
        F.try_divide(F.col("_na").cast("double"), F.col("_all").cast("double")).alias("unknown_rate"),
    )


def top_customers(customer_mart: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-spending customers (ties by customer_id); a top-k, not a full sort."""
    ranked = customer_mart.where(F.col("customer_id").isNotNull())
    top = ranked.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id")).limit(k)
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id"))
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "customer_id", "total_revenue", "total_orders"
    )


def spend_distribution(customer_mart: DataFrame, bands: int = 10) -> DataFrame:
    """Customers per equal-width band of total spend, all bands present."""
    named = customer_mart.where(F.col("customer_id").isNotNull())
    hist = equal_width_histogram(named, "total_revenue", bands)
    return hist.select(
        F.col("bin").alias("band"), "lower_bound", "upper_bound", F.col("count").alias("customers")
    )


def purchase_frequency(customer_mart: DataFrame) -> DataFrame:
    """Customers per number of orders placed."""
    return (
        customer_mart.where(F.col("customer_id").isNotNull())
        .groupBy("total_orders")
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    )


def customer_retention(silver: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of those customers bought, and for how much.

    Rows are first summed per customer and month, so a customer with very many rows costs no more than
    another; every customer is active in the first month, which gives the cohort's size.
    """
    monthly = (
        silver.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.trunc(F.to_date("transaction_date"), "month").alias("month"))
        .agg(F.sum("total_spent").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort_month").cast("bigint")
    cells = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def item_copurchases(silver: DataFrame) -> DataFrame:
    """Pairs of items that some customer bought both of, with their confidence and lift.

    Rows are first reduced to one per customer and item, so a customer with very many rows has no more pairs than the
    catalog allows; pairs are counted map-side, and adaptive execution splits the join of such a customer.
    """
    bought = written(
        silver.where(F.col("customer_id").isNotNull() & F.col("item").isNotNull()).select("customer_id", "item").distinct(), "bought-items")
    pairs = (
        bought.withColumnRenamed("item", "item_a").join(bought.withColumnRenamed("item", "item_b"), "customer_id")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("customers_both")))
    buyers = bought.groupBy("item").agg(F.count(F.lit(1)).alias("customers"))
    sized = pairs
    for side in ("a", "b"):
        sized = sized.join(buyers.toDF(f"item_{side}", f"customers_{side}"), f"item_{side}")
    both, a, b, n = map(F.col, ("customers_both", "customers_a", "customers_b", "n"))
    everyone = bought.agg(F.count_distinct("customer_id").alias("n"))
    return attach_global(sized, everyone).select(
        "item_a", "item_b", "customers_a", "customers_b", "customers_both", (both / a).alias("confidence_a_to_b"),
        (both / b).alias("confidence_b_to_a"), (both * n / (a.cast("double") * b)).alias("lift"))


def fifths(df: DataFrame, cols) -> DataFrame:
    """Adds <column>_score for each column: 1 + floor(5 x share of the values that are strictly smaller), from 1 to 5.

    A score rises with the value, so the smallest value of each score is all that the rows are compared with.
    """
    score = F.expr("1 + (5 * first) div n")
    cuts = value_ranks(df, cols).select("column_name", "x", score.alias("score")).agg(*[
        F.min(F.when((F.col("column_name") == c) & (F.col("score") >= s), F.col("x"))).alias(f"_{c}_{s}") for c in cols for s in range(2, 6)])
    reached = lambda c: sum((F.coalesce(F.col(c) >= F.col(f"_{c}_{s}"), F.lit(False)).cast("bigint") for s in range(2, 6)), F.lit(1).cast("bigint"))
    return attach_global(df, cuts).select(*df.columns, *[reached(c).alias(f"{c}_score") for c in cols])


def customer_rfm_scores(customers: DataFrame) -> DataFrame:
    """Every named customer of the customer mart rated from 1 to 5 by recency, frequency and spend."""
    named = customers.where(F.col("customer_id").isNotNull())
    latest = named.agg(F.max("last_purchase_date").alias("latest"))
    # Fewer days since the last purchase are better.
    measured = attach_global(named, latest).select(
        "customer_id", F.datediff("last_purchase_date", "latest").cast("bigint").alias("recency"),
        F.col("total_orders").alias("frequency"), round_half_even("total_revenue", 2).alias("monetary"))
    return fifths(written(measured, "customer-measures"), ["recency", "frequency", "monetary"]).select(
        "customer_id", (-F.col("recency")).alias("recency_days"), F.col("frequency").alias("total_orders"),
        F.col("monetary").alias("total_revenue"), "recency_score", "frequency_score", "monetary_score")
