"""Gold jobs: marts over silver, their refresh, and the per-category series."""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailflow.operators import marts
from retailflow.plans.silver import sales, silver, silver_transform
from retailflow.schema import FEATURE_TABLE_COLUMNS
from retailflow.session import work_dir
from retailflow.sources.tables import catalog_check, ensure_namespace, list_tables, write_table

MART_NAMES = list(marts.MART_BUILDERS)


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue, orders, average ticket, units and customers."""
    return marts.daily_sales_summary(sales(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and category: units, revenue, mean unit price, orders and customers."""
    return marts.product_performance(sales(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders, units and customers with previous-month revenue and growth."""
    return marts.monthly_trends(sales(spark, data_dir))


def payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, mean transaction value and units per payment method."""
    return marts.payment_analysis(sales(spark, data_dir))


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue, mean order value and item variety per category."""
    return marts.category_analysis(sales(spark, data_dir))


def location_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue, mean order value and customers per sales location."""
    return marts.location_analysis(sales(spark, data_dir))


def discount_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units, revenue and mean order value per discount label."""
    return marts.discount_analysis(sales(spark, data_dir))


def customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, units, revenue, mean order value, first and last purchase day."""
    return marts.customer_analysis(sales(spark, data_dir))


def daily_mix_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's share of rows by channel and by discount label."""
    return marts.daily_mix_ratios(silver(spark, data_dir))


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily feature table for revenue forecasting."""
    return marts.ml_features(sales(spark, data_dir)).select(*FEATURE_TABLE_COLUMNS)


def category_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table per category series (null category is one series)."""
    return marts.ml_features(sales(spark, data_dir), keys=["category"]).select("category", *FEATURE_TABLE_COLUMNS)


def category_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trends per category series."""
    return marts.monthly_trends(sales(spark, data_dir), keys=["category"])


def build_marts(silver_rows: DataFrame) -> dict:
    """The nine gold marts over one silver frame, by table name."""
    out = {}
    for name, build in marts.MART_BUILDERS.items():
        df = build(silver_rows)
        out[name] = df.select(*FEATURE_TABLE_COLUMNS) if name == "ml_features" else df
    return out


def mart_keys() -> dict:
    """The grouping keys of each mart: a mart has one row per distinct key, null included."""
    return {
        "daily_sales_summary": [F.to_date("transaction_date")],
        "product_performance": [F.col("item"), F.col("category")],
        "monthly_trends": [F.date_trunc("month", F.col("transaction_date"))],
        "payment_analysis": [F.col("payment_method")],
        "category_analysis": [F.col("category")],
        "location_analysis": [F.col("location")],
        "discount_analysis": [F.col("discount_applied")],
        "customer_analysis": [F.col("customer_id")],
        "ml_features": [F.to_date("transaction_date")],
    }


def gold_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table_name, row_count) for the nine marts.

    A mart's row count is its number of distinct grouping keys, a null key included. Each is
    counted from a scan of its own key columns.
    """
    s = silver(spark, data_dir)
    counts = [s.select(*key).distinct().agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for name, key in mart_keys().items()]
    return reduce(DataFrame.union, counts)


#: How a finished mart is read from the top; the others start with their largest revenue.
PREVIEW_ORDER = {"daily_sales_summary": ["date"], "ml_features": ["date"], "monthly_trends": ["year", "month_number"]}


def mart_previews(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """The first rows of each gold mart in its own order, each row as one JSON object."""
    previews = []
    for name, mart in build_marts(sales(spark, data_dir)).items():
        order = PREVIEW_ORDER.get(name) or [F.col("total_revenue").desc()]
        top = mart.orderBy(*order).limit(rows)
        previews.append(top.select(F.lit(name).alias("table_name"), F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("row_number"),
                                   F.to_json(F.struct(*mart.columns)).alias("row_json")))
    return reduce(DataFrame.union, previews)


def write_marts(spark: SparkSession, silver_table: str, namespace: str = "gold", output_dir: str = None, rows: DataFrame = None) -> list:
    """Rebuilds the nine marts from a written silver table into fresh locations.

    rows may give the table's rows as they are stored elsewhere with the mark of ids that come once.

    Reading a stored silver table (rather than re-deriving it nine times) is the
    scan reuse; each mart goes to a new folder, so no table is overwritten while
    the same plan reads it. Returns the name and row count of each as read back.
    """
    out = output_dir or work_dir(spark, "gold")
    ensure_namespace(spark, namespace)
    src = spark.table(silver_table) if rows is None else rows
    counts = []
    for name, df in build_marts(src).items():
        full = f"{namespace}.{name}"
        write_table(df, full, os.path.join(out, name))
        counts.append((name, spark.table(full).count()))
    return counts


def refresh_gold(spark: SparkSession, silver_table: str, namespace: str = "gold", output_dir: str = None, rows: DataFrame = None) -> DataFrame:
    """Rebuilds the nine marts, fails if the namespace then lacks one, and returns (table_name, row_count)."""
    counts = write_marts(spark, silver_table, namespace, output_dir, rows)
    listed = set(list_tables(spark, namespace))
    missing = [n for n in MART_NAMES if n not in listed]
    if missing:
        raise RuntimeError(f"gold namespace lacks tables: {missing}")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes silver, then the nine marts from it; reports each mart's row count."""
    silver_transform(spark, data_dir)
    return refresh_gold(spark, "silver.silver_transactions", rows=sales(spark, data_dir))


def gold_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes silver and the marts, then reports for each mart whether the gold namespace lists it."""
    silver_transform(spark, data_dir)
    write_marts(spark, "silver.silver_transactions", rows=sales(spark, data_dir))
    return catalog_check(spark, "gold", MART_NAMES)
