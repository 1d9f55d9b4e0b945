"""Profiling and data-quality jobs over the landed and silver transactions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.functions.parsing import null_if_token, parse_decimal, parse_event_time, strip_whitespace
from retailflow.operators import cleaning, quality
from retailflow.operators.reports import attach_global
from retailflow.plans.silver import landed_transactions, silver
from retailflow.schema import BUSINESS_COLUMNS, MEASURE_COLUMNS, SILVER_COLUMNS

CATEGORICAL_COLUMNS = ["transaction_id", "customer_id", "category", "item", "payment_method", "location", "discount_applied"]
LOW_CARDINALITY_COLUMNS = ["category", "payment_method", "location", "discount_applied"]
SAMPLED_TEXT_COLUMNS = ["customer_id", "category", "item", "payment_method", "location", "discount_applied"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed transactions: row count and, per column, position, type and non-null count."""
    return quality.table_profile(landed_transactions(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the silver measures."""
    return quality.describe_numeric(silver(spark, data_dir), MEASURE_COLUMNS)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver text column: non-null count, distinct values, top value and its count."""
    return quality.describe_categorical(silver(spark, data_dir), CATEGORICAL_COLUMNS)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True nulls per column of the landed and the silver rows."""
    raw = quality.null_counts(landed_transactions(spark, data_dir)).select(F.lit("raw").alias("layer"), "*")
    clean = quality.null_counts(silver(spark, data_dir)).select(F.lit("silver").alias("layer"), "*")
    return raw.unionByName(clean)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows repeating an earlier row, over all columns and over business columns."""
    raw = landed_transactions(spark, data_dir)
    total = raw.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))
    every = quality.duplicate_rows(raw, raw.columns).withColumnRenamed("duplicates", "duplicate_rows_all")
    business = quality.duplicate_rows(raw, BUSINESS_COLUMNS).withColumnRenamed("duplicates", "duplicate_rows_business")
    return attach_global(attach_global(total, every), business)


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver row count beside its distinct transaction ids."""
    return quality.key_uniqueness(silver(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of every silver column."""
    return quality.distinct_counts(silver(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each raw value of the low-cardinality text columns, null included."""
    return quality.value_counts(landed_transactions(spark, data_dir), LOW_CARDINALITY_COLUMNS)


def _parsed_dates(raw: DataFrame) -> DataFrame:
    return raw.select(parse_event_time(null_if_token("transaction_date")).alias("transaction_date"))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last parsed date, all rows, unreadable rows and distinct days."""
    return quality.date_coverage(_parsed_dates(landed_transactions(spark, data_dir)))


def before_after_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of each column before and after cleaning."""
    raw = landed_transactions(spark, data_dir).select(*BUSINESS_COLUMNS)
    clean = silver(spark, data_dir)
    r = quality.table_profile(raw).select(
        "column_name", F.col("data_type").alias("raw_type"), F.col("non_null").alias("raw_non_null"),
        F.col("total_rows").alias("raw_rows"), "position",
    )
    c = quality.table_profile(clean).select(
        "column_name", F.col("data_type").alias("clean_type"), F.col("non_null").alias("clean_non_null"),
        F.col("total_rows").alias("clean_rows"),
    )
    return r.join(c, "column_name", "left").orderBy("position").select(
        "column_name", "raw_type", "raw_non_null", "clean_type", "clean_non_null", "raw_rows", "clean_rows"
    )


def unparsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date texts no accepted format reads, with their row counts."""
    raw = landed_transactions(spark, data_dir)
    return quality.unparsed_values(raw, "transaction_date", parse_event_time(null_if_token("transaction_date")))


def total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose total disagrees with price x quantity beyond a relative tolerance."""
    return quality.total_mismatches(silver(spark, data_dir))


def total_mismatches_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose total and price x quantity differ at the cent."""
    return quality.total_mismatches_cents(silver(spark, data_dir))


def dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functional-dependency checks on trimmed text and parsed prices, before any repair."""
    raw = landed_transactions(spark, data_dir)
    parsed = raw.select(
        strip_whitespace(null_if_token("item")).alias("item"),
        strip_whitespace(null_if_token("category")).alias("category"),
        parse_decimal(null_if_token("price_per_unit")).alias("price_per_unit"),
    )
    return quality.dependency_violations(parsed)


def text_value_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five distinct raw values of each text column."""
    return quality.first_distinct_values(landed_transactions(spark, data_dir), SAMPLED_TEXT_COLUMNS, "transaction_id", 5)


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass counts of missing values, repairs and dropped rows."""
    return cleaning.repair_audit(landed_transactions(spark, data_dir))
