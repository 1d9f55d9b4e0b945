"""Delivery jobs: franchise CSV landing, combined silver, manifests, lateness and forecasts on record."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.operators import cleaning, deliveries, marts
from retailflow.plans.silver import landed_transactions, silver
from retailflow.schema import BUSINESS_COLUMNS, SILVER_COLUMNS
from retailflow.session import work_dir
from retailflow.sources.csv_files import delivered_lines
from retailflow.sources.franchise_csv import bronze_csv_rows, land_bronze, publish_bronze
from retailflow.sources.tables import read_table

log = logging.getLogger(__name__)


def bronze_csv_ingest(spark: SparkSession, data_dir: str, output_dir: str = None) -> DataFrame:
    """Lands the franchise CSV lines as the bronze table (quarantining malformed lines) and
    returns the table as read back. The row counts of both tables are logged."""
    out = output_dir or work_dir(spark, "bronze")
    counts = land_bronze(spark, read_table(spark, data_dir, "pos_csv_lines"), out)
    log.info("rows read back: %s", counts)
    return spark.table("bronze.bronze_transactions")


def csv_file_ingest(spark: SparkSession, folder: str, output_dir: str = None) -> DataFrame:
    """Lands a folder of delivered CSV files as a bronze table of text and returns the table as read back.

    Malformed lines go to a quarantine table; the row counts of both are logged. Loading the folder again replaces them.
    """
    out = output_dir or work_dir(spark, "bronze-files")
    counts = publish_bronze(spark, delivered_lines(spark, folder), out, "bronze_file_transactions", "bronze_file_quarantine")
    log.info("rows read back: %s", counts)
    return spark.table("bronze.bronze_file_transactions")


def combined_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale rows and franchise CSV rows cleaned together, with their source."""
    pos = landed_transactions(spark, data_dir).select(*BUSINESS_COLUMNS, F.lit("pos").alias("source"))
    csv = bronze_csv_rows(spark, data_dir).select(*BUSINESS_COLUMNS, F.lit("csv").alias("source"))
    return cleaning.silver_transactions(pos.unionByName(csv), keep=("source",))


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary of every store and franchise; sales that no store is credited with form one group."""
    stores = read_table(spark, data_dir, "txn_stores").select("transaction_id", "store_id")
    return marts.daily_sales_summary(combined_silver(spark, data_dir).join(stores, "transaction_id", "left"), keys=["store_id"])


def load_manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's declared row count against the rows that arrived, and whether its file was sent before."""
    return deliveries.load_manifest_check(
        read_table(spark, data_dir, "txn_loads"),
        landed_transactions(spark, data_dir).select("load_id"),
        read_table(spark, data_dir, "pos_csv_lines"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows by whole days between their event day and their landing day."""
    return deliveries.late_arrival_profile(landed_transactions(spark, data_dir))


def redelivered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, with delivery and distinct-version counts."""
    return deliveries.redelivered_transactions(landed_transactions(spark, data_dir))


def forecast_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series and day, the most recently published forecast."""
    return deliveries.forecast_history_latest(read_table(spark, data_dir, "forecast_history"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published forecast run scored against the revenue that happened."""
    return deliveries.forecast_backtest(read_table(spark, data_dir, "forecast_history"), silver(spark, data_dir))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published forecast of each series with a low and a high estimate, from how far earlier ones were off."""
    return deliveries.forecast_ranges(read_table(spark, data_dir, "forecast_history"), silver(spark, data_dir))


def landed_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each delivery, how many of its rows are live in silver, and what became of the others."""
    return deliveries.landed_row_audit(landed_transactions(spark, data_dir), read_table(spark, data_dir, "txn_loads"))
