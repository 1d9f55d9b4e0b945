"""Reading the landed tables and writing layer tables.

Tables are Parquet. Catalog tables are external tables whose data lives in a
folder chosen by the caller, so each run writes a fresh location and never
overwrites a table that the same plan is reading.
"""

import os

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("pos_transactions", "pos_csv_lines", "txn_loads", "forecast_history")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, such as pos_transactions."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Creates a catalog namespace (a layer such as silver or gold) if it is missing."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def write_table(df: DataFrame, table: str, path: str, mode: str = "overwrite") -> None:
    """Replaces (or appends to) a catalog table whose files live at path."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(table)


def verify_load(spark: SparkSession, table: str) -> int:
    """Reads a written table back and returns its row count."""
    return spark.table(table).count()


def list_tables(spark: SparkSession, namespace: str) -> list:
    """Names of the tables in a namespace."""
    return sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN `{namespace}`").collect())


def catalog_check(spark: SparkSession, namespace: str, tables) -> DataFrame:
    """One row per expected table: whether the namespace lists it."""
    present = set(list_tables(spark, namespace))
    rows = [(namespace, t, t in present) for t in tables]
    return spark.createDataFrame(rows, "namespace string, table_name string, present boolean")


def csv_sink(df: DataFrame, path: str) -> None:
    """Exports rows as a CSV folder with a header line and no index column."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
