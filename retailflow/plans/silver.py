"""Silver jobs: repairing landed point-of-sale rows into the typed silver table."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from retailflow.operators import cleaning, quality
from retailflow.schema import SILVER_COLUMNS
from retailflow.session import STATE_SETTING, state_dir, work_dir, written
from retailflow.sources.files import file_stamps
from retailflow.sources.silver_copy import current_snapshot, repair_counts, silver_rows
from retailflow.sources.tables import csv_sink, ensure_namespace, read_table, verify_load, write_table


log = logging.getLogger(__name__)


def landed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed point-of-sale rows."""
    return read_table(spark, data_dir, "pos_transactions")


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows as a lazy plan over the landed point-of-sale table (nothing written)."""
    return cleaning.silver_transactions(landed_transactions(spark, data_dir))


# Folder of the silver copy per (application, lasting folder, data folder).
_COPIES: dict = {}


def landed_stamp(spark: SparkSession, data_dir: str, name: str = "pos_transactions") -> tuple:
    """The files of a landed table with their sizes and modification times, which tell one landing from the next."""
    return tuple(sorted(file_stamps(spark, os.path.join(data_dir, f"{name}.parquet")).items()))


def snapshot(spark: SparkSession, data_dir: str) -> dict:
    """The silver copy of a data folder, brought up to date with its landed files."""
    key = (spark.sparkContext.applicationId, spark.conf.get(STATE_SETTING, None), os.path.abspath(data_dir))
    root = _COPIES.setdefault(key, state_dir(spark, "silver-copy", data_dir))
    return current_snapshot(spark, root, os.path.join(data_dir, "pos_transactions.parquet"))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of a data folder, cleaned once per landed file.

    The first call cleans the landed rows and writes them as Parquet; later calls read that typed table, so the marts,
    reports and checks that all start from silver scan only the columns they use instead of parsing raw text again. After
    a new landing only its files are cleaned, and missing items are filled again only where the item lookup changed. The
    copy lies in the folder that spark.retailflow.state.dir names, where later sessions find it too, else under the
    checkpoint folder of the session.
    """
    return sales(spark, data_dir).select(*SILVER_COLUMNS)


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows, also telling which transaction ids come once if that is known: what marts count orders from."""
    return silver_rows(spark, snapshot(spark, data_dir))


def silver_transform(spark: SparkSession, data_dir: str, namespace: str = "silver",
                     table: str = "silver_transactions", output_dir: str = None, report: bool = True) -> DataFrame:
    """Writes the silver table, replacing the previous one, and returns it as read back.

    Logs the row count read back, and (with report) the one-pass repair counts
    and the total mismatches of the written rows.
    """
    out = output_dir or work_dir(spark, "silver")
    ensure_namespace(spark, namespace)
    full = f"{namespace}.{table}"
    write_table(silver(spark, data_dir), full, os.path.join(out, table))
    rows = verify_load(spark, full)
    log.info("%s holds %d rows", full, rows)
    if report:
        audit = repair_counts(spark, snapshot(spark, data_dir)).first().asDict()
        mismatch = quality.total_mismatches(spark.table(full)).first().asDict()
        log.info("repairs: %s; total mismatches: %s", audit, mismatch)
        if audit["rows_out"] != rows:
            raise RuntimeError(f"{full} holds {rows} rows but cleaning kept {audit['rows_out']}")
    return spark.table(full)


def flagged_clean_export(spark: SparkSession, data_dir: str, output_dir: str = None) -> DataFrame:
    """Cleans with the five missing-value flags kept, exports CSV, and returns the rows."""
    rows = written(cleaning.clean_with_flags(landed_transactions(spark, data_dir)), "flagged-rows")
    csv_sink(rows, output_dir or work_dir(spark, "flagged-export"))
    return rows


def item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table that fills missing item names from category and cent price."""
    return cleaning.item_lookup_from_raw(landed_transactions(spark, data_dir))


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass counts of missing values, repairs and dropped rows."""
    return cleaning.repair_audit(landed_transactions(spark, data_dir))
