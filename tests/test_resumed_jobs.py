"""Registered jobs keep their state in a lasting folder, and streams read any form of a landed table."""

import os
import shutil

from pyspark.sql import functions as F
from retailflow.operators import cleaning, marts
from retailflow.plans import deliveries, gold
from retailflow.plans.silver import silver


def part_file_tables(spark, data_dir, folder):
    """The landed tables with transactions written by Spark as a folder of part files."""
    rows = spark.read.parquet(os.path.join(data_dir, "pos_transactions.parquet"))
    rows.repartition(3).write.parquet(os.path.join(folder, "pos_transactions.parquet"))
    shutil.copyfile(os.path.join(data_dir, "txn_loads.parquet"), os.path.join(folder, "txn_loads.parquet"))
    return rows


def test_store_sales_add_up_to_all_sales(spark, sf001):
    stores = deliveries.store_daily_sales(spark, sf001)
    total = marts.daily_sales_summary(deliveries.combined_silver(spark, sf001))
    both = stores.groupBy("date").agg(F.sum("total_revenue").alias("r"), F.sum("total_orders").alias("o")).join(total, "date", "full")
    assert both.where("abs(r - total_revenue) > 1e-6 or o <> total_orders or r is null or total_revenue is null").count() == 0
    assert stores.select("store_id", "date").distinct().count() == stores.count()


def test_previews_hold_the_first_rows_of_each_mart(spark, sf001):
    rows = gold.mart_previews(spark, sf001).collect()
    counts = {r.table_name: r.row_count for r in gold.gold_row_counts(spark, sf001).collect()}
    assert {n: min(10, c) for n, c in counts.items()} == {n: sum(r.table_name == n for r in rows) for n in counts}
    first = min(r.row_json for r in rows if (r.table_name, r.row_number) == ("daily_sales_summary", 1))
    assert str(gold.daily_sales_summary(spark, sf001).agg(F.min("date")).first()[0]) in first


def test_item_lookup_join_shuffles_no_input_rows(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "pos_transactions.parquet"))
    plan = cleaning.silver_transactions(raw)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_a_later_session_reads_the_same_silver_copy(spark, sf001, scratch):
    files = []
    for session in (spark.newSession(), spark.newSession()):
        session.conf.set("spark.retailflow.state.dir", scratch)
        files.append(sorted(silver(session, sf001).inputFiles()))
    assert files[0] == files[1] and all(scratch in f for f in files[0])


def test_catalog_check_reports_a_mart_that_was_not_written(spark, sf001, monkeypatch):
    spark.sql("DROP TABLE IF EXISTS gold.customer_analysis")
    monkeypatch.delitem(marts.MART_BUILDERS, "customer_analysis")
    present = {r["table_name"]: r["present"] for r in gold.gold_catalog_check(spark, sf001).collect()}
    assert len(present) == 9 and [name for name, there in present.items() if not there] == ["customer_analysis"]
