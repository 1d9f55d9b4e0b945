"""The silver copy follows the landed files it was cleaned from."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from retailflow.operators import cleaning, marts, reports
from retailflow.plans.silver import cleaned, sales, silver, snapshot
from retailflow.schema import ID_ONCE
from retailflow.sources import silver_copy
from retailflow.sources.silver_copy import repair_counts
from tests.oracle import assert_same_rows
from tests.rows import raw_frame

TABLES = ("pos_transactions", "pos_csv_lines", "txn_loads", "forecast_history")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_silver_copy_equals_cleaning_and_is_rebuilt_after_a_new_landing(spark, sf001, scratch):
    for t in TABLES:
        shutil.copyfile(os.path.join(sf001, f"{t}.parquet"), os.path.join(scratch, f"{t}.parquet"))
    first = silver(spark, scratch)
    n, files = first.count(), first.inputFiles()
    assert rows_of(first) == rows_of(cleaned(spark, scratch))
    assert silver(spark, scratch).inputFiles() == files

    # A new landing with fewer rows replaces the table: the next read cleans it again and removes the old copy.
    landed = pq.read_table(os.path.join(sf001, "pos_transactions.parquet"))
    time.sleep(0.01)
    pq.write_table(landed.slice(0, landed.num_rows // 2), os.path.join(scratch, "pos_transactions.parquet"))
    second = silver(spark, scratch)
    assert not set(second.inputFiles()) & set(files)
    assert not any(os.path.exists(f.removeprefix("file://")) for f in files)
    assert second.count() == cleaned(spark, scratch).count() < n


def land(spark, folder, rows):
    """Adds a file with these raw rows to the landed transactions."""
    raw_frame(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(folder, "pos_transactions.parquet"))


def sale(number, category, item, price):
    return (f"T{number:03d}", "C1", category, item, price, "1", price, "Cash", "Online", "2024-01-05", "True")


def test_a_landing_cleans_its_own_files_and_fills_changed_slots_only(spark, scratch, monkeypatch):
    land(spark, scratch, [sale(50 + k, f"K{k}", None, "2") for k in range(40)] + [sale(10, "K1", "Late", "2"), sale(11, "K2", "Kept", "2")])
    first = silver(spark, scratch)
    assert rows_of(first) == rows_of(cleaned(spark, scratch))
    before = set(first.inputFiles())

    cleaned_files = []
    plain = silver_copy.add_landing
    monkeypatch.setattr(silver_copy, "add_landing", lambda s, root, landed, *rest: (
        cleaned_files.append(landed.inputFiles()), plain(s, root, landed, *rest))[1])
    # K1 gets another item from an earlier transaction, K3 its first one; a dropped row counts for the lookup as well.
    known = set(spark.read.parquet(os.path.join(scratch, "pos_transactions.parquet")).inputFiles())
    land(spark, scratch, [sale(1, "K1", "Early", "2"), sale(90, "K3", "New", "2")[:9] + ("no date", "True"), sale(91, "K2", None, "2")])
    second = silver(spark, scratch)
    assert rows_of(second) == rows_of(cleaned(spark, scratch))
    items = {r.transaction_id: r.item for r in second.collect()}
    assert (items["T051"], items["T052"], items["T053"], items["T091"]) == ("Early", "Kept", "New", "Kept")
    assert len(cleaned_files) == 1 and not set(cleaned_files[0]) & known
    kept = before & set(second.inputFiles())
    assert len(kept) > len(before) / 2
    gone = before - kept
    assert gone and not any(os.path.exists(f.removeprefix("file://")) for f in gone)


@pytest.mark.parametrize("pieces", [1, 8])
def test_many_landings_equal_one_cleaning(spark, sf001, scratch, monkeypatch, pieces):
    monkeypatch.setattr(silver_copy, "MOST_PIECES", pieces)
    rows = spark.read.parquet(os.path.join(sf001, "pos_transactions.parquet"))
    for part in rows.randomSplit([1.0] * 4, seed=5):
        part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "pos_transactions.parquet"))
        latest = silver(spark, scratch)
    assert rows_of(latest) == rows_of(cleaned(spark, scratch))


def test_no_landed_rows(spark, scratch):
    land(spark, scratch, [])
    assert silver(spark, scratch).count() == 0
    land(spark, scratch, [sale(1, "K", "A", "2")])
    assert silver(spark, scratch).count() == 1


def test_a_landing_of_many_files_is_cleaned_where_it_is_read(spark, scratch):
    files = 2 * spark.sparkContext.defaultParallelism
    rows = raw_frame(spark, [sale(k, "K", "A", "2") for k in range(20 * files)])
    rows.repartition(files).write.parquet(os.path.join(scratch, "pos_transactions.parquet"))
    copy = silver(spark, scratch)
    assert copy.count() == 20 * files
    assert len(copy.inputFiles()) >= files / 2


def test_copy_tells_single_ids_and_counts_repairs(spark, scratch):
    # Made-up sales: T001 comes twice, once with a space; two rows have no id.
    again = (" T001",) + sale(1, "K", "A", "2")[1:9] + ("2024-01-06", "True")
    land(spark, scratch, [sale(1, "K", "A", "2"), again, sale(2, "K", None, "2"), sale(3, "K", "A", "3")[:9] + ("never", "True")]
         + [("N/A",) + sale(4, "K", "A", "2")[1:]] * 2)
    rows = sales(spark, scratch)
    assert sorted((str(r.transaction_id), r.id_once) for r in rows.collect()) == [
        ("None", False), ("None", False), ("T001", False), ("T001", False), ("T002", True)]
    assert marts.category_analysis(rows).first().total_orders == 2
    raw = spark.read.parquet(os.path.join(scratch, "pos_transactions.parquet"))
    assert repair_counts(spark, snapshot(spark, scratch)).first() == cleaning.repair_audit(raw).first()
    # With a second landing an id of the first may come again.
    land(spark, scratch, [sale(2, "K", "A", "2")])
    assert marts.category_analysis(sales(spark, scratch)).first().total_orders == 2


def test_marts_are_the_same_without_the_mark_of_single_ids(spark, scratch):
    # Made-up sales: an id in two categories, rows without customer, item or id, and a customer seen on two days.
    row = lambda t, c, category, item, day: (t, c, category, item, "2", "1", "2", "Cash", "Online", day, "True")
    land(spark, scratch, [row("T1", "C1", "K", "A", "2024-01-05"), row("T1", "C1", "L", "B", "2024-01-05"), row("T2", None, "K", None, "2024-01-06"),
                          row("T3", "C1", "K", "A", "2024-01-06"), row(None, "C2", None, None, "2024-02-01"), row(None, None, None, None, "2024-02-02")])
    rows = sales(spark, scratch)
    for build in [*marts.MART_BUILDERS.values(), reports.executive_kpis]:
        assert_same_rows(build(rows), build(rows.drop(ID_ONCE)).toPandas())
    nothing = rows.where("false")
    assert_same_rows(reports.executive_kpis(nothing), reports.executive_kpis(nothing.drop(ID_ONCE)).toPandas())
