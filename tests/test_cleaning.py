import datetime as dt

from pyspark.sql import functions as F

from retailflow.operators import cleaning, marts, quality
from tests.rows import raw_frame


def by_id(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["transaction_id"], []).append(r.asDict())
    return out


def test_edge_cases_rows_and_values(spark):
    silver = cleaning.silver_transactions(raw_frame(spark))
    rows = by_id(silver)
    assert silver.count() == 10
    assert sorted(rows) == ["T01", "T02", "T03", "T04", "T09", "T10", "T11", "T13", "T14"]
    assert len(rows["T01"]) == 2
    t02 = rows["T02"][0]
    assert (t02["category"], t02["price_per_unit"], t02["item"]) == ("Food", 2.5, "Bread")
    assert t02["transaction_date"] == dt.datetime(2024, 1, 6)
    assert rows["T03"][0]["quantity"] == 3 and rows["T03"][0]["discount_applied"] == "Not Applicable"
    assert rows["T04"][0]["total_spent"] == 8.0 and rows["T04"][0]["discount_applied"] == "Not Applicable"
    assert rows["T09"][0]["item"] == "Kite"
    assert rows["T10"][0]["item"] is None and rows["T10"][0]["location"] is None
    assert rows["T11"][0]["transaction_date"] == dt.datetime(2024, 1, 25)
    assert rows["T13"][0]["price_per_unit"] == 0.12
    assert rows["T14"][0]["quantity"] == 2
    assert abs(silver.agg(F.sum("total_spent")).first()[0] - 78.0) < 1e-9


def test_edge_cases_daily_summary_counts_repeats(spark):
    daily = {r["date"]: r for r in marts.daily_sales_summary(cleaning.silver_transactions(raw_frame(spark))).collect()}
    jan5 = daily[dt.date(2024, 1, 5)]
    assert (jan5["total_revenue"], jan5["total_orders"], jan5["avg_order_value"]) == (20.0, 1, 10.0)


def test_edge_cases_mismatches(spark):
    silver = cleaning.silver_transactions(raw_frame(spark))
    assert tuple(quality.total_mismatches(silver).first()) == (10, 3)
    assert tuple(quality.total_mismatches_cents(silver).first()) == (10, 3)


def test_flags_come_from_raw_values(spark):
    flagged = {r["transaction_id"]: r for r in cleaning.clean_with_flags(raw_frame(spark)).collect()}
    assert flagged["T04"]["total_missing_flag"] is False
    assert flagged["T09"]["item_missing_flag"] is True
    assert flagged["T03"]["discount_missing_flag"] is True and flagged["T03"]["quantity_missing_flag"] is True
    assert flagged["T02"]["price_missing_flag"] is True


def test_flagged_rows_equal_silver_rows(spark):
    raw = raw_frame(spark)
    flagged = cleaning.clean_with_flags(raw).drop(*[c for c in cleaning.clean_with_flags(raw).columns if c.endswith("_flag")])
    silver = cleaning.silver_transactions(raw)
    assert flagged.exceptAll(silver).count() == 0 and silver.exceptAll(flagged).count() == 0


def test_repair_audit_balances(spark):
    a = cleaning.repair_audit(raw_frame(spark)).first().asDict()
    assert a["rows_in"] == 15 and a["rows_out"] == 10 and a["rows_dropped"] == 5
    assert a["price_missing"] == 3 and a["price_eligible"] == 2 and a["price_repaired"] == 2
    assert a["quantity_eligible"] == 3 and a["quantity_repaired"] == 1
    assert a["total_missing"] == 1 and a["total_eligible"] == 1 and a["total_repaired"] == 1
    # T02, T06 (dropped later) and T09 are filled; T10 has no entry for Toys at 7.
    assert a["item_imputed"] == 3
    assert a["item_missing"] == 4


def test_lookup_prefers_first_id_then_latest_key(spark):
    # Made-up rows: two exact prices share the cent key 1.0 (1.004 and 0.996).
    rows = [
        ("A1", "C", "Food", "Apple", "1.004", "1", "1.004", "Cash", "Online", "2024-01-01", "True"),
        ("A2", "C", "Food", "Pear", "1.004", "1", "1.004", "Cash", "Online", "2024-01-01", "True"),
        ("B1", "C", "Food", "Plum", "0.996", "1", "0.996", "Cash", "Online", "2024-01-01", "True"),
        ("Z9", "C", "Food", None, "1.0", "1", "1.0", "Cash", "Online", "2024-01-01", "True"),
    ]
    lookup = {(r["category"], r["price_key"]): r["item"] for r in cleaning.item_lookup_from_raw(raw_frame(spark, rows)).collect()}
    # Entries: (Food, 1.004) -> Apple first seen at A1; (Food, 0.996) -> Plum at B1. B1 > A1 wins the key.
    assert lookup == {("Food", 1.0): "Plum"}


def test_impute_keeps_row_count_and_is_partition_independent(spark):
    raw = raw_frame(spark)
    a = cleaning.silver_transactions(raw)
    b = cleaning.silver_transactions(raw.repartition(7))
    assert a.count() == b.count() == 10
    assert a.exceptAll(b).count() == 0
