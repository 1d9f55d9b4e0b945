"""Franchise CSV landing, manifests, redeliveries, merging by transaction id and resuming."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow.operators import cleaning
from retailflow.plans import deliveries
from retailflow.sources.csv_files import read_csv_deliveries

HEADER = "Transaction ID,Customer ID,Category,Item,Price Per Unit,Quantity,Total Spent,Payment Method,Location,Transaction Date,Discount Applied"


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple("" if v is None else str(v) for v in row))


def test_bronze_ingest_is_repeatable(spark, sf001):
    first = _sorted_rows(deliveries.bronze_csv_ingest(spark, sf001))
    second = _sorted_rows(deliveries.bronze_csv_ingest(spark, sf001))
    assert first and second == first


def _write_delivery_files(lines: pd.DataFrame, folder: str) -> None:
    """Writes each file of a lines table back as a CSV file, lines in order."""
    for name, part in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(part.line) + "\n")


def test_csv_files_quarantine_wrong_field_counts(spark, scratch):
    # Made-up delivery file: a byte-order mark, CRLF endings, quoting, a short and a long line.
    text = "\r\n".join([
        "\ufeff" + HEADER,
        'T1,C1,"Home & Kitchen, Deluxe","Pan ""Pro""",9.5,1,9.5,Cash,Online,01/02/2024,True',
        "T2,C2,Snacks,NA,,2,#N/A,Cash,In-store,2024-01-03,",
        "T3,C3,Snacks,Chips,1.0,2",
        "T4,C4,Snacks,Chips,1.0,2,2.0,Cash,Online,2024-01-03,False,extra",
        "",
    ])
    with open(os.path.join(scratch, "f.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows, bad = read_csv_deliveries(spark, scratch)
    got = {r["transaction_id"]: r for r in rows.collect()}
    assert sorted(got) == ["T1", "T2"]
    assert got["T1"]["category"] == "Home & Kitchen, Deluxe" and got["T1"]["item"] == 'Pan "Pro"'
    assert got["T1"]["source_file"] == "f.csv"
    assert got["T2"]["item"] is None and got["T2"]["price_per_unit"] is None and got["T2"]["discount_applied"] is None
    assert sorted(r["line_text"] for r in bad.collect()) == [
        "T3,C3,Snacks,Chips,1.0,2",
        "T4,C4,Snacks,Chips,1.0,2,2.0,Cash,Online,2024-01-03,False,extra",
    ]


def test_manifest_check_against_pandas(spark, sf01):
    loads = pd.read_parquet(os.path.join(sf01, "txn_loads.parquet"))
    pos = pd.read_parquet(os.path.join(sf01, "pos_transactions.parquet"), columns=["load_id"])
    lines = pd.read_parquet(os.path.join(sf01, "pos_csv_lines.parquet"))
    data = lines[(lines.line_no != 1) & (lines.line.str.replace("\r$", "", regex=True) != "")]
    got = {r["load_id"]: r for r in deliveries.load_manifest_check(spark, sf01).collect()}
    loads = loads.sort_values(["delivered_at", "load_id"])
    seen = set()
    for _, l in loads.iterrows():
        arrived = int((pos.load_id == l.load_id).sum()) if l.source == "pos_feed" else int((data.file_name == l.file_name).sum())
        r = got[l.load_id]
        assert r["arrived_rows"] == arrived
        status = "no_manifest" if pd.isna(l.declared_rows) else ("ok" if l.declared_rows == arrived else "mismatch")
        assert r["status"] == status
        assert r["resent"] == (l.file_name in seen)
        seen.add(l.file_name)


def test_redelivered_and_lateness(spark, odd):
    pos = pd.read_parquet(os.path.join(odd, "pos_transactions.parquet"))
    got = {r["transaction_id"]: r for r in deliveries.redelivered_transactions(spark, odd).collect()}
    per = pos.groupby("transaction_id")["load_id"].nunique()
    assert set(got) == set(per[per > 1].index)
    business = list(pos.columns[:11])
    for tid in list(got)[:50]:
        versions = pos[pos.transaction_id == tid][business].astype(str).drop_duplicates()
        assert got[tid]["versions"] == len(versions)
    late = deliveries.late_arrival_profile(spark, odd).agg(F.sum("row_count")).first()[0]
    assert late == len(pos)


def test_forecast_history_latest(spark, sf001):
    h = pd.read_parquet(os.path.join(sf001, "forecast_history.parquet")).drop_duplicates()
    h["series"] = h["series"].fillna("<all>")
    h = h.sort_values(["prediction_created_at", "predicted_daily_revenue"]).groupby(["series", "transaction_date"]).tail(1)
    got = deliveries.forecast_history_latest(spark, sf001).toPandas()
    got["series"] = got["series"].fillna("<all>")
    merged = h.merge(got, on=["series", "transaction_date"], suffixes=("", "_got"))
    assert len(merged) == len(h) == len(got)
    assert (merged["predicted_daily_revenue"] == merged["predicted_daily_revenue_got"]).all()


def _silver_of_latest_pandas(spark, d):
    pos = pd.read_parquet(os.path.join(d, "pos_transactions.parquet"))
    loads = pd.read_parquet(os.path.join(d, "txn_loads.parquet"))[["load_id", "delivered_at", "source"]]
    loads = loads[loads.source == "pos_feed"]
    j = pos.merge(loads, on="load_id").sort_values(["delivered_at", "load_id"])
    latest = j.groupby("transaction_id").tail(1)[list(pos.columns[:11]) + ["load_id"]]
    raw = spark.createDataFrame(latest.astype(object).where(latest.notna(), None))
    return cleaning.silver_transactions(raw.withColumn("load_id", F.col("load_id").cast("bigint")), keep=("load_id",))
