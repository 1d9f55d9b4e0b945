"""Exported files as they are read by others, and small histories worked out by hand."""

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailflow.models import training as tr
from retailflow.models.features import TARGET
from retailflow.operators import quality, reports
from retailflow.plans import deliveries as landing
from retailflow.plans import forecasting, silver
from retailflow.schema import BUSINESS_COLUMNS, MISSING_FLAGS
from tests.oracle import assert_same_rows


def csv_text(folder):
    files = glob.glob(os.path.join(folder, "*.csv"))
    return [open(f, encoding="utf-8").read() for f in files]


def test_flagged_export_holds_the_returned_rows(spark, odd, scratch):
    out = os.path.join(scratch, "flagged")
    rows = silver.flagged_clean_export(spark, odd, out)
    read_back = spark.read.schema(rows.schema).option("header", True).option("escape", '"').csv(out)
    assert_same_rows(read_back, rows.toPandas())
    assert all(text.splitlines()[0].split(",")[-5:] == list(MISSING_FLAGS.values()) for text in csv_text(out))


def test_comparison_export_is_one_file_of_four_columns(spark, scratch, monkeypatch):
    scores = [("Naive (lag_1)", 3.5, 4.25, None, "weak"), ("Linear Regression", 1.0, 2.0, 0.9512, "strong")]
    frame = spark.createDataFrame(scores, "model string, mae double, rmse double, r2 double, r2_band string")
    monkeypatch.setattr(forecasting, "model_comparison", lambda *_: frame)
    out = os.path.join(scratch, "export")
    for _ in range(2):
        got = forecasting.model_comparison_export(spark, "unused", out)
        assert [tuple(r) for r in got.collect()] == [s[:4] for s in scores]
        assert csv_text(out) == ['model,mae,rmse,r2\nNaive (lag_1),3.5,4.25,""\nLinear Regression,1.0,2.0,0.9512\n'.replace('""', "")]


def test_boosting_learns_a_step(spark):
    rows = spark.range(400).select((F.col("id") % 20).cast("double").alias("x"), (F.col("id") % 7).cast("double").alias("noise"))
    rows = rows.withColumn(TARGET, F.when(F.col("x") < 8, 100.0).otherwise(300.0) + F.when(F.col("x") > 15, 50.0).otherwise(0.0))
    model = tr.fit_boosting(rows, ["x", "noise"])
    new = spark.createDataFrame([(3.0, 1.0, 100.0), (7.4, 6.0, 100.0), (12.0, 0.0, 300.0), (19.0, 5.0, 350.0)], f"x double, noise double, {TARGET} double")
    for r in tr.predict(model, new, keep=(TARGET,)).collect():
        assert r["prediction"] == pytest.approx(r[TARGET], rel=1e-3)


def test_prices_are_written_without_exponent(spark):
    prices = [4.5, 12.0, 12_000_000.0, 123456789.25, 0.0001, -2.5e7]
    got = spark.createDataFrame([(k, p) for k, p in enumerate(prices)], "k int, p double").select("k", quality.shortest_decimal("p").alias("t"))
    assert [r.t for r in got.orderBy("k").collect()] == ["4.5", "12.0", "12000000.0", "123456789.25", "0.0001", "-25000000.0"]


def test_landing_a_folder_keeps_lines_apart(spark, scratch):
    # Made-up deliveries: an open quote, a repeated header, a repeated line and a line that is cut short.
    folder = os.path.join(scratch, "in")
    os.mkdir(folder)
    line = "T1,C1,Food,Bread,2.5,4,10,Cash,Online,2024-01-05,True"
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write("\r\n".join(["﻿header", line, 'T2,"C2,Food,Bread,2.5,4,10,Cash,Online,2024-01-05,True', line, "header", "", ""]).encode())
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write(b"header\nT3,NA,,Bread \t,2.5,4,10,Cash,Online,2024-01-05,True")
    for _ in range(2):
        rows = landing.csv_file_ingest(spark, folder, os.path.join(scratch, "out"))
        assert sorted((r.transaction_id, r.customer_id, r.category, r.item, r.source_file) for r in rows.collect()) == [
            ("T1", "C1", "Food", "Bread", "a.csv"), ("T1", "C1", "Food", "Bread", "a.csv"), ("T2", '"C2', "Food", "Bread", "a.csv"),
            ("T3", None, None, "Bread \t", "b.csv")]
        bad = spark.table("bronze.bronze_file_quarantine").collect()
        assert [(r.file_name, r.line_text, r.field_count) for r in bad] == [("a.csv", "header", 1)]


@pytest.fixture(scope="module")
def corrected(spark):
    """Deliveries made up for the test: a late sale, a correction, a version that cleaning drops, and a re-sent one."""
    sale = lambda load, t, total, date, price="1": (t, "C1", "Food", "Bread", price, total, total, "Cash", "Online", date, "True", load)
    rows = [sale(1, "A", "10", "2024-01-05"), sale(1, "B", "20", "2024-01-06"), sale(1, "B", "20", "2024-01-06"), sale(1, "C", "5", "2024-01-07"),
            sale(2, "A", "10", "2024-01-05"), sale(2, "B", "25", "2024-01-06"), sale(2, "D", "40", "2024-01-31"),
            sale(3, "C", "5", "no date"), sale(9, "A", "99", "2024-01-05")]
    loads = [(1, dt.datetime(2024, 1, 10)), (2, dt.datetime(2024, 2, 3)), (3, dt.datetime(2024, 2, 5))]
    return (spark.createDataFrame(rows, ", ".join(f"{c} string" for c in BUSINESS_COLUMNS) + ", load_id bigint"),
            spark.createDataFrame([(i, "pos_feed", t) for i, t in loads], "load_id bigint, source string, delivered_at timestamp_ntz"))


def test_retention_by_hand(spark):
    sales = [("a", "2024-01-31", 1.0), ("a", "2024-03-01", 2.0), ("a", "2024-03-09", 3.0), ("b", "2024-01-01", 4.0), ("c", "2024-03-02", 5.0), (None, "2024-01-01", 9.0)]
    silver_rows = spark.createDataFrame(sales, "customer_id string, d string, total_spent double").withColumn("transaction_date", F.col("d").cast("timestamp_ntz"))
    got = sorted((str(r.cohort_month), *tuple(r)[1:]) for r in reports.customer_retention(silver_rows).collect())
    assert got == [("2024-01-01", 0, 2, 2, 1.0, 5.0), ("2024-01-01", 2, 2, 1, 0.5, 5.0), ("2024-03-01", 0, 1, 1, 1.0, 5.0)]


def test_scores_and_pairs_by_hand(spark):
    values = pd.DataFrame({"v": [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 4.0, 5.0, 6.0, 6.0]})
    got = reports.fifths(spark.createDataFrame(values), ["v"]).distinct().collect()
    assert {r.v: r.v_score for r in got} == {1.0: 1, 2.0: 2, 3.0: 3, 4.0: 4, 5.0: 4, 6.0: 5}
    bought = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("c", "y"), ("c", None), (None, "x"), ("d", "z")]
    pairs = reports.item_copurchases(spark.createDataFrame(bought, "customer_id string, item string")).collect()
    assert [tuple(r) for r in pairs] == [("x", "y", 2, 2, 1, 0.5, 0.5, 1.0)]
