import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from retailflow.functions import calendar, numeric, parsing


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_null_tokens_are_exact_matches(spark):
    df = one_col(spark, ["", "N/A", " N/A", "nan", "NaN", "none", "None", "#N/A N/A", "x", None])
    got = [r[0] for r in df.select(parsing.null_if_token("s")).collect()]
    assert got == [None, None, " N/A", None, None, "none", None, None, "x", None]


def test_strip_removes_unicode_edges_only(spark):
    df = one_col(spark, ["  Food  ", "Food ", " Fresh Produce\t", "Dairy & Eggs", "a  b"])
    got = [r[0] for r in df.select(parsing.strip_whitespace("s")).collect()]
    assert got == ["Food", "Food", "Fresh Produce", "Dairy & Eggs", "a  b"]


def test_decimal_guard(spark):
    vals = ["4.5", "12.0", "-3", "+2", ".5", "1e3", "2.5E-1", "NaN", "inf", "12,50", "$9.99", "1d", "2f", "-", " 3", None,
            "1e400", "-1e999", "1e-400"]
    got = [r[0] for r in one_col(spark, vals).select(parsing.parse_decimal("s")).collect()]
    assert got == [4.5, 12.0, -3.0, 2.0, 0.5, 1000.0, 0.25, None, None, None, None, None, None, None, None, None,
                   None, None, 0.0]


def test_date_formats_in_order(spark):
    vals = ["2024-01-05", "6/1/2024", "31/02/2024", "01/25/2024", "2023-10-06 12:56:32", "2024-7-5",
            "12/25/2024", "3/4/2024", "1-2-2024", "TBD", "2024-01-05T10:00:00", " 2024-01-05", None,
            "2024-02-30 10:00:00", "2024-01-05 25:00:00"]
    got = [r[0] for r in one_col(spark, vals).select(parsing.parse_event_time("s")).collect()]
    assert got == [
        dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6), None, dt.datetime(2024, 1, 25),
        dt.datetime(2023, 10, 6, 12, 56, 32), dt.datetime(2024, 7, 5), dt.datetime(2024, 12, 25),
        dt.datetime(2024, 4, 3), dt.datetime(2024, 2, 1), None, None, None, None, None, None,
    ]


def test_datetime_parse_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this day does not exist in New York local time; the value is zone-free.
        got = one_col(spark, ["2024-03-10 02:30:00"]).select(parsing.parse_event_time("s")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


def test_discount_labels(spark):
    vals = ["True", "TRUE", "true", "False", "FALSE", "false", "yes", "0", "", None, " True"]
    got = [r[0] for r in one_col(spark, vals).select(parsing.discount_label("s")).collect()]
    assert got == ["Yes"] * 3 + ["No"] * 3 + ["Not Applicable"] * 5


def test_rounding_kinds(spark):
    df = one_col(spark, [1.015, 2.675, 0.125, -1.005, 2.5], "x double")
    even = [r[0] for r in df.select(numeric.round_half_even("x", 2)).collect()]
    away = [r[0] for r in df.select(numeric.round_half_away("x", 2)).collect()]
    # Half-even rounding of the scaled binary value, as array libraries round.
    assert even == [float(np.rint(v * 100) / 100) for v in (1.015, 2.675, 0.125, -1.005, 2.5)]
    assert even[0] == 1.01 and even[2] == 0.12
    assert away == [1.02, 2.68, 0.13, -1.01, 2.5]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 10, 6),), (dt.date(2024, 10, 7),), (dt.date(2024, 10, 5),)], "d date")
    got = df.select(calendar.day_of_week_sunday0("d"), calendar.weekend_flag("d"), calendar.day_name("d"),
                    calendar.month_abbrev(F.month("d"))).collect()
    assert [tuple(r) for r in got] == [(0, 1, "Sunday", "Oct"), (1, 0, "Monday", "Oct"), (6, 1, "Saturday", "Oct")]


def test_pearson_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None), (None, 1.0, 7.0)], "a double, b double, c double")
    r = df.agg(numeric.pearson("a", "b").alias("ab"), numeric.pearson("a", "c").alias("ac")).first()
    assert r["ab"] is None
    assert abs(r["ac"] - 1.0) < 1e-12


def test_no_sixtieth_second_and_no_trailing_newline(spark):
    from retailflow.functions.parsing import parse_decimal, parse_event_time

    rows = spark.createDataFrame([("2024-01-02 10:59:60", "12\n"), ("2024-01-02 10:59:59", "12")], "d string, n string")
    got = [(str(r.d), r.n) for r in rows.select(parse_event_time("d").alias("d"), parse_decimal("n").alias("n")).collect()]
    assert got == [("None", None), ("2024-01-02 10:59:59", 12.0)]
