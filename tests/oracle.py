"""Comparing a Spark result with DuckDB running reference SQL over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

LANDED = ("pos_transactions", "pos_csv_lines", "txn_loads", "forecast_history")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in LANDED:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _canon(v):
    """One representation per value: None for missing, ISO text for dates and times."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_canon(v) for v in rec))
    return out


def _sort_key(row, float_idx):
    key = []
    for i, v in enumerate(row):
        if i in float_idx:
            key.append((v is None, round(v, 4) if v is not None else 0.0))
        else:
            key.append((v is None, str(v) if v is not None else ""))
    return key


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6):
    """Order-insensitive equality of rows; doubles compared with a tolerance."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"columns differ: {list(expected.columns)} vs {cols}"
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs reference {len(expected)}"
    float_idx = {i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() in ("double", "float")}
    a = sorted(_rows(got, cols), key=lambda r: _sort_key(r, float_idx))
    b = sorted(_rows(expected, cols), key=lambda r: _sort_key(r, float_idx))
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if i in float_idx and x is not None and y is not None:
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), f"{cols[i]}: {x} vs {y} in {ra} / {rb}"
            else:
                assert x == y, f"{cols[i]}: {x!r} vs {y!r} in {ra} / {rb}"
