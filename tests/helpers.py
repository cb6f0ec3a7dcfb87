"""Comparison helpers: Spark results against DuckDB reference SQL or Python."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

ORDER_RECORDS_SCHEMA = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, "
    "customer_id string, product_id string, quantity int, price string, discount double, profit double, "
    "source_file string, loaded_at timestamp"
)
CUSTOMER_SHEET_SCHEMA = (
    "customer_id string, customer_name string, country string, segment string, exported_at timestamp, "
    "sheet_file string, sheet_row int"
)
PRODUCT_LIST_SCHEMA = "product_id string, category string, sub_category string, product_name string"


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.6g}" if abs(v) < 1e-3 else f"{round(v, 6):.6f}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(norm(x) for x in v))
    if isinstance(v, bool):
        return (4, str(v))
    return (5, str(v))


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_matches_sql(df, con, sql, ordered=False):
    got = rows_of(df)
    cursor = con.execute(sql)
    want = [tuple(norm(x) for x in r) for r in cursor.fetchall()]
    assert df.columns == [d[0] for d in cursor.description]
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want)
    assert got == want
