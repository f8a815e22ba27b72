"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np

SOURCE_TABLES = (
    "shop_orders",
    "shop_customers",
    "order_payments",
    "order_lines",
    "sellers",
    "products",
    "category_names",
    "order_reviews",
    "geolocation",
    "order_updates",
)


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(f"{float(v):.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    return v


def canonical(rows):
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, root: str, limit: int = 5):
    cols, expected = duckdb_rows(sql, root)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = canonical(spark_df.collect())
    want = canonical(expected)
    if got != want:
        only_got = [r for r in got if r not in set(want)][:limit]
        only_want = [r for r in want if r not in set(got)][:limit]
        raise AssertionError(
            f"rows differ: spark {len(got)} duckdb {len(want)}\n"
            f"spark only: {only_got}\nduckdb only: {only_want}"
        )
