"""Comparison of a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("spend_daily", "ad_accounts", "business_profiles", "business_users",
          "account_status_log", "ad_reviews", "ad_creatives", "ad_objects",
          "wallet_orders", "subscriptions", "fx_rates", "ad_metrics", "customer_lists",
          "charges", "balance_transactions")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}") if f != 0 else 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def assert_same(df, sql: str, con, ordered: bool = False):
    """Assert the Spark DataFrame ``df`` and ``sql`` give the same rows."""
    cols = df.columns
    rel = con.sql(sql)
    duck_cols = rel.columns
    assert sorted(cols) == sorted(duck_cols), (cols, duck_cols)
    spark_rows = [r.asDict() for r in df.collect()]
    duck_rows = [dict(zip(duck_cols, t)) for t in rel.fetchall()]
    if ordered:
        a = [tuple(_norm(r[c]) for c in cols) for r in spark_rows]
        b = [tuple(_norm(r[c]) for c in cols) for r in duck_rows]
        assert a == b
        return len(a)
    a, b = _rows(spark_rows, cols), _rows(duck_rows, cols)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum(a.values())} spark rows vs {sum(b.values())} duckdb rows\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
    return sum(a.values())
