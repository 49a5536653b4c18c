"""Comparison helpers: run reference SQL in DuckDB and compare row multisets with Spark output."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ["rental_orders", "identity_map", "user_details", "skus", "delivery_addresses", "pay_plan",
          "order_notes", "account_credit", "credit_checks", "risk_profiles", "phone_contacts", "logins"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable form of one value: numbers by value, times as ISO text, containers recursively."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return sorted((tuple(canon(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(left, right, label=""):
    if left == right:
        return
    ls, rs = set(left), set(right)
    only_l = [r for r in left if r not in rs][:5]
    only_r = [r for r in right if r not in ls][:5]
    raise AssertionError(f"{label}: {len(left)} vs {len(right)} rows\nonly spark: {only_l}\nonly sql: {only_r}")
