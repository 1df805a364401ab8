"""Locate the test tables and compare Spark results with SQL over them."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest

OWN_TABLES = [
    "web_events",
    "visit_sessions",
    "visit_refunds",
    "revenue_snapshots",
    "revenue_ledger",
    "cart_exports",
    "cart_state",
    "export_audit_log",
    "country_zones",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def tables_dir(scale: str) -> str:
    """Folder of one data size: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    root = data_root()
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


def duck(tables: str):
    """A DuckDB connection with every export of ``tables`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in OWN_TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6) + 0.0)
    if isinstance(value, int):
        return ("num", float(value)) if abs(value) < 2**53 else ("int", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_rows(df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same rows, repeats included.

    Without ``columns`` the two must also have the same columns in the same order.
    """
    if columns is None:
        assert df.columns == con.sql(sql).columns
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
