"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["products", "shop_customers", "employees", "share_files", "log_records", "log_routes",
          "index_docs", "events", "customer", "documents", "part", "orders",
          "lineitem", "nation", "share_manifest"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        v = float(v)
        if math.isnan(v):
            return "NaN"
    if isinstance(v, float):
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}") if isinstance(v, float) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    names = df.columns
    return names, Counter(tuple(_norm(r[c]) for c in names) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in res.fetchall())


def compare(df, con, sql: str) -> str | None:
    """None when equal as multisets (same column names), else a short description."""
    sn, srows = rows_of_spark(df)
    dn, drows = rows_of_sql(con, sql)
    if sn != dn:
        return f"columns differ: spark {sn} vs sql {dn}"
    if srows == drows:
        return None
    only_s = srows - drows
    only_d = drows - srows
    return (f"{sum(only_s.values())} rows only in spark, {sum(only_d.values())} only in sql; "
            f"e.g. spark {list(only_s)[:2]} sql {list(only_d)[:2]}")
