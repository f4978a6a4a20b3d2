"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re
from collections import Counter

import duckdb

TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events",
          "documents", "labels", "pages", "request_files", "member_lines", "response_staging",
          "message_log", "spans", "discount_events", "landing_lines", "shop_orders",
          "order_items", "customer_cells", "item_categories", "category_codes"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    used = [t for t in TABLES if re.search(rf"\b{t}\b", sql)]
    for t in used:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, sql: str, base_dir: str):
    cols, expected = duck_rows(sql, base_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:5]} extra {list(extra)[:5]}"
