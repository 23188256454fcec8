"""Row-multiset comparison between a Spark DataFrame and DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = (
    "order_feed", "order_events", "customer_master", "customer_feed", "product_master", "product_feed",
    "price_list_items", "promotions", "stock_levels", "stock_moves", "fx_rates", "fx_feed", "shop_records",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, float):
        return repr(round(v, 9))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, str, bool, int)) or v is None:
        return v if not isinstance(v, dt.date) else v.isoformat()
    return repr(v)


def normalized(rows, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in rows), key=repr)


def diff_rows(spark_rows, duck_rows, columns, limit=5):
    """Return a short description of differences, or '' when the multisets match."""
    a = normalized(spark_rows, columns)
    b = normalized(duck_rows, columns)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\nonly spark: {only_a}\nonly sql: {only_b}"


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols
