"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ["stores", "suppliers", "products", "inventory_ledger", "order_lines", "purchase_orders",
                 "goods_receipts"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("0", "")
    return ("s", v)


def _close(a, b, tol: float) -> bool:
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return a == b


def _sort_key(row):
    return tuple((t, f"{x:.6e}") if t == "n" else (t, str(x)) for t, x in row)


def assert_same_rows(df, sql: str, data_dir: str, tol: float = 1e-9, ordered: bool = False):
    """Spark rows equal the reference rows as multisets (or in order), columns by name."""
    s_cols = df.columns
    s_rows = [tuple(r) for r in df.collect()]
    d_cols, d_rows = duck_rows(sql, data_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    a = [tuple(_norm(v) for v in r) for r in s_rows]
    b = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, tol) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark {s_rows and x}\n sql   {y}")
