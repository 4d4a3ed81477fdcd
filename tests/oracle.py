"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "airports", "airlines", "flights", "customers", "flewon", "flewon_changes", "messages",
    "access_log", "ratings", "txn_log", "kv_rows", "locks", "documents",
    "assignments", "enrollment", "submissions",
]


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.timedelta):
        return v.total_seconds()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalize(df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalize(cur.fetchall())


def assert_same(df, con, sql: str, check_columns: bool = True):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    if check_columns:
        assert scols == dcols, f"columns differ: spark {scols} duckdb {dcols}"
    if srows != drows:
        only_s = [r for r in srows if r not in drows][:5]
        only_d = [r for r in drows if r not in srows][:5]
        raise AssertionError(
            f"rows differ: spark {len(srows)} duckdb {len(drows)}; "
            f"only in spark {only_s}; only in duckdb {only_d}"
        )
    return len(srows)
