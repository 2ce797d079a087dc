"""Comparison helpers: Spark results against DuckDB reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("partner_a_users", "partner_b_users", "csv_lines", "workbooks", "final_users_current", "load_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _canon(v.item())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    return v


def rows_of_spark(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(_canon(r[c]) for c in cols) for r in df.select(*cols).collect())


def rows_of_sql(con, sql: str, cols) -> Counter:
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return Counter(tuple(_canon(v) for v in row) for row in rel.fetchall())


def assert_same_rows(spark_df, con, sql: str, cols=None) -> None:
    cols = cols or spark_df.columns
    got = rows_of_spark(spark_df, cols)
    want = rows_of_sql(con, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
