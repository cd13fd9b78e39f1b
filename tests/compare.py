"""Helpers to compare a job's output with expected-result SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from lendlake.sources.schemas import SCHEMAS


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, places: int | None):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places if places is not None else 6)
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    return v


def rows_of_spark(df, cols):
    return [tuple(_norm(r[c], 6) for c in cols) for r in df.select(*cols).collect()]


def rows_of_sql(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(r[i], 6) for i in idx) for r in res.fetchall()]


def diff(spark_rows, sql_rows, limit: int = 5):
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return only_spark, only_sql


def assert_same(spark_df, con, sql, columns=None):
    """The job's rows equal the SQL's rows as a multiset over ``columns`` (default: all job columns)."""
    cols = columns or spark_df.columns
    a = rows_of_spark(spark_df, cols)
    b = rows_of_sql(con, sql, cols)
    only_spark, only_sql = diff(a, b)
    assert not only_spark and not only_sql, f"job-only rows {only_spark}; sql-only rows {only_sql}"
    return len(a)
