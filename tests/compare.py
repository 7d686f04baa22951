"""Row comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tagspark.sources.tables import SHOP_TABLES, table_path


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def norm_rows(rows):
    return [tuple(norm(x) for x in r) for r in rows]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SHOP_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(expected, actual, ordered: bool = False):
    """None when equal, else a short description of the difference."""
    e, a = norm_rows(expected), norm_rows(actual)
    if not ordered:
        e, a = sorted(e, key=repr), sorted(a, key=repr)
    if e == a:
        return None
    missing = [r for r in e if r not in set(a)][:5]
    extra = [r for r in a if r not in set(e)][:5]
    return f"{len(e)} expected vs {len(a)} actual rows; missing {missing}; extra {extra}"
