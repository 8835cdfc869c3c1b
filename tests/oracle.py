"""Run SQL statements of job results in DuckDB over Parquet tables and compare them with Spark results."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "zones", "stations", "classes", "trains", "stops", "fares", "tickets", "passengers", "payments",
    "cancellations", "booking_requests", "cancel_requests",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v.to_integral_value() or True else v)
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def compare(spark_df, sql: str, root: str, limit_diff: int = 5):
    """Multiset equality of the Spark result and the DuckDB result, column by column in order."""
    got = rows_of([tuple(r) for r in spark_df.collect()])
    con = duck(root)
    want = rows_of(con.execute(sql).fetchall())
    missing, extra = want - got, got - want
    msg = f"{sum(missing.values())} rows missing, e.g. {list(missing)[:limit_diff]}; " \
          f"{sum(extra.values())} extra, e.g. {list(extra)[:limit_diff]}"
    assert not missing and not extra, msg
