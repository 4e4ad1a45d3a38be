"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "car_feed", "car_log", "driver_state", "link_scores", "score_updates",
    "route_requests", "maintenance", "adjacency",
]


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]]) -> str | None:
    """None when both have the same columns and the same multiset of rows."""
    gcols, grows = got
    wcols, wrows = want
    if [c.lower() for c in gcols] != [c.lower() for c in wcols]:
        return f"columns differ: {gcols} vs {wcols}"
    g = Counter(tuple(norm(x) for x in r) for r in grows)
    w = Counter(tuple(norm(x) for x in r) for r in wrows)
    if g == w:
        return None
    extra = list((g - w).elements())[:3]
    missing = list((w - g).elements())[:3]
    return f"{sum(g.values())} vs {sum(w.values())} rows; extra {extra}; missing {missing}"
