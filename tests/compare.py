"""Compare a Spark result with a DuckDB reference as multisets of normalized rows."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

import duckdb

TABLES = [
    "relation_messages", "activity_lines", "rating_lines", "level_lines",
    "graph_users", "graph_follows", "graph_commits", "list_lines", "served_lists",
]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, bool):
        return v
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def diff(spark_df, sql: str, root: str, show: int = 3) -> str | None:
    """None when equal, else a short description of the difference."""
    cols, expected = duckdb_rows(sql, root)
    got = spark_df.select(*cols).collect()
    a, b = multiset(got), multiset(expected)
    if a == b:
        return None
    extra = list((a - b).items())[:show]
    missing = list((b - a).items())[:show]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; only spark: {extra}; only duckdb: {missing}"
