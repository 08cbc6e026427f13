"""Compare a Spark result with the same report written independently in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb


def duckdb_for(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in sorted(os.listdir(base_dir)):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            path = os.path.join(base_dir, file)
            files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(df, con, sql: str, float_tol: float = 1e-6) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as readable messages."""
    s_cols, s_rows = rows_of_spark(df)
    q_cols, q_rows = rows_of_sql(con, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in q_cols]:
        problems.append(f"columns differ: spark {s_cols} vs sql {q_cols}")
        return problems
    if len(s_rows) != len(q_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(q_rows)}")
    s_sorted, q_sorted = sorted(s_rows, key=_key), sorted(q_rows, key=_key)
    for a, b in zip(s_sorted, q_sorted):
        for col, x, y in zip(s_cols, a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > float_tol * max(1.0, abs(x), abs(y)):
                    problems.append(f"{col}: {x} vs {y} in {a} / {b}")
            elif x != y:
                problems.append(f"{col}: {x!r} vs {y!r} in {a} / {b}")
        if len(problems) > 10:
            break
    return problems
