"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("action_log", "action_updates", "log_lines")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.8g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.date) and not isinstance(b, datetime.datetime):
        return a.date() == b and a.time() == datetime.time(0)
    return a == b


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when equal)."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems
