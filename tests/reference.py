"""Helpers to compare a query's DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = (
    "text_messages",
    "weather_lines",
    "click_events",
    "count_changelog",
    "reading_payloads",
    "click_submissions",
    "station_checkpoint",
    "count_checkpoint",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _plain(v):
    if isinstance(v, datetime.datetime):
        return v.timestamp()
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if a == b:
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def near_tie(x, rel: float = 1e-9) -> bool:
    """True when ``x`` lies within ``rel`` of a tie for rounding to one decimal."""
    if x is None or math.isnan(x) or math.isinf(x):
        return False
    tie = (math.floor(x * 10) + 0.5) / 10
    return abs(x - tie) <= rel * max(abs(x), 1e-300) or abs(x - (tie - 0.1)) <= rel * abs(x)


def diff_rows(spark_rows, ref_rows, float_cols=(), rel: float = 1e-9, limit: int = 5, tie_cols=None):
    """Multiset difference, treating ``float_cols`` positions with a tolerance.

    ``tie_cols`` maps a text column to the float columns rendered in it: the
    text may differ when one of those values lies within ``rel`` of a
    rounding tie. Returns a list of human-readable problems; empty means equal.
    """
    tie_cols = tie_cols or {}
    if len(spark_rows) != len(ref_rows):
        problems = [f"row count {len(spark_rows)} != {len(ref_rows)}"]
    else:
        problems = []

    def exact_part(r):
        return tuple(v for i, v in enumerate(r) if i not in float_cols)

    spark_rows = [tuple(_plain(v) for v in r) for r in spark_rows]
    ref_rows = [tuple(_plain(v) for v in r) for r in ref_rows]
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: (_sort_key(exact_part(r)), _sort_key(r)))
    right = sorted((tuple(r) for r in ref_rows), key=lambda r: (_sort_key(exact_part(r)), _sort_key(r)))
    for a, b in zip(left, right):
        ok = True
        for i, (x, y) in enumerate(zip(a, b)):
            if _close(x, y, rel):
                continue
            if i in tie_cols and any(near_tie(a[j]) for j in tie_cols[i]):
                continue
            ok = False
        if not ok:
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= limit:
                break
    return problems
