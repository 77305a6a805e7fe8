"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("geo_trips", "zoned_trips", "zones", "trip_lines")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), round(x, 6) if isinstance(x, float) else str(x)) for x in row)


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> str | None:
    """None when the two row lists are equal as multisets (floats within tolerance), else a message."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    a = sorted((tuple(_norm(x) for x in r) for r in a), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in b), key=_key)
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return f"values differ: {ra} vs {rb}"
            elif x != y:
                return f"values differ: {ra} vs {rb}"
    return None
