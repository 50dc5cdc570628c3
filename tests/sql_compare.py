"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["stations", "pollutants", "occasions", "measurements", "observations", "feed_pages", "export_lines"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple(
        (x is None, str(type(x)), (round(x, 6), x) if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def canonical(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def mismatch(a, b):
    """None if the two canonical row lists agree (doubles to 1e-9), else a sample."""
    if len(a) != len(b):
        return ("row count", len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return (ra, rb)
            elif x != y:
                return (ra, rb)
    return None
