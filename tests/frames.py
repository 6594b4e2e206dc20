"""Helpers to compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from fuelcast.schemas import ARCHIVE_TABLE, ENVELOPES_TABLE, STATIONS_TABLE


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3)
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def rows(values, columns, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in values]
    return sorted(out, key=lambda t: tuple((x is None, str(_coarse(x))) for x in t))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def same_rows(left: list[tuple], right: list[tuple], tol: float = 1e-7) -> bool:
    """Row multisets equal, floats within ``tol`` (rows are sorted on coarse values)."""
    return len(left) == len(right) and all(_close(a, b, tol) for a, b in zip(left, right))


def spark_rows(df, digits: int = 9) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows([r.asDict() for r in df.collect()], cols, digits)


def duckdb_rows(sql: str, data_dir: str, columns: list[str], digits: int = 9) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (ARCHIVE_TABLE, STATIONS_TABLE, ENVELOPES_TABLE):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows(records, columns, digits)


def diff(left: list[tuple], right: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"only in spark ({sum((a - b).values())}): {only_left}\nonly in sql ({sum((b - a).values())}): {only_right}"
