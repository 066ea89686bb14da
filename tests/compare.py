"""Order-insensitive comparison of query results from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

DIGITS = 6


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return round(float(v), DIGITS)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, DIGITS) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    try:
        import numpy as np
        if isinstance(v, np.ndarray):
            return tuple(norm(x) for x in v.tolist())
        if isinstance(v, np.generic):
            return norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in values)


def spark_rows(df) -> Counter:
    return rows_of(df.collect())


def duck_rows(con, sql: str) -> Counter:
    return rows_of(con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"
