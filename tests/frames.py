"""Order-insensitive comparison of result tables in tests."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple, pd.Timestamp)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(obj, columns, digits: int = 10) -> list:
    """Normalised, sorted row tuples from a Spark DataFrame, pandas frame or row list."""
    if hasattr(obj, "toPandas") and hasattr(obj, "collect"):
        recs = [tuple(r[c] for c in columns) for r in obj.collect()]
    elif isinstance(obj, pd.DataFrame):
        recs = [tuple(r) for r in obj[list(columns)].itertuples(index=False, name=None)]
    else:
        recs = [tuple(r) for r in obj]
    out = [tuple(_norm(v, digits) for v in r) for r in recs]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual, expected, columns, digits: int = 10, rel: float = 1e-9):
    """Same multiset of rows; floats compared with a relative tolerance."""
    a = rows_of(actual, columns, 15)
    e = rows_of(expected, columns, 15)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    key = lambda t: tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0)) for x in t)
    a.sort(key=key)
    e.sort(key=key)
    for x, y in zip(a, e):
        assert _close(x, y, rel), f"first difference:\n  got      {x}\n  expected {y}"
