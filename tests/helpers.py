"""Comparison helpers for Spark results against DuckDB or hand-written rows."""

from __future__ import annotations

import math


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def normalise_rows(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def spark_rows(df, digits: int = 6):
    return normalise_rows([tuple(r) for r in df.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6):
    return normalise_rows(con.execute(sql).fetchall(), digits)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(df, con, sql: str, digits: int = 3):
    """Rows equal as multisets; floats within a relative 1e-9."""
    got = sorted((tuple(r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(_plain(x), _plain(y)) for x, y in zip(g, w)), \
            f"{g} != {w}"


def _plain(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((v is None, f"{v:.3f}" if isinstance(v, float) else str(_plain(v))) for v in row)
