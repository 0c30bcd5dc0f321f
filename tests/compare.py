"""Multiset comparison of Spark rows with expected rows, doubles to a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x) for x in row)


def normalise(rows, ordered=False):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same_rows(got, expected, ordered=False):
    g = normalise(got, ordered)
    e = normalise(expected, ordered)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            elif isinstance(x, dt.datetime) and isinstance(y, dt.datetime):
                assert x == y, (a, b)
            else:
                assert x == y, (a, b)
