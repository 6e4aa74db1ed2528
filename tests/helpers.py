"""Comparison helpers shared by the tests."""

import datetime
import math


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, datetime.datetime) and v.tzinfo:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(v):
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, expected) -> bool:
    """Multiset equality of rows, floats compared to a relative 1e-9."""
    g = sorted((norm(tuple(r)) for r in got), key=lambda r: repr(_key(r)))
    e = sorted((norm(tuple(r)) for r in expected), key=lambda r: repr(_key(r)))
    return len(g) == len(e) and all(_close(a, b) for a, b in zip(g, e))


def rows(df):
    return [tuple(r) for r in df.collect()]
