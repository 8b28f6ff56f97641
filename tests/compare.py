"""Order-insensitive comparison of result rows from Spark and DuckDB.

Exact values (integers, decimals, text, dates) must match exactly; floating
point values match within a small relative tolerance, since two engines may
add the same numbers in different orders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter, defaultdict

TOLERANCE = 1e-9


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    exact, floats = [], []
    for v in row:
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(_norm(v))
    return tuple(exact), floats


def as_multiset(rows) -> Counter:
    """Exact parts of the rows, counted (floats replaced by a placeholder)."""
    return Counter(_split(row)[0] for row in rows)


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)


def same_rows(left, right) -> bool:
    """True when both sides hold the same rows, floats within the tolerance."""
    if as_multiset(left) != as_multiset(right):
        return False
    groups = defaultdict(lambda: ([], []))
    for row in left:
        key, floats = _split(row)
        groups[key][0].append(floats)
    for row in right:
        key, floats = _split(row)
        groups[key][1].append(floats)
    for a, b in groups.values():
        for fa, fb in zip(sorted(a), sorted(b)):
            if not all(_close(x, y) for x, y in zip(fa, fb)):
                return False
    return True


def diff(left, right, limit: int = 5) -> str:
    a, b = as_multiset(left), as_multiset(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only left: {only_a}\nonly right: {only_b}"
