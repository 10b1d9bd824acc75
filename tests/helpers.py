"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def as_bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples (order ignored, floats rounded)."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(got, expected):
    g, e = as_bag(got), as_bag(expected)
    only_got = list((g - e).elements())[:5]
    only_exp = list((e - g).elements())[:5]
    assert g == e, f"only in result: {only_got}\nonly expected: {only_exp}"
