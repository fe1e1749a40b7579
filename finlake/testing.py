"""Helpers for comparing DataFrame results with reference results."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter
from decimal import Decimal


# Floats closer to zero than this compare as zero: sums taken in another order can leave
# a residue of a few ulps where the exact result is 0.
ZERO_TOLERANCE = 1e-12


def normalize_value(v, digits: int = 9):
    """A hashable, comparable form of one cell: floats to ``digits`` significant digits."""
    if v is None:
        return None
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if abs(f) < ZERO_TOLERANCE:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize_value(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return normalize_value(v.tolist(), digits)
    return v


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normalize_value(v, digits) for v in r) for r in rows)


def diff_multisets(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in first ({sum((a - b).values())}): {only_a}\nonly in second ({sum((b - a).values())}): {only_b}"
