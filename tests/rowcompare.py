"""Compare two result sets as multisets of rows, with a relative tolerance on floats."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)):
            out.append((2, f"{float(v):.6e}"))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None when equal as multisets (floats within ``rel``), else a short description."""
    g = sorted(([_norm(v) for v in r] for r in got), key=_key)
    w = sorted(([_norm(v) for v in r] for r in want), key=_key)
    if len(g) != len(w):
        gs = {tuple(map(str, r)) for r in g}
        ws = {tuple(map(str, r)) for r in w}
        return f"{len(g)} rows vs {len(w)}; only got: {sorted(gs - ws)[:3]}; only want: {sorted(ws - gs)[:3]}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"row differs: got {a} want {b}"
    return None
