"""Hard negatives found by comparing every anchor with every row."""

from __future__ import annotations

import math


def plain_negatives(rows: list[tuple], every: int = 100) -> set[tuple]:
    """``rows`` are (id, label, vector) with unique ids."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and usable(v)]
    found = set()
    for anchor, label, own in (r for r in rows if r[0] % every == 0):
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, other, v in rows if i != anchor)
        for positive, name, _ in [s for s in scores if s[2] == label][:5]:
            hard = [s for s in scores if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            found |= {(anchor, name, k + 1, i, -positive, -score) for k, (score, i, _) in enumerate(hard[:10])}
    return found
