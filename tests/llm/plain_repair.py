"""The cheapest repair of a conversation, found by trying every edit in order of cost."""

from __future__ import annotations

import hashlib
import heapq
import re

_WHOLE, _BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)?\Z")
_SOLID = re.compile(r"[^\x20\x09-\x0D]")


def plain_repair(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters; ``faults`` has ``-`` for a sound turn, ``t`` for one that breaks off, ``x`` for one that must go."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, out = heapq.heappop(heap)
        if (i, out[-1:]) in seen:
            continue
        seen.add((i, out[-1:]))
        if i == len(roles) and _WHOLE.match(out):
            return cost, letters
        steps = [(5, "I", 0, r) for r in "ua"]
        if i < len(roles):
            steps.append((2, "D", 1, ""))
            if faults[i] != "x":
                extra = 5 * (faults[i] == "t")
                steps += [(extra, "K", 1, roles[i]), *((1 + extra, "R", 1, r) for r in "ua")]
        for price, letter, used, role in steps:
            if _BEGUN.match(out + role):
                heapq.heappush(heap, (cost + price, letters + letter, i + used, out + role))


def plain_report(rows: list[tuple]) -> tuple:
    """Gaps, blank, duplicate, truncated, illegal, cost, audit and digest for (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    counts, seen, faults = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        solid = _SOLID.findall(text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else None if solid[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults += {None: "-", "truncated": "t"}.get(fault, "x")
        if fault:
            counts[fault] += 1
    initials = "".join(r[1][:1] or " " for r in rows)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = plain_repair(initials, faults)
    out, left = [], list(rows)
    for letter in audit:
        wanted = "assistant" if out and out[-1][0][:1] == "u" else "user"
        row = (wanted, "") if letter == "I" else left.pop(0)[1:]
        if letter != "D":
            out.append((wanted, row[1]) if letter == "R" else row)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return gaps, *counts.values(), illegal, cost, audit, digest
