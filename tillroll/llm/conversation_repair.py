"""Repair of conversations whose turns don't alternate: the cheapest edits, found by branch and bound.

A sound conversation has the roles ``system? (user assistant)+`` by their first
letters, or no turns at all. Each turn is kept (free), given another role (1)
or deleted (2), and turns without text may be inserted (5). A blank turn and
one said before must go; one that breaks off may stay at a price (5).

The search goes depth first with a stack of its own. A part of a repair is
given up when its cost and the least that the remaining turns can cost exceed
the best whole repair so far, or when a better part is known that leads to the
same place: as many turns dealt with, and the same role last. What remains is
the cheapest repair; of equally cheap ones, that with the least letters.

The search sees two letters per turn and never a text. A long conversation is
searched in blocks, each carrying on from the best repair for every role that
the one before can end with, so time grows with its length and memory stays at
a few bytes per turn. Texts meet their edits by conversation and place, so
Spark spreads those of a long conversation over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import map_rows, stored

REROLE, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
BLOCK = 16
WHITE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}

# What the repaired turns so far end with: nothing, a system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
_WANTED = {_START: "u", _SYSTEM: "u", _USER: "a", _ASSISTANT: "u"}

_MARKS = {None: "-", "truncated": "t", "blank": "x", "duplicate": "x"}


def _bounds(roles: str, faults: str) -> list[int]:
    """The least that the turns from each place on can cost: faults, and sound neighbours with one role."""
    least = [0] * (len(roles) + 2)
    for i in range(len(roles) - 1, -1, -1):
        if faults[i] != "-":
            least[i] = least[i + 1] + DELETE
        elif faults[i + 1 : i + 2] == "-" and roles[i] == roles[i + 1]:
            least[i] = max(least[i + 1], least[i + 2] + REROLE)
        else:
            least[i] = least[i + 1] + (roles[i] not in "sua") * REROLE
    return least


def _edits(role: str, fault: str, last: int) -> Iterator[tuple[int, str, int, int]]:
    """What can be done next: cost, letter, turns used up, and what the repaired turns then end with."""
    wanted = _WANTED[last]
    if fault in ("-", "t"):
        extra = BROKEN_OFF if fault == "t" else 0
        if role in _NEXT[last]:
            yield extra, "K", 1, _NEXT[last][role]
        if role != wanted:
            yield REROLE + extra, "R", 1, _NEXT[last][wanted]
    if fault:
        yield DELETE, "D", 1, last
    yield INSERT, "I", 0, _NEXT[last][wanted]


def cheapest(
    roles: str, faults: str, begins: dict[int, tuple[int, str]], ends: tuple[int, ...]
) -> tuple[int, str, int] | None:
    """Cost, letters and last role of the best repair that begins and ends as told; None if there is none.

    ``roles`` has the first letter of each turn's role, ``faults`` a ``-`` for a
    sound turn, ``t`` for one that breaks off and ``x`` for one that must go.
    ``begins`` gives cost and letters so far by last role.
    """
    n, least = len(roles), _bounds(roles, faults)
    known: list[dict[int, tuple[int, str]]] = [{} for _ in range(n + 1)]
    best: tuple[int, str, int] | None = None
    stack = [(cost, letters, 0, last) for last, (cost, letters) in sorted(begins.items(), key=lambda b: b[1], reverse=True)]
    for cost, letters, _, last in stack:
        known[0][last] = (cost, letters)
    while stack:
        cost, letters, i, last = stack.pop()
        if known[i][last] != (cost, letters):
            continue
        if best and (cost + least[i], letters) > (best[0], best[1][: len(letters)]):
            continue
        if i == n and last in ends and (best is None or (cost, letters) < best[:2]):
            best = (cost, letters, last)
        role, fault = (roles[i], faults[i]) if i < n else ("", "")
        for price, letter, used, then in sorted(_edits(role, fault, last), reverse=True):
            if max(ends) < min(then, _USER):
                continue
            part = (cost + price, letters + letter)
            if then not in known[i + used] or part < known[i + used][then]:
                known[i + used][then] = part
                stack.append((*part, i + used, then))
    return best


def repair(roles: str, faults: str, block: int = BLOCK) -> str:
    """The letters of the cheapest repair: K (keep), R (other role), D (delete) and I (insert), in order.

    Between blocks, the letters so far shrink to a rank that sorts in the same
    way. One repair's letters can only go on from another's by inserts, which
    the rank keeps.
    """
    begins, trail = {_START: (0, "")}, []
    for at in range(0, max(1, len(roles)), block):
        part = (roles[at : at + block], faults[at : at + block])
        if at + block >= len(roles):
            found = [cheapest(*part, begins, (_START, _ASSISTANT))]
        else:
            found = [cheapest(*part, begins, (end,)) for end in range(4)]
        found = sorted((f for f in found if f), key=lambda f: f[1])
        heads = {letters: last for last, (_, letters) in begins.items()}
        step, begins, base, rank = {}, {}, None, 0
        for cost, letters, last in found:
            head = max((h for h in heads if letters.startswith(h)), key=len)
            step[last] = (heads[head], letters[len(head) :])
            if base is None or not letters.startswith(base):
                base, rank = letters, rank + 1
            begins[last] = (cost, str(rank) + letters[len(base) :])
        trail.append(step)
    last, parts = next(iter(trail[-1])), []
    for step in reversed(trail):
        last, letters = step[last]
        parts.append(letters)
    return "".join(reversed(parts))


def _edited(name: int, roles: str, faults: str) -> Iterator[tuple]:
    """One row per edit of a conversation."""
    place, last = 0, _START
    for step, edit in enumerate(repair(roles, faults)):
        wanted = _WANTED[last]
        cost = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if edit != "I":
            place += 1
            cost += BROKEN_OFF * (edit != "D" and faults[place - 1] == "t")
        if edit != "D":
            last = _NEXT[last][roles[place - 1] if edit == "K" else wanted]
        yield name, step, edit, None if edit == "I" else place, ROLES[wanted] if edit in "RI" else None, cost


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of every conversation; their turns come sorted by conversation and place."""
    name, roles, faults = None, [], []
    for batch in batches:
        for own, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))):
            if own != name:
                if roles:
                    yield from _edited(name, "".join(roles), "".join(faults))
                name, roles, faults = own, [], []
            roles.append(initial or " ")
            faults.append(_MARKS[fault])
    if roles:
        yield from _edited(name, "".join(roles), "".join(faults))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row per edit in order.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns go by ``turn`` (null first), ties by role and text. Null
    roles and texts count as empty; rows without ``conv_id`` belong to no
    conversation and are left out. An empty table gives an empty result.

    Returns ``conv_id, step, edit`` (K, R, D or I), ``turn, was_role, fault`` of
    the turn before the edit (null for an inserted one), ``role, text`` of the
    turn after it (also for deleted turns, which keep theirs), and ``cost``. The
    repaired conversation has the rows whose edit isn't D. ``fault`` is the
    first of blank, duplicate (role and text came before) and truncated (the
    last character isn't one of ``.!?``) that holds.
    """
    ready = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ready = ready.repartition("conv_id")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    body = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(body == "", "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    ready = ready.withColumn("fault", fault).withColumn("place", F.row_number().over(order).cast("long"))
    ready = stored(ready, "turns")
    facts = ready.select("conv_id", "place", "fault", F.left("role", F.lit(1)).alias("initial"))
    edits = map_rows(
        facts.repartition("conv_id").sortWithinPartitions("conv_id", "place"),
        _search,
        "conv_id long, step long, edit string, place long, new_role string, cost int",
    )
    return edits.join(ready, ["conv_id", "place"], "left").select(
        "conv_id",
        "step",
        "edit",
        "turn",
        F.col("role").alias("was_role"),
        "fault",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "cost",
    )


class _Report:
    """What the edits of one conversation, read in order, add up to."""

    NAMES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def __init__(self, name: int):
        self.name, self.sums, self.audit = name, dict.fromkeys(self.NAMES, 0), []
        self.digest, self.written, self.turn, self.initial = hashlib.sha256(), False, None, None

    def add(self, row: dict) -> None:
        self.audit.append(row["edit"])
        self.sums["cost"] += row["cost"]
        if row["edit"] != "I":
            if row["fault"]:
                self.sums[row["fault"]] += 1
            if row["turn"] is not None:
                if self.turn is not None and row["turn"] > self.turn:
                    self.sums["gaps"] += row["turn"] - self.turn - 1
                self.turn = row["turn"]
            initial = row["was_role"][:1]
            self.sums["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
        if row["edit"] != "D":
            self.digest.update(("\n" * self.written + f"{row['role']}:{row['text']}").encode())
            self.written = True

    def row(self) -> tuple:
        return self.name, *self.sums.values(), "".join(self.audit), self.digest.hexdigest()


def repair_report(repairs: DataFrame) -> DataFrame:
    """One row per conversation for the rows of ``repair_conversations``.

    ``gaps`` (turn numbers missing), ``blank, duplicate, truncated`` (turns by
    fault), ``illegal`` (neighbouring roles that can't follow each other) are
    of the turns before the repair; ``cost`` and ``audit`` (the edits' letters)
    sum up the repair; ``repaired_sha256`` is the digest of the repaired turns
    as lines of ``role:text``. Turns stream by, so memory doesn't grow with texts.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        report = None
        for batch in batches:
            for row in batch.to_pylist():
                if report is None or report.name != row["conv_id"]:
                    if report:
                        yield report.row()
                    report = _Report(row["conv_id"])
                report.add(row)
        if report:
            yield report.row()

    sums = ", ".join(f"{name} long" for name in _Report.NAMES)
    ordered = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return map_rows(ordered, read, f"conv_id long, {sums}, audit string, repaired_sha256 string")
