"""Repaired conversations against an exhaustive search, on made-up turns."""

from __future__ import annotations

import random

from plain_repair import plain_repair, plain_report
from tillroll.llm.conversation_repair import repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place int"


def _cost(faults, letters):
    own = iter(faults)
    cost = 0
    for letter in letters:
        broken = letter != "I" and next(own) == "t" and letter != "D"
        cost += {"K": 0, "R": 1, "D": 2, "I": 5}[letter] + 5 * broken
    return cost


def test_search_equals_an_exhaustive_one_for_any_block_size():
    luck = random.Random(11)
    for _ in range(800):
        n = luck.randint(0, 9)
        roles = "".join(luck.choices("suaua ", k=n))
        faults = "".join(luck.choices("---tx", k=n))
        for block in (1, 2, 3, 16):
            letters = repair(roles, faults, block)
            assert (_cost(faults, letters), letters) == plain_repair(roles, faults), (roles, faults, block)


def test_long_conversation_of_one_role_is_repaired_in_blocks():
    assert repair("u" * 5000, "-" * 5000) == "KR" * 2500


def test_repairs_of_odd_conversations(spark):
    luck = random.Random(12)
    # made-up turns, deliberately blank, repeated, cut off, out of order or without role
    texts = [None, "", " \n", "Yes.", "No!", "Well", "Why?\r\n", "é", "Yes."]
    rows = [(None, 0, "user", "Lost.")]
    for name in range(40):
        for _ in range(luck.randint(1, 30 if name < 3 else 8)):
            role = luck.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            rows.append((name, luck.choice([None, 0, 1, 2, 3, 5, 9]), role, luck.choice(texts) or luck.choice(texts)))
    # the input has extra columns that are named like some of the result
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    repairs = repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(repairs).collect()}
    own = {n: [(t, r or "", x or "") for c, t, r, x in rows if c == n] for n in range(40)}
    assert got == {n: plain_report(r) for n, r in own.items()}
    assert repair_report(repair_conversations(turns.where("false"))).count() == 0
