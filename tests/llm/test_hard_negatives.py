"""Mined negatives against a comparison of all pairs, on made-up vectors with ties and odd rows."""

from __future__ import annotations

import random

from plain_negatives import plain_negatives
from tillroll.llm import hard_negatives as mining
from tillroll.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, anchor_id string, score string"


def _rows():
    luck = random.Random(8)
    rows = [(i, luck.randint(0, 2), [luck.gauss(0.2, 0.4) for _ in range(6)]) for i in range(700)]
    rows += [(i, luck.randint(0, 1), [0.5] * 6) for i in range(700, 900)]
    rows += [(i, 1, [0.0] * 6) for i in range(900, 930)] + [(i, 2, [-0.3] * 6) for i in range(930, 1001)]
    rows += [(1100, None, [0.5] * 6), (1200, 1, None), (1300, 1, [0.5, None, 0.0, 0.0, 0.0, 0.0]), (1400, 0, [float("nan")] * 6)]
    return rows + [(1500, 0, [3e6] * 6), (1501, 0, [5e6] * 6), (1502, 1, [3e6] * 6)]


def test_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    rows = _rows()
    # the input has extra columns that are named like some of the result
    vectors = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(7)
    want = plain_negatives(rows)
    assert {tuple(r) for r in hard_negatives(vectors).collect()} == want
    monkeypatch.setattr(mining, "ANCHORS_AT_ONCE", 4)
    again = hard_negatives(vectors).collect()
    assert len(again) == len(want) and {tuple(r) for r in again} == want


def test_repeated_rows_count_once_and_an_empty_table_gives_nothing(spark):
    rows = _rows()[:300]
    twice = spark.createDataFrame([(*r, "x", "y") for r in rows * 2], SCHEMA).repartition(5)
    got = hard_negatives(twice).collect()
    assert {tuple(r) for r in got} == plain_negatives(rows) and len(got) == len(set(got))
    assert hard_negatives(twice.where("false")).count() == 0
    assert hard_negatives(twice.where("vec_id % 100 != 0")).count() == 0
