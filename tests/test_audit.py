"""Audits of files that restate a day, and the gate on stored silver, with rows worked out by hand."""

from __future__ import annotations

import datetime as _dt

import pytest

from builders import EXPECTED_STATUS, at, gate_landing, lines, make_landing, same_lines
from tillroll.operators.redeliveries import redelivery_changes
from tillroll.operators.timeline import category_restatement_alerts, dashboards_as_of
from tillroll.plans.layers import require_silver, validate_silver, write_silver
from tillroll.sinks.store import Store
from tillroll.sources.bronze import Bronze

DAY = "2026-06-01"
WHOLE, PIECE = f"transactions_{DAY}.csv", f"transactions_{DAY}_part1.csv"


def toys(tx_id, amount):
    return (tx_id, "toys", "card", "FR", amount, f"{DAY}T10:00:00")


@pytest.fixture(scope="module")
def restated(spark):
    """A made-up day: a whole file, a late piece, two redeliveries and a broken one."""
    files = [(1, WHOLE, "02"), (2, PIECE, "03"), (3, WHOLE, "04"), (4, WHOLE, "05"), (5, PIECE, "06")]
    rows = same_lines(1, DAY, ["2.00"] * 10)
    rows += lines(2, [toys("p1", "5.00"), toys(None, "0.00")])
    rows += same_lines(3, DAY, ["2.00"] * 9 + ["3.00"])
    rows += same_lines(4, DAY, ["0.00"] * 10)
    rows += lines(5, [toys("p1", "abc"), toys("p2", "1.00"), toys("p2", "1.00")])
    landing = make_landing(spark, [(i, name, at(f"2026-06-{day}"), None) for i, name, day in files], rows)
    return Bronze(landing, DAY, DAY)


def test_category_alerts_follow_each_change_of_publishable_revenue(restated):
    found = category_restatement_alerts(restated).orderBy("changed_at", "category").collect()
    assert [tuple(r)[1:] for r in found] == [
        (at("2026-06-03"), "toys", "ok", 0.0, 5.0),
        (at("2026-06-04"), "books", "ok", 20.0, 21.0),
        (at("2026-06-05"), "books", "ok", 21.0, 0.0),
        (at("2026-06-06"), "toys", "malformed", 5.0, None),
    ]


@pytest.mark.parametrize(
    "as_of, expected",
    [
        ("2026-06-01T12:00:00", []),
        ("2026-06-03T01:00:00", [(at("2026-06-03"), 25.0, 11, True)]),
        ("2026-06-07T00:00:00", [(at("2026-06-05"), 5.0, 1, False)]),
    ],
)
def test_dashboards_stand_as_they_did(restated, as_of, expected):
    assert [tuple(r)[1:] for r in dashboards_as_of(restated, as_of).collect()] == expected


def test_redeliveries_list_what_the_vendor_changed(restated):
    found = {(r["delivery_id"], r["tx_id"]): tuple(r)[4:] for r in redelivery_changes(restated).collect()}
    zeroed = {(4, f"{DAY}-{k:03d}"): ("changed", 1, 1, 3.0 if k == 9 else 2.0, 0.0) for k in range(10)}
    assert found == zeroed | {
        (3, f"{DAY}-009"): ("changed", 1, 1, 2.0, 3.0),
        (5, "p1"): ("changed", 1, 1, 5.0, None),
        (5, "p2"): ("added", 0, 2, None, 2.0),
        (5, None): ("dropped", 1, 0, 0.0, None),
    }


def test_silver_gate_follows_the_store(spark, scratch):
    store = Store(spark, scratch)
    write_silver(store, Bronze(gate_landing(spark), "2026-06-01", "2026-06-12"))
    found = {r["dt"].isoformat(): (r["status"], r["row_count"], r["amount_sum"]) for r in
             validate_silver(store, "2026-06-01", "2026-06-12").collect()}
    unstored = ("missing", 0, 0.0)
    assert found == {d: unstored if s[0] == "malformed" else s for d, s in EXPECTED_STATUS.items()}
    require_silver(store, _dt.date(2026, 6, 1))
    with pytest.raises(FileNotFoundError):
        require_silver(store, "2026-06-07")
    with pytest.raises(RuntimeError):
        require_silver(store, "2026-06-03")
