"""Days change over at a single moment, whatever happens to the runs that write them."""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from builders import gate_landing
from tillroll.plans import contributions, daily
from tillroll.sinks import fs
from tillroll.sinks.store import Store
from tillroll.sources.tables import Landing

ONE, TWO = _dt.date(2026, 6, 1), _dt.date(2026, 6, 2)


class _Killed(Exception):
    pass


def _status(spark, lines, day=ONE):
    rows = [(day, "ok", lines, 1.0)]
    return spark.createDataFrame(rows, "dt date, status string, row_count long, amount_sum double").selectExpr(
        "*", "cast(null as double) total_revenue", "cast(null as long) total_transactions"
    )


def _counts(store, layer="status"):
    return {r["dt"]: r["row_count"] for r in store.read(layer).collect()}


def test_a_killed_run_leaves_each_day_old_or_new(spark, scratch, monkeypatch):
    store = Store(spark, os.path.join(scratch, "store"))
    store.write("status", _status(spark, 1).union(_status(spark, 1, TWO)))
    with pytest.raises(_Killed), store.together():
        store.write("status", _status(spark, 2))
        assert _counts(store) == {ONE: 2, TWO: 1} and _counts(Store(spark, store.root)) == {ONE: 1, TWO: 1}
        raise _Killed
    assert _counts(store) == {ONE: 1, TWO: 1}
    create, made = fs.create_empty, []

    def once(session, path):
        if made:
            raise _Killed
        made.append(path)
        create(session, path)

    monkeypatch.setattr(fs, "create_empty", once)
    with pytest.raises(_Killed), store.together():
        for layer in ("status", "extra"):
            store.write(layer, _status(spark, 3).union(_status(spark, 3, TWO)))
    assert _counts(store) == {ONE: 3, TWO: 1} and _counts(store, "extra") == {ONE: 3}


def test_days_without_rows_and_days_taken_away(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    store.write("status", _status(spark, 1).union(_status(spark, 1, TWO)))
    before = store.read("status")
    store.write("status", _status(spark, 1).where("false"), days=[ONE])
    assert _counts(store) == {TWO: 1} and store.stored_days("status") == [ONE, TWO]
    store.take_away("status", [TWO])
    assert _counts(store) == {} and store.stored_days("status") == [ONE]
    assert before.count() == 2, "a reader keeps the state it started with"
    assert len(store.superseded("status")) == 2


def test_a_layer_keeps_whatever_columns_it_is_given(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    assert store.read("mine").count() == 0
    store.write("mine", spark.createDataFrame([(ONE, True)], "dt date, flag boolean"))
    store.write("mine", spark.createDataFrame([(TWO, [1.5])], "dt date, shares array<double>"))
    rows = {r["dt"]: (r["flag"], r["shares"]) for r in store.read("mine").collect()}
    assert rows == {ONE: (True, None), TWO: (None, [1.5])}


def test_runs_at_the_same_time_leave_the_store_of_a_single_one(spark, scratch):
    landing, ranges = gate_landing(spark), [("2026-06-01", "2026-06-12"), ("2026-06-01", "2026-06-06"), ("2026-06-04", "2026-06-12")]
    single, shared = (Store(spark, os.path.join(scratch, name)) for name in ("single", "shared"))
    daily.backfill_range(landing, single, *ranges[0])
    statuses = daily.overlapping_backfills(landing, spark, shared.root, ranges)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    for layer in ("silver", "gold", "dashboard", "status"):
        assert rows(shared.read(layer)) == rows(single.read(layer)), layer
    assert [s.count() for s in statuses] == [12, 6, 9]


def test_writers_of_one_day_never_mix_its_layers(spark, scratch):
    root = os.path.join(scratch, "store")

    def write(n):
        store = Store(spark, root)
        with store.together():
            for layer in ("status", "extra"):
                store.write(layer, _status(spark, n))

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(write, range(8)))
    store = Store(spark, root)
    assert _counts(store) == _counts(store, "extra") and store.read("status").count() == 1


def test_gold_from_stored_sums_equals_a_run_over_all_lines(spark, scratch):
    landing, (start, end) = gate_landing(spark), ("2026-06-01", "2026-06-12")
    store, whole = (Store(spark, os.path.join(scratch, name)) for name in ("sums", "whole"))
    early = Landing(landing.deliveries.where("delivery_id not in (10, 12)"), landing.rows)
    assert len(contributions.record_contributions(early, store, start, end)) == 10
    # the second run must do without the lines of files that it knows
    late = Landing(landing.deliveries, landing.rows.where("delivery_id in (10, 12)"))
    assert sorted(d.day for d in contributions.record_contributions(late, store, start, end)) == [9, 10]
    assert contributions.record_contributions(late, store, start, end) == []
    daily.backfill_range(landing, whole, start, end)
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    for layer in ("gold", "dashboard"):
        assert rows(store.read(layer)) == rows(whole.read(layer)), layer
