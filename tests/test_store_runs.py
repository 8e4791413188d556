"""Daily runs against a store: idempotence, isolation of failing days, catch-up, export."""

from __future__ import annotations

import datetime as _dt
import math
import os

import pytest
from pyspark.sql import functions as F

from builders import EXPECTED_STATUS, at, gate_landing, make_landing, same_lines
from tillroll.operators import kpis
from tillroll.plans import daily, export, layers
from tillroll.sinks.store import SILVER_SCHEMA, Store
from tillroll.sources.bronze import Bronze
from tillroll.sources.tables import Landing

START, END = "2026-06-01", "2026-06-12"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backfill_is_idempotent_and_publishes_only_ok_days(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    landing = gate_landing(spark)
    first = _rows(daily.backfill_range(landing, store, START, END))
    gold_1 = _rows(store.read("gold"))
    second = _rows(daily.backfill_range(landing, store, START, END))
    assert first == second and gold_1 == _rows(store.read("gold"))
    status = {r[0].isoformat(): r[1] for r in first}
    assert status == {d: v[0] for d, v in EXPECTED_STATUS.items()}
    published = set(d.isoformat() for d in store.stored_days("dashboard"))
    assert published == {d for d, v in EXPECTED_STATUS.items() if v[0] == "ok"}
    # silver holds every delivered day that is not malformed, header-only days empty
    silver_days = {d.isoformat() for d in store.stored_days("silver")}
    assert silver_days == {d for d, v in EXPECTED_STATUS.items() if v[0] not in ("missing", "malformed")}
    assert store.read("silver").where(F.col("dt") == "2026-06-02").count() == 0
    rec = daily.reconcile_gold_dashboard(store, START, END).collect()
    assert rec and all(r["matches"] for r in rec)
    stored = store.read("gold").select("dt", "category", "country", "total_revenue", "transaction_count")
    assert _rows(stored) == _rows(kpis.category_country_kpis(Bronze(landing, START, END)))


def test_failing_redelivery_keeps_published_day(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    good = gate_landing(spark)
    daily.run_days(good, store, [_dt.date(2026, 6, 1)])
    before = _rows(store.read("gold").where(F.col("dt") == "2026-06-01"))
    dash_before = _rows(store.read("dashboard"))
    # a later arrival of the same name with every amount zero
    zeros = make_landing(
        spark,
        [(99, "transactions_2026-06-01.csv", at("2026-06-05"), None)],
        same_lines(99, "2026-06-01", ["0.00"] * 12),
    )
    both = Landing(good.deliveries.unionByName(zeros.deliveries), good.rows.unionByName(zeros.rows))
    row = daily.run_days(both, store, [_dt.date(2026, 6, 1)]).collect()[0]
    assert row["status"] == "low_revenue" and row["total_revenue"] is None
    assert _rows(store.read("gold").where(F.col("dt") == "2026-06-01")) == before
    assert _rows(store.read("dashboard")) == dash_before
    # silver was replaced by the redelivered lines before the gate failed
    assert store.read("silver").where(F.col("dt") == "2026-06-01").count() == 12
    assert store.read("silver").where((F.col("dt") == "2026-06-01") & (F.col("amount_eur") > 0)).count() == 0


def test_catch_up_runs_only_unpublished_days(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    landing = gate_landing(spark)
    first = _rows(daily.catch_up(landing, store, START, END))
    assert first == _rows(daily.backfill_range(landing, Store(spark, os.path.join(scratch, "b")), START, END))
    again = {r[0].isoformat(): r[1] for r in daily.catch_up(landing, store, START, END).collect()}
    assert again == {d: v[0] for d, v in EXPECTED_STATUS.items() if v[0] != "ok"}


def test_ingest_and_ungated_compute(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    landing = gate_landing(spark)
    got = {r["logical_date"]: r["status"] for d in ["2026-06-03", "2026-06-04", "2026-06-07", "2026-06-08"]
           for r in daily.ingest_day(landing, store, d).collect()}
    assert got == {"2026-06-03": "too_few_rows", "2026-06-04": "ok", "2026-06-07": "malformed", "2026-06-08": "missing"}
    assert {d.isoformat() for d in store.stored_days("silver")} == {"2026-06-03", "2026-06-04"}
    dash = daily.compute_day_kpis(store, "2026-06-04").collect()[0]
    assert dash["status"] == "empty" and dash["total_revenue"] == 0.0 and dash["total_transactions"] == 0
    assert store.read("gold").where(F.col("dt") == "2026-06-04").count() == 0
    with pytest.raises(FileNotFoundError):
        daily.compute_day_kpis(store, "2026-06-07")


def test_write_silver_replaces_only_written_days(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    landing = gate_landing(spark)
    layers.write_silver(store, Bronze(landing, START, END))
    n_before = store.read("silver").where(F.col("dt") == "2026-06-03").count()
    layers.write_silver(store, Bronze(landing, "2026-06-05", "2026-06-05"))
    assert store.read("silver").where(F.col("dt") == "2026-06-03").count() == n_before
    rec = layers.layer_reconciliation(store, Bronze(landing, START, END)).collect()
    assert rec and all(r["matches"] for r in rec)


def test_range_run_equals_single_day_runs(spark, scratch):
    landing = gate_landing(spark)
    whole = Store(spark, os.path.join(scratch, "range"))
    daily.backfill_range(landing, whole, START, END)
    single = Store(spark, os.path.join(scratch, "single"))
    start = _dt.date.fromisoformat(START)
    for i in (5, 0, 11, 3, 8, 1, 9, 2, 10, 4, 7, 6):  # any order
        daily.run_days(landing, single, [start + _dt.timedelta(days=i)])
    for layer in ("silver", "gold", "dashboard", "status"):
        assert _rows(whole.read(layer)) == _rows(single.read(layer)), layer


def test_daily_run_waits_for_its_file(spark, scratch):
    landing = gate_landing(spark)
    empty = Landing(landing.deliveries.where("false"), landing.rows.where("false"))
    calls = []

    def load():
        calls.append(1)
        return empty if len(calls) < 3 else landing

    store = Store(spark, os.path.join(scratch, "store"))
    row = daily.daily_kpi_run(spark, load, store, "2026-06-01", wait_seconds=30, poll_seconds=0.1).collect()[0]
    assert len(calls) == 3 and row["status"] == "ok"
    # with nothing arriving, the run gives up after the wait and reports the day missing
    row = daily.daily_kpi_run(spark, lambda: empty, store, "2026-06-02", wait_seconds=0.3, poll_seconds=0.1).collect()[0]
    assert row["status"] == "missing"


def test_quarantine_empties_a_mended_day(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    landing = gate_landing(spark)
    layers.write_quarantine(store, Bronze(landing, START, END))
    days = lambda: {r["dt"].isoformat() for r in store.read("quarantine").collect()}
    assert days() == {"2026-06-07", "2026-06-11"}
    mended = make_landing(
        spark,
        [(99, "transactions_2026-06-07.csv", at("2026-06-20"), None)],
        same_lines(99, "2026-06-07", ["1.00"] * 12),
    )
    both = Landing(landing.deliveries.unionByName(mended.deliveries), landing.rows.unionByName(mended.rows))
    layers.write_quarantine(store, Bronze(both, START, END))
    assert days() == {"2026-06-11"}


def test_gold_of_a_day_that_lost_its_sales_is_emptied(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    landing = gate_landing(spark)
    daily.ingest_day(landing, store, "2026-06-09")
    assert daily.compute_day_kpis(store, "2026-06-09").first()["total_revenue"] == 30.0
    zeros = make_landing(
        spark,
        [(99, "transactions_2026-06-09.csv", at("2026-06-20"), None)],
        same_lines(99, "2026-06-09", ["0.00"] * 12),
    )
    daily.ingest_day(zeros, store, "2026-06-09")
    row = daily.compute_day_kpis(store, "2026-06-09").first()
    assert row["status"] == "empty" and row["total_revenue"] == 0.0
    assert store.read("gold").count() == 0


def test_strict_days_raise(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    landing = gate_landing(spark)
    run = lambda day: daily.daily_kpi_run(spark, lambda: landing, store, day, wait_seconds=0, strict=True)
    assert run("2026-06-09").first()["status"] == "ok"
    for call in (run, lambda day: daily.ingest_day(landing, store, day, strict=True)):
        with pytest.raises(FileNotFoundError):
            call("2026-06-08")
        with pytest.raises(RuntimeError):
            call("2026-06-03")


def test_custom_steps_reach_stored_gold(spark, scratch):
    store = Store(spark, os.path.join(scratch, "store"))
    large = lambda lines: lines.where("amount_eur >= 3")
    days = [_dt.date(2026, 6, 5), _dt.date(2026, 6, 9)]
    daily.run_days(gate_landing(spark), store, days)
    status = daily.run_days(gate_landing(spark), store, days, steps=[large])
    totals = {r["dt"].isoformat(): (r["total_revenue"], r["total_transactions"]) for r in status.collect()}
    assert totals == {"2026-06-05": (0.0, 0), "2026-06-09": (18.0, 6)}
    assert [(r["category"], r["total_revenue"]) for r in store.read("gold").collect()] == [("books", 18.0)]


def test_a_large_day_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr("tillroll.sinks.store.TASK_LINES", 100)
    large, small = _dt.date(2026, 3, 2), _dt.date(2026, 3, 3)
    days = F.when(F.col("id") < 1000, F.lit(large)).otherwise(F.lit(small))
    lines = spark.range(0, 1050, 1, 1).select(F.col("id").alias("delivery_id"), days.alias("dt"))
    lines = lines.select("*", *[F.lit(None).alias(f.name) for f in SILVER_SCHEMA if f.name not in lines.columns])
    store = Store(spark, scratch)
    with_small_tasks = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    before = {name: spark.conf.get(name, None) for name in with_small_tasks}
    for name, value in with_small_tasks.items():
        spark.conf.set(name, value)
    try:
        store.write("silver", lines, sizes={large: 1000, small: 50})
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)
    stored = store.read("silver").select("dt", F.input_file_name().alias("file")).groupBy("dt").agg(F.count("*"), F.count_distinct("file"))
    found = {r[0]: r[1:] for r in stored.collect()}
    assert found[small] == (50, 1) and found[large][0] == 1000 and found[large][1] > 2
