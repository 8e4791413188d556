"""Streams over a landing folder give the batch result, across a stop and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import gate_landing
from tillroll.operators.deliveries import late_arrivals
from tillroll.operators.gates import gated_groups
from tillroll.operators.kpis import kpi_measures, positive_lines
from tillroll.operators.timeline import (
    lines_in_force,
    ok_moments,
    restatement_alerts,
    status_changes,
    status_timeline,
)
from tillroll.plans.daily import gold_from_lines
from tillroll.sinks.store import Store
from tillroll.sources.bronze import Bronze, arrivals
from tillroll.streaming import arrivals as streaming

START, END = "2026-06-01", "2026-06-12"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land_in_chunks(spark, landing, folder, cut_points):
    """Append the deliveries to ``folder`` as one Parquet file per arrival window."""
    d = landing.deliveries
    bounds = [None] + cut_points + [None]
    chunks = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col("arrived_at") >= F.lit(lo)
        if hi is not None:
            cond &= F.col("arrived_at") < F.lit(hi)
        chunks.append(d.where(cond))
    return chunks


def _write_chunk(chunk, folder):
    chunk.coalesce(1).write.mode("append").parquet(folder)


def test_streams_match_batch_after_restart(spark, scratch):
    landing = gate_landing(spark)
    folder = os.path.join(scratch, "landing")
    chunks = _land_in_chunks(spark, landing, folder, ["2026-06-05T00:00:00", "2026-06-10T00:00:00"])
    stores = {
        "gold": Store(spark, os.path.join(scratch, "arrivals")),
        "live": Store(spark, os.path.join(scratch, "live")),
        "alerts": Store(spark, os.path.join(scratch, "alerts")),
        "restatements": Store(spark, os.path.join(scratch, "restatements")),
    }
    late_out = os.path.join(scratch, "late")

    def run_all():
        qs = [
            streaming.stream_arrivals(spark, folder, lambda: landing.rows, stores["gold"], max_files_per_trigger=1),
            streaming.stream_daily_kpis(spark, folder, lambda: landing.rows, stores["live"], max_files_per_trigger=1),
            streaming.stream_gate_alerts(spark, folder, lambda: landing.rows, stores["alerts"], max_files_per_trigger=1),
            streaming.stream_restatement_alerts(
                spark, folder, lambda: landing.rows, stores["restatements"], max_files_per_trigger=1
            ),
            streaming.stream_late_arrivals(spark, folder, late_out, grace_hours=48, max_files_per_trigger=1),
        ]
        for q in qs:
            q.awaitTermination()
            assert q.exception() is None

    _write_chunk(chunks[0], folder)
    _write_chunk(chunks[1], folder)
    run_all()  # first two arrival windows, then the streams stop
    _write_chunk(chunks[2], folder)
    run_all()  # restart from the checkpoints with the last window
    run_all()  # a restart with nothing new changes nothing

    bronze = Bronze(landing, START, END)
    timeline = status_timeline(bronze)
    moments = ok_moments(timeline)
    want_gold = gold_from_lines(lines_in_force(bronze, moments, "last_ok_at")).select(
        "dt", "category", "country", "total_revenue", "transaction_count"
    )
    got_gold = stores["gold"].read("gold").select("dt", "category", "country", "total_revenue", "transaction_count")
    assert _rows(got_gold) == _rows(want_gold)

    live = gated_groups(bronze, ["category", "country"], kpi_measures(), positive_lines(), keep="valid").select(
        "dt", "category", "country", F.col("total_revenue").cast("double"), "transaction_count"
    )
    got_live = stores["live"].read("live").select("dt", "category", "country", "total_revenue", "transaction_count")
    assert _rows(got_live) == _rows(live)

    got_alerts = stores["alerts"].read("alerts").select("dt", "changed_at", "status")
    assert _rows(got_alerts) == _rows(status_changes(timeline))

    got_restated = stores["restatements"].read("restatements").select(
        "dt", "changed_at", "status", "previous_revenue", "revenue", "change"
    )
    assert _rows(got_restated) == _rows(restatement_alerts(bronze))
    assert got_restated.count() == 1

    counted = arrivals(landing.deliveries, START, END).where("counts")
    want_late = late_arrivals(counted, 48)
    got_late = spark.read.parquet(f"{late_out}/rows")
    assert _rows(got_late.select(*want_late.columns)) == _rows(want_late)


def test_alerts_follow_status_changes(spark):
    landing = gate_landing(spark)
    changes = status_changes(status_timeline(Bronze(landing, START, END)))
    by_day = {}
    for r in changes.orderBy("dt", "changed_at").collect():
        by_day.setdefault(r["dt"].isoformat(), []).append(r["status"])
    # the redelivered day stays ok; the split day is too short until its second piece lands
    assert by_day["2026-06-10"] == ["ok"]
    assert by_day["2026-06-09"] == ["too_few_rows", "ok"]
    for statuses in by_day.values():
        assert all(a != b for a, b in zip(statuses, statuses[1:]))


def test_a_running_stream_sees_lines_that_land_later(spark, scratch):
    landing = gate_landing(spark)
    folder, lines = os.path.join(scratch, "log"), os.path.join(scratch, "lines")
    store = Store(spark, os.path.join(scratch, "store"))
    landing.rows.where("delivery_id < 0").write.parquet(lines)
    chunks = _land_in_chunks(spark, landing, folder, ["2026-06-05T00:00:00"])
    for number, chunk in enumerate(chunks):
        ids = chunk.select("delivery_id")
        landing.rows.join(ids, "delivery_id", "left_semi").select(*landing.rows.columns).write.mode("append").parquet(lines)
        _write_chunk(chunk, folder)
        if number == 0:
            query = streaming.stream_daily_kpis(
                spark, folder, lambda: spark.read.schema(landing.rows.schema).parquet(lines), store, available_now=False
            )
        query.processAllAvailable()
    query.stop()
    want = gated_groups(
        Bronze(landing, START, END), ["category", "country"], kpi_measures(), positive_lines(), keep="valid"
    ).select("dt", "category", "country", F.col("total_revenue").cast("double"), "transaction_count")
    got = store.read("live").select("dt", "category", "country", "total_revenue", "transaction_count")
    assert _rows(got) == _rows(want)
