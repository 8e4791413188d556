"""Estimates against exact answers, held-out accuracy of the scorer, and plan shape."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import kpis, sketches
from tillroll.operators.gates import ok_days
from tillroll.operators.scoring import delivery_fault_scoring, delivery_features, latest_verdicts
from tillroll.sources.bronze import Bronze
from tillroll.sources.tables import load_landing, load_reviews


@pytest.fixture(scope="module")
def bronze(spark, data_dir):
    return Bronze(load_landing(spark, os.path.join(data_dir, "sf0.01")), jobs.SEASON_START, jobs.SEASON_END)


def _positive_ok_lines(bronze):
    return kpis.filter_positive(bronze.table()).join(F.broadcast(ok_days(bronze)), "dt", "left_semi")


def test_distinct_estimate_within_five_percent(bronze):
    exact = {
        r["dt"]: r["n"]
        for r in _positive_ok_lines(bronze).where(F.col("tx_id").isNotNull())
        .groupBy("dt").agg(F.count_distinct("tx_id").alias("n")).collect()
    }
    est = {r["dt"]: r["distinct_tx"] for r in sketches.approx_distinct_transactions(bronze).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n, day


def test_percentiles_within_rank_tolerance(bronze):
    amounts = {}
    for r in _positive_ok_lines(bronze).select("dt", "category", "amount_eur").collect():
        amounts.setdefault((r["dt"], r["category"]), []).append(r["amount_eur"])
    got = sketches.approx_amount_percentiles(bronze).collect()
    assert len(got) == len(amounts)
    for r in got:
        values = sorted(amounts[(r["dt"], r["category"])])
        n = len(values)
        assert r["lines"] == n
        slack = math.ceil(0.01 * n)
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_scoring_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landing = load_landing(spark, folder)
    reviews = load_reviews(spark, folder)
    held = F.col("delivery_id") % 5 == 0  # held out from training, used only to measure accuracy
    scored = delivery_fault_scoring(landing, reviews, held_out=held)
    assert scored.count() == landing.deliveries.count()
    rows = (
        scored.join(latest_verdicts(reviews), "delivery_id")
        .join(delivery_features(landing), "delivery_id")
        .where(held)
        .collect()
    )
    assert rows
    accuracy = sum(r["predicted"] == r["verdict"] for r in rows) / len(rows)
    assert accuracy >= 0.9
    obvious = [r for r in rows if r["verdict"] == "rejected"
               and (r["all_zero"] or r["all_null_amount"] or r["few_lines"] or r["is_tmp"])]
    if obvious:
        assert sum(r["predicted"] == "rejected" for r in obvious) / len(obvious) >= 0.8
    assert all(0.0 <= r["p_rejected"] <= 1.0 for r in scored.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(bronze):
    plan = _plan(kpis.category_country_kpis(bronze))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # the line table is scanned once: the gate and the measures share one aggregate
    assert plan.count("delivery_rows.parquet") == 1
    assert "PartialAggregate" in plan or "partial_sum" in plan


def test_gold_read_prunes_partitions(spark, scratch, bronze):
    from tillroll.plans import layers
    from tillroll.sinks.store import Store

    store = Store(spark, os.path.join(scratch, "store"))
    layers.write_gold(store, bronze)
    plan = _plan(store.read_range("gold", jobs.SEASON_START, "2026-03-10"))
    assert "PartitionFilters: [isnotnull(dt" in plan


def test_every_view_pushes_its_id_range_into_the_scan(spark, data_dir):
    import datetime as _dt

    from tillroll.operators.gates import validate_days

    landing = load_landing(spark, os.path.join(data_dir, "sf0.01"))
    for view in (Bronze.for_days(landing, [_dt.date(2026, 4, 24)]), Bronze(landing, "2026-03-02", "2026-05-31")):
        pushed = [line for line in _plan(validate_days(view)).splitlines() if "delivery_rows" in line]
        assert pushed and all("LessThanOrEqual(delivery_id" in line for line in pushed)
