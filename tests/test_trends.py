"""Open-ended trend reports: a held-out week for the forecast, an injected spike for anomalies."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import functions as F

from builders import at, make_landing
from tillroll.operators import trends
from tillroll.operators.targets import category_revenue
from tillroll.sources.bronze import Bronze
from tillroll.sources.tables import load_landing, load_targets


def test_forecast_beats_a_mean_forecast_on_a_held_out_week(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    landing = load_landing(spark, folder)
    history = Bronze(landing, "2026-03-02", "2026-05-24")
    fc = trends.revenue_forecast(history, load_targets(spark, folder), horizon=7)
    actual = category_revenue(Bronze(landing, "2026-05-25", "2026-05-31")).select(
        "category", F.col("dt").alias("forecast_dt"), F.col("revenue").cast("double").alias("actual")
    )
    mean = (
        category_revenue(history)
        .where(F.col("dt") > "2026-03-29")
        .groupBy("category")
        .agg(F.avg(F.col("revenue").cast("double")).alias("mean"))
    )
    joined = fc.join(actual, ["category", "forecast_dt"], "left").fillna(0.0, ["actual"]).join(mean, "category", "left")
    r = joined.agg(
        F.sum(F.abs(F.col("forecast_revenue") - F.col("actual"))).alias("fc"),
        F.sum(F.abs(F.coalesce(F.col("mean"), F.lit(0.0)) - F.col("actual"))).alias("mean"),
        F.countDistinct("forecast_dt").alias("days"),
    ).collect()[0]
    assert r["days"] == 7
    assert r["fc"] < r["mean"]


def test_injected_spike_is_the_only_anomaly(spark):
    # made-up history: a steady category with one day twenty times larger
    deliveries, rows = [], []
    start = _dt.date(2026, 6, 1)
    for i in range(30):
        day = (start + _dt.timedelta(days=i)).isoformat()
        deliveries.append((i + 1, f"transactions_{day}.csv", at(day, 25), None))
        base = "200.00" if i == 20 else f"{10 + i % 3}.00"
        for k in range(10):
            rows.append((i + 1, f"{day}-{k}", "books", "card", "FR", base, f"{day}T10:00:00"))
    bronze = Bronze(make_landing(spark, deliveries, rows), "2026-06-01", "2026-06-30")
    flagged = [r["dt"] for r in trends.revenue_anomaly_days(bronze).where("is_anomaly").collect()]
    assert flagged == [start + _dt.timedelta(days=20)]


def test_a_jump_after_a_steady_history_is_flagged_also_without_category(spark):
    # made-up history: the same revenue every day, then fifty times as much, for lines without a category
    deliveries, rows = [], []
    for i in range(15):
        day = (_dt.date(2026, 6, 1) + _dt.timedelta(days=i)).isoformat()
        deliveries.append((i + 1, f"transactions_{day}.csv", at(day, 25), None))
        amount = "500.00" if i == 14 else "10.00"
        rows += [(i + 1, f"{day}-{k}", None, "card", "FR", amount, f"{day}T10:00:00") for k in range(10)]
    bronze = Bronze(make_landing(spark, deliveries, rows), "2026-06-01", "2026-06-15")
    found = trends.revenue_anomaly_days(bronze).collect()
    assert {r["dt"].day: r["is_anomaly"] for r in found} == {d: d == 15 for d in range(1, 16)}
    targets = spark.createDataFrame([("books", 1.0)], "category string, target_revenue_eur double")
    forecast = trends.revenue_forecast(bronze, targets, horizon=1).collect()
    assert [(r["category"], r["forecast_revenue"]) for r in forecast] == [(None, 100.0)]


def test_forecast_takes_the_method_that_held_for_each_category(spark):
    # made-up history: books sell by the weekday, toys the same every day but for a rare bulk order
    deliveries, rows = [], []
    for i in range(70):
        day = _dt.date(2026, 6, 1) + _dt.timedelta(days=i)
        deliveries.append((i + 1, f"transactions_{day}.csv", at(day.isoformat(), 25), None))
        for category, amount in [("books", 10 * (1 + day.weekday())), ("toys", 5000 if i % 23 == 5 else 3)]:
            rows += [(i + 1, f"{day}-{k}", category, "card", "FR", f"{amount}.00", f"{day}T10:00:00") for k in range(5)]
    bronze = Bronze(make_landing(spark, deliveries, rows), "2026-06-01", "2026-08-09")
    targets = spark.createDataFrame([("books", 100.0)], "category string, target_revenue_eur double")
    found = trends.revenue_forecast(bronze, targets).collect()
    books = {r.forecast_dt: (r.method, r.forecast_revenue, r.usual_error) for r in found if r.category == "books"}
    first = _dt.date(2026, 8, 10)
    assert books == {first + _dt.timedelta(days=k): ("weekday_median", 50.0 * (1 + k), 0.0) for k in range(7)}
    assert {(r.method, r.forecast_revenue) for r in found if r.category == "toys"} == {("median", 15.0)}
