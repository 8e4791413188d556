"""Taking back files that operators rejected, with all that was made of them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import check_range
from tillroll.functions.columns import as_double
from tillroll.functions.sizing import checkpoint_small
from tillroll.operators.gates import Gate, validate_days
from tillroll.plans.daily import kpi_groups, run_days
from tillroll.sinks.store import Store
from tillroll.sources.bronze import Bronze, arrivals
from tillroll.sources.tables import Landing

PUBLISHED = ("gold", "dashboard", "attainment")


def rejected_deliveries(reviews: DataFrame) -> DataFrame:
    """Ids of the deliveries whose latest review (ties: the larger id) rejects them."""
    latest = F.max_by("verdict", F.struct("reviewed_at", "review_id"))
    return reviews.groupBy("delivery_id").agg(latest.alias("verdict")).where("verdict = 'rejected'").select("delivery_id")


def _outcomes(landing: Landing, days: list[_dt.date], gate: Gate) -> DataFrame:
    """``dt, status, revenue`` of the days, without storing anything; revenue is null unless the status is ok."""
    bronze = Bronze.for_days(landing, days)
    groups = checkpoint_small(kpi_groups(bronze))
    sums = groups.groupBy("dt").agg(as_double(F.sum("revenue_exact")).alias("revenue"))
    status = validate_days(bronze, gate, health=bronze.health_from(groups)).join(sums, "dt", "left")
    return status.select("dt", "status", F.when(F.col("status") == "ok", F.col("revenue")).alias("revenue"))


def withdraw_rejected_files(
    landing: Landing,
    reviews: DataFrame,
    store: Store,
    start: str | _dt.date,
    end: str | _dt.date,
    gate: Gate = Gate(),
) -> DataFrame:
    """Restate every day of the range that has a rejected file as if such files had never arrived.

    The latest arrival of a name that is left comes into force again. A day
    that no longer passes loses its gold and dashboard, and one without
    readable files its silver too; all of that changes over at once. Returns a
    row per restated day: ``dt, withdrawn`` (rejected files, replaced ones
    included), and status and revenue before and after.
    """
    s, e = check_range(start, end)
    rejected = checkpoint_small(rejected_deliveries(reviews))
    counting = arrivals(landing.deliveries, s, e).where("counts")
    touched = counting.join(rejected, "delivery_id", "left_semi").groupBy("dt").agg(F.count("*").alias("withdrawn"))
    touched = checkpoint_small(touched)
    days = [r["dt"] for r in touched.select("dt").collect()]
    if not days:
        nothing = "status_before string, revenue_before double, status_after string, revenue_after double"
        return landing.deliveries.sparkSession.createDataFrame([], f"dt date, withdrawn long, {nothing}")
    before = checkpoint_small(_outcomes(landing, days, gate))
    left = Landing(landing.deliveries.join(rejected, "delivery_id", "left_anti"), landing.rows)
    with store.together():
        after = {r["dt"]: r["status"] for r in run_days(left, store, days, gate).collect()}
        for layer in PUBLISHED:
            failing = {day for day, status in after.items() if status != "ok"}
            store.take_away(layer, failing.intersection(store.stored_days(layer)))
        unreadable = {day for day, status in after.items() if status in ("missing", "malformed")}
        store.take_away("silver", unreadable.intersection(store.stored_days("silver")))
    now = store.read("status", days).select(
        "dt", F.col("status").alias("status_after"), F.col("total_revenue").alias("revenue_after")
    )
    return touched.join(before.toDF("dt", "status_before", "revenue_before"), "dt").join(now, "dt")
