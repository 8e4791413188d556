"""The daily KPI job and its range forms (backfill, catch-up).

For each day: read its current files, store silver (unless the day is missing
or malformed, and even when a gate then fails), gate on lines then revenue,
and for a passing day store gold and then the dashboard, replacing that day's
earlier ones. A failing day keeps whatever gold and dashboard it had, and no
other day is touched. A range is one Spark job per step over all its days,
not one job per day; the driver only ever holds one status row per day.

All layers of a day change over at once at the end of a run, so a run that stops
part way leaves every day as it was or as it should be, and is repaired by
running again (``catch_up`` reruns exactly the days without a dashboard).
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import as_date, calendar, check_range, day_count, days_frame
from tillroll.functions.columns import MONEY, as_double, day_text, money
from tillroll.functions.sizing import checkpoint_small
from tillroll.operators.gates import Gate, require_ok, validate_days
from tillroll.operators.kpis import custom_kpis, filter_positive
from tillroll.operators.targets import target_attainment
from tillroll.sinks.store import Store
from tillroll.sources.bronze import LINE_COLUMNS, Bronze, current_deliveries
from tillroll.sources.history import history_days, read_history
from tillroll.sources.tables import Landing

RUN_COLUMNS = ["dt", "status", "row_count", "amount_sum", "total_revenue", "total_transactions"]

# A daily run waits this long for its day's file when the landing is live.
FILE_WAIT_SECONDS = 600
FILE_POLL_SECONDS = 30


def gold_from_lines(lines: DataFrame) -> DataFrame:
    """Gold rows (with exact revenue) from typed lines of the days to publish."""
    return (
        filter_positive(lines)
        .groupBy("dt", "category", "country")
        .agg(
            F.sum(F.col("amount_eur").try_cast(MONEY)).alias("revenue_exact"),
            F.count("tx_id").alias("transaction_count"),
        )
        .withColumn("total_revenue", as_double(F.col("revenue_exact")))
    )


def dashboards_from_gold(gold: DataFrame, days: DataFrame, empty_status: str = "empty") -> DataFrame:
    """One dashboard row per day of ``days``: totals rolled up exactly from its gold rows."""
    totals = gold.groupBy("dt").agg(
        F.sum("revenue_exact").alias("_rev"),
        F.sum("transaction_count").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    joined = days.join(totals, "dt", "left")
    has_rows = F.coalesce(F.col("_rows"), F.lit(0)) > 0
    return joined.select(
        "dt",
        F.when(has_rows, F.lit("ok")).otherwise(F.lit(empty_status)).alias("status"),
        day_text(F.col("dt")).alias("logical_date"),
        F.coalesce(as_double(F.col("_rev")), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_transactions"),
    )


def _attainment_rows(gold: DataFrame, targets: DataFrame) -> DataFrame:
    per_category = gold.groupBy("dt", "category").agg(F.sum("revenue_exact").alias("revenue"))
    return target_attainment(per_category, targets)


def publish_gold_and_dashboards(
    store: Store,
    days: list[_dt.date],
    targets: DataFrame | None = None,
    empty_status: str = "empty",
) -> None:
    """From silver, store gold (replacing ``days``) and then their dashboards."""
    spark = store.spark
    silver = store.read("silver", days)
    store.write("gold", gold_from_lines(silver), days=days)
    stored_gold = store.read("gold", days)
    if targets is not None:
        store.write("attainment", _attainment_rows(stored_gold, targets), days=days)
    dashboards = dashboards_from_gold(stored_gold, days_frame(spark, days), empty_status)
    store.write("dashboard", dashboards, days=days)


def line_measures() -> list[Column]:
    """The gate counters and the KPIs of a group of typed lines."""
    positive = F.col("amount_eur") > 0
    return [
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("bad")).alias("_bad"),
        F.sum("amount_exact").alias("_amount"),
        F.sum(F.when(positive, F.col("amount_exact"))).alias("revenue_exact"),
        F.count(F.when(positive, F.col("tx_id"))).alias("transaction_count"),
        F.count_if(positive).alias("_positive"),
    ]


def kpi_groups(bronze: Bronze) -> DataFrame:
    """Lines aggregated by day, category and country with the gate counters and the KPIs."""
    return bronze.lines.groupBy("dt", "category", "country").agg(*line_measures())


def publish_groups(
    store: Store, groups: DataFrame, days: list[_dt.date], targets: DataFrame | None = None
) -> None:
    """Store gold for passing ``days`` from ``kpi_groups`` rows, then their dashboards."""
    gold = groups.where(F.col("dt").isin(days) & (F.col("_positive") > 0)).select(
        "dt",
        "category",
        "country",
        as_double(F.col("revenue_exact")).alias("total_revenue"),
        "transaction_count",
        "revenue_exact",
    )
    store.write("gold", gold, days=days)
    _publish_stored_gold(store, days, targets)


def publish_custom(
    store: Store,
    lines: DataFrame,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    days: list[_dt.date],
    targets: DataFrame | None = None,
) -> None:
    """Store the gold that the caller's clean, derive and aggregate steps make, then the dashboards.

    The last step must return the columns of ``aggregate_kpis``. A day that the
    steps leave without rows gets empty gold and a dashboard of zeros.
    """
    gold = custom_kpis(lines, *steps).withColumn("revenue_exact", money("total_revenue"))
    store.write("gold", gold, days=days)
    _publish_stored_gold(store, days, targets)


def _publish_stored_gold(store: Store, days: list[_dt.date], targets: DataFrame | None) -> None:
    stored_gold = store.read("gold", days)
    if targets is not None:
        store.write("attainment", _attainment_rows(stored_gold, targets), days=days)
    dashboards = dashboards_from_gold(stored_gold, days_frame(store.spark, days))
    store.write("dashboard", dashboards, days=days)


def run_days(
    landing: Landing,
    store: Store,
    days: list[_dt.date],
    gate: Gate = Gate(),
    targets: DataFrame | None = None,
    steps: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Run the daily job for every listed day as one job per step; returns a status row per day.

    ``steps`` are up to three functions that replace the clean, derive and
    aggregate steps behind gold (see ``custom_kpis``); the gates stay the same.
    """
    spark = store.spark
    days = sorted({as_date(d) for d in days})
    if not days:
        return spark.createDataFrame([], _status_schema())
    bronze = Bronze.for_days(landing, days)
    # one pass over the lines gives both the gate and the gold groups (small, checkpointed)
    groups = checkpoint_small(kpi_groups(bronze))
    status_rows = validate_days(bronze, gate, health=bronze.health_from(groups)).collect()
    passing = [r["dt"] for r in status_rows if r["status"] == "ok"]
    with store.together():
        _write_silver(store, bronze, status_rows)
        if passing and steps:
            publish_custom(store, store.read("silver", passing), steps, passing, targets)
        elif passing:
            publish_groups(store, groups, passing, targets)
        _write_status(store, status_rows, passing)
    return store.read("status", days).select(*RUN_COLUMNS)


def _write_silver(store: Store, bronze: Bronze, status_rows: list[Row]) -> None:
    """Store the lines of every day that has files and isn't malformed."""
    writable = [r["dt"] for r in status_rows if r["status"] not in ("missing", "malformed")]
    if writable:
        lines = bronze.lines.where(F.col("dt").isin(writable)).select(*LINE_COLUMNS)
        store.write("silver", lines, days=writable, sizes={r["dt"]: r["row_count"] for r in status_rows})


def _write_status(store: Store, status_rows: list[Row], passing: list[_dt.date]) -> None:
    """Store the outcome of every day, with the dashboard's totals where it passed."""
    dashboards = store.read("dashboard", passing)
    status = store.spark.createDataFrame(
        [Row(dt=r["dt"], status=r["status"], row_count=r["row_count"], amount_sum=r["amount_sum"]) for r in status_rows],
        "dt date, status string, row_count bigint, amount_sum double",
    )
    status = status.join(dashboards.select("dt", "total_revenue", "total_transactions"), "dt", "left")
    store.write("status", status)


def custom_kpi_run(
    landing: Landing,
    store: Store,
    start: str | _dt.date,
    end: str | _dt.date,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    layer: str = "custom",
    gate: Gate = Gate(),
) -> DataFrame:
    """Store what the caller's clean, enrich and aggregate steps make of every passing day of the range.

    The steps may return any columns but must keep ``dt``. The gates see each
    day's lines before any step. The result replaces the passing days of
    ``layer``, also where it has no rows; failing days keep what they had.
    Returns the stored rows of the range.
    """
    s, e = check_range(start, end)
    bronze = Bronze(landing, s, e)
    status_rows = validate_days(bronze, gate).collect()
    passing = [r["dt"] for r in status_rows if r["status"] == "ok"]
    with store.together():
        _write_silver(store, bronze, status_rows)
        if passing:
            store.write(layer, custom_kpis(store.read("silver", passing), *steps), days=passing)
    return store.read_range(layer, s, e)


def overlapping_backfills(
    landing: Landing, spark: SparkSession, root: str, ranges: Sequence[tuple[str | _dt.date, str | _dt.date]]
) -> list[DataFrame]:
    """Backfill several ranges at the same time on one store; returns the status rows of each.

    Ranges may share days: each of their days ends up as one of the runs left it.
    """
    checked = [check_range(*r) for r in ranges]
    with ThreadPoolExecutor(max(1, len(checked))) as pool:
        return list(pool.map(lambda r: backfill_range(landing, Store(spark, root), *r), checked))


def _status_schema() -> str:
    return (
        "dt date, status string, row_count bigint, amount_sum double, "
        "total_revenue double, total_transactions bigint"
    )


def wait_for_files(
    spark: SparkSession,
    load_landing,
    day: _dt.date,
    wait_seconds: float = FILE_WAIT_SECONDS,
    poll_seconds: float = FILE_POLL_SECONDS,
) -> Landing:
    """Poll the landing until a counting file names ``day`` or ``wait_seconds`` pass.

    ``load_landing`` is called on every poll so that newly landed files are seen.
    Returns the last landing read; the day then runs whether or not it arrived.
    """
    deadline = time.monotonic() + max(0.0, wait_seconds)
    while True:
        landing = load_landing()
        found = current_deliveries(landing.deliveries, day, day).limit(1).count() > 0
        if found or time.monotonic() >= deadline:
            return landing
        time.sleep(min(poll_seconds, max(0.0, deadline - time.monotonic())))


def daily_kpi_run(
    spark: SparkSession,
    load_landing,
    store: Store,
    day: str | _dt.date,
    gate: Gate = Gate(),
    wait_seconds: float = FILE_WAIT_SECONDS,
    targets: DataFrame | None = None,
    poll_seconds: float = FILE_POLL_SECONDS,
    strict: bool = False,
    steps: Sequence[Callable[[DataFrame], DataFrame]] = (),
) -> DataFrame:
    """Run one trading day end to end (waiting for its file first) and return its status row.

    With ``strict``, a day without files raises ``FileNotFoundError`` and one that
    fails a gate ``RuntimeError``, after the run has stored what it stores anyway.
    """
    d = as_date(day)
    landing = wait_for_files(spark, load_landing, d, wait_seconds, poll_seconds)
    status = run_days(landing, store, [d], gate, targets, steps)
    return _require_day(status, d) if strict else status


def _require_day(status: DataFrame, day: _dt.date) -> DataFrame:
    if status.first()["status"] == "missing":
        raise FileNotFoundError(f"no file for {day}")
    return require_ok(status)


def backfill_range(
    landing: Landing,
    store: Store,
    start: str | _dt.date,
    end: str | _dt.date,
    gate: Gate = Gate(),
    targets: DataFrame | None = None,
) -> DataFrame:
    """Run every calendar day of the inclusive range, recomputing finished days."""
    s, e = check_range(start, end)
    days = [s + _dt.timedelta(days=i) for i in range(day_count(s, e))]
    return run_days(landing, store, days, gate, targets)


def take_over_history(
    store: Store, root: str, start: str | _dt.date, end: str | _dt.date, gate: Gate = Gate()
) -> DataFrame:
    """Run every day of the range that an earlier installation left a Parquet file for, from that file."""
    days = history_days(store.spark, root, start, end)
    return run_days(read_history(store.spark, root, days), store, days, gate)


def days_without_dashboard(store: Store, start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """Calendar days of the range that have no stored dashboard (partition listing only)."""
    s, e = check_range(start, end)
    have = set(store.stored_days("dashboard"))
    return [s + _dt.timedelta(days=i) for i in range(day_count(s, e)) if s + _dt.timedelta(days=i) not in have]


def catch_up(
    landing: Landing,
    store: Store,
    start: str | _dt.date,
    end: str | _dt.date,
    gate: Gate = Gate(),
) -> DataFrame:
    """Run only the days of the range that have no dashboard yet."""
    todo = days_without_dashboard(store, start, end)
    return run_days(landing, store, todo, gate)


def ingest_day(
    landing: Landing, store: Store, day: str | _dt.date, min_rows: int = 10, strict: bool = False
) -> DataFrame:
    """Load one day's current files into silver, profile them and apply the row gate.

    Returns ``logical_date, row_count, amount_sum, status``; ``status`` is
    ``missing`` (silver untouched), ``malformed`` (earlier silver kept),
    ``too_few_rows`` (silver written all the same) or ``ok``. With ``strict``, a
    missing day raises ``FileNotFoundError`` and any other but ``ok`` ``RuntimeError``.
    """
    d = as_date(day)
    bronze = Bronze(landing, d, d)
    row = validate_days(bronze, Gate(min_rows=min_rows, min_revenue=None)).collect()[0]
    if row["status"] not in ("missing", "malformed"):
        store.write("silver", bronze.lines.select(*LINE_COLUMNS), days=[d], sizes={d: row["row_count"]})
    spark = store.spark
    if strict:
        _require_day(spark.createDataFrame([(d, row["status"])], "dt date, status string"), d)
    return spark.createDataFrame(
        [Row(logical_date=d.isoformat(), row_count=row["row_count"], amount_sum=row["amount_sum"], status=row["status"])],
        "logical_date string, row_count bigint, amount_sum double, status string",
    )


def compute_day_kpis(
    store: Store, day: str | _dt.date, targets: DataFrame | None = None
) -> DataFrame:
    """From one day's silver, with no gate, store gold and the dashboard; return the dashboard row.

    A day absent from silver is an error and stores nothing.
    """
    d = as_date(day)
    if d not in store.stored_days("silver"):
        raise FileNotFoundError(f"no silver partition for {d}")
    publish_gold_and_dashboards(store, [d], targets, empty_status="empty")
    return store.read("dashboard", [d]).select(
        "dt", "status", "logical_date", "total_revenue", "total_transactions"
    )


def publish_status(store: Store, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Per calendar day of the range: ``ready`` when its dashboard is stored, else ``missing``."""
    spark = store.spark
    published = store.read("dashboard").select("dt").distinct().withColumn("_p", F.lit(True))
    return calendar(spark, start, end).join(published, "dt", "left").select(
        "dt", F.when(F.col("_p"), F.lit("ready")).otherwise(F.lit("missing")).alias("status")
    )


def reconcile_gold_dashboard(store: Store, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Per stored dashboard: does it equal the sums of that day's stored gold rows?"""
    s, e = check_range(start, end)
    gold = store.read_range("gold", s, e).groupBy("dt").agg(
        F.sum("revenue_exact").alias("_g"),
        F.sum("transaction_count").alias("gold_transactions"),
    )
    dash = store.read_range("dashboard", s, e)
    joined = dash.join(gold, "dt", "left")
    g_rev = F.coalesce(as_double(F.col("_g")), F.lit(0.0))
    close = F.abs(g_rev - F.col("total_revenue")) <= F.lit(1e-9) * F.greatest(
        F.abs(g_rev), F.abs(F.col("total_revenue")), F.lit(1e-300)
    )
    return joined.select(
        "dt",
        g_rev.alias("gold_revenue"),
        F.col("total_revenue").alias("dashboard_revenue"),
        F.coalesce(F.col("gold_transactions"), F.lit(0)).cast("bigint").alias("gold_transactions"),
        F.col("total_transactions").alias("dashboard_transactions"),
        (
            (F.coalesce(F.col("gold_transactions"), F.lit(0)) == F.col("total_transactions"))
            & F.coalesce(close, F.lit(False))
        ).alias("matches"),
    )
