"""Ready-to-run jobs: each takes a session and the folder holding the tables.

Every job reads ``deliveries`` and ``delivery_rows`` (and, where named,
``category_targets`` or ``delivery_reviews``) from ``tables_dir`` and runs over
the whole tables for the trading season, or for ``start``/``end`` when given.
Jobs that write create a fresh store under the session's shared checkpoint
folder and return what they read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import as_date
from tillroll.functions.columns import money_sum
from tillroll.functions.sizing import checkpoint_small
from tillroll.operators import deliveries as dl
from tillroll.operators import gates, kpis, quality, redeliveries, reports, scoring, sketches, targets, timeline, trends
from tillroll.plans import contributions, daily, export, layers, withdrawals
from tillroll.plans.scratch import fresh_dir
from tillroll.sinks.store import Store
from tillroll.sources.bronze import LINE_COLUMNS, Bronze
from tillroll.sources.csv_drop import read_drop_folder
from tillroll.sources.tables import Landing, load_landing, load_reviews, load_targets
from tillroll.streaming import arrivals as streaming

# The trading season the delivery tables cover (inclusive).
SEASON_START = "2026-03-02"
SEASON_END = "2026-05-31"


def _bronze(spark: SparkSession, tables_dir: str, start, end, whole_only: bool = False) -> Bronze:
    return Bronze(load_landing(spark, tables_dir), start, end, whole_only)


def _fresh_store(spark: SparkSession, purpose: str) -> Store:
    return Store(spark, fresh_dir(spark, purpose))


# ---------------------------------------------------------------- bronze and gates


def read_bronze_parts_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Typed current lines of every delivered day, whole files and pieces."""
    return _bronze(spark, tables_dir, start, end).table()


def read_bronze_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Typed current lines of whole-day files only."""
    return _bronze(spark, tables_dir, start, end, whole_only=True).table()


def validate_days_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Gate status, line count and amount sum of every calendar day."""
    return gates.validate_days(_bronze(spark, tables_dir, start, end))


def daily_profile_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Lines and exact amount sum, before any filtering, of every delivered day."""
    return gates.daily_profile(_bronze(spark, tables_dir, start, end))


def gate_status_summary_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return gates.gate_status_summary(gates.validate_days(_bronze(spark, tables_dir, start, end)))


def missing_days_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return quality.missing_days(_bronze(spark, tables_dir, start, end))


def filter_positive_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Positive sale lines of all days that are not malformed (no gate)."""
    return kpis.filter_positive(_bronze(spark, tables_dir, start, end).table())


def enrich_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    lines = kpis.filter_positive(_bronze(spark, tables_dir, start, end).table())
    return kpis.enrich(lines).drop("delivery_id", "promo_code")


# ------------------------------------------------------------------------ KPIs


def category_country_kpis_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Flagship: revenue and transactions per passing day, category and country."""
    return kpis.category_country_kpis(_bronze(spark, tables_dir, start, end))


def daily_totals_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return kpis.daily_totals(_bronze(spark, tables_dir, start, end))


def custom_kpis_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """The default clean, derive and aggregate steps over passing days' lines."""
    bronze = _bronze(spark, tables_dir, start, end)
    status = checkpoint_small(gates.validate_days(bronze))
    passing = status.where(F.col("status") == "ok").select("dt")
    lines = bronze.lines.join(F.broadcast(passing), "dt", "left_semi").select(*LINE_COLUMNS)
    return kpis.custom_kpis(lines)


def target_attainment_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    bronze = _bronze(spark, tables_dir, start, end)
    return targets.target_attainment(targets.category_revenue(bronze), load_targets(spark, tables_dir))


def country_daily_revenue_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.country_daily_revenue(_bronze(spark, tables_dir, start, end))


def payment_method_mix_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.payment_method_mix(_bronze(spark, tables_dir, start, end))


def hourly_revenue_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.hourly_revenue(_bronze(spark, tables_dir, start, end))


def refund_summary_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.refund_summary(_bronze(spark, tables_dir, start, end))


def category_share_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.category_share(_bronze(spark, tables_dir, start, end))


def amount_bands_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.amount_bands(_bronze(spark, tables_dir, start, end))


def monthly_kpis_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.monthly_kpis(_bronze(spark, tables_dir, start, end))


def weekly_kpis_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.weekly_kpis(_bronze(spark, tables_dir, start, end))


def promo_revenue_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.promo_revenue(_bronze(spark, tables_dir, start, end))


def range_kpis_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.range_kpis(_bronze(spark, tables_dir, start, end))


def kpi_rollup_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.kpi_rollup(_bronze(spark, tables_dir, start, end))


def top_categories_per_country_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return reports.top_categories_per_country(_bronze(spark, tables_dir, start, end))


def revenue_day_over_day_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return trends.revenue_day_over_day(_bronze(spark, tables_dir, start, end))


def rolling_7day_revenue_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return trends.rolling_revenue(_bronze(spark, tables_dir, start, end), days=7)


def month_to_date_attainment_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    bronze = _bronze(spark, tables_dir, start, end)
    return trends.month_to_date_attainment(bronze, load_targets(spark, tables_dir))


def revenue_anomaly_days_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return trends.revenue_anomaly_days(_bronze(spark, tables_dir, start, end))


def revenue_forecast_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    bronze = _bronze(spark, tables_dir, start, end)
    return trends.revenue_forecast(bronze, load_targets(spark, tables_dir))


def approx_distinct_transactions_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return sketches.approx_distinct_transactions(_bronze(spark, tables_dir, start, end))


def approx_amount_percentiles_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return sketches.approx_amount_percentiles(_bronze(spark, tables_dir, start, end))


# ------------------------------------------------------------- quality reports


def bad_values_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Quarantine unparseable values into a fresh store and return the quarantine table."""
    store = _fresh_store(spark, "quarantine")
    layers.write_quarantine(store, _bronze(spark, tables_dir, start, end))
    return store.read_range("quarantine", as_date(start), as_date(end)).select(
        "dt", "delivery_id", "file_name", "column_name", "value"
    )


def null_profile_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return quality.null_profile(_bronze(spark, tables_dir, start, end))


def duplicate_transactions_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return quality.duplicate_transactions(_bronze(spark, tables_dir, start, end))


def late_timestamp_rows_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return quality.late_timestamp_rows(_bronze(spark, tables_dir, start, end))


def text_variant_report_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return quality.text_variant_report(_bronze(spark, tables_dir, start, end))


# --------------------------------------------------------------- delivery reports


def delivery_inventory_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return dl.delivery_inventory(_bronze(spark, tables_dir, start, end))


def delivery_lateness_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return dl.delivery_lateness(_bronze(spark, tables_dir, start, end))


def header_drift_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return dl.header_drift(_bronze(spark, tables_dir, start, end))


def late_piece_restatements_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return timeline.late_piece_restatements(_bronze(spark, tables_dir, start, end))


def restatement_delta_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    return timeline.restatement_delta(_bronze(spark, tables_dir, start, end))


def apply_redeliveries_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """List redelivered file names and rerun their days on a store that holds the files they replace."""
    landing = load_landing(spark, tables_dir)
    redelivered = dl.redelivered_files(Bronze(landing, start, end))
    days = [r["dt"] for r in redelivered.select("dt").distinct().collect()]
    store = _fresh_store(spark, "redeliveries")
    newest = redelivered.select(F.col("current_delivery_id").alias("delivery_id"))
    daily.run_days(Landing(landing.deliveries.join(newest, "delivery_id", "left_anti"), landing.rows), store, days)
    daily.run_days(landing, store, days)
    return redelivered


# ------------------------------------------------------------- store-writing jobs


def write_silver_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Write silver twice into a fresh store (the second run replaces the first) and read it back."""
    store = _fresh_store(spark, "silver")
    for _ in range(2):
        layers.write_silver(store, _bronze(spark, tables_dir, start, end))
    return store.read_range("silver", as_date(start), as_date(end)).select(
        "dt", "delivery_id", "tx_id", "category", "payment_method", "country", "amount_eur", "ts", "promo_code"
    )


def read_silver_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "silver")
    layers.write_silver(store, _bronze(spark, tables_dir, SEASON_START, SEASON_END))
    return layers.read_silver(store, start, end)


def write_gold_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "gold")
    for _ in range(2):
        layers.write_gold(store, _bronze(spark, tables_dir, start, end))
    return store.read_range("gold", as_date(start), as_date(end)).select(
        "dt", "category", "country", "total_revenue", "transaction_count"
    )


def write_dashboard_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "dashboard")
    for _ in range(2):
        layers.write_dashboard(store, _bronze(spark, tables_dir, start, end))
    return store.read_range("dashboard", as_date(start), as_date(end)).select(
        "dt", "status", "logical_date", "total_revenue", "total_transactions"
    )


def layer_reconciliation_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "layers")
    bronze = _bronze(spark, tables_dir, start, end)
    layers.write_silver(store, bronze)
    return layers.layer_reconciliation(store, _bronze(spark, tables_dir, start, end))


def backfill_range_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "backfill")
    return daily.backfill_range(load_landing(spark, tables_dir), store, start, end)


def catch_up_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "catch-up")
    return daily.catch_up(load_landing(spark, tables_dir), store, start, end)


def publish_status_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "publish")
    daily.backfill_range(load_landing(spark, tables_dir), store, start, end)
    return daily.publish_status(store, start, end)


def reconcile_gold_dashboard_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    store = _fresh_store(spark, "reconcile")
    daily.backfill_range(load_landing(spark, tables_dir), store, start, end)
    return daily.reconcile_gold_dashboard(store, start, end)


# The days the single-day jobs are demonstrated on: the hot day, ordinary days and a day without files.
SAMPLE_DAYS = ["2026-04-24", "2026-04-01", "2026-03-19", "2026-03-14"]


def daily_kpi_run_job(spark, tables_dir, days: list[str] = SAMPLE_DAYS) -> DataFrame:
    """Run each sample day twice on a fresh store; return each day's second status row.

    The landing is a closed table here, so the run does not wait for late files.
    """
    store = _fresh_store(spark, "daily")
    out = None
    for day in days:
        for _ in range(2):
            row = daily.daily_kpi_run(
                spark, lambda: load_landing(spark, tables_dir), store, day, wait_seconds=0
            )
        out = row if out is None else out.unionByName(row)
    return out


def ingest_day_job(spark, tables_dir, days: list[str] = SAMPLE_DAYS) -> DataFrame:
    store = _fresh_store(spark, "ingest")
    landing = load_landing(spark, tables_dir)
    out = None
    for day in days:
        row = daily.ingest_day(landing, store, day)
        out = row if out is None else out.unionByName(row)
    return out


def compute_day_kpis_job(spark, tables_dir, days: list[str] = ("2026-04-24", "2026-04-11")) -> DataFrame:
    """After silver is written for the season, compute each listed day without gates."""
    store = _fresh_store(spark, "compute")
    layers.write_silver(store, _bronze(spark, tables_dir, SEASON_START, SEASON_END))
    out = None
    for day in days:
        row = daily.compute_day_kpis(store, day, targets=load_targets(spark, tables_dir))
        out = row if out is None else out.unionByName(row)
    return out


def custom_kpi_run_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Card sales by country and by whether their category has a target, stored by a run with steps of its own."""
    targets = load_targets(spark, tables_dir).select("category", F.lit(True).alias("has_target"))

    def card_sales(lines: DataFrame) -> DataFrame:
        return lines.where("amount_eur > 0 and payment_method = 'card'")

    def with_target(lines: DataFrame) -> DataFrame:
        return lines.join(targets, "category", "left").withColumn("has_target", F.coalesce("has_target", F.lit(False)))

    def by_country(lines: DataFrame) -> DataFrame:
        return lines.groupBy("dt", "country", "has_target").agg(
            money_sum("amount_eur").cast("double").alias("total_revenue"), F.count("tx_id").alias("transaction_count")
        )

    store, landing = _fresh_store(spark, "custom"), load_landing(spark, tables_dir)
    for _ in range(2):
        rows = daily.custom_kpi_run(landing, store, start, end, [card_sales, with_target, by_country])
    return rows


def withdraw_rejected_files_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Fill a store from all deliveries, then take back those that operators rejected."""
    store, landing = _fresh_store(spark, "withdrawals"), load_landing(spark, tables_dir)
    daily.backfill_range(landing, store, start, end)
    return withdrawals.withdraw_rejected_files(landing, load_reviews(spark, tables_dir), store, start, end)


BACKFILLS = [(SEASON_START, "2026-03-31"), ("2026-04-01", "2026-04-30"), ("2026-05-01", SEASON_END), (SEASON_START, SEASON_END)]


def overlapping_backfills_job(spark, tables_dir, ranges=BACKFILLS) -> DataFrame:
    """Backfill overlapping ranges at the same time, then compare what the store's layers hold for each day."""
    store = _fresh_store(spark, "overlapping")
    daily.overlapping_backfills(load_landing(spark, tables_dir), spark, store.root, ranges)
    return layers.stored_totals(store)


def file_contributions_job(
    spark, tables_dir, start=SEASON_START, end=SEASON_END, first_until="2026-04-15T12:00:00"
) -> DataFrame:
    """Record what each file adds to the KPIs: first the files that arrived by a moment, then the others."""
    store, landing = _fresh_store(spark, "contributions"), load_landing(spark, tables_dir)
    early = landing.deliveries.where(F.col("arrived_at") <= F.lit(first_until).cast("timestamp_ntz"))
    for deliveries in (early, landing.deliveries):
        contributions.record_contributions(Landing(deliveries, landing.rows), store, start, end)
    return contributions.file_contributions(landing, store, start, end)


# ------------------------------------------------------------------ streaming jobs


def _deliveries_source(tables_dir: str) -> str:
    # file stream sources watch a folder or a glob; this glob matches the one table file
    return f"{tables_dir.rstrip('/')}/deliveries.parque[t]"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_arrivals_job(spark, tables_dir) -> DataFrame:
    """Stream the deliveries log through the gated day rebuild; return the stored gold."""
    store = _fresh_store(spark, "stream-arrivals")
    rows = lambda: load_landing(spark, tables_dir).rows
    _drain(streaming.stream_arrivals(spark, _deliveries_source(tables_dir), rows, store))
    return store.read("gold").select("dt", "category", "country", "total_revenue", "transaction_count")


def stream_daily_kpis_job(spark, tables_dir) -> DataFrame:
    store = _fresh_store(spark, "stream-live")
    rows = lambda: load_landing(spark, tables_dir).rows
    _drain(streaming.stream_daily_kpis(spark, _deliveries_source(tables_dir), rows, store))
    return store.read("live").select("dt", "category", "country", "total_revenue", "transaction_count")


def stream_gate_alerts_job(spark, tables_dir) -> DataFrame:
    store = _fresh_store(spark, "stream-alerts")
    rows = lambda: load_landing(spark, tables_dir).rows
    _drain(streaming.stream_gate_alerts(spark, _deliveries_source(tables_dir), rows, store))
    return store.read("alerts").select("dt", "changed_at", "status")


def stream_late_arrivals_job(spark, tables_dir, grace_hours: float = 48.0) -> DataFrame:
    out = fresh_dir(spark, "stream-late")
    _drain(streaming.stream_late_arrivals(spark, _deliveries_source(tables_dir), out, grace_hours))
    return spark.read.parquet(f"{out}/rows").select("delivery_id", "file_name", "dt", "arrived_at", "hours_late")


# ------------------------------------------------------------------------ export


def export_daily_csv_job(spark, tables_dir, start=SEASON_START, end=SEASON_END, parts: int = 3) -> DataFrame:
    """Export every delivered day's current lines as CSV pieces, then read the export back."""
    bronze = _bronze(spark, tables_dir, start, end)
    days = [r["dt"] for r in bronze.valid_days.collect()]
    out = fresh_dir(spark, "export")
    export.export_daily_csv(bronze.valid_lines(), days, out, parts)
    landing = read_drop_folder(spark, out)
    return Bronze(landing, start, end).table().select(
        "dt", "tx_id", "category", "payment_method", "country", "amount_eur", "ts"
    )


# ----------------------------------------------------------------------- scoring


def delivery_fault_scoring_job(spark, tables_dir) -> DataFrame:
    """Fit on all reviewed deliveries' latest verdicts and score every delivery."""
    landing = load_landing(spark, tables_dir)
    return scoring.delivery_fault_scoring(landing, load_reviews(spark, tables_dir))


def delivery_completeness_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Per day that became publishable: lines and revenue at first publication against now."""
    return timeline.delivery_completeness(_bronze(spark, tables_dir, start, end))


def restatement_alerts_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Arrivals that change a day's status or revenue after it first became publishable."""
    return timeline.restatement_alerts(_bronze(spark, tables_dir, start, end))


def stream_restatement_alerts_job(spark, tables_dir) -> DataFrame:
    """Stream the deliveries log and keep the alerts of days restated after publication."""
    store = _fresh_store(spark, "stream-restatements")
    rows = lambda: load_landing(spark, tables_dir).rows
    _drain(streaming.stream_restatement_alerts(spark, _deliveries_source(tables_dir), rows, store))
    return store.read("restatements").select("dt", "changed_at", "status", "previous_revenue", "revenue", "change")


def category_restatement_alerts_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Arrivals that change a category's revenue after its day first became publishable."""
    return timeline.category_restatement_alerts(_bronze(spark, tables_dir, start, end))


def dashboards_as_of_job(
    spark, tables_dir, as_of="2026-04-02T12:00:00", start=SEASON_START, end=SEASON_END
) -> DataFrame:
    """The dashboards as they stood at a past moment, for audits."""
    return timeline.dashboards_as_of(_bronze(spark, tables_dir, start, end), as_of)


def redelivery_changes_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Transactions that redelivered files added, dropped or changed."""
    return redeliveries.redelivery_changes(_bronze(spark, tables_dir, start, end))


def validate_silver_job(spark, tables_dir, start=SEASON_START, end=SEASON_END) -> DataFrame:
    """Gate status of every day by the lines that silver holds, after silver is written for the season."""
    store = _fresh_store(spark, "silver")
    layers.write_silver(store, _bronze(spark, tables_dir, SEASON_START, SEASON_END))
    return layers.validate_silver(store, start, end)
