"""Range writers for each store layer, and checks between layers.

Each writer replaces exactly the days it writes and returns nothing; reading
back goes through ``Store.read_range``, which prunes to the range's partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.calendar import calendar, check_range
from tillroll.functions.columns import MONEY, as_double, day_text, money_sum
from tillroll.operators.gates import Gate, gated_groups, require_ok
from tillroll.operators.kpis import kpi_measures, positive_lines
from tillroll.operators.quality import bad_values
from tillroll.sinks.store import Store
from tillroll.sources.bronze import LINE_COLUMNS, Bronze

SILVER_COLUMNS = ["dt", "tx_id", "category", "payment_method", "country", "amount_eur", "ts"]


def write_silver(store: Store, bronze: Bronze) -> list[_dt.date]:
    """Store the current lines of every delivered day that is not malformed; returns those days.

    A day whose files hold only a header is stored without rows.
    Missing and malformed days keep whatever was stored before.
    """
    health = bronze.health.where(F.col("bad_lines") == 0).collect()
    valid = [r["dt"] for r in health]
    if valid:
        lines = bronze.lines.where(F.col("dt").isin(valid)).select(*LINE_COLUMNS)
        store.write("silver", lines, days=valid, sizes={r["dt"]: r["row_count"] for r in health})
    return valid


def read_silver(store: Store, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """Stored silver lines of the range with the fixed six columns plus the day."""
    s, e = check_range(start, end)
    return store.read_range("silver", s, e).select(*SILVER_COLUMNS)


def validate_silver(store: Store, start: str | _dt.date, end: str | _dt.date, gate: Gate = Gate()) -> DataFrame:
    """Gate each calendar day of the range on the lines that silver holds: ``dt, row_count, amount_sum, status``.

    A day that silver doesn't hold is ``missing``; a day stored without lines has too few.
    """
    s, e = check_range(start, end)
    held = store.spark.createDataFrame([(d, True) for d in store.stored_days("silver")], "dt date, held boolean")
    sums = store.read_range("silver", s, e).groupBy("dt")
    sums = sums.agg(F.count(F.lit(1)).alias("lines"), money_sum("amount_eur").alias("amount"))
    days = calendar(store.spark, s, e).join(held, "dt", "left").join(sums, "dt", "left")
    lines = F.coalesce("lines", F.lit(0))
    amount = F.coalesce("amount", F.lit(0).cast(MONEY))
    return days.select(
        "dt",
        lines.alias("row_count"),
        as_double(amount).alias("amount_sum"),
        gate.status(F.col("held").isNotNull(), lines, amount, F.lit(0)).alias("status"),
    )


def require_silver(store: Store, day: str | _dt.date, gate: Gate = Gate()) -> None:
    """Strict gate on one stored day: ``FileNotFoundError`` when silver lacks it, ``RuntimeError`` when it fails."""
    status = validate_silver(store, day, day, gate)
    if status.first()["status"] == "missing":
        raise FileNotFoundError(f"silver does not hold {day}")
    require_ok(status)


def gold_rows(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Gold rows of passing days, with the exact revenue kept for roll-ups."""
    g = gated_groups(bronze, ["category", "country"], kpi_measures(), positive_lines(), gate=gate)
    return g.select(
        "dt",
        "category",
        "country",
        as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.col("total_revenue").alias("revenue_exact"),
    )


def write_gold(store: Store, bronze: Bronze, gate: Gate = Gate()) -> None:
    """Store gold for every passing day (a passing day always has at least one row)."""
    store.write("gold", gold_rows(bronze, gate))


def dashboard_rows(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """One dashboard object per passing day from exact day totals."""
    g = gated_groups(bronze, [], kpi_measures(), positive_lines(), gate=gate)
    return g.select(
        "dt",
        F.lit("ok").alias("status"),
        day_text(F.col("dt")).alias("logical_date"),
        as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("transaction_count").cast("bigint").alias("total_transactions"),
    )


def write_dashboard(store: Store, bronze: Bronze, gate: Gate = Gate()) -> None:
    store.write("dashboard", dashboard_rows(bronze, gate))


def write_quarantine(store: Store, bronze: Bronze) -> None:
    """Store every unparseable value of the range in the quarantine table, per day.

    A stored day whose current files parse again is emptied.
    """
    clean = {r["dt"] for r in bronze.health.where(F.col("bad_lines") == 0).select("dt").collect()}
    mended = clean.intersection(store.stored_days("quarantine"))
    store.write("quarantine", bad_values(bronze), days=mended)


def layer_reconciliation(store: Store, bronze: Bronze) -> DataFrame:
    """Per delivered day that is not malformed: bronze lines and amount against stored silver."""
    zero = F.lit(0).cast(MONEY)
    b = bronze.health.where(F.col("bad_lines") == 0).select(
        "dt", F.col("row_count").alias("bronze_lines"), F.coalesce("amount_total", zero).alias("_ba")
    )
    silver = store.read_range("silver", bronze.start, bronze.end).groupBy("dt").agg(
        F.count(F.lit(1)).alias("silver_lines"), F.sum(F.col("amount_eur").try_cast(MONEY)).alias("_sa")
    )
    joined = b.join(silver, "dt", "left")
    ba, sa = as_double(F.col("_ba")), F.coalesce(as_double(F.col("_sa")), F.lit(0.0))
    lines_equal = F.col("bronze_lines") == F.coalesce(F.col("silver_lines"), F.lit(0))
    close = F.abs(ba - sa) <= F.lit(1e-9) * F.greatest(F.abs(ba), F.abs(sa), F.lit(1e-300))
    return joined.select(
        "dt",
        F.col("bronze_lines").cast("bigint").alias("bronze_lines"),
        F.coalesce(F.col("silver_lines"), F.lit(0)).cast("bigint").alias("silver_lines"),
        ba.alias("bronze_amount"),
        sa.alias("silver_amount"),
        (lines_equal & close).alias("matches"),
    )


def stored_totals(store: Store) -> DataFrame:
    """Per day that silver holds: its lines, and the revenue and transactions of its gold and dashboard (null if none)."""
    days = store.spark.createDataFrame([(day,) for day in store.stored_days("silver")], "dt date")
    silver = store.read("silver").groupBy("dt").agg(F.count("*").alias("lines"))
    gold = store.read("gold").groupBy("dt").agg(as_double(F.sum("revenue_exact")).alias("gold_revenue"))
    dashboards = store.read("dashboard").select(
        "dt", F.col("total_revenue").alias("dashboard_revenue"), F.col("total_transactions").alias("dashboard_transactions")
    )
    found = days.join(silver, "dt", "left").join(gold, "dt", "left").join(dashboards, "dt", "left")
    lines = F.coalesce("lines", F.lit(0)).alias("silver_lines")
    return found.select("dt", lines, "gold_revenue", "dashboard_revenue", "dashboard_transactions")
