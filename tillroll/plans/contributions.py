"""What each vendor file adds to every KPI row, kept so that days are restated without reading old files again."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double
from tillroll.functions.sizing import checkpoint_small
from tillroll.operators.gates import Gate, validate_days
from tillroll.plans.daily import line_measures, publish_groups
from tillroll.sinks.store import Store
from tillroll.sources.bronze import Bronze, typed_lines
from tillroll.sources.tables import Landing

LAYER = "contributions"


def record_contributions(
    landing: Landing, store: Store, start: str | _dt.date, end: str | _dt.date, gate: Gate = Gate()
) -> list[_dt.date]:
    """Sum up the files of the range that the store doesn't know yet, and restate gold of the days they name.

    Only the lines of new files are read; all else comes from stored sums. A
    touched day that passes gets gold and a dashboard from the files in force,
    one that doesn't keeps what it had. Returns the touched days.
    """
    bronze = Bronze(landing, start, end)
    known = store.read_range(LAYER, bronze.start, bronze.end).select("delivery_id").distinct()
    new = bronze.arrivals.where("counts").select("delivery_id", "file_name", "dt")
    new = checkpoint_small(new.join(known, "delivery_id", "left_anti"))
    days = [r["dt"] for r in new.select("dt").distinct().collect()]
    if not days:
        return []
    lines = typed_lines(bronze.rows_for(new), new)
    sums = lines.groupBy("delivery_id", "category", "country").agg(*line_measures())
    # a file without lines gets a row of its own, which marks it as known
    added = new.select("delivery_id", "dt").join(sums, "delivery_id", "left").fillna(0, ["_n", "_bad", "_positive"])
    with store.together():
        before = store.read(LAYER, days)
        store.write(LAYER, before.unionByName(added.select(*before.columns)))
        touched = Bronze.for_days(landing, days)
        groups = checkpoint_small(_in_force(store.read(LAYER, days), touched))
        status = validate_days(touched, gate, health=touched.health_from(groups)).where("status = 'ok'")
        passing = [r["dt"] for r in status.select("dt").collect()]
        if passing:
            publish_groups(store, groups, passing)
    return days


def _in_force(sums: DataFrame, bronze: Bronze) -> DataFrame:
    """Stored sums of the files in force, by day, category and country."""
    measures = ["_n", "_bad", "_amount", "revenue_exact", "transaction_count", "_positive"]
    current = sums.join(bronze.current.select("delivery_id"), "delivery_id", "left_semi")
    return current.groupBy("dt", "category", "country").agg(*[F.sum(m).alias(m) for m in measures])


def file_contributions(
    landing: Landing, store: Store, start: str | _dt.date, end: str | _dt.date, gate: Gate = Gate()
) -> DataFrame:
    """Revenue and transactions that each recorded file has per category and country, and whether they are published.

    They are if the file is in force and its day passes. Rows that are
    published add up to the day's gold.
    """
    bronze = Bronze(landing, start, end)
    sums = store.read_range(LAYER, bronze.start, bronze.end)
    health = bronze.health_from(_in_force(sums, bronze))
    passing = validate_days(bronze, gate, health=health).where("status = 'ok'").select("dt")
    shown = bronze.current.join(passing, "dt", "left_semi").select("delivery_id", F.lit(True).alias("shown"))
    return sums.where("_positive > 0").join(shown, "delivery_id", "left").select(
        "delivery_id",
        "category",
        "country",
        "dt",
        as_double(F.col("revenue_exact")).alias("total_revenue"),
        "transaction_count",
        F.coalesce("shown", F.lit(False)).alias("published"),
    )
