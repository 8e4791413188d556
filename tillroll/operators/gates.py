"""Quality gates: the status of each day, and aggregates restricted to passing days.

A day's status is the first of these that applies:

``missing``       no counting file (row_count 0, amount_sum 0)
``malformed``     a line holds an unparseable amount or sale time (amount_sum null)
``too_few_rows``  fewer than ``min_rows`` lines, repeats and nulls included
``low_revenue``   exact sum of all parsed amounts (refunds and zeros too) below ``min_revenue``
``ok``            otherwise

Comparisons are strict, so exactly ``min_rows`` lines or exactly ``min_revenue`` pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY, parts_as_money, parts_over, parts_sum
from tillroll.sources.bronze import Bronze


@dataclass(frozen=True)
class Gate:
    """Gate thresholds; ``min_revenue=None`` applies the row gate only."""

    min_rows: int = 10
    min_revenue: float | None = 0.01

    def status(self, has_files: Column, row_count: Column, amount_total: Column, bad: Column) -> Column:
        expr = (
            F.when(~has_files, F.lit("missing"))
            .when(bad > 0, F.lit("malformed"))
            .when(row_count < self.min_rows, F.lit("too_few_rows"))
        )
        if self.min_revenue is not None:
            floor = F.lit(Decimal(str(self.min_revenue))).cast(MONEY)
            expr = expr.when(F.coalesce(amount_total, F.lit(0).cast(MONEY)) < floor, F.lit("low_revenue"))
        return expr.otherwise(F.lit("ok"))


class DayStatusError(RuntimeError):
    """Raised by the strict gate when a day is not ok."""


def validate_days(bronze: Bronze, gate: Gate = Gate(), health: DataFrame | None = None) -> DataFrame:
    """One row per calendar day of the range: ``dt, row_count, amount_sum, status``.

    ``health`` may be given when the caller already holds the day health (for
    example rolled up from a larger aggregate); by default it is ``bronze.health``.
    """
    days = bronze.calendar()
    health = (bronze.health if health is None else health).withColumn("_has_files", F.lit(True))
    joined = days.join(health, "dt", "left")
    has_files = F.coalesce(F.col("_has_files"), F.lit(False))
    status = gate.status(has_files, F.col("row_count"), F.col("amount_total"), F.col("bad_lines"))
    amount_sum = (
        F.when(~has_files, F.lit(0.0))
        .when(F.col("bad_lines") > 0, F.lit(None).cast("double"))
        .otherwise(F.col("amount_sum"))
    )
    return joined.select(
        "dt",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        amount_sum.alias("amount_sum"),
        status.alias("status"),
    )


def require_ok(status: DataFrame) -> DataFrame:
    """Strict gate: raise ``DayStatusError`` naming the days that are not ok.

    Collects only failing days (at most one row per day of the range).
    """
    failing = status.where(F.col("status") != "ok").select("dt", "status").collect()
    if failing:
        listed = ", ".join(f"{r['dt']}={r['status']}" for r in failing)
        raise DayStatusError(f"days failed the gate: {listed}")
    return status


def daily_profile(bronze: Bronze) -> DataFrame:
    """Per day with counting files that is not malformed: all lines and the exact sum of amounts."""
    return bronze.health.where(F.col("bad_lines") == 0).select("dt", "row_count", "amount_sum")


def gated_groups(
    bronze: Bronze,
    keys: list[Column | str],
    aggs: dict[str, Column],
    exists: Column,
    keep: str = "ok",
    gate: Gate = Gate(),
    bounded_keys: bool = True,
) -> DataFrame:
    """Aggregate current lines by ``dt`` and ``keys``, keeping only days that pass.

    One scan serves both the gate and the measures: lines are grouped once by
    ``(dt, *keys)`` with the measures plus the gate's counters (partial
    aggregation before the shuffle absorbs a hot day); the day totals are
    window sums over those groups, so the gate needs no second pass over the
    lines and no join. ``exists`` is an aggregate counting the lines that make
    a group appear in the output (for example the positive sale lines).

    ``keep`` is ``"ok"`` (passing days) or ``"valid"`` (days that are not malformed).

    With ``bounded_keys=False`` (keys whose number of values grows with the
    lines, such as free-text codes) the day window is avoided: the passing days
    come from a day-level aggregate of the lines (bounded by the range and
    broadcast into a semi-join), at the cost of a second, narrower scan.
    """
    if not bounded_keys:
        health = bronze.health
        if keep == "ok":
            ok = gate.status(F.lit(True), F.col("row_count"), F.col("amount_total"), F.col("bad_lines")) == "ok"
        elif keep == "valid":
            ok = F.col("bad_lines") == 0
        else:
            raise ValueError(f"unknown day filter {keep!r}")
        passing = health.where(ok).select("dt")
        lines = bronze.lines.join(F.broadcast(passing), "dt", "left_semi")
        grouped = lines.groupBy("dt", *keys).agg(
            *[agg.alias(name) for name, agg in aggs.items()], exists.alias("_exists")
        )
        return grouped.where(F.col("_exists") > 0).drop("_exists")
    lines = bronze.lines
    grouped = lines.groupBy("dt", *keys).agg(
        *[agg.alias(name) for name, agg in aggs.items()],
        exists.alias("_exists"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("bad")).alias("_bad"),
        parts_sum().alias("_amount"),
    )
    day = Window.partitionBy("dt")
    with_day = grouped.select(
        "*",
        F.sum("_n").over(day).alias("_day_n"),
        F.sum("_bad").over(day).alias("_day_bad"),
        parts_as_money(parts_over("_amount", day)).alias("_day_amount"),
    )
    if keep == "ok":
        passing = gate.status(F.lit(True), F.col("_day_n"), F.col("_day_amount"), F.col("_day_bad")) == "ok"
    elif keep == "valid":
        passing = F.col("_day_bad") == 0
    else:
        raise ValueError(f"unknown day filter {keep!r}")
    kept = with_day.where(passing & (F.col("_exists") > 0))
    return kept.drop("_exists", "_n", "_bad", "_amount", "_day_n", "_day_bad", "_day_amount")


def ok_days(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """The passing days of the range (one column ``dt``)."""
    return validate_days(bronze, gate).where(F.col("status") == "ok").select("dt")


def gate_status_summary(status: DataFrame) -> DataFrame:
    """Days per status with the first and last of them."""
    return status.groupBy("status").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("dt").alias("first_day"),
        F.max("dt").alias("last_day"),
    )
