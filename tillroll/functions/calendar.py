"""Date ranges.

Ranges are inclusive and checked on the driver, so a reversed range fails
before any job starts. A range becomes a one-column DataFrame generated by
Spark (``sequence`` + ``explode``), with a row for each day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def check_range(start: str | _dt.date, end: str | _dt.date) -> tuple[_dt.date, _dt.date]:
    """Parse an inclusive range; an end before the start is an error."""
    s, e = as_date(start), as_date(end)
    if e < s:
        raise ValueError(f"end {e} is before start {s}")
    return s, e


def day_count(start: _dt.date, end: _dt.date) -> int:
    return (end - start).days + 1


def calendar(spark: SparkSession, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
    """One row per calendar day ``dt`` of the inclusive range."""
    s, e = check_range(start, end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("dt")
    )


def days_frame(spark: SparkSession, days: list[_dt.date]) -> DataFrame:
    """A day table from an explicit list of dates (bounded by the list's length)."""
    if not days:
        return calendar(spark, "2000-01-01", "2000-01-01").where(F.lit(False))
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(as_date(d)) for d in sorted(set(days))])).alias("dt")
    )


def week_start(dt: F.Column) -> F.Column:
    """The Monday starting the week of ``dt``."""
    return F.date_trunc("week", dt).cast("date")


def month_start(dt: F.Column) -> F.Column:
    return F.trunc(dt, "month")
