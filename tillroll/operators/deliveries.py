"""Reports on the delivered files themselves: inventory, lateness, headers, redeliveries.

These work on ``deliveries`` (one row per file arrival); only the window that
finds the latest arrival of each file name shuffles, by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import USUAL_COLUMNS, USUAL_HEADER, hours_after_close
from tillroll.sources.bronze import Bronze


def delivery_inventory(bronze: Bronze) -> DataFrame:
    """Per day named by any arrival: counting files, pieces, superseded and in-flight arrivals."""
    return bronze.arrivals.groupBy("dt").agg(
        F.count_if(F.col("is_current")).alias("counting_files"),
        F.count_if(F.col("is_current") & F.col("is_piece")).alias("pieces"),
        F.count_if(F.col("superseded")).alias("superseded"),
        F.count_if(F.col("in_flight")).alias("in_flight"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def delivery_lateness(bronze: Bronze) -> DataFrame:
    """Every counting arrival (replaced ones too) with its hours after the day closed."""
    return bronze.arrivals.where("counts").select(
        "delivery_id",
        "file_name",
        "dt",
        "arrived_at",
        hours_after_close(F.col("dt"), F.col("arrived_at")).alias("hours_late"),
        F.col("superseded"),
    )


def late_arrivals(arrivals: DataFrame, grace_hours: float) -> DataFrame:
    """Counting arrivals later than ``grace_hours`` after their day closed."""
    late = hours_after_close(F.col("dt"), F.col("arrived_at"))
    return arrivals.where(late > F.lit(float(grace_hours))).select(
        "delivery_id", "file_name", "dt", "arrived_at", late.alias("hours_late")
    )


def header_drift(bronze: Bronze) -> DataFrame:
    """Current counting deliveries whose header is not the usual six columns in order."""
    names = F.split(F.col("header"), ",", -1)
    usual = F.array(*[F.lit(c) for c in USUAL_COLUMNS])
    drift = (
        F.when(F.size(F.array_except(usual, names)) > 0, F.lit("missing_columns"))
        .when(F.size(F.array_except(names, usual)) > 0, F.lit("extra_columns"))
        .otherwise(F.lit("reordered"))
    )
    return bronze.current.where(F.col("header") != F.lit(USUAL_HEADER)).select(
        "delivery_id", "file_name", "dt", "header", drift.alias("drift")
    )


def redelivered_files(bronze: Bronze) -> DataFrame:
    """Counting file names that arrived more than once, with the arrival now in force."""
    latest = F.struct("arrived_at", "delivery_id")
    return (
        bronze.arrivals.where("counts")
        .groupBy("file_name", "dt")
        .agg(F.max(latest).alias("_latest"), F.count(F.lit(1)).alias("_arrivals"))
        .where(F.col("_arrivals") > 1)
        .select(
            "file_name",
            "dt",
            F.col("_latest.delivery_id").alias("current_delivery_id"),
            F.col("_latest.arrived_at").alias("current_arrived_at"),
            (F.col("_arrivals") - 1).cast("bigint").alias("replaced"),
        )
    )
