"""Revenue against the daily category targets.

Targets are per category and per trading day, for all countries together, so
gold is first summed over countries. Categories match exactly (case and white
space matter); the null category and categories without a target get a null
target; a zero or missing target gives a null attainment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double
from tillroll.operators.gates import Gate, gated_groups
from tillroll.operators.kpis import is_positive, positive_lines
from tillroll.sources.bronze import Bronze


def category_revenue(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Exact revenue per passing day and category (countries summed): ``dt, category, revenue``."""
    return gated_groups(
        bronze,
        ["category"],
        {"revenue": F.sum(F.when(is_positive(), F.col("amount_exact")))},
        positive_lines(),
        gate=gate,
    )


def attach_targets(category_rev: DataFrame, targets: DataFrame) -> DataFrame:
    """Left-join the targets (exact category match) onto ``dt, category, revenue``."""
    return category_rev.join(targets.select("category", "target_revenue_eur"), "category", "left")


def target_attainment(category_rev: DataFrame, targets: DataFrame) -> DataFrame:
    """``dt, category, total_revenue, target_revenue_eur, attainment``."""
    joined = attach_targets(category_rev, targets)
    total = as_double(F.col("revenue"))
    return joined.select(
        "dt",
        "category",
        total.alias("total_revenue"),
        F.col("target_revenue_eur"),
        F.try_divide(total, F.nullif(F.col("target_revenue_eur"), F.lit(0.0))).alias("attainment"),
    )
