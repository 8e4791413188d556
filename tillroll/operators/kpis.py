"""Daily KPIs: positive sales per day, category and country, and the day totals.

Revenue is the exact (decimal) sum of positive amounts returned as a double, so
results do not depend on how lines are split across partitions. A line without
``tx_id`` adds revenue but is not counted as a transaction; repeated lines and
repeated ids count each time; ``category`` and ``country`` group exactly as
delivered, with null as its own group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import as_double, day_text, money_sum, parts_as_double, parts_sum
from tillroll.operators.gates import Gate, gated_groups
from tillroll.sources.bronze import Bronze


def is_positive() -> F.Column:
    """A sale line: its amount is greater than zero (null, zero and refunds are not)."""
    return F.col("amount_eur") > 0


def filter_positive(lines: DataFrame) -> DataFrame:
    """Sale lines with a positive amount; null, zero and negative amounts are dropped."""
    return lines.where(F.col("amount_eur") > 0)


def enrich(lines: DataFrame) -> DataFrame:
    """Add ``revenue`` (the amount) and ``logical_date`` (the day as ``YYYY-MM-DD``)."""
    return lines.withColumns({"revenue": F.col("amount_eur"), "logical_date": day_text(F.col("dt"))})


def aggregate_kpis(enriched: DataFrame) -> DataFrame:
    """Revenue and transaction count per ``dt, category, country`` of enriched lines."""
    return enriched.groupBy("dt", "category", "country").agg(
        as_double(money_sum("revenue")).alias("total_revenue"),
        F.count("tx_id").alias("transaction_count"),
    )


def custom_kpis(
    lines: DataFrame,
    clean: Callable[[DataFrame], DataFrame] = filter_positive,
    derive: Callable[[DataFrame], DataFrame] = enrich,
    aggregate: Callable[[DataFrame], DataFrame] = aggregate_kpis,
) -> DataFrame:
    """Apply user-supplied clean, derive and aggregate steps; each must keep ``dt``."""
    out = lines
    for step in (clean, derive, aggregate):
        out = out.transform(step)
        if "dt" not in out.columns:
            raise ValueError(f"step {getattr(step, '__name__', step)!r} dropped the dt column")
    return out


def kpi_measures() -> dict:
    return {
        "total_revenue": F.sum(F.when(is_positive(), F.col("amount_exact"))),
        "transaction_count": F.count(F.when(is_positive(), F.col("tx_id"))),
    }


def sale_totals() -> dict:
    """``kpi_measures`` with the revenue in parts, which amounts of any length can't overflow."""
    return kpi_measures() | {"total_revenue": parts_sum(is_positive())}


def positive_lines() -> F.Column:
    return F.count_if(is_positive())


def category_country_kpis(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Gold rows: per passing day, category and country, revenue and transactions."""
    groups = gated_groups(bronze, ["category", "country"], sale_totals(), positive_lines(), gate=gate)
    return groups.select(
        "dt",
        "category",
        "country",
        parts_as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
    )


def daily_totals(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Per passing day: exact revenue of positive lines and their non-null ``tx_id`` count."""
    groups = gated_groups(bronze, [], sale_totals(), positive_lines(), gate=gate)
    return groups.select(
        "dt",
        parts_as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("transaction_count").cast("bigint").alias("total_transactions"),
    )
