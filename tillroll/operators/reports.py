"""KPI reports over passing days: shares, mixes, bands, calendar roll-ups.

Every report is one gated aggregate over the current lines (see
``gates.gated_groups``) followed by small operations on the aggregated rows.
Sums stay exact decimals until the final projection, and shares divide exact
sums, so a day's shares add up to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start, week_start
from tillroll.functions.columns import as_double
from tillroll.operators.gates import Gate, gated_groups
from tillroll.operators.kpis import is_positive, kpi_measures, positive_lines
from tillroll.sources.bronze import Bronze

# Upper bounds (exclusive) of the sale amount bands, in euros, and their names.
AMOUNT_BANDS = [
    ("under_10", 10),
    ("10_to_50", 50),
    ("50_to_200", 200),
    ("200_to_1000", 1000),
    ("1000_plus", None),
]


def _revenue() -> Column:
    return F.sum(F.when(is_positive(), F.col("amount_exact")))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(as_double(part), as_double(whole))


def gold_groups(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Gold rows with the exact revenue kept as a decimal (``total_revenue``)."""
    return gated_groups(bronze, ["category", "country"], kpi_measures(), positive_lines(), gate=gate)


def country_daily_revenue(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    g = gated_groups(bronze, ["country"], kpi_measures(), positive_lines(), gate=gate)
    day = Window.partitionBy("dt")
    return g.select(
        "dt",
        "country",
        as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        _share(F.col("total_revenue"), F.sum("total_revenue").over(day)).alias("revenue_share"),
    )


def payment_method_mix(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    g = gated_groups(
        bronze,
        ["payment_method"],
        {"total_revenue": _revenue(), "line_count": positive_lines()},
        positive_lines(),
        gate=gate,
    )
    day = Window.partitionBy("dt")
    return g.select(
        "dt",
        "payment_method",
        as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("line_count").cast("bigint").alias("line_count"),
        _share(F.col("line_count"), F.sum("line_count").over(day)).alias("line_share"),
    )


def hourly_revenue(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Revenue per passing day and hour of the written sale time (lines without one are left out)."""
    timed = is_positive() & F.col("ts").isNotNull()
    g = gated_groups(
        bronze,
        [F.hour("ts").alias("hour")],
        {
            "total_revenue": F.sum(F.when(timed, F.col("amount_exact"))),
            "line_count": F.count_if(timed),
        },
        F.count_if(timed),
        gate=gate,
    )
    return g.select(
        "dt",
        F.col("hour").cast("int").alias("hour"),
        as_double(F.col("total_revenue")).alias("total_revenue"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


def refund_summary(bronze: Bronze) -> DataFrame:
    """Refund lines (negative amounts) per day that is not malformed and category."""
    refund = F.col("amount_eur") < 0
    g = gated_groups(
        bronze,
        ["category"],
        {
            "refund_lines": F.count_if(refund),
            "refund_total": F.sum(F.when(refund, -F.col("amount_exact"))),
        },
        F.count_if(refund),
        keep="valid",
    )
    return g.select(
        "dt",
        "category",
        F.col("refund_lines").cast("bigint").alias("refund_lines"),
        as_double(F.col("refund_total")).alias("refund_total"),
    )


def category_share(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    g = gated_groups(bronze, ["category"], {"revenue": _revenue()}, positive_lines(), gate=gate)
    day = Window.partitionBy("dt")
    return g.select(
        "dt",
        "category",
        as_double(F.col("revenue")).alias("total_revenue"),
        _share(F.col("revenue"), F.sum("revenue").over(day)).alias("revenue_share"),
        F.rank().over(day.orderBy(F.col("revenue").desc())).cast("int").alias("rank"),
    )


def amount_band(amount: Column) -> Column:
    """The band of a positive amount (exact decimal comparison)."""
    expr = None
    for name, upper in AMOUNT_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        else:
            cond = amount < F.lit(upper)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def amount_bands(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    g = gated_groups(
        bronze,
        ["category", F.when(is_positive(), amount_band(F.col("amount_exact"))).alias("band")],
        {"line_count": positive_lines(), "total_revenue": _revenue()},
        positive_lines(),
        gate=gate,
    )
    return g.select(
        "dt",
        "category",
        "band",
        F.col("line_count").cast("bigint").alias("line_count"),
        as_double(F.col("total_revenue")).alias("total_revenue"),
    )


def _period_kpis(bronze: Bronze, period: Column, name: str, gate: Gate) -> DataFrame:
    gold = gold_groups(bronze, gate).withColumn(name, period)
    per_period = Window.partitionBy(name)
    days = F.size(F.collect_set("dt").over(per_period))
    # ok days of a period = days with gold rows in it (an ok day always has a positive line)
    with_days = gold.withColumn("ok_days", days.cast("bigint"))
    return with_days.groupBy(name, "category", "country").agg(
        as_double(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.first("ok_days").alias("ok_days"),
    )


def monthly_kpis(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    return _period_kpis(bronze, month_start(F.col("dt")), "month", gate)


def weekly_kpis(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    return _period_kpis(bronze, week_start(F.col("dt")), "week_start", gate)


def promo_revenue(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    g = gated_groups(
        bronze,
        ["promo_code"],
        {"revenue": _revenue(), "lines": positive_lines()},
        positive_lines(),
        gate=gate,
        bounded_keys=False,
    )
    return g.groupBy("promo_code").agg(
        as_double(F.sum("revenue")).alias("total_revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).alias("days"),
    )


def range_kpis(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    return gold_groups(bronze, gate).groupBy("category", "country").agg(
        as_double(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
        F.count(F.lit(1)).alias("active_days"),
    )


def kpi_rollup(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Gold rows plus subtotals by day and category, by day, and for the whole range."""
    rolled = gold_groups(bronze, gate).rollup("dt", "category", "country").agg(
        F.sum("total_revenue").alias("revenue"),
        F.sum("transaction_count").alias("transaction_count"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "dt_category_country")
        .when(F.col("_gid") == 1, "dt_category")
        .when(F.col("_gid") == 3, "dt")
        .otherwise("all")
    )
    return rolled.select(
        level.alias("level"),
        "dt",
        "category",
        "country",
        as_double(F.col("revenue")).alias("total_revenue"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
    )


def top_categories_per_country(bronze: Bronze, top: int = 3, gate: Gate = Gate()) -> DataFrame:
    """The ``top`` categories of each country by revenue over the range (ties by name, null last)."""
    per_pair = gold_groups(bronze, gate).groupBy("country", "category").agg(
        F.sum("total_revenue").alias("revenue")
    )
    order = Window.partitionBy("country").orderBy(
        F.col("revenue").desc(), F.col("category").asc_nulls_last()
    )
    ranked = per_pair.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        "country",
        F.col("rank").cast("int").alias("rank"),
        "category",
        as_double(F.col("revenue")).alias("total_revenue"),
    )
