"""Revenue over time per category: day over day, rolling windows, month to date,
anomalies and a short forecast.

All of these work on category revenue per passing day (gold summed over
countries), a table with one row per day and category, so the windows below
partition by category over at most one row per day of the range.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.columns import MONEY, as_double
from tillroll.functions.sizing import checkpoint_small
from tillroll.operators.gates import Gate
from tillroll.operators.targets import category_revenue
from tillroll.sources.bronze import Bronze

# Ways to forecast a day's revenue; of equally good ones the first is taken.
FORECAST_METHODS = ["median", "recent_median", "weekday_median", "trimmed_mean"]


def _day_number(dt: F.Column) -> F.Column:
    return F.datediff(dt, F.lit(_dt.date(1970, 1, 1)))


def revenue_day_over_day(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    rev = checkpoint_small(category_revenue(bronze, gate))
    prev = rev.select(F.date_add("dt", 1).alias("dt"), "category", F.col("revenue").alias("prev"))
    joined = rev.alias("c").join(
        prev.alias("p"),
        (F.col("c.dt") == F.col("p.dt")) & F.col("c.category").eqNullSafe(F.col("p.category")),
        "left",
    )
    change = F.col("c.revenue") - F.col("p.prev")
    return joined.select(
        F.col("c.dt").alias("dt"),
        F.col("c.category").alias("category"),
        as_double(F.col("c.revenue")).alias("total_revenue"),
        as_double(F.col("p.prev")).alias("previous_revenue"),
        as_double(change).alias("change"),
        F.try_divide(as_double(change), as_double(F.col("p.prev"))).alias("change_ratio"),
    )


def rolling_revenue(bronze: Bronze, days: int = 7, gate: Gate = Gate()) -> DataFrame:
    """Revenue over the ``days`` calendar days ending on each passing day, per category."""
    rev = checkpoint_small(category_revenue(bronze, gate)).withColumn("_d", _day_number(F.col("dt")))
    window = Window.partitionBy("category").orderBy("_d").rangeBetween(-(days - 1), 0)
    rolled = rev.select("dt", "category", "_d", F.sum("revenue").over(window).alias("revenue_7d"))
    # passing days inside each window: the days table has one row per passing day
    ok = rev.select("_d").distinct()
    counted = ok.select(
        "_d", F.count(F.lit(1)).over(Window.orderBy("_d").rangeBetween(-(days - 1), 0)).alias("days_counted")
    )
    return rolled.join(counted, "_d").select(
        "dt",
        "category",
        as_double(F.col("revenue_7d")).alias("revenue_7d"),
        F.col("days_counted").cast("int").alias("days_counted"),
    )


def month_to_date_attainment(bronze: Bronze, targets: DataFrame, gate: Gate = Gate()) -> DataFrame:
    """Per passing day and target category: month-to-date revenue against the earned target."""
    rev = checkpoint_small(category_revenue(bronze, gate))
    ok_days = rev.select("dt").distinct()
    grid = ok_days.crossJoin(targets.select("category", F.col("target_revenue_eur").cast("double").alias("target")))
    month = month_start(F.col("dt"))
    daily = grid.join(rev, ["dt", "category"], "left").withColumn("_m", month)
    mtd = Window.partitionBy("category", "_m").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(MONEY)
    out = daily.select(
        "dt",
        "category",
        "target",
        F.sum(F.coalesce("revenue", zero)).over(mtd).alias("_mtd"),
        F.count(F.lit(1)).over(mtd).alias("ok_days_mtd"),
    )
    mtd_target = F.col("target") * F.col("ok_days_mtd")
    return out.select(
        "dt",
        "category",
        as_double(F.col("_mtd")).alias("mtd_revenue"),
        F.col("ok_days_mtd").cast("int").alias("ok_days_mtd"),
        mtd_target.alias("mtd_target"),
        F.try_divide(as_double(F.col("_mtd")), F.nullif(mtd_target, F.lit(0.0))).alias("attainment"),
    )


def _every_passing_day(rev: DataFrame) -> DataFrame:
    """Each category's revenue on every passing day from its first sale on; 0 where it sold nothing."""
    first = rev.groupBy("category").agg(F.min("dt").alias("_first")).withColumnRenamed("category", "_category")
    grid = rev.select("dt").distinct().join(first, F.col("dt") >= F.col("_first"))
    sold = (grid["dt"] == rev["dt"]) & grid["_category"].eqNullSafe(rev["category"])
    return grid.join(rev, sold, "left").select(
        grid["dt"],
        F.col("_category").alias("category"),
        F.coalesce(as_double(F.col("revenue")), F.lit(0.0)).alias("rev"),
        F.col("revenue").isNotNull().alias("_sold"),
    )


def revenue_anomaly_days(
    bronze: Bronze,
    history_days: int = 28,
    min_history: int = 7,
    threshold: float = 6.0,
    least_change: float = 0.5,
    gate: Gate = Gate(),
) -> DataFrame:
    """Per passing day and category: revenue against the trailing ``history_days`` baseline.

    The baseline is the median of the category's revenue over the passing days
    of the previous ``history_days`` calendar days (0 where it sold nothing), and
    ``baseline_spread`` the median distance from it, which a few bulk orders
    don't distort. A day is an anomaly when it has at least ``min_history``
    baseline days and lies further from the baseline than ``threshold`` spreads
    and than ``least_change`` times the baseline.
    """
    filled = _every_passing_day(checkpoint_small(category_revenue(bronze, gate)))
    hist = Window.partitionBy("category").orderBy(_day_number(F.col("dt"))).rangeBetween(-history_days, -1)
    middle = lambda values: (
        F.get(values, F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(values, F.floor(F.size(values) / 2).cast("int"))
    ) / 2
    scored = filled.withColumn("_past", F.sort_array(F.collect_list("rev").over(hist)))
    scored = scored.withColumn("baseline", middle(F.col("_past")))
    away = F.sort_array(F.transform("_past", lambda x: F.abs(x - F.col("baseline"))))
    scored = scored.withColumn("baseline_spread", middle(away)).withColumn("history_days", F.size("_past"))
    change = F.abs(F.col("rev") - F.col("baseline"))
    far = (change > threshold * F.col("baseline_spread")) & (change > least_change * F.col("baseline"))
    return scored.where("_sold").select(
        "dt",
        "category",
        F.col("rev").alias("total_revenue"),
        "baseline",
        "baseline_spread",
        "history_days",
        F.coalesce((F.col("history_days") >= min_history) & far, F.lit(False)).alias("is_anomaly"),
    )


def _day_forecasts(daily: DataFrame, origins: list[_dt.date], horizon: int) -> DataFrame:
    """What each method forecasts for the ``horizon`` days after each origin, from the days up to it."""
    known = daily.withColumn("origin", F.explode(F.array(*map(F.lit, origins)))).where("dt <= origin")
    recent = F.when(F.col("dt") > F.date_sub("origin", 28), F.col("rev"))
    typical = known.groupBy("category", "origin").agg(
        F.median("rev").alias("median"),
        F.median(recent).alias("recent_median"),
        F.sort_array(F.collect_list("rev")).alias("_revs"),
        F.count(F.lit(1)).cast("int").alias("history_days"),
    )
    cut = F.floor(F.size("_revs") / 10).cast("int")
    middle = F.slice("_revs", cut + 1, F.size("_revs") - 2 * cut)
    trimmed = F.aggregate(middle, F.lit(0.0), lambda total, x: total + x) / F.size(middle)
    ahead = typical.withColumn("trimmed_mean", trimmed).withColumn(
        "forecast_dt", F.explode(F.sequence(F.date_add("origin", 1), F.date_add("origin", horizon)))
    )
    weekdays = known.groupBy(
        F.col("category").alias("_category"), F.col("origin").alias("_origin"), F.weekday("dt").alias("_weekday")
    ).agg(F.median("rev").alias("weekday_median"))
    same = F.col("category").eqNullSafe(F.col("_category")) & (F.col("origin") == F.col("_origin"))
    ahead = ahead.join(weekdays, same & (F.weekday("forecast_dt") == F.col("_weekday")), "left")
    values = [F.struct(F.lit(m).alias("method"), F.coalesce(m, "median").alias("value")) for m in FORECAST_METHODS]
    return ahead.select("category", "origin", "forecast_dt", "history_days", F.inline(F.array(*values)))


def revenue_forecast(
    bronze: Bronze, targets: DataFrame, horizon: int = 7, trials: int = 4, gate: Gate = Gate()
) -> DataFrame:
    """Forecast each category's revenue for the ``horizon`` days after the range.

    Four simple forecasts are tried on the last ``trials`` stretches of ``horizon``
    days, each made from the days before its stretch only: the median of all passing
    days since the category's first sale (days it did not sell count as 0), that of
    the last 28 days, that of the same weekday, and the mean without the highest and
    lowest tenth. Each category takes the ``method`` that was off by least in sum;
    ``usual_error`` is how far it was off a day. Without days to try on it is the
    median, and the error null. ``history_days`` is the number of passing days behind it.
    """
    daily = checkpoint_small(_every_passing_day(checkpoint_small(category_revenue(bronze, gate))))
    origins = [bronze.end - _dt.timedelta(days=horizon * k) for k in range(trials + 1)]
    made = checkpoint_small(_day_forecasts(daily, origins, horizon))
    actual = daily.select(F.col("category").alias("_category"), "dt", "rev")
    on_day = F.col("category").eqNullSafe(F.col("_category")) & (F.col("forecast_dt") == F.col("dt"))
    errors = made.join(actual, on_day).groupBy("category", "method").agg(F.avg(F.abs(F.col("value") - F.col("rev"))).alias("error"))
    order = F.array_position(F.array(*map(F.lit, FORECAST_METHODS)), F.col("method"))
    best = errors.groupBy(F.col("category").alias("_category")).agg(
        F.min_by("method", F.struct("error", order)).alias("_best"), F.min("error").alias("usual_error")
    )
    future = made.where(F.col("origin") == F.lit(bronze.end))
    future = future.join(best, F.col("category").eqNullSafe(F.col("_category")), "left")
    future = future.where(F.col("method") == F.coalesce("_best", F.lit(FORECAST_METHODS[0])))
    return future.join(targets.select("category", "target_revenue_eur"), "category", "left").select(
        "category",
        "forecast_dt",
        F.col("value").alias("forecast_revenue"),
        "method",
        "usual_error",
        "history_days",
        "target_revenue_eur",
        F.try_divide(F.col("value"), F.nullif(F.col("target_revenue_eur"), F.lit(0.0))).alias("forecast_attainment"),
    )
