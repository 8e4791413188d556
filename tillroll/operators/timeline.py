"""How each day's state evolves as its files arrive.

A day's state after an arrival is what the daily job would compute from the
files arrived so far (latest arrival per file name, ``.tmp`` copies ignored).
Rather than recomputing every day at every arrival, the lines are aggregated
once per delivery; each arrival then contributes the *change* it makes (its
own totals minus those of the earlier arrival of the same name it replaces),
and a running sum of those changes over a day's arrivals gives the day's
totals, and so its gate status, after each arrival. The running sums use
windows over file-level rows (one per arrival), never over lines.

Arrivals sharing one ``arrived_at`` land together: the running sum includes
all of them (a range frame), and between two arrivals of the same name at the
same instant the larger ``delivery_id`` is the one in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import MONEY
from tillroll.functions.sizing import checkpoint_small
from tillroll.operators.gates import Gate
from tillroll.sources.bronze import Bronze, typed_fields, typed_lines


def line_sums(bronze: Bronze, *keys: str) -> DataFrame:
    """Lines of every counting arrival summed by ``delivery_id`` and ``keys``."""
    positive = F.col("amount_eur") > 0
    return typed_fields(bronze.rows_for(bronze.arrivals.where("counts"))).groupBy("delivery_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("bad")).alias("nbad"),
        F.sum("amount_exact").alias("amount"),
        F.sum(F.when(positive, F.col("amount_exact"))).alias("revenue"),
        F.count(F.when(positive, F.col("tx_id"))).alias("sales"),
    )


def arrival_totals(bronze: Bronze, sums: DataFrame | None = None) -> DataFrame:
    """Every counting arrival (superseded ones too) with its own line totals.

    ``sums`` may pass ``line_sums`` by further keys, which are then added up.
    """
    counted = bronze.arrivals.where("counts")
    if sums is None:
        per = line_sums(bronze)
    else:
        names = ["n", "nbad", "amount", "revenue", "sales"]
        per = sums.groupBy("delivery_id").agg(*[F.sum(c).alias(c) for c in names])
    zero = F.lit(0).cast(MONEY)
    return counted.join(per, "delivery_id", "left").select(
        "delivery_id",
        "file_name",
        "dt",
        "arrived_at",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce("nbad", F.lit(0)).alias("nbad"),
        F.coalesce("amount", zero).alias("amount"),
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
    )


def with_validity(arrivals: DataFrame) -> DataFrame:
    """Add ``valid_to``: when the next arrival of the same name replaces this one (null if never)."""
    by_name = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    return arrivals.withColumn("valid_to", F.lead("arrived_at").over(by_name))


def in_force_at(arrivals: DataFrame, at: Column) -> Column:
    """True for arrivals in force at time ``at`` (needs ``valid_to``)."""
    return (F.col("arrived_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))


def status_timeline(bronze: Bronze, gate: Gate = Gate(), totals: DataFrame | None = None) -> DataFrame:
    """One row per day and arrival instant: the day's totals and status right after it.

    ``totals`` may pass ``arrival_totals`` already computed for this view.
    """
    if totals is None:
        # one row per file: materialised once so every branch of a query reads the same totals
        totals = checkpoint_small(arrival_totals(bronze))
    by_name = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    zero = F.lit(0).cast(MONEY)
    first = F.lag("delivery_id").over(by_name).isNull()
    deltas = totals.select(
        "dt",
        "arrived_at",
        F.when(first, 1).otherwise(0).alias("d_files"),
        (F.col("n") - F.coalesce(F.lag("n").over(by_name), F.lit(0))).alias("d_n"),
        (F.col("nbad") - F.coalesce(F.lag("nbad").over(by_name), F.lit(0))).alias("d_bad"),
        (F.col("amount") - F.coalesce(F.lag("amount").over(by_name), zero)).alias("d_amount"),
        (F.col("revenue") - F.coalesce(F.lag("revenue").over(by_name), zero)).alias("d_revenue"),
        (F.col("sales") - F.coalesce(F.lag("sales").over(by_name), F.lit(0))).alias("d_sales"),
    )
    per_instant = deltas.groupBy("dt", "arrived_at").agg(
        F.sum("d_files").alias("d_files"),
        F.sum("d_n").alias("d_n"),
        F.sum("d_bad").alias("d_bad"),
        F.sum("d_amount").alias("d_amount"),
        F.sum("d_revenue").alias("d_revenue"),
        F.sum("d_sales").alias("d_sales"),
    )
    so_far = Window.partitionBy("dt").orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, 0)
    running = per_instant.select(
        "dt",
        F.col("arrived_at").alias("at"),
        F.sum("d_files").over(so_far).alias("files"),
        F.sum("d_n").over(so_far).alias("row_count"),
        F.sum("d_bad").over(so_far).alias("bad_lines"),
        F.sum("d_amount").over(so_far).alias("amount_total"),
        F.sum("d_revenue").over(so_far).alias("revenue_total"),
        F.sum("d_sales").over(so_far).alias("sales_total"),
    )
    return running.withColumn(
        "status",
        gate.status(F.col("files") > 0, F.col("row_count"), F.col("amount_total"), F.col("bad_lines")),
    )


def status_changes(timeline: DataFrame) -> DataFrame:
    """Rows of the timeline where a day's status differs from its previous one (first included)."""
    by_day = Window.partitionBy("dt").orderBy("at")
    prev = F.lag("status").over(by_day)
    return (
        timeline.withColumn("_prev", prev)
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("status")))
        .select("dt", F.col("at").alias("changed_at"), "status")
    )


def ok_moments(timeline: DataFrame) -> DataFrame:
    """Per day ever ok: ``ready_at`` (first ok instant) and ``last_ok_at`` (last ok instant)."""
    return (
        timeline.where(F.col("status") == "ok")
        .groupBy("dt")
        .agg(F.min("at").alias("ready_at"), F.max("at").alias("last_ok_at"))
    )


def late_piece_restatements(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Days that became publishable and then received more counting files."""
    moments = ok_moments(status_timeline(bronze, gate))
    counted = bronze.arrivals.where("counts").select("dt", "arrived_at")
    return (
        counted.join(moments, "dt")
        .where(F.col("arrived_at") > F.col("ready_at"))
        .groupBy("dt", "ready_at")
        .agg(F.count(F.lit(1)).alias("later_arrivals"), F.max("arrived_at").alias("last_arrival"))
    )


def lines_in_force(bronze: Bronze, moments: DataFrame, column: str) -> DataFrame:
    """Typed lines of the deliveries in force, for each day, at the instant ``moments[column]``."""
    files = with_validity(bronze.arrivals.where("counts")).join(
        moments.select("dt", F.col(column).alias("_at")), "dt"
    )
    chosen = files.where(in_force_at(files, F.col("_at"))).select("delivery_id", "file_name", "dt")
    return typed_lines(bronze.rows_for(chosen), chosen)


def first_and_final_files(
    bronze: Bronze, gate: Gate, totals: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Files of days that became publishable, flagged ``_first`` (in force at the day's
    ``ready_at``) and ``_final`` (in force now); also the days' ``ready_at`` and the days
    that are ok now.
    """
    timeline = status_timeline(bronze, gate, totals)
    moments = ok_moments(timeline)
    final_ok = (
        timeline.withColumn("_last", F.max("at").over(Window.partitionBy("dt")))
        .where((F.col("at") == F.col("_last")) & (F.col("status") == "ok"))
        .select("dt")
    )
    files = with_validity(bronze.arrivals.where("counts")).join(
        moments.select("dt", "ready_at"), "dt"
    )
    flagged = files.select(
        "delivery_id",
        "file_name",
        "dt",
        in_force_at(files, F.col("ready_at")).alias("_first"),
        (F.col("valid_to").isNull()).alias("_final"),
    ).where(F.col("_first") | F.col("_final"))
    return flagged, moments, final_ok


def restatement_delta(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Per day and category: revenue first published against the final revenue."""
    files, _, final_ok = first_and_final_files(bronze, gate, checkpoint_small(arrival_totals(bronze)))
    sold = typed_fields(bronze.rows_for(files)).where("amount_eur > 0").groupBy("delivery_id", "category")
    sold = sold.agg(F.sum("amount_exact").alias("_sold"), F.count(F.lit(1)).alias("_n"))
    per = sold.join(files, "delivery_id").groupBy("dt", "category").agg(
        F.sum(F.when(F.col("_first"), F.col("_sold"))).alias("_f"),
        F.sum(F.when(F.col("_final"), F.col("_sold"))).alias("_l"),
        F.sum(F.when(F.col("_first"), F.col("_n")).otherwise(0)).alias("_nf"),
        F.sum(F.when(F.col("_final"), F.col("_n")).otherwise(0)).alias("_nl"),
    )
    final_days = final_ok.withColumn("_ok_now", F.lit(True))
    joined = per.join(final_days, "dt", "left")
    ok_now = F.coalesce(F.col("_ok_now"), F.lit(False))
    zero = F.lit(0).cast(MONEY)
    first_rev = F.coalesce(F.col("_f"), zero)
    final_rev = F.when(ok_now, F.coalesce(F.col("_l"), zero))
    kept = joined.where((F.col("_nf") > 0) | (ok_now & (F.col("_nl") > 0)))
    return kept.select(
        "dt",
        "category",
        first_rev.cast("double").alias("first_revenue"),
        final_rev.cast("double").alias("final_revenue"),
        (final_rev - first_rev).cast("double").alias("delta"),
    )


def delivery_completeness(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Per day that became publishable: how much of its final data was there when it was
    first publishable.

    ``first_lines`` and ``first_revenue`` count the lines (and positive amounts) in force at
    ``ready_at``; ``final_lines`` and ``final_revenue`` those in force now, whatever the day's
    status now; ``line_share`` is their ratio (null when the day has no lines now) and
    ``ok_now`` tells whether the day still passes the gates.
    """
    totals = checkpoint_small(arrival_totals(bronze))
    files, moments, final_ok = first_and_final_files(bronze, gate, totals)
    per = totals.join(files.select("delivery_id", "_first", "_final"), "delivery_id").groupBy("dt").agg(
        F.sum(F.when(F.col("_first"), F.col("n"))).alias("first_lines"),
        F.sum(F.when(F.col("_final"), F.col("n"))).alias("final_lines"),
        F.sum(F.when(F.col("_first"), F.col("revenue"))).alias("_f"),
        F.sum(F.when(F.col("_final"), F.col("revenue"))).alias("_l"),
    )
    zero = F.lit(0).cast(MONEY)
    out = (
        moments.select("dt", "ready_at")
        .join(per, "dt", "left")
        .join(final_ok.withColumn("_ok_now", F.lit(True)), "dt", "left")
    )
    first_n = F.coalesce(F.col("first_lines"), F.lit(0)).cast("bigint")
    final_n = F.coalesce(F.col("final_lines"), F.lit(0)).cast("bigint")
    return out.select(
        "dt",
        "ready_at",
        first_n.alias("first_lines"),
        final_n.alias("final_lines"),
        F.try_divide(first_n.cast("double"), F.nullif(final_n, F.lit(0)).cast("double")).alias("line_share"),
        F.coalesce(F.col("_f"), zero).cast("double").alias("first_revenue"),
        F.coalesce(F.col("_l"), zero).cast("double").alias("final_revenue"),
        F.coalesce(F.col("_ok_now"), F.lit(False)).alias("ok_now"),
    )


def restatement_alerts(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Arrivals that change a day after it first became publishable.

    One row per day and arrival instant after the day's ``ready_at`` at which its
    status or the revenue it would publish changes: ``revenue`` is the exact sum
    of positive amounts in force (null while the day does not pass the gates),
    ``previous_revenue`` the value before that arrival, ``change`` their
    difference. Built from the per-file running totals, never from lines.
    """
    timeline = status_timeline(bronze, gate)
    moments = ok_moments(timeline).select("dt", "ready_at")
    by_day = Window.partitionBy("dt").orderBy("at")
    rev = F.when(F.col("status") == "ok", F.col("revenue_total"))
    marked = timeline.select("dt", "at", "status", rev.alias("_rev")).select(
        "*",
        F.lag("_rev").over(by_day).alias("_prev_rev"),
        F.lag("status").over(by_day).alias("_prev_status"),
    )
    changed = (F.col("status") != F.col("_prev_status")) | ~F.col("_rev").eqNullSafe(F.col("_prev_rev"))
    alerts = marked.join(moments, "dt").where((F.col("at") > F.col("ready_at")) & changed)
    return alerts.select(
        "dt",
        F.col("at").alias("changed_at"),
        "status",
        F.col("_prev_rev").cast("double").alias("previous_revenue"),
        F.col("_rev").cast("double").alias("revenue"),
        (F.col("_rev") - F.col("_prev_rev")).cast("double").alias("change"),
    )


def category_restatement_alerts(bronze: Bronze, gate: Gate = Gate()) -> DataFrame:
    """Arrivals that change a category's publishable revenue after its day first became publishable.

    A category without sales has revenue 0; while the day does not pass the
    gates it has none (null), which counts as a change only against a positive
    revenue. The lines are summed once, by file and category.
    """
    sums = checkpoint_small(line_sums(bronze, "category"))
    totals = checkpoint_small(arrival_totals(bronze, sums))
    timeline = status_timeline(bronze, gate, totals)
    files = with_validity(totals.select("delivery_id", "file_name", "dt", "arrived_at"))
    sold = sums.where("revenue > 0").select("delivery_id", "category", "revenue").join(files, "delivery_id")
    # a file adds its revenue when it arrives and takes it back when it is replaced
    none = F.lit(None).cast("string")
    changes = sold.select("dt", F.col("arrived_at").alias("at"), "category", none.alias("status"), "revenue").unionByName(
        sold.where("valid_to is not null").select(
            "dt", F.col("valid_to").alias("at"), "category", none.alias("status"), (-F.col("revenue")).alias("revenue")
        )
    )
    moments = timeline.select("dt", "at", "status").join(sold.select("dt", "category").distinct(), "dt")
    moments = moments.withColumn("revenue", F.lit(0).cast(MONEY))
    per = moments.unionByName(changes).groupBy("dt", "at", "category")
    per = per.agg(F.max("status").alias("status"), F.sum("revenue").alias("revenue"))
    series = Window.partitionBy("dt", "category").orderBy("at")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("after", F.when(F.col("status") == "ok", F.sum("revenue").over(so_far)))
    ready = F.min(F.when(F.col("status") == "ok", F.col("at"))).over(so_far)
    per = per.withColumn("ready_at", ready).withColumn("before", F.lag("after").over(series))
    differs = F.coalesce("before", F.lit(0).cast(MONEY)) != F.coalesce("after", F.lit(0).cast(MONEY))
    return per.where((F.col("at") > F.col("ready_at")) & differs).select(
        "dt",
        F.col("at").alias("changed_at"),
        "category",
        "status",
        F.col("before").cast("double").alias("revenue_before"),
        F.col("after").cast("double").alias("revenue_after"),
    )


def dashboards_as_of(bronze: Bronze, as_of: str, gate: Gate = Gate()) -> DataFrame:
    """The dashboards that stood at the local time ``as_of``, and whether later files changed them.

    A day's dashboard is that of the last moment at which the day passed the
    gates; days that had not passed by ``as_of`` have no row.
    """
    passing = status_timeline(bronze, gate).where(F.col("status") == "ok")
    shown = F.struct("at", "revenue_total", "sales_total")
    by_then = F.col("at") <= F.lit(as_of).cast("timestamp_ntz")
    per = passing.groupBy("dt").agg(F.max(F.when(by_then, shown)).alias("then"), F.max(shown).alias("last"))
    same = (F.col("then.revenue_total") == F.col("last.revenue_total")) & (
        F.col("then.sales_total") == F.col("last.sales_total")
    )
    return per.where("then is not null").select(
        "dt",
        F.col("then.at").alias("published_at"),
        F.col("then.revenue_total").cast("double").alias("total_revenue"),
        F.col("then.sales_total").alias("total_transactions"),
        (~same).alias("restated_since"),
    )
