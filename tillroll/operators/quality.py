"""Data-quality reports over the current lines: what is missing, malformed,
empty, repeated, late-posted or spelled differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import USUAL_COLUMNS, trim_unicode
from tillroll.sources.bronze import Bronze

# a task that groups this many lines by all their fields keeps some 150 MB
TASK_LINES = 250_000


def missing_days(bronze: Bronze) -> DataFrame:
    """Calendar days of the range without a counting delivery."""
    return days_without_data(bronze.calendar(), bronze.current)


def days_without_data(days: DataFrame, layer: DataFrame) -> DataFrame:
    """Expected days (one ``dt`` column) for which ``layer`` holds no row.

    Works for any day-keyed table: bronze files, silver lines, gold rows or
    dashboards. Only the distinct days of ``layer`` meet the day list.
    """
    return days.join(layer.select("dt").distinct(), "dt", "left_anti")


def bad_values(bronze: Bronze) -> DataFrame:
    """One row per unparseable amount or sale time, with the file and day it came from."""
    bad = bronze.lines.where("bad")
    fields = F.array(
        F.when(F.col("bad_amount"), F.struct(F.lit("amount_eur").alias("c"), F.col("amount_text").alias("v"))),
        F.when(F.col("bad_ts"), F.struct(F.lit("ts").alias("c"), F.col("ts_text").alias("v"))),
    )
    return (
        bad.select("dt", "delivery_id", "file_name", F.explode(fields).alias("f"))
        .where(F.col("f").isNotNull())
        .select(
            "dt",
            "delivery_id",
            "file_name",
            F.col("f.c").alias("column_name"),
            F.col("f.v").alias("value"),
        )
    )


def null_profile(bronze: Bronze) -> DataFrame:
    """Per day that is not malformed and field: lines, empty fields and their rate."""
    text = {"amount_eur": "amount_text", "ts": "ts_text"}
    per_day = bronze.lines.groupBy("dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("bad")).alias("_bad"),
        *[F.count_if(F.col(text.get(c, c)).isNull()).alias(c) for c in USUAL_COLUMNS],
    )
    days = bronze.current.select("dt").distinct()
    full = days.join(per_day, "dt", "left").where(F.coalesce(F.col("_bad"), F.lit(0)) == 0)
    stacked = full.select(
        "dt",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).alias("nulls"))
                    for c in USUAL_COLUMNS
                ]
            )
        ).alias("p"),
    )
    return stacked.select(
        "dt",
        F.col("p.column_name").alias("column_name"),
        "lines",
        F.col("p.nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("p.nulls").cast("double"), F.nullif(F.col("lines"), F.lit(0)).cast("double")).alias(
            "null_rate"
        ),
    )


def duplicate_transactions(bronze: Bronze) -> DataFrame:
    """Transaction ids on two or more lines of a day, and how many versions they come in.

    A version is a distinct combination of the other fields (nulls equal).
    Nearly all lines differ, so grouping them where they are read would only keep
    a copy of each in memory. They are dealt to tasks of ``TASK_LINES`` lines first;
    the sale time takes part, so that the versions of a hot id are spread.
    """
    health = bronze.health.select("dt", "row_count", "bad_lines").collect()
    valid = {r["dt"]: r["row_count"] for r in health if r["bad_lines"] == 0}
    tasks = max(1, -(-sum(valid.values()) // TASK_LINES))
    lines = bronze.lines.where(F.col("dt").isin(list(valid)) & F.col("tx_id").isNotNull())
    version = ["category", "payment_method", "country", "amount_eur", "ts"]
    dealt = lines.select("dt", "tx_id", *version).repartition(tasks, "dt", "tx_id", "ts")
    per_version = dealt.groupBy("dt", "tx_id", *version).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.select("dt", "tx_id", "n")
        .repartition(tasks, "dt", "tx_id")
        .groupBy("dt", "tx_id")
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("versions"))
        .where(F.col("occurrences") >= 2)
    )


def late_timestamp_rows(bronze: Bronze) -> DataFrame:
    """Lines whose sale time falls on another date than their file's day."""
    ts_day = F.to_date("ts")
    return (
        bronze.valid_lines()
        .where(F.col("ts").isNotNull() & (ts_day != F.col("dt")))
        .select("dt", "delivery_id", "tx_id", "ts", F.datediff(ts_day, F.col("dt")).cast("int").alias("days_off"))
    )


def text_variant_report(bronze: Bronze) -> DataFrame:
    """Category and country spellings that differ from their canonical form.

    Canonical category: trimmed (Unicode white space) and lower case; canonical
    country: trimmed and upper case. Lines are counted per delivered pair first,
    so only distinct spellings reach the unpivot.
    """
    pairs = bronze.valid_lines().groupBy("category", "country").agg(F.count(F.lit(1)).alias("n"))
    both = pairs.select(
        "n",
        F.explode(
            F.array(
                F.struct(
                    F.lit("category").alias("column_name"),
                    F.col("category").alias("value"),
                    F.lower(trim_unicode(F.col("category"))).alias("canonical"),
                ),
                F.struct(
                    F.lit("country").alias("column_name"),
                    F.col("country").alias("value"),
                    F.upper(trim_unicode(F.col("country"))).alias("canonical"),
                ),
            )
        ).alias("p"),
    ).select("p.*", "n")
    return (
        both.where(F.col("value").isNotNull() & (F.col("value") != F.col("canonical")))
        .groupBy("column_name", "value", "canonical")
        .agg(F.sum("n").cast("bigint").alias("lines"))
    )
