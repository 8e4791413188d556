"""Bronze: which delivered files count, and their lines as typed transactions.

Rules, applied the same way by every job:

* A file counts when its name is ``transactions_<YYYY-MM-DD>.csv`` (a whole day)
  or ``transactions_<YYYY-MM-DD>_part<N>.csv`` (one piece of a split day) and
  the name carries a real date. Copies still being written (``.tmp``) and any
  other name never count. The day of every line is the day in its file name.
* When a name arrives more than once, only its latest arrival counts (latest
  ``arrived_at``, ties broken by the larger ``delivery_id``).
* An amount must be empty or ``-?digits(.digits)?``; a sale time must be empty
  or a real ``YYYY-MM-DDTHH:MM:SS[.ffffff]``. A day holding any other value is
  *malformed* and yields no lines, without stopping the other days.

Plan shape: the arrival bookkeeping runs over ``deliveries`` (one row per file)
and is joined to ``delivery_rows`` on ``delivery_id``. The file side is always
broadcast: Spark overestimates it by far where it comes from joins or from the
files themselves, and would shuffle all lines to find that it is small. The
malformed-day check is a per-day aggregate (partial aggregation absorbs a hot
day) that is broadcast back as a day list, bounded by the days of the range.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import as_date, calendar, check_range, days_frame
from tillroll.functions.columns import (
    AMOUNT_PATTERN,
    COUNTING_FILE_PATTERN,
    NAMING_FILE_PATTERN,
    PIECE_FILE_PATTERN,
    WHOLE_FILE_PATTERN,
    amount_parses,
    amount_parts,
    file_day,
    money,
    parse_amount,
    parse_ts,
    parts_as_double,
    parts_as_money,
    parts_sum,
    ts_parses,
)
from tillroll.sources.tables import Landing

# Columns of a typed transaction line, as the bronze and silver layers return them.
LINE_COLUMNS = [
    "dt",
    "delivery_id",
    "tx_id",
    "category",
    "payment_method",
    "country",
    "amount_eur",
    "ts",
    "promo_code",
]


def arrivals(
    deliveries: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    whole_only: bool = False,
) -> DataFrame:
    """Every arrival whose name carries a day of the range, ``.tmp`` copies included.

    Adds ``dt``, ``in_flight`` (a ``.tmp`` copy), ``is_piece``, ``counts`` (a
    counting name), ``is_current`` (the latest arrival of a counting name) and
    ``superseded`` (a counting arrival replaced by a later one of its name).
    """
    s, e = check_range(start, end)
    name = F.col("file_name")
    counting_pattern = WHOLE_FILE_PATTERN if whole_only else COUNTING_FILE_PATTERN
    named = (
        deliveries.withColumn("dt", file_day(name, NAMING_FILE_PATTERN))
        .where(F.col("dt").between(F.lit(s), F.lit(e)))
        .withColumn("in_flight", name.endswith(".tmp"))
        .withColumn("is_piece", name.rlike(PIECE_FILE_PATTERN))
        .withColumn("counts", name.rlike(counting_pattern))
    )
    latest_first = Window.partitionBy("file_name").orderBy(
        F.col("arrived_at").desc(), F.col("delivery_id").desc()
    )
    ranked = named.withColumn("_arrival_rank", F.row_number().over(latest_first))
    return ranked.withColumn(
        "is_current", F.col("counts") & (F.col("_arrival_rank") == 1)
    ).withColumn("superseded", F.col("counts") & (F.col("_arrival_rank") > 1)).drop(
        "_arrival_rank"
    )


def current_deliveries(
    deliveries: DataFrame,
    start: str | _dt.date,
    end: str | _dt.date,
    whole_only: bool = False,
) -> DataFrame:
    """The counting deliveries in force: one per file name, with its day."""
    return arrivals(deliveries, start, end, whole_only).where("is_current").select(
        "delivery_id", "file_name", "dt", "arrived_at", "header", "is_piece"
    )


def typed_fields(rows: DataFrame, number: Column | None = None, moment: Column | None = None) -> DataFrame:
    """Delivered lines, typed, with flags for unparseable fields.

    Keeps the delivered text of ``amount_eur`` and ``ts`` as ``amount_text`` and
    ``ts_text``, the exact amount as ``amount_exact`` (null beyond 22 digits before
    the point) and in parts that can be summed at any length, and flags ``bad_amount``,
    ``bad_ts`` and ``bad`` (either).

    ``number`` (a double) and ``moment`` (a timestamp) are the amount and the sale time
    of rows that have them typed already; they then aren't read back from their text.
    """
    amount_text, ts_text = F.col("amount_eur"), F.col("ts")
    if number is None:
        amount, exact = parse_amount(amount_text), F.when(amount_text.rlike(AMOUNT_PATTERN), money(amount_text))
        bad_amount = ~amount_parses(amount_text)
    else:
        finite = F.abs(number) < float("inf")
        amount, exact, bad_amount = F.when(finite, number), money(number), number.isNotNull() & ~finite
    if moment is None:
        ts, bad_ts = parse_ts(ts_text), ~ts_parses(ts_text)
    else:
        four_digits = F.year(moment).between(0, 9999)
        ts, bad_ts = F.when(four_digits, moment.cast("timestamp_ntz")), moment.isNotNull() & ~four_digits
    return rows.select(
        "delivery_id",
        "tx_id",
        "category",
        "payment_method",
        "country",
        amount.alias("amount_eur"),
        ts.alias("ts"),
        "promo_code",
        amount_text.alias("amount_text"),
        ts_text.alias("ts_text"),
        exact.alias("amount_exact"),
        *amount_parts(amount_text),
        bad_amount.alias("bad_amount"),
        bad_ts.alias("bad_ts"),
    ).withColumn("bad", F.col("bad_amount") | F.col("bad_ts"))


def typed_lines(rows: DataFrame, current: DataFrame) -> DataFrame:
    """Typed lines of the given deliveries, with their day and file; malformed days are still here."""
    return _of_files(typed_fields(rows), current)


def _of_files(fields: DataFrame, current: DataFrame) -> DataFrame:
    return fields.join(F.broadcast(current.select("delivery_id", "dt", "file_name")), "delivery_id")


class Bronze:
    """The bronze view of a date range: counting files, typed lines and day health.

    Every property is a DataFrame. ``lines``, and what is built on it, first runs
    one small job over the file arrivals, to learn which ids the lines can have.
    """

    def __init__(
        self,
        landing: Landing,
        start: str | _dt.date,
        end: str | _dt.date,
        whole_only: bool = False,
        days: list[_dt.date] | None = None,
    ):
        self.start, self.end = check_range(start, end)
        self.landing = landing
        self.whole_only = whole_only
        self.days = None if days is None else sorted({as_date(d) for d in days})

    @classmethod
    def for_days(cls, landing: Landing, days: list[_dt.date], whole_only: bool = False) -> "Bronze":
        """The bronze view of an explicit, possibly non-contiguous, list of days."""
        ds = sorted({as_date(d) for d in days})
        if not ds:
            raise ValueError("no days given")
        return cls(landing, ds[0], ds[-1], whole_only, days=ds)

    def calendar(self) -> DataFrame:
        """The days this view covers, one row each."""
        spark = self.landing.deliveries.sparkSession
        if self.days is None:
            return calendar(spark, self.start, self.end)
        return days_frame(spark, self.days)

    @cached_property
    def arrivals(self) -> DataFrame:
        found = arrivals(self.landing.deliveries, self.start, self.end, self.whole_only)
        if self.days is not None:
            found = found.where(F.col("dt").isin(self.days))
        return found

    @cached_property
    def current(self) -> DataFrame:
        return self.arrivals.where("is_current").select(
            "delivery_id", "file_name", "dt", "arrived_at", "header", "is_piece"
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Typed lines of every counting day, malformed days included (with flags)."""
        if self.landing.typed is not None:
            return _of_files(self.landing.typed, self.current)
        return typed_lines(self.rows_for(self.current), self.current)

    def rows_for(self, files: DataFrame) -> DataFrame:
        """``delivery_rows`` between the smallest and the largest id of ``files``.

        The two ids are pushed into the Parquet scan, whose row-group statistics
        then skip lines that arrived earlier or later. Finding them runs a small
        job over the file arrivals.
        """
        low, high = files.agg(F.min("delivery_id"), F.max("delivery_id")).first()
        return self.landing.rows.where(F.col("delivery_id").between(F.lit(low), F.lit(high)))

    @cached_property
    def health(self) -> DataFrame:
        """Per day with counting files: ``row_count``, ``amount_total`` to compare with limits,
        ``amount_sum`` as a double, ``bad_lines``."""
        per_day = self.lines.groupBy("dt").agg(
            F.count(F.lit(1)).alias("row_count"),
            parts_sum().alias("_amount"),
            F.count_if(F.col("bad")).alias("bad_lines"),
        )
        amounts = {"amount_total": parts_as_money(F.col("_amount")), "amount_sum": parts_as_double(F.col("_amount"))}
        return self._of_days(per_day.withColumns(amounts))

    def _of_days(self, per_day: DataFrame) -> DataFrame:
        """Adds the days whose files hold no lines."""
        days = self.current.select("dt").distinct()
        return days.join(per_day, "dt", "left").select(
            "dt",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
            "amount_total",
            F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"),
            F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        )

    def health_from(self, groups: DataFrame) -> DataFrame:
        """Day health rolled up from an aggregate of the lines by ``dt`` and other keys.

        ``groups`` must carry ``_n`` (lines), ``_bad`` (lines with an unparseable
        value) and ``_amount`` (exact amount sum) per group.
        """
        per_day = groups.groupBy("dt").agg(
            F.sum("_n").alias("row_count"),
            F.sum("_amount").alias("amount_total"),
            F.sum("_bad").alias("bad_lines"),
        )
        return self._of_days(per_day.withColumn("amount_sum", F.col("amount_total").cast("double")))

    @cached_property
    def valid_days(self) -> DataFrame:
        """Days with counting files and no unparseable value (bounded by the range)."""
        return self.health.where(F.col("bad_lines") == 0).select("dt")

    def valid_lines(self) -> DataFrame:
        """Typed lines (with helper columns) of days that are not malformed."""
        return self.lines.join(self.valid_days, "dt", "left_semi")

    def table(self) -> DataFrame:
        """The bronze table: one row per current line of every day that is not malformed."""
        return self.valid_lines().select(*LINE_COLUMNS)
