"""Values and files at the edge of the rules: long amounts, odd headers, line breaks, summer time."""

from __future__ import annotations

import datetime as _dt
import os
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from builders import at, make_landing, same_lines
from tillroll.functions.columns import amount_parses, file_day, hours_after_close, money
from tillroll.operators.gates import daily_profile, validate_days
from tillroll.operators.kpis import category_country_kpis, daily_totals
from tillroll.plans.export import export_daily_csv
from tillroll.sources.bronze import Bronze


def _one(spark, column, **values):
    return spark.range(1).select(*[F.lit(v).alias(k) for k, v in values.items()]).select(column).first()[0]


@pytest.mark.parametrize("text, parses", [("12.30", True), ("12.30\n", False), ("1" * 20, True), ("1" * 30, True)])
def test_the_pattern_alone_decides_what_parses(spark, text, parses):
    assert _one(spark, amount_parses(F.col("a")), a=text) is parses


def test_long_and_small_amounts_stay_in_the_sum(spark):
    rows = spark.createDataFrame([("0.00000000001",)] * 12 + [("1" * 20,)], "a string")
    assert str(rows.agg(F.sum(money("a"))).first()[0]) == "1" * 20 + ".0000000001200000"


@pytest.mark.parametrize(
    "amounts",
    [
        ["1" * 23 + ".50"],
        ["9" * 22] * 3,
        ["9" * 22, "-" + "9" * 22, "0.25"],
        ["-1234567890123.5", "1000000000000", "00000000000000000000000001.10", "999999999999.99999999999"],
        ["7" * 45, "12.30"],
        ["-" + "8" * 30, "5"],
    ],
)
def test_amounts_of_any_length_stay_in_a_days_sums(spark, amounts):
    day, filled = "2026-06-01", amounts + ["0.00"] * 10
    landing = make_landing(spark, [(1, f"transactions_{day}.csv", at("2026-06-02"), None)], same_lines(1, day, filled))
    bronze = Bronze(landing, day, day)
    with localcontext(prec=80):
        total = sum(map(Decimal, amounts))
        sales = sum(d for d in map(Decimal, amounts) if d > 0)
    profile = daily_profile(bronze).first()
    assert (profile.row_count, profile.amount_sum) == (len(filled), pytest.approx(float(total), rel=1e-14))
    status = validate_days(bronze).first()
    assert status.status == ("ok" if total >= Decimal("0.01") else "low_revenue")
    for report in (daily_totals, category_country_kpis):
        found = [r.total_revenue for r in report(bronze).collect()]
        assert found == ([pytest.approx(float(sales), rel=1e-14)] if status.status == "ok" else [])


def test_a_file_name_ending_in_a_line_break_names_no_day(spark):
    assert _one(spark, file_day(F.col("n")), n="transactions_2026-03-02.csv") == _dt.date(2026, 3, 2)
    assert _one(spark, file_day(F.col("n")), n="transactions_2026-03-02.csv\n") is None


def test_lateness_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        late = hours_after_close(F.col("d").cast("date"), F.col("t").cast("timestamp_ntz"))
        assert _one(spark, late, d="2026-03-28", t="2026-03-29 02:30:00") == 2.5
        assert _one(spark, late, d="2026-03-28", t="2026-03-28 23:00:00") == -1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_export_writes_one_whole_file_whatever_the_session_limits(spark, tmp_path):
    day = _dt.date(2026, 6, 1)
    texts = ["tx_id", "category", "payment_method", "country", "amount_text", "ts_text"]
    lines = spark.range(100).select(
        F.lit(day).alias("dt"), F.col("id").alias("delivery_id"), *[F.col("id").cast("string").alias(c) for c in texts]
    )
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "30")
    try:
        written = export_daily_csv(lines, [day], os.path.join(str(tmp_path), "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(written) == 1 and spark.read.option("header", "true").csv(written[0]).count() == 100
