"""Golden tests of the bronze rules, the gates and the KPIs on hand-built rows."""

from __future__ import annotations

import datetime as _dt
import math

import pytest
from pyspark.sql import functions as F

from builders import EDGE_DAY, EXPECTED_STATUS, gate_landing
from tillroll.operators import gates, kpis, quality, reports, targets
from tillroll.operators import deliveries as dl
from tillroll.sources.bronze import Bronze

START, END = "2026-06-01", "2026-06-12"


@pytest.fixture(scope="module")
def bronze(spark):
    return Bronze(gate_landing(spark), START, END)


def test_every_gate_outcome(bronze):
    got = {r["dt"].isoformat(): (r["status"], r["row_count"], r["amount_sum"]) for r in gates.validate_days(bronze).collect()}
    assert set(got) == set(EXPECTED_STATUS)
    for day, (status, n, amount) in EXPECTED_STATUS.items():
        g_status, g_n, g_amount = got[day]
        assert (g_status, g_n) == (status, n), day
        if amount is None:
            assert g_amount is None, day
        else:
            assert math.isclose(g_amount, amount, abs_tol=1e-12), day


def test_strict_gate_raises(bronze):
    with pytest.raises(gates.DayStatusError):
        gates.require_ok(gates.validate_days(bronze))


def test_edge_day_gold(bronze):
    got = {
        (r["category"], r["country"]): (r["total_revenue"], r["transaction_count"])
        for r in kpis.category_country_kpis(bronze).where(F.col("dt") == EDGE_DAY).collect()
    }
    assert got == {
        ("books", "FR"): (56.0, 3),
        ("books", "DE"): (0.01, 1),
        ("toys", "FR"): (150.0, 2),
        ("toys", None): (2.0, 1),
        (None, "IT"): (7.25, 1),
    }


def test_edge_day_totals_and_targets(spark, bronze):
    totals = {r["dt"].isoformat(): r for r in kpis.daily_totals(bronze).collect()}
    edge = totals[EDGE_DAY]
    assert math.isclose(edge["total_revenue"], 215.26) and edge["total_transactions"] == 8
    assert set(totals) == {d for d, v in EXPECTED_STATUS.items() if v[0] == "ok"}
    t = spark.createDataFrame([("books", 2550.0), ("toys", 0.0)], "category string, target_revenue_eur double")
    rows = {r["category"]: r for r in targets.target_attainment(targets.category_revenue(bronze), t)
            .where(F.col("dt") == EDGE_DAY).collect()}
    assert math.isclose(rows["books"]["attainment"], 56.01 / 2550)
    assert rows["toys"]["attainment"] is None  # zero target
    assert rows[None]["target_revenue_eur"] is None


def test_bronze_table_rules(bronze):
    table = bronze.table()
    days = {r["dt"].isoformat() for r in table.select("dt").distinct().collect()}
    # malformed, missing, in-flight-only and wrongly named days yield no lines
    assert days == {"2026-06-01", "2026-06-03", "2026-06-04", "2026-06-05", "2026-06-06", "2026-06-09", "2026-06-10"}
    # a redelivered name counts only through its latest arrival
    assert table.where(F.col("dt") == "2026-06-10").select("delivery_id").distinct().collect()[0][0] == 12
    # pieces of a split day are read together
    assert table.where(F.col("dt") == "2026-06-09").count() == 12
    # the day is the file's, even for a sale posted the evening before
    late = quality.late_timestamp_rows(bronze).collect()
    assert [(r["tx_id"], r["days_off"]) for r in late] == [("t12", -1)]


def test_whole_files_only(spark):
    whole = Bronze(gate_landing(spark), START, END, whole_only=True).table()
    assert whole.where(F.col("dt") == "2026-06-09").count() == 0


def test_reversed_range_is_an_error(spark):
    with pytest.raises(ValueError):
        Bronze(gate_landing(spark), END, START)


def test_missing_days_and_bad_values(bronze):
    missing = sorted(r["dt"].isoformat() for r in quality.missing_days(bronze).collect())
    assert missing == ["2026-06-08", "2026-06-12"]
    bad = sorted((r["dt"].isoformat(), r["column_name"], r["value"]) for r in quality.bad_values(bronze).collect())
    assert bad == [("2026-06-07", "amount_eur", "abc"), ("2026-06-11", "ts", "2026-13-45T25:61:00")]


def test_refunds_and_duplicates(bronze):
    refunds = {(r["dt"].isoformat(), r["category"]): (r["refund_lines"], r["refund_total"])
               for r in reports.refund_summary(bronze).collect()}
    assert refunds[(EDGE_DAY, "toys")] == (1, 30.0)
    assert refunds[("2026-06-06", "books")] == (5, 5.0)
    dups = {(r["dt"].isoformat(), r["tx_id"]): (r["occurrences"], r["versions"])
            for r in quality.duplicate_transactions(bronze).collect()}
    assert dups[(EDGE_DAY, "t02")] == (2, 1)


def test_lines_are_dealt_to_small_tasks_before_they_are_grouped(bronze, monkeypatch):
    whole = sorted(map(tuple, quality.duplicate_transactions(bronze).collect()))
    monkeypatch.setattr(quality, "TASK_LINES", 10)
    found = quality.duplicate_transactions(bronze)
    assert sorted(map(tuple, found.collect())) == whole
    plan = found._jdf.queryExecution().sparkPlan().toString()
    lines = bronze.table().count()
    # nothing is grouped by id before it is dealt, and no other shuffle follows
    steps = [x.strip(" :+-").split("(")[0] for x in plan.splitlines() if "tx_id" in x and ("HashAggregate" in x or "Exchange" in x)]
    assert steps == ["HashAggregate", "HashAggregate", "Exchange hashpartitioning"] * 2
    assert f", {-(-lines // 10)}), REPARTITION_BY_NUM" in plan


def test_delivery_inventory(bronze):
    inv = {r["dt"].isoformat(): r for r in dl.delivery_inventory(bronze).collect()}
    assert inv["2026-06-09"]["counting_files"] == 2 and inv["2026-06-09"]["pieces"] == 2
    assert inv["2026-06-10"]["superseded"] == 1
    assert inv["2026-06-08"]["in_flight"] == 1 and inv["2026-06-08"]["counting_files"] == 0
    assert "2026-02-28" not in inv and "2026-06-12" not in inv


def test_shares_sum_to_one(bronze):
    for df, col in [
        (reports.country_daily_revenue(bronze), "revenue_share"),
        (reports.payment_method_mix(bronze), "line_share"),
        (reports.category_share(bronze), "revenue_share"),
    ]:
        for r in df.groupBy("dt").agg(F.sum(col).alias("s")).collect():
            assert math.isclose(r["s"], 1.0, rel_tol=1e-12)


def test_rollup_levels_agree(bronze):
    rolled = reports.kpi_rollup(bronze)
    totals = {r["level"]: r["s"] for r in rolled.groupBy("level").agg(F.sum("total_revenue").alias("s")).collect()}
    assert len(totals) == 4
    grand = totals["all"]
    assert all(math.isclose(v, grand, rel_tol=1e-12) for v in totals.values())


def test_result_does_not_depend_on_partitioning(spark):
    landing = gate_landing(spark)
    spread = type(landing)(deliveries=landing.deliveries.repartition(5), rows=landing.rows.repartition(7))
    a = sorted(map(tuple, kpis.category_country_kpis(Bronze(landing, START, END)).collect()), key=str)
    b = sorted(map(tuple, kpis.category_country_kpis(Bronze(spread, START, END)).collect()), key=str)
    assert a == b


def test_day_list_view(spark):
    b = Bronze.for_days(gate_landing(spark), [_dt.date(2026, 6, 1), _dt.date(2026, 6, 8)])
    got = {r["dt"].isoformat(): r["status"] for r in gates.validate_days(b).collect()}
    assert got == {"2026-06-01": "ok", "2026-06-08": "missing"}


def test_days_without_data_in_any_layer(spark, bronze):
    ok = kpis.category_country_kpis(bronze)
    missing = sorted(r["dt"].isoformat() for r in quality.days_without_data(bronze.calendar(), ok).collect())
    assert missing == sorted(d for d, v in EXPECTED_STATUS.items() if v[0] != "ok")


@pytest.mark.parametrize("keep", ["ok", "valid"])
def test_both_gating_paths_agree(bronze, keep):
    def run(bounded):
        g = gates.gated_groups(
            bronze, ["category", "country"], kpis.kpi_measures(), kpis.positive_lines(), keep=keep, bounded_keys=bounded
        )
        return sorted((tuple(r) for r in g.collect()), key=str)

    assert run(True) == run(False)


def test_restatement_alerts(bronze):
    from tillroll.operators.timeline import restatement_alerts

    rows = [(r["dt"].isoformat(), r["status"], r["previous_revenue"], r["revenue"], r["change"])
            for r in restatement_alerts(bronze).collect()]
    # the redelivered day was published at 12 x 100.00 and restated at 11 x 4.00
    assert rows == [("2026-06-10", "ok", 1200.0, 44.0, -1156.0)]


def test_custom_steps(bronze):
    passing = gates.ok_days(bronze)
    lines = bronze.table().join(F.broadcast(passing), "dt", "left_semi")
    default = sorted(map(tuple, kpis.custom_kpis(lines).collect()), key=str)
    assert default == sorted(map(tuple, kpis.category_country_kpis(bronze).collect()), key=str)

    def per_payment(df):
        return df.groupBy("dt", "payment_method").agg(F.count(F.lit(1)).alias("lines"))

    custom = {(r["dt"].isoformat(), r["payment_method"]): r["lines"]
              for r in kpis.custom_kpis(lines, aggregate=per_payment).collect()}
    assert custom[("2026-06-01", "card")] == 5

    with pytest.raises(ValueError):
        kpis.custom_kpis(lines, derive=lambda df: df.drop("dt"))
