"""Runs from a folder of CSV files, and files taken back after operators rejected them."""

from __future__ import annotations

import datetime as _dt
import os
import time

import duckdb
import pytest

from builders import at, gate_landing, make_landing, same_lines
from rowcompare import diff_rows
from tillroll import jobs
from tillroll.functions.reference_sql import reference_sql
from tillroll.plans import daily
from tillroll.plans.withdrawals import withdraw_rejected_files
from tillroll.sinks import fs
from tillroll.sinks.store import Store
from tillroll.sources.tables import REVIEWS_SCHEMA, Landing

HEADER = "tx_id,category,payment_method,country,amount_eur,ts"


def _drop(folder, name, amounts, header=HEADER):
    """A made-up vendor file that appears, or is replaced, in one step."""
    day = name[13:23]
    with open(os.path.join(folder, "_new"), "w") as out:
        out.write(header + "\n" + "".join(f"{day}-{k},books,card,FR,{a},{day}T10:00:00\n" for k, a in enumerate(amounts)))
    os.replace(os.path.join(folder, "_new"), os.path.join(folder, name))


@pytest.fixture()
def folder(scratch):
    path = os.path.join(scratch, "drop")
    os.makedirs(path)
    _drop(path, "transactions_2026-06-01.csv", ["2.50"] * 12)
    _drop(path, "transactions_2026-06-02.csv", ["1.00"] * 3)
    _drop(path, "transactions_2026-06-03.csv.tmp", ["1.00"] * 12)
    _drop(path, "transactions_2026-06-04.csv", ["1.00"] * 12 + ["abc"])
    return path


def test_rejected_files_leave_no_trace(spark, scratch):
    good = gate_landing(spark)
    more = make_landing(spark, [(50, "transactions_2026-06-09_part1.csv", at("2026-06-20"), None)], same_lines(50, "2026-06-09", ["9"] * 20))
    landing = Landing(good.deliveries.unionByName(more.deliveries), good.rows.unionByName(more.rows))
    verdicts = [(12, "rejected"), (50, "rejected"), (5, "rejected"), (1, "rejected"), (1, "accepted"), (2, "Rejected")]
    reviews = [(i, d, v, at("2026-06-21"), "op", None) for i, (d, v) in enumerate(verdicts)]
    store = Store(spark, os.path.join(scratch, "store"))
    daily.backfill_range(landing, store, "2026-06-01", "2026-06-12")
    report = withdraw_rejected_files(landing, spark.createDataFrame(reviews, REVIEWS_SCHEMA), store, "2026-06-01", "2026-06-12")
    assert {(r["dt"].day, *tuple(r)[1:]) for r in report.collect()} == {
        (10, 1, "ok", 44.0, "ok", 1200.0),
        (9, 1, "ok", 198.0, "ok", 30.0),
        (5, 1, "ok", 0.01, "missing", None),
    }
    other = Store(spark, os.path.join(scratch, "other"))
    left = Landing(landing.deliveries.where("delivery_id not in (5, 12, 50)"), landing.rows)
    daily.backfill_range(left, other, "2026-06-01", "2026-06-12")
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    for layer in ("silver", "gold", "dashboard"):
        assert rows(store.read(layer)) == rows(other.read(layer)), layer
        assert store.stored_days(layer) == other.stored_days(layer)


def test_withdrawals_equal_the_reference_sql_with_and_without_rejected_files(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for name in ("delivery_rows", "category_targets", "delivery_reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    con.execute(f"CREATE VIEW every_delivery AS SELECT * FROM read_parquet('{tables}/deliveries.parquet')")
    con.execute("""CREATE TABLE rejected AS SELECT delivery_id FROM delivery_reviews
                   GROUP BY delivery_id HAVING arg_max(verdict, (reviewed_at, review_id)) = 'rejected'""")
    sql = reference_sql("backfill_range", jobs.SEASON_START, jobs.SEASON_END)
    outcome = {}
    for name, where in (("before", "true"), ("after", "delivery_id NOT IN (FROM rejected)")):
        con.execute(f"CREATE OR REPLACE VIEW deliveries AS SELECT * FROM every_delivery WHERE {where}")
        outcome[name] = {r[0]: (r[1], r[4]) for r in con.sql(sql).fetchall()}
    pattern = r"transactions_(\d{4}-\d{2}-\d{2})(_part\d+)?\.csv"
    touched = con.sql(f"""SELECT CAST(regexp_extract(file_name, '{pattern}', 1) AS DATE) dt, count(*)
                          FROM every_delivery SEMI JOIN rejected USING (delivery_id)
                          WHERE regexp_full_match(file_name, '{pattern}') GROUP BY dt""").fetchall()
    want = [(day, n, *outcome["before"][day], *outcome["after"][day]) for day, n in touched]
    problem = diff_rows([tuple(r) for r in jobs.withdraw_rejected_files_job(spark, tables).collect()], want)
    assert want and problem is None, problem


def test_versions_are_those_of_the_files(spark, tmp_path):
    for name, text in (("transactions_2026-06-01.csv", "a\n"), ("transactions_2026-06-01 part.csv.tmp", "")):
        (tmp_path / name).write_text(text)
    (tmp_path / "folder").mkdir()
    files = {(f.name, f.stat().st_mtime_ns // 1_000_000, f.stat().st_size) for f in tmp_path.iterdir() if f.is_file()}
    assert set(fs.list_versions(spark, str(tmp_path))) == files
    assert fs.list_versions(spark, str(tmp_path / "none")) == []
