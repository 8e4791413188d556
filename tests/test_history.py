"""Days taken over from Parquet files whose types differ."""

from __future__ import annotations

import datetime as _dt
import os

from tillroll.plans.daily import take_over_history
from tillroll.sinks.store import Store
from tillroll.sources.bronze import Bronze
from tillroll.sources.history import read_history

TS = "2026-06-01T10:00:00"


def test_days_of_any_types_are_taken_over(spark, scratch):
    root = os.path.join(scratch, "raw")
    moment = _dt.datetime(2026, 6, 1, 10, 0, 0, 500000)
    names = "tx_id string, category string, payment_method string, country string"
    # made-up days: numbers and moments, text with a bad amount, text with an extra column, no lines, nothing but empty values
    days = {
        1: ([("a", "x", "card", "FR", 0.1, moment)] * 9 + [("b", "x", "card", "FR", 12345678.9, None)], "amount_eur double, ts timestamp_ntz"),
        2: ([("a", "x", "card", "FR", "abc", TS)] * 12, "amount_eur string, ts string"),
        3: ([("a", "x", "card", "FR", "2.50", TS, "P")] * 12, "amount_eur string, ts string, promo_code string"),
        4: ([], "amount_eur double, ts timestamp_ntz"),
        5: ([(None, None, None, None, None, None)] * 11, "amount_eur string, ts timestamp_ntz"),
    }
    for day, (rows, types) in days.items():
        spark.createDataFrame(rows, f"{names}, {types}").write.parquet(f"{root}/dt=2026-06-0{day}")
    store = Store(spark, os.path.join(scratch, "store"))
    for _ in range(2):
        found = take_over_history(store, root, "2026-06-01", "2026-06-30").collect()
    assert {(r["dt"].day, *tuple(r)[1:]) for r in found} == {
        (1, "ok", 10, 12345679.8, 12345679.8, 10),
        (2, "malformed", 12, None, None, None),
        (3, "ok", 12, 30.0, 30.0, 12),
        (4, "too_few_rows", 0, 0.0, None, None),
        (5, "low_revenue", 11, 0.0, None, None),
    }
    assert {r["ts"] for r in store.read("silver", [_dt.date(2026, 6, 1)]).collect()} == {moment, None}
    assert take_over_history(store, root, "2026-07-01", "2026-07-02").count() == 0


def test_typed_days_are_not_read_back_from_text(spark, scratch):
    root = os.path.join(scratch, "raw")
    moment = _dt.datetime(2026, 6, 1, 10)
    # made-up lines: values that a double or a moment can hold besides plain ones
    rows = [("a", 0.1, moment), ("b", -2.0, None), ("c", None, moment), ("d", 1e-17, moment), ("e", 1e22, moment)]
    schema = "tx_id string, amount_eur double, ts timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/dt=2026-06-01")
    spark.createDataFrame([("f", float("nan"), moment), ("g", 1.0, moment)], schema).write.parquet(f"{root}/dt=2026-06-02")
    days = [_dt.date(2026, 6, 1), _dt.date(2026, 6, 2)]
    lines = Bronze.for_days(read_history(spark, root, days), days).lines.select("tx_id", "amount_eur", "ts", "bad")
    found = {r["tx_id"]: tuple(r)[1:] for r in lines.collect()}
    assert found == {tx: (amount, ts, False) for tx, amount, ts in rows} | {"f": (None, moment, True), "g": (1.0, moment, False)}
    assert "as string" not in lines._jdf.queryExecution().optimizedPlan().toString()
