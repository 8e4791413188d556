"""Small hand-built landing tables for rule tests.

All deliveries, lines and ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from tillroll.functions.columns import USUAL_HEADER
from tillroll.sources.tables import DELIVERIES_SCHEMA, DELIVERY_ROWS_SCHEMA, Landing


def at(day: str, hour: int = 1, minute: int = 0) -> _dt.datetime:
    return _dt.datetime.fromisoformat(day) + _dt.timedelta(hours=hour, minutes=minute)


def make_landing(spark: SparkSession, deliveries: list[tuple], rows: list[tuple]) -> Landing:
    """``deliveries``: (id, file_name, arrived_at, header or None for the usual one).

    ``rows``: (delivery_id, tx_id, category, payment_method, country, amount_eur, ts[, promo_code]).
    """
    d = [(i, n, a, h if h is not None else USUAL_HEADER) for i, n, a, h in deliveries]
    r = [tuple(x) + (None,) * (8 - len(x)) for x in rows]
    return Landing(
        deliveries=spark.createDataFrame(d, DELIVERIES_SCHEMA),
        rows=spark.createDataFrame(r, DELIVERY_ROWS_SCHEMA),
    )


# The edge day: a repeated line, a line without id, zero, negative and empty
# amounts, empty group keys and a sale posted the evening before.
EDGE_DAY = "2026-06-01"
EDGE_LINES = [
    ("t01", "books", "card", "FR", "10.00", "2026-06-01T08:00:00"),
    ("t02", "books", "cash", "FR", "20.50", "2026-06-01T09:00:00"),
    ("t02", "books", "cash", "FR", "20.50", "2026-06-01T09:00:00"),
    (None, "books", "card", "FR", "5.00", "2026-06-01T10:00:00"),
    ("t05", "books", "wallet", "DE", "0.01", "2026-06-01T11:00:00"),
    ("t06", "toys", "card", "FR", "100.00", "2026-06-01T12:00:00"),
    ("t07", "toys", "card", "FR", "0.00", "2026-06-01T13:00:00"),
    ("t08", "toys", "transfer", "DE", "-30.00", "2026-06-01T14:00:00"),
    ("t09", "home", "card", "ES", None, "2026-06-01T15:00:00"),
    ("t10", None, "cash", "IT", "7.25", "2026-06-01T16:00:00"),
    ("t11", "toys", "card", None, "2.00", "2026-06-01T17:00:00"),
    ("t12", "toys", "card", "FR", "50.00", "2026-05-31T23:59:00"),
]


def lines(delivery_id: int, items: list[tuple]) -> list[tuple]:
    return [(delivery_id,) + tuple(x) for x in items]


def same_lines(delivery_id: int, day: str, amounts: list[str]) -> list[tuple]:
    return [
        (delivery_id, f"{day}-{k:03d}", "books", "card", "FR", a, f"{day}T10:00:00")
        for k, a in enumerate(amounts)
    ]


def gate_landing(spark: SparkSession) -> Landing:
    """Days of 2026-06-01..2026-06-12 covering every gate outcome and file rule."""
    deliveries = [
        (1, "transactions_2026-06-01.csv", at("2026-06-02"), None),  # edge day, ok
        (2, "transactions_2026-06-02.csv", at("2026-06-03"), None),  # header only
        (3, "transactions_2026-06-03.csv", at("2026-06-04"), None),  # nine lines
        (4, "transactions_2026-06-04.csv", at("2026-06-05"), None),  # ten zero amounts
        (5, "transactions_2026-06-05.csv", at("2026-06-06"), None),  # one cent and nine zeros
        (6, "transactions_2026-06-06.csv", at("2026-06-07"), None),  # refunds cancel sales
        (7, "transactions_2026-06-07.csv", at("2026-06-08"), None),  # unparseable amount
        (8, "transactions_2026-06-08.csv.tmp", at("2026-06-09"), None),  # only an in-flight copy
        (9, "transactions_2026-06-09_part1.csv", at("2026-06-10"), "ts,tx_id,amount_eur,category,country,payment_method"),
        (10, "transactions_2026-06-09_part2.csv", at("2026-06-10", 5), None),
        (11, "transactions_2026-06-10.csv", at("2026-06-11"), None),  # first arrival, replaced
        (12, "transactions_2026-06-10.csv", at("2026-06-12"), None),  # replacement
        (13, "transactions_2026-06-11.csv", at("2026-06-12"), None),  # impossible sale time
        (14, "transactions_2026-02-30.csv", at("2026-06-12"), None),  # not a real date
        (15, "sales_2026-06-12.csv", at("2026-06-13"), None),  # not a counting name
    ]
    rows = lines(1, EDGE_LINES)
    rows += same_lines(3, "2026-06-03", ["1.00"] * 9)
    rows += same_lines(4, "2026-06-04", ["0.00"] * 10)
    rows += same_lines(5, "2026-06-05", ["0.01"] + ["0.00"] * 9)
    rows += same_lines(6, "2026-06-06", ["1.00"] * 5 + ["-1.00"] * 5)
    rows += same_lines(7, "2026-06-07", ["1.00"] * 10 + ["abc"])
    rows += same_lines(8, "2026-06-08", ["5.00"] * 12)
    rows += same_lines(9, "2026-06-09", ["2.00"] * 6)
    rows += same_lines(10, "2026-06-09", ["3.00"] * 6)
    rows += same_lines(11, "2026-06-10", ["100.00"] * 12)
    rows += same_lines(12, "2026-06-10", ["4.00"] * 11)
    rows += [(13, "x1", "books", "card", "FR", "9.00", "2026-13-45T25:61:00")]
    rows += same_lines(13, "2026-06-11", ["1.00"] * 10)
    rows += same_lines(14, "2026-02-28", ["1.00"] * 10)
    rows += same_lines(15, "2026-06-12", ["1.00"] * 10)
    return make_landing(spark, deliveries, rows)


EXPECTED_STATUS = {
    "2026-06-01": ("ok", 12, 185.26),
    "2026-06-02": ("too_few_rows", 0, 0.0),
    "2026-06-03": ("too_few_rows", 9, 9.0),
    "2026-06-04": ("low_revenue", 10, 0.0),
    "2026-06-05": ("ok", 10, 0.01),
    "2026-06-06": ("low_revenue", 10, 0.0),
    "2026-06-07": ("malformed", 11, None),
    "2026-06-08": ("missing", 0, 0.0),
    "2026-06-09": ("ok", 12, 30.0),
    "2026-06-10": ("ok", 11, 44.0),
    "2026-06-11": ("malformed", 11, None),
    "2026-06-12": ("missing", 0, 0.0),
}
