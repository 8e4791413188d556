"""Random small landings against a plain-Python statement of the rules.

The deliveries, names and lines are made up by the generator below.
"""

from __future__ import annotations

import datetime as _dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import make_landing
from tillroll.operators import gates, kpis
from tillroll.sources.bronze import Bronze

START, END = _dt.date(2026, 6, 1), _dt.date(2026, 6, 4)
AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")
NAME = re.compile(r"transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})(_part[0-9]+)?\.csv")

names = st.sampled_from(
    [
        "transactions_2026-06-01.csv",
        "transactions_2026-06-02.csv",
        "transactions_2026-06-02_part1.csv",
        "transactions_2026-06-02_part2.csv",
        "transactions_2026-06-03.csv",
        "transactions_2026-06-03.csv.tmp",
        "transactions_2026-06-05.csv",
        "transactions_2026-02-30.csv",
    ]
)
good_amounts = [None, "0.00", "1.00", "12.30000", "-4.5", "0.01", "250", "7"]
good_stamps = [None, "2026-06-02T10:00:00", "2026-06-01T23:59:59.5"]
# mostly valid values, with the occasional unparseable one
amounts = st.sampled_from(good_amounts * 4 + ["abc", "NaN"])
stamps = st.sampled_from(good_stamps * 6 + ["2026-13-45T25:61:00"])
texts = st.sampled_from([None, "books", " Books", "toys"])
ids = st.sampled_from([None, "a", "b"])
lines = st.tuples(ids, texts, st.sampled_from(["card", None]), st.sampled_from(["FR", "fr", None]), amounts, stamps)
clean_lines = st.tuples(
    ids, texts, st.just("card"), st.sampled_from(["FR", None]), st.sampled_from(good_amounts), st.sampled_from(good_stamps)
)
delivery = st.tuples(names, st.integers(0, 3), st.lists(lines, max_size=14))
clean_delivery = st.tuples(names, st.integers(0, 3), st.lists(clean_lines, min_size=5, max_size=14))


def _parses_ts(v):
    if v is None:
        return True
    if not TS.fullmatch(v):
        return False
    try:
        _dt.datetime.fromisoformat(v)
        return True
    except ValueError:
        return False


def brute_force(deliveries, rows):
    """Status per day and gold rows, straight from the rules."""
    current = {}
    for did, name, at, _ in deliveries:
        m = NAME.fullmatch(name)
        if not m:
            continue
        try:
            day = _dt.date.fromisoformat(m.group(1))
        except ValueError:
            continue
        if not START <= day <= END:
            continue
        best = current.get(name)
        if best is None or (at, did) > (best[1], best[0]):
            current[name] = (did, at, day)
    day_of = {did: day for did, _, day in current.values()}
    per_day = {}
    for r in rows:
        if r[0] in day_of:
            per_day.setdefault(day_of[r[0]], []).append(r)
    status, gold = {}, {}
    for i in range((END - START).days + 1):
        day = START + _dt.timedelta(days=i)
        if day not in set(day_of.values()):
            status[day] = "missing"
            continue
        ls = per_day.get(day, [])
        bad = any(not (a is None or AMOUNT.fullmatch(a)) or not _parses_ts(t) for _, _, _, _, _, a, t, _ in ls)
        total = sum((Decimal(a) for _, _, _, _, _, a, _, _ in ls if a is not None and AMOUNT.fullmatch(a)), Decimal(0))
        if bad:
            status[day] = "malformed"
        elif len(ls) < 10:
            status[day] = "too_few_rows"
        elif total < Decimal("0.01"):
            status[day] = "low_revenue"
        else:
            status[day] = "ok"
            for _, tx, cat, _, country, a, _, _ in ls:
                if a is not None and Decimal(a) > 0:
                    rev, n = gold.get((day, cat, country), (Decimal(0), 0))
                    gold[(day, cat, country)] = (rev + Decimal(a), n + (tx is not None))
    return status, {k: (float(v[0]), v[1]) for k, v in gold.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(clean_delivery, min_size=1, max_size=3), st.lists(delivery, max_size=5))
def test_gates_and_gold_match_the_rules(spark, clean, noisy):
    spec = clean + noisy
    deliveries, rows = [], []
    for i, (name, hour, ls) in enumerate(spec, start=1):
        deliveries.append((i, name, _dt.datetime(2026, 6, 6, hour), None))
        # repeat lines so that days can pass the line gate
        for line in ls * 2:
            rows.append((i,) + line + (None,))
    landing = make_landing(spark, deliveries, rows)
    bronze = Bronze(landing, START, END)
    want_status, want_gold = brute_force(deliveries, rows)
    got_status = {r["dt"]: r["status"] for r in gates.validate_days(bronze).collect()}
    assert got_status == want_status
    got_gold = {
        (r["dt"], r["category"], r["country"]): (r["total_revenue"], r["transaction_count"])
        for r in kpis.category_country_kpis(bronze).collect()
    }
    assert got_gold == want_gold
