"""Households and dues by tenure against plain counts in Python, and by hand."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from builder import make_tables, revenue_row, ticket
from conftest import AS_OF, data_dir
from test_plain_counts import Plain, month_end

from memberlens import jobs
from memberlens.operators.households import tie_to_least
from memberlens.plans.report import MembershipReport

TODAY = date.fromisoformat(AS_OF)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def plain(request):
    return Plain(data_dir(request.param)), data_dir(request.param)


def least_reachable(links) -> dict:
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for key in sorted(near):
        todo = [key]
        while todo:
            if (k := todo.pop()) not in found:
                found[k] = key
                todo += near[k]
    return found


def test_households_equal_a_plain_search(spark, plain):
    counted, folder = plain
    rows = [(r, {k for k in (r["customer_key"], r["purchasing_customer_key"]) if k not in (None, -1)}) for r in counted.tables("memberships")]
    household = least_reachable((min(keys), max(keys)) for _, keys in rows if keys)
    customers, tickets, active = defaultdict(set), defaultdict(set), defaultdict(set)
    for key, home in household.items():
        customers[home].add(key)
    for r, keys in rows:
        if keys:
            home = household[min(keys)]
            tickets[home].add(r["ticket_key"])
            if r["join_date"] and r["join_date"] <= TODAY and (r["termination_date"] is None or r["termination_date"] > TODAY):
                active[home].add(r["ticket_key"])
    want = sorted((k, h, len(customers[h]), len(tickets[h]), len(active[h])) for k, h in household.items())
    assert sorted(map(tuple, jobs.member_households(spark, folder, AS_OF).collect())) == want


def test_long_chains_and_large_stars_are_one_group_each(spark):
    links = [(k, k + 1) for k in range(1, 200)] + [(5000, k) for k in range(1000, 1500)] + [(7, 7), (None, 3), (9000, None)]
    random.Random(3).shuffle(links)
    got = {r.a: r.b for r in tie_to_least(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{k: 1 for k in range(2, 201)}, **{k: 1000 for k in range(1001, 1500)}, 5000: 1000}


def test_unknown_customers_form_no_household(spark):
    rows = [ticket(1, date(2025, 1, 1), customer_key=-1, purchasing_customer_key=4), ticket(2, date(2025, 1, 1), customer_key=-1, purchasing_customer_key=9),
            ticket(3, None, customer_key=9), ticket(4, date(2025, 1, 1), customer_key=-1)]
    report = MembershipReport(make_tables(spark, memberships=rows), as_of=date(2025, 6, 1))
    assert sorted(map(tuple, report.member_households().collect())) == [(4, 4, 1, 1, 1), (9, 9, 1, 2, 1)]
    assert MembershipReport(make_tables(spark), as_of=date(2025, 6, 1)).member_households().count() == 0


def test_dues_by_tenure_equal_a_plain_count(spark, plain):
    counted, folder = plain
    passes = defaultdict(list)
    for r in counted.members:
        if r["join_date"] and r["booking_key"] is not None:
            passes[r["park"], r["booking_key"], r["product_key"]].append((r["join_date"], r["termination_date"]))
    want = defaultdict(lambda: [0, Decimal(0)])
    for r in counted.revenue:
        day = r["record_date"]
        if not r["membership_revenue"] or day is None or month_end(day) >= TODAY:
            continue
        joined = [t for t in passes.get((r["park"], r["booking_key"], r["product_key"]), []) if t[0] <= day]
        held = [(day - start).days for start, end in joined if end is None or end >= day]
        edges = {30: "lt1m", 91: "1to3m", 183: "3to6m", 274: "6to9m", 365: "9to12m", 10**6: "12m_plus"}
        band = next(name for edge, name in edges.items() if min(held) < edge) if held else "after_end" if joined else "no_ticket"
        cell = want[r["park"], month_end(day), band]
        cell[0] += 1
        cell[1] += r["membership_revenue"]
    got = jobs.dues_by_tenure(spark, folder, AS_OF).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == dict(want) and len(got) == len(want)


def test_a_line_counts_for_the_latest_ticket_in_force(spark):
    """One booking with three tickets; the newest has ended by June, and all have by August."""
    rows = [ticket(1, date(2025, 1, 1), booking_key=5, termination_date=date(2025, 7, 1)), ticket(2, date(2025, 3, 1), booking_key=5, termination_date=date(2025, 7, 1)),
            ticket(3, date(2025, 5, 20), booking_key=5, termination_date=date(2025, 5, 31))]
    days = [date(2024, 12, 5), date(2025, 5, 31), date(2025, 6, 10), date(2025, 7, 1), date(2025, 8, 1), date(2025, 9, 1)]
    lines = [revenue_row(k, day, booking=5, amount="10.00") for k, day in enumerate(days)] + [revenue_row(9, date(2025, 6, 1), amount="-3.50")]
    got = MembershipReport(make_tables(spark, memberships=rows, revenue=lines), as_of=date(2025, 9, 15)).dues_by_tenure().collect()
    assert sorted((r.month_end.isoformat(), r.tenure_band, r.lines, float(r.dues)) for r in got) == [
        ("2024-12-31", "no_ticket", 1, 10.0), ("2025-05-31", "lt1m", 1, 10.0), ("2025-06-30", "3to6m", 1, 10.0),
        ("2025-06-30", "no_ticket", 1, -3.5), ("2025-07-31", "3to6m", 1, 10.0), ("2025-08-31", "after_end", 1, 10.0)]
