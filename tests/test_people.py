"""Distinct people by group and survival curves against plain counts in Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from math import sqrt

import pytest
from builder import make_tables, revenue_row, ticket
from conftest import AS_OF, data_dir
from test_plain_counts import Plain

from memberlens import jobs
from memberlens.plans.report import MembershipReport

TODAY = date.fromisoformat(AS_OF)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def plain(request):
    return Plain(data_dir(request.param)), data_dir(request.param)


def test_distinct_members_equal_a_plain_count(spark, plain):
    counted, folder = plain
    places = {r["location_key"]: r for r in counted.tables("locations") if r["location_key"] == r["active_location_key"]}
    groups = lambda park: [("chain", "all")] + ([("region", places[park]["region_name"]), ("district", places[park]["district_name"])] if park in places else [])
    tickets, parks = defaultdict(set), defaultdict(lambda: defaultdict(set))
    by_park = defaultdict(list)
    for r in counted.members:
        if r["join_date"]:
            by_park[r["park"]].append(r)
    for park, end in counted.closed_months():
        for r in by_park[park]:
            if r["join_date"] <= end and (r["termination_date"] is None or r["termination_date"] > end):
                for g in groups(park):
                    tickets[*g, end].add(r["ticket_key"])
                    if r["customer_key"] != -1:
                        parks[*g, end][r["customer_key"]].add(park)
    want = {}
    for (level, group, end), held in tickets.items():
        year, month = set(), end
        for _ in range(12):
            year |= parks.get((level, group, month), {}).keys()
            month = month.replace(day=1) - timedelta(days=1)
        people = parks[level, group, end]
        want[level, group, end] = (len(held), len(people), sum(len(p) > 1 for p in people.values()), len(year))
    got = jobs.distinct_members_rollup(spark, folder, AS_OF).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want)


def test_survival_curves_equal_a_plain_count(spark, plain):
    counted, folder = plain
    members = defaultdict(list)
    for r in counted.members:
        if r["join_date"] and r["join_date"] < TODAY and r["cancel_reason"] != "Upgraded" and not (
                r["termination_date"] and r["termination_date"] < r["join_date"]):
            members[r["park"], r["ticket_key"]].append(r)
    curves = defaultdict(list)
    for (park, _), rows in members.items():
        joined = min(r["join_date"] for r in rows)
        ended = all(r["termination_date"] and r["termination_date"] < TODAY for r in rows)
        tenure = ((max(r["termination_date"] for r in rows) if ended else TODAY) - joined).days
        for key in {("chain", "all"), ("park", str(park)), ("join_year", str(joined.year)), *(("channel", r["channel"]) for r in rows if r["channel"])}:
            curves[key].append((tenure, ended))
    want = {}
    for key, tenures in curves.items():
        survival, spread = 1.0, 0.0
        for day in sorted({t for t, ended in tenures if ended}):
            at_risk, ends = sum(t >= day for t, _ in tenures), sum(ended and t == day for t, ended in tenures)
            survival *= 1 - ends / at_risk
            spread += ends / (at_risk * (at_risk - ends)) if at_risk > ends else 0
            error = 1.96 * survival * sqrt(spread)
            want[*key, day] = (at_risk, ends, survival, max(0, survival - error), min(1, survival + error))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.survival_curves(spark, folder, AS_OF).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-9), key


def test_survival_by_hand(spark):
    """Four members: one leaves after 10 days, one after 20, one is still there after 15, one after 30."""
    day = lambda n: date(2025, 1, 1) + timedelta(days=n)
    rows = [ticket(1, day(0), termination_date=day(10), cancel_reason="Lapsed"), ticket(2, day(0), termination_date=day(20)),
            ticket(3, day(15)), ticket(4, day(0))]
    got = MembershipReport(make_tables(spark, memberships=rows), as_of=day(30)).survival_curves().where("dimension = 'chain'").collect()
    assert [(r.tenure_days, r.at_risk, r.ended, round(r.survival, 6)) for r in sorted(got, key=lambda r: r.tenure_days)] == [
        (10, 4, 1, 0.75), (20, 2, 1, 0.375)]


def test_person_at_two_parks_counts_once(spark):
    places = [{"location_key": k, "active_location_key": k, "district_name": f"D{k}"} for k in (1, 2)]
    lines = [revenue_row(k * 10 + m, date(2025, m, 5), k) for k in (1, 2) for m in (1, 2, 3)]
    rows = [ticket(1, date(2025, 1, 5), 1, customer_key=7, termination_date=date(2025, 3, 1)), ticket(2, date(2025, 2, 5), 2, customer_key=7),
            ticket(2, date(2025, 2, 5), 2, customer_key=7), ticket(3, date(2025, 3, 5), 2, customer_key=-1)]
    got = MembershipReport(make_tables(spark, locations=places, revenue=lines, memberships=rows), as_of=date(2025, 4, 1)).distinct_members_rollup()
    assert sorted(tuple(r)[2:] for r in got.where("level = 'chain'").collect()) == [
        (date(2025, 1, 31), 1, 1, 0, 1), (date(2025, 2, 28), 2, 1, 1, 1), (date(2025, 3, 31), 2, 1, 0, 1)]
