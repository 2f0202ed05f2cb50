"""Origins of new members, billing gaps and the dues forecast, against plain searches and by hand."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from builder import make_tables, revenue_row, ticket
from conftest import AS_OF, data_dir
from test_plain_counts import Plain, month_end

from memberlens import jobs
from memberlens.plans.report import MembershipReport

TODAY = date.fromisoformat(AS_OF)
ORIGINS = ("first_time", "returning", "additional", "upgraded", "unknown_customer")


@pytest.fixture(scope="module", params=["odd", "sf0.001", "sf0.01"])
def plain(request):
    return Plain(data_dir(request.param)), data_dir(request.param)


def origin(ticket_key, rows, held) -> str:
    """The origin of one new member by looking at every ticket of its customers."""
    day, customers = min(r["join_date"] for r in rows), {r["customer_key"] for r in rows} - {-1}
    if not customers:
        return "unknown_customer"
    earlier = [r for c in customers for r in held[c] if r["ticket_key"] != ticket_key and r["join_date"] and r["join_date"] < day]
    if any(r["cancel_reason"] == "Upgraded" and day in (r["upgrade_date"], r["termination_date"]) for r in earlier):
        return "upgraded"
    if any(r["termination_date"] is None or r["termination_date"] > day for r in earlier):
        return "additional"
    return "returning" if earlier else "first_time"


def test_origins_equal_a_plain_search(spark, plain):
    counted, folder = plain
    held = defaultdict(list)
    for r in counted.tables("memberships"):
        held[r["customer_key"]].append(r)
    want = defaultdict(Counter)
    for key, rows in counted.groups("join_date", lambda r: r["join_date"]).items():
        tickets = defaultdict(list)
        for r in rows:
            tickets[r["ticket_key"]].append(r)
        want[key].update(origin(t, rs, held) for t, rs in tickets.items())
    got = jobs.new_member_origins(spark, folder).collect()
    assert {(r.location_key, r.month_end): tuple(r[o] for o in ORIGINS) for r in got} == {k: tuple(c[o] for o in ORIGINS) for k, c in want.items()}
    assert len(got) == len(want)
    totals = {(r.location_key, r.month_end): r.new_members_total for r in jobs.new_members_by_channel(spark, folder).collect()}
    assert totals == {k: c.total() for k, c in want.items()}


def test_a_tickets_own_rows_are_not_its_past(spark):
    """Ticket 1 is stored with two join dates; ticket 4 joins on the day that ticket 3 ends."""
    rows = [ticket(1, date(2025, 1, 5), customer_key=7), ticket(1, date(2025, 3, 5), customer_key=7),
            ticket(2, date(2025, 3, 5), customer_key=8), ticket(3, date(2025, 3, 5), customer_key=8, termination_date=date(2025, 4, 1)),
            ticket(4, date(2025, 4, 1), customer_key=9), ticket(5, date(2025, 2, 1), customer_key=9, termination_date=date(2025, 4, 1)),
            ticket(6, date(2025, 5, 1), customer_key=9, termination_date=date(2025, 5, 1)), ticket(7, None, customer_key=9), ticket(8, date(2025, 5, 2))]
    got = MembershipReport(make_tables(spark, memberships=rows)).new_member_origins().collect()
    assert {r.month_end.month: tuple(r[o] for o in ORIGINS) for r in got} == {
        1: (1, 0, 0, 0, 0), 2: (1, 0, 0, 0, 0), 3: (3, 0, 0, 0, 0), 4: (0, 1, 0, 0, 0), 5: (0, 0, 1, 0, 1)}
    assert MembershipReport(make_tables(spark)).new_member_origins().count() == 0


def test_billing_gaps_equal_a_plain_search(spark, plain):
    counted, folder = plain
    recurring = {r["payment_label_key"] for r in counted.tables("payment_labels") if "recurring" in (r["transaction_location"] or "").lower()}
    pausing = {r["event_type_key"] for r in counted.tables("event_types") if r["event_type"] in ("Paused", "Frozen")}
    pauses, charges, passes = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in counted.scoped("membership_events"):
        if r["event_type_key"] in pausing:
            pauses[r["ticket_key"]].add(r["event_date"])
    for r in counted.revenue:
        if r["payment_label_key"] in recurring and r["membership_revenue"] > 0 and r["record_date"]:
            charges[r["park"], r["booking_key"], r["product_key"]].add(r["record_date"])
    for r in counted.members:
        if r["join_date"] and r["join_date"] < TODAY and r["booking_key"] is not None and r["product_key"] != -1:
            passes[r["park"], r["booking_key"], r["product_key"]].append(r)
    want = {}
    for key, rows in passes.items():
        start, end = min(r["join_date"] for r in rows), max(min(r["termination_date"] or TODAY, TODAY) for r in rows)
        days, tickets = sorted({start} | {d for d in charges[key] if start <= d <= end}), {r["ticket_key"] for r in rows}
        for a, b in zip(days, [*days[1:], end]):
            if (b - a).days > 33:
                want[*key, a] = (b, (b - a).days, len(tickets), any(a <= d <= b for t in tickets for d in pauses[t]))
    got = jobs.billing_gaps(spark, folder, AS_OF).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == want and len(got) == len(want)


def test_a_gap_ends_with_the_next_charge_or_the_membership(spark):
    day = date(2025, 1, 1)
    lines = [revenue_row(k, day + timedelta(n), booking=5, label=label, amount=amount) for k, (n, label, amount) in enumerate(
        [(33, 1, "9.00"), (67, 1, "9.00"), (80, 2, "9.00"), (90, 1, "-9.00"), (300, 1, "9.00")])]
    tables = make_tables(spark, memberships=[ticket(1, day, booking_key=5, termination_date=day + timedelta(120))], revenue=lines)
    got = MembershipReport(tables, as_of=date(2026, 1, 1)).billing_gaps().collect()
    assert sorted(((r.gap_from - day).days, r.gap_days, r.paused) for r in got) == [(33, 34, False), (67, 53, False)]
    assert MembershipReport(make_tables(spark), as_of=date(2026, 1, 1)).billing_gaps().count() == 0


@pytest.mark.parametrize("first", ["2025-03-01", "2026-06-01", "2026-10-01"])
def test_dues_forecasts_add_up_and_keep_their_error(spark, first):
    """Errors over three months are held against repeating each park's latest mean."""
    folder, now = data_dir("sf0.1"), date.fromisoformat(first)
    rows = jobs.dues_forecast(spark, folder, first).collect()
    parks = {(int(r.group_name), r.month_end): r.dues for r in rows if r.level == "park"}
    chain = {r.month_end: r.dues for r in rows if r.level == "chain"}
    assert len({tuple(r)[:3] for r in rows}) == len(rows) and len(chain) == 12 and min(chain) == month_end(now)
    place = {r["active_location_key"]: r for r in Plain(folder).tables("locations") if r["location_key"] == r["active_location_key"]}
    for level in ("region", "district"):
        sums = Counter()
        for (park, month), dues in parks.items():
            sums[place[park][f"{level}_name"], month] += dues
        assert {(r.group_name, r.month_end): r.dues for r in rows if r.level == level} == pytest.approx(sums, abs=0.01)
    past = {(r.location_key, r.month_end): float((r.recurring_dues_collected or 0) + (r.new_dues_collected_with_refunds or 0))
            for r in jobs.dues_summary(spark, folder).collect() if r.month_end}
    latest = sorted({m for _, m in past if m < now})[-3:]
    error = plainly = 0
    for month in sorted(chain)[:3]:
        actual = {p: past.get((p, month), 0.0) for p, m in parks if m == month}
        error += sum(abs(parks[p, month] - x) for p, x in actual.items())
        plainly += sum(abs(sum(past.get((p, m), 0) for m in latest) / 3 - x) for p, x in actual.items())
        assert chain[month] == pytest.approx(sum(parks[p, month] for p in actual), abs=0.01) == pytest.approx(sum(actual.values()), rel=0.2)
    assert error <= 1.1 * plainly


def test_steady_dues_stay_as_they_are(spark):
    lines = [revenue_row(i, date(2023 + i // 12, i % 12 + 1, 9), label=1, amount="50.00") for i in range(36)]
    rows = MembershipReport(make_tables(spark, revenue=lines), as_of=date(2026, 1, 1)).dues_forecast().collect()
    assert {(r.level, r.group_name, r.dues) for r in rows} == {("park", "1", 50.0), ("region", "R1", 50.0), ("district", "D1", 50.0), ("chain", "all", 50.0)}
    assert len(rows) == 48
    short = MembershipReport(make_tables(spark, revenue=lines[-1:]), as_of=date(2026, 1, 1)).dues_forecast().collect()
    assert {r.dues for r in short} == {50.0} and MembershipReport(make_tables(spark), as_of=date(2026, 1, 1)).dues_forecast().count() == 0
