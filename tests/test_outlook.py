"""Cohort value, payment failures, like-for-like dues, churn risk and the country scope, on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from builder import make_tables, monthly_revenue, revenue_row, ticket

from memberlens.plans.report import MembershipReport


def report(spark, as_of, **rows) -> MembershipReport:
    return MembershipReport(make_tables(spark, **rows), as_of=as_of)


def test_only_versions_in_listed_countries_count(spark):
    countries = ["US", "CA", "Hong Kong", "USA", "us", "MX", None]
    locations = [{"location_key": k, "active_location_key": 10 + k, "country": c} for k, c in enumerate(countries)]
    r = report(spark, date(2025, 6, 1), locations=locations, revenue=[revenue_row(k, date(2025, 1, 5), k) for k in range(7)])
    assert sorted(tuple(x) for x in r.location_key_map().collect()) == [(0, 10), (1, 11), (2, 12)]
    assert sorted(x["location_key"] for x in r.closed_months().collect()) == [10, 11, 12]


def test_lifetime_dues_by_cohort(spark):
    tickets = [ticket(1, date(2025, 1, 5), booking_key=7), ticket(2, date(2025, 1, 20), booking_key=7),
               ticket(3, date(2025, 2, 3), booking_key=7), ticket(3, date(2025, 2, 3), booking_key=7),
               ticket(4, date(2025, 2, 9), booking_key=8), ticket(5, date(2025, 2, 9)), ticket(6, date(2025, 4, 1), booking_key=9)]
    lines = [revenue_row(1, date(2024, 12, 30), booking=7, amount="5.00"), revenue_row(2, date(2025, 1, 5), booking=7, amount="10.00"),
             revenue_row(3, date(2025, 3, 1), booking=7, amount="-3.50"), revenue_row(4, date(2025, 4, 2), booking=7, amount="99.00"),
             revenue_row(5, None, booking=7, amount="99.00"), revenue_row(6, date(2025, 2, 1), booking=None, amount="99.00")]
    rows = report(spark, date(2025, 4, 10), memberships=tickets, revenue=lines).cohort_lifetime_dues().collect()
    got = {(r["cohort_month"], r["months_since_join"]): (r["members"], float(r["dues"]), float(r["cumulative_dues"]), r["dues_per_member"])
           for r in rows}
    january, february = date(2025, 1, 31), date(2025, 2, 28)
    assert got == {(january, 0): (2, 15.0, 15.0, 7.5), (january, 1): (2, 0.0, 15.0, 7.5), (january, 2): (2, -3.5, 11.5, 5.75),
                   (february, 0): (1, 0.0, 0.0, 0.0), (february, 1): (1, 0.0, 0.0, 0.0)}


def test_each_payment_failure_has_one_outcome(spark):
    failed = date(2025, 1, 10)
    end = lambda key, days, reason: ticket(key, date(2024, 1, 1), termination_date=failed + timedelta(days=days), cancel_reason=reason)
    tickets = [end(1, 33, "Lapsed"), end(1, 0, "Moved Away"), end(2, 0, None), end(3, 34, "Lapsed"), end(4, 5, "Upgraded"),
               end(5, -1, "Lapsed"), end(6, -1, "Lapsed"), ticket(6, date(2024, 1, 1)), end(7, 3, "payment issue")]
    event = lambda n, key, day, kind=9: {"event_key": n, "ticket_key": key, "location_key": 1, "event_date": day, "event_type_key": kind}
    events = [event(k, k, failed) for k in range(1, 9)] + [event(20, 1, failed), event(21, 3, date(2025, 1, 28)), event(22, 2, failed, 8)]
    types = [{"event_type_key": 9, "event_type": "Payment Failed"}, {"event_type_key": 8, "event_type": "payment failed"}]
    row, = report(spark, date(2025, 2, 12), memberships=tickets, membership_events=events, event_types=types).payment_failure_outcomes().collect()
    assert row.asDict() == {"location_key": 1, "month_end": date(2025, 1, 31), "failures": 9, "lost": 2, "left_other": 2, "kept": 3,
                            "pending": 0, "ended_before": 1, "unknown_ticket": 1}
    early, = report(spark, date(2025, 2, 11), memberships=tickets, membership_events=events, event_types=types).payment_failure_outcomes().collect()
    assert (early["pending"], early["kept"]) == (3, 0)


def test_dues_are_compared_over_parks_open_in_both_years(spark):
    locations = [{"location_key": k, "active_location_key": k, "region_name": "R", "district_name": f"D{k}"} for k in (1, 2, 3)]
    lines = [revenue_row(1, date(2024, 3, 1), 1, label=1, amount="10.00"), revenue_row(2, date(2025, 3, 9), 1, label=1, amount="12.00"),
             revenue_row(3, date(2025, 3, 9), 1, label=2, amount="3.00"), revenue_row(4, date(2025, 3, 9), 2, label=1, amount="500.00"),
             revenue_row(5, date(2024, 3, 9), 3, label=1, amount="0.00"), revenue_row(6, date(2025, 3, 9), 3, label=1, amount="5.00")]
    rows = report(spark, date(2025, 4, 1), locations=locations, revenue=lines).like_for_like_dues().collect()
    got = {(r["level"], r["group_name"]): r for r in rows}
    assert set(got) == {("region", "R"), ("district", "D1"), ("district", "D3"), ("chain", "all")}
    chain = got["chain", "all"]
    assert (chain["comparable_parks"], float(chain["recurring_dues"]), float(chain["new_dues"])) == (2, 17.0, 3.0)
    assert (float(chain["prior_recurring_dues"]), float(chain["prior_new_dues"])) == (10.0, 0.0)
    assert chain["dues_growth"] == pytest.approx(1.0) and got["district", "D3"]["dues_growth"] is None


def test_churn_risk_tells_leavers_from_others_and_ignores_the_future(spark):
    rng, as_of = random.Random(5), date(2025, 6, 1)
    tickets, events = [], []
    for key in range(1500):
        join = date(2023, 1, 1) + timedelta(days=rng.randrange(850))
        ends = join + timedelta(days=rng.randrange(20, 900))
        tickets.append(ticket(key, join, termination_date=ends, cancel_reason="Moved Away"))
        if rng.random() < 0.8:  # most leavers give notice
            events.append({"event_key": key, "ticket_key": key, "location_key": 1, "event_date": ends - timedelta(days=rng.randrange(1, 25)), "event_type_key": 4})
    scores = {r["ticket_key"]: r["churn_risk"] for r in report(
        spark, as_of, memberships=tickets + tickets[:50], membership_events=events).churn_risk_scores().collect()}
    active = {t["ticket_key"]: t["termination_date"] < as_of + timedelta(days=33) for t in tickets if t["join_date"] < as_of <= t["termination_date"]}
    assert scores.keys() == active.keys() and all(0 <= s <= 1 for s in scores.values())
    left, stayed = ([scores[k] for k, gone in active.items() if gone is x] for x in (True, False))
    right = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / (len(left) * len(stayed))
    assert right > 0.6
    # What happens from as_of on, made different here, must not change a score.
    later = [t | {"termination_date": None, "cancel_reason": None} if t["termination_date"] >= as_of else t for t in tickets + tickets[:50]]
    again = report(spark, as_of, memberships=later, membership_events=[e for e in events if e["event_date"] < as_of]).churn_risk_scores()
    assert {r["ticket_key"]: r["churn_risk"] for r in again.collect()} == pytest.approx(scores)


def test_spine_and_dues_of_an_empty_folder_are_empty(spark):
    r = report(spark, date(2025, 6, 1))
    for query in (r.cohort_lifetime_dues, r.payment_failure_outcomes, r.like_for_like_dues, r.churn_risk_scores, r.closed_months):
        assert query().collect() == []
    assert report(spark, date(2025, 6, 1), revenue=monthly_revenue(months=[1])).cohort_lifetime_dues().collect() == []
