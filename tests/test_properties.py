"""Properties on seeded random inputs: the coverage sweep equals brute force, chains follow upgrades."""

from __future__ import annotations

import random
from datetime import date, timedelta

from builder import make_tables, monthly_revenue, ticket
from pyspark.sql import functions as F

from memberlens.functions import month_index
from memberlens.plans.report import MembershipReport


def test_active_members_are_counted_like_brute_force(spark):
    rng = random.Random(7)
    tickets = []
    for _ in range(400):
        join = date(2024, 1, 1) + timedelta(days=rng.randrange(700))
        end = None if rng.random() < 0.2 else join + timedelta(days=rng.randrange(-20, 400))
        tickets.append(ticket(rng.randrange(150), join, location=1 + rng.randrange(2), termination_date=end))
    tickets += tickets[:40]
    locations = [{"location_key": k, "active_location_key": k} for k in (1, 2)]
    revenue = [r for k in (1, 2) for y in (2024, 2025) for r in monthly_revenue(k, y, start_key=100 * k + y)]
    report = MembershipReport(make_tables(spark, locations=locations, memberships=tickets, revenue=revenue))
    got = {(r["location_key"], r["month_end"]): r["members_active"] for r in report.active_members().collect()}
    ends = [date(y + m // 12, m % 12 + 1, 1) - timedelta(days=1) for y in (2024, 2025) for m in range(1, 13)]
    want = {(k, e): len({t["ticket_key"] for t in tickets if t["location_key"] == k and t["join_date"] <= e
                         and (t["termination_date"] is None or t["termination_date"] > e)}) for k in (1, 2) for e in ends}
    assert got == {key: n for key, n in want.items() if n}


def test_active_members_do_not_depend_on_partitioning_or_row_order(spark):
    rng = random.Random(11)
    tickets = []
    for k in range(120):
        join = date(2024, 1, 1) + timedelta(days=rng.randrange(500))
        end = None if rng.random() < 0.4 else join + timedelta(days=rng.randrange(1, 300))
        tickets.append(ticket(k % 90, join, location=1, termination_date=end,
                              cancel_reason=None if end is None else "Lapsed"))
    revenue = monthly_revenue(year=2024) + monthly_revenue(year=2025, start_key=100)
    a = MembershipReport(make_tables(spark, memberships=tickets, revenue=revenue)).active_tenure_buckets()
    shuffled = tickets[::-1]
    t = make_tables(spark, memberships=shuffled, revenue=revenue)
    t._frames["memberships"] = t["memberships"].repartition(7)
    b = MembershipReport(t).active_tenure_buckets()
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    bands = a.select(*[c for c in a.columns if c.startswith("active_age")])
    active = MembershipReport(make_tables(spark, memberships=tickets, revenue=revenue)).active_members()
    assert bands.count() == active.count()


def test_upgrade_chains_link_tickets_of_one_member(spark):
    d = date(2024, 1, 1)
    up1, up2 = d + timedelta(days=40), d + timedelta(days=100)
    tickets = [
        ticket(1, d, customer_key=5, cancel_reason="Upgraded", upgrade_date=up1, termination_date=up1),
        ticket(2, up1, customer_key=5, cancel_reason="Upgraded", upgrade_date=up2, termination_date=up2),
        ticket(3, up2, customer_key=5),
        ticket(4, up1, customer_key=6),
        ticket(5, d, customer_key=-1, cancel_reason="Upgraded", upgrade_date=up1, termination_date=up1),
        ticket(6, up1, customer_key=-1),
    ]
    report = MembershipReport(make_tables(spark, memberships=tickets), as_of=date(2024, 12, 31))
    rows = {r["first_ticket_key"]: r for r in report.upgrade_chain_tenure().collect()}
    assert set(rows) == {1, 4, 5, 6}
    assert (rows[1]["last_ticket_key"], rows[1]["tickets"], rows[1]["upgrades"]) == (3, 3, 2)
    assert rows[1]["is_open"] and rows[1]["tenure_days"] == (date(2024, 12, 31) - d).days
    assert rows[5]["tickets"] == 1


def test_month_index_round_trip(spark):
    from memberlens.functions import month_end_of_index

    df = spark.createDataFrame([(date(2024, 2, 10),), (date(2026, 12, 31),), (date(2000, 1, 1),)], "d date")
    out = df.select(month_end_of_index(month_index("d")).alias("m"), F.last_day("d").alias("want")).collect()
    assert all(r["m"] == r["want"] for r in out)


def test_same_day_upgrades_into_each_other_settle_into_one_chain(spark):
    # Made-up bad rows: two same-day tickets of one member, each closed as upgraded on that day.
    d = date(2024, 3, 1)
    tickets = [
        ticket(7, d, customer_key=8, cancel_reason="Upgraded", upgrade_date=d, termination_date=d),
        ticket(9, d, customer_key=8, cancel_reason="Upgraded", upgrade_date=d, termination_date=d),
    ]
    report = MembershipReport(make_tables(spark, memberships=tickets), as_of=date(2024, 12, 31))
    rows = report.upgrade_chain_tenure().collect()
    assert [(r["first_ticket_key"], r["last_ticket_key"], r["tickets"]) for r in rows] == [(7, 9, 2)]
