"""Hand-computed cases of the report's semantics, each on a few rows built for the test."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from builder import make_tables, monthly_revenue, revenue_row, ticket

from memberlens.plans.derived import weighted_duration_rollup
from memberlens.plans.report import MembershipReport

LATE = date(2027, 1, 1)


def snapshot(spark, as_of=LATE, **rows) -> dict:
    report = MembershipReport(make_tables(spark, **rows), as_of=as_of)
    return {(r["month_end"], r["location_key"]): r.asDict() for r in report.monthly_snapshot().collect()}


def jan(d: int) -> date:
    return date(2025, 1, d)


def test_versions_of_one_park_form_one_row(spark):
    rows = snapshot(spark, locations=[{"location_key": 1, "active_location_key": 2},
                                      {"location_key": 2, "active_location_key": 2}],
                    revenue=[revenue_row(1, jan(5), 1, potentials=3), revenue_row(2, jan(20), 2, potentials=4)])
    assert list(rows) == [(jan(31), 2)]
    assert rows[(jan(31), 2)]["potentials_total"] == 7.0


def test_month_without_revenue_has_no_row(spark):
    rows = snapshot(spark, revenue=monthly_revenue(months=[1, 3]), memberships=[ticket(1, jan(5))])
    assert (date(2025, 2, 28), 1) not in rows
    assert rows[(date(2025, 3, 31), 1)]["members_active"] == 1.0


def test_missing_measures_are_null_and_net_change_is_zero(spark):
    r = snapshot(spark, revenue=monthly_revenue(months=[1]))[(jan(31), 1)]
    assert r["members_active"] is None and r["new_members_total"] is None and r["churn_total"] is None
    assert r["members_net_change"] == 0.0 and r["new_members_excl_upgrades"] == 0.0


def test_channel_splits(spark):
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), memberships=[
        ticket(1, jan(3), channel="Data Import"), ticket(2, jan(4), channel="Venue Manager"),
        ticket(3, jan(5), channel=None)])[(jan(31), 1)]
    assert (r["new_members_total"], r["new_members_inpark"], r["new_members_online"]) == (3.0, 1.0, 1.0)


def test_termination_on_month_end_is_not_active(spark):
    rows = snapshot(spark, revenue=monthly_revenue(months=[1, 2]), memberships=[
        ticket(1, jan(10), termination_date=jan(31), cancel_reason="Refund", cancel_days=21),
        ticket(2, jan(10), termination_date=date(2025, 2, 1), cancel_reason="Refund", cancel_days=22)])
    assert rows[(jan(31), 1)]["members_active"] == 1.0
    assert rows[(jan(31), 1)]["churn_total"] == 1.0
    assert rows[(date(2025, 2, 28), 1)]["churn_total"] == 1.0


def test_upgrade_without_joins_gives_negative_net(spark):
    r = snapshot(spark, revenue=monthly_revenue(months=[1, 3]), memberships=[
        ticket(1, jan(5), upgrade_date=date(2025, 3, 10), termination_date=date(2025, 3, 10),
               cancel_reason="Upgraded", cancel_days=64)])[(date(2025, 3, 31), 1)]
    assert r["new_members_total"] is None
    assert r["upgrades_total"] == 1.0
    assert r["new_members_excl_upgrades"] == -1.0


def test_null_reason_leaves_churn_but_stays_in_cohort(spark):
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), memberships=[
        ticket(1, jan(5), termination_date=jan(15), cancel_days=10, cancel_reason=None)])[(jan(31), 1)]
    assert r["churn_total"] is None and r["members_active"] is None
    assert r["retention_cohort_size"] == 1.0 and r["churn_first_month"] == 1.0
    assert r["members_net_change"] == 1.0


def test_rows_versus_tickets(spark):
    row = ticket(1, date(2024, 10, 1), termination_date=jan(9), cancel_reason="Lapsed", cancel_days=100)
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), memberships=[row, dict(row)])[(jan(31), 1)]
    assert (r["churn_involuntary"], r["churn_total"]) == (2.0, 1.0)
    assert (r["dur_churn_wtavg_days_sum"], r["dur_churn_wtavg_member_count"]) == (200.0, 1.0)
    assert r["dur_churn_avg_months"] == 3.29


def test_minor_parent_addons(spark):
    births = [date(2007, 12, 31), date(2008, 1, 1), date(2025, 1, 1), None]
    r = snapshot(
        spark, revenue=monthly_revenue(months=[1]),
        products=[{"product_key": 1, "product_name": "Parent Pass"}],
        customers=[{"customer_key": 10 + i, "birth_date": b} for i, b in enumerate(births)],
        memberships=[ticket(i + 1, jan(15), customer_key=10 + i) for i in range(4)])[(jan(31), 1)]
    assert (r["new_members_parent_addons"], r["parent_addons_under18"]) == (4.0, 1.0)


def test_parent_match_spans_name_and_parent_name(spark):
    r = snapshot(spark, revenue=monthly_revenue(months=[1]),
                 products=[{"product_key": 1, "product_name": "Spar", "parent_product_name": "ent bundle"}],
                 memberships=[ticket(1, jan(15))])[(jan(31), 1)]
    assert r["new_members_parent_addons"] == 1.0


def test_survey_scores(spark):
    responses = [
        {"response_key": 1, "survey_key": 1, "location_key": 1, "survey_date": jan(3), "answer_key": 505, "score": "5"},
        {"response_key": 2, "survey_key": 1, "location_key": 1, "survey_date": jan(3), "answer_key": 504, "score": "4"},
        {"response_key": 3, "survey_key": 2, "location_key": 1, "survey_date": jan(3), "answer_key": 599, "score": "99"},
        {"response_key": 4, "survey_key": 3, "location_key": 1, "survey_date": jan(3), "answer_key": 598, "score": None},
    ]
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), survey_responses=responses,
                 surveys=[{"survey_key": k} for k in (1, 2, 3)])[(jan(31), 1)]
    assert r["osat_member_count"] == 1.0
    assert (r["osat_5"], r["osat_4"], r["osat_3"], r["osat_2"], r["osat_1"]) == (1.0, 1.0, 0.0, 0.0, 0.0)


def _socks(spark, tickets, quantities):
    products = [{"product_key": 1}, {"product_key": 2, "product_group": "Socks"}]
    revenue = monthly_revenue(months=[1, 2]) + [
        revenue_row(100 + i, jan(20), booking=7, product=2, qty=q) for i, q in enumerate(quantities)]
    return snapshot(spark, revenue=revenue, products=products, memberships=tickets)


def test_socks_capped_at_tickets(spark):
    rows = _socks(spark, [ticket(1, jan(5), booking_key=7), ticket(2, jan(5), booking_key=7)], [3, 0, -2])
    r = rows[(jan(31), 1)]
    assert (r["socks_w_mbr_capped"], r["socks_w_mbr_capped_inpark"], r["sock_attach_rate_inpark"]) == (2.0, 2.0, 1.0)


def test_inpark_flag_is_per_booking(spark):
    rows = _socks(spark, [ticket(1, jan(5), booking_key=7),
                          ticket(2, jan(5), booking_key=7, channel="Online Sales")], [2])
    r = rows[(jan(31), 1)]
    assert r["socks_w_mbr_capped_inpark"] == 2.0 and r["sock_attach_rate_inpark"] == 2.0


def test_booking_spanning_months_is_credited_in_each(spark):
    rows = _socks(spark, [ticket(1, jan(5), booking_key=7), ticket(2, date(2025, 2, 5), booking_key=7)], [1])
    assert rows[(jan(31), 1)]["socks_w_mbr_capped"] == 1.0
    assert rows[(date(2025, 2, 28), 1)]["socks_w_mbr_capped"] == 1.0


def test_dues_classes(spark):
    revenue = [revenue_row(1, jan(2), label=1, amount="30.00"), revenue_row(2, jan(3), label=2, amount="50.00"),
               revenue_row(3, jan(4), label=2, amount="-20.00"), revenue_row(4, jan(5), label=None, amount="9.00")]
    r = snapshot(spark, revenue=revenue)[(jan(31), 1)]
    assert (r["recurring_dues_collected"], r["new_dues_collected_with_refunds"]) == (30.0, 30.0)


def test_cohort_milestones(spark):
    tickets = [ticket(1, jan(5), termination_date=date(2025, 2, 7), cancel_reason="Lapsed", cancel_days=33),
               ticket(2, jan(5), termination_date=date(2025, 2, 8), cancel_reason="Lapsed", cancel_days=34),
               ticket(3, jan(5), termination_date=date(2025, 2, 9), cancel_reason="Lapsed", cancel_days=None),
               ticket(4, jan(5))]
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), memberships=tickets)[(jan(31), 1)]
    assert r["retention_cohort_size"] == 4.0 and r["churn_first_month"] == 1.0
    assert (r["retention_retained_m1"], r["retention_retained_m2"]) == (2.0, 1.0)


def test_maturity_gate_opens_on_the_day(spark):
    kwargs = dict(revenue=monthly_revenue(months=[1]), memberships=[ticket(1, jan(5))])
    closed = snapshot(spark, as_of=date(2025, 3, 4), **kwargs)[(jan(31), 1)]
    opened = snapshot(spark, as_of=date(2025, 3, 5), **kwargs)[(jan(31), 1)]
    assert closed["retention_retained_m1"] is None and closed["churn_first_month"] is None
    assert closed["retention_cohort_size"] == 1.0
    assert opened["retention_retained_m1"] == 1.0 and opened["churn_first_month"] == 0.0


def test_tenure_is_measured_to_the_next_day(spark):
    r = snapshot(spark, revenue=monthly_revenue(months=[1]),
                 memberships=[ticket(1, jan(2)), ticket(2, jan(3)), ticket(3, jan(31))])[(jan(31), 1)]
    assert (r["active_age_lt1m"], r["active_age_1to3m"]) == (2.0, 1.0)


def test_as_of_hides_unfinished_months(spark):
    kwargs = dict(revenue=monthly_revenue(months=[1]))
    assert (jan(31), 1) not in snapshot(spark, as_of=jan(31), **kwargs)
    assert (jan(31), 1) in snapshot(spark, as_of=date(2025, 2, 1), **kwargs)


def test_reactivation_counts_tickets_once_and_by_exact_label(spark):
    events = [{"event_key": 1, "ticket_key": 5, "location_key": 1, "event_date": jan(3), "event_type_key": 6},
              {"event_key": 2, "ticket_key": 5, "location_key": 1, "event_date": jan(20), "event_type_key": 6},
              {"event_key": 3, "ticket_key": 6, "location_key": 1, "event_date": jan(20), "event_type_key": 10}]
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), membership_events=events)[(jan(31), 1)]
    assert r["members_reactivated"] == 1.0


def test_repeated_dimension_key_multiplies_sums_not_distinct_counts(spark):
    locations = [{"location_key": 1, "active_location_key": 1}, {"location_key": 1, "active_location_key": 1}]
    r = snapshot(spark, locations=locations, revenue=[revenue_row(1, jan(5), potentials=3)],
                 memberships=[ticket(1, jan(6))])[(jan(31), 1)]
    assert r["potentials_total"] == 6.0 and r["new_members_total"] == 1.0


def test_newest_month_first_then_park(spark):
    locations = [{"location_key": k, "active_location_key": k} for k in (1, 2)]
    revenue = monthly_revenue(1, months=[1, 2]) + monthly_revenue(2, months=[1, 2], start_key=10)
    report = MembershipReport(make_tables(spark, locations=locations, revenue=revenue), as_of=LATE)
    keys = [(r["month_end"], r["location_key"]) for r in report.monthly_snapshot().collect()]
    assert keys == [(date(2025, 2, 28), 1), (date(2025, 2, 28), 2), (jan(31), 1), (jan(31), 2)]


def test_trailing_window_starts_on_the_first_of_the_month(spark):
    churned = [ticket(1, date(2023, 6, 1), termination_date=date(2024, 1, 31), cancel_reason="Lapsed", cancel_days=244),
               ticket(2, date(2023, 6, 1), termination_date=date(2024, 2, 1), cancel_reason="Lapsed", cancel_days=245)]
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), memberships=churned)[(jan(31), 1)]
    assert (r["dur_churn_l12m_wtavg_member_count"], r["dur_churn_l12m_wtavg_days_sum"]) == (1.0, 245.0)


def test_exact_half_rounds_away_from_zero(spark):
    days = [95] * 7 + [96]
    tickets = [ticket(i, date(2024, 10, 1), termination_date=jan(9), cancel_reason="Lapsed", cancel_days=d)
               for i, d in enumerate(days)]
    r = snapshot(spark, revenue=monthly_revenue(months=[1]), memberships=tickets)[(jan(31), 1)]
    assert r["dur_churn_wtavg_days_sum"] == 761.0
    assert r["dur_churn_avg_months"] == 3.13


def test_rollup_is_a_ratio_of_sums(spark):
    from pyspark.sql import functions as F

    locations = [{"location_key": k, "active_location_key": k, "region_name": "R", "district_name": "D"}
                 for k in (1, 2)]
    snap = spark.createDataFrame(
        [(jan(31), 1, 100.0, 1.0), (jan(31), 2, 900.0, 3.0)],
        "month_end date, location_key long, dur_churn_wtavg_days_sum double, dur_churn_wtavg_member_count double")
    snap = snap.withColumn("dur_churn_l12m_wtavg_days_sum", F.lit(None).cast("double")).withColumn(
        "dur_churn_l12m_wtavg_member_count", F.lit(None).cast("double"))
    loc = make_tables(spark, locations=locations)["locations"]
    rows = {r["level"]: r for r in weighted_duration_rollup(snap, loc).collect()}
    assert rows["region"]["avg_months"] == 8.21 and rows["district"]["days_sum"] == 1000
    assert rows["region"]["l12m_avg_months"] is None


def test_decimal_dues_stay_exact(spark):
    revenue = [revenue_row(i, jan(2), label=1, amount="0.10") for i in range(1, 11)]
    report = MembershipReport(make_tables(spark, revenue=revenue), as_of=LATE)
    row = report.recurring_dues().collect()[0]
    assert row["recurring_dues_collected"] == Decimal("1.00")


def test_churn_rate_uses_the_previous_month_end(spark):
    # January is on the spine with nobody active at the end of December; February is not on the
    # spine, so March's denominator is read from a month outside it.
    tables = make_tables(spark, revenue=monthly_revenue(months=[1, 3, 4]), memberships=[
        ticket(1, jan(10), termination_date=date(2025, 3, 5), cancel_reason="Refund", cancel_days=54),
        ticket(2, jan(12)),
        ticket(3, jan(12), termination_date=date(2025, 3, 9), upgrade_date=date(2025, 3, 9),
               cancel_reason="Upgraded", cancel_days=56)])
    rows = {r["month_end"]: r for r in MembershipReport(tables, as_of=LATE).monthly_churn_rate().collect()}
    assert rows[jan(31)]["prior_members_active"] == 0 and rows[jan(31)]["churn_rate"] is None
    march = rows[date(2025, 3, 31)]
    assert (march["prior_month_end"], march["prior_members_active"], march["churn_total"]) == (date(2025, 2, 28), 3, 1)
    assert march["churn_rate"] == pytest.approx(1 / 3)
    april = rows[date(2025, 4, 30)]
    assert (april["prior_members_active"], april["churn_total"], april["churn_rate"]) == (1, None, 0.0)


def test_sock_quantity_per_booking_matches_a_row_by_row_sum(spark):
    from collections import Counter

    from memberlens.operators.revenue import addon_quantity_by_booking

    # Made-up rows: product 2 is listed twice as socks, 3 once as socks and once not, 4 never.
    products = [{"product_key": 1}, {"product_key": 2, "product_group": "Socks"},
                {"product_key": 2, "product_group": "Socks"}, {"product_key": 3, "product_group": "Socks"},
                {"product_key": 3}, {"product_key": 4, "product_group": "socks"}]
    lines = [revenue_row(1, jan(3), booking=10, product=2, qty=2), revenue_row(2, jan(4), booking=10, product=3, qty=1),
             revenue_row(3, jan(5), booking=10, product=2, qty=-1), revenue_row(4, jan(6), booking=11, product=4, qty=5),
             revenue_row(5, jan(7), booking=None, product=2, qty=3), revenue_row(6, jan(8), booking=12, product=3, qty=0),
             revenue_row(7, date(2024, 6, 1), location=77, booking=12, product=3, qty=4),
             revenue_row(8, jan(9), booking=13, product=9, qty=2)]
    t = make_tables(spark, products=products, revenue=lines)
    got = {r["booking_key"]: r["sock_qty_raw"]
           for r in addon_quantity_by_booking(t["revenue"], t["products"]).collect()}
    socks = Counter(p["product_key"] for p in products if p.get("product_group") == "Socks")
    want = Counter()
    for line in lines:
        if line["booking_key"] is not None and line["ticket_quantity"] > 0 and socks[line["product_key"]]:
            want[line["booking_key"]] += line["ticket_quantity"] * socks[line["product_key"]]
    assert got == dict(want) == {10: 5, 12: 4}
