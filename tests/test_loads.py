"""The stored report after loads equals the report over all rows, and past states equal reports over what had arrived."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from builder import make_tables, monthly_revenue, ticket
from conftest import AS_OF, data_dir
from pyspark.sql import functions as F

from memberlens.plans import loads
from memberlens.plans.report import MEASURES, MembershipReport
from memberlens.plans.store import ReportStore
from memberlens.sources import Tables

FAR = datetime(2100, 1, 1)


def figures(report) -> dict:
    return {(r["month_end"], r["location_key"]): tuple(r[m] for m in MEASURES) for r in report.collect()}


def differences(old: dict, new: dict) -> dict:
    none = (None,) * len(MEASURES)
    return {(*k, m): (a, b) for k in old.keys() | new.keys() for m, a, b in zip(MEASURES, old.get(k, none), new.get(k, none)) if a != b}


def changes(df) -> dict:
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["odd"])
def test_loads_in_turn_equal_one_full_report(spark, tmp_path, folder):
    tables = Tables(spark, data_dir(folder))
    moments = [datetime(2026, 11, 15), datetime(2027, 1, 3)]
    dates = [date(2026, 12, 2), date.fromisoformat(AS_OF)]
    store = ReportStore(spark, str(tmp_path))
    state = figures(MembershipReport(loads.arrived_before(tables, F.lit(moments[0])), as_of=dates[0]).snapshot_rows())
    for moment, later, as_of in zip(moments, [moments[1], FAR], dates):
        arrived = loads.arrived_before(tables, F.lit(later))
        got = changes(loads.refresh_after_load(store, arrived, moment, as_of))
        new = figures(MembershipReport(arrived, as_of=as_of).snapshot_rows())
        assert got == differences(state, new) and got
        assert figures(store.read()) == new
        state = new
    again = loads.refresh_after_load(store, tables, moments[1], dates[1])  # as after a stop
    assert changes(again) == got and figures(store.read()) == state
    assert loads.refresh_after_load(store, tables, FAR, dates[1]).count() == 0


def test_only_touched_months_are_computed(spark):
    rows = [ticket(1, date(2025, 1, 5)), ticket(2, date(2025, 4, 5), termination_date=date(2025, 5, 5), loaded_at=datetime(2025, 6, 1)),
            ticket(3, date(2023, 1, 5), termination_date=date(2023, 2, 5))]
    tables = make_tables(spark, revenue=monthly_revenue(), memberships=rows)
    months = loads.touched_months(tables, F.lit(datetime(2025, 5, 1)), date(2025, 9, 1))
    assert {r.month_end.month for r in months.collect()} == {4, 5, 6, 7, 8}
    part = loads.bearing_on(tables, months)
    assert {r.record_date.month for r in part["revenue"].collect()} == {4, 5, 6, 7, 8}
    assert {r.ticket_key for r in part["memberships"].collect()} == {1, 2}


@pytest.mark.parametrize("folder", ["odd"])
def test_report_once_all_is_known(spark, folder):
    tables = Tables(spark, data_dir(folder))
    known_on = date(2027, 2, 1)
    assert figures(MembershipReport(loads.tables_as_known(tables, known_on), as_of=known_on).snapshot_rows()) == figures(
        MembershipReport(tables, as_of=known_on).snapshot_rows())


def test_ticket_that_ended_later_was_still_a_member(spark):
    early, late = datetime(2025, 3, 10), datetime(2025, 6, 1)
    rows = [ticket(1, date(2025, 1, 5), termination_date=date(2025, 5, 1), cancel_reason="Lapsed", cancel_days=116, loaded_at=late),
            ticket(2, date(2025, 2, 5), loaded_at=early), ticket(2, date(2025, 2, 5), termination_date=date(2025, 5, 2), loaded_at=late),
            ticket(3, date(2025, 4, 1), loaded_at=late), ticket(4, date(2025, 1, 6), termination_date=date(2025, 1, 20), cancel_reason="Lapsed", loaded_at=late)]
    known = loads.tables_as_known(make_tables(spark, revenue=monthly_revenue(), memberships=rows), date(2025, 3, 31))
    got = sorted((r.ticket_key, r.termination_date, r.cancel_reason) for r in known["memberships"].collect())
    assert got == [(1, None, None), (2, None, None), (4, None, None)]
