"""Paths to churn against a plain search over all sequences, and by hand."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from builder import make_tables, ticket
from conftest import data_dir
from test_plain_counts import Plain

from memberlens import jobs
from memberlens.plans.report import MembershipReport


def paths_of(days: list[set[str]]) -> set[tuple[str, ...]]:
    """All paths through the days, one event of a day at most."""
    found = {()}
    for types in days:
        found |= {(*path, t) for path in found for t in types}
    return found - {()}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_paths_equal_a_plain_search(spark, name):
    counted = Plain(data_dir(name))
    labels = {r["event_type_key"]: r["event_type"] for r in counted.tables("event_types")}
    ended, left = {}, set()
    for r in counted.members:
        if r["termination_date"]:
            ended[r["ticket_key"]] = min(r["termination_date"], ended.get(r["ticket_key"], date.max))
            if r["cancel_reason"] not in (None, "Upgraded"):
                left.add(r["ticket_key"])
    histories = defaultdict(lambda: defaultdict(set))
    for r in counted.scoped("membership_events"):
        label = labels.get(r["event_type_key"])
        if label not in (None, "Cancelled", "Terminated", "Upgraded") and r["event_date"] < ended.get(r["ticket_key"], date.max):
            histories[r["ticket_key"]][r["event_date"]].add(label)
    followers = defaultdict(set)
    for key, days in histories.items():
        for path in paths_of([days[d] for d in sorted(days)]):
            followers[path].add(key)
    base = len(left & histories.keys()) / len(histories)
    want = {p: (len(k), len(k & left), len(k & left) / len(k), len(k & left) / len(k) / base) for p, k in followers.items() if len(k) / len(histories) >= 0.01}
    rows = jobs.churn_paths(spark, data_dir(name)).collect()
    got = {tuple(r.path): tuple(r)[1:] for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    for path, figures in want.items():
        assert got[path] == pytest.approx(figures), path


def test_paths_by_hand(spark):
    """Ticket 1 fails twice and leaves; 2 pauses and fails on one day and stays; events from the end on don't count."""
    types = [{"event_type_key": k, "event_type": t} for k, t in enumerate(["Fail", "Pause", "Cancelled"])]
    event = lambda key, t, day, kind: {"event_key": key, "ticket_key": t, "location_key": 1, "event_date": date(2025, 1, day), "event_type_key": kind}
    events = [event(1, 1, 2, 0), event(2, 1, 5, 0), event(3, 1, 9, 2), event(4, 1, 9, 1), event(5, 2, 3, 0), event(6, 2, 3, 1)]
    members = [ticket(1, date(2025, 1, 1), termination_date=date(2025, 1, 9), cancel_reason="Lapsed"), ticket(2, date(2025, 1, 1))]
    tables = make_tables(spark, event_types=types, membership_events=events, memberships=members)
    assert sorted(map(tuple, MembershipReport(tables).churn_paths(0.5).collect())) == [
        (["Fail"], 2, 1, 0.5, 1.0), (["Fail", "Fail"], 1, 1, 1.0, 2.0), (["Pause"], 1, 0, 0.0, 0.0)]
    assert [tuple(r)[:2] for r in MembershipReport(tables).churn_paths(1.0).collect()] == [(["Fail"], 2)]
    assert MembershipReport(make_tables(spark)).churn_paths().count() == 0
