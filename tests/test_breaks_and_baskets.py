"""Breaks in dues and products bought together, against plain searches."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from math import log, prod

import numpy as np
import pytest
from builder import make_tables, revenue_row
from conftest import AS_OF, data_dir
from test_plain_counts import Plain

from memberlens import jobs
from memberlens.operators.breaks import level_breaks
from memberlens.plans.report import MembershipReport


def least_total(values: np.ndarray) -> tuple[int, ...]:
    """The best breaks of all that leave runs of three values or more."""
    n, cost = len(values), 3 * np.mean(np.diff(values) ** 2) / 2 * log(len(values))
    tried = []
    for cuts in range(n // 3):
        for at in combinations(range(3, n - 2), cuts):
            edges = [0, *at, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                tried.append((round(sum(((values[a:b] - values[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + cuts * cost, 9), cuts, at))
    return min(tried)[2]


def test_breaks_equal_a_search_of_all(spark):
    rng = np.random.default_rng(5)
    for n in (12, 13, 15, 17):
        for _ in range(5):
            values = rng.normal(0, 0.1, n) + np.repeat(rng.choice([0, 0.5, 1], 6), 3)[:n]
            assert level_breaks(values) == least_total(values)
    assert level_breaks(np.full(20, 0.3)) == ()


def test_a_planted_break_is_found_and_the_season_is_not(spark):
    """Two parks share a yearly swing; from July 2024 on, the second takes half as much."""
    places = [{"location_key": k, "active_location_key": k} for k in (1, 2)]
    lines = []
    for i in range(24):
        day, swing = date(2024 + i // 12, i % 12 + 1, 9), 1000 + 400 * (i % 12)
        lines += [revenue_row(i * 2, day, 1, label=1, amount=f"{swing + i % 3}.00"), revenue_row(i * 2 + 1, day, 2, label=2, amount=f"{swing if i < 6 else swing // 2}.00")]
    rows = MembershipReport(make_tables(spark, locations=places, revenue=lines), as_of=date(2026, 1, 1)).park_dues_breaks().collect()
    assert {(r.location_key, r.month_end) for r in rows} == {(1, date(2024, 7, 31)), (2, date(2024, 7, 31))}
    assert {r.location_key: r.change for r in rows} == {1: pytest.approx(1, abs=0.01), 2: pytest.approx(-0.5, abs=0.01)}
    assert MembershipReport(make_tables(spark), as_of=date(2026, 1, 1)).park_dues_breaks().count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_baskets_equal_a_plain_count(spark, name):
    counted = Plain(data_dir(name))
    passes = {r["product_key"] for r in counted.tables("products") if r["product_group"] == "Membership"}
    first, sold = {}, defaultdict(set)
    for r in counted.revenue:
        if r["booking_key"] is not None and r["record_date"]:
            first[r["booking_key"]] = min(r["record_date"], first.get(r["booking_key"], date.max))
    for r in counted.revenue:
        if r["booking_key"] is not None and r["record_date"] == first.get(r["booking_key"]) and r["record_date"] and r["ticket_quantity"] > 0 and r["product_key"] != -1:
            sold[r["booking_key"]].add(r["product_key"])
    sales = [sorted(s) for s in sold.values() if s & passes]
    counts = Counter(c for s in sales for size in range(1, len(s) + 1) for c in combinations(s, size))
    share = {c: k / len(sales) for c, k in counts.items()}
    want = {c: (k, share[c], share[c] / prod(share[i,] for i in c)) for c, k in counts.items() if len(c) > 1 and k >= 2 and share[c] >= 0.001}
    rows = jobs.membership_baskets(spark, data_dir(name)).collect()
    got = {tuple(r.products): tuple(r)[1:] for r in rows}
    assert got.keys() == want.keys() and len(rows) == len(want)
    for products, figures in want.items():
        assert got[products] == pytest.approx(figures), products


def test_no_sales_give_no_baskets(spark):
    assert MembershipReport(make_tables(spark)).membership_baskets().count() == 0


def test_dues_breaks_over_the_tables(spark):
    rows = jobs.park_dues_breaks(spark, data_dir("sf0.01"), AS_OF).collect()
    assert len({(r.location_key, r.month_end) for r in rows}) == len(rows)
    assert all(r.change == pytest.approx(r.level_after / r.level_before - 1) for r in rows)
