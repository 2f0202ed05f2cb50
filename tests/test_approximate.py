"""Approximate measures stay within 5% of the exact ones, on the same keys, and quantiles are true ranks."""

from __future__ import annotations

import pytest
from conftest import AS_OF, data_dir

from memberlens import jobs
from memberlens.operators.approximate import _blocks


@pytest.fixture(scope="module")
def report(spark):
    return jobs.report(spark, data_dir("odd"), as_of=AS_OF)


def _within(approx: float, exact: int) -> bool:
    return approx >= 0 and abs(approx - exact) <= 0.05 * exact


def test_active_members(report):
    exact = {(r[0], r[1]): r[2] for r in report.active_members().collect()}
    approx = {(r[0], r[1]): r[2] for r in report.approx_active_members().collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_blocks_cover_each_month_once(spark):
    ranges = [(0, 1), (5, 6), (3, 17), (24300, 24301), (24299, 24377), (24301, 32768), (7, 7)]
    df = spark.createDataFrame(ranges, "start int, end int").select("start", "end", _blocks("start", "end").alias("b"))
    for r in df.collect():
        months = [m for x in r["b"] for m in range(x["block"] << x["level"], (x["block"] + 1) << x["level"])]
        assert sorted(months) == list(range(r["start"], r["end"]))


def test_new_members(report):
    exact = {(r[0], r[1]): r[2:] for r in report.new_members_by_channel().collect()}
    approx = {(r[0], r[1]): r[2:] for r in report.approx_new_members().collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert all(_within(a, x) for a, x in zip(approx[k], e)), k


def test_trailing_churned_tickets(report):
    exact = {(r["location_key"], r["month_end"]): r["dur_churn_l12m_wtavg_member_count"]
             for r in report.trailing_churn_duration().collect()}
    approx = {(r[0], r[1]): r[2] for r in report.approx_trailing_churned_tickets().collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_cancel_day_quantiles_are_values_of_the_group_at_their_rank(report):
    from pyspark.sql import functions as F

    m = report.memberships
    churn = m.where(F.col("termination_date").isNotNull() & F.col("cancel_reason").isNotNull()
                    & (F.col("cancel_reason") != "Upgraded") & F.col("cancel_days").isNotNull())
    groups = {}
    for r in churn.select("location_key", F.last_day("termination_date").alias("m"), "cancel_days").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    rows = report.approx_cancel_days_quantiles().collect()
    assert {(r[0], r[1]) for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[(r[0], r[1])])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["cancel_days_p50"]), (0.9, r["cancel_days_p90"])):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below < q * n + 0.01 * n + 1 and at_most >= q * n - 0.01 * n
