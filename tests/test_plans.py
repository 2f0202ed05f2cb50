"""Plan shape: no Cartesian products or Python evaluation, and scans read only the columns they need."""

from __future__ import annotations

import re

import pytest
from conftest import AS_OF, data_dir

from memberlens import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

QUERIES = ["monthly_snapshot", "active_members", "active_tenure_buckets", "trailing_churn_duration",
           "cohort_retention", "capped_addon_attachment", "satisfaction_distribution", "dues_summary",
           "member_flows", "spine_gap_report", "input_quality_checks"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_cartesian_or_python_operators(spark, name):
    fn = getattr(jobs, name)
    kwargs = {"as_of": AS_OF} if "as_of" in fn.__code__.co_varnames else {}
    plan = _plan(fn(spark, data_dir("sf0.001"), **kwargs))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_revenue_scan_is_pruned_and_snapshot_reads_no_unused_columns(spark):
    plan = _plan(jobs.monthly_snapshot(spark, data_dir("sf0.001"), as_of=AS_OF))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, "no parquet scans found"
    for s in schemas:
        for unused in ("gross_amount", "notes", "comment", "booking_reference", "status_last", "postal_code"):
            assert unused not in s


def test_snapshot_reads_no_revenue_of_unfinished_months(spark):
    plan = _plan(jobs.monthly_snapshot(spark, data_dir("sf0.001"), as_of="2025-03-10"))
    assert "LessThan(record_date,2025-03-01)" in plan


@pytest.mark.parametrize("name", ["dues_summary", "active_members"])
def test_dues_and_spine_shuffle_no_bookings(spark, name):
    exchanges = [x for x in _plan(getattr(jobs, name)(spark, data_dir("sf0.001"))).split("\n") if "Exchange" in x]
    assert exchanges and not any("booking_key" in x for x in exchanges)


def test_single_measures_read_only_their_rows(spark):
    assert "EqualTo(cancel_reason,Upgraded)" in _plan(jobs.upgrades(spark, data_dir("sf0.001")))
    plan = _plan(jobs.active_members(spark, data_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet [^\n]*ticket_key", plan)) == 1
