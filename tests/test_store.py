"""Stored report table: merges insert, update and delete; reruns change nothing; backfills touch only their months."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F

from memberlens.plans.store import ReportStore, month_backfill, restatement_upsert

SCHEMA = "month_end date, location_key long, members_active double, churn_total double"


def _store(spark) -> ReportStore:
    return ReportStore(spark, tempfile.mkdtemp(prefix="run-store-", dir="/tmp"))


def _rows(df):
    return sorted(tuple(r) for r in df.select("month_end", "location_key", "members_active", "churn_total").collect())


def test_upsert_inserts_updates_and_deletes(spark):
    store = _store(spark)
    first = spark.createDataFrame([(date(2025, 1, 31), 1, 10.0, None), (date(2025, 1, 31), 2, 5.0, 1.0),
                                   (date(2025, 2, 28), 1, 11.0, 2.0)], SCHEMA)
    assert _rows(restatement_upsert(store, first)) == _rows(first)
    second = spark.createDataFrame([(date(2025, 1, 31), 1, 12.0, None), (date(2025, 2, 28), 1, 11.0, 2.0),
                                    (date(2025, 3, 31), 1, 9.0, None)], SCHEMA)
    assert _rows(restatement_upsert(store, second)) == _rows(second)
    last = store.commits().orderBy(F.col("version").desc()).first()
    assert (last["inserted"], last["updated"], last["deleted"]) == (1, 1, 1)


def test_rerun_with_same_inputs_commits_nothing(spark):
    store = _store(spark)
    report = spark.createDataFrame([(date(2025, 1, 31), 1, 10.0, None)], SCHEMA)
    restatement_upsert(store, report)
    version = store.current_version()
    assert _rows(restatement_upsert(store, report)) == _rows(report)
    assert store.current_version() == version


def test_unpublished_version_is_invisible_and_rerun_finishes(spark):
    store = _store(spark)
    old = spark.createDataFrame([(date(2025, 1, 31), 1, 10.0, None)], SCHEMA)
    restatement_upsert(store, old)
    new = spark.createDataFrame([(date(2025, 1, 31), 1, 11.0, None)], SCHEMA)
    store.stage(new)
    assert _rows(store.read()) == _rows(old)
    assert _rows(restatement_upsert(store, new)) == _rows(new)


def test_backfill_replaces_only_months_in_range(spark):
    store = _store(spark)
    stored = spark.createDataFrame([(date(2025, m, 28), 1, float(m), None) for m in (1, 2, 3)], SCHEMA)
    restatement_upsert(store, stored)
    fresh = spark.createDataFrame([(date(2025, m, 28), 1, 100.0 + m, None) for m in (1, 2, 3)]
                                  + [(date(2025, 2, 28), 2, 7.0, None)], SCHEMA)
    out = month_backfill(store, fresh, date(2025, 2, 1), date(2025, 3, 31), months_per_commit=1)
    assert _rows(out) == sorted([(date(2025, 2, 28), 1, 102.0, None), (date(2025, 2, 28), 2, 7.0, None),
                                 (date(2025, 3, 28), 1, 103.0, None)])
    assert _rows(store.read().where("month_end < DATE '2025-02-01'")) == [(date(2025, 1, 28), 1, 1.0, None)]


def test_backfill_resumes_after_a_stop_and_then_takes_in_restated_rows(spark, monkeypatch):
    store = _store(spark)
    months = (1, 2, 3)
    fresh = spark.createDataFrame([(date(2025, m, 28), 1, float(m), None) for m in months], SCHEMA)
    commit, calls = ReportStore.commit, []

    def stopping(self, *args, **kwargs):
        if len(calls) == 1:
            raise RuntimeError("stopped")
        calls.append(1)
        return commit(self, *args, **kwargs)

    backfill = lambda rows: month_backfill(store, rows, date(2025, 1, 1), date(2025, 3, 31), months_per_commit=1)
    monkeypatch.setattr(ReportStore, "commit", stopping)
    try:
        backfill(fresh)
    except RuntimeError:
        pass
    monkeypatch.setattr(ReportStore, "commit", commit)
    assert _rows(store.read()) == [(date(2025, 1, 28), 1, 1.0, None)]
    assert _rows(backfill(fresh)) == _rows(fresh)
    assert store.current_version() == 2  # the month written before the stop was not written again
    restated = spark.createDataFrame([(date(2025, m, 28), 1, 99.0, None) for m in months], SCHEMA)
    assert _rows(backfill(restated)) == _rows(restated)


def test_report_and_quarantine_are_written_and_returned(spark):
    from conftest import AS_OF, data_dir

    from memberlens import jobs

    tables, root = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-report-", dir="/tmp")
    written = jobs.write_monthly_report(spark, tables, root, AS_OF)
    expected = [tuple(r) for r in jobs.monthly_snapshot(spark, tables, AS_OF).collect()]
    assert [tuple(r) for r in written.collect()] == expected
    assert ReportStore(spark, root).read().count() == len(expected)
    assert jobs.ingest_memberships(spark, tables).count() == jobs.memberships_ingest_quarantine(spark, tables).count()
