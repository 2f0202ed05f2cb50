"""Every query with a plain-SQL statement returns the same rows as that statement run by DuckDB.

The statements use straightforward range joins and distinct counts; the Spark
plans use sweeps, fused aggregates and pre-aggregation, so agreement checks the
scalable forms. The odd tables carry NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import pytest
from compare import diff, duckdb_views
from conftest import AS_OF, data_dir

from memberlens import jobs
from memberlens.reference_sql import available, reference_sql

_CONNECTIONS: dict = {}


def _con(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duckdb_views(data_dir(folder))
    return _CONNECTIONS[folder]


def _run(spark, name: str, folder: str):
    fn = getattr(jobs, name)
    kwargs = {"as_of": AS_OF} if "as_of" in inspect.signature(fn).parameters else {}
    return fn(spark, data_dir(folder), **kwargs)


@pytest.mark.parametrize("name", available())
def test_matches_reference_on_odd_tables(spark, name):
    assert diff(_run(spark, name, "odd"), _con("odd"), reference_sql(name, AS_OF)) is None


@pytest.mark.parametrize("name", ["active_members_all_months", "dues_reconciliation", "event_type_monthly_counts"])
def test_matches_reference_on_smallest_tables(spark, name):
    assert diff(_run(spark, name, "sf0.001"), _con("sf0.001"), reference_sql(name, AS_OF)) is None


def test_every_reference_statement_has_a_job():
    for name in available():
        assert callable(getattr(jobs, name)), name
