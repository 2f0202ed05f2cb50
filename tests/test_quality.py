"""Input checks: schema rejection, the quarantine split and the written ingest tables."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from builder import make_tables, ticket
from conftest import data_dir

from memberlens import jobs
from memberlens.operators.quality import quarantine_memberships
from memberlens.sources import SchemaMismatch, conform


def test_missing_or_mistyped_column_is_rejected_before_running(spark):
    df = spark.createDataFrame([(1, "x")], "payment_label_key string, transaction_location string")
    with pytest.raises(SchemaMismatch, match="payment_label_key"):
        conform(df, "payment_labels")
    with pytest.raises(SchemaMismatch, match="missing column transaction_location"):
        conform(spark.createDataFrame([(1,)], "payment_label_key long"), "payment_labels")


def test_narrower_integers_are_accepted_and_widened(spark):
    df = conform(spark.createDataFrame([(1, "x")], "payment_label_key int, transaction_location string"),
                 "payment_labels")
    assert dict(df.dtypes)["payment_label_key"] == "bigint"


def test_quarantine_reasons_and_exact_split(spark):
    from datetime import date

    rows = [ticket(None, date(2025, 1, 1)), ticket(2, date(2025, 1, 1), location=9999),
            ticket(3, date(2025, 1, 5), termination_date=date(2025, 1, 2)), ticket(4, date(2025, 1, 5)),
            ticket(4, date(2025, 1, 5))]
    t = make_tables(spark, memberships=rows)
    accepted, quarantined = quarantine_memberships(t["memberships"], t["locations"])
    reasons = {r["ticket_key"]: r["reject_reason"] for r in quarantined.collect()}
    assert reasons == {None: "null_ticket", 2: "unknown_location", 3: "ends_before_join"}
    both = Counter(tuple(r) for r in accepted.collect()) + Counter(tuple(r)[:-1] for r in quarantined.collect())
    assert both == Counter(tuple(r) for r in t["memberships"].collect())


def test_ingest_writes_accepted_and_quarantined_tables(spark):
    out = tempfile.mkdtemp(prefix="run-ingest-", dir="/tmp")
    jobs.ingest_memberships(spark, data_dir("odd"), f"{out}/accepted", f"{out}/quarantine")
    total = jobs.report(spark, data_dir("odd")).tables["memberships"].count()
    assert spark.read.parquet(f"{out}/accepted").count() + spark.read.parquet(f"{out}/quarantine").count() == total


def test_quality_checks_have_a_fixed_row_set(spark):
    rows = jobs.input_quality_checks(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 12 * 3 + 15
    assert len({(r[0], r[1], r[2]) for r in rows}) == len(rows)


def test_quality_checks_count_null_and_repeated_keys_and_repeated_rows(spark):
    from memberlens.operators.quality import _table_checks

    df = spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "a1:b", ""), (2, "a", "1:b"), (3, "x", "y"), (None, "x", "y"),
         (None, "x", "y")], "k long, a string, b string")
    found = {r["check_name"]: (r["column_name"], r["failing_rows"], r["total_rows"]) for r in _table_checks("t", df).collect()}
    assert found == {"null_key": ("k", 2, 8), "repeated_key": ("k", 5, 8), "repeated_row": ("*", 2, 8)}


def test_validate_reports_every_mismatched_table(spark):
    from memberlens.sources import Tables
    from memberlens.sources.schemas import SCHEMAS

    base = tempfile.mkdtemp(prefix="run-validate-", dir="/tmp")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{base}/{name}.parquet")
    # Overwrite two tables with a key stored as text, a mismatch the check must name.
    spark.createDataFrame([("1", "x")], "payment_label_key string, transaction_location string") \
        .write.mode("overwrite").parquet(f"{base}/payment_labels.parquet")
    spark.createDataFrame([("1", "x")], "event_type_key string, event_type string") \
        .write.mode("overwrite").parquet(f"{base}/event_types.parquet")
    with pytest.raises(SchemaMismatch) as err:
        Tables(spark, base).validate()
    assert "payment_labels" in str(err.value) and "event_types" in str(err.value)
    good = Tables(spark, base).validate(["memberships", "revenue"])
    assert good["memberships"].count() == 0
