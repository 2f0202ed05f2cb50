"""Streaming jobs reach the batch result over files arriving in two waves with a restart between."""

from __future__ import annotations

import tempfile
from datetime import date

from builder import make_tables, revenue_row, ticket

from memberlens.plans.report import MembershipReport
from memberlens.plans.store import ReportStore
from memberlens.sources import SCHEMAS
from memberlens.streaming import jobs as S


def _arrive_and_run(spark, table, waves, build, result=None, output_mode="complete", merge_key=None,
                    partition_by="month_end"):
    root = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    store = ReportStore(spark, f"{root}/result", partition_by=partition_by)
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(f"{root}/in/wave{i}")
        stream = S.read_fact_stream(spark, f"{root}/in/*", table, max_files_per_trigger=1)
        S.run_to_store(build(stream), store, f"{root}/ckpt", f"test_{table}_{i}", result, output_mode,
                       merge_key).awaitTermination()
    return store.read()


def _revenue(rows):
    cols = [f.name for f in SCHEMAS["revenue"].fields]
    return [tuple(r.get(c) for c in cols) for r in rows]


def test_late_revenue_revises_an_emitted_month(spark):
    tables = make_tables(spark, bookings=[{"booking_key": 7, "booking_channel": "Online Sales"}])
    first = [revenue_row(1, date(2025, 1, 5), potentials=2, booking=7), revenue_row(2, date(2025, 2, 5), potentials=1)]
    late = [revenue_row(3, date(2025, 1, 20), potentials=5), revenue_row(1, date(2025, 1, 5), potentials=2, booking=7)]
    out = _arrive_and_run(spark, "revenue", [_revenue(first), _revenue(late)],
                          lambda s: S.potentials_stream(s, tables["locations"], tables["bookings"]))
    got = {(r["month_end"], r["location_key"]): (r["potentials_total"], r["potentials_inpark"], r["potentials_online"])
           for r in out.collect()}
    batch_tables = make_tables(spark, bookings=[{"booking_key": 7, "booking_channel": "Online Sales"}],
                               revenue=first + late)
    want = {(r["month_end"], r["location_key"]): (r["potentials_total"], r["potentials_inpark"], r["potentials_online"])
            for r in MembershipReport(batch_tables).potentials_by_channel().collect()}
    assert got == want == {(date(2025, 1, 31), 1): (9, 0, 4), (date(2025, 2, 28), 1): (1, 0, 0)}


def test_repeated_ticket_in_a_later_wave_does_not_raise_new_members(spark):
    tables = make_tables(spark)
    cols = [f.name for f in SCHEMAS["memberships"].fields]
    base = {"product_key": 1, "customer_key": -1, "status_last": "x", "checkin_count": 0}

    def row(key, channel):
        r = {**base, **ticket(key, date(2025, 1, 5), channel=channel)}
        return tuple(r.get(c) for c in cols)

    out = _arrive_and_run(spark, "memberships", [[row(1, "In Store"), row(2, None)], [row(1, "In Store"),
                                                                                    row(1, "Online Sales")]],
                          lambda s: S.new_members_stream(s, tables["locations"]))
    r = out.collect()[0]
    assert (r["new_members_total"], r["new_members_inpark"], r["new_members_online"]) == (2, 1, 1)
