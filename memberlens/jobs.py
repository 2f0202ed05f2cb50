"""Runnable queries: each takes a SparkSession and the folder holding the input tables.

The folder holds one Parquet dataset per table, named `<table>.parquet`. Every
function reads the tables it needs with their declared schemas and returns a
lazy DataFrame. `as_of` defaults to today's date.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.plans.report import MembershipReport
from memberlens.sources import Tables


def report(spark: SparkSession, tables_dir: str, as_of=None,
           config: ReportConfig = DEFAULT_CONFIG) -> MembershipReport:
    return MembershipReport(Tables(spark, tables_dir), config, as_of)


def monthly_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The wide monthly report; all twelve tables are checked against their schemas first."""
    r = report(spark, tables_dir, as_of)
    r.tables.validate()
    return r.monthly_snapshot()


def location_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).location_key_map()


def remap_to_current_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).remap_to_current_location()


def month_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).month_bucket()


def potentials_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).potentials_by_channel()


def closed_months(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).closed_months()


def active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).active_members()


def active_members_all_months(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).active_members_all_months()


def active_tenure_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).active_tenure_buckets()


def new_members_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).new_members_by_channel()


def upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).upgrades()


def reactivations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).reactivations()


def event_type_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).event_type_monthly_counts()


def parent_addons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).parent_addons()


def satisfaction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).satisfaction_distribution()


def booking_addon_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).booking_addon_bridge()


def capped_addon_attachment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).capped_addon_attachment()


def addon_attach_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).addon_attach_rate()


def addon_attachment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).addon_attachment_report()


def recurring_dues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).recurring_dues()


def new_dues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).new_dues()


def dues_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).dues_summary()


def dues_by_payment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).dues_by_payment_label()


def dues_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).dues_reconciliation()


def churn_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).churn_by_reason()


def churn_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).churn_duration()


def churn_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).churn_summary()


def churn_by_cancel_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).churn_by_cancel_reason()


def trailing_churn_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).trailing_churn_duration()


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).cohort_retention()


def maturity_gate(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).maturity_gate()


def cohort_retention_matrix(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).cohort_retention_matrix()


def net_member_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).net_member_change()


def member_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).member_flows()


def member_flow_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).member_flow_reconciliation()


def spine_gap_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).spine_gap_report()


def snapshot_long_format(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).snapshot_long_format()


def snapshot_property_checks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).snapshot_property_checks()


def weighted_duration_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).weighted_duration_rollup()


def region_monthly_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).region_monthly_rollup()


def active_members_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).active_members_forecast()


def duplicate_ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).duplicate_ticket_report()


def orphan_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).orphan_key_report()


def late_row_report(spark: SparkSession, tables_dir: str, grace_days: int = 0) -> DataFrame:
    return report(spark, tables_dir).late_row_report(grace_days)


def input_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).input_quality_checks()


def memberships_ingest_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantined membership rows with their reject reason (see `ingest_memberships` to write both)."""
    return report(spark, tables_dir).memberships_ingest_quarantine()


def approx_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).approx_active_members()


def approx_new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).approx_new_members()


def approx_trailing_churned_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).approx_trailing_churned_tickets()


def approx_cancel_days_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).approx_cancel_days_quantiles()


def upgrade_chain_tenure(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).upgrade_chain_tenure()


# ---- jobs that write tables ---------------------------------------------------------------------

def write_monthly_report(spark: SparkSession, tables_dir: str, store_root: str | None = None, as_of=None) -> DataFrame:
    """Write the monthly report to a stored table and return what it then holds, newest month first.

    The previous result is replaced once the new one is complete, so a failed
    run leaves it in place. Without a store_root the table gets a new folder
    under `spark.checkpoint.dir`.
    """
    from memberlens.plans.store import ReportStore, new_store_root

    rows = monthly_snapshot(spark, tables_dir, as_of)
    store = ReportStore(spark, store_root or new_store_root(spark, "monthly-report"))
    store.commit(rows, run_id="monthly report")
    return store.read(rows.schema).select(rows.columns).orderBy(F.desc("month_end"), "location_key")


def ingest_memberships(spark: SparkSession, tables_dir: str, accepted_path: str | None = None,
                       quarantine_path: str | None = None) -> DataFrame:
    """Load memberships by their declared schema, write accepted and quarantined rows apart, and return the latter.

    A missing or mistyped column fails the run before anything is written.
    Without paths, both tables get a new folder under `spark.checkpoint.dir`.
    """
    from memberlens.operators.quality import quarantine_memberships
    from memberlens.plans.store import new_store_root

    t = Tables(spark, tables_dir)
    accepted, quarantined = quarantine_memberships(t["memberships"], t["locations"])
    root = None if accepted_path and quarantine_path else new_store_root(spark, "memberships")
    quarantine_path = quarantine_path or f"{root}/quarantine"
    accepted.write.mode("overwrite").parquet(accepted_path or f"{root}/accepted")
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(quarantined.schema).parquet(quarantine_path)


def refresh_stored_report(spark: SparkSession, tables_dir: str, store_root: str, as_of=None) -> DataFrame:
    """Merge the current report into the stored report table; returns the stored table after the run."""
    from memberlens.plans.store import ReportStore, restatement_upsert

    return restatement_upsert(ReportStore(spark, store_root), monthly_snapshot(spark, tables_dir, as_of))


def backfill_stored_report(spark: SparkSession, tables_dir: str, store_root: str, from_month, to_month,
                           as_of=None) -> DataFrame:
    """Recompute the report for months in [from_month, to_month] and overwrite only those stored months."""
    from memberlens.plans.store import ReportStore, month_backfill

    return month_backfill(ReportStore(spark, store_root), monthly_snapshot(spark, tables_dir, as_of),
                          from_month, to_month, as_of)


def dues_per_active_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(spark, tables_dir).dues_per_active_member()


def monthly_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churned tickets per spine month over the tickets active at the previous month end."""
    return report(spark, tables_dir).monthly_churn_rate()


def like_for_like_dues(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).like_for_like_dues()


def cohort_lifetime_dues(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).cohort_lifetime_dues()


def payment_failure_outcomes(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).payment_failure_outcomes()


def churn_risk_scores(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return report(spark, tables_dir, as_of).churn_risk_scores()


def park_dues_breaks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Months in which a park's dues moved to a new level against the rest of the chain."""
    return report(spark, tables_dir, as_of).park_dues_breaks()


def dues_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Membership dues of the next twelve months per park, with districts, regions and the chain as their sums."""
    return report(spark, tables_dir, as_of).dues_forecast()


def billing_gaps(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Memberships in force that no recurring charge reached for longer than a billing cycle."""
    return report(spark, tables_dir, as_of).billing_gaps()


def membership_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.001) -> DataFrame:
    """Products bought together when a membership is sold, with support and lift."""
    return report(spark, tables_dir).membership_baskets(min_support)


def churn_paths(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Frequent sequences of pass events and how often members on each of them leave."""
    return report(spark, tables_dir).churn_paths(min_share)


# ---- people ---------------------------------------------------------------------------------------

def distinct_members_rollup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Distinct active tickets and customers by region, district and chain at each finished month's end."""
    return report(spark, tables_dir, as_of).distinct_members_rollup()


def survival_curves(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """How long memberships last, with members still active taken into account."""
    return report(spark, tables_dir, as_of).survival_curves()


def new_member_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New members per park and month, split into first-time, returning, additional and upgraded ones."""
    return report(spark, tables_dir).new_member_origins()


def member_households(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Customers grouped by who holds and who buys passes, with each household's size and tickets."""
    return report(spark, tables_dir, as_of).member_households()


def dues_by_tenure(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Membership dues by how long the paying member had belonged, with those paid after the end apart."""
    return report(spark, tables_dir, as_of).dues_by_tenure()


# ---- the report as loads change it ------------------------------------------------------------------

def snapshot_as_known(spark: SparkSession, tables_dir: str, known_on: date | None = None) -> DataFrame:
    """The monthly report as it stood at the end of a past day, by default a year ago."""
    from memberlens.plans.loads import tables_as_known

    known_on = known_on or spark.sql("SELECT cast(current_date() - INTERVAL 1 YEAR AS date)").first()[0]
    return MembershipReport(tables_as_known(Tables(spark, tables_dir), known_on), as_of=known_on).monthly_snapshot()


def snapshot_incremental_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None, as_of=None,
                                 loaded_since: datetime | None = None) -> DataFrame:
    """Bring the stored report up to date after a load, by default that of the latest day, and list every changed figure."""
    from memberlens.plans.loads import latest_load, refresh_after_load
    from memberlens.plans.store import ReportStore, new_store_root

    tables = Tables(spark, tables_dir)
    store = ReportStore(spark, store_root or new_store_root(spark, "refreshed-report"))
    return refresh_after_load(store, tables, loaded_since or latest_load(tables) or datetime(1970, 1, 1), as_of)
