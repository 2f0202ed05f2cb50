"""The monthly membership report and the queries derived from its parts.

`MembershipReport` wires the operators together over one set of input tables.
Shared intermediates (the location key map, the re-keyed facts, the revenue
pre-aggregate, the fused flow aggregate, the coverage sweep) are built once per
report object, so the wide snapshot reads each fact with one plan per family
of measures instead of one per measure, and Spark can reuse identical
exchanges between them.

Every method returns a lazy DataFrame; nothing runs until the caller acts.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import month_end_of_index, month_index, rounded_months
from memberlens.operators import addons, baskets, billing, breaks, events, households, intervals, lifecycle, origins, outlook, paths, people, revenue, surveys, tenure_dues
from memberlens.operators.lifecycle import as_of_column
from memberlens.operators.locations import location_key_map, remap_to_current_location, revenue_month_labels
from memberlens.sources import Tables

KEY = ["location_key", "month_end"]

MEASURES: tuple[str, ...] = (
    "members_active", "potentials_total", "potentials_inpark", "potentials_online",
    "new_members_total", "new_members_inpark", "new_members_online", "upgrades_total",
    "new_members_excl_upgrades", "new_members_parent_addons", "parent_addons_under18",
    "members_reactivated", "churn_voluntary", "churn_involuntary", "churn_total",
    "churn_first_month", "members_net_change", "osat_member_count", "osat_5", "osat_4",
    "osat_3", "osat_2", "osat_1", "socks_w_mbr_capped", "socks_w_mbr_capped_inpark",
    "sock_attach_rate_inpark", "recurring_dues_collected", "new_dues_collected_with_refunds",
    "dur_churn_avg_months", "dur_churn_wtavg_days_sum", "dur_churn_wtavg_member_count",
    "dur_churn_l12m_avg_months", "dur_churn_l12m_wtavg_days_sum", "dur_churn_l12m_wtavg_member_count",
    "retention_cohort_size", "retention_retained_m1", "retention_retained_m2", "retention_retained_m3",
    "retention_retained_m4", "retention_retained_m5", "retention_retained_m6", "retention_retained_m9",
    "retention_retained_m12_plus", "active_age_lt1m", "active_age_1to3m", "active_age_3to6m",
    "active_age_6to9m", "active_age_9to12m", "active_age_12m_plus",
)


class MembershipReport:
    """All report queries over one set of input tables, configuration and report date.

    `as_of` (a date, ISO string or None for today) only hides unfinished months
    and unmatured retention cells; it never rewinds the inputs.
    """

    def __init__(self, tables: Tables, config: ReportConfig = DEFAULT_CONFIG, as_of=None):
        self.tables = tables
        self.config = config
        self.as_of = as_of

    # ---- shared intermediates -------------------------------------------------------------
    @cached_property
    def key_map(self) -> DataFrame:
        return location_key_map(self.tables["locations"], self.config)

    @cached_property
    def memberships(self) -> DataFrame:
        return remap_to_current_location(self.tables["memberships"], self.key_map)

    @cached_property
    def events(self) -> DataFrame:
        return remap_to_current_location(self.tables["membership_events"], self.key_map)

    @cached_property
    def responses(self) -> DataFrame:
        return remap_to_current_location(self.tables["survey_responses"], self.key_map)

    @cached_property
    def revenue_measures(self) -> revenue.RevenueMeasures:
        t = self.tables
        return revenue.RevenueMeasures(t["revenue"], self.key_map, t["bookings"], t["payment_labels"],
                                       t["products"], self.config)

    @cached_property
    def flows(self) -> lifecycle.MembershipFlows:
        return lifecycle.MembershipFlows(self.memberships, self.config)

    @cached_property
    def _potentials(self) -> DataFrame:
        return self.revenue_measures.potentials()

    @cached_property
    def _spine(self) -> DataFrame:
        return self.revenue_measures.spine()

    @cached_property
    def _dues(self) -> DataFrame:
        return self.revenue_measures.dues()

    @cached_property
    def _bridge(self) -> DataFrame:
        return addons.booking_addon_bridge_from(
            self.memberships, self.revenue_measures.addon_quantity_by_booking(), self.config)

    @cached_property
    def _capped(self) -> DataFrame:
        return addons.capped_addon_attachment_from(self.memberships, self._bridge)

    # ---- dimensions and labels -----------------------------------------------------------
    def location_key_map(self) -> DataFrame:
        return self.key_map

    def remap_to_current_location(self) -> DataFrame:
        return self.memberships

    def month_bucket(self) -> DataFrame:
        return revenue_month_labels(self.tables["revenue"])

    # ---- revenue ---------------------------------------------------------------------------
    def potentials_by_channel(self) -> DataFrame:
        return self._potentials

    def spine(self) -> DataFrame:
        return self._spine

    def closed_months(self) -> DataFrame:
        return self._spine.where(F.col("month_end") < as_of_column(self.as_of))

    def recurring_dues(self) -> DataFrame:
        return revenue.recurring_dues_from(self._dues)

    def new_dues(self) -> DataFrame:
        return revenue.new_dues_from(self._dues)

    def dues_summary(self) -> DataFrame:
        return revenue.dues_summary_from(self._dues)

    def dues_reconciliation(self) -> DataFrame:
        t = self.tables
        return revenue.dues_reconciliation(t["revenue"], self.key_map, t["payment_labels"], self.config)

    def dues_by_payment_label(self) -> DataFrame:
        t = self.tables
        return revenue.dues_by_payment_label(t["revenue"], self.key_map, t["payment_labels"], self.config)

    # ---- member flows ----------------------------------------------------------------------
    def new_members_by_channel(self) -> DataFrame:
        return self.flows.new_members()

    def upgrades(self) -> DataFrame:
        return self.flows.upgrades()

    def churn_by_reason(self) -> DataFrame:
        return self.flows.churn()

    def churn_duration(self) -> DataFrame:
        return self.flows.churn_duration()

    def churn_summary(self) -> DataFrame:
        return self.flows.churn_summary()

    def churn_by_cancel_reason(self) -> DataFrame:
        return lifecycle.churn_by_cancel_reason(self.memberships, self.config)

    def cohort_retention(self) -> DataFrame:
        return self.flows.cohorts()

    def maturity_gate(self) -> DataFrame:
        return lifecycle.maturity_gate_from(self.flows.cohorts(), self.as_of, self.config)

    def cohort_retention_matrix(self) -> DataFrame:
        return lifecycle.cohort_retention_matrix_from(self.flows.cohorts(), self.as_of, self.config)

    def net_member_change(self) -> DataFrame:
        """New members net of upgrades, and net of upgrades and churn, on every spine row; never NULL."""
        return self._net_flows(self._spine.join(self.flows.measures, KEY, "left")).select(
            *KEY, "new_members_excl_upgrades", "members_net_change")

    @staticmethod
    def _net_flows(flows: DataFrame) -> DataFrame:
        n, u, c = (F.coalesce(x, F.lit(0)) for x in ("new_members_total", "upgrades_total", "churn_total"))
        return flows.withColumns({"new_members_excl_upgrades": (n - u).cast("long"), "members_net_change": (n - u - c).cast("long")})

    def reactivations(self) -> DataFrame:
        return events.reactivations_from(self.events, self.tables["event_types"], self.config)

    def event_type_monthly_counts(self) -> DataFrame:
        return events.event_type_monthly_counts_from(self.events, self.tables["event_types"])

    def member_flows(self) -> DataFrame:
        m = self.flows.measures
        flows = m.select(
            *KEY,
            F.when(F.col("join_rows") > 0, F.col("new_members_total")).alias("new_members_total"),
            F.when(F.col("upgrade_rows") > 0, F.col("upgrades_total")).alias("upgrades_total"),
            *[F.when(F.col("churn_rows") > 0, F.col(c)).alias(c)
              for c in ("churn_voluntary", "churn_involuntary", "churn_total")],
        )
        j = self._spine.join(flows, KEY, "left").join(self.reactivations(), KEY, "left")
        return self._net_flows(j).select(
            *KEY, "new_members_total", "upgrades_total", "members_reactivated", "churn_voluntary",
            "churn_involuntary", "churn_total", "new_members_excl_upgrades", "members_net_change")

    # ---- add-ons and surveys ---------------------------------------------------------------
    def parent_addons(self) -> DataFrame:
        t = self.tables
        return addons.parent_addons_from(self.memberships, t["products"], t["customers"], self.config)

    def booking_addon_bridge(self) -> DataFrame:
        return self._bridge

    def capped_addon_attachment(self) -> DataFrame:
        return self._capped

    def addon_attach_rate(self) -> DataFrame:
        return addons.addon_attach_rate_from(self._spine, self._capped, self.flows.new_members())

    def addon_attachment_report(self) -> DataFrame:
        return addons.addon_attachment_report_from(self._spine, self._capped, self.flows.new_members())

    def satisfaction_distribution(self) -> DataFrame:
        t = self.tables
        return surveys.satisfaction_distribution_from(self.responses, t["surveys"], t["survey_answers"],
                                                      self.config)

    # ---- month-end coverage ----------------------------------------------------------------
    def active_members(self) -> DataFrame:
        cov = intervals.coverage_by_month(self.memberships, self._spine, self.config, bands=False)
        return intervals.active_from_coverage(cov)

    def active_tenure_buckets(self) -> DataFrame:
        cov = intervals.coverage_by_month(self.memberships, self._spine, self.config, bands=True)
        return intervals.tenure_buckets_from_coverage(cov, self.config)

    def trailing_churn_duration(self) -> DataFrame:
        cov = intervals.coverage_by_month(self.memberships, self._spine, self.config, bands=False,
                                          trailing_churn=True)
        return intervals.trailing_churn_from(cov, self.config)

    def calendar_months(self) -> DataFrame:
        return intervals.calendar_month_points(self.memberships, self.as_of)

    def active_members_all_months(self) -> DataFrame:
        cov = intervals.coverage_by_month(self.memberships, self.calendar_months(), self.config, bands=False)
        return cov.select(*KEY, F.col("active").alias("members_active"))

    def spine_gap_report(self) -> DataFrame:
        candidates = self.calendar_months().join(self._spine, KEY, "left_anti")
        cov = intervals.coverage_by_month(self.memberships, candidates, self.config, bands=False)
        new = self.flows.new_members().select(*KEY, "new_members_total")
        return (
            cov.join(new, KEY, "left")
            .select(*KEY, F.col("active").alias("active_tickets"),
                    F.coalesce("new_members_total", F.lit(0)).cast("long").alias("new_tickets"))
            .where((F.col("active_tickets") > 0) | (F.col("new_tickets") > 0))
        )

    def member_flow_reconciliation(self) -> DataFrame:
        active = self.active_members()
        j = self._spine.join(active, KEY, "left").join(self.net_member_change(), KEY, "left")
        w = Window.partitionBy("location_key").orderBy("idx")
        with_prev = j.withColumn("idx", month_index("month_end")).withColumn(
            "prev_idx", F.lag("idx").over(w)).withColumn("prev_active", F.lag("members_active").over(w))
        prior = F.when(F.col("prev_idx") == F.col("idx") - 1, F.col("prev_active"))
        change = F.col("members_active") - F.col("prior_active")
        return with_prev.withColumn("prior_active", prior).select(
            *KEY, "members_active", "prior_active", change.cast("long").alias("active_change"),
            "members_net_change", (change - F.col("members_net_change")).cast("long").alias("gap"))

    # ---- the wide report -------------------------------------------------------------------
    def _flow_columns(self) -> DataFrame:
        """Every flow, churn, tenure and gated cohort measure from the fused aggregate, in one frame."""
        c = self.config
        m = self.flows.measures
        today = as_of_column(self.as_of)

        def present(flag: str, col) -> F.Column:
            return F.when(F.col(flag) > 0, col)

        def gated(n: int, col: str):
            opened = today >= F.date_add(F.col("month_end"), c.cycle_days * n)
            return present("cohort_rows", F.when(opened, F.col(col))).alias(col)

        cols = [present("join_rows", F.col(x)).alias(x)
                for x in ("new_members_total", "new_members_inpark", "new_members_online")]
        cols.append(present("upgrade_rows", F.col("upgrades_total")).alias("upgrades_total"))
        cols += [present("churn_rows", F.col(x)).alias(x)
                 for x in ("churn_voluntary", "churn_involuntary", "churn_total")]
        cols += [
            present("churn_rows", rounded_months("churn_days_sum", "churn_days_n", c.days_per_month_numerator,
                                                 c.days_per_month_denominator)).alias("dur_churn_avg_months"),
            present("churn_rows", F.when(F.col("churn_days_n") > 0, F.col("churn_days_sum")))
            .alias("dur_churn_wtavg_days_sum"),
            present("churn_rows", F.col("churn_total")).alias("dur_churn_wtavg_member_count"),
            present("cohort_rows", F.col("retention_cohort_size")).alias("retention_cohort_size"),
            gated(1, "churn_first_month"),
        ]
        cols += [gated(n, c.milestone_column(n)) for n in c.milestones]
        return m.select(*KEY, *cols)

    def monthly_snapshot(self) -> DataFrame:
        """One row of the 49 measures per park and finished month, newest month first."""
        return self.snapshot_rows().orderBy(F.col("month_end").desc(), F.col("location_key").asc())

    def snapshot_rows(self) -> DataFrame:
        """The rows of `monthly_snapshot` in no particular order.

        Reports that aggregate or reshape the snapshot read these, which saves
        the global sort (a range-partitioned shuffle and its sampling job).

        Each family of measures is one frame joined once onto the finished spine
        months: revenue (potentials and dues), member flows, month-end coverage
        (active, tenure bands, trailing churn), parent add-ons, reactivations,
        satisfaction and grip socks. All are aggregated to (park, month) before
        the joins, so the joins only see report-sized rows.
        """
        c = self.config
        today = as_of_column(self.as_of)
        t = self.tables
        # A month is finished when it ends before as_of, i.e. its lines are dated before the
        # first day of as_of's month; filtering the stored date lets the scan skip the rest.
        finished = revenue.RevenueMeasures(t["revenue"], self.key_map, t["bookings"], t["payment_labels"],
                                           t["products"], c, recorded_before=F.trunc(today, "month"))
        base = finished.potentials().where(F.col("month_end").isNotNull()).join(finished.dues(), KEY, "left")
        # Coverage is evaluated on every calendar month the memberships span (a park-month grid, far
        # smaller than the facts), so this branch needs no second pass over revenue; the left join
        # below keeps the spine months.
        points = intervals.calendar_month_points(self.memberships, self.as_of, include_terminations=True)
        coverage = intervals.month_end_measures(self.memberships, points, c)
        wide = (
            base.join(self._flow_columns(), KEY, "left")
            .join(coverage, KEY, "left")
            .join(self.parent_addons(), KEY, "left")
            .join(self.reactivations(), KEY, "left")
            .join(self.satisfaction_distribution(), KEY, "left")
            .join(self._capped, KEY, "left")
        )
        n = F.coalesce("new_members_total", F.lit(0))
        u = F.coalesce("upgrades_total", F.lit(0))
        ch = F.coalesce("churn_total", F.lit(0))
        derived = {
            "recurring_dues_collected": F.when(F.col("recurring_lines") > 0, F.col("recurring_amount")),
            "new_dues_collected_with_refunds": F.when(F.col("new_lines") > 0, F.col("new_amount")),
            "new_members_excl_upgrades": n - u,
            "members_net_change": n - u - ch,
            "sock_attach_rate_inpark": F.try_divide(F.col("socks_w_mbr_capped_inpark").cast("double"),
                                                    F.col("new_members_inpark").cast("double")),
        }
        cols = [F.col("month_end"), F.col("location_key").cast("long").alias("location_key")]
        cols += [derived.get(name, F.col(name)).cast("double").alias(name) for name in MEASURES]
        return wide.select(*cols)

    # ---- reports on the snapshot ------------------------------------------------------------
    def snapshot_long_format(self) -> DataFrame:
        from memberlens.plans.derived import snapshot_long_format
        return snapshot_long_format(self.snapshot_rows())

    def snapshot_property_checks(self) -> DataFrame:
        from memberlens.plans.derived import snapshot_property_checks
        return snapshot_property_checks(self.snapshot_rows(), self.config)

    def weighted_duration_rollup(self) -> DataFrame:
        from memberlens.plans.derived import weighted_duration_rollup
        return weighted_duration_rollup(self.snapshot_rows(), self.tables["locations"], self.config)

    def region_monthly_rollup(self) -> DataFrame:
        from memberlens.plans.derived import region_monthly_rollup
        return region_monthly_rollup(self.snapshot_rows(), self.tables["locations"])

    def active_members_forecast(self, horizon: int = 3) -> DataFrame:
        from memberlens.plans.forecast import measure_trend_forecast
        return measure_trend_forecast(self.snapshot_rows(), horizon=horizon)

    # ---- input quality -----------------------------------------------------------------------
    def duplicate_ticket_report(self) -> DataFrame:
        from memberlens.operators.quality import duplicate_ticket_report
        return duplicate_ticket_report(self.tables["memberships"])

    def orphan_key_report(self) -> DataFrame:
        from memberlens.operators.quality import orphan_key_report
        return orphan_key_report(self.tables)

    def late_row_report(self, grace_days: int = 0) -> DataFrame:
        from memberlens.operators.quality import late_row_report
        t = self.tables
        return late_row_report(t["memberships"], t["revenue"], t["membership_events"], grace_days)

    def input_quality_checks(self) -> DataFrame:
        from memberlens.operators.quality import input_quality_checks
        return input_quality_checks(self.tables)

    def memberships_ingest_quarantine(self) -> DataFrame:
        from memberlens.operators.quality import quarantine_memberships
        return quarantine_memberships(self.tables["memberships"], self.tables["locations"])[1]

    # ---- approximate measures --------------------------------------------------------------
    def approx_active_members(self) -> DataFrame:
        from memberlens.operators.approximate import approx_active_members
        return approx_active_members(self.memberships, self._spine)

    def approx_new_members(self) -> DataFrame:
        from memberlens.operators.approximate import approx_new_members
        return approx_new_members(self.memberships, self.config)

    def approx_trailing_churned_tickets(self) -> DataFrame:
        from memberlens.operators.approximate import approx_trailing_churned_tickets
        return approx_trailing_churned_tickets(self.memberships, self._spine, self.config)

    def approx_cancel_days_quantiles(self) -> DataFrame:
        from memberlens.operators.approximate import approx_cancel_days_quantiles
        return approx_cancel_days_quantiles(self.memberships, self.config)

    # ---- upgrade chains --------------------------------------------------------------------
    def upgrade_chain_tenure(self) -> DataFrame:
        from memberlens.operators.chains import upgrade_chain_tenure
        # Chains may pass through any park, so memberships are not limited to the report's countries.
        chains = upgrade_chain_tenure(self.tables["memberships"], self.as_of, self.config)
        parks = self.tables["locations"].select("location_key", "active_location_key")
        return chains.join(parks, "location_key", "left").withColumn(
            "location_key", F.coalesce("active_location_key", "location_key")).select(chains.columns)

    # ---- rates -----------------------------------------------------------------------------
    def monthly_churn_rate(self) -> DataFrame:
        """Churned tickets in each spine month over the tickets active at the end of the month before.

        The denominator comes from the same coverage sweep as active members,
        evaluated at the previous month end whether or not that month is on the
        spine. The rate is NULL when no ticket was active then, and 0 when
        tickets were active but none churned (upgrades are not churn).
        """
        prior = self._spine.select(*KEY, month_end_of_index(month_index("month_end") - 1).alias("prior_month_end"))
        points = prior.select("location_key", F.col("prior_month_end").alias("month_end"))
        cov = intervals.coverage_by_month(self.memberships, points, self.config, bands=False)
        active = cov.select("location_key", F.col("month_end").alias("prior_month_end"),
                            F.col("active").alias("prior_members_active"))
        j = prior.join(active, ["location_key", "prior_month_end"], "left").join(self.flows.churn(), KEY, "left")
        base = F.coalesce(F.col("prior_members_active"), F.lit(0)).cast("long")
        churned = F.coalesce(F.col("churn_total"), F.lit(0)).cast("double")
        return j.select(
            *KEY, "prior_month_end", base.alias("prior_members_active"),
            F.col("churn_total").cast("long").alias("churn_total"),
            F.col("churn_voluntary").cast("long").alias("churn_voluntary"),
            F.col("churn_involuntary").cast("long").alias("churn_involuntary"),
            F.try_divide(churned, F.when(base > 0, base.cast("double"))).alias("churn_rate"),
        )

    # ---- unit economics --------------------------------------------------------------------
    def dues_per_active_member(self) -> DataFrame:
        """Recurring and new dues per active member on each spine row.

        NULL where the park had no active member at the month end or no dues of that class.
        """
        dues = revenue.dues_summary_from(self._dues)
        j = self._spine.join(self.active_members(), KEY, "left").join(dues, KEY, "left")
        active = F.col("members_active").cast("double")
        return j.select(
            *KEY, "members_active", "recurring_dues_collected", "new_dues_collected_with_refunds",
            F.try_divide(F.col("recurring_dues_collected").cast("double"), active).alias("recurring_dues_per_active"),
            F.try_divide(F.col("new_dues_collected_with_refunds").cast("double"), active).alias("new_dues_per_active"),
        )

    def like_for_like_dues(self) -> DataFrame:
        from memberlens.plans.derived import like_for_like_dues
        finished = self.dues_summary().where(F.col("month_end") < as_of_column(self.as_of))
        return like_for_like_dues(finished, self.tables["locations"])

    def dues_forecast(self) -> DataFrame:
        from memberlens.plans.forecast import dues_forecast
        return dues_forecast(self.dues_summary(), self.tables["locations"], self.as_of)

    def billing_gaps(self) -> DataFrame:
        t = self.tables
        return billing.billing_gaps(self.memberships, t["revenue"], self.key_map, t["payment_labels"], self.events, t["event_types"],
                                    self.as_of, self.config)

    def cohort_lifetime_dues(self) -> DataFrame:
        lines = self.tables["revenue"].select("location_key", "booking_key", "record_date", "membership_revenue")
        return outlook.cohort_lifetime_dues(self.memberships, remap_to_current_location(lines, self.key_map), self.as_of)

    def dues_by_tenure(self) -> DataFrame:
        return tenure_dues.dues_by_tenure(self.tables["revenue"], self.key_map, self.memberships, as_of_column(self.as_of), self.config)

    def park_dues_breaks(self) -> DataFrame:
        return breaks.park_dues_breaks(self.dues_summary().where(F.col("month_end") < as_of_column(self.as_of)))

    def membership_baskets(self, min_support: float = 0.001) -> DataFrame:
        lines = self.tables["revenue"].select("location_key", "booking_key", "record_date", "product_key", "ticket_quantity")
        sales = baskets.sale_baskets(remap_to_current_location(lines, self.key_map), self.tables["products"], self.config)
        return baskets.membership_baskets(sales, min_support)

    # ---- members at risk -------------------------------------------------------------------
    def payment_failure_outcomes(self) -> DataFrame:
        t = self.tables
        return outlook.payment_failure_outcomes(self.events, t["event_types"], t["memberships"], self.as_of, self.config)

    def churn_risk_scores(self) -> DataFrame:
        return outlook.churn_risk_scores(self.memberships, self.tables["membership_events"], self.as_of, self.config)

    def churn_paths(self, min_share: float = 0.01) -> DataFrame:
        histories = paths.event_histories(self.events, self.tables["event_types"], self.memberships, self.config)
        return paths.churn_paths(histories, min_share)

    # ---- people ----------------------------------------------------------------------------
    def distinct_members_rollup(self) -> DataFrame:
        return people.distinct_members_rollup(self.memberships, self.closed_months(), self.tables["locations"])

    def survival_curves(self) -> DataFrame:
        return people.survival_curves(self.memberships, as_of_column(self.as_of), self.config.upgrade_reason)

    def new_member_origins(self) -> DataFrame:
        return origins.new_member_origins(self.memberships, self.tables["memberships"], self.config)

    def member_households(self) -> DataFrame:
        return households.member_households(self.tables["memberships"], as_of_column(self.as_of))
