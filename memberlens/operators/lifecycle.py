"""Member flows by month: new members, upgrades, churn, completed tenure and cohorts.

All of these count distinct tickets per (park, month) under different filters,
and the month comes from one of three dates: joining, termination or upgrade.
Rather than one distinct count per measure (which Spark expands into a copy of
every row per count), each membership row is emitted once per date role and
aggregated in two stages:

1. per (park, month, ticket): row counts and "has a row with ..." flags;
2. per (park, month): sums of those counts and counts of true flags.

Both stages aggregate partially on the map side, so a park holding a third of
all rows is reduced before any shuffle, and the second stage only sees one row
per ticket and month. Each measure family keeps a row count of its own, so a
month without rows of that family comes out absent rather than 0.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import in_exact, month_end, rounded_months

KEY = ["location_key", "month_end"]
ROLES = JOIN, TERMINATION, UPGRADE = 0, 1, 2


def as_of_column(as_of: date | str | Column | None) -> Column:
    """The report date as a column; today's date when not given."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, date) else date.fromisoformat(str(as_of))).cast("date")


def _any(cond: Column) -> Column:
    return F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))), F.lit(False))


def _count_true(flag: str) -> Column:
    return F.count_if(F.col(flag) & F.col("ticket_key").isNotNull())


def membership_role_rows(scoped_memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                         roles: tuple[int, ...] = ROLES) -> DataFrame:
    """Each scoped membership row once per date role it has, labelled with that date's month.

    Roles: joining (join date set), termination (termination date set) and upgrade
    (reason is the upgrade reason; a NULL upgrade date gives a NULL month). With
    one role, its condition is a plain filter that reaches the scan.
    """
    has = {JOIN: ("join_date", F.col("join_date").isNotNull()), TERMINATION: ("termination_date", F.col("termination_date").isNotNull()),
           UPGRADE: ("upgrade_date", F.col("cancel_reason") == config.upgrade_reason)}
    columns = ["channel", "cancel_reason", "cancel_days", "termination_date"]
    if len(roles) == 1:
        day, keep = has[roles[0]]
        return scoped_memberships.where(keep).select(
            "location_key", month_end(day).alias("month_end"), "ticket_key", F.lit(roles[0]).alias("role"), *columns)
    each = F.array(*[F.struct(F.lit(r).alias("role"), month_end(has[r][0]).alias("month_end"),
                              F.coalesce(has[r][1], F.lit(False)).alias("keep")) for r in roles])
    return (scoped_memberships.select("location_key", "ticket_key", *columns, F.explode(each).alias("r")).where("r.keep")
            .select("location_key", "r.month_end", "ticket_key", "r.role", *columns))


def membership_month_measures(scoped_memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                              roles: tuple[int, ...] = ROLES) -> DataFrame:
    """The two-stage aggregate behind every per-month flow measure; those of other roles are empty."""
    rows = membership_role_rows(scoped_memberships, config, roles)
    role = F.col("role")
    reason = F.col("cancel_reason")
    days = F.col("cancel_days")
    terminated = F.col("termination_date").isNotNull()
    online = in_exact("channel", config.online_channels)
    is_join = role == JOIN
    cohort = is_join & (reason.isNull() | (reason != config.upgrade_reason))
    churn = (role == TERMINATION) & reason.isNotNull() & (reason != config.upgrade_reason)
    involuntary = in_exact(reason, config.involuntary_reasons)

    ticket_aggs = [
        F.count_if(is_join).alias("join_rows"),
        _any(is_join & online).alias("joined_online"),
        _any(is_join & ~online).alias("joined_inpark"),
        F.count_if(cohort).alias("cohort_rows"),
        _any(cohort).alias("in_cohort"),
        _any(cohort & terminated & (days <= config.cycle_days)).alias("first_month_churn"),
    ]
    for n in config.milestones:
        ticket_aggs.append(
            _any(cohort & (~terminated | (days > config.cycle_days * n))).alias(f"retained_{n}"))
    ticket_aggs += [
        F.count_if(churn).alias("churn_rows"),
        F.count_if(churn & involuntary).alias("churn_involuntary"),
        F.count_if(churn & ~involuntary).alias("churn_voluntary"),
        F.sum(F.when(churn, days)).alias("churn_days_sum"),
        F.count(F.when(churn, days)).alias("churn_days_n"),
        F.count_if(role == UPGRADE).alias("upgrade_rows"),
    ]
    per_ticket = rows.groupBy("location_key", "month_end", "ticket_key").agg(*ticket_aggs)

    month_aggs = [
        F.sum("join_rows").alias("join_rows"),
        F.count_if((F.col("join_rows") > 0) & F.col("ticket_key").isNotNull()).alias("new_members_total"),
        _count_true("joined_inpark").alias("new_members_inpark"),
        _count_true("joined_online").alias("new_members_online"),
        F.sum("cohort_rows").alias("cohort_rows"),
        _count_true("in_cohort").alias("retention_cohort_size"),
        _count_true("first_month_churn").alias("churn_first_month"),
    ]
    for n in config.milestones:
        month_aggs.append(_count_true(f"retained_{n}").alias(config.milestone_column(n)))
    month_aggs += [
        F.sum("churn_rows").alias("churn_rows"),
        F.sum("churn_voluntary").alias("churn_voluntary"),
        F.sum("churn_involuntary").alias("churn_involuntary"),
        F.count_if((F.col("churn_rows") > 0) & F.col("ticket_key").isNotNull()).alias("churn_total"),
        F.sum("churn_days_sum").alias("churn_days_sum"),
        F.sum("churn_days_n").alias("churn_days_n"),
        F.sum("upgrade_rows").alias("upgrade_rows"),
        F.count_if((F.col("upgrade_rows") > 0) & F.col("ticket_key").isNotNull()).alias("upgrades_total"),
    ]
    return per_ticket.groupBy(*KEY).agg(*month_aggs)


class MembershipFlows:
    """Per-month flow measures of scoped memberships.

    `measures` holds all of them from one aggregate. A single measure processes
    only the rows that have its date.
    """

    def __init__(self, scoped_memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG):
        self.config = config
        self._memberships = scoped_memberships

    @cached_property
    def measures(self) -> DataFrame:
        return membership_month_measures(self._memberships, self.config)

    def _of(self, role: int) -> DataFrame:
        return membership_month_measures(self._memberships, self.config, (role,))

    def new_members(self) -> DataFrame:
        return self._of(JOIN).where(F.col("join_rows") > 0).select(
            *KEY, "new_members_total", "new_members_inpark", "new_members_online")

    def upgrades(self) -> DataFrame:
        return self._of(UPGRADE).where(F.col("upgrade_rows") > 0).select(*KEY, "upgrades_total")

    def churn(self) -> DataFrame:
        return self._of(TERMINATION).where(F.col("churn_rows") > 0).select(
            *KEY, "churn_voluntary", "churn_involuntary", "churn_total")

    def churn_duration(self) -> DataFrame:
        c = self.config
        return self._of(TERMINATION).where(F.col("churn_rows") > 0).select(
            *KEY,
            rounded_months("churn_days_sum", "churn_days_n", c.days_per_month_numerator,
                           c.days_per_month_denominator).alias("dur_churn_avg_months"),
            F.when(F.col("churn_days_n") > 0, F.col("churn_days_sum")).cast("long")
            .alias("dur_churn_wtavg_days_sum"),
            F.col("churn_total").alias("dur_churn_wtavg_member_count"),
        )

    def churn_summary(self) -> DataFrame:
        c = self.config
        return self._of(TERMINATION).where(F.col("churn_rows") > 0).select(
            *KEY, "churn_voluntary", "churn_involuntary", "churn_total",
            rounded_months("churn_days_sum", "churn_days_n", c.days_per_month_numerator,
                           c.days_per_month_denominator).alias("dur_churn_avg_months"),
            F.when(F.col("churn_days_n") > 0, F.col("churn_days_sum")).cast("long")
            .alias("dur_churn_wtavg_days_sum"),
            F.col("churn_total").alias("dur_churn_wtavg_member_count"),
        )

    def cohorts(self) -> DataFrame:
        cols = ["retention_cohort_size", "churn_first_month"] + [
            self.config.milestone_column(n) for n in self.config.milestones]
        return self._of(JOIN).where(F.col("cohort_rows") > 0).select(*KEY, *cols)


def retention_columns(config: ReportConfig = DEFAULT_CONFIG) -> list[str]:
    return ["retention_cohort_size", "churn_first_month"] + [
        config.milestone_column(n) for n in config.milestones]


def maturity_gate_from(cohorts: DataFrame, as_of=None, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hide each milestone until `as_of` is at least cycle_days * N days after the cohort's month end.

    First-month churn opens with milestone 1; cohort size is never hidden.
    """
    today = as_of_column(as_of)

    def gate(n: int, col: str) -> Column:
        return F.when(today >= F.date_add(F.col("month_end"), config.cycle_days * n), F.col(col)).alias(col)

    cols = [F.col("retention_cohort_size"), gate(1, "churn_first_month")]
    cols += [gate(n, config.milestone_column(n)) for n in config.milestones]
    return cohorts.select(*KEY, *cols)


def cohort_retention_matrix_from(cohorts: DataFrame, as_of=None,
                                 config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohorts in long form: one row per (park, join month, milestone) with gate state and share."""
    today = as_of_column(as_of)
    entries = F.array(*[
        F.struct(F.lit(n).alias("milestone"), F.col(config.milestone_column(n)).alias("value"),
                 (today >= F.date_add(F.col("month_end"), config.cycle_days * n)).alias("is_open"))
        for n in config.milestones
    ])
    long = cohorts.select(*KEY, F.col("retention_cohort_size").alias("cohort_size"),
                          F.explode(entries).alias("e"))
    retained = F.when(F.col("e.is_open"), F.col("e.value"))
    return long.select(
        *KEY,
        F.col("e.milestone").cast("int").alias("milestone"),
        F.col("cohort_size"),
        retained.alias("retained"),
        F.col("e.is_open").alias("is_open"),
        F.when(retained.isNotNull() & (F.col("cohort_size") != 0),
               retained.cast("double") / F.col("cohort_size")).alias("retained_share"),
    )


def churn_by_cancel_reason(scoped_memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Terminations per (park, termination month, stored cancel reason) with the reason's class."""
    reason = F.col("cancel_reason")
    cls = (
        F.when(reason.isNull(), "unclassified")
        .when(reason == config.upgrade_reason, "upgrade")
        .when(in_exact(reason, config.involuntary_reasons), "involuntary")
        .otherwise("voluntary")
    )
    return (
        scoped_memberships.where(F.col("termination_date").isNotNull())
        .withColumn("month_end", month_end("termination_date"))
        .groupBy("location_key", "month_end", "cancel_reason")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticket_key").alias("tickets"))
        .select("location_key", "month_end", "cancel_reason", cls.alias("reason_class"), "rows", "tickets")
    )
