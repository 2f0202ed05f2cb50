"""Reports built on the finished monthly snapshot: long format, identity checks and roll-ups.

All of them start from the wide snapshot, which is already one row per park and
month, so they only reshape or aggregate report-sized data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import month_index, rounded_months
from memberlens.operators.locations import park_hierarchy
from memberlens.plans.report import MEASURES

SNAPSHOT_KEY = ["month_end", "location_key"]


def snapshot_long_format(snapshot: DataFrame) -> DataFrame:
    """One row per park, month and measure; NULL cells stay as rows with a NULL value."""
    return snapshot.unpivot(SNAPSHOT_KEY, list(MEASURES), "measure", "value").select(
        "month_end", "location_key", "measure", F.col("value").cast("double").alias("value"))


def _sum(*names: str) -> Column:
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return total


def snapshot_property_checks(snapshot: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every (park, month, check) where a stated identity of the report fails.

    'eq' checks fail when both sides are non-NULL and differ, 'le' checks when
    both are non-NULL and the left side is larger.
    """
    checks: list[tuple[str, str, Column, Column]] = [
        ("churn_split", "eq", _sum("churn_voluntary", "churn_involuntary"), F.col("churn_total")),
        ("first_month", "eq", _sum("retention_retained_m1", "churn_first_month"), F.col("retention_cohort_size")),
    ]
    milestones = list(config.milestones)
    for prev, n in zip(milestones, milestones[1:]):
        checks.append((f"retention_monotone_{n}", "le", F.col(config.milestone_column(n)),
                       F.col(config.milestone_column(prev))))
    checks += [
        ("tenure_bands", "eq", _sum(*[f"active_age_{b}" for b in config.tenure_band_names]), F.col("members_active")),
        ("channel_split", "le", _sum("new_members_inpark", "new_members_online"), F.col("new_members_total")),
        ("socks_inpark", "le", F.col("socks_w_mbr_capped_inpark"), F.col("socks_w_mbr_capped")),
        ("duration_count", "eq", F.col("dur_churn_wtavg_member_count"), F.col("churn_total")),
    ]
    entries = F.array(*[
        F.struct(F.lit(name).alias("check_name"), lhs.cast("double").alias("lhs"), rhs.cast("double").alias("rhs"),
                 ((lhs > rhs) if kind == "le" else (lhs != rhs)).alias("failed"))
        for name, kind, lhs, rhs in checks
    ])
    return (
        snapshot.select(*SNAPSHOT_KEY, F.explode(entries).alias("c"))
        .where(F.coalesce(F.col("c.failed"), F.lit(False)))
        .select(*SNAPSHOT_KEY, "c.check_name", "c.lhs", "c.rhs")
    )


def with_levels(snapshot: DataFrame, locations: DataFrame, chain: bool) -> DataFrame:
    levels = [F.struct(F.lit("region").alias("level"), F.col("region_name").alias("group_name")),
              F.struct(F.lit("district").alias("level"), F.col("district_name").alias("group_name"))]
    if chain:
        levels.append(F.struct(F.lit("chain").alias("level"), F.lit("all").alias("group_name")))
    return (
        snapshot.join(park_hierarchy(locations), "location_key", "left")
        .select("*", F.explode(F.array(*levels)).alias("lvl"))
        .select("*", F.col("lvl.level").alias("level"), F.col("lvl.group_name").alias("group_name"))
    )


def weighted_duration_rollup(snapshot: DataFrame, locations: DataFrame,
                             config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churned-member tenure per region and district: summed days over summed members, in months.

    A ratio of sums, not a mean of the parks' means: parks of (100 days, 1
    member) and (900 days, 3 members) give 1000 / 4 / 30.44 = 8.21 months.
    """
    rows = with_levels(snapshot, locations, chain=False)
    agg = rows.groupBy("level", "group_name", "month_end").agg(
        F.sum("dur_churn_wtavg_days_sum").cast("long").alias("days_sum"),
        F.sum("dur_churn_wtavg_member_count").cast("long").alias("member_count"),
        F.sum("dur_churn_l12m_wtavg_days_sum").cast("long").alias("l12m_days_sum"),
        F.sum("dur_churn_l12m_wtavg_member_count").cast("long").alias("l12m_member_count"),
    )
    num, den = config.days_per_month_numerator, config.days_per_month_denominator
    return agg.select(
        "level", "group_name", "month_end",
        rounded_months("days_sum", "member_count", num, den).alias("avg_months"),
        "days_sum", "member_count",
        rounded_months("l12m_days_sum", "l12m_member_count", num, den).alias("l12m_avg_months"),
        "l12m_days_sum", "l12m_member_count",
    )


ROLLUP_MEASURES = (
    "members_active", "new_members_total", "upgrades_total", "members_net_change", "churn_total",
    "members_reactivated", "potentials_total", "recurring_dues_collected", "new_dues_collected_with_refunds",
)


def region_monthly_rollup(snapshot: DataFrame, locations: DataFrame) -> DataFrame:
    """Additive report measures summed over parks per region, district and the whole chain."""
    rows = with_levels(snapshot, locations, chain=True)
    return rows.groupBy("level", "group_name", "month_end").agg(
        F.count(F.lit(1)).alias("parks"),
        *[F.sum(m).cast("double").alias(m) for m in ROLLUP_MEASURES],
    )


def like_for_like_dues(dues: DataFrame, locations: DataFrame) -> DataFrame:
    """Dues of each month against the same month a year earlier, over parks with dues in both.

    dues has a row per park and month. Parks that opened or closed in between are
    left out of both sides; one without a region counts in the chain only. Growth
    is NULL unless the earlier dues are above 0.
    """
    amounts = {"recurring_dues": "recurring_dues_collected", "new_dues": "new_dues_collected_with_refunds"}
    zero = F.lit(0).cast("decimal(28,2)")
    now = dues.select("location_key", "month_end", month_index("month_end").alias("idx"), *[F.coalesce(c, zero).alias(n) for n, c in amounts.items()])
    before = now.select("location_key", (F.col("idx") + 12).alias("idx"), *[F.col(n).alias(f"prior_{n}") for n in amounts])
    names = [*amounts, *[f"prior_{n}" for n in amounts]]
    total = lambda prefix: (F.col(f"{prefix}recurring_dues") + F.col(f"{prefix}new_dues")).cast("double")
    return with_levels(now.join(before, ["location_key", "idx"]), locations, chain=True).where("group_name IS NOT NULL").groupBy("level", "group_name", "month_end").agg(
        F.count(F.lit(1)).alias("comparable_parks"), *[F.sum(n).cast("decimal(38,2)").alias(n) for n in names],
    ).withColumn("dues_growth", F.when(total("prior_") > 0, F.try_divide(total(""), total("prior_")) - 1))
