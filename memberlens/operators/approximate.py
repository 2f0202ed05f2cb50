"""Approximate counts and quantiles for fast dashboards over long histories.

Distinct counts use HyperLogLog sketches (`hll_sketch_agg`), which merge: a
sketch per small cell of tickets is built once, and any count over a union of
cells is a union of their sketches, never a pass over the tickets again.
Repeated ticket rows cannot inflate a sketch. At lg_config_k = 14 the relative
standard error is about 0.8%, and small cells are counted exactly.

Quantiles use Spark's `percentile_approx`, whose rank error is n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import in_exact, month_end, month_end_of_index, month_index

KEY = ["location_key", "month_end"]
LG_CONFIG_K = 14
# Month indexes are below 2**15 until the year 2730.
LEVELS = 16
END = 2**(LEVELS - 1)


def _estimate(sketch: str) -> F.Column:
    return F.hll_sketch_estimate(F.col(sketch)).cast("double")


def _blocks(start: str, end: str) -> F.Column:
    """The blocks (level, block) that together cover the months [start, end) exactly once.

    Block b of level v holds the months b * 2**v to (b + 1) * 2**v - 1. Each
    level has at most two of the blocks: one at the start, one at the end.
    """
    def level(v: int) -> F.Column:
        low, high = F.ceil(F.col(start) / 2**v), F.floor(F.col(end) / 2**v)
        at = lambda block, odd: F.when((low < high) & (odd % 2 == 1), F.struct(F.lit(v).alias("level"), block.alias("block")))
        return F.array(at(low, low), at(high - 1, high))

    return F.array_compact(F.flatten(F.array(*[level(v) for v in range(LEVELS)])))


def approx_active_members(scoped_memberships: DataFrame, spine: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Active members per spine month end, estimated from sketches per park and block of months.

    A ticket row is active in months [join month, termination month), which a
    few blocks of 1, 2, 4, ... months cover. Tickets are sketched once per
    block, and a month's estimate is the union of the blocks that hold it, one
    of each size. So a park has about two sketches per month, and joins them by
    equal keys, however many tickets it has.
    """
    rows = scoped_memberships.where(F.col("join_date").isNotNull() & F.col("ticket_key").isNotNull())
    sketches = (
        rows.select("location_key", month_index("join_date").alias("start"),
                    F.least(F.coalesce(month_index("termination_date"), F.lit(END)), F.lit(END)).alias("end"), "ticket_key")
        .where(F.col("start") < F.col("end"))
        .select("location_key", "ticket_key", F.explode(_blocks("start", "end")).alias("b"))
        .groupBy("location_key", "b.level", "b.block")
        .agg(F.hll_sketch_agg("ticket_key", lg_config_k).alias("sketch"))
    )
    levels = F.array(*[F.struct(F.lit(v).alias("level"), F.floor(month_index("month_end") / 2**v).alias("block"))
                       for v in range(LEVELS)])
    points = spine.where(F.col("month_end").isNotNull()).select(*KEY, F.explode(levels).alias("b")).select(*KEY, "b.*")
    return (points.join(sketches, ["location_key", "level", "block"])
            .groupBy(*KEY).agg(F.hll_union_agg("sketch", True).alias("u"))
            .select(*KEY, _estimate("u").alias("members_active_approx")))


def approx_new_members(scoped_memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                       lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """New members per (park, join month) in total, in-park and online, estimated with sketches.

    A split with no ticket estimates 0.
    """
    rows = scoped_memberships.where(F.col("join_date").isNotNull()).withColumn("month_end", month_end("join_date"))
    online = in_exact("channel", config.online_channels)
    t = F.col("ticket_key")

    def est(cond):
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.when(cond, t), lg_config_k)), F.lit(0))

    return rows.groupBy(*KEY).agg(
        est(F.lit(True)).cast("double").alias("new_members_total_approx"),
        est(~online).cast("double").alias("new_members_inpark_approx"),
        est(online).cast("double").alias("new_members_online_approx"),
    )


def approx_trailing_churned_tickets(scoped_memberships: DataFrame, spine: DataFrame,
                                    config: ReportConfig = DEFAULT_CONFIG,
                                    lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """Distinct tickets churned in the trailing window of months, per spine park and month.

    One sketch per (park, termination month) is fanned out to the months whose
    window contains it (a bounded fan-out of `trailing_months`), and the sketches
    landing on a month are unioned.
    """
    reason = F.col("cancel_reason")
    churn = (
        scoped_memberships.where(F.col("termination_date").isNotNull() & reason.isNotNull()
                                 & (reason != config.upgrade_reason))
        .groupBy("location_key", month_index("termination_date").alias("idx"))
        .agg(F.hll_sketch_agg("ticket_key", lg_config_k).alias("sketch"))
    )
    fanned = churn.select(
        "location_key", F.explode(F.sequence(F.col("idx"), F.col("idx") + (config.trailing_months - 1))).alias("idx"),
        "sketch")
    points = spine.where(F.col("month_end").isNotNull()).select(
        "location_key", month_index("month_end").alias("idx")).distinct()
    return (
        fanned.join(points, ["location_key", "idx"], "left_semi")
        .groupBy("location_key", "idx").agg(F.hll_union_agg("sketch", True).alias("u"))
        .select("location_key", month_end_of_index("idx").alias("month_end"),
                _estimate("u").alias("member_count_approx"))
    )


def approx_cancel_days_quantiles(scoped_memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                                 accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of completed tenure in days of churn rows, per (park, termination month)."""
    reason = F.col("cancel_reason")
    rows = scoped_memberships.where(
        F.col("termination_date").isNotNull() & reason.isNotNull() & (reason != config.upgrade_reason)
        & F.col("cancel_days").isNotNull()
    ).withColumn("month_end", month_end("termination_date"))
    q = F.percentile_approx("cancel_days", [0.5, 0.9], accuracy)
    return rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *KEY, "n", F.col("q")[0].cast("int").alias("cancel_days_p50"),
        F.col("q")[1].cast("int").alias("cancel_days_p90"))
