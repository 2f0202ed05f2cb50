"""Distinct tickets and people behind the active-member counts, by region, district and the whole chain.

The report's active members add up over parks, so people with passes at several
parks count several times. Here each person counts once per group. Nothing is
spread over months: a membership is an interval of months, and wherever a
person's number of parks in a group changes, the group's counts change by one or not at all.
Summing these changes over time gives all counts, so the work grows with the
memberships and not with the months that they last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.functions import INFINITE_MONTH, month_end_of_index, month_index
from memberlens.operators.locations import park_hierarchy

UNKNOWN_CUSTOMER = -1


def month_runs(park_months: DataFrame) -> DataFrame:
    """(location_key, runs): each park's stretches of months without a gap, as an array of (first, next) month indexes."""
    at = Window.partitionBy("location_key").orderBy("idx")
    return (park_months.select("location_key", month_index("month_end").alias("idx")).distinct()
            .withColumn("run", F.col("idx") - F.row_number().over(at))
            .groupBy("location_key", "run").agg(F.min("idx").alias("first"), (F.max("idx") + 1).alias("next"))
            .groupBy("location_key").agg(F.collect_list(F.struct("first", "next")).alias("runs")))


def depth(changes: DataFrame, *key: str) -> DataFrame:
    """changes (key, idx, delta) summed by month, with how many intervals of the key are open after it and before it."""
    at = Window.partitionBy(*key).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.groupBy(*key, "idx").agg(F.sum("delta").alias("delta")).where("delta <> 0")
            .withColumn("after", F.sum("delta").over(at)).withColumn("before", F.col("after") - F.col("delta")))


def step(least: int) -> Column:
    """1 where a count reaches `least`, -1 where it falls below, else 0."""
    reached = lambda name: (F.col(name) >= least).cast("int")
    return reached("after") - reached("before")


def distinct_members_rollup(memberships: DataFrame, park_months: DataFrame, locations: DataFrame) -> DataFrame:
    """Distinct tickets and customers active at each month end, per region, district and chain.

    memberships are re-keyed to current parks; only park_months (location_key,
    month_end) count. `customers_12_months` are those active in the group at this
    month end or one of the eleven before. Months without an active ticket have no row, and
    repeated membership rows count once. Unknown customers count as tickets only.
    """
    end = F.coalesce(month_index("termination_date"), F.lit(INFINITE_MONTH))
    held = (memberships.select("location_key", "ticket_key", "customer_key", month_index("join_date").alias("start"), end.alias("end"))
            .where("start < end").join(month_runs(park_months), "location_key")
            .select("location_key", "ticket_key", "customer_key", "start", "end", F.explode("runs").alias("run"))
            .withColumns({"start": F.greatest("start", "run.first"), "end": F.least("end", "run.next")}).where("start < end"))
    known = F.when(F.col("customer_key") != UNKNOWN_CUSTOMER, F.col("customer_key"))
    counted = F.array(*[F.struct(F.lit(kind).alias("kind"), who.alias("who"), (F.col("end") + more).alias("end"))
                        for kind, who, more in (("ticket", F.col("ticket_key"), 0), ("customer", known, 0), ("year", known, 11))])
    intervals = held.select("location_key", "start", F.explode(counted).alias("c")).where("c.who IS NOT NULL")
    edges = F.array(F.struct(F.col("start").alias("idx"), F.lit(1).alias("delta")), F.struct(F.col("c.end").alias("idx"), F.lit(-1).alias("delta")))
    changes = intervals.select("location_key", "c.kind", "c.who", F.explode(edges).alias("e")).select("location_key", "kind", "who", "e.*")
    # Once per park and person first, however many tickets or repeated rows they have there.
    at_park = depth(changes, "location_key", "kind", "who").select("location_key", "kind", "who", "idx", step(1).alias("delta")).where("delta <> 0")

    levels = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("group_name")) for level, name in (
        ("region", F.col("region_name")), ("district", F.col("district_name")), ("chain", F.lit("all")))])
    groups = park_hierarchy(locations).select("location_key", F.explode(levels).alias("g")).select("location_key", "g.*").where(
        "group_name IS NOT NULL")
    everywhere = park_months.select("location_key").distinct().join(groups, "location_key", "left").select(
        "location_key", F.coalesce("level", F.lit("chain")).alias("level"), F.coalesce("group_name", F.lit("all")).alias("group_name"))
    in_group = depth(at_park.join(everywhere, "location_key"), "level", "group_name", "kind", "who")
    kind = F.col("kind")
    deltas = in_group.groupBy("level", "group_name", "idx").agg(
        F.sum(F.when(kind == "ticket", step(1))).alias("active_tickets"), F.sum(F.when(kind == "customer", step(1))).alias("active_customers"),
        F.sum(F.when(kind == "customer", step(2))).alias("multi_park_customers"), F.sum(F.when(kind == "year", step(1))).alias("customers_12_months"))
    names = deltas.columns[3:]
    # Months in which nobody came or left still have a row.
    months = park_months.select("location_key", month_index("month_end").alias("idx")).join(everywhere, "location_key").select(
        "level", "group_name", "idx").distinct()
    so_far = Window.partitionBy("level", "group_name").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return (months.join(deltas, ["level", "group_name", "idx"], "full")
            .withColumns({n: F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("long") for n in names})
            .join(months, ["level", "group_name", "idx"], "left_semi").where("active_tickets > 0")
            .select("level", "group_name", month_end_of_index("idx").alias("month_end"), *names))


def survival_curves(memberships: DataFrame, as_of: Column, upgrade_reason: str) -> DataFrame:
    """Kaplan-Meier curves of how long memberships last, for the chain and by park, join year and channel.

    A ticket at a park is one member, from its first joining to its last
    termination. One that has not ended by as_of counts as at risk up to its
    tenure then. The bounds lie 1.96 standard errors (Greenwood) from the curve,
    within 0 and 1. Rows closed by an upgrade, joined on or after as_of or ended before they began are left out.
    """
    rows = memberships.where(F.col("join_date") < as_of).where(
        (F.col("cancel_reason").isNull() | (F.col("cancel_reason") != upgrade_reason))
        & (F.col("termination_date").isNull() | (F.col("termination_date") >= F.col("join_date"))))
    ended = F.col("open_rows") == 0
    members = rows.groupBy("location_key", "ticket_key").agg(
        F.min("join_date").alias("joined"), F.max("termination_date").alias("left"), F.collect_set("channel").alias("channels"),
        F.count_if(F.col("termination_date").isNull() | (F.col("termination_date") >= as_of)).alias("open_rows")).select(
        "location_key", "joined", "channels", ended.cast("long").alias("ended"),
        F.date_diff(F.when(ended, F.col("left")).otherwise(as_of), "joined").alias("tenure_days"))
    curve = lambda name, value: F.struct(F.lit(name).alias("dimension"), value.alias("group_value"))
    curves = F.concat(
        F.array(curve("chain", F.lit("all")), curve("park", F.col("location_key").cast("string")), curve("join_year", F.year("joined").cast("string"))),
        F.transform("channels", lambda c: curve("channel", c)))
    # From here on there is one row for each curve and tenure in days.
    days = members.select("tenure_days", "ended", F.explode(curves).alias("c")).groupBy("c.dimension", "c.group_value", "tenure_days").agg(
        F.count("*").alias("n"), F.sum("ended").alias("ended"))
    by_curve = Window.partitionBy("dimension", "group_value")
    longer = by_curve.orderBy(F.desc("tenure_days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = by_curve.orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, 0)
    share = F.col("ended") / F.col("at_risk")
    last = F.col("ended") == F.col("at_risk")
    estimate = (days.withColumn("at_risk", F.sum("n").over(longer)).where("ended > 0")
                .withColumn("survival", F.when(last, 0.0).otherwise(F.exp(F.sum(F.when(~last, F.log1p(-share))).over(shorter))))
                .withColumn("error", F.lit(1.96) * F.col("survival") * F.sqrt(F.coalesce(F.sum(
                    F.when(~last, share / (F.col("at_risk") - F.col("ended")))).over(shorter), F.lit(0.0)))))
    return estimate.select(
        "dimension", "group_value", F.col("tenure_days").cast("int").alias("tenure_days"), "at_risk", "ended", "survival",
        F.greatest(F.col("survival") - F.col("error"), F.lit(0.0)).alias("survival_lower"),
        F.least(F.col("survival") + F.col("error"), F.lit(1.0)).alias("survival_upper"))
