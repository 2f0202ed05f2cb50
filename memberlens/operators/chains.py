"""Upgrade chains: a member's successive tickets linked by upgrades, and whole-membership tenure.

An upgrade closes a ticket (reason = the upgrade reason) and opens a new ticket
for the same member on the upgrade date. Tenure measured per ticket therefore
restarts at every upgrade; following the chain from its first ticket to its
last gives how long the member really stayed.

Each ticket is reduced to one row (its latest loaded state), a ticket's
predecessor is the upgraded ticket of the same member whose upgrade date equals
its join date, and every ticket's chain root is found by pointer jumping:
`root <- root(root)` doubles the distance covered per round, so a chain of
length L settles in about log2(L) rounds of one join each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import rounded_months
from memberlens.operators.lifecycle import as_of_column


def latest_ticket_rows(memberships: DataFrame) -> DataFrame:
    """One row per ticket: the whole row with the greatest load time."""
    cols = memberships.columns
    return (
        memberships.where(F.col("ticket_key").isNotNull())
        .groupBy("ticket_key").agg(F.max_by(F.struct(*cols), F.col("loaded_at")).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def upgrade_links(tickets: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(ticket_key, pred_key): a ticket and the upgraded ticket it continues.

    Members with an unknown (negative) or NULL key are never linked. When
    several upgraded tickets could precede a ticket, the smallest key is taken.
    A predecessor must come first in (join date, ticket key) order, so links
    never form a cycle even when same-day tickets upgrade into each other.
    """
    upgraded = tickets.where(
        (F.col("cancel_reason") == config.upgrade_reason) & (F.col("customer_key") >= 0)
    ).select(F.col("ticket_key").alias("pred_key"), "customer_key", F.col("join_date").alias("pred_join"),
             F.coalesce("upgrade_date", "termination_date").alias("link_date"))
    successors = tickets.where(F.col("customer_key") >= 0).select(
        "ticket_key", "customer_key", F.col("join_date").alias("link_date"))
    earlier = (F.col("pred_join") < F.col("link_date")) | (
        (F.col("pred_join") == F.col("link_date")) & (F.col("pred_key") < F.col("ticket_key")))
    return (
        successors.join(upgraded, ["customer_key", "link_date"], "inner")
        .where(earlier)
        .groupBy("ticket_key").agg(F.min("pred_key").alias("pred_key"))
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` in the cluster's checkpoint folder so later rounds do not replay its plan.

    The folder comes from the session (`spark.checkpoint.dir`, or one set on the
    SparkContext); there is no local fallback, since executors may be lost.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not shared:
            raise ValueError("set spark.checkpoint.dir to a shared folder to follow upgrade chains")
        sc.setCheckpointDir(shared)
    return df.checkpoint(eager=True)


def chain_roots(tickets: DataFrame, links: DataFrame) -> DataFrame:
    """(ticket_key, root_key) for every ticket, by pointer jumping over predecessor links.

    Each round is checkpointed, so the plan stays one join deep whatever the
    number of rounds; the loop ends as soon as no pointer moves, which it must, as links never cycle.
    """
    ptr = cut_lineage(tickets.select("ticket_key").join(links, "ticket_key", "left").select(
        "ticket_key", F.coalesce("pred_key", "ticket_key").alias("root_key")))
    while True:
        step = cut_lineage(
            ptr.alias("a").join(ptr.alias("b"), F.col("a.root_key") == F.col("b.ticket_key"), "left").select(
                F.col("a.ticket_key").alias("ticket_key"),
                F.coalesce(F.col("b.root_key"), F.col("a.root_key")).alias("root_key"),
                (F.col("b.root_key").isNotNull() & (F.col("b.root_key") != F.col("a.root_key"))).alias("moved"),
            ))
        ptr = step.select("ticket_key", "root_key")
        if step.where("moved").limit(1).count() == 0:
            return ptr


def upgrade_chain_tenure(memberships: DataFrame, as_of=None,
                         config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per upgrade chain: its member, first and last ticket, length and whole tenure.

    tenure_days runs from the first ticket's join date to the last ticket's
    termination, or to `as_of` while the chain is open.
    """
    tickets = latest_ticket_rows(memberships).where(F.col("join_date").isNotNull())
    roots = chain_roots(tickets, upgrade_links(tickets, config))
    members = tickets.join(roots, "ticket_key")
    last = F.max_by(F.struct("ticket_key", "location_key", "termination_date"),
                    F.struct("join_date", "ticket_key"))
    out = members.groupBy("root_key").agg(
        F.min("customer_key").alias("customer_key"),
        F.count(F.lit(1)).alias("tickets"),
        F.min("join_date").alias("chain_start"),
        last.alias("last"),
    ).select("root_key", "customer_key", "tickets", "chain_start",
             F.col("last.ticket_key").alias("last_ticket_key"), F.col("last.location_key").alias("location_key"),
             F.col("last.termination_date").alias("chain_end"))
    today = as_of_column(as_of)
    end = F.coalesce(F.col("chain_end"), today)
    days = F.datediff(end, F.col("chain_start"))
    return out.select(
        "customer_key", "location_key", F.col("root_key").alias("first_ticket_key"), "last_ticket_key",
        F.col("tickets").cast("long").alias("tickets"), (F.col("tickets") - 1).cast("long").alias("upgrades"),
        "chain_start", "chain_end", F.col("chain_end").isNull().alias("is_open"),
        days.cast("long").alias("tenure_days"),
        rounded_months(days, F.lit(1), config.days_per_month_numerator,
                       config.days_per_month_denominator).alias("tenure_months"),
    )
