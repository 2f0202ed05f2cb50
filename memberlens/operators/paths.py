"""Sequences of pass events that come before members leave."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.operators.chains import cut_lineage


def event_histories(scoped_events: DataFrame, event_types: DataFrame, scoped_memberships: DataFrame,
                    config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(days, tickets, churned): each history that tickets have, as the event types of one day after the other.

    Events that are the leaving itself, or come on or after a ticket's first
    termination, are left out. Tickets with equal histories share a row, so
    later steps grow with the variety of histories and not with the tickets.
    """
    reason = F.col("cancel_reason")
    ends = scoped_memberships.where("termination_date IS NOT NULL").groupBy("ticket_key").agg(
        F.min("termination_date").alias("ended"), F.coalesce(F.bool_or(reason != config.upgrade_reason), F.lit(False)).alias("left"))
    kept = (scoped_events.select("ticket_key", "event_date", "event_type_key").join(event_types.select("event_type_key", "event_type"), "event_type_key")
            .where(~F.col("event_type").isin(*config.leaving_labels))
            .join(ends, "ticket_key", "left").where("ended IS NULL OR event_date < ended"))
    days = kept.groupBy("ticket_key", "event_date").agg(F.array_sort(F.collect_set("event_type")).alias("types"), F.first("left").alias("left"))
    return (days.groupBy("ticket_key").agg(F.array_sort(F.collect_list(F.struct("event_date", "types"))).alias("days"), F.first("left").alias("left"))
            .groupBy(F.col("days.types").alias("days")).agg(F.count(F.lit(1)).alias("tickets"), F.count_if("left").alias("churned")))


def churn_paths(histories: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Every path that at least min_share of all tickets follow, with how many of them churned.

    A path is one event type or more, each on a later day than the one before;
    other events may lie between. Frequent paths grow by one event a round: each
    history remembers the day on which it first completes the path, and only
    later days can extend it. lift compares a path's churn rate with that of all tickets.
    """
    histories = cut_lineage(histories)
    total, churned = histories.agg(F.sum("tickets"), F.sum("churned")).first()
    base = churned / total if churned else None
    follows = histories.select("*", F.array().cast("array<string>").alias("path"), F.lit(0).alias("done"))
    found = []
    while True:
        later = F.expr("slice(days, done + 1, size(days))")
        longer = (follows.select("*", later.alias("later")).select("*", F.explode(F.array_distinct(F.flatten("later"))).alias("next"))
                  .select("days", "tickets", "churned", F.concat("path", F.array("next")).alias("path"),
                          (F.col("done") + F.array_position(F.transform("later", lambda day: F.array_contains(day, F.col("next"))), True)).cast("int").alias("done")))
        frequent = cut_lineage(longer.groupBy("path").agg(F.sum("tickets").alias("tickets"), F.sum("churned").alias("churned"))
                               .where(F.col("tickets") / F.lit(total) >= min_share))
        found.append(frequent)
        if frequent.isEmpty():
            break
        follows = cut_lineage(longer.join(frequent.select("path"), "path", "left_semi"))
    rate = F.col("churned") / F.col("tickets")
    return reduce(DataFrame.unionAll, found).select(
        "path", "tickets", "churned", rate.alias("churn_rate"), (rate / F.lit(base).cast("double")).alias("lift"))
