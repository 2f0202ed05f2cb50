"""Membership pass events: reactivations and monthly counts per event type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import month_end

KEY = ["location_key", "month_end"]


def reactivations_from(scoped_events: DataFrame, event_types: DataFrame,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distinct tickets with a reactivation event per (park, event month).

    The event type is matched by its exact label, so a legacy label with other
    case or spacing does not count. Event tickets need not exist in memberships.
    """
    reactivation = event_types.where(F.col("event_type") == config.reactivation_label).select("event_type_key")
    return (
        scoped_events.join(reactivation, "event_type_key", "left_semi")
        .withColumn("month_end", month_end("event_date"))
        .groupBy(*KEY)
        .agg(F.count_distinct("ticket_key").alias("members_reactivated"))
    )


def event_type_monthly_counts_from(scoped_events: DataFrame, event_types: DataFrame) -> DataFrame:
    """Distinct tickets and event rows per (park, event month, event type label as stored)."""
    return (
        scoped_events.join(event_types.select("event_type_key", "event_type"), "event_type_key", "inner")
        .withColumn("month_end", month_end("event_date"))
        .groupBy("location_key", "month_end", "event_type")
        .agg(F.count_distinct("ticket_key").alias("tickets"), F.count(F.lit(1)).alias("events"))
    )
