"""Memberships in force that recurring billing did not reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import in_exact
from memberlens.operators.lifecycle import as_of_column
from memberlens.operators.locations import remap_to_current_location
from memberlens.operators.revenue import payment_label_classes
from memberlens.operators.tenure_dues import PASS

UNKNOWN_PRODUCT = -1


def charge_days(revenue: DataFrame, key_map: DataFrame, payment_labels: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(PASS, charged): the days on which a recurring charge above 0 reached each booked pass."""
    recurring = payment_label_classes(payment_labels, config).where("n_recurring > 0")
    lines = (revenue.where("membership_revenue > 0 AND booking_key IS NOT NULL AND record_date IS NOT NULL")
             .join(recurring, "payment_label_key", "left_semi").select(*PASS, "record_date"))
    return remap_to_current_location(lines, key_map).groupBy(*PASS).agg(F.collect_set("record_date").alias("charged"))


def billing_gaps(scoped_memberships: DataFrame, revenue: DataFrame, key_map: DataFrame, payment_labels: DataFrame, scoped_events: DataFrame,
                 event_types: DataFrame, as_of=None, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stretches of more than a billing cycle in which no recurring charge reached a membership in force.

    All tickets of one park, booking and product are one membership. It runs from
    the first join to the last end, or to as_of while a ticket is open. Joining
    counts as paid. `paused` tells gaps in which one of its tickets was paused or
    frozen, so that nothing may be owed. Charges and pauses are kept as sets of
    days per membership, which the calendar bounds.
    """
    today = as_of_column(as_of)
    held = scoped_memberships.where((F.col("join_date") < today) & F.col("booking_key").isNotNull() & (F.col("product_key") != UNKNOWN_PRODUCT))
    tickets = held.groupBy(*PASS, "ticket_key").agg(
        F.min("join_date").alias("start"), F.max(F.least(F.coalesce("termination_date", today), today)).alias("end"))
    runs = tickets.groupBy(*PASS).agg(F.min("start").alias("start"), F.max("end").alias("end"), F.count("ticket_key").alias("tickets"))
    paid = F.filter(F.coalesce("charged", F.array().cast("array<date>")), lambda day: day.between(F.col("start"), F.col("end")))
    days = F.array_sort(F.array_union(F.array("start"), paid))
    gaps = (runs.join(charge_days(revenue, key_map, payment_labels, config), PASS, "left")
            .select(*PASS, "tickets", "end", days.alias("days")).select("*", F.posexplode("days").alias("at", "gap_from"))
            .withColumn("gap_to", F.coalesce(F.get("days", F.col("at") + 1), "end"))
            .withColumn("gap_days", F.date_diff("gap_to", "gap_from")).where(F.col("gap_days") > config.cycle_days))
    pausing = event_types.where(in_exact("event_type", config.pausing_labels))
    pauses = (scoped_events.join(pausing, "event_type_key", "left_semi").select("ticket_key", "event_date").distinct()
              .join(tickets.select(*PASS, "ticket_key"), "ticket_key").groupBy(*PASS).agg(F.collect_set("event_date").alias("pauses")))
    paused = F.exists("pauses", lambda day: day.between(F.col("gap_from"), F.col("gap_to")))
    return gaps.join(pauses, PASS, "left").select(*PASS, "gap_from", "gap_to", "gap_days", "tickets", F.coalesce(paused, F.lit(False)).alias("paused"))
