"""Membership dues by how long the paying member had belonged when they paid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import month_end
from memberlens.operators.locations import remap_to_current_location
from memberlens.operators.revenue import from_cents, to_cents

PASS = ["location_key", "booking_key", "product_key"]


def pass_terms(scoped_memberships: DataFrame) -> DataFrame:
    """(PASS, terms): the terms of each booked pass, as (join_date, until) with one entry per join date.

    Of tickets that join on one day the longest counts, so there are at most
    as many terms as days, however many tickets or repeated rows a booking has.
    """
    until = F.coalesce("termination_date", F.lit(date(9999, 12, 31)))
    return (scoped_memberships.where("join_date IS NOT NULL AND booking_key IS NOT NULL")
            .groupBy(*PASS, "join_date").agg(F.max(until).alias("until"))
            .groupBy(*PASS).agg(F.collect_list(F.struct("join_date", "until")).alias("terms")))


def dues_by_tenure(revenue: DataFrame, key_map: DataFrame, scoped_memberships: DataFrame, as_of: Column,
                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines and dues per park, finished month and tenure band; refunds are negative.

    A line belongs to the latest joined ticket of its park, booking and product
    that is in force on its date. It is 'after_end' if all joined by then have
    ended, and 'no_ticket' if none has joined. Each line is looked up once in its
    pass's terms, so it never counts twice and no dates are joined by range.
    """
    paid = revenue.where((F.col("membership_revenue") != 0) & (F.col("record_date") < F.trunc(as_of, "month"))).select(
        *PASS, "record_date", to_cents("membership_revenue").alias("cents"))
    lines = remap_to_current_location(paid, key_map).join(pass_terms(scoped_memberships), PASS, "left")
    day = F.col("record_date")
    joined = F.filter("terms", lambda t: t["join_date"] <= day)
    latest = F.array_max(F.transform(F.filter(joined, lambda t: t["until"] >= day), lambda t: t["join_date"]))
    tenure = F.date_diff(day, latest)
    band = F.lit(config.tenure_band_names[0])
    for edge, name in zip(config.tenure_edges, config.tenure_band_names[1:]):
        band = F.when(tenure >= edge, name).otherwise(band)
    band = F.when(latest.isNotNull(), band).when(F.size(joined) > 0, "after_end").otherwise("no_ticket")
    return lines.groupBy("location_key", month_end("record_date").alias("month_end"), band.alias("tenure_band")).agg(
        F.count(F.lit(1)).alias("lines"), from_cents(F.sum("cents")).alias("dues"))
