"""Add-on sales attached to new memberships: parent add-ons and grip socks.

Grip socks are bought on the same booking (transaction) as a membership. The
bridge works at three grains: the booking (socks bought, whether it was sold
in-park), the booking within a park and join month (capped at its tickets),
and the park-month (sums of the caps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import contains_ci, in_exact, month_end

KEY = ["location_key", "month_end"]


def parent_addon_products(products: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Product keys whose name followed directly by the parent product name contains the add-on word."""
    text = F.concat(F.coalesce("product_name", F.lit("")), F.coalesce("parent_product_name", F.lit("")))
    return products.where(contains_ci(text, config.parent_addon_substring)).select("product_key").distinct()


def current_birth_years(customers: DataFrame) -> DataFrame:
    """Distinct (customer_key, birth year) over current customer versions with a birth date."""
    return (
        customers.where((F.col("is_current") == 1) & F.col("birth_date").isNotNull())
        .select("customer_key", F.year("birth_date").alias("birth_year"))
        .distinct()
    )


def parent_addons_from(scoped_memberships: DataFrame, products: DataFrame, customers: DataFrame,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Parent add-on tickets per (park, join month), and those held by a minor.

    The minor test is a calendar-year difference strictly between the configured
    bounds, against any current version of the member's customer row; a missing,
    non-current or undated customer counts as an add-on only. Only add-on rows
    are joined to customers, on a distinct (customer, birth year) table, so the
    join neither multiplies tickets nor shuffles the whole membership table.
    """
    addon_rows = (
        scoped_memberships.where(F.col("join_date").isNotNull())
        .select("location_key", "ticket_key", "product_key", "customer_key", "join_date")
        .join(parent_addon_products(products, config), "product_key", "left_semi")
    )
    years = F.year("join_date") - F.col("birth_year")
    minor = (years > config.minor_min_years_exclusive) & (years < config.minor_max_years_exclusive)
    per_ticket = (
        addon_rows.join(current_birth_years(customers), "customer_key", "left")
        .withColumn("month_end", month_end("join_date"))
        .groupBy("location_key", "month_end", "ticket_key")
        .agg(F.coalesce(F.bool_or(F.coalesce(minor, F.lit(False))), F.lit(False)).alias("minor"))
    )
    has_ticket = F.col("ticket_key").isNotNull()
    return per_ticket.groupBy(*KEY).agg(
        F.count_if(has_ticket).alias("new_members_parent_addons"),
        F.count_if(has_ticket & F.col("minor")).alias("parent_addons_under18"),
    )


def booking_addon_bridge_from(scoped_memberships: DataFrame, addon_qty_by_booking: DataFrame,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per booking of a joined scoped ticket: grip socks bought on it and whether it sold in-park.

    `addon_qty_by_booking` holds (booking_key, sock_qty_raw) over all revenue.
    A NULL booking forms one row with no socks.
    """
    inpark = F.when(~in_exact("channel", config.online_channels), 1).otherwise(0)
    flags = (
        scoped_memberships.where(F.col("join_date").isNotNull())
        .groupBy("booking_key").agg(F.max(inpark).cast("int").alias("is_inpark"))
    )
    return flags.join(addon_qty_by_booking, "booking_key", "left").select(
        "booking_key", F.coalesce("sock_qty_raw", F.lit(0)).cast("long").alias("sock_qty_raw"), "is_inpark")


def capped_addon_attachment_from(scoped_memberships: DataFrame, bridge: DataFrame) -> DataFrame:
    """Grip socks per (park, join month), capped per booking at its distinct tickets there."""
    per_booking = (
        scoped_memberships.where(F.col("join_date").isNotNull() & F.col("booking_key").isNotNull())
        .withColumn("month_end", month_end("join_date"))
        .groupBy("location_key", "month_end", "booking_key")
        .agg(F.count_distinct("ticket_key").alias("tickets"))
    )
    capped = per_booking.join(bridge.where(F.col("booking_key").isNotNull()), "booking_key", "inner").select(
        *KEY, "is_inpark", F.least(F.col("sock_qty_raw"), F.col("tickets")).alias("capped"))
    return capped.groupBy(*KEY).agg(
        F.sum("capped").cast("long").alias("socks_w_mbr_capped"),
        F.sum(F.when(F.col("is_inpark") == 1, F.col("capped")).otherwise(F.lit(0))).cast("long")
        .alias("socks_w_mbr_capped_inpark"),
    )


def addon_attach_rate_from(spine: DataFrame, capped: DataFrame, new_members: DataFrame) -> DataFrame:
    """Capped in-park socks per in-park new member on each spine row; NULL when undefined."""
    j = (
        spine.join(capped.select(*KEY, "socks_w_mbr_capped_inpark"), KEY, "left")
        .join(new_members.select(*KEY, "new_members_inpark"), KEY, "left")
    )
    return j.select(*KEY, F.try_divide(F.col("socks_w_mbr_capped_inpark").cast("double"),
                                       F.col("new_members_inpark").cast("double"))
                    .alias("sock_attach_rate_inpark"))


def addon_attachment_report_from(spine: DataFrame, capped: DataFrame, new_members: DataFrame) -> DataFrame:
    """Capped socks, in-park new members and the attach rate on each spine row."""
    j = (
        spine.join(capped.select(*KEY, "socks_w_mbr_capped", "socks_w_mbr_capped_inpark"), KEY, "left")
        .join(new_members.select(*KEY, "new_members_inpark"), KEY, "left")
    )
    return j.select(
        *KEY, "socks_w_mbr_capped", "socks_w_mbr_capped_inpark", "new_members_inpark",
        F.try_divide(F.col("socks_w_mbr_capped_inpark").cast("double"),
                     F.col("new_members_inpark").cast("double")).alias("sock_attach_rate_inpark"))
