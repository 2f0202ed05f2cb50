"""Revenue measures: the potentials spine and membership dues.

Revenue is the largest fact, so each measure reads the columns it needs and
aggregates them map-side before any shuffle. Dues and the spine leave a few rows
per park and month. Potentials need the booking's channel, so they keep a row
per booking. Grip-sock quantities shuffle only the lines that carry socks.

Dimension lookups are reduced to one row per key holding match counts first, so
a repeated dimension key still multiplies a revenue line exactly as a row join
would, without joining revenue lines to dimension rows one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import contains_ci, in_exact, month_end
from memberlens.operators.locations import remap_to_current_location

KEY = ["location_key", "month_end"]
_AMOUNT = "decimal(28,2)"


def payment_label_classes(payment_labels: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per payment-label key: how many of its label rows are recurring, new or unnamed."""
    loc = F.col("transaction_location")
    recurring = contains_ci(loc, config.recurring_label_substring)
    return payment_labels.groupBy("payment_label_key").agg(
        F.count_if(loc.isNotNull() & recurring).alias("n_recurring"),
        F.count_if(loc.isNotNull() & ~recurring).alias("n_new"),
        F.count_if(loc.isNull()).alias("n_unnamed"),
    )


def addon_product_counts(products: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per product key: how many of its product rows are in the grip-sock group (exact match)."""
    return products.groupBy("product_key").agg(
        F.count_if(F.col("product_group") == config.addon_product_group).alias("n_addon")
    )


def revenue_booking_months(revenue: DataFrame) -> DataFrame:
    """Summed potentials per (raw location_key, month_end, booking_key); NULL if all are NULL."""
    return (revenue.select("location_key", month_end("record_date").alias("month_end"), "booking_key", "potentials")
            .groupBy("location_key", "month_end", "booking_key").agg(F.sum("potentials").alias("potentials")))


def revenue_months(revenue: DataFrame, payment_labels: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Membership revenue per (raw location_key, month_end) by payment-label class.

    Amounts are exact whole cents. A line counts once per matching label row; a
    line without a label row or with a NULL label is unlabelled once.
    """
    lines = revenue.select("location_key", month_end("record_date").alias("month_end"), "payment_label_key", "membership_revenue").join(
        payment_label_classes(payment_labels, config), "payment_label_key", "left")
    n_rec = F.coalesce(F.col("n_recurring"), F.lit(0))
    n_new = F.coalesce(F.col("n_new"), F.lit(0))
    n_unl = F.when(F.col("n_recurring").isNotNull(), F.col("n_unnamed")).otherwise(F.lit(1))
    cents = to_cents("membership_revenue")
    return lines.groupBy("location_key", "month_end").agg(
        F.sum(cents).alias("total_cents"),
        F.sum(F.when(n_rec > 0, cents * n_rec)).alias("recurring_cents"),
        F.sum(n_rec).alias("recurring_lines"),
        F.sum(F.when(n_new > 0, cents * n_new)).alias("new_cents"),
        F.sum(n_new).alias("new_lines"),
        F.sum(F.when(n_unl > 0, cents * n_unl)).alias("unlabelled_cents"),
        F.sum(n_unl).alias("unlabelled_lines"),
    )


def to_cents(amount: str) -> F.Column:
    """A decimal amount with two places as exact whole cents; sums of longs stay in fast fixed-width code."""
    return (F.col(amount) * 100).cast("long")


def from_cents(cents: F.Column | str) -> F.Column:
    """Whole cents back to an exact decimal(28,2)."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return (c.cast("decimal(26,0)") * F.lit(0.01).cast("decimal(2,2)")).cast(_AMOUNT)


def booking_channel_classes(bookings: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per booking key: how many booking rows it has, and how many are online or in-park."""
    channel = F.col("booking_channel")
    online = in_exact(channel, config.online_channels)
    return bookings.groupBy("booking_key").agg(
        F.count(F.lit(1)).alias("n_bookings"),
        F.count_if(online).alias("n_online"),
        F.count_if(~online).alias("n_inpark"),
    )


def potentials_from_booking_months(scoped_booking_months: DataFrame, bookings: DataFrame,
                                   config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Potentials per (park, transaction month) in total and by the booking's channel.

    Online is an exact match on the online channels; in-park is any other
    non-NULL channel; a NULL or missing booking counts in the total only.
    A NULL record date forms a NULL month.

    A revenue group matched to k booking rows counts k times, an unmatched one
    once with an unknown channel, exactly as a row-by-row left join would.
    """
    classes = booking_channel_classes(bookings, config)
    p = F.col("potentials")
    copies = F.coalesce(F.col("n_bookings"), F.lit(1))
    n_online = F.coalesce(F.col("n_online"), F.lit(0))
    n_inpark = F.coalesce(F.col("n_inpark"), F.lit(0))
    def split(n):
        # Matches of another class add a 0 term, so the term is NULL only when every match is of this class.
        return F.when(n == copies, p * n).otherwise(F.coalesce(p * n, F.lit(0)))

    aggs = [
        F.sum(p * copies).cast("long").alias("potentials_total"),
        F.sum(split(n_inpark)).cast("long").alias("potentials_inpark"),
        F.sum(split(n_online)).cast("long").alias("potentials_online"),
    ]
    return scoped_booking_months.join(classes, "booking_key", "left").groupBy(*KEY).agg(*aggs)


def dues_by_month(revenue: DataFrame, key_map: DataFrame, payment_labels: DataFrame,
                  config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All dues components per (park, month), with line counts to tell absent from zero.

    A label is recurring when its text contains the recurring substring in any
    case. Lines with a NULL, unknown or unnamed label are in neither dues class.
    Refunds are negative and net within their own month.
    """
    return remap_to_current_location(revenue_months(revenue, payment_labels, config), key_map).groupBy(*KEY).agg(
        from_cents(F.sum("total_cents")).alias("total_revenue"),
        from_cents(F.sum("recurring_cents")).alias("recurring_amount"),
        F.sum("recurring_lines").alias("recurring_lines"),
        from_cents(F.sum("new_cents")).alias("new_amount"),
        F.sum("new_lines").alias("new_lines"),
        from_cents(F.sum("unlabelled_cents")).alias("unlabelled_amount"),
        F.sum("unlabelled_lines").alias("unlabelled_lines"),
    )


def spine(revenue: DataFrame, key_map: DataFrame) -> DataFrame:
    """The report's (park, month) rows: any dated revenue line in scope makes its month exist."""
    months = revenue.where(F.col("record_date").isNotNull()).select(
        "location_key", month_end("record_date").alias("month_end")).distinct()
    return remap_to_current_location(months, key_map).distinct()


class RevenueMeasures:
    """The measures of revenue lines for one report. Each aggregates the lines by the keys it needs only."""

    def __init__(self, revenue: DataFrame, key_map: DataFrame, bookings: DataFrame,
                 payment_labels: DataFrame, products: DataFrame,
                 config: ReportConfig = DEFAULT_CONFIG, recorded_before=None):
        """`recorded_before` (a date column) limits the park-month measures to lines dated before it.

        The filter is on the stored date column, so it reaches the Parquet scan;
        grip-sock quantities always read every line, since they count all dates.
        `products` is used by the grip-sock quantities only.
        """
        self.config = config
        self._revenue = revenue
        self._key_map = key_map
        self._bookings = bookings
        self._payment_labels = payment_labels
        self._products = products
        self._dated = revenue if recorded_before is None else revenue.where(F.col("record_date") < recorded_before)

    def potentials(self) -> DataFrame:
        return potentials_from_booking_months(
            remap_to_current_location(revenue_booking_months(self._dated), self._key_map), self._bookings, self.config)

    def dues(self) -> DataFrame:
        return dues_by_month(self._dated, self._key_map, self._payment_labels, self.config)

    def spine(self) -> DataFrame:
        return spine(self._dated, self._key_map)

    def addon_quantity_by_booking(self) -> DataFrame:
        """Grip-sock quantity per booking over all revenue lines, any park or date."""
        return addon_quantity_by_booking(self._revenue, self._products, self.config)


def addon_quantity_by_booking(revenue: DataFrame, products: DataFrame,
                              config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(booking_key, sock_qty_raw): positive ticket quantities on grip-sock products, summed per booking.

    A line counts once per grip-sock row of its product key. Only lines with a
    booking, a positive quantity and a grip-sock product reach the shuffle, so
    bookings without socks have no row here.
    """
    socks = addon_product_counts(products, config).where(F.col("n_addon") > 0)
    qty = F.col("ticket_quantity")
    return (
        revenue.select("booking_key", "product_key", "ticket_quantity")
        .where(F.col("booking_key").isNotNull() & (qty > 0))
        .join(socks, "product_key", "inner")
        .groupBy("booking_key")
        .agg(F.sum(qty * F.col("n_addon")).cast("long").alias("sock_qty_raw"))
    )


def recurring_dues_from(dues: DataFrame) -> DataFrame:
    return dues.where(F.col("recurring_lines") > 0).select(
        *KEY, F.col("recurring_amount").alias("recurring_dues_collected"))


def new_dues_from(dues: DataFrame) -> DataFrame:
    return dues.where(F.col("new_lines") > 0).select(
        *KEY, F.col("new_amount").alias("new_dues_collected_with_refunds"))


def dues_summary_from(dues: DataFrame) -> DataFrame:
    return dues.where((F.col("recurring_lines") > 0) | (F.col("new_lines") > 0)).select(
        *KEY,
        F.when(F.col("recurring_lines") > 0, F.col("recurring_amount")).alias("recurring_dues_collected"),
        F.when(F.col("new_lines") > 0, F.col("new_amount")).alias("new_dues_collected_with_refunds"),
    )


def dues_reconciliation(revenue: DataFrame, key_map: DataFrame, payment_labels: DataFrame,
                        config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Total membership revenue per (park, month) split into recurring, new and unlabelled parts.

    Each part is 0 when it has no lines, so with unique label keys the parts add
    up to the total.
    """
    d = dues_by_month(revenue, key_map, payment_labels, config)
    zero = F.lit(0).cast(_AMOUNT)
    return d.select(
        *KEY,
        F.coalesce("total_revenue", zero).cast(_AMOUNT).alias("total_revenue"),
        F.coalesce("recurring_amount", zero).cast(_AMOUNT).alias("recurring"),
        F.coalesce("new_amount", zero).cast(_AMOUNT).alias("new"),
        F.coalesce("unlabelled_amount", zero).cast(_AMOUNT).alias("unlabelled"),
        F.col("unlabelled_lines").cast("long").alias("unlabelled_rows"),
    )


def dues_by_payment_label(revenue: DataFrame, key_map: DataFrame, payment_labels: DataFrame,
                          config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Membership revenue per (park, transaction month, payment label) with the label's dues class."""
    lines = remap_to_current_location(
        revenue.select("location_key", "record_date", "payment_label_key", "membership_revenue"),
        key_map,
    )
    labelled = lines.join(
        payment_labels.select("payment_label_key", "transaction_location"), "payment_label_key", "left")
    loc = F.col("transaction_location")
    return (
        labelled.withColumn("month_end", month_end("record_date"))
        .groupBy("location_key", "month_end", "payment_label_key", "transaction_location")
        .agg(
            from_cents(F.sum(to_cents("membership_revenue"))).alias("amount"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "location_key", "month_end", "payment_label_key", "transaction_location",
            F.when(loc.isNotNull(), contains_ci(loc, config.recurring_label_substring)).alias("is_recurring"),
            "amount", "rows",
        )
    )
