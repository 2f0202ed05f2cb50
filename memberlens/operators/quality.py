"""Input quality: repeated tickets, orphan references, late loads, rule counts and quarantine.

Loads are not cleaned upstream: tickets repeat with conflicting states, facts
point at keys that have no dimension row, and rows arrive long after their
month closed. These reports measure that before the monthly report is trusted.
Every check aggregates per key first (map-side), so a hot key is reduced
before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.functions import month_end
from memberlens.sources.schemas import SCHEMAS

# Reference pairs checked for orphans: (fact table, fact column, referenced table, referenced column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("memberships", "location_key", "locations", "location_key"),
    ("revenue", "location_key", "locations", "location_key"),
    ("bookings", "location_key", "locations", "location_key"),
    ("membership_events", "location_key", "locations", "location_key"),
    ("survey_responses", "location_key", "locations", "location_key"),
    ("memberships", "product_key", "products", "product_key"),
    ("revenue", "product_key", "products", "product_key"),
    ("memberships", "booking_key", "bookings", "booking_key"),
    ("revenue", "booking_key", "bookings", "booking_key"),
    ("memberships", "customer_key", "customers", "customer_key"),
    ("revenue", "payment_label_key", "payment_labels", "payment_label_key"),
    ("membership_events", "ticket_key", "memberships", "ticket_key"),
    ("membership_events", "event_type_key", "event_types", "event_type_key"),
    ("survey_responses", "survey_key", "surveys", "survey_key"),
    ("survey_responses", "answer_key", "survey_answers", "answer_key"),
)


def duplicate_ticket_report(memberships: DataFrame) -> DataFrame:
    """Tickets on two or more membership rows, with how many distinct versions they have.

    Rows are first collapsed to distinct rows over all columns (NULLs equal),
    then counted per ticket.
    """
    cols = memberships.columns
    distinct_rows = memberships.where(F.col("ticket_key").isNotNull()).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("ticket_key").agg(
            F.sum("copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("row_count") >= 2)
        .select("ticket_key", F.col("row_count").cast("long").alias("row_count"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
                (F.col("distinct_rows") > 1).alias("conflicting"), "first_loaded_at", "last_loaded_at")
    )


def orphan_keys(fact: DataFrame, fact_column: str, referenced: DataFrame, referenced_column: str) -> DataFrame:
    """Non-NULL values of `fact_column` with no row in `referenced`, with the fact rows carrying each."""
    values = (fact.where(F.col(fact_column).isNotNull())
              .groupBy(F.col(fact_column).alias("key_value")).agg(F.count(F.lit(1)).alias("rows")))
    keys = referenced.select(F.col(referenced_column).alias("key_value")).distinct()
    return values.join(keys, "key_value", "left_anti")


def orphan_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan reference values across all fact-to-dimension references."""
    parts = [
        orphan_keys(tables[ft], fc, tables[rt], rc).select(
            F.lit(ft).alias("fact_table"), F.lit(fc).alias("fact_column"),
            F.col("key_value").cast("long").alias("key_value"), F.col("rows").cast("long").alias("rows"))
        for ft, fc, rt, rc in REFERENCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_row_report(memberships: DataFrame, revenue: DataFrame, membership_events: DataFrame,
                    grace_days: int = 0) -> DataFrame:
    """Fact rows per table and event month, and how many were loaded after the month closed.

    A row is late when its load time is at or after midnight starting the day
    `month_end + 1 + grace_days`; its lag is the whole days from that midnight.
    A membership row's event date is its termination date if set, else its join date.
    """
    sources = [
        ("memberships", memberships.select(
            F.coalesce("termination_date", "join_date").alias("event_date"), "loaded_at")),
        ("revenue", revenue.select(F.col("record_date").alias("event_date"), "loaded_at")),
        ("membership_events", membership_events.select("event_date", "loaded_at")),
    ]
    rows = None
    for name, df in sources:
        part = df.where(F.col("event_date").isNotNull()).select(F.lit(name).alias("table_name"), "*")
        rows = part if rows is None else rows.unionByName(part)
    me = month_end("event_date")
    cutoff_day = F.date_add(me, 1 + grace_days)
    cutoff = cutoff_day.cast("timestamp_ntz")
    late = F.col("loaded_at") >= cutoff
    lag = F.datediff(F.to_date("loaded_at"), cutoff_day)
    return (
        rows.select("table_name", me.alias("month_end"), late.alias("late"), F.when(late, lag).alias("lag"))
        .groupBy("table_name", "month_end")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"),
             F.max("lag").cast("long").alias("max_lag_days"))
    )


def _row_digest(df: DataFrame) -> F.Column:
    """A SHA-256 digest of a whole row, the same only for equal rows: each value goes in with its length, NULL as a dash."""
    texts = [F.col(c).cast("string") for c in df.columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _table_checks(name: str, df: DataFrame) -> DataFrame:
    """null_key, repeated_key and repeated_row counts of one table, with its row count.

    Rows are compared by digests, so that no shuffle carries whole rows.
    """
    key = df.columns[0]
    distinct_rows = df.select(key, _row_digest(df).alias("digest")).groupBy(key, "digest").agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("copies").alias("n"), F.sum(F.col("copies") - 1).alias("extra"))
    k = F.col(key)
    stats = per_key.agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(k.isNull(), F.col("n"))).alias("null_key"),
        F.sum(F.when(k.isNotNull() & (F.col("n") > 1), F.col("n"))).alias("repeated_key"),
        F.sum("extra").alias("repeated_row"),
    )
    checks = F.array(
        F.struct(F.lit("null_key").alias("check_name"), F.lit(key).alias("column_name"),
                 F.col("null_key").alias("failing_rows")),
        F.struct(F.lit("repeated_key").alias("check_name"), F.lit(key).alias("column_name"),
                 F.col("repeated_key").alias("failing_rows")),
        F.struct(F.lit("repeated_row").alias("check_name"), F.lit("*").alias("column_name"),
                 F.col("repeated_row").alias("failing_rows")),
    )
    return stats.select(F.lit(name).alias("table_name"), F.col("total_rows"), F.explode(checks).alias("c")).select(
        "table_name", "c.check_name", "c.column_name",
        F.coalesce(F.col("c.failing_rows"), F.lit(0)).cast("long").alias("failing_rows"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
    )


def input_quality_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rule violations in every input table: NULL and repeated keys, repeated rows, orphan references.

    The output has a fixed set of rows; checks without failures show 0.
    """
    per_table = None
    for name in SCHEMAS:
        part = _table_checks(name, tables[name])
        per_table = part if per_table is None else per_table.unionByName(part)
    totals = per_table.where(F.col("check_name") == "null_key").select("table_name", "total_rows")
    orphans = orphan_key_report(tables).groupBy("fact_table", "fact_column").agg(
        F.sum("rows").alias("failing_rows"))
    spark = per_table.sparkSession
    pairs = spark.createDataFrame([(ft, fc) for ft, fc, _, _ in REFERENCES], "table_name string, column_name string")
    orphan_rows = (
        pairs.join(orphans, (F.col("table_name") == F.col("fact_table")) & (F.col("column_name") == F.col("fact_column")),
                   "left")
        .join(totals, "table_name", "left")
        .select("table_name", F.lit("orphan").alias("check_name"), "column_name",
                F.coalesce("failing_rows", F.lit(0)).cast("long").alias("failing_rows"),
                F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"))
    )
    return per_table.unionByName(orphan_rows)


def quarantine_memberships(memberships: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split membership rows into (accepted, quarantined); quarantined rows carry a reject_reason.

    Reasons, first match wins: 'null_ticket', 'unknown_location' (no locations
    row of that key, in or out of scope), 'ends_before_join'. Accepted plus
    quarantined is exactly the input multiset.
    """
    known = locations.select(F.col("location_key").alias("_known_location")).distinct()
    flagged = memberships.join(known, memberships["location_key"] == known["_known_location"], "left")
    reason = (
        F.when(F.col("ticket_key").isNull(), "null_ticket")
        .when(F.col("_known_location").isNull(), "unknown_location")
        .when(F.col("termination_date") < F.col("join_date"), "ends_before_join")
    )
    with_reason = flagged.withColumn("reject_reason", reason).drop("_known_location")
    accepted = with_reason.where(F.col("reject_reason").isNull()).drop("reject_reason")
    quarantined = with_reason.where(F.col("reject_reason").isNotNull())
    return accepted, quarantined
