"""Where each park's new members come from: first tickets, upgrades, second passes and returns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import month_end
from memberlens.operators.people import UNKNOWN_CUSTOMER

ORIGINS = ("first_time", "returning", "additional", "upgraded", "unknown_customer")
#: The day number of tickets that have not ended.
OPEN = 10**7


def _day(date_col: str) -> Column:
    return F.unix_date(F.col(date_col))


def ticket_changes(memberships: DataFrame) -> DataFrame:
    """(customer_key, ticket_key, day, begun, open): the days on which a ticket counts as begun before, and as open.

    `begun` is 1 on the day after the ticket's first join. `open` is 1 where a
    stretch between joining and ending starts and -1 where it stops. Rows of one
    ticket that overlap make one stretch, so a running sum never exceeds 1.
    """
    rows = (memberships.where(F.col("join_date").isNotNull() & F.col("ticket_key").isNotNull() & (F.col("customer_key") != UNKNOWN_CUSTOMER))
            .select("customer_key", "ticket_key", (_day("join_date") + 1).alias("start"), F.coalesce(_day("termination_date"), F.lit(OPEN)).alias("end")).distinct())
    before = Window.partitionBy("customer_key", "ticket_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    held = F.greatest("start", F.max("end").over(before))
    first = F.count(F.lit(1)).over(before) == 0
    change = lambda day, begun, is_open: F.struct(day.alias("day"), F.lit(begun).alias("begun"), F.lit(is_open).alias("open"))
    stretches = rows.select("*", held.alias("from"), first.alias("first"))
    some = F.array(F.when(F.col("first"), change(F.col("start"), 1, 0)),
                   F.when(F.col("from") < F.col("end"), change(F.col("from"), 0, 1)),
                   F.when(F.col("from") < F.col("end"), change(F.col("end"), 0, -1)))
    return stretches.select("customer_key", "ticket_key", F.explode(some).alias("c")).where("c IS NOT NULL").select("customer_key", "ticket_key", "c.*")


def _on_days(changes: DataFrame, asked: DataFrame, *key: str) -> DataFrame:
    """How many tickets of the key have begun and are open on each of its days in `asked`.

    Changes are summed by day before the running sum, so a key has no more rows than the calendar has days.
    """
    asked_days = asked.select(*key, "day", F.lit(0).alias("begun"), F.lit(0).alias("open"), F.lit(1).alias("asked"))
    so_far = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.select(*key, "day", "begun", "open", F.lit(0).alias("asked")).union(asked_days)
            .groupBy(*key, "day").agg(F.sum("begun").alias("begun"), F.sum("open").alias("open"), F.max("asked").alias("asked"))
            .select(*key, "day", "asked", F.sum("begun").over(so_far).alias("begun"), F.sum("open").over(so_far).alias("open"))
            .where("asked = 1").drop("asked"))


def new_member_origins(scoped_memberships: DataFrame, memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """New members per park and join month by what their customer held before, at any park.

    scoped_memberships are re-keyed to current parks; memberships are all rows.
    A new member is upgraded if an earlier ticket ended by an upgrade on the new
    one's first day, additional if an earlier one was still open after that day,
    returning if all had ended, else first-time. Tickets joining on the same day
    are not earlier than each other. Unknown customers are a class of their own.

    No ticket is paired with another. Each customer's tickets are counted by day,
    and the new ticket's own share is taken off.
    """
    ticket = ["location_key", "month_end", "ticket_key"]
    new = (scoped_memberships.where("join_date IS NOT NULL AND ticket_key IS NOT NULL")
           .groupBy("location_key", month_end("join_date").alias("month_end"), "ticket_key", "customer_key").agg(F.min(_day("join_date")).alias("joined"))
           .select(*ticket, "customer_key", F.min("joined").over(Window.partitionBy(*ticket)).alias("day")))
    changes = ticket_changes(memberships)
    known = new.where(F.col("customer_key") != UNKNOWN_CUSTOMER)
    customers = _on_days(changes, known, "customer_key")
    own = _on_days(changes, known, "customer_key", "ticket_key").withColumnsRenamed({"begun": "own_begun", "open": "own_open"})
    upgrades = (memberships.where(F.col("cancel_reason") == config.upgrade_reason)
                .select("customer_key", "ticket_key", _day("join_date").alias("joined"), F.explode(F.array(_day("upgrade_date"), _day("termination_date"))).alias("day"))
                .where("joined < day").groupBy("customer_key", "day").agg(F.min("ticket_key").alias("least"), F.max("ticket_key").alias("greatest")))
    seen = (new.join(own, ["customer_key", "ticket_key", "day"], "left").join(customers, ["customer_key", "day"], "left")
            .join(upgrades.where(F.col("customer_key") != UNKNOWN_CUSTOMER), ["customer_key", "day"], "left"))
    some = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    judged = seen.groupBy(*ticket).agg(
        (~some(F.col("customer_key") != UNKNOWN_CUSTOMER)).alias("unknown_customer"),
        some((F.col("least") != F.col("ticket_key")) | (F.col("greatest") != F.col("ticket_key"))).alias("upgraded"),
        some(F.col("open") > F.col("own_open")).alias("additional"),
        some(F.col("begun") > F.col("own_begun")).alias("returning"))
    checks = ("returning", "additional", "upgraded", "unknown_customer")  # a later one goes before
    origin = reduce(lambda so_far, name: F.when(F.col(name), name).otherwise(so_far), checks, F.lit("first_time"))
    return judged.groupBy("location_key", "month_end").agg(*[F.count_if(origin == name).alias(name) for name in ORIGINS])
