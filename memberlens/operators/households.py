"""Households: customers tied to each other by who holds a pass and who bought it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.operators.chains import cut_lineage
from memberlens.operators.people import UNKNOWN_CUSTOMER


def tie_to_least(links: DataFrame) -> DataFrame:
    """(a, b): each linked key a with the least key b that links (a, b) lead to; the least keys have no row.

    Every round ties the larger, then the smaller neighbours of a key to the
    least one around it, until no tie changes. Rounds need only minima by key
    and joins with them, so a buyer of very many passes is never gathered in one place.
    """
    ties = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while (state := ties.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = ties.union(ties.select("b", "a"))
        around = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        ties = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        below = ties.groupBy("a").agg(F.min("b").alias("low"))
        ties = cut_lineage(ties.join(below, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                           .union(below).distinct())
    return ties


def member_households(memberships: DataFrame, as_of: Column) -> DataFrame:
    """One row per known customer: the household, its number of customers, of tickets and of tickets active on as_of.

    A household is named by its least customer key. Unknown holders and buyers
    (NULL or UNKNOWN_CUSTOMER) tie nobody together and have no row. A ticket
    counts once however many rows it has, and is active if one of them is.
    """
    known = lambda name: F.when(F.col(name) != UNKNOWN_CUSTOMER, F.col(name))
    active = (F.col("join_date") <= as_of) & (F.col("termination_date").isNull() | (F.col("termination_date") > as_of))
    rows = memberships.select("ticket_key", known("customer_key").alias("a"), known("purchasing_customer_key").alias("b"),
                              F.coalesce(active, F.lit(False)).alias("active"))
    ties = tie_to_least(rows.select("a", "b"))
    customers = rows.select(F.explode(F.array("a", "b")).alias("a")).where("a IS NOT NULL").distinct().join(ties, "a", "left").select(
        F.col("a").alias("customer_key"), F.coalesce("b", "a").alias("household_key"))
    # Holder and buyer of a row share a household, so either of them leads to it.
    tickets = (rows.select("ticket_key", F.coalesce("a", "b").alias("customer_key"), "active")
               .groupBy("ticket_key", "customer_key").agg(F.bool_or("active").alias("active"))
               .join(customers, "customer_key").groupBy("household_key", "ticket_key").agg(F.bool_or("active").alias("active"))
               .groupBy("household_key").agg(F.count("ticket_key").alias("household_tickets"), F.count_if("active").alias("household_active_tickets")))
    sizes = customers.groupBy("household_key").agg(F.count(F.lit(1)).alias("household_customers"))
    return customers.join(sizes.join(tickets, "household_key"), "household_key").select(
        "customer_key", "household_key", "household_customers", "household_tickets", "household_active_tickets")
