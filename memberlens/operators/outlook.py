"""What members are worth and which of them are about to leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import in_exact, month_end, month_end_of_index, month_index
from memberlens.operators.lifecycle import as_of_column
from memberlens.operators.revenue import from_cents, to_cents

#: Tickets older than so many billing cycles share one tenure class.
OLDEST_CYCLE = 12
#: A cell's churn rate is drawn towards that of its wider group as if by so many tickets.
PRIOR_TICKETS = 30


def cohort_lifetime_dues(scoped_memberships: DataFrame, scoped_revenue: DataFrame, as_of=None) -> DataFrame:
    """Cumulative membership dues per join cohort and month since joining, up to the last finished month.

    A booking belongs to the month of its earliest join. Its dues before that
    month count in month 0. Members are the distinct tickets that joined in the
    cohort's month; later ones on the same booking add dues only.
    """
    booked = scoped_memberships.where("join_date IS NOT NULL AND booking_key IS NOT NULL").select(
        "location_key", "booking_key", "ticket_key", month_index("join_date").alias("joined"))
    bookings = booked.groupBy("location_key", "booking_key").agg(F.min("joined").alias("cohort"))
    members = (booked.join(bookings, ["location_key", "booking_key"]).groupBy("location_key", "cohort", "ticket_key")
               .agg(F.min("joined").alias("joined")).groupBy("location_key", "cohort")
               .agg(F.count(F.when(F.col("joined") == F.col("cohort"), F.col("ticket_key"))).alias("members")))
    # Lines without membership revenue change no sum, and most lines have none.
    paid = (scoped_revenue.where("booking_key IS NOT NULL AND record_date IS NOT NULL AND membership_revenue <> 0")
            .groupBy("location_key", "booking_key", month_index("record_date").alias("paid"))
            .agg(F.sum(to_cents("membership_revenue")).alias("cents")))
    dues = (paid.join(bookings, ["location_key", "booking_key"])
            .groupBy("location_key", "cohort", F.greatest(F.col("paid") - F.col("cohort"), F.lit(0)).alias("months_since_join"))
            .agg(F.sum("cents").alias("cents")))
    last = month_index(as_of_column(as_of)) - 1
    months = members.where(F.col("cohort") <= last).select(
        "*", F.explode(F.sequence(F.lit(0), last - F.col("cohort"))).alias("months_since_join"))
    so_far = Window.partitionBy("location_key", "cohort").orderBy("months_since_join").rowsBetween(Window.unboundedPreceding, 0)
    cents = F.coalesce("cents", F.lit(0).cast("long"))
    return months.join(dues, ["location_key", "cohort", "months_since_join"], "left").select(
        "location_key", month_end_of_index("cohort").alias("cohort_month"), "months_since_join", "members",
        from_cents(cents).alias("dues"), from_cents(F.sum(cents).over(so_far)).cast("decimal(38,2)").alias("cumulative_dues"),
    ).withColumn("dues_per_member", F.try_divide(F.col("cumulative_dues").cast("double"), F.col("members").cast("double")))


def payment_failure_outcomes(scoped_events: DataFrame, event_types: DataFrame, memberships: DataFrame, as_of=None,
                             config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """What became of members within a billing cycle after a failed payment, per park and month.

    Each failure (park, ticket, day) has the first outcome that applies: its
    ticket is unknown, was lost over the payment, left for another reason, had
    ended before, can't be judged yet, or was kept.
    """
    types = event_types.where(F.col("event_type") == config.payment_failure_label).select("event_type_key")
    failures = scoped_events.join(types, "event_type_key", "left_semi").select("location_key", "ticket_key", "event_date").distinct()
    tickets = memberships.where("ticket_key IS NOT NULL").select("ticket_key", "termination_date", "cancel_reason", F.lit(True).alias("known"))
    day, ended, reason = F.col("event_date"), F.col("termination_date"), F.col("cancel_reason")
    within = ended.between(day, F.date_add(day, config.cycle_days))
    over_payment = F.coalesce(in_exact(reason, config.involuntary_reasons), F.lit(False))
    upgraded = F.coalesce(reason == config.upgrade_reason, F.lit(False))
    some = lambda condition: F.coalesce(F.bool_or(condition), F.lit(False))
    judged = failures.join(tickets, "ticket_key", "left").groupBy("location_key", "ticket_key", "event_date").agg(
        some(F.col("known")).alias("known"), some(within & over_payment).alias("lost"),
        some(within & ~over_payment & ~upgraded).alias("left_other"),
        F.bool_and(F.coalesce(ended < day, F.lit(False))).alias("ended_before"))
    outcome = (F.when(~F.col("known"), "unknown_ticket").when(F.col("lost"), "lost").when(F.col("left_other"), "left_other")
               .when(F.col("ended_before"), "ended_before")
               .when(F.date_add(day, config.cycle_days) > as_of_column(as_of), "pending").otherwise("kept"))
    return judged.groupBy("location_key", month_end("event_date").alias("month_end")).agg(
        F.count("*").alias("failures"),
        *[F.count_if(outcome == x).alias(x) for x in ("lost", "left_other", "kept", "pending", "ended_before", "unknown_ticket")])


def churn_risk_scores(scoped_memberships: DataFrame, membership_events: DataFrame, as_of=None,
                      config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The chance that each active ticket churns within one billing cycle from as_of on.

    Time before as_of is cut into billing cycles. Every ticket that was active at
    a cycle's start tells whether it churned in it. The rates are learned by
    tenure and by the ticket's latest event in the cycle before, so only what was
    known at the time counts. Tickets without such an event form a class.
    """
    today, days = as_of_column(as_of), config.cycle_days
    ended = F.coalesce(F.col("termination_date") < today, F.lit(False))
    churned = F.coalesce(ended & (F.col("cancel_reason") != config.upgrade_reason), F.lit(False))
    age = F.datediff(today, F.col("join_date"))
    # Cycle 0 starts at as_of and is the one to foretell; cycle n starts n cycles earlier.
    last = F.when(ended, F.ceil(F.datediff(today, F.col("termination_date")) / days)).otherwise(F.lit(0)).cast("int")
    cycles = (scoped_memberships.where(F.col("join_date") < today)
              .select("location_key", "ticket_key", age.alias("age"), churned.alias("churned"), last.alias("last"),
                      F.floor((age - 1) / days).cast("int").alias("first"))
              .where("last <= first").select("*", F.explode(F.sequence("last", "first")).alias("cycle"))
              .select("location_key", "ticket_key", "cycle", (F.col("churned") & (F.col("cycle") == F.col("last"))).alias("churned"),
                      F.least(F.floor(F.col("age") / days) - F.col("cycle"), F.lit(OLDEST_CYCLE)).alias("tenure")))
    latest = (membership_events.where(F.col("event_date") < today)
              .groupBy("ticket_key", F.floor((F.datediff(today, F.col("event_date")) - 1) / days).cast("int").alias("cycle"))
              .agg(F.max_by("event_type_key", F.struct("event_date", "event_key")).alias("event")))
    seen = cycles.join(latest, ["ticket_key", "cycle"], "left").withColumn("event", F.coalesce("event", F.lit(-1)))
    # At most one row for each tenure and event type; those to be scored are there too, if with no past.
    cells = seen.groupBy("tenure", "event").agg(F.count_if(F.col("cycle") > 0).alias("n"), F.count_if("churned").alias("k"))
    every, same_event = Window.partitionBy(F.lit(0)), Window.partitionBy("event")
    overall = F.sum("k").over(every) / F.greatest(F.sum("n").over(every), F.lit(1))
    by_event = (F.sum("k").over(same_event) + PRIOR_TICKETS * F.col("overall")) / (F.sum("n").over(same_event) + PRIOR_TICKETS)
    rates = cells.withColumn("overall", overall).withColumn("by_event", by_event).select(
        "tenure", "event", ((F.col("k") + PRIOR_TICKETS * F.col("by_event")) / (F.col("n") + PRIOR_TICKETS)).alias("rate"))
    return seen.where("cycle = 0").join(rates, ["tenure", "event"]).groupBy("location_key", "ticket_key").agg(
        F.avg("rate").alias("churn_risk"))
