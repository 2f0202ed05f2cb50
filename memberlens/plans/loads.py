"""The report as loads change it: as it was known on a past date, and brought up to date after a load.

Late, repeated and corrected rows restate months that were already reported. A
refresh first works out which park-months the new rows can touch, then runs the
usual report over only those rows that bear on them. Each touched month is
computed whole from its rows, never by adding to stored figures, so running
a refresh again cannot count a row twice.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import month_end_of_index, month_index
from memberlens.operators.lifecycle import as_of_column
from memberlens.operators.locations import location_key_map, remap_to_current_location
from memberlens.plans.report import MEASURES, MembershipReport
from memberlens.plans.store import KEY, ReportStore
from memberlens.sources import Tables

#: The column that says when a row arrived, for the tables whose rows arrive over time.
ARRIVAL = {"memberships": "loaded_at", "revenue": "loaded_at", "membership_events": "loaded_at", "survey_responses": "submitted_at"}


def with_frames(tables: Tables, frames: dict[str, DataFrame]) -> Tables:
    """The same tables with some of them replaced."""
    return Tables(tables.spark, frames={name: frames.get(name, tables[name]) for name in tables})


def arrived_before(tables: Tables, moment: Column) -> Tables:
    """The tables without the rows that arrived at or after a moment. Tables without an arrival time stay whole."""
    return with_frames(tables, {name: tables[name].where(F.col(column) < moment) for name, column in ARRIVAL.items()})


def tables_as_known(tables: Tables, known_on: date) -> Tables:
    """The tables as they stood at the end of a day.

    memberships keeps only the latest state of a ticket, so a row that arrived later
    may hide an earlier one. If none of a ticket's rows had arrived but it had been
    joined by that day, it counts as the open ticket that it then was.
    """
    next_day = F.lit(known_on + timedelta(days=1)).cast("timestamp")
    known = arrived_before(tables, next_day)
    later = tables["memberships"].where((F.col("loaded_at") >= next_day) & (F.col("join_date") <= F.lit(known_on)))
    hidden = later.join(known["memberships"].select("ticket_key").distinct(), "ticket_key", "left_anti")
    nothing = {c: F.lit(None).cast(hidden.schema[c].dataType) for c in ("termination_date", "upgrade_date", "cancel_reason", "cancel_days")}
    return with_frames(known, {"memberships": known["memberships"].unionByName(hidden.withColumns(nothing))})


def latest_load(tables: Tables) -> datetime | None:
    """Midnight at the start of the latest day on which warehouse rows were loaded."""
    latest = [tables[name].agg(F.date_trunc("day", F.max("loaded_at")).alias("day")) for name, column in ARRIVAL.items() if column == "loaded_at"]
    return latest[0].unionByName(latest[1]).unionByName(latest[2]).agg(F.max("day")).first()[0]


def touched_months(tables: Tables, moment: Column, as_of=None, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(location_key, month_end): the finished park-months whose figures rows that arrived since a moment can change.

    A membership bears on each month from joining until a year after its end, when
    it leaves the trailing churn window; its booking also bears on the months in which the booking's other members joined, as do
    grip socks bought on it. Other rows bear on their own month.
    """
    key_map = location_key_map(tables["locations"], config)
    new = {name: tables[name].where(F.col(column) >= moment) for name, column in ARRIVAL.items()}
    last = month_index(as_of_column(as_of)) - 1
    month = lambda rows, day: remap_to_current_location(rows.select("location_key", day), key_map).select(
        "location_key", month_index(day).alias("first"), month_index(day).alias("last"))
    joined, ended = month_index("join_date"), month_index("termination_date")
    held = remap_to_current_location(new["memberships"], key_map).select(
        "location_key", F.least(joined, ended, month_index("upgrade_date")).alias("first"),
        F.greatest(F.coalesce(ended + config.trailing_months - 1, last), month_index("upgrade_date"), joined).alias("last"))
    socks = tables["products"].where(F.col("product_group") == config.addon_product_group).select("product_key")
    bookings = new["memberships"].select("booking_key").unionByName(
        new["revenue"].join(socks, "product_key", "left_semi").select("booking_key")).where("booking_key IS NOT NULL").distinct()
    shared = month(tables["memberships"].join(bookings, "booking_key", "left_semi"), "join_date")
    ranges = (held.unionByName(shared).unionByName(month(new["revenue"], "record_date"))
              .unionByName(month(new["membership_events"], "event_date")).unionByName(month(new["survey_responses"], "survey_date")))
    # One row for each park and range before the ranges are spread over months.
    return (ranges.withColumn("last", F.least("last", last)).where("first <= last").distinct()
            .select("location_key", F.explode(F.sequence("first", "last")).alias("idx")).distinct()
            .select("location_key", month_end_of_index("idx").alias("month_end")))


def months_opened(tables: Tables, before: Column, as_of: Column, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(location_key, month_end): all park-months that show more on as_of than on an earlier report date, as they or a retention milestone matured."""
    parks = location_key_map(tables["locations"], config).select(F.col("active_location_key").alias("location_key")).distinct()
    longest = F.add_months(before, -(config.cycle_days * max(config.milestones) // 28) - 1)
    month = F.explode(F.sequence(month_index(longest), month_index(as_of) - 1)).alias("idx")
    opens = [F.date_add("month_end", config.cycle_days * n) for n in config.milestones]
    matured = (F.col("month_end") >= before) & (F.col("month_end") < as_of)
    for day in opens:
        matured = matured | ((day > before) & (day <= as_of))
    return parks.where(as_of > before).select("location_key", month).select("location_key", month_end_of_index("idx").alias("month_end")).where(matured)


def bearing_on(tables: Tables, months: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> Tables:
    """The tables with only the rows that the report of these park-months depends on, or a few more."""
    key_map = location_key_map(tables["locations"], config)
    bounds = months.groupBy("location_key").agg(
        F.trunc(F.min("month_end"), "month").alias("from_day"), F.max("month_end").alias("to_day"))
    # By version key, as the rows carry it.
    versions = lambda parks: parks.withColumnRenamed("location_key", "active_location_key").join(key_map, "active_location_key").drop("active_location_key")
    dated = versions(months.select("location_key", F.col("month_end").alias("touched_month")))
    spans = versions(bounds)

    def of_months(name: str, day: str) -> DataFrame:
        return tables[name].join(dated.withColumnRenamed("location_key", "version"), (F.col("location_key") == F.col("version")) & (
            F.last_day(day) == F.col("touched_month")), "left_semi")

    memberships = tables["memberships"]
    begins = F.least("join_date", "termination_date", "upgrade_date")
    ends = F.greatest(F.add_months(F.last_day("termination_date"), config.trailing_months), "join_date", "upgrade_date")
    relevant = memberships.join(spans.withColumnRenamed("location_key", "version"), (F.col("location_key") == F.col("version")) & (
        begins <= F.col("to_day")) & (F.col("termination_date").isNull() | (ends >= F.col("from_day"))), "left_semi")
    # Socks count by booking, whenever and wherever they and the booking's other members appear.
    bookings = relevant.where("booking_key IS NOT NULL").select("booking_key").distinct()
    socks = tables["products"].where(F.col("product_group") == config.addon_product_group).select("product_key")
    month_rows = of_months("revenue", "record_date")
    sock_rows = tables["revenue"].join(socks, "product_key", "left_semi").join(bookings, "booking_key", "left_semi").select(month_rows.columns)
    # A line that is in both counts once: what bears on a touched month is there already.
    elsewhere = sock_rows.join(dated.withColumnRenamed("location_key", "version"), (F.col("location_key") == F.col("version")) & (
        F.last_day("record_date") == F.col("touched_month")), "left_anti")
    others = memberships.join(bookings, "booking_key", "left_semi").select(memberships.columns).join(
        spans.withColumnRenamed("location_key", "version"), (F.col("location_key") == F.col("version")) & (
            begins <= F.col("to_day")) & (F.col("termination_date").isNull() | (ends >= F.col("from_day"))), "left_anti")
    return with_frames(tables, {
        "memberships": relevant.unionByName(others), "revenue": month_rows.unionByName(elsewhere),
        "membership_events": of_months("membership_events", "event_date"), "survey_responses": of_months("survey_responses", "survey_date")})


def changed_values(new: DataFrame, old: DataFrame) -> DataFrame:
    """(month_end, location_key, measure, old_value, new_value) for each figure that differs; an absent row has only NULLs."""
    figures = lambda rows, name: rows.select(*KEY, F.struct(*MEASURES).alias(name))
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in MEASURES])
    return (figures(new, "new").join(figures(old, "old"), KEY, "full").select(*KEY, F.explode(entries).alias("e")).select(*KEY, "e.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def refresh_after_load(store: ReportStore, tables: Tables, loaded_since: datetime, as_of=None,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring a stored report up to date with the rows loaded since a moment, and return every figure that this changed.

    An empty store first gets the report over the earlier rows. Months that no new
    row touches are taken over as they are. A refresh that was stopped leaves
    the previous report in place; one that is run again compares with the
    report before its first run and so returns the same changes.
    """
    moment, today = F.lit(loaded_since).cast("timestamp"), as_of_column(as_of)
    report_dates = f"{store.root}/report-dates"

    def note_date(version: int) -> None:
        store.spark.range(1).select(today.alias("as_of")).coalesce(1).write.mode("overwrite").parquet(f"{report_dates}/version={version}")

    if store.current_version() is None:
        note_date(0)
        store.commit(MembershipReport(arrived_before(tables, moment), config, as_of).snapshot_rows(), run_id="first report")
    newest = max(store.commits().collect(), key=lambda c: c["version"])
    run = f"rows loaded since {loaded_since.isoformat()}"
    before = newest["version"] - (newest["run_id"] == run)

    earlier = F.lit(store.spark.read.parquet(f"{report_dates}/version={before}").first()["as_of"])
    months_path = f"{store.root}/touched/version={before + 1}"
    touched_months(tables, moment, as_of, config).unionByName(months_opened(tables, earlier, today, config)).distinct().write.mode(
        "overwrite").parquet(months_path)
    months = store.spark.read.schema("location_key long, month_end date").parquet(months_path)
    report = MembershipReport(bearing_on(tables, months, config), config, as_of).snapshot_rows()
    old = store.read_version(before, report.schema).select(report.columns)
    fresh = report.join(months, KEY, "left_semi").select(report.columns)
    version = store.stage(old.join(months, KEY, "left_anti").select(report.columns).unionByName(fresh))
    note_date(version)
    store.publish(version, run_id=run)
    return changed_values(store.read_version(version, report.schema), old)
