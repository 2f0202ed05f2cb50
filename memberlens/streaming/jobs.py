"""Streaming jobs: keep report measures current while fact files arrive.

Facts arrive as Parquet files in any order, and rows can be months late, so no
watermark drops anything and every late row revises its month. Each job is one
stateful aggregation (Spark's state store, checkpointed):

* sums (potentials, dues) aggregate rows directly; their state holds one row
  per (park, month), which is report-sized;
* distinct counts first drop repeated (park, month, entity, tag) rows with a
  stateful de-duplication, then count per tag, so an entity seen again in a
  later batch never raises a count. The de-duplication state holds one key per
  distinct entity and tag (tickets or surveys, never revenue lines) and is
  kept for good, since a late row must still be recognised. It is partitioned
  across the state store's shuffle partitions; on large clusters the RocksDB
  state store keeps it on local disk instead of the executor heap.

After each micro-batch the complete result is written as a new version of a
`ReportStore`. Spark's checkpoint makes restarts resume from the last finished
batch; a batch re-run after a failure rewrites the same version content, so
nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import in_exact, month_end
from memberlens.operators.locations import location_key_map, remap_to_current_location
from memberlens.operators.revenue import booking_channel_classes, from_cents, payment_label_classes, to_cents
from memberlens.operators.surveys import member_surveys, satisfaction_answers
from memberlens.plans.store import ReportStore
from memberlens.sources.schemas import SCHEMAS

KEY = ["location_key", "month_end"]


def read_fact_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in `source_dir`, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def potentials_stream(revenue: DataFrame, locations: DataFrame, bookings: DataFrame,
                      config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Potentials per (park, month) by channel over streamed revenue lines (one stateful aggregation)."""
    lines = remap_to_current_location(
        revenue.select("location_key", "record_date", "booking_key", "potentials"), location_key_map(locations, config)
    ).join(booking_channel_classes(bookings, config), "booking_key", "left")
    p = F.col("potentials")
    copies = F.coalesce(F.col("n_bookings"), F.lit(1))

    def split(n):
        n = F.coalesce(F.col(n), F.lit(0))
        return F.when(n == copies, p * n).otherwise(F.coalesce(p * n, F.lit(0)))

    return lines.withColumn("month_end", month_end("record_date")).groupBy(*KEY).agg(
        F.sum(p * copies).cast("long").alias("potentials_total"),
        F.sum(split("n_inpark")).cast("long").alias("potentials_inpark"),
        F.sum(split("n_online")).cast("long").alias("potentials_online"),
    )


def dues_stream(revenue: DataFrame, locations: DataFrame, payment_labels: DataFrame,
                config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recurring and new dues components per (park, month) over streamed revenue lines."""
    lines = remap_to_current_location(
        revenue.select("location_key", "record_date", "payment_label_key", "membership_revenue"),
        location_key_map(locations, config),
    ).join(payment_label_classes(payment_labels, config), "payment_label_key", "left")
    n_rec = F.coalesce(F.col("n_recurring"), F.lit(0))
    n_new = F.coalesce(F.col("n_new"), F.lit(0))
    cents = to_cents("membership_revenue")
    return lines.withColumn("month_end", month_end("record_date")).groupBy(*KEY).agg(
        from_cents(F.sum(F.when(n_rec > 0, cents * n_rec))).alias("recurring_amount"),
        F.sum(n_rec).alias("recurring_lines"),
        from_cents(F.sum(F.when(n_new > 0, cents * n_new))).alias("new_amount"),
        F.sum(n_new).alias("new_lines"),
    )


def dues_result(dues_state: DataFrame) -> DataFrame:
    return dues_state.where((F.col("recurring_lines") > 0) | (F.col("new_lines") > 0)).select(
        *KEY,
        F.when(F.col("recurring_lines") > 0, F.col("recurring_amount")).alias("recurring_dues_collected"),
        F.when(F.col("new_lines") > 0, F.col("new_amount")).alias("new_dues_collected_with_refunds"),
    )


def _distinct_tag_counts(tagged: DataFrame, entity: str, tags: list[tuple[str, str]]) -> DataFrame:
    """Per (park, month): distinct entities per tag, counted after stateful de-duplication."""
    unique = tagged.dropDuplicates([*KEY, entity, "tag"])
    return unique.groupBy(*KEY).agg(*[F.count_if(F.col("tag") == t).alias(name) for t, name in tags])


def reactivations_stream(events: DataFrame, locations: DataFrame, event_types: DataFrame,
                         config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    reactivation = event_types.where(F.col("event_type") == config.reactivation_label).select("event_type_key")
    rows = (
        remap_to_current_location(events.select("location_key", "ticket_key", "event_date", "event_type_key"),
                                  location_key_map(locations, config))
        .join(reactivation, "event_type_key", "left_semi")
        .where(F.col("ticket_key").isNotNull())
        .select(*[F.col("location_key"), month_end("event_date").alias("month_end")], "ticket_key",
                F.lit("r").alias("tag"))
    )
    return _distinct_tag_counts(rows, "ticket_key", [("r", "members_reactivated")])


def satisfaction_stream(responses: DataFrame, locations: DataFrame, surveys: DataFrame,
                        survey_answers: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = (
        remap_to_current_location(
            responses.select("location_key", "survey_key", "answer_key", "survey_date", "score"),
            location_key_map(locations, config))
        .join(member_surveys(surveys, config), "survey_key", "left_semi")
        .join(satisfaction_answers(survey_answers, config), "answer_key", "left_semi")
        .where(F.col("survey_key").isNotNull())
    )
    scores = [str(k) for k in config.satisfaction_scores]
    tags = F.array(F.lit("total"), F.when(F.col("score").isin(scores), F.col("score")))
    tagged = rows.select("location_key", month_end("survey_date").alias("month_end"), "survey_key",
                         F.explode(tags).alias("tag")).where(F.col("tag").isNotNull())
    return _distinct_tag_counts(tagged, "survey_key",
                                [("total", "osat_member_count")] + [(s, f"osat_{s}") for s in scores])


def new_members_stream(memberships: DataFrame, locations: DataFrame,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    rows = remap_to_current_location(
        memberships.select("location_key", "ticket_key", "join_date", "channel"), location_key_map(locations, config)
    ).where(F.col("join_date").isNotNull() & F.col("ticket_key").isNotNull())
    online = in_exact("channel", config.online_channels)
    split = F.when(online, "online").when(~online, "inpark")
    tagged = rows.select("location_key", month_end("join_date").alias("month_end"), "ticket_key",
                         F.explode(F.array(F.lit("total"), split)).alias("tag")).where(F.col("tag").isNotNull())
    return _distinct_tag_counts(tagged, "ticket_key", [("total", "new_members_total"),
                                                      ("inpark", "new_members_inpark"),
                                                      ("online", "new_members_online")])


def latest_ticket_state(memberships: DataFrame) -> DataFrame:
    """One row per ticket: a whole row with the greatest load time (stateful across batches)."""
    cols = memberships.columns
    latest = (memberships.where(F.col("ticket_key").isNotNull())
              .groupBy("ticket_key").agg(F.max_by(F.struct(*cols), F.col("loaded_at")).alias("row")))
    return latest.select(*[F.col(f"row.{c}").alias(c) for c in cols])


def run_to_store(aggregated: DataFrame, store: ReportStore, checkpoint_dir: str, query_name: str,
                 result: Callable[[DataFrame], DataFrame] | None = None, output_mode: str = "complete",
                 merge_key: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start a streaming query that writes its result into `store` after every micro-batch.

    With output mode 'complete' each batch's full result becomes the next
    version; with 'update' the updated rows are merged into the stored version
    by `merge_key`. `available_now` processes the files present and stops.
    """
    shape = result or (lambda df: df)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch)
        if output_mode == "update":
            current = store.read(out.schema)
            if current is not None:
                out = current.select(*out.columns).join(out.select(merge_key), merge_key, "left_anti").unionByName(out)
        store.commit(out, run_id=f"{query_name}:{batch_id}")

    writer = (aggregated.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .queryName(query_name).foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


FACT_TABLES = ("memberships", "revenue", "membership_events", "survey_responses")


def start_report_refresh(spark: SparkSession, tables_dir: str, store: ReportStore, checkpoint_dir: str,
                         as_of=None, fact_tables=FACT_TABLES, available_now: bool = True) -> StreamingQuery:
    """Keep the stored monthly report current while fact files arrive in the table folders.

    Each fact folder `<tables_dir>/<table>.parquet` is watched as a file stream;
    a micro-batch carrying any new file recomputes the report over the tables as
    they now stand and merges it into `store` (inserts, restatements of closed
    months, deletions). The merge is idempotent, so a batch re-run after a
    failure leaves the same stored table.
    """
    from memberlens import jobs
    from memberlens.plans.store import restatement_upsert

    arrivals = None
    for table in fact_tables:
        s = read_fact_stream(spark, f"{tables_dir}/{table}.parquet", table).select(F.lit(table).alias("table"))
        arrivals = s if arrivals is None else arrivals.unionByName(s)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.limit(1).count() == 0:
            return
        restatement_upsert(store, jobs.monthly_snapshot(spark, tables_dir, as_of))

    writer = (arrivals.writeStream.option("checkpointLocation", checkpoint_dir).queryName("report_refresh")
              .foreachBatch(refresh))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
