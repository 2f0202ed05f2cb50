"""Counts of distinct tickets covering month ends: active members, tenure bands, trailing churn.

Checking every ticket against every report month is a range join whose size is
tickets x months. Instead each ticket row becomes a half-open interval of month
indexes, `[first month it counts, first month it no longer counts)`, and the
counts come from a sweep:

1. overlapping intervals of the same ticket are merged, so a ticket repeated on
   several rows is counted once (a window per ticket: each start is raised to
   the largest earlier end, and pieces that become empty are dropped);
2. each interval emits +1 at its start and -1 at its end;
3. the deltas are summed per (group, month) and a running sum per group gives
   the number of tickets covering each month.

Step 1 shuffles ticket rows once by (park, ticket); steps 2-3 aggregate
map-side down to one row per (park, band, month) before the running sum, so
the window in step 3 holds one park's months only, however many rows the park
has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import INFINITE_MONTH, month_end_of_index, month_index
from memberlens.operators.lifecycle import as_of_column

KEY = ["location_key", "month_end"]
ALL_ACTIVE = 0
TRAILING_CHURN = 99


def _band_bounds(config: ReportConfig) -> list[tuple[int, int | None, int | None]]:
    """(band number, lower edge in days or None, upper edge in days or None) of each tenure band."""
    edges = list(config.tenure_edges)
    lows = [None] + edges
    highs = edges + [None]
    return [(i + 1, lo, hi) for i, (lo, hi) in enumerate(zip(lows, highs))]


TRAILING_SUMS = 98
WEIGHTS = ("w_rows", "w_days", "w_days_n")


def ticket_intervals(scoped_memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG,
                     bands: bool = True, trailing_churn: bool = False) -> DataFrame:
    """Month-index intervals of scoped ticket rows, per band, with row weights.

    Band 0 is "active": from the join month up to the termination month. Bands
    1.. are the tenure bands, where tenure at a month end E is the days from
    joining to E + 1: tenure >= lo from the month of join + lo - 1, and tenure <
    hi until the month of join + hi - 1. With `trailing_churn`, each churn row
    also covers its termination month and the months after it within the
    trailing window, once as a ticket (distinct count) and once as a weighted
    row (row count, day sum, day count), since those add up row by row.

    Rows are shuffled once by (park, ticket) before the bands are generated, so
    the per-ticket merge needs no further exchange.
    """
    j = F.col("join_date")
    t = F.col("termination_date")
    active_end = month_index(t)
    zero = [F.lit(0).cast("long").alias("w_rows"), F.lit(None).cast("long").alias("w_days"),
            F.lit(0).cast("long").alias("w_days_n")]

    def entry(band, start, end, keep, weights=zero):
        return F.struct(F.lit(band).alias("band"), start.alias("start"), end.alias("end"), keep.alias("keep"),
                        *weights)

    entries = [entry(ALL_ACTIVE, month_index(j), active_end, j.isNotNull())]
    if bands:
        for band, lo, hi in _band_bounds(config):
            start = month_index(j) if lo is None else month_index(F.date_add(j, lo - 1))
            end = active_end if hi is None else F.least(
                F.coalesce(active_end, F.lit(INFINITE_MONTH)), month_index(F.date_add(j, hi - 1)))
            entries.append(entry(band, start, end, j.isNotNull()))
    if trailing_churn:
        reason = F.col("cancel_reason")
        churn = F.coalesce(t.isNotNull() & reason.isNotNull() & (reason != config.upgrade_reason), F.lit(False))
        window_end = month_index(t) + config.trailing_months
        days = F.col("cancel_days").cast("long")
        entries.append(entry(TRAILING_CHURN, month_index(t), window_end, churn))
        entries.append(entry(TRAILING_SUMS, month_index(t), window_end, churn,
                             [F.lit(1).cast("long").alias("w_rows"), days.alias("w_days"),
                              F.when(days.isNotNull(), 1).otherwise(0).cast("long").alias("w_days_n")]))
    cols = ["location_key", "ticket_key", "join_date", "termination_date"] + ["cancel_reason", "cancel_days"] * trailing_churn
    # Rows without a ticket are never merged, so they are spread by a hash of the row (stable on
    # retry) instead of meeting in one task per park; every ticketed row has spread 0.
    spread = F.when(F.col("ticket_key").isNull(), F.xxhash64(*cols)).otherwise(F.lit(0).cast("long"))
    return (
        scoped_memberships.select(*cols, spread.alias("spread"))
        .repartition("location_key", "ticket_key", "spread")
        .select("location_key", "ticket_key", "spread", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e.keep"))
        .select("location_key", F.col("e.band").alias("band"), "ticket_key", "spread",
                F.col("e.start").cast("int").alias("start"), F.col("e.end").cast("int").alias("end"),
                *[F.col(f"e.{w}").alias(w) for w in WEIGHTS])
    )


def band_points(month_points: DataFrame, bands: Sequence[int]) -> DataFrame:
    """(location_key, band, idx) for each (location_key, month_end) point and band."""
    return month_points.select(
        "location_key", F.explode(F.array(*[F.lit(b) for b in bands])).alias("band"),
        month_index("month_end").alias("idx"))


def _band_sweep(iv: DataFrame, points: DataFrame, weighted_rows: bool) -> DataFrame:
    """Per (location_key, band, idx) point: distinct covering tickets and running row weights.

    Distinct bands merge each ticket's intervals first; the weighted band adds
    every row, so a repeated row weighs twice. Without `weighted_rows` there is
    no weighted band, and the memberships are read once.
    """
    group = ["location_key", "band"]
    end = F.coalesce(F.col("end"), F.lit(INFINITE_MONTH))
    iv = iv.where(F.col("start").isNotNull()).withColumn("end", end).where(F.col("start") < F.col("end"))
    distinct = iv.where((F.col("band") != TRAILING_SUMS) & F.col("ticket_key").isNotNull())
    earlier = (Window.partitionBy("location_key", "band", "ticket_key", "spread").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    merged = (
        distinct.withColumn("prior_end", F.max("end").over(earlier))
        .withColumn("start", F.greatest(F.col("start"), F.coalesce(F.col("prior_end"), F.col("start"))))
        .where(F.col("start") < F.col("end"))
    )
    no_weight = [F.lit(0).cast("long").alias("w_rows"), F.lit(None).cast("long").alias("w_days"),
                 F.lit(0).cast("long").alias("w_days_n")]

    def deltas(df: DataFrame, sign_count: bool, weighted: bool) -> DataFrame:
        def side(idx_col: str, sign: int):
            weights = ([(F.col(w) * sign).alias(w) for w in WEIGHTS] if weighted else no_weight)
            return F.struct(F.col(idx_col).alias("idx"), F.lit(sign if sign_count else 0).alias("delta"), *weights)
        return (
            df.select(*group, F.explode(F.array(side("start", 1), side("end", -1))).alias("d"))
            .select(*group, "d.idx", "d.delta", *[f"d.{w}" for w in WEIGHTS], F.lit(0).alias("point"))
            .where(F.col("idx") < INFINITE_MONTH)
        )

    marks = points.select(*group, F.col("idx").cast("int").alias("idx"), F.lit(0).alias("delta"),
                          *no_weight, F.lit(1).alias("point"))
    changes = deltas(merged, True, False).unionByName(marks)
    if weighted_rows:
        changes = changes.unionByName(deltas(iv.where(F.col("band") == TRAILING_SUMS), False, True))
    per_month = changes.groupBy(*group, "idx").agg(
        F.sum("delta").alias("delta"), *[F.sum(w).alias(w) for w in WEIGHTS], F.max("point").alias("point"))
    running = Window.partitionBy(*group).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.select(
        *group, "idx", "point", F.sum("delta").over(running).cast("long").alias("covering"),
        *[F.sum(w).over(running).alias(w) for w in WEIGHTS],
    ).where(F.col("point") == 1).drop("point")


def coverage_by_month(scoped_memberships: DataFrame, month_points: DataFrame,
                      config: ReportConfig = DEFAULT_CONFIG, bands: bool = True,
                      trailing_churn: bool = False) -> DataFrame:
    """Covering ticket counts per (location_key, month_end) point, one column per band.

    Columns: `active` (band 0), `band_1`.. `band_6` when `bands`, and with
    `trailing_churn` `trailing_churned` (distinct tickets) plus `pool_rows`,
    `pool_days` and `pool_days_n` (churn rows, day sum and day count in the
    trailing window). Every point gets a row; counts are 0 where nothing covers it.
    """
    band_ids = [ALL_ACTIVE]
    if bands:
        band_ids += [b for b, _, _ in _band_bounds(config)]
    if trailing_churn:
        band_ids += [TRAILING_CHURN, TRAILING_SUMS]
    iv = ticket_intervals(scoped_memberships, config, bands, trailing_churn)
    swept = _band_sweep(iv, band_points(month_points, band_ids), trailing_churn)
    names = {ALL_ACTIVE: "active", TRAILING_CHURN: "trailing_churned"}
    cols = [F.max(F.when(F.col("band") == b, F.col("covering"))).alias(names.get(b, f"band_{b}"))
            for b in band_ids if b != TRAILING_SUMS]
    out_names = [names.get(b, f"band_{b}") for b in band_ids if b != TRAILING_SUMS]
    if trailing_churn:
        sums = F.col("band") == TRAILING_SUMS
        cols += [F.max(F.when(sums, F.col("w_rows"))).alias("pool_rows"),
                 F.max(F.when(sums, F.col("w_days"))).alias("pool_days"),
                 F.max(F.when(sums, F.col("w_days_n"))).alias("pool_days_n")]
        out_names += ["pool_rows", "pool_days", "pool_days_n"]
    return (
        swept.groupBy("location_key", "idx").agg(*cols)
        .select("location_key", month_end_of_index("idx").alias("month_end"), *out_names)
    )


def active_from_coverage(coverage: DataFrame) -> DataFrame:
    """Active members on points with at least one active ticket."""
    return coverage.where(F.col("active") > 0).select(*KEY, F.col("active").alias("members_active"))


def tenure_buckets_from_coverage(coverage: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    names = [f"active_age_{n}" for n in config.tenure_band_names]
    bands = [b for b, _, _ in _band_bounds(config)]
    return coverage.where(F.col("active") > 0).select(
        *KEY, *[F.coalesce(F.col(f"band_{b}"), F.lit(0)).alias(n) for b, n in zip(bands, names)])


def _trailing_columns(config: ReportConfig) -> list:
    from memberlens.functions import rounded_months

    pooled = F.col("pool_rows") > 0
    return [
        F.when(pooled, rounded_months("pool_days", "pool_days_n", config.days_per_month_numerator,
                                      config.days_per_month_denominator)).alias("dur_churn_l12m_avg_months"),
        F.when(pooled & (F.col("pool_days_n") > 0), F.col("pool_days")).cast("long")
        .alias("dur_churn_l12m_wtavg_days_sum"),
        F.when(pooled, F.col("trailing_churned")).cast("long").alias("dur_churn_l12m_wtavg_member_count"),
    ]


def trailing_churn_from(coverage: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Completed tenure of churn rows pooled over the trailing window, on points with a non-empty pool.

    Day sums and row counts come from the weighted band of the sweep; the
    distinct ticket count from the distinct band, so a ticket churned twice in
    one window counts once.
    """
    return coverage.where(F.col("pool_rows") > 0).select(*KEY, *_trailing_columns(config))


def calendar_month_points(scoped_memberships: DataFrame, as_of=None, include_terminations: bool = False
                          ) -> DataFrame:
    """Every month end per park from its earliest join month through the last month end before as_of.

    With `include_terminations` the range starts at the earliest join or
    termination month, so terminations dated before any join are covered too.
    """
    last_idx = month_index(as_of_column(as_of)) - 1
    first = month_index("join_date")
    if include_terminations:
        first = F.least(month_index("join_date"), month_index("termination_date"))
    firsts = (
        scoped_memberships.where(F.col("join_date").isNotNull() | F.col("termination_date").isNotNull()
                                 if include_terminations else F.col("join_date").isNotNull())
        .groupBy("location_key").agg(F.min(first).alias("first_idx"))
        .withColumn("last_idx", last_idx)
        .where(F.col("first_idx") <= F.col("last_idx"))
    )
    return (
        firsts.select("location_key", F.explode(F.sequence(F.col("first_idx"), F.col("last_idx"))).alias("idx"))
        .select("location_key", month_end_of_index("idx").alias("month_end"))
    )


def month_end_measures(scoped_memberships: DataFrame, month_points: DataFrame,
                       config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Active members, tenure bands and trailing churn tenure on each point, from one sweep.

    Active members and bands are NULL where no ticket is active; the trailing
    measures are NULL where the trailing window holds no churn row.
    """
    coverage = coverage_by_month(scoped_memberships, month_points, config, bands=True, trailing_churn=True)
    names = [f"active_age_{n}" for n in config.tenure_band_names]
    bands = [b for b, _, _ in _band_bounds(config)]
    active = F.col("active") > 0
    return coverage.select(
        *KEY,
        F.when(active, F.col("active")).alias("members_active"),
        *[F.when(active, F.coalesce(F.col(f"band_{b}"), F.lit(0))).alias(nm) for b, nm in zip(bands, names)],
        *_trailing_columns(config),
    )
