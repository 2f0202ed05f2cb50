"""Forecasts of report measures and dues per park from the report's own history.

For report measures, all finished months of a park are fitted with an ordinary least-squares line
over the month index (Spark's `regr_slope` and `regr_intercept` aggregates). The
mean distance from that line in earlier years is added for each month of the
year. The sum is extended `horizon` months past the park's last reported month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlens.functions import month_end_of_index, month_index
from memberlens.operators.lifecycle import as_of_column
from memberlens.plans.derived import with_levels

FORECAST_MEASURES = ("members_active", "dur_churn_l12m_avg_months", "dur_churn_avg_months")


def measure_trend_forecast(snapshot: DataFrame, measures=FORECAST_MEASURES, horizon: int = 3) -> DataFrame:
    """One row per park and future month: each measure's trend and season.

    Only months with a value take part in a measure's fit; a measure with fewer
    than two such months is forecast as its last value. A month of the year has
    a season from its second year on.
    """
    hist = snapshot.select("location_key", month_index("month_end").alias("idx"), *[F.col(m).cast("double").alias(m) for m in measures])
    x = F.col("idx").cast("double")
    aggs = [F.max("idx").alias("last_idx"), F.count(F.lit(1)).alias("history_months")]
    for m in measures:
        aggs += [F.regr_slope(m, x).alias(f"{m}__slope"), F.regr_intercept(m, x).alias(f"{m}__intercept"),
                 F.max_by(m, F.when(F.col(m).isNotNull(), x)).alias(f"{m}__last")]
    fits = hist.groupBy("location_key").agg(*aggs)

    def trend(m: str):
        return F.col(f"{m}__intercept") + F.col(f"{m}__slope") * x

    seasons = hist.join(fits, "location_key").groupBy("location_key", (F.col("idx") % 12).alias("month")).agg(
        *[F.when(F.count(m) >= 2, F.avg(F.col(m) - trend(m))).alias(f"{m}__season") for m in measures])
    future = (fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
              .withColumn("idx", F.col("last_idx") + F.col("horizon")).withColumn("month", F.col("idx") % 12)
              .join(seasons, ["location_key", "month"], "left"))
    cols = []
    for m in measures:
        value = F.coalesce(trend(m) + F.coalesce(f"{m}__season", F.lit(0.0)), F.col(f"{m}__last"))
        if m == "members_active":
            value = F.when(value.isNotNull(), F.greatest(value, F.lit(0.0)))
        cols.append(value.alias(f"{m}_forecast"))
    return future.select("location_key", month_end_of_index("idx").alias("month_end"), F.col("horizon").cast("int").alias("horizon"),
                         F.col("history_months").cast("long").alias("history_months"), *cols)


#: How much of the chain's growth and season the forecast of dues carries on. Full shares overshoot for single parks.
GROWTH_SHARE, SEASON_SHARE = 0.35, 0.3


def chain_factors(dues: DataFrame, first_month: Column) -> DataFrame:
    """(ahead, factor): the chain's dues of each coming month over the mean of the last three finished ones.

    dues has columns idx and dues. Growth is that of the last twelve months over
    the twelve before. The season is what the same months brought in the last two
    years beyond the growth of their time. Years without enough history count as no change.
    """
    ahead = F.col("ahead")
    between = lambda first, last: F.sum(F.when(F.col("idx").between(first_month + first, first_month + last), F.col("dues")))
    sums = {"year": between(-12, -1), "year_before": between(-24, -13), "oldest": F.min("idx") - F.max(first_month)}
    for back in (12, 24):
        sums |= {f"same_{back}": between(ahead - back, ahead - back), f"base_{back}": between(-back - 3, -back - 1) / 3,
                 f"around_{back}": between(-back - 6, -back + 5), f"earlier_{back}": between(-back - 18, -back - 7)}
    log_ratio = lambda top, bottom: F.ln(F.try_divide(F.col(top), F.when(F.col(bottom) > 0, F.col(bottom))))
    monthly = lambda top, bottom, since: F.when(F.col("oldest") <= -since, log_ratio(top, bottom)) / 12
    # The base is the mean of three months, so its middle lies two months before the first one to come.
    seasons = F.array_compact(F.array(*[log_ratio(f"same_{back}", f"base_{back}") - (ahead + 2) * monthly(f"around_{back}", f"earlier_{back}", back + 18) for back in (12, 24)]))
    season = F.try_divide(F.aggregate(seasons, F.lit(0.0), lambda total, x: total + x), F.size(seasons))
    growth = (ahead + 2) * monthly("year", "year_before", 24)
    factor = F.exp(GROWTH_SHARE * F.coalesce(growth, F.lit(0.0)) + SEASON_SHARE * F.coalesce(season, F.lit(0.0)))
    return dues.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")).groupBy("ahead").agg(
        *[total.alias(name) for name, total in sums.items()]).select("ahead", factor.alias("factor"))


def dues_forecast(dues: DataFrame, locations: DataFrame, as_of=None) -> DataFrame:
    """Membership dues of the twelve months from as_of's on, per park, district, region and the chain.

    dues has a row per park and month. Parks with dues in one of the last three
    finished months are forecast as the mean of these, moved by the growth and
    season of the whole chain: single parks have too few charges to tell theirs.
    Parks are rounded to cents and all groups are sums of parks, so they add up.
    """
    now = month_index(as_of_column(as_of))
    zero = F.lit(0).cast("decimal(28,2)")
    amount = (F.coalesce("recurring_dues_collected", zero) + F.coalesce("new_dues_collected_with_refunds", zero)).cast("double")
    past = dues.select("location_key", month_index("month_end").alias("idx"), amount.alias("dues")).where(F.col("idx") < now)
    parks = past.where(F.col("idx") >= now - 3).groupBy("location_key").agg(F.avg("dues").alias("level"))
    months = (parks.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")).join(chain_factors(past, now), "ahead")
              .select("location_key", month_end_of_index(now + F.col("ahead")).alias("month_end"), F.round(F.col("level") * F.col("factor"), 2).cast("decimal(28,2)").alias("dues")))
    groups = with_levels(months, locations, chain=True).where("group_name IS NOT NULL").groupBy("level", "group_name", "month_end").agg(F.sum("dues").alias("dues"))
    return (months.select(F.lit("park").alias("level"), F.col("location_key").cast("string").alias("group_name"), "month_end", "dues")
            .unionByName(groups).withColumn("dues", F.col("dues").cast("double")))
