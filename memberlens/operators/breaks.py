"""Months in which a park's dues moved to a new level against the rest of the chain."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fewer months than this tell no level from chance, and a level lasts for so many months at least.
LEAST_MONTHS, LEAST_RUN = 12, 3
#: What a break costs, in units of the series' noise times the logarithm of its length.
COST = 3


def level_breaks(values: np.ndarray) -> tuple[int, ...]:
    """Where each new level begins, so that squared distances from the levels' means plus the cost of breaks are least.

    Equal totals go to fewer, then to earlier breaks.
    """
    n = len(values)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    cost = COST * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    same = 1e-10 * squares[-1] + 1e-18
    best: dict[int, tuple[float, int, tuple[int, ...]]] = {0: (0.0, 0, ())}
    for end in range(LEAST_RUN, n + 1):
        for start in [s for s in best if s <= end - LEAST_RUN]:
            total, cuts, at = best[start]
            total += squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            tried = (total + cost, cuts + 1, (*at, start)) if start else (total, 0, ())
            held = best.get(end)
            if held is None or tried[0] < held[0] - same or (tried[0] <= held[0] + same and tried[1:] < held[1:]):
                best[end] = tried
    return best[n][2]


def park_dues_breaks(dues: DataFrame) -> DataFrame:
    """One row per break in the level of a park's share of dues; `dues` has a row per park and finished month.

    The series is the logarithm of the park's dues over those of all other
    parks, so season and growth that the chain shares cancel out. Months without
    dues on either side are left out, and parks with fewer than LEAST_MONTHS have no rows.
    """
    own = F.coalesce("recurring_dues_collected", F.lit(0)) + F.coalesce("new_dues_collected_with_refunds", F.lit(0))
    series = (dues.select("location_key", "month_end", own.alias("own"))
              .withColumn("others", F.sum("own").over(Window.partitionBy("month_end")) - F.col("own"))
              .where("own > 0 AND others > 0")
              .select("location_key", "month_end", F.log(F.col("own").cast("double") / F.col("others").cast("double")).alias("level")))

    def breaks(park: pd.DataFrame) -> pd.DataFrame:
        park = park.sort_values("month_end")
        values, rows = park["level"].to_numpy(), []
        if len(values) >= LEAST_MONTHS:
            edges = [0, *level_breaks(values), len(values)]
            levels = [float(np.exp(values[a:b].mean())) for a, b in zip(edges, edges[1:])]
            rows = [(park["location_key"].iloc[0], park["month_end"].iloc[at], before, after, after / before - 1)
                    for at, before, after in zip(edges[1:-1], levels, levels[1:])]
        return pd.DataFrame(rows, columns=["location_key", "month_end", "level_before", "level_after", "change"])

    # A group is one park's months, so its size is bounded by the calendar.
    return series.groupBy("location_key").applyInPandas(
        breaks, "location_key long, month_end date, level_before double, level_after double, change double")
