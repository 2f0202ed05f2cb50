"""Location scope and re-keying, and month labels of dated rows.

Parks are versioned (slowly changing dimension): each version row names the
park's current key. Facts carry the version in force when they happened, so
every fact is re-keyed to the current key before grouping; otherwise a park
that gets a new version mid-month would split that month in two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.functions import in_exact, month_end


def location_key_map(locations: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-scope location versions paired with their park's current key.

    Scope is decided version by version on an exact country match, so an
    out-of-scope old version of an in-scope park is dropped while its other
    versions stay. Rows are not deduplicated.
    """
    return (
        locations.where(in_exact("country", config.countries))
        .select("location_key", "active_location_key")
    )


def remap_to_current_location(fact: DataFrame, key_map: DataFrame) -> DataFrame:
    """Replace a fact's `location_key` with its park's current key; drop unmapped rows.

    An inner join on the version key: facts of out-of-scope or unknown versions
    disappear, and a repeated map row would repeat the fact. Column order of
    the fact is kept. The map is a fixed-size dimension, so Spark's size-checked
    planner broadcasts it; no hint is forced.
    """
    cols = [F.col("m.active_location_key").alias("location_key") if c == "location_key"
            else F.col(f"f.{c}") for c in fact.columns]
    return (
        fact.alias("f")
        .join(key_map.alias("m"), F.col("f.location_key") == F.col("m.location_key"), "inner")
        .select(cols)
    )


def month_bucket(df: DataFrame, date_col: str, out_col: str = "month_end") -> DataFrame:
    """Add the last day of the calendar month containing `date_col` (NULL for NULL dates)."""
    return df.withColumn(out_col, month_end(date_col))


def revenue_month_labels(revenue: DataFrame) -> DataFrame:
    """Each revenue line with the last day of its transaction month."""
    return month_bucket(revenue.select("revenue_line_key", "record_date"), "record_date")


def park_hierarchy(locations: DataFrame) -> DataFrame:
    """Region and district of each park, taken from its current-key version row."""
    return (
        locations.where(F.col("location_key") == F.col("active_location_key"))
        .select(F.col("active_location_key").alias("location_key"), "region_name", "district_name")
    )
