"""Products that are bought together when a membership is sold."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberlens.config import DEFAULT_CONFIG, ReportConfig
from memberlens.operators.chains import cut_lineage

UNKNOWN_PRODUCT = -1


def sale_baskets(scoped_revenue: DataFrame, products: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """(items): the distinct known products of each booking's first day, for bookings that sold a membership then.

    Lines of later days, such as recurring dues, and lines without a positive quantity are no part of the sale.
    """
    sold = (F.col("ticket_quantity") > 0) & (F.col("product_key") != UNKNOWN_PRODUCT)
    passes = products.select("product_key", (F.col("product_group") == config.membership_product_group).alias("is_pass"))
    lines = scoped_revenue.where("booking_key IS NOT NULL AND record_date IS NOT NULL").join(passes, "product_key", "left")
    days = lines.groupBy("booking_key", "record_date").agg(
        F.collect_set(F.when(sold, F.col("product_key"))).alias("items"), F.bool_or(sold & F.col("is_pass")).alias("has_pass"))
    return days.groupBy("booking_key").agg(F.min_by(F.struct("items", "has_pass"), "record_date").alias("sale")).where("sale.has_pass").select("sale.items")


def membership_baskets(baskets: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every set of two products or more that at least min_support of the baskets, and at least two, contain.

    lift is the set's share of baskets over the product of its items' own shares:
    1 means that they are bought together as often as by chance.
    """
    baskets = cut_lineage(baskets)
    total = F.lit(float(baskets.count()))
    # The search rounds its least count up, so it starts a little lower and the exact share decides.
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9)).fit(baskets)
    sets = cut_lineage(model.freqItemsets.select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets")))
    single = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("product"), (F.col("baskets") / total).alias("share"))
    support = F.col("baskets") / total
    return (sets.where((F.size("products") > 1) & (F.col("baskets") >= 2) & (support >= min_support))
            .select("*", F.explode("products").alias("product")).join(single, "product")
            .groupBy("products", "baskets").agg(F.array_sort(F.collect_list("share")).alias("shares"))
            .select("products", "baskets", support.alias("support"),
                    (support / F.aggregate("shares", F.lit(1.0), lambda all_, one: all_ * one)).alias("lift")))
