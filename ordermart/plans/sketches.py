"""Approximate answers from mergeable sketches: distinct buyers, delivery-day
quantiles and heavy-hitter products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.delivery import delivery_days
from ordermart.plans.sales import CATEGORY, delivered_lines
from ordermart.session import materialize, tune
from ordermart.sources.raw import Sources

# HyperLogLog++ relative standard deviation for distinct counts.
DISTINCT_RSD = 0.01
# Groups whose estimate is below this are counted exactly; with the sketch's
# error far below 50%, every group whose true count is under 1,000 is among them.
EXACT_BELOW = 2000
# Rank accuracy of percentile_approx: error at most n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.001


def approx_distinct_buyers(lines: DataFrame, group: str = CATEGORY, person: str = "customer_unique_id") -> DataFrame:
    """Estimated distinct persons per group, exact for small groups.

    A HyperLogLog++ sketch per group combines on the map side. Groups whose
    estimate is small are counted again exactly, over only their own rows. A group
    whose lines name no person has 0 buyers.
    """
    pairs = materialize(lines.select(group, person).distinct())
    estimates = materialize(
        pairs.groupBy(group).agg(F.approx_count_distinct(person, DISTINCT_RSD).alias("_approx"))
    )
    small = estimates.where(F.col("_approx") < EXACT_BELOW).select(F.col(group).alias("_g"))
    exact = (
        pairs.join(small, pairs[group].eqNullSafe(small["_g"]), "left_semi")
        .groupBy(group)
        .agg(F.count_distinct(person).alias("_exact"))
        .withColumnRenamed(group, "_g")
    )
    joined = estimates.join(exact, estimates[group].eqNullSafe(exact["_g"]), "left")
    return joined.select(group, F.coalesce("_exact", "_approx").alias("buyers"))


def approx_delivery_days_quantiles(days: DataFrame) -> DataFrame:
    """Exact order counts and approximate median, 90th and 99th percentile per state."""
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    stats = days.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return stats.select(
        "customer_state",
        "orders",
        F.col("_q")[0].alias("p50_days"),
        F.col("_q")[1].alias("p90_days"),
        F.col("_q")[2].alias("p99_days"),
    )


def heavy_hitter_products(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products on at least ``share`` of all lines, with their line counts.

    Counting per product combines on the map side, so the shuffle carries one
    row per product and task, and the counts are exact (an exact count meets
    any error bound). The total is a scalar subquery.
    """
    total = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("lines") >= total * F.lit(share))


def approx_distinct_buyers_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_buyers(delivered_lines(Sources(tune(spark), root), with_state=True))


def approx_delivery_days_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return approx_delivery_days_quantiles(delivery_days(src.shop_orders, src.shop_customers))


def approx_heavy_hitter_products_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_products(Sources(tune(spark), root).order_lines)
