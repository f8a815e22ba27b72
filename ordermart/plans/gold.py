"""Gold layer: ranked category sales, punctuality per seller state, seller scorecards.

The builders take silver DataFrames (or any frames with the same columns) and
the ``*_job`` functions build those from the raw sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.labels import seller_tier
from ordermart.functions.metrics import count_if, exact_sum, exact_sum_decimal, ratio, rounded_rate
from ordermart.operators.joins import lookup_join
from ordermart.operators.ranking import rank_bounded
from ordermart.plans.silver import (
    order_facts,
    silver_order_items,
    silver_products,
    silver_reviews,
    typed_order_lines,
)
from ordermart.session import tune
from ordermart.sources.raw import Sources

DELIVERED = "delivered"
MIN_SELLER_ORDERS = 20


def filter_delivered(df: DataFrame) -> DataFrame:
    """Rows whose order status is exactly 'delivered' (case and spaces matter)."""
    return df.where(F.col("order_status") == DELIVERED)


def delivered_sales_lines(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Items with their English category and order, only for orders whose status is
    exactly 'delivered'. A product missing from products gives a NULL category.

    The status filter is applied to the orders before the join, so it reaches
    the order scan and the join only sees delivered orders.
    """
    cats = products.select("product_id", "product_category_name_english")
    delivered = filter_delivered(orders).drop("order_status")
    with_cat = lookup_join(items, cats, "product_id", "left")
    return with_cat.join(delivered, "order_id", "inner")


def sales_by_category(lines: DataFrame) -> DataFrame:
    """Revenue, orders, items and mean prices per English category, ranked by revenue."""
    return ranked_category_sales(
        lines.groupBy("product_category_name_english").agg(
            exact_sum("price").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.count("price").alias("prices"),
        )
    )


def ranked_category_sales(totals: DataFrame) -> DataFrame:
    """Category sales from each category's revenue, orders, items and number of known prices."""
    sales = totals.select(
        "product_category_name_english",
        F.col("revenue").alias("total_revenue"),
        F.col("orders").alias("total_orders"),
        F.col("items").alias("total_items_sold"),
        ratio("revenue", "orders").alias("avg_order_ticket"),
        ratio("revenue", "prices").alias("avg_item_price"),
    )
    return rank_bounded(
        sales,
        [F.col("total_revenue").desc_nulls_last(), F.col("avg_order_ticket").desc_nulls_last()],
        "revenue_rank",
    )


def gold_sales_by_category(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    return sales_by_category(
        delivered_sales_lines(
            items.select("order_id", "product_id", "price"),
            products,
            orders.select("order_id", "order_status"),
        )
    )


def order_seller_states(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (order, seller state) with the order's delay; orphan lines drop.

    Lines are reduced to (order, state) pairs before meeting the orders.
    """
    pairs = items.select("order_id", "seller_state").repartition("order_id").distinct()
    facts = orders.select("order_id", "delivery_delay_days", "is_late")
    return pairs.join(facts, "order_id", "inner")


def punctuality_totals(order_rows: DataFrame, group_col: str) -> DataFrame:
    """Orders, on-time and late counts, delay mean and maximum and rounded on-time rate."""
    return order_rows.groupBy(group_col).agg(
        F.count_distinct("order_id").alias("total_orders"),
        count_if(~F.col("is_late")).alias("on_time_orders"),
        count_if(F.col("is_late")).alias("late_orders"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
        F.max("delivery_delay_days").alias("max_delay_days"),
    ).withColumn("on_time_rate", rounded_rate("on_time_orders", "total_orders"))


def gold_delivery_performance(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Punctuality per seller state over orders of every status, ranked by rounded rate."""
    totals = punctuality_totals(order_seller_states(items, orders), "seller_state")
    return rank_bounded(totals, [F.col("on_time_rate").desc_nulls_last()], "performance_rank")


def seller_order_pairs(items: DataFrame) -> DataFrame:
    """One row per (order, seller) with the seller's revenue in that order."""
    return (
        items.where(F.col("seller_id").isNotNull())
        .repartition("order_id")  # serves the joins by order too
        .groupBy("order_id", "seller_id", "seller_state")
        .agg(exact_sum_decimal("price").alias("revenue"))
    )


def review_totals_per_order(reviews: DataFrame) -> DataFrame:
    """Per order: review rows, non-NULL scores and their sum."""
    return reviews.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("review_score").alias("scored_reviews"),
        F.sum("review_score").alias("score_sum"),
    )


def gold_seller_scorecard(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    min_orders: int = MIN_SELLER_ORDERS,
) -> DataFrame:
    """Revenue, rating, punctuality and tier per seller with ``min_orders`` delivered orders.

    Each input is read once: lines become (order, seller) pairs with revenue,
    reviews become per-order totals, and both meet the orders before a single
    aggregation per seller. A seller's state comes with the seller, so grouping
    on (seller, state) equals grouping on the seller.
    """
    pairs = seller_order_pairs(items)
    facts = orders.select(
        "order_id", "order_status", "is_late", F.lit(True).alias("_found")
    )
    enriched = pairs.join(facts, "order_id", "left").join(
        review_totals_per_order(reviews), "order_id", "left"
    )
    per_seller = enriched.groupBy("seller_id", "seller_state").agg(
        count_if(F.col("order_status") == DELIVERED).alias("delivered_orders"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("revenue"),
        count_if(F.col("_found") & ~F.col("is_late")).alias("on_time"),
        count_if(F.col("_found")).alias("found_orders"),
        F.sum("review_rows").alias("review_rows"),
        F.sum("scored_reviews").alias("scored_reviews"),
        F.sum("score_sum").alias("score_sum"),
    )
    return seller_scores(per_seller, min_orders)


def seller_scores(per_seller: DataFrame, min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    """The scorecard of sellers with enough delivered orders and a review, from their totals."""
    eligible = per_seller.where(
        (F.col("delivered_orders") >= min_orders) & (F.col("review_rows") > 0)
    )
    scored = eligible.select(
        "seller_id",
        "seller_state",
        "total_orders",
        F.round(F.col("revenue").cast("double"), 2).alias("total_revenue"),
        rounded_rate("score_sum", "scored_reviews").alias("avg_review_score"),
        rounded_rate("on_time", "found_orders").alias("on_time_rate"),
    )
    return scored.withColumn(
        "late_order_pct", F.round(F.lit(1.0) - F.col("on_time_rate"), 2)
    ).withColumn("seller_tier", seller_tier("avg_review_score", "on_time_rate"))


# ---------------------------------------------------------------- jobs


def gold_sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    # Seller location plays no part here, so the lines skip the seller lookup.
    return gold_sales_by_category(
        order_facts(src.shop_orders),
        typed_order_lines(src.order_lines),
        silver_products(src.products, src.category_names),
    )


def gold_delivery_performance_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return gold_delivery_performance(
        order_facts(src.shop_orders), silver_order_items(src.order_lines, src.sellers)
    )


def gold_seller_scorecard_job(spark: SparkSession, root: str, min_orders: int = MIN_SELLER_ORDERS) -> DataFrame:
    src = Sources(tune(spark), root)
    return gold_seller_scorecard(
        order_facts(src.shop_orders),
        silver_order_items(src.order_lines, src.sellers),
        silver_reviews(src.order_reviews),
        min_orders,
    )
