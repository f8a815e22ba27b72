"""Sales reports over delivered orders: by month, category, customer state, product
and seller, plus price dispersion and seller churn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.metrics import count_if, exact_mean, exact_sum, exact_sum_decimal, ratio
from ordermart.functions.parsing import month_of
from ordermart.operators.ranking import global_position, running_total, top_k_per_group
from ordermart.plans.gold import DELIVERED, delivered_sales_lines, filter_delivered
from ordermart.plans.silver import (
    order_facts,
    silver_order_items,
    silver_orders,
    silver_products,
    silver_reviews,
    typed_order_lines,
)
from ordermart.session import tune
from ordermart.sources.raw import Sources

CATEGORY = "product_category_name_english"
# Product classes by the share of revenue that better-selling products hold: (class, share below).
ABC_CLASSES = (("A", "0.80"), ("B", "0.95"))
LAST_CLASS = "C"


def delivered_lines(src: Sources, with_state: bool = False) -> DataFrame:
    """Delivered lines with English category, purchase time (and customer state)."""
    if with_state:
        orders = silver_orders(src.shop_orders, src.shop_customers, src.order_payments)
        orders = orders.select("order_id", "order_status", "order_purchase_timestamp", "customer_state", "customer_unique_id")
    else:
        orders = order_facts(src.shop_orders).select("order_id", "order_status", "order_purchase_timestamp")
    items = typed_order_lines(src.order_lines).select("order_id", "product_id", "seller_id", "price", "freight_value")
    return delivered_sales_lines(items, silver_products(src.products, src.category_names), orders)


# ---------------------------------------------------------------- monthly


def monthly_kpis(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, delivered orders, item value, late orders and mean score per purchase month.

    Items and reviews are reduced to one row per order before meeting the orders.
    """
    item_value = items.groupBy("order_id").agg(exact_sum_decimal("price").alias("_value"))
    scores = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("_score_sum"), F.count("review_score").alias("_scored")
    )
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_status", "is_late", month_of("order_purchase_timestamp").alias("month")
    )
    joined = dated.join(item_value, "order_id", "left").join(scores, "order_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("order_status") == DELIVERED).alias("delivered_orders"),
        F.sum("_value").cast("double").alias("item_value"),
        count_if(F.col("is_late")).alias("late_orders"),
        ratio(F.sum("_score_sum"), F.sum("_scored")).alias("avg_review_score"),
    )


def monthly_category_totals(lines: DataFrame) -> DataFrame:
    dated = lines.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month", month_of("order_purchase_timestamp")
    )
    return dated.groupBy("month", CATEGORY).agg(
        exact_sum_decimal("price").alias("_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
    ).withColumn("revenue", F.col("_revenue").cast("double"))


def monthly_sales_by_category(lines: DataFrame) -> DataFrame:
    """Delivered revenue per (purchase month, category), ranked within the month.

    The window per month spans one row per category, a bounded set.
    """
    totals = monthly_category_totals(lines)
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    return totals.select(
        "month", CATEGORY, "revenue", "orders", "items", F.rank().over(w).alias("month_rank")
    )


def category_mom_growth(lines: DataFrame) -> DataFrame:
    """Revenue against the same category's revenue in the calendar month before."""
    totals = monthly_category_totals(lines).select("month", CATEGORY, "revenue")
    w = Window.partitionBy(CATEGORY).orderBy("month")
    this_month = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    prev_month = F.to_date(F.concat(F.lag("month").over(w), F.lit("-01")))
    adjacent = F.add_months(prev_month, 1) == this_month
    prev = F.when(adjacent, F.lag("revenue").over(w))
    with_prev = totals.select("month", CATEGORY, "revenue", prev.alias("prev_revenue"))
    return with_prev.withColumn(
        "growth",
        F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")),
    )


def category_sales_by_customer_state(lines: DataFrame) -> DataFrame:
    """Delivered revenue per (customer state, category) with the category's share of the state."""
    totals = lines.groupBy("customer_state", CATEGORY).agg(
        exact_sum_decimal("price").alias("_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    state_total = F.sum("_revenue").over(Window.partitionBy("customer_state"))
    return totals.select(
        "customer_state",
        CATEGORY,
        F.col("_revenue").cast("double").alias("revenue"),
        "orders",
        F.try_divide(F.col("_revenue").cast("double"), state_total.cast("double")).alias("state_share"),
    )


def top_products_per_category(lines: DataFrame, k: int = 10) -> DataFrame:
    totals = lines.groupBy(CATEGORY, "product_id").agg(
        exact_sum("price").alias("revenue"), F.count(F.lit(1)).alias("units")
    )
    return top_k_per_group(
        totals,
        [CATEGORY],
        [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
        k,
        "product_rank",
    )


def top_sellers_per_state(lines: DataFrame, k: int = 5) -> DataFrame:
    totals = lines.groupBy("seller_state", "seller_id").agg(
        exact_sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    return top_k_per_group(
        totals,
        ["seller_state"],
        [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()],
        k,
        "seller_rank",
    )


def seller_monthly_revenue(lines: DataFrame) -> DataFrame:
    """Each seller's delivered revenue per purchase month, with running total and month number."""
    dated = lines.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "month", month_of("order_purchase_timestamp")
    )
    totals = dated.groupBy("seller_id", "month").agg(
        F.coalesce(exact_sum_decimal("price"), F.lit(0).cast("decimal(38,8)")).alias("_revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    w = Window.partitionBy("seller_id").orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select(
        "seller_id",
        "month",
        F.col("_revenue").cast("double").alias("revenue"),
        "orders",
        F.sum("_revenue").over(running).cast("double").alias("running_revenue"),
        F.row_number().over(w).alias("active_month"),
    )


def seller_state_revenue_share(lines: DataFrame) -> DataFrame:
    per_seller = lines.groupBy("seller_state", "seller_id").agg(exact_sum_decimal("price").alias("_rev"))
    per_state = per_seller.groupBy("seller_state").agg(
        F.sum("_rev").alias("_revenue"),
        F.count_distinct("seller_id").alias("sellers"),
        F.max("_rev").alias("_top"),
    )
    grand = F.sum("_revenue").over(Window.partitionBy())
    return per_state.select(
        "seller_state",
        F.col("_revenue").cast("double").alias("revenue"),
        "sellers",
        F.try_divide(F.col("_revenue").cast("double"), grand.cast("double")).alias("revenue_share"),
        F.try_divide(F.col("_top").cast("double"), F.col("_revenue").cast("double")).alias("top_seller_share"),
    )


def price_dispersion_by_product(items: DataFrame) -> DataFrame:
    priced = items.where(F.col("price").isNotNull())
    stats = priced.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean("price").alias("mean_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )
    return stats.where(F.col("lines") >= 2).withColumn(
        "cv", F.try_divide(F.col("stddev_price"), F.col("mean_price"))
    )


def freight_share_by_category(lines: DataFrame) -> DataFrame:
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    totals = lines.groupBy(CATEGORY).agg(
        exact_sum("price").alias("price_total"),
        exact_sum("freight_value").alias("freight_total"),
        exact_sum_decimal(F.when(both, F.col("price"))).alias("_p"),
        exact_sum_decimal(F.when(both, F.col("freight_value"))).alias("_f"),
        exact_mean("freight_value").alias("avg_freight"),
        count_if(F.col("freight_value") == 0).alias("free_freight_lines"),
    )
    return totals.select(
        CATEGORY,
        "price_total",
        "freight_total",
        F.try_divide(F.col("_f").cast("double"), (F.col("_p") + F.col("_f")).cast("double")).alias(
            "freight_share"
        ),
        "avg_freight",
        "free_freight_lines",
    )


def product_abc_classes(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Products by delivered revenue, with class A for those that make up most of it.

    Products without revenue are left out. Shares are compared as exact decimals.
    """
    sold = lines.select("order_id", "product_id", "price").join(filter_delivered(orders).select("order_id"), "order_id")
    revenue = sold.groupBy("product_id").agg(exact_sum_decimal("price").alias("_revenue")).where("_revenue > 0")
    ranked = global_position(revenue, [F.col("_revenue").desc(), F.col("product_id").asc_nulls_first()])
    summed = running_total(ranked.drop("_total"), "_revenue", "_position", "_sum")
    total = F.lit(ranked.agg(F.sum("_revenue")).first()[0]).cast("decimal(38,8)")
    before = (F.col("_sum") - F.col("_revenue")).cast("decimal(34,4)")
    label = F.lit(LAST_CLASS)
    for name, share in reversed(ABC_CLASSES):
        limit = total.cast("decimal(34,4)") * F.lit(share).cast("decimal(3,2)")
        label = F.when(before < limit, name).otherwise(label)
    return summed.select(
        "product_id",
        F.col("_revenue").cast("double").alias("revenue"),
        (F.col("_position") + 1).alias("revenue_rank"),
        ratio("_sum", total).alias("cumulative_share"),
        label.alias("abc_class"),
    )


def seller_churn(lines: DataFrame, orders: DataFrame, window_days: int = 90) -> DataFrame:
    """Sellers with orders purchased in 2018 but none in the last ``window_days`` days of data.

    The reference day is a scalar subquery over all orders, so no row reaches the driver.
    """
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_purchase_timestamp"
    )
    reference_day = dated.select(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    window_start = F.date_sub(reference_day, window_days - 1)
    joined = lines.join(dated, "order_id", "inner")
    day = F.to_date("order_purchase_timestamp")
    in_2018 = F.year("order_purchase_timestamp") == 2018
    per_seller = joined.groupBy("seller_id").agg(
        F.count_distinct(F.when(in_2018, F.col("order_id"))).alias("orders_2018"),
        exact_sum(F.when(in_2018, F.col("price"))).alias("revenue_2018"),
        count_if(day >= window_start).alias("_recent"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return per_seller.where((F.col("orders_2018") > 0) & (F.col("_recent") == 0)).select(
        "seller_id", "orders_2018", "revenue_2018", "last_purchase"
    )


# Statuses that mean an order was not fulfilled, exactly as written.
UNFULFILLED = ("canceled", "unavailable")


def seller_cancellation_rate(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: orders, orders that ended canceled or unavailable, and their share.

    Lines are reduced to distinct (seller, order) pairs before meeting the orders.
    """
    pairs = lines.select("seller_id", "order_id").distinct()
    status = orders.select("order_id", "order_status")
    joined = pairs.join(status, "order_id", "inner")
    lost = F.col("order_status").isin(*UNFULFILLED)
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(lost).alias("unfulfilled_orders"),
        ratio(count_if(lost), F.count(F.lit(1))).alias("unfulfilled_rate"),
    )


# ---------------------------------------------------------------- jobs


def monthly_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return monthly_kpis(
        order_facts(src.shop_orders), typed_order_lines(src.order_lines), silver_reviews(src.order_reviews)
    )


def monthly_sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_by_category(delivered_lines(Sources(tune(spark), root)))


def category_mom_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return category_mom_growth(delivered_lines(Sources(tune(spark), root)))


def category_sales_by_customer_state_job(spark: SparkSession, root: str) -> DataFrame:
    return category_sales_by_customer_state(delivered_lines(Sources(tune(spark), root), with_state=True))


def top_products_per_category_job(spark: SparkSession, root: str) -> DataFrame:
    return top_products_per_category(delivered_lines(Sources(tune(spark), root)))


def delivered_items(src: Sources) -> DataFrame:
    delivered = order_facts(src.shop_orders).where(F.col("order_status") == DELIVERED)
    items = silver_order_items(src.order_lines, src.sellers)
    return items.join(delivered.select("order_id", "order_purchase_timestamp"), "order_id", "inner")


def top_sellers_per_state_job(spark: SparkSession, root: str) -> DataFrame:
    return top_sellers_per_state(delivered_items(Sources(tune(spark), root)))


def seller_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_monthly_revenue(delivered_items(Sources(tune(spark), root)))


def seller_state_revenue_share_job(spark: SparkSession, root: str) -> DataFrame:
    return seller_state_revenue_share(delivered_items(Sources(tune(spark), root)))


def price_dispersion_by_product_job(spark: SparkSession, root: str) -> DataFrame:
    return price_dispersion_by_product(typed_order_lines(Sources(tune(spark), root).order_lines))


def freight_share_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return freight_share_by_category(delivered_lines(Sources(tune(spark), root)))


def seller_churn_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return seller_churn(typed_order_lines(src.order_lines), order_facts(src.shop_orders))


def seller_cancellation_rate_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return seller_cancellation_rate(src.order_lines, src.shop_orders)


def product_abc_classes_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return product_abc_classes(typed_order_lines(src.order_lines), src.shop_orders)
