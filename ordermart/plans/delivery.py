"""Delivery reports: punctuality by customer state and lane, distance bands, carrier
hand-off, promised against actual days, delivery-day percentiles, status funnel
and satisfaction by state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.metrics import count_if, exact_mean, exact_sum, exact_sum_decimal, ratio
from ordermart.functions.parsing import month_of, parse_timestamp
from ordermart.operators.joins import lookup_join
from ordermart.operators.quantiles import lower_median_position, nearest_rank_position, values_at_positions
from ordermart.operators.ranking import rank_bounded
from ordermart.plans.analysis import delayed_orders_with_reviews, satisfaction_by
from ordermart.plans.gold import DELIVERED, punctuality_totals
from ordermart.plans.quality import geolocation_prefix_centroids
from ordermart.plans.silver import silver_order_items, silver_orders, silver_products, silver_reviews, typed_order_lines
from ordermart.session import tune
from ordermart.sources.raw import Sources

EARTH_RADIUS_KM = 6371.0

# Distance bands in km: (label, lower bound inclusive); the last is open-ended.
DISTANCE_BANDS = (("<100", 0.0), ("100-500", 100.0), ("500-1000", 500.0), ("1000-2000", 1000.0), (">=2000", 2000.0))


def delivery_by_customer_state(orders: DataFrame) -> DataFrame:
    totals = punctuality_totals(orders.select("order_id", "customer_state", "delivery_delay_days", "is_late"), "customer_state")
    return rank_bounded(totals, [F.col("on_time_rate").desc_nulls_last()], "performance_rank")


def delivery_lane_performance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lateness and freight per (seller state, customer state) lane.

    Lines become one row per (order, seller state) with freight totals before
    they meet the orders; each such row is one (order, lane) pair.
    """
    per_pair = items.groupBy("order_id", "seller_state").agg(
        exact_sum_decimal("freight_value").alias("_freight"), F.count("freight_value").alias("_freight_n")
    )
    facts = orders.select("order_id", "customer_state", "delivery_delay_days", "is_late")
    lanes = per_pair.join(facts, "order_id", "inner")
    return lanes.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        count_if(F.col("is_late")).alias("late_orders"),
        ratio(count_if(F.col("is_late")), F.count(F.lit(1))).alias("late_rate"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
        ratio(F.sum("_freight"), F.sum("_freight_n")).alias("avg_freight"),
    )


def great_circle_km(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_KM):
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def distance_band(km):
    expr = None
    for label, low in reversed(DISTANCE_BANDS):
        cond = km >= F.lit(low)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(km.isNull(), F.lit("unknown")).otherwise(expr)


def with_distance_band(rows: DataFrame, customers: DataFrame, sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Add ``distance_band``, from the ``seller_id`` and ``customer_id`` of each row."""
    centroids = geolocation_prefix_centroids(geo).select("zip_code_prefix", "lat", "lng")
    customer_zip = customers.select("customer_id", F.col("customer_zip_code_prefix").alias("_c_zip"))
    seller_zip = sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("_s_zip"))
    seller_at = centroids.select(
        F.col("zip_code_prefix").alias("_s_zip"), F.col("lat").alias("_s_lat"), F.col("lng").alias("_s_lng")
    )
    customer_at = centroids.select(
        F.col("zip_code_prefix").alias("_c_zip"), F.col("lat").alias("_c_lat"), F.col("lng").alias("_c_lng")
    )
    located = (
        rows.join(customer_zip, "customer_id", "left")
        .transform(lambda df: lookup_join(df, seller_zip, "seller_id", "left"))
        .transform(lambda df: lookup_join(df, seller_at, "_s_zip", "left"))
        .transform(lambda df: lookup_join(df, customer_at, "_c_zip", "left"))
    )
    km = great_circle_km(F.col("_s_lat"), F.col("_s_lng"), F.col("_c_lat"), F.col("_c_lng"))
    return located.withColumn("distance_band", distance_band(km))


def delivery_distance_buckets(
    items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geo: DataFrame
) -> DataFrame:
    """Lateness by seller-to-customer distance between postal prefix centroids."""
    pairs = items.select("order_id", "seller_id").distinct()
    facts = orders.select("order_id", "customer_id", "delivery_delay_days", "is_late")
    banded = with_distance_band(pairs.join(facts, "order_id", "inner"), customers, sellers, geo)
    return banded.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("pairs"),
        count_if(F.col("is_late")).alias("late_pairs"),
        ratio(count_if(F.col("is_late")), F.count(F.lit(1))).alias("late_rate"),
        F.avg(F.col("delivery_delay_days").cast("double")).alias("avg_delay_days"),
    )


def freight_by_distance_band(
    items: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame, sellers: DataFrame, geo: DataFrame
) -> DataFrame:
    """Freight per line and per kilogram by seller-to-customer distance.

    The price of a kilogram is total freight over total weight, of lines that have both.
    """
    lines = items.select("order_id", "seller_id", "product_id", "freight_value").join(
        orders.select("order_id", "customer_id"), "order_id"
    )
    banded = with_distance_band(lines, customers, sellers, geo)
    weighed = lookup_join(banded, products.select("product_id", "product_weight_g"), "product_id", "left")
    both = F.col("freight_value").isNotNull() & (F.col("product_weight_g") > 0)
    grams = F.sum(F.when(both, F.col("product_weight_g")).cast("long"))
    return weighed.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("items"),
        exact_mean("freight_value").alias("avg_freight"),
        ratio(exact_sum(F.when(both, F.col("freight_value"))), grams / 1000).alias("freight_per_kg"),
    )


def carrier_handoff_lateness(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """How often lines reach the carrier after their shipping deadline, per seller."""
    limit = parse_timestamp("shipping_limit_date")
    handed = orders.select(
        "order_id", parse_timestamp("order_delivered_carrier_date").alias("_carrier")
    ).where(F.col("_carrier").isNotNull())
    timed = lines.select("order_id", "seller_id", limit.alias("_limit")).where(F.col("_limit").isNotNull())
    joined = timed.join(handed, "order_id", "inner")
    late = F.col("_carrier") > F.col("_limit")
    hours = F.timestamp_diff("HOUR", F.col("_limit"), F.col("_carrier"))
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(late).alias("late_handoffs"),
        ratio(count_if(late), F.count(F.lit(1))).alias("late_share"),
        F.avg(F.when(late, hours).cast("double")).alias("avg_hours_late"),
    )


def promised_vs_actual_by_month(orders: DataFrame) -> DataFrame:
    purchase = parse_timestamp("order_purchase_timestamp")
    estimated = parse_timestamp("order_estimated_delivery_date")
    delivered = parse_timestamp("order_delivered_customer_date")
    rows = orders.where(F.col("order_status") == DELIVERED).select(
        purchase.alias("p"), estimated.alias("e"), delivered.alias("d")
    ).where(F.col("p").isNotNull() & F.col("e").isNotNull() & F.col("d").isNotNull())
    promised = F.datediff(F.to_date("e"), F.to_date("p"))
    actual = F.datediff(F.to_date("d"), F.to_date("p"))
    late = F.to_date("d") > F.to_date("e")
    return rows.groupBy(month_of("p").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(promised.cast("double")).alias("avg_promised_days"),
        F.avg(actual.cast("double")).alias("avg_actual_days"),
        count_if(late).alias("late_orders"),
        ratio(count_if(late), F.count(F.lit(1))).alias("late_rate"),
    )


def delivery_days(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Calendar days from purchase to delivery, with the customer's state."""
    purchase = parse_timestamp("order_purchase_timestamp")
    delivered = parse_timestamp("order_delivered_customer_date")
    rows = orders.select(
        "order_id", "customer_id", F.datediff(F.to_date(delivered), F.to_date(purchase)).alias("days")
    ).where(F.col("days").isNotNull())
    states = customers.select("customer_id", "customer_state")
    return rows.join(states, "customer_id", "left")


def delivery_days_percentiles_by_state(days: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles and maximum from per-(state, days) counts."""
    stats = values_at_positions(
        days,
        ["customer_state"],
        "days",
        {
            "p50_days": nearest_rank_position(50),
            "p90_days": nearest_rank_position(90),
            "p99_days": nearest_rank_position(99),
            "max_days": lambda n: n,
        },
        count_name="orders",
    )
    return stats.select("customer_state", "orders", "p50_days", "p90_days", "p99_days", "max_days")


def order_status_funnel_by_month(orders: DataFrame) -> DataFrame:
    purchase = parse_timestamp("order_purchase_timestamp")
    rows = orders.select(month_of(purchase).alias("month"), "order_status").where(F.col("month").isNotNull())
    counts = rows.groupBy("month", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.withColumn("month_share", ratio(F.col("orders"), month_total))


def delay_vs_satisfaction_by_state(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    rows = delayed_orders_with_reviews(orders, reviews, extra=("customer_state",))
    return satisfaction_by(rows, ["customer_state", "delay_range"])


def order_cycle_times(orders: DataFrame) -> DataFrame:
    """Lower-median whole hours of each fulfilment step, per purchase month.

    Steps: purchase to approval, approval to carrier hand-off, hand-off to
    delivery; a step counts when both of its times are valid. Medians come from
    per-(month, hours) counts, so a busy month costs no more than its distinct
    values.
    """
    stamps = orders.select(
        parse_timestamp("order_purchase_timestamp").alias("p"),
        parse_timestamp("order_approved_at").alias("a"),
        parse_timestamp("order_delivered_carrier_date").alias("c"),
        parse_timestamp("order_delivered_customer_date").alias("d"),
    ).where(F.col("p").isNotNull())
    steps = stamps.select(
        month_of("p").alias("month"),
        F.timestamp_diff("HOUR", F.col("p"), F.col("a")).alias("approval_hours"),
        F.timestamp_diff("HOUR", F.col("a"), F.col("c")).alias("carrier_hours"),
        F.timestamp_diff("HOUR", F.col("c"), F.col("d")).alias("delivery_hours"),
    )
    totals = steps.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("approval_hours").alias("approved"),
        F.count("carrier_hours").alias("handed_over"),
        F.count("delivery_hours").alias("delivered"),
    )
    out = totals
    for step in ("approval_hours", "carrier_hours", "delivery_hours"):
        medians = values_at_positions(steps, ["month"], step, {"median_" + step: lower_median_position})
        out = out.join(medians, "month", "left")
    return out.select(
        "month",
        "orders",
        "approved",
        "handed_over",
        "delivered",
        "median_approval_hours",
        "median_carrier_hours",
        "median_delivery_hours",
    )


# ---------------------------------------------------------------- jobs


def _orders(src: Sources) -> DataFrame:
    return silver_orders(src.shop_orders, src.shop_customers, src.order_payments)


def delivery_by_customer_state_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_by_customer_state(_orders(Sources(tune(spark), root)))


def delivery_lane_performance_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return delivery_lane_performance(silver_order_items(src.order_lines, src.sellers), _orders(src))


def delivery_distance_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    from ordermart.plans.silver import order_facts

    return delivery_distance_buckets(
        src.order_lines, order_facts(src.shop_orders), src.shop_customers, src.sellers, src.geolocation
    )


def carrier_handoff_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return carrier_handoff_lateness(src.order_lines, src.shop_orders)


def promised_vs_actual_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return promised_vs_actual_by_month(Sources(tune(spark), root).shop_orders)


def delivery_days_percentiles_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return delivery_days_percentiles_by_state(delivery_days(src.shop_orders, src.shop_customers))


def order_status_funnel_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_funnel_by_month(Sources(tune(spark), root).shop_orders)


def delay_vs_satisfaction_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return delay_vs_satisfaction_by_state(_orders(src), silver_reviews(src.order_reviews))


def order_cycle_times_job(spark: SparkSession, root: str) -> DataFrame:
    return order_cycle_times(Sources(tune(spark), root).shop_orders)


def freight_by_distance_band_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return freight_by_distance_band(
        typed_order_lines(src.order_lines),
        src.shop_orders,
        silver_products(src.products, src.category_names),
        src.shop_customers,
        src.sellers,
        src.table("postal_points"),
    )
