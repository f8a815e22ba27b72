"""Silver layer: one typed, enriched table per entity.

Each builder is a pure function of DataFrames and filters or deduplicates
nothing, so a silver table has as many rows as its main source. The ``*_job``
functions read the raw sources from a folder and return the silver DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.labels import bracketed_set, has_comment, late_flag, sentiment_bucket
from ordermart.functions.parsing import conform_columns, parse_decimal, parse_int, parse_timestamp
from ordermart.operators.joins import lookup_join
from ordermart.session import tune
from ordermart.sources.raw import Sources

ORDERS_COLUMNS = (
    "order_id",
    "customer_unique_id",
    "customer_state",
    "order_status",
    "order_purchase_timestamp",
    "total_payment_value",
    "max_installments",
    "payment_types_used",
    "delivery_delay_days",
    "is_late",
)

ORDER_ITEMS_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "price",
    "freight_value",
    "seller_id",
    "seller_city",
    "seller_state",
    "seller_zip_code_prefix",
)

PRODUCTS_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_category_name_english",
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_volume_cm3",
    "density_g_cm3",
)

REVIEWS_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
    "sentiment_bucket",
    "has_comment",
    "response_time_hours",
)

# Defaults for products without a category or without an English name.
UNKNOWN_CATEGORY = "desconhecido"
UNKNOWN_CATEGORY_ENGLISH = "unknown"


# ---------------------------------------------------------------- orders


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: exact total paid, largest instalment count and the sorted set of types.

    The set prints as ``[a, b]``; an order whose payments all lack a type gets ``[]``.
    """
    return payments.groupBy("order_id").agg(
        F.sum(parse_decimal("payment_value")).alias("total_payment_decimal"),
        F.max(parse_int("payment_installments")).alias("max_installments"),
        bracketed_set(F.collect_set("payment_type")).alias("payment_types_used"),
    )


def order_facts(orders: DataFrame) -> DataFrame:
    """The columns of silver orders that come from the order row alone.

    Gold tables that need only status, purchase time and delay start here and
    skip the customer and payment joins, which cannot change these columns
    (customer ids are unique in the customer source and payments are rolled up
    per order first).
    """
    delivered = parse_timestamp("order_delivered_customer_date")
    estimated = parse_timestamp("order_estimated_delivery_date")
    delay = F.datediff(F.to_date(delivered), F.to_date(estimated))
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_timestamp("order_purchase_timestamp").alias("order_purchase_timestamp"),
        delay.alias("delivery_delay_days"),
        late_flag(delay).alias("is_late"),
    )


def silver_orders(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with buyer, rolled-up payments, purchase time, delay and late flag."""
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    joined = order_facts(orders).join(buyers, "customer_id", "left").join(
        payment_rollup(payments), "order_id", "left"
    )
    return joined.select(
        "order_id",
        "customer_unique_id",
        "customer_state",
        "order_status",
        "order_purchase_timestamp",
        F.col("total_payment_decimal").cast("double").alias("total_payment_value"),
        "max_installments",
        "payment_types_used",
        "delivery_delay_days",
        "is_late",
    )


# ---------------------------------------------------------------- order items


ORDER_LINE_TYPES = {
    "order_id": ("order_id", "string"),
    "order_item_id": ("order_item_id", "int"),
    "product_id": ("product_id", "string"),
    "price": ("price", "double"),
    "freight_value": ("freight_value", "double"),
    "seller_id": ("seller_id", "string"),
}


def typed_order_lines(lines: DataFrame) -> DataFrame:
    return conform_columns(lines, ORDER_LINE_TYPES)


def silver_order_items(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order line with typed amounts and the seller's location."""
    places = sellers.select("seller_id", "seller_city", "seller_state", "seller_zip_code_prefix")
    return lookup_join(typed_order_lines(lines), places, "seller_id", "left").select(
        *ORDER_ITEMS_COLUMNS
    )


# ---------------------------------------------------------------- products


def silver_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product with both category names, volume and density."""
    names = categories.select("product_category_name", "product_category_name_english")
    length = parse_int("product_length_cm")
    height = parse_int("product_height_cm")
    width = parse_int("product_width_cm")
    weight = parse_int("product_weight_g")
    volume = F.try_multiply(F.try_multiply(length, height), width)
    typed = products.select(
        "product_id",
        "product_category_name",
        parse_int("product_name_lenght").alias("product_name_length"),
        parse_int("product_description_lenght").alias("product_description_length"),
        parse_int("product_photos_qty").alias("product_photos_qty"),
        weight.alias("product_weight_g"),
        volume.alias("product_volume_cm3"),
    )
    joined = fill_category_defaults(lookup_join(typed, names, "product_category_name", "left"))
    return joined.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_volume_cm3",
        F.try_divide(
            F.col("product_weight_g").cast("double"), F.col("product_volume_cm3").cast("double")
        ).alias("density_g_cm3"),
    )


def fill_category_defaults(products: DataFrame) -> DataFrame:
    """A missing local category becomes 'desconhecido', a missing English name 'unknown'."""
    return products.withColumns(
        {
            "product_category_name": F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY)),
            "product_category_name_english": F.coalesce(
                "product_category_name_english", F.lit(UNKNOWN_CATEGORY_ENGLISH)
            ),
        }
    )


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id with its English category, as silver products gives it."""
    return silver_products(products, categories).select("product_id", "product_category_name_english")


# ---------------------------------------------------------------- reviews


def silver_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review with sentiment, comment flag and whole hours to answer.

    A projection only: no join and no shuffle.
    """
    created = parse_timestamp("review_creation_date")
    answered = parse_timestamp("review_answer_timestamp")
    score = parse_int("review_score")
    return reviews.select(
        "review_id",
        "order_id",
        score.alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        created.alias("review_creation_date"),
        answered.alias("review_answer_timestamp"),
        sentiment_bucket(score).alias("sentiment_bucket"),
        has_comment("review_comment_message").alias("has_comment"),
        F.timestamp_diff("HOUR", created, answered).alias("response_time_hours"),
    )


# ---------------------------------------------------------------- jobs


def silver_orders_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return silver_orders(src.shop_orders, src.shop_customers, src.order_payments)


def silver_order_items_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return silver_order_items(src.order_lines, src.sellers)


def silver_products_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return silver_products(src.products, src.category_names)


def silver_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return silver_reviews(src.order_reviews)

