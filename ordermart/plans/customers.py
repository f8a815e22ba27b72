"""Customer reports: the person dimension, lifetime summaries, cohorts, purchase gaps
and RFM segment movement and spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.metrics import exact_sum, ratio
from ordermart.functions.parsing import month_of, parse_timestamp
from ordermart.plans.analysis import rfm_metrics, rfm_segments
from ordermart.plans.silver import product_categories, silver_orders
from ordermart.session import tune
from ordermart.sources.raw import Sources

PERSON = "customer_unique_id"
MIGRATION_DATES = ("2018-07-01", "2019-01-01")


def person_dimension(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person: address of the most recent order, first and last purchase.

    The current address is chosen with ``max_by`` on (has valid time, time,
    customer id), a single aggregation per person.
    """
    purchases = orders.select("customer_id", parse_timestamp("order_purchase_timestamp").alias("_ts"))
    records = customers.join(purchases, "customer_id", "left")
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    recency = F.struct(F.col("_ts").isNotNull(), F.col("_ts"), F.col("customer_id"))
    per_person = records.groupBy(PERSON).agg(
        F.max_by(address, recency).alias("_addr"),
        F.min("_ts").alias("first_purchase"),
        F.max("_ts").alias("last_purchase"),
        F.count_distinct("customer_id").alias("customer_records"),
        F.count_distinct("customer_zip_code_prefix", "customer_city", "customer_state").alias("addresses"),
    )
    return per_person.select(
        PERSON,
        F.col("_addr.customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("_addr.customer_city").alias("city"),
        F.col("_addr.customer_state").alias("state"),
        "first_purchase",
        "last_purchase",
        "customer_records",
        "addresses",
    )


def customer_lifetime_summary(orders: DataFrame, lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Per person: first and last purchase, orders, spend, average ticket, favourite category."""
    totals = orders.groupBy(PERSON).agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_payment_value").alias("spend"),
    )
    owned = lines.select("order_id", "product_id").join(orders.select("order_id", PERSON), "order_id", "inner")
    counted = owned.join(categories, "product_id", "inner").groupBy(PERSON, "product_category_name_english").agg(
        F.count(F.lit(1)).alias("_lines")
    )
    favourite = counted.groupBy(PERSON).agg(
        F.min_by(
            "product_category_name_english",
            F.struct(-F.col("_lines"), F.col("product_category_name_english")),
        ).alias("favourite_category")
    )
    joined = totals.join(favourite, totals[PERSON].eqNullSafe(favourite[PERSON]), "left")
    return joined.select(
        totals[PERSON],
        "first_purchase",
        "last_purchase",
        "orders",
        "spend",
        ratio(F.col("spend"), F.col("orders")).alias("avg_ticket"),
        "favourite_category",
    )


def dated_person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with a valid purchase time and a customer record, with the person."""
    dated = orders.select("order_id", "customer_id", parse_timestamp("order_purchase_timestamp").alias("ts")).where(
        F.col("ts").isNotNull()
    )
    return dated.join(customers.select("customer_id", PERSON), "customer_id", "inner")


def person_cohorts(dated: DataFrame) -> DataFrame:
    return dated.groupBy(PERSON).agg(
        month_of(F.min("ts")).alias("cohort"), F.count_distinct("order_id").alias("_orders")
    )


def repeat_rate_by_cohort(dated: DataFrame) -> DataFrame:
    cohorts = person_cohorts(dated)
    return cohorts.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("_orders") >= 2, F.lit(1))).alias("repeaters"),
    ).withColumn("repeat_rate", ratio(F.col("repeaters"), F.col("persons")))


def cohort_retention_matrix(dated: DataFrame) -> DataFrame:
    cohorts = person_cohorts(dated).select(PERSON, "cohort")
    active = dated.select(PERSON, month_of("ts").alias("month")).distinct()
    joined = active.join(cohorts, PERSON, "inner")
    months_since = F.months_between(
        F.to_date(F.concat("month", F.lit("-01"))), F.to_date(F.concat("cohort", F.lit("-01")))
    ).cast("int")
    counts = joined.groupBy("cohort", months_since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_persons")
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort").select(
        "cohort",
        "months_since",
        "active_persons",
        "cohort_size",
        ratio(F.col("active_persons"), F.col("cohort_size")).alias("retention"),
    )


def inter_purchase_gap(dated: DataFrame) -> DataFrame:
    """Gaps in days between consecutive purchases of persons with two or more orders."""
    w = Window.partitionBy(PERSON).orderBy("ts", "order_id")
    seconds = F.unix_timestamp("ts") - F.unix_timestamp(F.lag("ts").over(w))
    gaps = dated.select(PERSON, "order_id", (seconds / 86400.0).alias("gap"))
    return gaps.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("gap").alias("avg_gap_days"),
        F.min("gap").alias("min_gap_days"),
        F.max("gap").alias("max_gap_days"),
    ).where(F.col("orders") >= 2)


def segments_as_of(orders: DataFrame, as_of: str) -> DataFrame:
    """RFM segments from orders purchased before ``as_of``, with recency to ``as_of``."""
    before = orders.where(F.col("order_purchase_timestamp") < F.lit(as_of).cast("timestamp"))
    return rfm_segments(rfm_metrics(before, as_of)).select(PERSON, "rfm_segment")


def rfm_segment_migration(orders: DataFrame, dates: tuple[str, str] = MIGRATION_DATES) -> DataFrame:
    """Persons per (segment at the first date, segment at the second); 'new' if absent before."""
    before = segments_as_of(orders, dates[0]).withColumnRenamed("rfm_segment", "segment_before")
    after = segments_as_of(orders, dates[1]).withColumnRenamed("rfm_segment", "segment_after")
    moved = after.join(before, after[PERSON].eqNullSafe(before[PERSON]), "left")
    return moved.groupBy(
        F.coalesce("segment_before", F.lit("new")).alias("segment_before"), "segment_after"
    ).agg(F.count(F.lit(1)).alias("persons"))


def rfm_segment_by_state(segments: DataFrame, persons: DataFrame) -> DataFrame:
    """Persons per RFM segment within each state of the current address."""
    states = persons.select(PERSON, "state")
    joined = segments.join(states, PERSON, "left")
    counts = joined.groupBy("state", "rfm_segment").agg(F.count(F.lit(1)).alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("state"))
    return counts.withColumn("state_share", ratio(F.col("persons"), total))


# ---------------------------------------------------------------- jobs


def _orders(src: Sources) -> DataFrame:
    return silver_orders(src.shop_orders, src.shop_customers, src.order_payments)


def repurchase_curve_by_first_delivery(orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Share of persons who have bought again by each day after their first delivery, late or punctual.

    This is a Kaplan-Meier estimate over silver ``orders`` (``raw_orders`` has their delivery dates): persons who have not returned count as
    observed until the last purchase date of all. Persons whose first order has no known delay are left out.
    """
    bought = orders.where(F.col("order_purchase_timestamp").isNotNull() & F.col(PERSON).isNotNull()).select(
        PERSON,
        "order_id",
        "order_purchase_timestamp",
        F.to_date("order_purchase_timestamp").alias("bought_on"),
        F.struct("order_id", "delivery_delay_days", "is_late").alias("first"),
    )
    delivered = raw_orders.select(
        F.col("order_id").alias("_order"), F.to_date(parse_timestamp("order_delivered_customer_date")).alias("day_0")
    )
    earliest = F.min_by("first", F.struct("order_purchase_timestamp", "order_id"))
    first = bought.groupBy(PERSON).agg(earliest.alias("first")).where("first.delivery_delay_days is not null")
    first = first.join(delivered.where("day_0 is not null"), F.col("first.order_id") == F.col("_order"))
    last = bought.agg(F.max("bought_on")).scalar()
    again = (F.col("order_id") != F.col("first.order_id")) & (F.col("bought_on") > F.col("day_0"))
    persons = (
        bought.drop("first")
        .join(first, PERSON)
        .groupBy(PERSON, "first", "day_0")
        .agg(F.min(F.when(again, F.col("bought_on"))).alias("returned_on"))
        .withColumn("last", last)
        .where("day_0 < last")
    )
    days = persons.groupBy(
        F.col("first.is_late").alias("first_order_late"),
        F.date_diff(F.coalesce("returned_on", "last"), "day_0").alias("day"),
    ).agg(F.count("*").alias("_seen_until"), F.count("returned_on").alias("returned"))
    # From here on there is one row per group and day.
    by_day = Window.partitionBy("first_order_late").orderBy("day")
    still_there = F.sum("_seen_until").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    stayed_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_day)
    return (
        days.withColumn("at_risk", still_there)
        .withColumn("return_share", 1 - stayed_away)
        .where("returned > 0")
        .select("first_order_late", "day", "at_risk", "returned", "return_share")
    )


def person_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return person_dimension(src.shop_customers, src.shop_orders)


def customer_lifetime_summary_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return customer_lifetime_summary(
        _orders(src), src.order_lines, product_categories(src.products, src.category_names)
    )


def repeat_rate_by_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return repeat_rate_by_cohort(dated_person_orders(src.shop_orders, src.shop_customers))


def cohort_retention_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return cohort_retention_matrix(dated_person_orders(src.shop_orders, src.shop_customers))


def inter_purchase_gap_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return inter_purchase_gap(dated_person_orders(src.shop_orders, src.shop_customers))


def rfm_segment_migration_job(spark: SparkSession, root: str) -> DataFrame:
    return rfm_segment_migration(_orders(Sources(tune(spark), root)))


def rfm_segment_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    segments = rfm_segments(rfm_metrics(_orders(src))).select(PERSON, "rfm_segment")
    return rfm_segment_by_state(segments, person_dimension(src.shop_customers, src.shop_orders))


def repurchase_curve_by_first_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    orders = silver_orders(src.shop_orders, src.shop_customers, src.order_payments)
    return repurchase_curve_by_first_delivery(orders, src.shop_orders)
