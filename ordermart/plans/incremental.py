"""Carry order changes into silver orders and the gold tables without a rebuild.

Beside the gold tables lie the totals they derive from. When orders change, what their old rows
added to the totals is taken away and what the new rows add is put in, so the work follows
the number of changes and not that of all orders. Counts and exact decimals make the result equal
that of a full rebuild.

A batch is first written to a table of pending changes with all it needs: each order's old facts
and its new row. Every later step can be run again from there. The totals name the last batch they hold,
so none is added twice. A run that stopped is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.metrics import ratio, rounded_rate
from ordermart.functions.parsing import EXACT_DECIMAL
from ordermart.operators.changes import newest_changes
from ordermart.operators.ranking import rank_bounded
from ordermart.plans.gold import (
    DELIVERED,
    MIN_SELLER_ORDERS,
    ranked_category_sales,
    review_totals_per_order,
    seller_scores,
)
from ordermart.plans.pipeline import BRONZE_PREFIX, default_layers, raw_to_gold_refresh
from ordermart.plans.silver import ORDERS_COLUMNS, silver_orders
from ordermart.session import run_tag, scratch_path, tune
from ordermart.sources.raw import ORDER_COLUMNS, Sources
from ordermart.sources.tables import Layer

PENDING = "order_changes_pending"
VERSIONS = "order_change_versions"
VERSION_SCHEMA = "order_id string, update_id bigint, changed_at timestamp"
# What the gold tables need to know of an order.
FACTS = ("order_status", "delivery_delay_days", "is_late")
# Totals beside the gold tables, with the columns that identify a row.
TOTALS = {
    "category_totals": ("product_category_name_english",),
    "state_delay_totals": ("seller_state", "delivery_delay_days", "is_late"),
    "seller_totals": ("seller_id", "seller_state"),
}


# ---------------------------------------------------------------- totals


def order_totals(facts: DataFrame, silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What orders add to each totals table.

    ``facts`` has ``order_id``, the columns of ``FACTS`` and ``sign``: 1 adds an order, -1 takes it
    away. Prices are summed as exact decimals; one with over 30 digits before the point stops the job.
    """
    ids = facts.select("order_id").distinct()
    items = silver["order_items"].join(ids, "order_id", "left_semi")
    categories = silver["products"].select("product_id", "product_category_name_english")
    per_order = (
        items.join(categories, "product_id", "left")
        .groupBy("order_id", "product_category_name_english")
        .agg(
            F.sum(F.col("price").cast(EXACT_DECIMAL)).alias("revenue"),
            F.count("price").alias("prices"),
            F.count(F.lit(1)).alias("items"),
        )
    )
    sold = per_order.join(facts.where(F.col("order_status") == DELIVERED), "order_id")
    states = items.select("order_id", "seller_state").distinct().join(facts, "order_id")
    sellers = items.where("seller_id is not null").select("order_id", "seller_id", "seller_state").distinct()
    sign = F.col("sign")
    return {
        "category_totals": sold.groupBy(*TOTALS["category_totals"]).agg(
            F.sum(F.coalesce("revenue", F.lit(0)) * sign).cast(EXACT_DECIMAL).alias("revenue"),
            F.sum(F.col("prices") * sign).alias("prices"),
            F.sum(F.col("items") * sign).alias("items"),
            F.sum(sign).alias("orders"),
        ),
        "state_delay_totals": states.groupBy(*TOTALS["state_delay_totals"]).agg(F.sum(sign).alias("orders")),
        "seller_totals": sellers.join(facts, "order_id")
        .groupBy(*TOTALS["seller_totals"])
        .agg(
            F.sum(F.when(F.col("order_status") == DELIVERED, sign).otherwise(0)).alias("delivered_orders"),
            F.sum(F.when(~F.col("is_late"), sign).otherwise(0)).alias("on_time"),
            F.sum(sign).alias("found_orders"),
        ),
    }


def seller_sales(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller, the totals that do not depend on the state of orders: revenue and reviews."""
    pairs = (
        items.where("seller_id is not null")
        .repartition("order_id")  # serves the join by order too
        .groupBy("order_id", "seller_id", "seller_state")
        .agg(F.sum(F.col("price").cast(EXACT_DECIMAL)).alias("revenue"))
    )
    return (
        pairs.join(review_totals_per_order(reviews), "order_id", "left")
        .groupBy("seller_id", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            *[F.sum(c).alias(c) for c in ("revenue", "review_rows", "scored_reviews", "score_sum")],
        )
    )


def gold_from_totals(spark: SparkSession, gold: Layer, min_orders: int = MIN_SELLER_ORDERS) -> dict[str, DataFrame]:
    """The three gold tables as their totals give them."""
    categories = gold.read(spark, "category_totals").where("items > 0")
    revenue = F.when(F.col("prices") > 0, F.col("revenue").cast("double"))
    delays = gold.read(spark, "state_delay_totals").where("orders > 0")
    known = F.when(F.col("delivery_delay_days").isNotNull(), F.col("orders"))
    states = delays.groupBy("seller_state").agg(
        F.sum("orders").alias("total_orders"),
        F.sum(F.when(~F.col("is_late"), F.col("orders")).otherwise(0)).alias("on_time_orders"),
        F.sum(F.when(F.col("is_late"), F.col("orders")).otherwise(0)).alias("late_orders"),
        ratio(F.sum(F.col("delivery_delay_days") * F.col("orders")), F.sum(known)).alias("avg_delay_days"),
        F.max("delivery_delay_days").alias("max_delay_days"),
    )
    states = states.withColumn("on_time_rate", rounded_rate("on_time_orders", "total_orders"))
    # A seller's state may be NULL, so NULL keys must meet.
    orders = gold.read(spark, "seller_totals").select(F.struct("*").alias("t"))
    sales = gold.read(spark, "seller_sales")
    same = F.col("t.seller_id").eqNullSafe(F.col("seller_id")) & F.col("t.seller_state").eqNullSafe(F.col("seller_state"))
    sellers = sales.join(orders, same).select(*sales.columns, "t.delivered_orders", "t.on_time", "t.found_orders")
    return {
        "sales_by_category": ranked_category_sales(categories.withColumn("revenue", revenue)),
        "delivery_performance": rank_bounded(states, [F.col("on_time_rate").desc_nulls_last()], "performance_rank"),
        "seller_scorecard": seller_scores(sellers, min_orders),
    }


# ---------------------------------------------------------------- batches


def _silver(spark: SparkSession, silver: Layer) -> dict[str, DataFrame]:
    return {name: silver.read(spark, name) for name in ("orders", "order_items", "products", "reviews")}


def start_order_changes(spark: SparkSession, silver: Layer, gold: Layer) -> None:
    """Write the totals of freshly rebuilt silver tables; needed once after every full refresh."""
    tables = _silver(spark, silver)
    silver.replace(spark.createDataFrame([], VERSION_SCHEMA), VERSIONS)
    if silver.exists(spark, PENDING):
        silver.replace(silver.read(spark, PENDING).limit(0), PENDING)
    facts = tables["orders"].select("order_id", *FACTS, F.lit(1).alias("sign"))
    for name, totals in order_totals(facts, tables).items():
        gold.replace(totals.withColumn("batch", F.lit("")), name)
    gold.replace(seller_sales(tables["order_items"], tables["reviews"]), "seller_sales")


def apply_order_changes(spark: SparkSession, updates: DataFrame, layers: dict[str, Layer]) -> None:
    """Bring silver orders and the gold tables up to date with a batch of change records.

    The newest change of an order wins, whatever the order of batches; replays change nothing.
    """
    finish_pending_changes(spark, layers["silver"], layers["gold"])
    bronze, silver = layers["bronze"], layers["silver"]
    newest = newest_changes(updates.select(*ORDER_COLUMNS, "update_id", "changed_at"), "order_id").select("_new.*")
    seen = silver.read(spark, VERSIONS).select(
        "order_id", F.struct("changed_at", "update_id").alias("_seen")
    )
    newer = newest.join(seen, "order_id", "left").where(
        F.col("_seen").isNull() | (F.struct("changed_at", "update_id") > F.col("_seen"))
    )
    payments = bronze.read(spark, BRONZE_PREFIX + "order_payments").join(newer, "order_id", "left_semi")
    rows = silver_orders(newer, bronze.read(spark, BRONZE_PREFIX + "shop_customers"), payments)
    old = silver.read(spark, "orders").select("order_id", F.struct(*FACTS).alias("old"))
    pending = (
        rows.select("order_id", F.struct(*ORDERS_COLUMNS).alias("new"))
        .join(newer.select("order_id", "update_id", "changed_at"), "order_id")
        .join(old, "order_id", "left")
        .withColumn("batch", F.lit(run_tag()))
    )
    silver.replace(pending, PENDING)
    finish_pending_changes(spark, silver, layers["gold"])


def finish_pending_changes(spark: SparkSession, silver: Layer, gold: Layer) -> None:
    """Apply the written batch, if there is one. Each step may already have been done."""
    if not silver.exists(spark, PENDING):
        return
    pending = silver.read(spark, PENDING)
    first = pending.select("batch").first()
    if first is None:
        return
    before = pending.where("old is not null").select("order_id", "old.*", F.lit(-1).alias("sign"))
    after = pending.select("order_id", *[f"new.{c}" for c in FACTS], F.lit(1).alias("sign"))
    for name, change in order_totals(before.unionByName(after), _silver(spark, silver)).items():
        stored = gold.read(spark, name)
        if stored.where(F.col("batch") == first.batch).isEmpty():
            values = [c for c in stored.columns if c not in (*TOTALS[name], "batch")]
            summed = stored.drop("batch").unionByName(change).groupBy(*TOTALS[name])
            # Rows that reach zero stay, as they name the batch too.
            totals = summed.agg(*[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in values])
            gold.replace(totals.withColumn("batch", F.lit(first.batch)), name)
    silver.merge(pending.select("new.*"), "orders", ["order_id"])
    silver.merge(pending.select("order_id", "update_id", "changed_at"), VERSIONS, ["order_id"])
    for name, table in gold_from_totals(spark, gold).items():
        gold.replace(table, name)
    silver.replace(pending.limit(0), PENDING)


# ---------------------------------------------------------------- jobs


def order_changes_to_gold_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all layers in schemas of their own, apply the change feed and return silver orders."""
    tune(spark)
    tag = run_tag()
    schemas = [f"changes_{layer}_{tag}" for layer in ("bronze", "silver", "gold")]
    layers = default_layers(schemas=schemas, location=scratch_path(spark, "order-changes"))
    raw_to_gold_refresh(spark, root, layers)
    start_order_changes(spark, layers["silver"], layers["gold"])
    apply_order_changes(spark, Sources(spark, root).order_updates, layers)
    return layers["silver"].read(spark, "orders")
