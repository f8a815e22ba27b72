"""The order change feed: merging it into orders, point-in-time snapshots, version
history, and keeping delivery performance current after a merge.

Each change record is a whole order row with ``update_id``, ``changed_at`` and
``received_at``. Replays repeat a record with the same id. The newest change of
an order wins (later ``changed_at``, then larger ``update_id``); arrival time
never decides, so batches may be applied in any order and any number of times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.changes import distinct_changes, newest_changes, upsert_by_key, version_intervals
from ordermart.plans.gold import gold_delivery_performance
from ordermart.plans.silver import order_facts, silver_order_items
from ordermart.session import run_tag, scratch_path, tune
from ordermart.sources.raw import ORDER_COLUMNS, Sources
from ordermart.sources.tables import Layer

MERGED_COLUMNS = (*ORDER_COLUMNS, "last_update_id")
# A stored merged table also keeps when its winning change happened, so later
# batches (of any age) are compared against it correctly.
STORED_COLUMNS = (*MERGED_COLUMNS, "last_changed_at")
SNAPSHOT_AS_OF = "2018-06-30 23:59:59"


def merge_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders after applying the feed: one row per order id in either input.

    Changed orders take their newest change's eight columns; the rest keep
    their row; ``last_update_id`` names the winning change (NULL if none) and
    ``last_changed_at`` its time. ``orders`` may itself be a merged table with
    those two columns: its rows then keep their version against older changes.
    """
    target = orders.select(
        *ORDER_COLUMNS,
        *[
            F.col(stored).alias(plain)
            for stored, plain in (("last_update_id", "update_id"), ("last_changed_at", "changed_at"))
            if stored in orders.columns
        ],
    )
    merged = upsert_by_key(target, updates, key="order_id", columns=ORDER_COLUMNS)
    return merged.select(
        *ORDER_COLUMNS,
        F.col("update_id").alias("last_update_id"),
        F.col("changed_at").alias("last_changed_at"),
    )


def orders_as_of(orders: DataFrame, updates: DataFrame, as_of: str | dt.datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Every order as it stood at ``as_of``: only changes made at or before it count.

    The time filter reaches the feed scan, so later changes are never read
    into the merge.
    """
    cutoff = F.lit(str(as_of)).cast("timestamp")
    return merge_order_updates(orders, updates.where(F.col("changed_at") <= cutoff)).select(*MERGED_COLUMNS)


def order_field_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Fields of stored orders that the feed alters, with their old and new text.

    Only an order's winning change counts. NULL differs from every text, and from an empty one too.
    """
    fields = [c for c in ORDER_COLUMNS if c != "order_id"]
    compared = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"_new.{c}").alias("new_value")) for c in fields]
    )
    altered = F.filter(compared, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    winners = newest_changes(updates.select(*ORDER_COLUMNS, "update_id", "changed_at"), "order_id")
    return (
        orders.join(winners, "order_id")
        .select("order_id", F.col("_new.update_id").alias("last_update_id"), F.explode(altered).alias("_field"))
        .select("order_id", "_field.*", "last_update_id")
    )


def order_status_history(updates: DataFrame) -> DataFrame:
    """Validity interval of every distinct change record, per order."""
    versions = version_intervals(distinct_changes(updates), key="order_id")
    return versions.select(
        "update_id",
        "order_id",
        "order_status",
        F.col("version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def delivery_performance_after_merge(
    orders: DataFrame, updates: DataFrame, lines: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Delivery performance over orders merged with the feed; equal to a full recomputation."""
    merged = merge_order_updates(orders, updates)
    return gold_delivery_performance(order_facts(merged), silver_order_items(lines, sellers))


def apply_updates_to_table(
    spark: SparkSession, layer: Layer, table: str, updates: DataFrame
) -> int:
    """Merge the feed into a stored orders table in place; returns its row count.

    The merged rows are written to staging and then take the table's name,
    so a replayed feed leaves the table unchanged and a stop never leaves a
    half-merged table under the target name.
    """
    current = layer.read(spark, table)
    return layer.replace(merge_order_updates(current, updates), table)


def refresh_delivery_performance(
    spark: SparkSession,
    layer: Layer,
    orders_table: str,
    updates: DataFrame,
    lines: DataFrame,
    sellers: DataFrame,
    target: str = "delivery_performance",
) -> DataFrame:
    """Merge the feed into the stored orders, then replace the delivery performance table."""
    apply_updates_to_table(spark, layer, orders_table, updates)
    merged = layer.read(spark, orders_table).select(*ORDER_COLUMNS)
    performance = gold_delivery_performance(order_facts(merged), silver_order_items(lines, sellers))
    layer.replace(performance, target)
    return layer.read(spark, target)


# ---------------------------------------------------------------- jobs


def orders_upsert_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Copy the orders into a fresh table, merge the feed into it, return the table."""
    src = Sources(tune(spark), root)
    layer = Layer("orders_merge_" + run_tag(), location=scratch_path(spark, "orders-merge"))
    layer.replace(src.shop_orders.select(*ORDER_COLUMNS), "orders")
    apply_updates_to_table(spark, layer, "orders", src.order_updates)
    return layer.read(spark, "orders").select(*MERGED_COLUMNS)


def orders_as_of_snapshot_job(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    src = Sources(tune(spark), root)
    return orders_as_of(src.shop_orders, src.order_updates, as_of)


def order_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return order_status_history(src.order_updates)


def incremental_delivery_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the orders, merge the feed in place, then replace delivery performance."""
    src = Sources(tune(spark), root)
    layer = Layer("delivery_refresh_" + run_tag(), location=scratch_path(spark, "delivery-refresh"))
    layer.replace(src.shop_orders.select(*ORDER_COLUMNS), "orders")
    return refresh_delivery_performance(
        spark, layer, "orders", src.order_updates, src.order_lines, src.sellers
    )


def order_field_changes_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return order_field_changes(src.shop_orders, src.order_updates)
