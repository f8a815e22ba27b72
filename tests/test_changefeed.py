"""Merging the change feed: replays, batch order and reruns change nothing."""

import tempfile

from pyspark.sql import functions as F

from ordermart.plans.changefeed import (
    MERGED_COLUMNS,
    apply_updates_to_table,
    merge_order_updates,
    orders_as_of,
    refresh_delivery_performance,
)
from ordermart.sources.raw import ORDER_COLUMNS, Sources
from ordermart.sources.tables import Layer

from .compare import canonical


def _layer(name):
    return Layer(name, location=tempfile.mkdtemp(prefix=f"{name}-"))


def test_feed_in_batches_any_order_and_twice_equals_one_merge(spark, sf001):
    src = Sources(spark, sf001)
    orders, updates = src.shop_orders, src.order_updates
    expected = canonical(merge_order_updates(orders, updates).collect())
    split = F.lit("2018-06-01").cast("timestamp")
    newer = updates.where(F.col("changed_at") >= split)
    older = updates.where(F.col("changed_at") < split)
    for name, batches in (("newest_first", (newer, older, older)), ("in_order", (older, newer, updates))):
        layer = _layer("merge_" + name)
        layer.replace(orders.select(*ORDER_COLUMNS), "orders")
        for batch in batches:
            apply_updates_to_table(spark, layer, "orders", batch)
        assert canonical(layer.read(spark, "orders").collect()) == expected, name


def test_snapshot_after_last_change_equals_merge(spark, sf001):
    src = Sources(spark, sf001)
    merged = canonical(merge_order_updates(src.shop_orders, src.order_updates).select(*MERGED_COLUMNS).collect())
    latest = src.order_updates.agg(F.max("changed_at")).first()[0]
    assert canonical(orders_as_of(src.shop_orders, src.order_updates, latest).collect()) == merged


def test_delivery_refresh_rerun_gives_same_table(spark, sf001):
    src = Sources(spark, sf001)
    layer = _layer("delivery_rerun")
    layer.replace(src.shop_orders.select(*ORDER_COLUMNS), "orders")
    first = canonical(
        refresh_delivery_performance(spark, layer, "orders", src.order_updates, src.order_lines, src.sellers).collect()
    )
    second = canonical(
        refresh_delivery_performance(spark, layer, "orders", src.order_updates, src.order_lines, src.sellers).collect()
    )
    assert first == second
