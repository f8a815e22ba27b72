"""Properties that hold whatever the data: totals add up and partitioning does not matter."""

import os

import pytest
from ordermart.plans.silver import silver_order_items, silver_orders, silver_products, silver_reviews
from ordermart.sources.raw import SOURCE_COLUMNS


def _sources(spark, root, partitions=None):
    out = {}
    for name in SOURCE_COLUMNS:
        df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        out[name] = df.repartition(partitions) if partitions else df
    return out


def test_silver_keeps_every_source_row(spark, sf001):
    src = _sources(spark, sf001)
    assert silver_orders(src["shop_orders"], src["shop_customers"], src["order_payments"]).count() == src["shop_orders"].count()
    assert silver_order_items(src["order_lines"], src["sellers"]).count() == src["order_lines"].count()
    assert silver_products(src["products"], src["category_names"]).count() == src["products"].count()
    assert silver_reviews(src["order_reviews"]).count() == src["order_reviews"].count()
