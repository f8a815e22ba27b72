"""Approximate answers stay within their error bounds; models reach their quality bars."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.plans import sketches
from ordermart.plans.delivery import delivery_days
from ordermart.plans.sales import delivered_lines
from ordermart.sources.raw import Sources


def test_distinct_buyers_within_bounds(spark, sf001):
    lines = delivered_lines(Sources(spark, sf001), with_state=True)
    got = {r[0]: r[1] for r in sketches.approx_distinct_buyers(lines).collect()}
    exact = {
        r[0]: r[1]
        for r in lines.where(F.col("customer_unique_id").isNotNull())
        .groupBy("product_category_name_english")
        .agg(F.count_distinct("customer_unique_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, true in exact.items():
        if true < 1000:
            assert got[key] == true
        assert abs(got[key] - true) <= 0.10 * true


def test_distinct_buyers_large_group_is_estimated_closely(spark):
    rows = [("big", f"u{i}") for i in range(30000)] + [("big", "u1")] * 5 + [("small", "x"), ("small", None)]
    df = spark.createDataFrame(rows, "product_category_name_english string, customer_unique_id string")
    got = {r[0]: r[1] for r in sketches.approx_distinct_buyers(df).collect()}
    assert got["small"] == 1
    assert abs(got["big"] - 30000) <= 0.05 * 30000


def test_delivery_quantiles_rank_within_one_percent(spark, sf001):
    src = Sources(spark, sf001)
    days = delivery_days(src.shop_orders, src.shop_customers)
    got = {r.customer_state: r for r in sketches.approx_delivery_days_quantiles(days).collect()}
    values = days.groupBy("customer_state").agg(F.sort_array(F.collect_list("days")).alias("v")).collect()
    for r in values:
        v = r.v
        n = len(v)
        row = got[r.customer_state]
        assert row.orders == n
        for p, est in ((50, row.p50_days), (90, row.p90_days), (99, row.p99_days)):
            target = math.ceil(p * n / 100)
            lo = sum(1 for x in v if x < est) + 1
            hi = sum(1 for x in v if x <= est)
            assert est in v
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    lines = Sources(spark, sf001).order_lines
    n = lines.count()
    got = {r.product_id: r.lines for r in sketches.heavy_hitter_products(lines).collect()}
    true = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    for product, count in true.items():
        if count >= 0.001 * n:
            assert product in got
        if count < 0.0009 * n:
            assert product not in got
    for product, est in got.items():
        assert true[product] - 0.0001 * n <= est <= true[product]


def _auc(labels, scores):
    y = np.asarray(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    return (ranks[y].sum() - pos * (pos + 1) / 2) / (pos * neg)
