"""Physical plans: built-in expressions only, no pair explosions, filters and columns pushed to scans."""

import contextlib
import io

import pytest

from ordermart.queries import QUERIES


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_category_sales_pushes_status_filter_and_prunes_columns(spark, sf0001):
    plan = physical_plan(QUERIES["gold_sales_by_category"](spark, sf0001))
    orders_scan = [block for block in plan.split("\n\n") if "shop_orders.parquet" in block and "Scan parquet" in block]
    assert orders_scan, plan
    block = orders_scan[0]
    assert "EqualTo(order_status,delivered)" in block
    assert "ReadSchema: struct<order_id:string,order_status:string>" in block


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = physical_plan(QUERIES["top_products_per_category"](spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2
