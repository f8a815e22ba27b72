"""Silver, gold and analysis builders on hand-built rows (all values made up for the tests)."""

import pytest
from ordermart.plans.gold import gold_delivery_performance, gold_sales_by_category, gold_seller_scorecard
from ordermart.plans.silver import (
    order_facts,
    payment_rollup,
    silver_order_items,
    silver_orders,
    silver_products,
    silver_reviews,
)

from .rows import line, order, review, source


def test_delay_and_late_flag(spark):
    est = "2018-01-10 00:00:00"
    orders = source(
        spark,
        "shop_orders",
        [
            order("a", delivered="2018-01-10 23:59:00", estimated=est),
            order("b", delivered="2018-01-11 00:01:00", estimated=est),
            order("c", delivered="2018-01-08 12:00:00", estimated=est),
            order("d", delivered=None, estimated=est),
        ],
    )
    got = {r.order_id: (r.delivery_delay_days, r.is_late) for r in order_facts(orders).collect()}
    assert got == {"a": (0, False), "b": (1, True), "c": (-2, False), "d": (None, False)}


def test_payment_rollup_and_missing_payments(spark):
    payments = source(
        spark,
        "order_payments",
        [
            {"order_id": "a", "payment_type": "voucher", "payment_installments": "1", "payment_value": "10.00"},
            {"order_id": "a", "payment_type": "credit_card", "payment_installments": "3", "payment_value": "20.50"},
            {"order_id": "a", "payment_type": "voucher", "payment_installments": "1", "payment_value": "5.00"},
            {"order_id": "b", "payment_type": None, "payment_installments": "1", "payment_value": "1"},
        ],
    )
    got = {r.order_id: r for r in payment_rollup(payments).collect()}
    assert float(got["a"].total_payment_decimal) == 35.5
    assert got["a"].max_installments == 3
    assert got["a"].payment_types_used == "[credit_card, voucher]"
    assert got["b"].payment_types_used == "[]"
    orders = source(spark, "shop_orders", [order("a"), order("z")])
    customers = source(spark, "shop_customers", [])
    silver = {r.order_id: r for r in silver_orders(orders, customers, payments).collect()}
    assert silver["z"].total_payment_value is None and silver["z"].payment_types_used is None
    assert silver["z"].customer_unique_id is None


def test_products_volume_density_and_categories(spark):
    products = source(
        spark,
        "products",
        [
            {"product_id": "p1", "product_category_name": "x", "product_weight_g": "500", "product_length_cm": "10",
             "product_height_cm": "10", "product_width_cm": "10"},
            {"product_id": "p2", "product_category_name": None, "product_weight_g": "500", "product_length_cm": "10",
             "product_height_cm": "0", "product_width_cm": "10.0"},
            {"product_id": "p3", "product_category_name": "y", "product_weight_g": "500", "product_length_cm": "10",
             "product_height_cm": None, "product_width_cm": "10"},
            {"product_id": "p4", "product_category_name": "y", "product_weight_g": "500", "product_length_cm": "2000",
             "product_height_cm": "2000", "product_width_cm": "2000"},
        ],
    )
    names = spark.createDataFrame([("y", "why")], "product_category_name string, product_category_name_english string")
    got = {r.product_id: r for r in silver_products(products, names).collect()}
    assert (got["p1"].product_volume_cm3, got["p1"].density_g_cm3) == (1000, 0.5)
    assert (got["p2"].product_volume_cm3, got["p2"].density_g_cm3) == (0, None)
    assert (got["p3"].product_volume_cm3, got["p3"].density_g_cm3) == (None, None)
    assert (got["p4"].product_volume_cm3, got["p4"].density_g_cm3) == (None, None)
    assert (got["p1"].product_category_name, got["p1"].product_category_name_english) == ("x", "unknown")
    assert (got["p2"].product_category_name, got["p2"].product_category_name_english) == ("desconhecido", "unknown")
    assert got["p3"].product_category_name_english == "why"


def test_review_flags_and_hours(spark):
    reviews = source(
        spark,
        "order_reviews",
        [
            review("r1", "a", 5, created="2018-01-01 10:59:00", answered="2018-01-01 11:01:00", message=None),
            review("r2", "a", 2, created="2018-01-01 12:30:00", answered="2018-01-01 10:45:00", message=""),
            review("r3", "b", None, message="   "),
            review("r4", "b", 4, answered="n/a", message="ok"),
        ],
    )
    got = {r.review_id: (r.has_comment, r.response_time_hours, r.sentiment_bucket) for r in silver_reviews(reviews).collect()}
    assert got == {
        "r1": (False, 0, "positive"),
        "r2": (True, -1, "negative"),
        "r3": (True, 24, None),
        "r4": (True, None, "positive"),
    }


def _silver(spark, orders, lines, sellers=(), products=(), names=(), reviews=()):
    o = order_facts(source(spark, "shop_orders", orders))
    items = silver_order_items(source(spark, "order_lines", lines), source(spark, "sellers", list(sellers)))
    prods = silver_products(
        source(spark, "products", list(products)),
        spark.createDataFrame(list(names), "product_category_name string, product_category_name_english string"),
    )
    revs = silver_reviews(source(spark, "order_reviews", list(reviews)))
    return o, items, prods, revs


def test_sales_by_category_counts_delivered_only(spark):
    orders = [order("a"), order("b"), order("c", status="canceled")]
    lines = [line("a", 1, price="10"), line("a", 2, price="20"), line("b", 1, price="30"), line("c", 1, price="99")]
    products = [{"product_id": "p1", "product_category_name": "k"}]
    o, items, prods, _ = _silver(spark, orders, lines, products=products, names=[("k", "kitchen")])
    (r,) = gold_sales_by_category(o, items, prods).collect()
    assert (r.product_category_name_english, r.total_revenue, r.total_orders, r.total_items_sold) == ("kitchen", 60.0, 2, 3)
    assert (r.avg_order_ticket, r.avg_item_price, r.revenue_rank) == (30.0, 20.0, 1)


def test_delivery_performance_one_state(spark):
    est = "2018-01-10 00:00:00"
    orders = [
        order("a", delivered="2018-01-08 00:00:00", estimated=est),
        order("b", delivered="2018-01-14 00:00:00", estimated=est),
        order("c", status="shipped", delivered=None, estimated=est),
    ]
    lines = [line("a", 1), line("a", 2), line("a", 3), line("b", 1), line("c", 1)]
    sellers = [{"seller_id": "s1", "seller_state": "ST", "seller_city": "x", "seller_zip_code_prefix": "01037"}]
    o, items, _, _ = _silver(spark, orders, lines, sellers=sellers)
    (r,) = gold_delivery_performance(o, items).collect()
    assert tuple(r) == ("ST", 3, 2, 1, 1.0, 4, 0.67, 1)


def _seller_rows(seller, n_delivered, n_other, status_other, reviewed, prefix, late=0):
    orders, lines, reviews = [], [], []
    for i in range(n_delivered + n_other):
        oid = f"{prefix}{i:03d}"
        status = "delivered" if i < n_delivered else status_other
        delivered = "2018-01-12 00:00:00" if i < late else "2018-01-05 00:00:00"
        orders.append(order(oid, status=status, delivered=delivered))
        lines.append(line(oid, 1, seller=seller, price="10"))
        if reviewed:
            reviews.append(review(f"r{oid}", oid, 5))
    return orders, lines, reviews


def test_seller_scorecard_eligibility(spark):
    o1, l1, r1 = _seller_rows("s19", 19, 5, "canceled", True, "x")
    o2, l2, r2 = _seller_rows("s20", 20, 1, "canceled", True, "y")
    o3, l3, r3 = _seller_rows("s99", 20, 0, "canceled", False, "z")
    o, items, _, revs = _silver(spark, o1 + o2 + o3, l1 + l2 + l3, reviews=r1 + r2 + r3)
    got = {r.seller_id: r for r in gold_seller_scorecard(o, items, revs).collect()}
    assert set(got) == {"s20"}
    assert got["s20"].total_orders == 21


def test_seller_scorecard_orphan_line_counts_but_not_for_punctuality(spark):
    orders, lines, reviews = _seller_rows("s1", 20, 0, "delivered", True, "w", late=10)
    lines.append(line("missing", 1, seller="s1", price="10"))
    o, items, _, revs = _silver(spark, orders, lines, reviews=reviews)
    (r,) = gold_seller_scorecard(o, items, revs).collect()
    assert (r.total_orders, r.on_time_rate, r.late_order_pct, r.total_revenue) == (21, 0.5, 0.5, 210.0)
    assert (r.avg_review_score, r.seller_tier) == (5.0, "at risk")
