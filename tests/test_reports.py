"""Reports on hand-built rows (all values made up for the tests)."""

import pytest

from ordermart.operators.ranking import running_total
from ordermart.plans.changefeed import order_field_changes
from ordermart.plans.customers import repurchase_curve_by_first_delivery
from ordermart.plans.delivery import delivery_distance_buckets, freight_by_distance_band
from ordermart.plans.payments import instalment_receivables_by_month, payment_split_by_seller
from ordermart.plans.reviews import repeated_review_comments, review_answer_backlog
from ordermart.plans.sales import product_abc_classes
from ordermart.plans.silver import order_facts, silver_orders, silver_products, silver_reviews, typed_order_lines
from ordermart.sources.raw import UPDATE_SCHEMA

from .rows import line, order, review, source


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def payment(order_id, value, parts="1", kind="credit_card"):
    return {"order_id": order_id, "payment_type": kind, "payment_installments": parts, "payment_value": value}


def test_instalments_fall_due_after_the_purchase_month(spark):
    orders = source(spark, "shop_orders", [order("a", purchase="2018-01-31 10:00:00"), order("b", purchase="n/a")])
    payments = [payment("a", "30", "3"), payment("a", "5", "0"), payment("a", "7", None), payment("a", None, "2"),
                payment("a", "9", kind="boleto"), payment("b", "8"), payment("z", "8")]
    due = instalment_receivables_by_month(source(spark, "order_payments", payments), orders)
    assert rows_of(due) == [("2018-02", 3, 22.0, 2), ("2018-03", 1, 10.0, 0), ("2018-04", 1, 10.0, 1)]


def test_backlog_counts_open_reviews_at_day_end(spark):
    reviews = [
        review("r1", "a", 5, created="2018-01-30 00:00:00", answered="2018-02-01 09:00:00"),
        review("r2", "a", 5, created="2018-01-30 08:00:00", answered="2018-01-30 09:00:00"),
        review("r3", "a", 5, created="2018-03-01 00:00:00", answered="never"),
        review("r4", "a", 5, created="2018-03-02 00:00:00", answered="2018-01-01 00:00:00"),
        review("r5", "a", 5, created="?", answered="2018-01-01 00:00:00"),
    ]
    backlog = review_answer_backlog(silver_reviews(source(spark, "order_reviews", reviews)))
    assert rows_of(backlog) == [("2018-01", 2, 1.0, 1, 1), ("2018-02", 0, 0.0, 0, 0), ("2018-03", 2, 1.0, 1, 1)]
    assert review_answer_backlog(silver_reviews(source(spark, "order_reviews", []))).count() == 0


def test_repeated_comments_ignore_case_and_white_space(spark):
    reviews = [
        review("r1", "a", 5, message="Muito  BOM\n"),
        review("r2", "b", 2, message=" muito bom"),
        review("r3", "a", 1, message="late"),
        review("r3", "b", 1, message="late"),
        review("r4", "x", None, message="ótimo!"),
        review("r5", "y", None, message="Ótimo!"),
        review("r6", "a", 3, message=" "),
        review("r7", "a", 3, message=" "),
        review("r8", "a", 3),
    ]
    lines = source(spark, "order_lines", [line("a", 1), line("a", 2), line("b", 1, seller="s2")])
    found = repeated_review_comments(silver_reviews(source(spark, "order_reviews", reviews)), lines)
    assert rows_of(found) == [("muito bom", 2, 2, 2, 3.5), ("ótimo!", 2, 2, 0, None)]


def test_field_changes_of_the_winning_change(spark):
    def change(number, row, day):
        return (number, *[row.get(c) for c in UPDATE_SCHEMA.names[1:9]], day, day)

    from datetime import datetime

    early, later = datetime(2018, 1, 5), datetime(2018, 1, 6)
    orders = source(spark, "shop_orders", [order("a"), order("b"), order("c")])
    updates = [change(1, order("a", status="lost"), early), change(2, order("a", status="Delivered", carrier=""), later),
               change(3, order("b"), later), change(4, order("new"), later)]
    found = order_field_changes(orders, spark.createDataFrame(updates, UPDATE_SCHEMA))
    assert rows_of(found) == [
        ("a", "order_delivered_carrier_date", None, "", 2),
        ("a", "order_status", "delivered", "Delivered", 2),
    ]


def test_abc_class_depends_on_the_products_ranked_before(spark):
    prices = {"p1": "80", "p3": "5", "p2": "10", "p4": "5", "free": "0", "none": None}
    lines = [line("a", i, product=p, price=v) for i, (p, v) in enumerate(prices.items())] + [line("b", 1, product="p9", price="99")]
    orders = source(spark, "shop_orders", [order("a"), order("b", status="shipped")])
    found = product_abc_classes(typed_order_lines(source(spark, "order_lines", lines)), orders)
    assert rows_of(found) == [
        ("p1", 80.0, 1, 0.8, "A"), ("p2", 10.0, 2, 0.9, "B"), ("p3", 5.0, 3, 0.95, "B"), ("p4", 5.0, 4, 1.0, "C"),
    ]


def test_running_total_over_several_blocks(spark):
    rows = spark.range(25).selectExpr("id", "id * 2 as v")
    got = {r.id: r.total for r in running_total(rows, "v", "id", "total", block=4).collect()}
    assert got == {i: i * (i + 1) for i in range(25)}


@pytest.fixture(scope="module")
def located(spark):
    """Sellers on the equator; one degree of longitude is 111.19 km there."""
    places = {"00001": "0", "00002": "0.5", "00003": "4", "00004": "30"}
    geo = [{"geolocation_zip_code_prefix": z, "geolocation_lat": "0", "geolocation_lng": v} for z, v in places.items()]
    orders = [order("a", delivered="2018-01-12 00:00:00"), order("b", delivered="2018-01-08 00:00:00"), order("c"), order("d")]
    customers = [{"customer_id": "c" + o, "customer_zip_code_prefix": z} for o, z in zip("abcd", [*places][1:] + ["99999"], strict=True)]
    lines = [line("a", 1, freight="2"), line("a", 2, freight="4", product="p2"), line("b", 1, freight="6"), line("c", 1), line("d", 1), line("z", 1)]
    return {
        "lines": source(spark, "order_lines", lines),
        "orders": source(spark, "shop_orders", orders),
        "customers": source(spark, "shop_customers", customers),
        "sellers": source(spark, "sellers", [{"seller_id": "s1", "seller_zip_code_prefix": "00001"}]),
        "geo": source(spark, "geolocation", geo),
    }


def test_distance_bands_of_order_seller_pairs(located):
    bands = delivery_distance_buckets(
        located["lines"], order_facts(located["orders"]), located["customers"], located["sellers"], located["geo"]
    )
    assert rows_of(bands) == [
        ("100-500", 1, 0, 0.0, -2.0), ("<100", 1, 1, 1.0, 2.0), (">=2000", 1, 0, 0.0, None), ("unknown", 1, 0, 0.0, None),
    ]


def test_freight_per_kilogram_by_distance(spark, located):
    products = silver_products(
        source(spark, "products", [{"product_id": "p1", "product_weight_g": "500"}, {"product_id": "p2", "product_weight_g": "0"}]),
        spark.createDataFrame([], "product_category_name string, product_category_name_english string"),
    )
    bands = freight_by_distance_band(
        typed_order_lines(located["lines"]), located["orders"], products, located["customers"], located["sellers"], located["geo"]
    )
    assert rows_of(bands) == [
        ("100-500", 1, 6.0, 12.0), ("<100", 2, 3.0, 4.0), (">=2000", 1, 1.0, 2.0), ("unknown", 1, 1.0, 2.0),
    ]


def test_payments_are_split_to_the_cent(spark):
    lines = [line("a", 1, seller="s1", price="1", freight="0"), line("a", 2, seller="s2", price="0.5", freight="0.5"),
             line("a", 3, seller="s3", price="1", freight=None), line("b", 1, seller="s1", price="-5", freight="1"),
             line("b", 2, seller="s2", price="x", freight=None), line("c", 1, seller="s1", price="3", freight="0"),
             line("c", 2, seller="s2", price="-3", freight="0"), line("d", 1, seller="s1", price="2", freight="0"),
             line("d", 2, seller="s2", price="1", freight="0")]
    payments = [payment("a", "1.00"), payment("a", "1.00"), payment("b", "0.01"), payment("c", "0.005"),
                payment("d", "0.05"), payment("z", "7"), payment("z", "0.004"), payment("z", None), payment(None, "2")]
    split = payment_split_by_seller(source(spark, "order_payments", payments), source(spark, "order_lines", lines))
    assert rows_of(split.select("order_id", "seller_id", "amount_cents")) == sorted(
        [("a", "s1", 34), ("a", "s2", 33), ("a", "s3", 33)] * 2
        + [("b", "s1", 1), ("b", "s2", 0), ("c", "s1", 1), ("c", "s2", 0), ("d", "s1", 3), ("d", "s2", 2)]
        + [("z", None, 700), (None, None, 200)],
        key=str,
    )


def test_repurchase_curve_follows_persons_until_the_last_purchase(spark):
    def person(name, first_delivered, *later, estimated="2018-01-10 00:00:00"):
        first = order(name, delivered=first_delivered and first_delivered + " 12:00:00", estimated=estimated, customer=name)
        return [first] + [order(f"{name}{k}", purchase=f"{day} 09:00:00", customer=name) for k, day in enumerate(later)]

    rows = [
        *person("p", "2018-01-05", "2018-01-05", "2018-01-08"),  # the day of delivery itself does not count
        *person("q", "2018-01-05", "2018-01-15", "2018-01-20"),
        *person("r", "2018-01-05"),
        *person("s", "2018-01-16"),  # seen for four days
        *person("t", "2018-01-12", "2018-01-13"),
        *person("u", None, "2018-01-13"),  # never delivered
        *person("v", "2018-01-20"),  # delivered on the last day
    ]
    customers = source(spark, "shop_customers", [{"customer_id": c, "customer_unique_id": c} for c in "pqrstuv"])
    raw = source(spark, "shop_orders", rows)
    orders = silver_orders(raw, customers, source(spark, "order_payments", []))
    curve = {(r.first_order_late, r.day): r for r in repurchase_curve_by_first_delivery(orders, raw).collect()}
    assert {k: (r.at_risk, r.returned) for k, r in curve.items()} == {
        (False, 3): (3, 1), (False, 10): (2, 1), (True, 1): (2, 1)
    }
    assert curve[False, 10].return_share == pytest.approx(1 - 2 / 3 * 1 / 2)
