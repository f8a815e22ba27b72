"""Small hand-built source tables for tests. Every value is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.raw import SOURCE_COLUMNS, text_schema


def source(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A raw source with its full all-text schema; missing fields are NULL."""
    cols = SOURCE_COLUMNS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], text_schema(cols))


def order(order_id, status="delivered", purchase="2018-01-01 10:00:00", delivered=None,
          estimated="2018-01-10 00:00:00", customer=None, carrier=None):
    return {
        "order_id": order_id,
        "customer_id": customer or "c" + order_id,
        "order_status": status,
        "order_purchase_timestamp": purchase,
        "order_delivered_carrier_date": carrier,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated,
    }


def line(order_id, item, product="p1", seller="s1", price="10.00", freight="1.00", limit="2018-01-02 00:00:00"):
    return {
        "order_id": order_id,
        "order_item_id": str(item),
        "product_id": product,
        "seller_id": seller,
        "shipping_limit_date": limit,
        "price": price,
        "freight_value": freight,
    }


def review(review_id, order_id, score, created="2018-01-12 00:00:00", answered="2018-01-13 00:00:00", message=None):
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": None if score is None else str(score),
        "review_comment_message": message,
        "review_creation_date": created,
        "review_answer_timestamp": answered,
    }
