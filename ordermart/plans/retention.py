"""Removal of persons who have not bought for long, to keep to a data retention limit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.metrics import count_if
from ordermart.functions.parsing import parse_timestamp
from ordermart.session import materialize, run_tag, scratch_path, tune
from ordermart.sources.raw import Sources
from ordermart.sources.tables import Layer, replace_tables

CUT_OFF = "2017-04-01 00:00:00"
# Tables whose rows belong to an order.
ORDER_TABLES = ("shop_orders", "order_lines", "order_payments", "order_reviews", "order_updates")


def expired_persons(customers: DataFrame, orders: DataFrame, cut_off: str | dt.datetime = CUT_OFF) -> DataFrame:
    """Persons with an order whose orders all have a valid purchase time before ``cut_off``.

    One unreadable purchase time keeps a person. Customer records without a person never expire.
    """
    old = parse_timestamp("order_purchase_timestamp") < F.lit(str(cut_off)).cast("timestamp")
    bought = orders.select("customer_id", old.alias("old")).join(customers, "customer_id")
    totals = bought.groupBy("customer_unique_id").agg(F.count("*").alias("orders"), count_if(F.col("old")).alias("old"))
    return totals.where("customer_unique_id is not null and orders = old").select("customer_unique_id")


def purge_expired_persons(
    spark: SparkSession, src: Sources, target: Layer, cut_off: str | dt.datetime = CUT_OFF
) -> DataFrame:
    """Write the six tables with personal data to ``target`` without expired persons.

    Their customer records, orders and all rows that name such an order go; every other row stays
    as it is. The sources are only read, so a run that stopped is simply repeated. Returns the rows
    of each table before, removed and left.
    """
    customers, orders = src.shop_customers, src.shop_orders
    # Written once, so all six tables leave out the same persons and orders.
    records = materialize(
        customers.join(expired_persons(customers, orders, cut_off), "customer_unique_id", "left_semi").select(
            "customer_id", "customer_unique_id"
        )
    )
    gone = materialize(orders.join(records, "customer_id", "left_semi").select("order_id").distinct())
    purged = {name: src.table(name).join(gone, "order_id", "left_anti").select(*src.table(name).columns) for name in ORDER_TABLES}
    persons = records.select("customer_unique_id").distinct()
    purged["shop_customers"] = customers.join(persons, "customer_unique_id", "left_anti").select(*customers.columns)
    left = replace_tables(target, purged)
    counts = [(name, before := src.table(name).count(), before - left[name], left[name]) for name in sorted(left)]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")


def expired_persons_purge_job(spark: SparkSession, root: str) -> DataFrame:
    target = Layer("retained_" + run_tag(), location=scratch_path(tune(spark), "retained"))
    return purge_expired_persons(spark, Sources(spark, root), target)
