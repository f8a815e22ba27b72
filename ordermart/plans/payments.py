"""Payment reports: payment mix per month, instalments and when they fall due, voucher use by state,
and what each seller gets of every payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.metrics import count_if, ratio
from ordermart.functions.parsing import month_of, parse_decimal, parse_int, parse_timestamp
from ordermart.session import tune
from ordermart.sources.raw import Sources

CREDIT_CARD = "credit_card"
VOUCHER = "voucher"


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payment rows, orders and exact value per (purchase month, raw payment type)."""
    dated = orders.select("order_id", month_of(parse_timestamp("order_purchase_timestamp")).alias("month")).where(
        F.col("month").isNotNull()
    )
    rows = payments.select("order_id", "payment_type", parse_decimal("payment_value").alias("_value")).join(
        dated, "order_id", "inner"
    )
    totals = rows.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("_value").alias("_sum"),
    )
    month_total = F.sum("_sum").over(Window.partitionBy("month"))
    return totals.select(
        "month",
        "payment_type",
        "payments",
        "orders",
        F.col("_sum").cast("double").alias("value"),
        F.try_divide(F.col("_sum").cast("double"), month_total.cast("double")).alias("value_share"),
    )


def installment_profile(payments: DataFrame) -> DataFrame:
    """Credit-card payments per parsed instalment count (NULL kept as a group)."""
    cards = payments.where(F.col("payment_type") == CREDIT_CARD).select(
        "order_id", parse_int("payment_installments").alias("installments"), parse_decimal("payment_value").alias("_v")
    )
    totals = cards.groupBy("installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        ratio(F.sum("_v"), F.count("_v")).alias("avg_value"),
    )
    all_cards = F.sum("payments").over(Window.partitionBy())
    return totals.withColumn("payment_share", ratio(F.col("payments"), all_cards))


def instalment_receivables_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Card payments spread in equal parts over the months after the purchase.

    Payments are first summed per purchase month and number of instalments, so only
    those few totals are spread. A missing number of instalments, or one below 1, counts as 1.
    """
    parts = F.greatest(F.coalesce(parse_int("payment_installments"), F.lit(1)), F.lit(1))
    cards = payments.where(F.col("payment_type") == CREDIT_CARD).select(
        "order_id", parts.alias("parts"), parse_decimal("payment_value").alias("_value")
    )
    bought = orders.select("order_id", F.trunc(parse_timestamp("order_purchase_timestamp"), "month").alias("_month"))
    totals = (
        cards.where(F.col("_value").isNotNull())
        .join(bought.where(F.col("_month").isNotNull()), "order_id")
        .groupBy("_month", "parts")
        .agg(F.count(F.lit(1)).alias("_payments"), F.sum("_value").alias("_sum"))
    )
    due = totals.withColumn("_part", F.explode(F.sequence(F.lit(1), F.col("parts"))))
    return due.groupBy(month_of(F.add_months("_month", F.col("_part"))).alias("due_month")).agg(
        F.sum("_payments").alias("instalments"),
        F.sum(ratio("_sum", "parts")).alias("amount"),
        F.sum(F.when(F.col("_part") == F.col("parts"), F.col("_payments")).otherwise(0)).alias("last_instalments"),
    )


def voucher_usage_by_state(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of paid orders that used a voucher, per customer state."""
    per_order = payments.groupBy("order_id").agg(count_if(F.col("payment_type") == VOUCHER).alias("_vouchers"))
    paid = orders.select("order_id", "customer_id").join(per_order, "order_id", "inner")
    located = paid.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    uses = F.col("_vouchers") > 0
    return located.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        count_if(uses).alias("voucher_orders"),
        ratio(count_if(uses), F.count(F.lit(1))).alias("voucher_share"),
        F.avg(F.when(uses, F.col("_vouchers")).cast("double")).alias("avg_vouchers"),
    )


def in_cents(amount: str) -> Column:
    """A money text in whole cents, halves rounded away from zero."""
    return (F.round(parse_decimal(amount), 2) * 100).cast("decimal(20,0)")


def seller_weights(lines: DataFrame) -> DataFrame:
    """What each seller's lines of an order cost with freight, and the total of the order.

    A negative sum counts as 0; if an order has no other sums, its sellers weigh the same.
    """
    cost = F.coalesce(in_cents("price"), F.lit(0)) + F.coalesce(in_cents("freight_value"), F.lit(0))
    sums = lines.groupBy("order_id", "seller_id").agg(F.greatest(F.sum(cost), F.lit(0)).alias("_sum"))
    order = Window.partitionBy("order_id")
    weight = F.when(F.sum("_sum").over(order) > 0, F.col("_sum")).otherwise(1).cast("decimal(19,0)")
    return sums.select("order_id", "seller_id", weight.alias("_weight")).withColumn(
        "_total", F.sum("_weight").over(order).cast("decimal(19,0)")
    )


def payment_split_by_seller(payments: DataFrame, lines: DataFrame) -> DataFrame:
    """Every payment of a cent or more, split over the sellers of its order to the cent.

    Shares are in proportion to ``seller_weights`` and rounded down. The cents that are left go one
    each to the largest fractions cut off, then to the smaller seller id, so the shares add up to
    the payment. Without lines, the whole payment has no seller. Repeated payment rows are split one by one.
    """
    paid = payments.select(
        "order_id", "payment_sequential", "payment_type", in_cents("payment_value").cast("decimal(19,0)").alias("_cents")
    ).where("_cents >= 1")
    shared = (
        paid.withColumn("_payment", F.monotonically_increasing_id())
        .join(seller_weights(lines), "order_id", "left")
        .fillna(1, ["_weight", "_total"])
        .withColumn("_share", F.expr("_cents * _weight div _total"))
        .withColumn("_cut", F.expr("_cents * _weight % _total"))
    )
    payment = Window.partitionBy("_payment")
    left = F.col("_cents") - F.sum("_share").over(payment)
    place = F.row_number().over(payment.orderBy(F.desc("_cut"), "seller_id"))
    return shared.select(
        "order_id",
        "payment_sequential",
        "seller_id",
        "payment_type",
        (F.col("_share") + (place <= left).cast("long")).alias("amount_cents"),
    )


def payment_mix_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return payment_mix_by_month(src.order_payments, src.shop_orders)


def installment_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return installment_profile(Sources(tune(spark), root).order_payments)


def voucher_usage_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return voucher_usage_by_state(src.order_payments, src.shop_orders, src.shop_customers)


def instalment_receivables_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return instalment_receivables_by_month(src.order_payments, src.shop_orders)


def payment_split_by_seller_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return payment_split_by_seller(src.order_payments, src.order_lines)
