"""Weekly demand per product category, forecast for stock planning.

A category's demand is forecast as its mean over the last weeks. How many weeks suit a category, few for one
that moves and many for a steady one, is decided by how well each choice would have forecast the latest
weeks that are known. All series are forecast in the same two aggregations, whatever their number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_timestamp
from ordermart.operators.joins import lookup_join
from ordermart.plans.silver import product_categories
from ordermart.session import tune
from ordermart.sources.raw import Sources

FIRST_WEEK = "2019-01-07"
HORIZON = 12
# Numbers of weeks that a mean may cover.
SPANS = (4, 8, 13, 26, 52)
CATEGORY = "product_category_name_english"


def items_with_week(lines: DataFrame, orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Category and week (its Monday) of every item whose order has a valid purchase time."""
    bought = orders.select("order_id", parse_timestamp("order_purchase_timestamp").alias("_at")).where("_at is not null")
    items = lookup_join(lines.select("order_id", "product_id"), categories, "product_id", "left").join(bought, "order_id")
    return items.select(CATEGORY, F.date_trunc("week", "_at").cast("date").alias("week_start"))


def forecast_weekly_items(items: DataFrame, first_week: str | dt.date = FIRST_WEEK, horizon: int = HORIZON) -> DataFrame:
    """Forecast the items of each category for ``horizon`` weeks from ``first_week``, a Monday.

    Only earlier items count. Every category that has some gets a row for each week, with the actual items
    beside the forecast. A mean covers weeks without items too, back to the first week of all data.
    """
    start = F.to_date(F.lit(str(first_week)))
    weekly = items.groupBy(CATEGORY, "week_start").agg(F.count("*").alias("items"))
    opening = weekly.agg(F.min("week_start").alias("opening"))
    # Weeks from this one to the first forecast one: 1 is the last known week.
    back = F.datediff(start, "week_start") / 7

    def mean_before(weeks_back: int, span: int) -> Column:
        """Mean over the ``span`` weeks that end ``weeks_back`` weeks before the forecast begins."""
        inside = (F.col("back") > weeks_back) & (F.col("back") <= weeks_back + span)
        known = F.greatest(F.least(F.datediff(start, F.max("opening")) / 7 - weeks_back, F.lit(span)), F.lit(1))
        return F.sum(F.when(inside, F.col("items")).otherwise(0)) / known

    known = weekly.crossJoin(F.broadcast(opening)).withColumn("back", back).where("back > 0")
    latest = F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda week: F.coalesce(F.element_at("_by_week", week.cast("double")), F.lit(0)),
    )
    means = known.groupBy(CATEGORY).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("back") <= horizon, F.struct("back", "items")))).alias("_by_week"),
        F.array(*[F.struct(mean_before(horizon, s).alias("tried"), mean_before(0, s).alias("mean")) for s in SPANS]).alias("_means"),
    )
    # The mean with the least error over the latest known weeks; on ties that of the fewest weeks.
    errors = F.transform(
        "_means",
        lambda m, i: F.struct(
            F.aggregate("_latest", F.lit(0.0), lambda total, items: total + F.abs(items - m["tried"])).alias("error"),
            i.alias("choice"),
            m["mean"].alias("mean"),
        ),
    )
    forecast = means.withColumn("_latest", latest).select(CATEGORY, F.array_min(errors)["mean"].alias("predicted_items"))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), lambda week: F.date_add(start, week * 7))
    planned = forecast.withColumn("week_start", F.explode(weeks)).alias("planned")
    same = F.col(f"planned.{CATEGORY}").eqNullSafe(F.col(f"actual.{CATEGORY}")) & (
        F.col("planned.week_start") == F.col("actual.week_start")
    )
    return planned.join(weekly.alias("actual"), same, "left").select(
        f"planned.{CATEGORY}",
        "planned.week_start",
        F.coalesce("items", F.lit(0)).cast("long").alias("actual_items"),
        "predicted_items",
    )


def category_demand_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    categories = product_categories(src.products, src.category_names)
    return forecast_weekly_items(items_with_week(src.order_lines, src.shop_orders, categories))
