"""Basket analyses: category affinity, co-purchase components and product PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.metrics import ratio
from ordermart.operators.graph import connected_components, copurchase_pagerank, incidence
from ordermart.operators.ranking import global_row_number
from ordermart.plans.silver import product_categories
from ordermart.session import tune
from ordermart.sources.raw import Sources

CATEGORY = "product_category_name_english"


def category_pair_affinity(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Support, confidence and lift for ordered pairs of categories bought together.

    Orders are first reduced to their basket (sorted set of categories), and
    identical baskets are counted once with a weight. Pairs are listed per
    distinct basket, so their number is bounded by the basket contents (a few
    categories each), not by the number of orders.
    """
    order_cats = lines.select("order_id", "product_id").join(categories, "product_id", "inner").select(
        "order_id", F.col(CATEGORY).alias("cat")
    ).distinct()
    per_cat = order_cats.groupBy("cat").agg(F.count(F.lit(1)).alias("cat_orders"))
    baskets = order_cats.groupBy("order_id").agg(F.array_sort(F.collect_list("cat")).alias("basket"))
    weighted = baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("weight"))
    pairs = weighted.select(
        "weight",
        F.explode(
            F.flatten(
                F.transform(
                    "basket",
                    lambda a: F.transform(
                        F.filter("basket", lambda b: b != a), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p"),
    )
    counted = pairs.groupBy(F.col("p.a").alias("category_a"), F.col("p.b").alias("category_b")).agg(
        F.sum("weight").alias("pair_orders")
    )
    total = order_cats.select(F.count_distinct("order_id")).scalar()
    a_orders = per_cat.select(F.col("cat").alias("category_a"), F.col("cat_orders").alias("_a"))
    b_orders = per_cat.select(F.col("cat").alias("category_b"), F.col("cat_orders").alias("_b"))
    joined = counted.join(a_orders, "category_a").join(b_orders, "category_b")
    support = ratio(F.col("pair_orders"), total)
    confidence = ratio(F.col("pair_orders"), F.col("_a"))
    return joined.select(
        "category_a",
        "category_b",
        "pair_orders",
        support.alias("support"),
        confidence.alias("confidence"),
        F.try_divide(confidence, ratio(F.col("_b"), total)).alias("lift"),
    )


def copurchase_product_components(lines: DataFrame) -> DataFrame:
    """Each product with the smallest product id of its co-purchase component and its size."""
    labels = connected_components(incidence(lines))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("product_id"), F.col("label").alias("component_id"), "component_size"
    )


def product_copurchase_pagerank(lines: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    ranks = copurchase_pagerank(incidence(lines), tolerance=tolerance).select(
        F.col("node").alias("product_id"), "pagerank"
    )
    return global_row_number(
        ranks, [F.col("pagerank").desc(), F.col("product_id").asc()], "rank_position"
    )


def category_pair_affinity_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    return category_pair_affinity(src.order_lines, product_categories(src.products, src.category_names))


def copurchase_product_components_job(spark: SparkSession, root: str) -> DataFrame:
    return copurchase_product_components(Sources(tune(spark), root).order_lines)


def product_copurchase_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return product_copurchase_pagerank(Sources(tune(spark), root).order_lines)
