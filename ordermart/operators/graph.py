"""Graph algorithms over the order-product incidence, without building pair lists.

Two products are linked when an order holds both. Listing all pairs of an
order grows with the square of its size, so both algorithms here work on the
incidence table (order, product) instead: a component label or a PageRank
contribution travels product -> order -> product through two aggregations,
which combine partially on the map side even for a product in very many orders.
Iterations checkpoint their state so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import materialize


def incidence(lines: DataFrame, order_col: str = "order_id", node_col: str = "product_id") -> DataFrame:
    """Distinct (order, node) pairs."""
    return lines.select(F.col(order_col).alias("order_id"), F.col(node_col).alias("node")).distinct()


def connected_components(inc: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    Each round moves the smallest label of an order's nodes to all of them,
    then jumps each label to its own label (pointer jumping), which shortens
    long chains quickly. Labels only decrease, so the loop stops once a round
    changes nothing.
    """
    inc = materialize(inc)
    labels = materialize(inc.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        order_min = inc.join(labels, "node").groupBy("order_id").agg(F.min("label").alias("olabel"))
        spread = inc.join(order_min, "order_id").groupBy("node").agg(F.min("olabel").alias("cand"))
        # The previous label travels along, so no join is needed to see what changed.
        stepped = labels.join(spread, "node", "left").select(
            "node",
            F.col("label").alias("_old"),
            F.least("label", F.coalesce("cand", "label")).alias("label"),
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = stepped.join(hop, "label", "left").select(
            "node", "_old", F.least("label", F.coalesce("hop", "label")).alias("label")
        )
        compared = materialize(jumped.withColumn("_changed", F.col("label") != F.col("_old")))
        changed = compared.where("_changed").limit(1).count()
        labels = compared.select("node", "label")
        if changed == 0:
            return labels


def chebyshev_weights(rho: float):
    """Over-relaxation factors of the Chebyshev semi-iterative method for spectra in [-rho, rho]."""
    omega = 1.0
    yield omega
    omega = 1.0 / (1.0 - rho * rho / 2.0)
    while True:
        yield omega
        omega = 1.0 / (1.0 - rho * rho * omega / 4.0)


def copurchase_pagerank(
    inc: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-11,
    rounds_per_stage: int = 8,
) -> DataFrame:
    """PageRank on the weighted co-purchase graph, from the incidence alone.

    With w(a, b) the number of orders holding both a and b and W(a) = sum of
    a's weights = sum over a's orders of (products in the order - 1):

        PR(v) = (1 - d) / n + d * sum over orders o of v of (S_o - x(v)),
        x(u) = PR(u) / W(u),  S_o = sum of x over the products of o.

    Only orders with two or more products matter; nodes are the products in
    such orders. Because the weights are symmetric, the update's matrix has
    real eigenvalues in [-d, d], so the Chebyshev semi-iterative method reaches
    the same fixed point in about a third of the rounds plain power iteration
    needs (rate about 0.56 instead of 0.85 per round for d = 0.85).

    One round joins the state (current and previous ranks) to the incidence
    once, sums x per order with a window and sums (S_o - x) per product; the
    previous ranks travel through the same aggregation. Rounds run in stages
    of ``rounds_per_stage``; each stage is written out and stops the loop once
    a round changes the ranks by less than ``tolerance`` in L1.
    """
    sizes = inc.groupBy("order_id").agg(F.count(F.lit(1)).alias("_size"))
    multi = inc.join(sizes.where("_size >= 2"), "order_id")
    nodes = materialize(multi.groupBy("node").agg(F.sum(F.col("_size") - 1).alias("weight")))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"))
    # Kept in memory across rounds; lost blocks are re-read from the written stage.
    edges = materialize(multi.select("order_id", "node").join(nodes, "node")).cache()
    base = (1.0 - damping) / n
    per_order = Window.partitionBy("order_id")

    def step(state: DataFrame, omega: float) -> DataFrame:
        x = edges.join(state, "node").withColumn("x", F.col("cur") / F.col("weight"))
        spread = x.withColumn("c", F.sum("x").over(per_order) - F.col("x"))
        summed = spread.groupBy("node").agg(
            F.sum("c").alias("s"), F.max("cur").alias("cur"), F.max("prev").alias("prev")
        )
        updated = F.lit(base) + F.lit(damping) * F.col("s")
        relaxed = F.lit(omega) * (updated - F.col("prev")) + F.col("prev")
        return summed.select("node", relaxed.alias("cur"), F.col("cur").alias("prev"))

    weights = chebyshev_weights(damping)
    state = materialize(nodes.select("node", F.lit(1.0 / n).alias("cur"), F.lit(1.0 / n).alias("prev")))
    while True:
        for _ in range(rounds_per_stage):
            state = step(state, next(weights))
        state = materialize(state)
        delta = state.agg(F.sum(F.abs(F.col("cur") - F.col("prev")))).first()[0]
        if delta is None or delta < tolerance:
            edges.unpersist()
            return state.select("node", F.col("cur").alias("pagerank"))
