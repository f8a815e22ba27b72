"""Ranking operators: ranks of small aggregates, exact quantile groups, top-k per group.

Only results that are bounded by a small domain (categories, states) are ranked
in one window without partitions. Row-level rankings over all customers are
computed in a distributed way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import materialize

# Bits of monotonically_increasing_id() that hold the row index within a partition.
_LOCAL_BITS = 33


def rank_bounded(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """SQL ``rank()`` over a whole, small result (one row per category or state).

    The window has no partition, so all rows meet in one task; use it only on
    aggregates whose row count is bounded by a small dimension.
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(*order_by)))


def global_position(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str = "_position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the zero-based position of each row in a total order, plus ``_total`` rows.

    1. Range-partition on the full sort key (which must be unique, so ties are
       spread over partitions), sort within partitions and number the rows with
       ``monotonically_increasing_id``; checkpoint, because range bounds are
       sampled and both uses below must see the same rows.
    2. Count rows per partition; the running sum of those few counts gives each
       partition's offset and the total. That table has one row per partition,
       so broadcasting it is safe.
    3. Position = offset + index within the partition.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    numbered = materialize(numbered).select(
        "*",
        F.shiftright("_row_id", _LOCAL_BITS).alias("_part"),
        F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_row_id", "_part", "_local", "_offset")
    )


def global_row_number(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """``row_number()`` over a total order of all rows, computed without a single-task sort."""
    positioned = global_position(df, order_by, "_position")
    return positioned.withColumn(name, (F.col("_position") + 1).cast("int")).drop("_position", "_total")


def running_total(df: DataFrame, value: str, position: str, name: str, block: int = 100_000) -> DataFrame:
    """Add the sum of ``value`` over all rows up to each row's ``position`` in a total order.

    Rows are summed in blocks of positions; only the blocks' totals, one row for each
    ``block`` rows, are summed up in a single task.
    """
    blocks = df.withColumn("_block", F.floor(F.col(position) / block))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.groupBy("_block").agg(F.sum(value).alias("_sum")).select(
        "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    inside = F.sum(value).over(Window.partitionBy("_block").orderBy(position))
    return blocks.withColumn("_inside", inside).join(before, "_block").withColumn(
        name, F.col("_before") + F.col("_inside")
    ).drop("_block", "_before", "_inside")


def exact_ntile(
    df: DataFrame,
    order_by: Sequence[Column],
    n: int,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Exact ``ntile(n)`` over a total order of all rows, without a single-task sort.

    With position i (zero-based), N rows, q = N div n and r = N mod n, the first
    r groups take q + 1 rows and the rest q rows.
    """
    positioned = global_position(df, order_by, "_position", partitions)
    i = F.col("_position")
    total = F.col("_total")
    q = F.floor(total / n).cast("long")
    r = total - q * n
    big = r * (q + 1)
    tile = F.when(i < big, F.floor(i / (q + 1)) + 1).otherwise(
        r + F.floor((i - big) / F.greatest(q, F.lit(1))) + 1
    )
    return positioned.withColumn(name, tile.cast("int")).drop("_position", "_total")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    name: str,
) -> DataFrame:
    """Rows numbered 1..k within each group by a total order; the rest dropped.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most k rows per group and a hot group
    never brings all its rows to one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
