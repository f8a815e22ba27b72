"""Layer refreshes: raw sources to bronze, bronze to silver, silver to gold.

Each layer job replaces its tables whole, so reruns never duplicate rows. The
raw-to-gold entry point runs the layers in order and can start again from the
beginning or from the layer that failed; every table it writes is a pure
function of the layer before, so the result is the same either way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.plans.gold import gold_delivery_performance, gold_sales_by_category, gold_seller_scorecard
from ordermart.plans.silver import silver_order_items, silver_orders, silver_products, silver_reviews
from ordermart.session import tune
from ordermart.sources.raw import BRONZE_SOURCES, read_source, stamp_load_time
from ordermart.sources.tables import Layer, replace_tables

BRONZE_PREFIX = "tbl_"
LAYERS = ("bronze", "silver", "gold")
SILVER_TABLES = ("orders", "order_items", "products", "reviews")
GOLD_TABLES = ("sales_by_category", "delivery_performance", "seller_scorecard")
# Sources whose exports are merged into bronze, with the columns that identify a row.
MERGE_KEYS = {
    "shop_orders": ("order_id",),
    "shop_customers": ("customer_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_lines": ("order_id", "order_item_id"),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_names": ("product_category_name",),
    "order_reviews": ("review_id", "order_id"),
}
# Every table of a whole refresh, by layer.
LAYER_TABLES = (
    *[("bronze", BRONZE_PREFIX + name) for name in BRONZE_SOURCES],
    *[("silver", name) for name in SILVER_TABLES],
    *[("gold", name) for name in GOLD_TABLES],
)

_COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def default_layers(
    catalog: str | None = None,
    schemas: Sequence[str] = LAYERS,
    fmt: str = "parquet",
    location: str | None = None,
) -> dict[str, Layer]:
    """The three layers as schemas of one catalog, with tables of one format.

    New schemas lie under ``location``, or where the catalog puts them (its warehouse).
    """
    return {
        layer: Layer(schema, catalog, f"{location.rstrip('/')}/{schema}" if location else None, fmt)
        for layer, schema in zip(LAYERS, schemas, strict=True)
    }


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text, names unchanged."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def bronze_ingest(
    spark: SparkSession,
    root: str,
    bronze: Layer,
    sources: Sequence[str] = BRONZE_SOURCES,
    fmt: str = "parquet",
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Load each raw source, untouched, into ``tbl_<source>`` with one load time per run."""
    stamp = loaded_at or spark.range(1).select(F.current_timestamp()).first()[0]
    raw = {BRONZE_PREFIX + name: as_text(read_source(spark, root, name, fmt)) for name in sources}
    read = {name: df.count() for name, df in raw.items()}
    written = replace_tables(bronze, {name: stamp_load_time(df, at=stamp) for name, df in raw.items()})
    rows = [(name, read[name], written[name]) for name in raw]
    schema = "table_name string, rows_read bigint, rows_written bigint"
    return spark.createDataFrame(rows, schema)


def compare_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> Row:
    """Count incoming rows that are ``inserted``, ``updated`` and ``unchanged``, and keys that are ``repeated``.

    Only hashes of keys and rows are shuffled, so an export that brings little costs little.
    """

    def hashed(names: Sequence[str]) -> Column:
        return F.xxhash64(*names, *[F.col(c).isNull() for c in names])

    def versions_of(rows: DataFrame, brought: bool) -> DataFrame:
        key = F.struct(hashed(keys).alias("a"), F.hash(F.lit(1), *keys).alias("b"))
        return rows.select(key.alias("key"), hashed(incoming.columns).alias("content"), F.lit(brought).alias("brought"))

    versions = (
        versions_of(incoming, True)
        .unionByName(versions_of(stored, False))
        .repartition("key")
        .groupBy("key", "content")
        .agg(F.count_if("brought").alias("new"), F.count_if(~F.col("brought")).alias("old"))
    )
    per_key = versions.groupBy("key").agg(
        F.sum("new").alias("rows"),
        F.count_if(F.col("old") > 0).alias("stored"),
        F.sum(F.when(F.col("old") > 0, F.col("new")).otherwise(0)).alias("same"),
    )
    same = F.when(F.col("stored") == 1, F.col("same")).otherwise(0)
    changed = F.col("rows") - same
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("stored") == 0, changed)), F.lit(0)).alias("inserted"),
        F.coalesce(F.sum(F.when(F.col("stored") > 0, changed)), F.lit(0)).alias("updated"),
        F.coalesce(F.sum(same), F.lit(0)).alias("unchanged"),
        F.count_if(F.col("rows") > 1).alias("repeated"),
    ).first()


def changed_rows(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is new or whose stored row differs in any column."""
    old = stored.select(F.struct("*").alias("stored"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"stored.{k}")) for k in keys])
    return incoming.join(old, same_key, "left").where(
        F.col("stored").isNull() | ~F.struct(*incoming.columns).eqNullSafe(F.col("stored"))
    ).drop("stored")


def merge_export(
    spark: SparkSession,
    root: str,
    bronze: Layer,
    sources: Sequence[str] = tuple(MERGE_KEYS),
    fmt: str = "csv",
) -> DataFrame:
    """Merge an export into the bronze tables by key and count what it brought.

    New keys are inserted. Rows that differ in any column replace the stored ones and get this
    run's load time; all others keep theirs, and nothing is deleted. NULL equals only NULL. Of rows
    repeated under one new or changed key, one is stored. A table that is missing starts empty. Merging
    an export again changes nothing, so a run that stopped can simply be repeated.
    """
    stamp = spark.range(1).select(F.current_timestamp()).first()[0]
    counts = []
    for name in sources:
        table, keys = BRONZE_PREFIX + name, MERGE_KEYS[name]
        incoming = as_text(read_source(spark, root, name, fmt))
        known = bronze.exists(spark, table)
        stored = bronze.read(spark, table).select(*incoming.columns) if known else incoming.limit(0)
        found = compare_rows(stored, incoming, keys)
        if found.repeated:
            incoming = changed_rows(stored, incoming, keys).dropDuplicates(list(keys))
        rows = stamp_load_time(incoming, at=stamp)
        if not known:
            bronze.replace(rows, table)
        elif found.inserted or found.updated:
            source, target = (f"struct({', '.join(f'{side}.`{c}`' for c in incoming.columns)})" for side in ("source", "target"))
            bronze.merge(rows, table, keys, when=f"NOT ({source} <=> {target})")
        counts.append((table, found.inserted, found.updated, found.unchanged, bronze.read(spark, table).count()))
    return spark.createDataFrame(
        counts,
        "table_name string, rows_inserted bigint, rows_updated bigint, rows_unchanged bigint, row_count bigint",
    )


def _bronze(spark: SparkSession, bronze: Layer, name: str) -> DataFrame:
    return bronze.read(spark, BRONZE_PREFIX + name).drop("meta_updated_ts")


def silver_tables(spark: SparkSession, bronze: Layer) -> dict[str, DataFrame]:
    def b(name):
        return _bronze(spark, bronze, name)

    return {
        "orders": silver_orders(b("shop_orders"), b("shop_customers"), b("order_payments")),
        "order_items": silver_order_items(b("order_lines"), b("sellers")),
        "products": silver_products(b("products"), b("category_names")),
        "reviews": silver_reviews(b("order_reviews")),
    }


def silver_refresh(spark: SparkSession, bronze: Layer, silver: Layer) -> DataFrame:
    """Rebuild the four silver tables from bronze, replacing earlier contents."""
    counts = replace_tables(silver, silver_tables(spark, bronze))
    return spark.createDataFrame(list(counts.items()), _COUNT_SCHEMA)


def gold_tables(spark: SparkSession, silver: Layer, min_orders: int = 20) -> dict[str, DataFrame]:
    orders = silver.read(spark, "orders")
    items = silver.read(spark, "order_items")
    return {
        "sales_by_category": gold_sales_by_category(orders, items, silver.read(spark, "products")),
        "delivery_performance": gold_delivery_performance(orders, items),
        "seller_scorecard": gold_seller_scorecard(orders, items, silver.read(spark, "reviews"), min_orders),
    }


def gold_refresh(spark: SparkSession, silver: Layer, gold: Layer, min_orders: int = 20) -> DataFrame:
    """Rebuild the three gold tables from silver, replacing earlier contents."""
    counts = replace_tables(gold, gold_tables(spark, silver, min_orders))
    return spark.createDataFrame(list(counts.items()), _COUNT_SCHEMA)


def raw_to_gold_refresh(
    spark: SparkSession,
    root: str,
    layers: dict[str, Layer] | None = None,
    start_at: str = "bronze",
    fmt: str = "parquet",
) -> DataFrame:
    """Run bronze, silver and gold in order, starting at ``start_at``.

    A layer starts only after the one before has finished. Rerunning from the
    start, or from the layer that failed, leaves the same sixteen tables.
    Returns (layer, table_name, row_count) for every table of the three layers.
    """
    tune(spark)
    layers = layers or default_layers()
    bronze, silver, gold = layers["bronze"], layers["silver"], layers["gold"]
    steps = LAYERS[LAYERS.index(start_at):]
    if "bronze" in steps:
        bronze_ingest(spark, root, bronze, fmt=fmt)
    if "silver" in steps:
        silver_refresh(spark, bronze, silver)
    if "gold" in steps:
        gold_refresh(spark, silver, gold)
    rows = [(layer, name, layers[layer].read(spark, name).count()) for layer, name in LAYER_TABLES]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def filled_values(spark: SparkSession, layers: dict[str, Layer]) -> DataFrame:
    """Rows and non-NULL values of every table of the three layers, to compare two refreshes."""
    rows = []
    for layer, name in LAYER_TABLES:
        table = layers[layer].read(spark, name)
        found = table.agg(F.count("*"), *[F.count(c) for c in table.columns]).first()
        rows.append((layer, name, found[0], sum(found[1:])))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, filled_values bigint")


# ---------------------------------------------------------------- jobs


def bronze_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return bronze_ingest(tune(spark), root, default_layers()["bronze"])


def silver_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Load bronze from the sources in ``root``, then rebuild silver from it."""
    tune(spark)
    layers = default_layers()
    bronze_ingest(spark, root, layers["bronze"])
    return silver_refresh(spark, layers["bronze"], layers["silver"])


def gold_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Bring bronze and silver up to date from the sources, then rebuild gold."""
    tune(spark)
    layers = default_layers()
    bronze_ingest(spark, root, layers["bronze"])
    silver_refresh(spark, layers["bronze"], layers["silver"])
    return gold_refresh(spark, layers["silver"], layers["gold"])


def raw_to_gold_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return raw_to_gold_refresh(spark, root)
