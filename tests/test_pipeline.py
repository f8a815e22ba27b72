"""Loading raw exports and refreshing layer tables."""

import os
import tempfile

from pyspark.sql import functions as F

from ordermart.plans.pipeline import BRONZE_PREFIX, bronze_ingest, gold_refresh, raw_to_gold_refresh, silver_refresh
from ordermart.plans.silver import silver_orders
from ordermart.sources.raw import SOURCE_COLUMNS, read_text_csv
from ordermart.sources.tables import Layer

from .compare import canonical


def _layers(name):
    root = tempfile.mkdtemp(prefix=f"layers-{name}-")
    return {
        layer: Layer(f"{name}_{layer}", location=os.path.join(root, layer)) for layer in ("bronze", "silver", "gold")
    }


def test_csv_keeps_free_text_zeros_and_spaces(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "reviews.csv")
    # Made-up review export: a quoted comma, quotes, a line break, leading zeros, a literal NA and blanks.
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("﻿review_id,order_id,review_comment_message,zip\r\n")
        f.write('r1,o1,"ok, ""good""\r\nthanks",01037\r\n')
        f.write("r2,o2,NA,00001\r\n")
        f.write('r3,o3,"   ",\r\n')
    df = read_text_csv(spark, path)
    rows = {r.review_id: r for r in df.collect()}
    assert df.columns == ["review_id", "order_id", "review_comment_message", "zip"]
    assert rows["r1"].review_comment_message == 'ok, "good"\r\nthanks'
    assert rows["r1"].zip == "01037"
    assert rows["r2"].review_comment_message == "NA"
    assert rows["r3"].review_comment_message == "   "
    assert rows["r3"].zip is None


def test_replace_overwrites_never_appends(spark):
    layer = Layer("replace_check", location=tempfile.mkdtemp(prefix="replace-"))
    assert layer.replace(spark.range(3).toDF("x"), "t") == 3
    assert layer.replace(spark.range(2).toDF("x"), "t") == 2
    assert layer.read(spark, "t").count() == 2


def test_bronze_keeps_values_and_stamps_one_time(spark, sf0001):
    layers = _layers("bronze_check")
    report = {r.table_name: r for r in bronze_ingest(spark, sf0001, layers["bronze"]).collect()}
    assert len(report) == 9
    assert all(r.rows_read == r.rows_written for r in report.values())
    stamps = set()
    for name in report:
        table = layers["bronze"].read(spark, name)
        stamps |= {r[0] for r in table.select("meta_updated_ts").distinct().collect()}
    assert len(stamps) == 1 and None not in stamps
    raw = spark.read.parquet(os.path.join(sf0001, "order_reviews.parquet"))
    stored = layers["bronze"].read(spark, BRONZE_PREFIX + "order_reviews").drop("meta_updated_ts")
    assert canonical(stored.collect()) == canonical(raw.collect())


def test_refresh_is_repeatable_and_matches_direct_queries(spark, sf0001):
    layers = _layers("refresh_check")
    first = {(r.layer, r.table_name): r.row_count for r in raw_to_gold_refresh(spark, sf0001, layers).collect()}
    assert len(first) == 16
    # Stop after silver and start again from silver: the same tables, no duplicates.
    silver_refresh(spark, layers["bronze"], layers["silver"])
    again = {(r.layer, r.table_name): r.row_count for r in raw_to_gold_refresh(spark, sf0001, layers, start_at="silver").collect()}
    assert again == first
    gold_refresh(spark, layers["silver"], layers["gold"])
    src = {n: spark.read.parquet(os.path.join(sf0001, f"{n}.parquet")) for n in ("shop_orders", "shop_customers", "order_payments")}
    direct = silver_orders(src["shop_orders"], src["shop_customers"], src["order_payments"])
    stored = layers["silver"].read(spark, "orders")
    assert canonical(stored.collect()) == canonical(direct.collect())
    assert first[("silver", "orders")] == src["shop_orders"].count()
    assert stored.where(F.col("order_id").isNull()).count() == 0


def test_csv_exports_give_the_same_layers_as_parquet(spark, sf0001):
    export = tempfile.mkdtemp(prefix="csv-export-")
    for name in SOURCE_COLUMNS:
        (
            spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
            .write.option("header", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(export, f"{name}.csv"))
        )
    from_csv = _layers("from_csv")
    from_parquet = _layers("from_parquet")
    csv_counts = {(r.layer, r.table_name): r.row_count for r in raw_to_gold_refresh(spark, export, from_csv, fmt="csv").collect()}
    pq_counts = {(r.layer, r.table_name): r.row_count for r in raw_to_gold_refresh(spark, sf0001, from_parquet).collect()}
    assert csv_counts == pq_counts
    for layer, table in (("silver", "reviews"), ("silver", "orders"), ("gold", "seller_scorecard")):
        a = from_csv[layer].read(spark, table)
        b = from_parquet[layer].read(spark, table)
        assert canonical(a.collect()) == canonical(b.collect()), table
