"""Odd values, stopped table swaps and reordered CSV files. All rows are made up for the tests."""

import os
import tempfile

from pyspark.sql import functions as F

from ordermart.functions.metrics import exact_sum
from ordermart.functions.parsing import parse_int, parse_timestamp
from ordermart.plans.sketches import approx_distinct_buyers
from ordermart.session import run_tag
from ordermart.sources.raw import SOURCE_COLUMNS, read_source
from ordermart.sources.tables import STAGING_SUFFIX, Layer


def test_integers_are_cut_and_not_rounded(spark):
    values = {"2.9999999999": 2, "-0.9": 0, "-7.99999999999999": -7, "12": 12, "99999999999": None, "1e3": None, "": None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.i for r in df.select("v", parse_int("v").alias("i")).collect()} == values


def test_a_midnight_skipped_by_summer_time_is_a_date(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("2017-10-15 00:00:00",), ("2017-02-30 00:00:00",)], "t string")
        day = F.to_date(parse_timestamp("t")).cast("string")
        assert [r[0] for r in df.select(day).collect()] == ["2017-10-15", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_huge_number_does_not_stop_a_sum(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("b", 1e31), ("b", 1.0), ("c", None)], "k string, v double")
    assert dict(df.groupBy("k").agg(exact_sum("v")).collect()) == {"a": 0.3, "b": 1e31 + 1, "c": None}


def test_a_category_with_unknown_buyers_only_stays(spark):
    df = spark.createDataFrame([("toys", "p"), ("toys", "p"), ("toys", None), ("art", None)], "c string, p string")
    assert dict(approx_distinct_buyers(df, "c", "p").collect()) == {"toys": 1, "art": 0}


def test_a_swap_stopped_halfway_is_finished(spark):
    layer = Layer("swap_" + run_tag())
    layer.replace(spark.range(3), "t")
    spark.range(5).write.saveAsTable(layer.table_name("t" + STAGING_SUFFIX))
    spark.sql(f"DROP TABLE {layer.table_name('t')}")
    assert layer.read(spark, "t").count() == 5


def test_csv_columns_are_matched_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    columns = SOURCE_COLUMNS["sellers"][::-1]
    with open(os.path.join(folder, "sellers.csv"), "w") as f:
        f.write(",".join(columns) + "\n" + ",".join(f"of {c}" for c in columns) + "\n")
    (row,) = read_source(spark, folder, "sellers", "csv").collect()
    assert row.asDict() == {c: f"of {c}" for c in SOURCE_COLUMNS["sellers"]}
