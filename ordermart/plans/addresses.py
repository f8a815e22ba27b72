"""One clean name for every spelling of a city in the address data."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.session import tune
from ordermart.sources.raw import Sources


def without_accents(text: Column) -> Column:
    """Canonical decomposition without its non-spacing marks; NULL stays NULL."""

    def plain(value: str | None) -> str | None:
        if value is None or value.isascii():
            return value
        return "".join(c for c in unicodedata.normalize("NFD", value) if unicodedata.category(c) != "Mn")

    def all_plain(values: pd.Series) -> pd.Series:
        return values.map(plain)

    return F.pandas_udf(all_plain, T.StringType())(text)


def clean_city_names(addresses: DataFrame) -> DataFrame:
    """Map each spelling of ``addresses`` (``state``, ``city_text``) to its state's usual one.

    The tidy name is the text before a '/', in lower case and with single spaces. Spellings whose tidy
    names differ only in accents belong together and get the tidy name with the most rows, on ties
    the smallest. Rows are counted per spelling first, so only distinct spellings reach the accent function
    and the windows. A NULL city has no clean name; a NULL state is a state of its own.
    """
    spellings = addresses.groupBy("state", "city_text").agg(F.count(F.lit(1)).alias("city_rows"))
    lowered = F.lower(F.substring_index("city_text", "/", 1))
    tidy = F.regexp_replace(F.regexp_replace(lowered, r"(?U)\s+", " "), "^ | $", "")
    named = spellings.withColumn("_tidy", tidy).withColumn("_plain", without_accents(F.col("_tidy")))
    tidy_rows = F.sum("city_rows").over(Window.partitionBy("state", "_plain", "_tidy"))
    usual = F.min(F.struct(-F.col("_rows"), F.col("_tidy"))).over(Window.partitionBy("state", "_plain"))
    return named.withColumn("_rows", tidy_rows).select("state", "city_text", "city_rows", usual["_tidy"].alias("clean_city"))


def city_name_cleanup_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    places = (
        (src.shop_customers, "customer"),
        (src.sellers, "seller"),
        (src.geolocation, "geolocation"),
    )
    return clean_city_names(
        reduce(
            DataFrame.unionByName,
            [t.select(F.col(f"{p}_state").alias("state"), F.col(f"{p}_city").alias("city_text")) for t, p in places],
        )
    )
