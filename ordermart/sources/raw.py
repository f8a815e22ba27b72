"""The raw order-data sources and how to read them.

Every source column is text, exactly as the daily export delivers it; silver
converts types. Sources are read from a folder that holds one dataset per source
(``<root>/<name>.parquet`` by default, or CSV files). Column names come from the
data, never from positions.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source datasets and their columns, as exported.
SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "shop_customers": (
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_lines": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    "products": (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "category_names": ("product_category_name", "product_category_name_english"),
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
}

# The nine sources of one bronze load.
BRONZE_SOURCES: tuple[str, ...] = tuple(SOURCE_COLUMNS)

# The order change feed: whole order rows plus an id and two clocks.
ORDER_COLUMNS = SOURCE_COLUMNS["shop_orders"]
UPDATE_SCHEMA = T.StructType(
    [T.StructField("update_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ORDER_COLUMNS]
    + [
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


# Stands for an unquoted empty CSV field while a file is parsed; no export holds this text.
CSV_NULL = "\0\0null"
# Setting of the session that names the format of the raw sources: parquet or csv.
FORMAT_SETTING = "ordermart.source.format"


def text_schema(columns: tuple[str, ...]) -> T.StructType:
    """All-text schema for a source, so nothing is inferred or coerced."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_source(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source from ``root``.

    Parquet keeps the file's own (text) columns. CSV is read as ``read_text_csv`` says.
    """
    path = source_path(root, name, fmt)
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return read_text_csv(spark, path, SOURCE_COLUMNS.get(name))
    raise ValueError(f"unsupported source format: {fmt}")


def csv_layouts(spark: SparkSession, path: str) -> DataFrame:
    """How the CSV files under ``path`` are laid out: one row per kind, with its ``files``.

    ``header`` is the first line, ``crlf`` tells that lines end in CR LF, and ``spans`` that
    some value holds a line break: then a line has an odd number of quotes.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("at"),
        (F.length(F.regexp_replace("value", '[^"]', "")) % 2).alias("odd"),
    )
    per_file = lines.groupBy("file").agg(F.min_by("value", "at").alias("first"), F.max("odd").alias("odd"))
    return per_file.groupBy(
        F.regexp_replace("first", "\r$", "").alias("header"),
        F.col("first").endswith("\r").alias("crlf"),
        (F.col("odd") == 1).alias("spans"),
    ).agg(F.sort_array(F.collect_list("file")).alias("files"))


def read_text_csv(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read CSV files with headers as all-text columns, matched by each file's own header.

    An unquoted empty field is NULL and a quoted one is empty text. Spaces, quotes, commas and
    line breaks inside values stay as they are. A first pass over the lines finds the layout of
    every file, and files of one layout are read together. Only files with line breaks inside values
    are read whole by one task; all others are split. Without ``columns``, the result has those of
    the first layout. Files without a line are skipped.
    """
    tables = []
    # One small row per layout and the names of the files reach the driver.
    for layout in csv_layouts(spark, path).orderBy("header", "crlf", "spans").collect():
        reader = (
            spark.read.option("header", True)
            .option("multiLine", layout.spans)
            .option("lineSep", "\r\n" if layout.crlf else "\n")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL)
            .option("emptyValue", "")
            .option("maxCharsPerColumn", -1)
        )
        table = reader.csv([unquote(file) for file in layout.files])
        columns = columns or tuple(table.columns)
        tables.append(table.select(*columns))
    if not tables:
        return spark.createDataFrame([], text_schema(columns or ()))
    return reduce(DataFrame.unionByName, tables)


def read_updates(spark: SparkSession, root: str) -> DataFrame:
    """The change feed with its declared types; clocks become session-zone timestamps."""
    feed = spark.read.parquet(source_path(root, "order_updates"))
    return feed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in UPDATE_SCHEMA.fields])


class Sources:
    """Lazily read raw sources of one folder; each table is read at most once per instance."""

    def __init__(self, spark: SparkSession, root: str, fmt: str | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt or spark.conf.get(FORMAT_SETTING, "parquet")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_COLUMNS and name != "order_updates":
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name == "order_updates":
                self._cache[name] = read_updates(self.spark, self.root)
            else:
                self._cache[name] = read_source(self.spark, self.root, name, self.fmt)
        return self._cache[name]


def stamp_load_time(df: DataFrame, column: str = "meta_updated_ts", at=None) -> DataFrame:
    """Add or replace the load timestamp column; one value for the whole load."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(column, value)
