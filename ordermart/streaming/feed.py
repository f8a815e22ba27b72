"""The order change feed as Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder and writes to a sink that
tolerates a micro-batch being run again after a restart, so a stopped job can
be started again with the same folders and neither loses nor repeats records.
Replayed records (same ``update_id``) are dropped by streaming deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.parsing import parse_timestamp
from ordermart.operators.changes import newest_changes
from ordermart.sources.raw import ORDER_COLUMNS, UPDATE_SCHEMA
from ordermart.sources.tables import Layer
from ordermart.streaming.sinks import KeyedSnapshotSink

# Records may arrive up to this long after the newest change time seen so far.
# A watermark drops what equals it, hence the extra minute.
LATE_ARRIVAL = "30 days 1 minute"
SESSION_GAP_SECONDS = 3 * 24 * 3600
LATE_ARRIVAL_MICROS = 3_600_000_000
STALLED_AFTER_DAYS = 14
MERGED_COLUMNS = (*ORDER_COLUMNS, "last_update_id")
# The version of the change that a stored order comes from; NULL before its first change.
VERSION = {"last_changed_at": "timestamp", "last_update_id": "bigint"}
NEWER = " >= ".join(f"struct({', '.join(f'{side}.{v}' for v in VERSION)})" for side in ("source", "target"))


def read_updates_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Change records from parquet files arriving under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(UPDATE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, checkpoint: str, until_done: bool = True):
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if until_done else query
    started = query.start()
    if until_done:
        started.awaitTermination()
    return started


# ---------------------------------------------------------------- landing


def land_distinct_updates(updates: DataFrame, table_path: str, checkpoint: str, until_done: bool = True):
    """Append each change record once to a parquet table.

    Deduplication state holds every landed id, so a replay is dropped however
    late it comes; the file sink's commit log makes each batch land once.
    """
    distinct = updates.dropDuplicates(["update_id"])
    writer = distinct.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _run(writer, checkpoint, until_done)


# ---------------------------------------------------------------- upsert


def create_orders_table(orders: DataFrame, layer: Layer, name: str = "orders") -> None:
    """Store ``orders`` as the table that changes are applied to, unless it exists already."""
    if not layer.exists(orders.sparkSession, name):
        unchanged = [F.lit(None).cast(kind).alias(column) for column, kind in VERSION.items()]
        layer.replace(orders.select(*ORDER_COLUMNS, *unchanged), name)


def upsert_orders_stream(
    updates: DataFrame, layer: Layer, checkpoint: str, name: str = "orders", until_done: bool = True
):
    """Merge every micro-batch of changes into the orders table; newer changes win.

    A stored row keeps the version of the change it came from, so a batch that runs again after a
    restart, a replay or an older change that arrives late alters nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(
            *ORDER_COLUMNS, F.col("changed_at").alias("last_changed_at"), F.col("update_id").alias("last_update_id")
        )
        newest = newest_changes(changes, "order_id", list(VERSION)).select("_new.*")
        layer.merge(newest, name, ["order_id"], NEWER)

    return _run(updates.writeStream.foreachBatch(apply), checkpoint, until_done)


def read_merged_orders(spark: SparkSession, layer: Layer, name: str = "orders") -> DataFrame:
    # The stream writes in a session of its own, so this one may remember older files.
    spark.catalog.refreshTable(layer.table_name(name))
    return layer.read(spark, name).select(*MERGED_COLUMNS)


# ---------------------------------------------------------------- monitors


def status_counts_hourly(updates: DataFrame) -> DataFrame:
    """Distinct change records per hour of change time and normalised status.

    The watermark lets records arrive up to 30 days late; deduplication on
    (update_id, changed_at) shares that watermark, so its state stays bounded.
    """
    distinct = updates.withWatermark("changed_at", LATE_ARRIVAL).dropDuplicates(["update_id", "changed_at"])
    counts = distinct.groupBy(
        F.window("changed_at", "1 hour").alias("w"),
        F.lower(F.regexp_replace("order_status", r"^\s+|\s+$", "")).alias("status"),
    ).agg(F.count(F.lit(1)).alias("changes"))
    return counts.select(F.col("w.start").alias("window_start"), "status", "changes")


def late_delivery_alerts(updates: DataFrame) -> DataFrame:
    """One alert per distinct record that reports delivery after the estimated date."""
    delivered = F.to_date(parse_timestamp("order_delivered_customer_date"))
    estimated = F.to_date(parse_timestamp("order_estimated_delivery_date"))
    delay = F.datediff(delivered, estimated)
    late = updates.where((F.col("order_status") == "delivered") & (delay > 0))
    return late.dropDuplicates(["update_id"]).select("update_id", "order_id", delay.alias("delay_days"), "changed_at")


def arrival_lateness(updates: DataFrame) -> DataFrame:
    """Per hour of arrival: records, records over an hour late, largest lateness in seconds."""
    lateness = F.unix_micros("received_at") - F.unix_micros("changed_at")
    distinct = updates.dropDuplicates(["update_id"]).withColumn("_lateness", lateness)
    counts = distinct.groupBy(F.window("received_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_lateness") > LATE_ARRIVAL_MICROS, F.lit(1))).alias("late_records"),
        F.expr("max(_lateness) div 1000000").alias("max_lateness_seconds"),
    )
    return counts.select(F.col("w.start").alias("window_start"), "records", "late_records", "max_lateness_seconds")


def order_activity_sessions(landed: DataFrame) -> DataFrame:
    """Sessions of each order: runs of changes less than the quiet gap apart.

    ``landed`` is the table of distinct change records. Sessions come from all of them,
    so a record counts however late it arrives, also when it joins two sessions.
    """
    order = Window.partitionBy("order_id").orderBy("changed_at", "update_id")
    pause = F.unix_micros("changed_at") - F.unix_micros(F.lag("changed_at").over(order))
    begins = F.when(pause <= SESSION_GAP_SECONDS * 1_000_000, 0).otherwise(1)
    numbered = landed.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order))
    return (
        numbered.groupBy("order_id", "_session")
        .agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            F.count("*").alias("changes"),
            F.max_by("order_status", F.struct("changed_at", "update_id")).alias("last_status"),
        )
        .drop("_session")
    )


def last_order_records(updates: DataFrame) -> DataFrame:
    """The last change record of every order, kept as streaming state and updated by later ones.

    The latest ``changed_at`` counts, then the larger ``update_id``, whenever a record arrives. There is no
    watermark, as a change may arrive at any time; the state holds one small row for each order.
    """
    version = F.struct("changed_at", "update_id")
    last = F.max_by(F.struct("update_id", "order_status", "changed_at"), version)
    return updates.groupBy("order_id").agg(last.alias("last")).select("order_id", "last.*")


def stalled_shipments(last_records: DataFrame, days: int = STALLED_AFTER_DAYS) -> DataFrame:
    """Orders that were shipped and show no further change for over ``days`` days.

    The feed's own clock counts, its latest change. An alert is not stored: it follows from the order's last
    record, so a newer change withdraws it, however late that arrives.
    """
    clock = last_records.agg(F.max("changed_at").alias("clock"))
    waited = F.unix_micros("clock") - F.unix_micros("changed_at")
    day = 86_400_000_000
    return (
        last_records.where("order_status = 'shipped'")
        .crossJoin(F.broadcast(clock))
        .where(waited > days * day)
        .select(
            "order_id",
            "update_id",
            F.col("changed_at").alias("shipped_at"),
            F.floor(waited / day).cast("int").alias("days_waiting"),
        )
    )


def write_snapshots(result: DataFrame, sink: KeyedSnapshotSink, checkpoint: str, until_done: bool = True):
    writer = result.writeStream.outputMode("update").foreachBatch(sink.write_batch)
    return _run(writer, checkpoint, until_done)


def write_appends(result: DataFrame, table_path: str, checkpoint: str, until_done: bool = True):
    writer = result.writeStream.format("parquet").option("path", table_path).outputMode("append")
    return _run(writer, checkpoint, until_done)
