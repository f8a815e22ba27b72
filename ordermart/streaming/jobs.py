"""Runnable streaming jobs over a folder of sources.

Each job streams ``order_updates`` from ``root`` until all present records are
processed (an available-now trigger), with its checkpoint and sink in a new
folder under the shared checkpoint folder, and returns the sink's final table.
A long-running deployment calls the functions of ``feed`` with fixed folders
and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import run_tag, scratch_path, tune
from ordermart.sources.raw import Sources
from ordermart.sources.tables import Layer
from ordermart.streaming import feed
from ordermart.streaming.sinks import KeyedSnapshotSink, read_parquet_or_empty


def updates_glob(root: str) -> str:
    """The change feed of ``root`` as a glob of exactly that name: it may be a file or a folder."""
    return f"{root.rstrip('/')}/order_updates.parque[t]"


def orders_upsert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(tune(spark), root)
    work = scratch_path(spark, "orders-upsert-stream")
    layer = Layer(f"orders_stream_{run_tag()}", location=f"{work}/tables")
    feed.create_orders_table(src.shop_orders, layer)
    feed.upsert_orders_stream(feed.read_updates_stream(spark, updates_glob(root)), layer, f"{work}/checkpoint")
    return feed.read_merged_orders(spark, layer)


def stream_dedup_order_updates_job(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    work = scratch_path(spark, "landed-updates")
    updates = feed.read_updates_stream(spark, updates_glob(root))
    feed.land_distinct_updates(updates, f"{work}/table", f"{work}/checkpoint")
    return read_parquet_or_empty(spark, f"{work}/table", updates.schema)


def stream_status_counts_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    work = scratch_path(spark, "status-counts")
    sink = KeyedSnapshotSink(f"{work}/table", ["window_start", "status"])
    counts = feed.status_counts_hourly(feed.read_updates_stream(spark, updates_glob(root)))
    feed.write_snapshots(counts, sink, f"{work}/checkpoint")
    return sink.read(spark, counts.schema).select("window_start", "status", "changes")


def stream_late_delivery_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    work = scratch_path(spark, "late-alerts")
    alerts = feed.late_delivery_alerts(feed.read_updates_stream(spark, updates_glob(root)))
    feed.write_appends(alerts, f"{work}/table", f"{work}/checkpoint")
    stored = read_parquet_or_empty(spark, f"{work}/table", alerts.schema)
    return stored.select("update_id", "order_id", "delay_days", "changed_at")


def stream_arrival_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    work = scratch_path(spark, "arrival-lateness")
    sink = KeyedSnapshotSink(f"{work}/table", ["window_start"])
    lateness = feed.arrival_lateness(feed.read_updates_stream(spark, updates_glob(root)))
    feed.write_snapshots(lateness, sink, f"{work}/checkpoint")
    return sink.read(spark, lateness.schema).select("window_start", "records", "late_records", "max_lateness_seconds")


def stream_order_activity_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    work = scratch_path(spark, "activity-sessions")
    updates = feed.read_updates_stream(spark, updates_glob(root))
    feed.land_distinct_updates(updates, f"{work}/table", f"{work}/checkpoint")
    return feed.order_activity_sessions(read_parquet_or_empty(spark, f"{work}/table", updates.schema))


def stream_stalled_shipments_job(spark: SparkSession, root: str) -> DataFrame:
    tune(spark)
    work = scratch_path(spark, "stalled-shipments")
    sink = KeyedSnapshotSink(f"{work}/table", ["order_id"])
    last = feed.last_order_records(feed.read_updates_stream(spark, updates_glob(root)))
    feed.write_snapshots(last, sink, f"{work}/checkpoint")
    return feed.stalled_shipments(sink.read(spark, last.schema))
