"""Streaming jobs stopped and restarted over a change feed that arrives in files."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.plans.changefeed import merge_order_updates
from ordermart.session import run_tag
from ordermart.sources.raw import ORDER_COLUMNS, UPDATE_SCHEMA
from ordermart.sources.tables import Layer
from ordermart.streaming import feed, jobs
from ordermart.streaming.sinks import KeyedSnapshotSink, read_parquet_or_empty

from .compare import canonical


def _feed_in_files(spark, root, parts):
    """Write the feed of ``root`` as ``parts`` files in arrival order, replays included."""
    updates = spark.read.parquet(os.path.join(root, "order_updates.parquet"))
    ranked = updates.withColumn("_slot", F.ntile(parts).over(Window.orderBy("received_at", "update_id")))
    folder = tempfile.mkdtemp(prefix="feed-")
    for slot in range(1, parts + 1):
        ranked.where(F.col("_slot") == slot).drop("_slot").write.parquet(os.path.join(folder, f"part-{slot:02d}"))
    return updates, folder


def _arrived(folder, upto):
    """A stream folder holding the first ``upto`` arrival files."""
    target = tempfile.mkdtemp(prefix="arrived-")
    for name in sorted(os.listdir(folder))[:upto]:
        for f in os.listdir(os.path.join(folder, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, name, f), os.path.join(target, f"{name}-{f}"))
    return target


def _orders_layer(orders, work):
    layer = Layer(f"orders_{run_tag()}", location=os.path.join(work, "tables"))
    feed.create_orders_table(orders, layer)
    return layer


def test_upsert_stream_survives_restart(spark, sf0001):
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    updates, folder = _feed_in_files(spark, sf0001, 4)
    work = tempfile.mkdtemp(prefix="upsert-")
    layer = _orders_layer(orders, work)
    checkpoint = os.path.join(work, "checkpoint")
    first = _arrived(folder, 2)
    feed.upsert_orders_stream(feed.read_updates_stream(spark, first, 1), layer, checkpoint)
    # Restart on the same checkpoint after the rest of the feed has arrived.
    for name in sorted(os.listdir(folder))[2:]:
        for f in os.listdir(os.path.join(folder, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, name, f), os.path.join(first, f"{name}-{f}"))
    feed.upsert_orders_stream(feed.read_updates_stream(spark, first, 1), layer, checkpoint)
    got = feed.read_merged_orders(spark, layer)
    expected = merge_order_updates(orders, updates)
    assert canonical(got.collect()) == canonical(expected.select(*ORDER_COLUMNS, "last_update_id").collect())


def test_landing_keeps_each_record_once_across_restarts(spark, sf0001):
    updates, folder = _feed_in_files(spark, sf0001, 3)
    work = tempfile.mkdtemp(prefix="land-")
    source = _arrived(folder, 1)
    feed.land_distinct_updates(feed.read_updates_stream(spark, source), os.path.join(work, "t"), os.path.join(work, "c"))
    for name in sorted(os.listdir(folder))[1:]:
        for f in os.listdir(os.path.join(folder, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, name, f), os.path.join(source, f"{name}-{f}"))
    feed.land_distinct_updates(feed.read_updates_stream(spark, source), os.path.join(work, "t"), os.path.join(work, "c"))
    landed = spark.read.parquet(os.path.join(work, "t"))
    assert landed.count() == updates.select("update_id").distinct().count()
    assert landed.groupBy("update_id").count().where("count > 1").count() == 0


def _write_records(spark, folder, name, records):
    """Write made-up change records (update_id, order_id, status, changed_at) as one feed file."""
    df = spark.createDataFrame(
        records, "update_id long, order_id string, order_status string, changed_at string"
    )
    full = df.select(
        *[
            (
                F.col(f.name).cast(f.dataType)
                if f.name in df.columns
                else F.col("changed_at").cast("timestamp")
                if f.name == "received_at"
                else F.lit(None).cast(f.dataType)
            ).alias(f.name)
            for f in UPDATE_SCHEMA.fields
        ]
    )
    full.write.parquet(os.path.join(folder, name))


def _arrive(folder, name, target):
    """Move one more feed file into the folder that a stream reads."""
    for f in os.listdir(os.path.join(folder, name)):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, name, f), os.path.join(target, f"{name}-{f}"))


def test_sessions_count_every_record_however_late(spark):
    # Made-up feed: a gap of five days, a record that fills it after another order is months ahead, and a replay.
    folder, stream_dir, work = (tempfile.mkdtemp(prefix=f"sessions-{x}-") for x in "abc")
    _write_records(spark, folder, "b0", [(1, "o", "created", "2018-01-01 00:00:00"), (2, "o", "shipped", "2018-01-06 00:00:00")])
    _write_records(spark, folder, "b1", [(11, "p", "shipped", "2018-03-15 00:00:00")])
    _write_records(spark, folder, "b2", [(3, "o", "approved", "2018-01-03 12:00:00"), (2, "o", "shipped", "2018-01-06 00:00:00")])
    found = []
    for name in ("b0", "b1", "b2"):
        _arrive(folder, name, stream_dir)
        feed.land_distinct_updates(feed.read_updates_stream(spark, stream_dir), os.path.join(work, "t"), os.path.join(work, "c"))
        sessions = feed.order_activity_sessions(spark.read.parquet(os.path.join(work, "t"))).collect()
        found.append(sorted((r.order_id, r.changes, r.last_status) for r in sessions))
    assert found == [
        [("o", 1, "created"), ("o", 1, "shipped")],
        [("o", 1, "created"), ("o", 1, "shipped"), ("p", 1, "shipped")],
        [("o", 3, "shipped"), ("p", 1, "shipped")],
    ]


def test_status_changes_count_up_to_thirty_days_late_over_batches_and_restarts(spark):
    folder, stream_dir, work = (tempfile.mkdtemp(prefix=f"counts-{x}-") for x in "abc")
    _write_records(spark, folder, "b0", [(1, "o", "created", "2018-01-31 00:00:00")])
    _write_records(spark, folder, "b1", [(2, "p", " Created", "2018-01-01 00:00:00"), (1, "o", "created", "2018-01-31 00:00:00")])
    sink = KeyedSnapshotSink(os.path.join(work, "t"), ["window_start", "status"])
    for name in ("b0", "b1"):
        _arrive(folder, name, stream_dir)
        counts = feed.status_counts_hourly(feed.read_updates_stream(spark, stream_dir))
        feed.write_snapshots(counts, sink, os.path.join(work, "c"))
    rows = sink.read(spark, counts.schema).collect()
    assert sorted((r.window_start.day, r.status, r.changes) for r in rows) == [(1, "created", 1), (31, "created", 1)]


def test_lateness_is_compared_to_the_microsecond(spark):
    updates = spark.sql(
        """select update_id, timestamp'2018-01-01 00:00:00' changed_at, received_at from values
        (1L, timestamp'2018-01-01 01:00:00'), (2L, timestamp'2018-01-01 01:00:00.5') as t(update_id, received_at)"""
    )
    (row,) = feed.arrival_lateness(updates).collect()
    assert (row.records, row.late_records, row.max_lateness_seconds) == (2, 1, 3600)


def test_stream_reads_only_the_feed_itself(spark):
    folder = tempfile.mkdtemp(prefix="stray-")
    _write_records(spark, folder, "order_updates.parquet", [(1, "o", "created", "2018-01-01 00:00:00")])
    _write_records(spark, folder, "order_updates.parquet_old", [(2, "o", "shipped", "2018-01-02 00:00:00")])
    assert jobs.stream_dedup_order_updates_job(spark, folder).count() == 1


def test_upsert_stopped_before_its_swap_loses_nothing(spark, sf0001, monkeypatch):
    orders = spark.read.parquet(os.path.join(sf0001, "shop_orders.parquet"))
    updates, folder = _feed_in_files(spark, sf0001, 1)
    work = tempfile.mkdtemp(prefix="stop-")
    layer, source = _orders_layer(orders, work), _arrived(folder, 1)

    def stop(*_):
        raise RuntimeError("stopped")

    def run():
        feed.upsert_orders_stream(feed.read_updates_stream(spark, source), layer, os.path.join(work, "checkpoint"))

    with monkeypatch.context() as patch:
        patch.setattr(Layer, "_point", stop)
        with pytest.raises(StreamingQueryException):
            run()
    assert feed.read_merged_orders(spark, layer).where("last_update_id is null").count() == orders.count()
    run()
    expected = merge_order_updates(orders, updates).select(*ORDER_COLUMNS, "last_update_id")
    assert canonical(feed.read_merged_orders(spark, layer).collect()) == canonical(expected.collect())


def test_only_missing_files_count_as_nothing_written(spark):
    folder = tempfile.mkdtemp(prefix="sink-")
    assert read_parquet_or_empty(spark, os.path.join(folder, "none"), "a int").count() == 0
    assert read_parquet_or_empty(spark, folder, "a int").count() == 0
    spark.range(1).write.parquet(os.path.join(folder, "k=1"))
    spark.range(1).write.parquet(os.path.join(folder, "other", "k=2"))
    with pytest.raises(Exception, match="CONFLICTING"):
        read_parquet_or_empty(spark, folder, "a int").count()


def test_empty_feed_gives_empty_typed_results(spark):
    folder = tempfile.mkdtemp(prefix="empty-feed-")
    work = tempfile.mkdtemp(prefix="empty-work-")
    counts = feed.status_counts_hourly(feed.read_updates_stream(spark, folder))
    sink = KeyedSnapshotSink(os.path.join(work, "t"), ["window_start", "status"])
    feed.write_snapshots(counts, sink, os.path.join(work, "c"))
    got = sink.read(spark, counts.schema)
    assert got.count() == 0
    assert got.columns == ["window_start", "status", "changes"]
