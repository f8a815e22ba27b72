"""City names, retention, demand forecasts, stalled shipments and merged exports. All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

from ordermart.plans.addresses import clean_city_names
from ordermart.plans.forecast import CATEGORY, forecast_weekly_items
from ordermart.plans.gold import order_seller_states, seller_order_pairs
from ordermart.plans.incremental import seller_sales
from ordermart.plans.pipeline import compare_rows, merge_export
from ordermart.plans.retention import ORDER_TABLES, purge_expired_persons
from ordermart.session import run_tag
from ordermart.sources.raw import UPDATE_SCHEMA, Sources
from ordermart.sources.tables import Layer
from ordermart.streaming import feed
from ordermart.streaming.sinks import KeyedSnapshotSink

from . import rows


def test_spellings_of_a_city_share_one_name(spark):
    texts = ["são paulo"] * 4 + ["SAO PAULO", "sao  paulo ", "Sao Paulo / SP", "sa\u0303o paulo", "santos", None]
    table = [("SP", t) for t in texts] + [("RJ", "sao paulo"), (None, "Itu"), (None, "itu/x")]
    found = clean_city_names(spark.createDataFrame(table, "state string, city_text string")).collect()
    names = {(r.state, r.city_text): (r.city_rows, r.clean_city) for r in found}
    assert {names["SP", t][1] for t in texts[:7]} == {"são paulo"}
    # Written with a combining accent, it is another text but the same city.
    assert names["SP", texts[7]] == (1, "são paulo")
    assert names["SP", "são paulo"][0] == 4
    assert names["SP", None] == (1, None)
    assert names["RJ", "sao paulo"] == (1, "sao paulo")
    assert names[None, "Itu"] == names[None, "itu/x"] == (1, "itu")


def test_only_persons_without_a_recent_or_unreadable_purchase_go(spark):
    folder = tempfile.mkdtemp(prefix="retention-")
    persons = {"old": ["2016-12-01 10:00:00", "2017-01-01 10:00:00"], "back": ["2016-12-01 10:00:00", "2018-01-01 10:00:00"], "odd": ["2016-12-01"]}
    orders = [rows.order(f"{p}{i}", purchase=at) for p, dates in persons.items() for i, at in enumerate(dates)]
    customers = [{"customer_id": "c" + o["order_id"], "customer_unique_id": o["order_id"][:-1]} for o in orders]
    customers.append({"customer_id": "none", "customer_unique_id": "never bought"})
    made = {
        "shop_orders": orders,
        "shop_customers": customers,
        "order_lines": [rows.line(o["order_id"], 1) for o in orders] * 2,
        "order_payments": [{"order_id": "old1"}, {"order_id": None}],
        "order_reviews": [rows.review("r", "back0", 5)],
    }
    for name, table in made.items():
        rows.source(spark, name, table).write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.createDataFrame([], UPDATE_SCHEMA).write.parquet(os.path.join(folder, "order_updates.parquet"))
    target = Layer("retained_" + run_tag(), location=os.path.join(folder, "target"))
    removed = {r.table_name: (r.rows_removed, r.rows_left) for r in purge_expired_persons(spark, Sources(spark, folder), target).collect()}
    assert removed == {
        "shop_orders": (2, 3), "shop_customers": (2, 4), "order_lines": (4, 6),
        "order_payments": (1, 1), "order_reviews": (0, 1), "order_updates": (0, 0),
    }
    again = os.path.join(folder, "again")
    for name in (*ORDER_TABLES, "shop_customers"):
        target.read(spark, name).write.parquet(os.path.join(again, f"{name}.parquet"))
    second = purge_expired_persons(spark, Sources(spark, again), Layer("again_" + run_tag(), location=os.path.join(folder, "second")))
    assert all(r.rows_removed == 0 for r in second.collect())


def test_forecast_uses_only_the_past_and_the_span_that_fits(spark):
    start = dt.date(2019, 1, 7)
    # A steady category sells 1 and 3 in turn; another jumped from 2 to 20 a week half a year ago.
    sold = {"steady": lambda back: 1 + 2 * (back % 2), "jumped": lambda back: 20 if back <= 26 else 2}
    items = [(name, start - dt.timedelta(weeks=back)) for name, f in sold.items() for back in range(1, 80) for _ in range(f(back))]
    items += [("steady", start)] * 500 + [("new", start)] + [(None, start - dt.timedelta(weeks=1))]
    found = forecast_weekly_items(spark.createDataFrame(items, f"{CATEGORY} string, week_start date"), start).collect()
    assert len(found) == 36 and {r[0] for r in found} == {"steady", "jumped", None}
    first = {r[0]: (r.actual_items, r.predicted_items) for r in found if r.week_start == start}
    assert first["steady"] == (500, 2.0) and first["jumped"] == (0, 20.0) and 0 < first[None][1] < 1


def test_a_late_change_withdraws_an_alert_over_restarts(spark):
    folder, work = tempfile.mkdtemp(prefix="stalled-"), tempfile.mkdtemp(prefix="stalled-work-")
    sink, found = KeyedSnapshotSink(os.path.join(work, "t"), ["order_id"]), []
    batches = [
        [(1, "a", "shipped", "2018-01-01 00:00:00"), (2, "b", "shipped", "2018-01-02 00:00:00")],
        [(3, "c", "created", "2018-01-15 00:00:00"), (1, "a", "shipped", "2018-01-01 00:00:00")],
        [(4, "c", "created", "2018-01-15 00:00:01")],
        [(6, "c", "created", "2018-02-01 12:00:00"), (5, "a", "delivered", "2018-01-03 00:00:00")],
    ]
    for records in batches:
        table = [tuple({"update_id": i, "order_id": o, "order_status": s, "changed_at": dt.datetime.fromisoformat(t)}.get(f.name) for f in UPDATE_SCHEMA) for i, o, s, t in records]
        spark.createDataFrame(table, UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        last = feed.last_order_records(feed.read_updates_stream(spark, folder))
        feed.write_snapshots(last, sink, os.path.join(work, "c"))
        found.append({r.order_id: (r.update_id, r.days_waiting) for r in feed.stalled_shipments(sink.read(spark, last.schema)).collect()})
    # Exactly 14 days are not yet too long.
    assert found == [{}, {}, {"a": (1, 14)}, {"b": (2, 30)}]


def test_merged_exports_count_new_changed_and_equal_rows(spark):
    bronze = Layer("merged_" + run_tag(), location=tempfile.mkdtemp(prefix="merged-"))
    exports = ["s1,,x,\ns2,1,y,SP\n", 's1,"",x,\ns2,1,y,SP\ns3,,,\n', 's1,"",x,\n']
    found = []
    for text in exports:
        folder = tempfile.mkdtemp(prefix="export-")
        with open(os.path.join(folder, "sellers.csv"), "w") as f:
            f.write("seller_id,seller_zip_code_prefix,seller_city,seller_state\n" + text)
        found += [tuple(r)[1:] for r in merge_export(spark, folder, bronze, ["sellers"]).collect()]
    assert found == [(2, 0, 0, 2), (1, 1, 1, 3), (0, 0, 1, 3)]
    stamps = {r.seller_id: r.meta_updated_ts for r in bronze.read(spark, "tbl_sellers").collect()}
    assert stamps["s2"] < stamps["s1"] == stamps["s3"]


def test_exports_are_compared_without_shuffling_their_contents(spark):
    stored = spark.createDataFrame([("a", "x", None), ("b", "x", ""), (None, "x", "y")], "k string, v string, w string")
    rows = [("a", "x", None), ("b", "x", None), (None, "x", "y"), ("c", "x", "y"), ("c", "x", "y"), ("", None, None)]
    incoming = spark.createDataFrame(rows, stored.schema)
    assert compare_rows(stored, incoming, ["k"]).asDict() == {"inserted": 3, "updated": 1, "unchanged": 2, "repeated": 1}
    assert compare_rows(stored.limit(0), incoming.limit(0), ["k"]).asDict() == dict.fromkeys(("inserted", "updated", "unchanged", "repeated"), 0)


def test_order_lines_are_shuffled_once_for_totals_and_joins_by_order(spark):
    items = spark.createDataFrame([], "order_id string, seller_id string, seller_state string, price double")
    items = spark.createDataFrame(items.rdd, items.schema)  # not known to be empty
    orders = spark.createDataFrame(items.rdd, "order_id string, delivery_delay_days int, is_late boolean").hint("merge")
    reviews = spark.createDataFrame(items.rdd, "order_id string, review_score int").hint("merge")
    for table in (order_seller_states(items, orders), seller_order_pairs(items).join(orders, "order_id"), seller_sales(items, reviews)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("hashpartitioning(order_id#") == 2, plan
