"""Order changes carried into gold equal a rebuild, in any batch order, after replays and stops."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ordermart.plans import incremental
from ordermart.plans.changefeed import merge_order_updates
from ordermart.plans.pipeline import GOLD_TABLES, default_layers, gold_tables, raw_to_gold_refresh
from ordermart.plans.silver import silver_orders
from ordermart.session import run_tag
from ordermart.sources.raw import Sources
from ordermart.sources.tables import Layer

from .compare import canonical


class Stop(Exception):
    pass


def test_gold_equals_a_rebuild_after_stops_replays_and_batches_in_any_order(spark, sf0001, monkeypatch):
    tag = run_tag()
    layers = default_layers(schemas=[f"{x}_{tag}" for x in "bsg"], location=tempfile.mkdtemp(prefix="changes-"))
    raw_to_gold_refresh(spark, sf0001, layers)
    incremental.start_order_changes(spark, layers["silver"], layers["gold"])
    src = Sources(spark, sf0001)
    updates = src.order_updates
    late = F.col("changed_at") >= F.lit("2018-06-01").cast("timestamp")
    replace, left = Layer.replace, None

    def stopping(self, df, name):
        nonlocal left
        left = None if left is None else left - 1
        if left == 0:
            raise Stop
        return replace(self, df, name)

    monkeypatch.setattr(Layer, "replace", stopping)
    for steps, batch in ((3, updates.where(late)), (6, updates.where(~late))):
        left = steps
        with pytest.raises(Stop):
            incremental.apply_order_changes(spark, batch, layers)
        left = None
        incremental.apply_order_changes(spark, batch, layers)
    incremental.apply_order_changes(spark, updates, layers)
    merged = merge_order_updates(src.shop_orders, updates)
    orders = silver_orders(merged, src.shop_customers, src.order_payments)
    assert canonical(layers["silver"].read(spark, "orders").collect()) == canonical(orders.collect())
    stored = {name: canonical(layers["gold"].read(spark, name).collect()) for name in GOLD_TABLES}
    # The scorecard of the small tables is empty at the usual threshold, so a lower one is compared as well.
    for least in (20, 2):
        rebuilt = gold_tables(spark, layers["silver"], min_orders=least)
        derived = incremental.gold_from_totals(spark, layers["gold"], min_orders=least)
        for name in GOLD_TABLES:
            want = rebuilt[name].select(*derived[name].columns)
            assert canonical(derived[name].collect()) == canonical(want.collect()), name
            assert least == 2 or stored[name] == canonical(rebuilt[name].collect())
    assert rebuilt["seller_scorecard"].count() > 0
