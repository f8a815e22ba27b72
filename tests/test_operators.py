"""Table operators against brute-force versions on small built tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.changes import upsert_by_key
from ordermart.operators.graph import connected_components, copurchase_pagerank, incidence
from ordermart.operators.ranking import exact_ntile, global_row_number, top_k_per_group


def test_exact_ntile_matches_builtin_for_every_size(spark):
    for n_rows in list(range(1, 13)) + [37, 40]:
        rnd = random.Random(n_rows)
        rows = [(f"k{i:03d}", rnd.choice([None, 1, 1, 2, 3])) for i in range(n_rows)]
        df = spark.createDataFrame(rows, "key string, v int")
        order = [F.col("v").asc_nulls_first(), F.col("key").asc_nulls_first()]
        ours = exact_ntile(df, order, 4, "tile", partitions=3)
        builtin = df.withColumn("tile", F.ntile(4).over(Window.orderBy(*order)))
        assert sorted(ours.collect()) == sorted(builtin.collect()), n_rows


def test_exact_ntile_hand_case(spark):
    # Keys 1-6 with values 3, NULL, 1, 1, 1, 9: NULL first, ties broken by key.
    df = spark.createDataFrame([(1, 3), (2, None), (3, 1), (4, 1), (5, 1), (6, 9)], "key int, v int")
    got = exact_ntile(df, [F.col("v").asc_nulls_first(), F.col("key")], 4, "tile", partitions=2)
    assert {r.key: r.tile for r in got.collect()} == {1: 3, 2: 1, 3: 1, 4: 2, 5: 2, 6: 4}


def test_global_row_number_spreads_ties_and_keeps_null_key(spark):
    rows = [(None, 5.0), ("a", 5.0), ("b", 1.0), ("c", 5.0), ("d", None)]
    df = spark.createDataFrame(rows, "key string, v double")
    got = global_row_number(df, [F.col("v").desc_nulls_last(), F.col("key").asc_nulls_first()], "pos")
    assert [r.key for r in got.orderBy("pos").collect()] == [None, "a", "c", "b", "d"]


def test_top_k_per_group_hot_group(spark):
    rows = [("hot", f"p{i:04d}", float(i % 97)) for i in range(2000)] + [("cold", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, id string, v double")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3, "r").collect()
    hot = sorted((r.r, r.id) for r in got if r.g == "hot")
    assert hot == [(1, "p0096"), (2, "p0193"), (3, "p0290")]
    assert [(r.id, r.r) for r in got if r.g == "cold"] == [("x", 1)]


def test_upsert_is_idempotent_and_never_deletes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    changes = spark.createDataFrame(
        [(2, "c", "2018-01-01 00:00:00", 1), (3, "d", "2018-01-01 00:00:00", 2), (2, "old", "2017-01-01 00:00:00", 9)],
        "k int, v string, changed_at string, update_id long",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    once = upsert_by_key(target, changes, "k", ["k", "v"])
    twice = upsert_by_key(once, changes, "k", ["k", "v"])
    # The stale change arrives on its own after the newer one: it must not win.
    stale = upsert_by_key(once, changes.where("update_id = 9"), "k", ["k", "v"])
    expected = [(1, "a"), (2, "c"), (3, "d")]
    for result in (once, twice, stale):
        assert sorted((r.k, r.v) for r in result.collect()) == expected


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    lines = []
    for o in range(120):
        for _ in range(rnd.choice([1, 1, 2, 3])):
            lines.append((f"o{o:03d}", f"p{rnd.randint(0, 150):03d}"))
    # A long chain, so labels must travel far.
    lines += [(f"chain{i}", f"q{i:03d}") for i in range(40)] + [(f"chain{i}", f"q{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(lines, "order_id string, product_id string")
    got = {r.node: r.label for r in connected_components(incidence(df)).collect()}
    by_order = {}
    for o, p in lines:
        by_order.setdefault(o, []).append(p)
    pairs = [(ps[0], p) for ps in by_order.values() for p in ps[1:]]
    expected = _union_find(pairs, {p for _, p in lines})
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark):
    rnd = random.Random(5)
    lines = set()
    for o in range(80):
        for _ in range(rnd.choice([1, 2, 2, 3, 4])):
            lines.add((f"o{o:02d}", f"p{rnd.randint(0, 40):02d}"))
    df = spark.createDataFrame(sorted(lines), "order_id string, product_id string")
    got = {r.node: r.pagerank for r in copurchase_pagerank(incidence(df), tolerance=1e-12).collect()}

    baskets = {}
    for o, p in lines:
        baskets.setdefault(o, set()).add(p)
    nodes = sorted({p for b in baskets.values() if len(b) > 1 for p in b})
    idx = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for b in baskets.values():
        for a in b:
            for c in b:
                if a != c:
                    w[idx[a], idx[c]] += 1
    transition = w / w.sum(axis=1, keepdims=True)
    pr = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        pr = 0.15 / len(nodes) + 0.85 * transition.T @ pr
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for p in nodes:
        assert got[p] == pytest.approx(pr[idx[p]], rel=1e-8)
