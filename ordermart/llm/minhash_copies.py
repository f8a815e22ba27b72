"""Near-duplicate groups by MinHash signatures, confirmed on whole shingle sets.

Each distinct shingle set has a signature: its least value under many universal hash functions. Sets that
agree in all minima of a band meet in a bucket. At the threshold, two sets miss each other in every
band about once in a million pairs.

Buckets are not searched pair by pair. First every set is compared with the smallest one it meets, then
with the leaders of its other buckets, each time only across groups that are not yet connected. What
remains are buckets that still hold several groups; only there are all signatures of different
groups compared, and sets with alike signatures form small clusters. Every link is confirmed on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.shingle_join import fingerprints, shingle_sets, verified_links
from ordermart.llm.signatures import FUNCTIONS, SLACK, alike_clusters, set_signatures, sketch_table, sketches
from ordermart.llm.words import BASE, scramble, slices
from ordermart.session import materialize
from ordermart.sources.raw import source_path

# Bands of minima, and minima in each.
BANDS, ROWS = FUNCTIONS // 6, 6
# Parts into which the partners of one set are dealt.
SALTS = 64


def _documents(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size and name of every document's set; the first of equal ones in a slice brings its signature."""
    for batch in batches:
        for part in slices(batch):
            starts, sets = shingle_sets(part["text"], width)
            size = np.diff(starts)
            used = np.flatnonzero(size)
            names = fingerprints(starts[:-1][used], sets)
            _, first = np.unique(names, return_index=True)
            bands: list = [None] * len(size)
            sketch: list = [None] * len(size)
            if len(first):
                keep = used[first]
                minima = set_signatures(starts, sets, keep)
                keys = np.zeros((BANDS, len(keep)), np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None]
                for row in range(ROWS):
                    keys = scramble(keys * BASE + minima[row::ROWS])
                for i, key, low in zip(keep, keys.T.view(np.int64), sketches(minima), strict=True):
                    bands[i], sketch[i] = key, low
            all_names = np.zeros(len(size), np.uint64)
            all_names[used] = names
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array(size),
                    "set_id": pa.array(all_names.view(np.int64), mask=size == 0),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                    "sketch": pa.array(sketch, pa.binary()),
                }
            )


# ---------------------------------------------------------------- connected components


def large_star(edges: DataFrame) -> DataFrame:
    """Link all larger neighbours of each node to the least of its neighbours and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def star_components(edges: DataFrame) -> DataFrame:
    """Alternate both until every node ``a`` is linked to the least node ``b`` of its component only."""
    edges, before = materialize(edges.where("a != b").select("a", "b")), None
    while True:
        edges = materialize(small_star(large_star(edges)))
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges
        before = now


# ---------------------------------------------------------------- pairs


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree in enough places."""
    for batch in batches:
        agree = (sketch_table(batch["left"]) == sketch_table(batch["right"])).mean(axis=1)
        yield batch.select(["a", "b"]).filter(pa.array(agree >= percent / 100 - SLACK))


def _confirmed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Compare whole sets: a set comes first, then its partners."""
    own, name = np.zeros(0, np.uint64), None
    for batch in batches:
        links = []
        for part in slices(batch):
            starts, sets = shingle_sets(part["text"], width)
            for i, (a, other) in enumerate(zip(part["a"].to_pylist(), part["set_id"].to_pylist(), strict=True)):
                found = sets[starts[i] : starts[i + 1]]
                if a == other:
                    own, name = found.copy(), a
                elif a == name and len(own):
                    at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                    common = int((own[at] == found).sum())
                    if 100 * common >= percent * (len(own) + len(found) - common):
                        links.append((a, other))
        a, b = zip(*links, strict=True) if links else ((), ())
        yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def confirmed_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose whole sets are similar. Partners of one set are dealt over many tasks."""
    dealt = pairs.select("a", F.pmod(F.xxhash64("b"), F.lit(SALTS)).alias("salt"), F.col("b").alias("set_id"))
    first = dealt.select("a", "salt", F.col("a").alias("set_id")).distinct()
    rows = dealt.unionByName(first).join(texts, "set_id")
    return (
        rows.repartition("a", "salt")
        .sortWithinPartitions("a", "salt", F.col("set_id") != F.col("a"))
        .select("a", "set_id", "text")
        .mapInArrow(lambda b: _confirmed(b, width, percent), "a long, b long")
    )


def minhash_groups(documents: DataFrame, width: int = 2, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose shingle sets are similar.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` over their distinct shingles of
    ``width`` words (A-Z in lower case); a shorter text has its whole sequence as one. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the least ``doc_id`` that links reach) and ``kept`` (true for that one). Null, empty and
    blank texts have no shingles and no links. Rows with a repeated ``doc_id`` stay rows of their own, and rows
    without one get their group's id and are not kept, or null alone. Only ``doc_id`` and ``text`` are read.
    The bands suit thresholds of 80 % and more.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_shingles long, set_id long, bands array<long>, sketch binary"
    table = materialize(texts.mapInArrow(lambda b: _documents(b, width), schema))
    signed = table.where("bands is not null")
    keys = signed.select("set_id", F.explode("bands").alias("key"))
    met = keys.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last").drop("last")
    buckets = materialize(keys.join(met, "key").distinct())
    sets = buckets.select("set_id").distinct()
    sketched = materialize(signed.groupBy("set_id").agg(F.first("sketch").alias("sketch")).join(sets, "set_id", "left_semi"))
    # One text for every set that meets another.
    chosen = table.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    shared = materialize(_set_texts(texts, chosen.join(sets, "set_id", "left_semi"), width))

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sketched.toDF("a", "left"), "a").join(sketched.toDF("b", "right"), "b")
        return both.select("a", "b", "left", "right").mapInArrow(lambda b: _alike(b, percent), "a long, b long")

    # Every set with the smallest it meets, then with its other leaders outside its group.
    leaders = buckets.where("set_id != a").select("a", F.col("set_id").alias("b"))
    nearest = leaders.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = materialize(confirmed_links(similar(nearest), shared, width, percent))
    groups = star_components(links)
    links = links.unionByName(materialize(confirmed_links(similar(_apart(leaders.distinct(), groups)), shared, width, percent)))
    groups = star_components(links)
    rest = alike_clusters(materialize(_grouped(buckets, groups)), sketched, percent)
    compared = verified_links(texts, table, rest, width, percent)
    links = links.unionByName(compared.select(F.col("set_id").alias("a"), F.col("linked").alias("b")))
    groups = star_components(links).toDF("set_id", "group_id")

    ids = table.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    grouped = ids.join(groups, "set_id", "left").withColumn("group_id", F.coalesce("group_id", "set_id"))
    smallest = grouped.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "group_id").select("set_id", "component_id")
    labelled = table.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def _set_texts(texts: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """The text of each chosen set, by its document; a repeated ``doc_id`` may also bring other texts."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                starts, sets = shingle_sets(part["text"], width)
                size, name = np.diff(starts), part["set_id"].to_numpy()
                used = np.flatnonzero(size)
                same = np.zeros(len(size), bool)
                same[used] = fingerprints(starts[:-1][used], sets).view(np.int64) == name[used]
                yield part.filter(pa.array(same))

    joined = texts.join(chosen.select("doc_id", "set_id"), "doc_id").select("set_id", "text")
    return joined.mapInArrow(own, "set_id long, text string").dropDuplicates(["set_id"])


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs whose sets are not in one group yet."""
    left, right = groups.toDF("a", "_left"), groups.toDF("b", "_right")
    joined = pairs.join(left, "a", "left").join(right, "b", "left")
    return joined.where(F.coalesce("_left", "a") != F.coalesce("_right", "b")).select("a", "b")


def _grouped(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of every bucket with the group that they are in so far."""
    joined = buckets.select("key", "set_id").join(groups.toDF("set_id", "group_id"), "set_id", "left")
    return joined.withColumn("group_id", F.coalesce("group_id", "set_id"))


def minhash_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents: two-word shingles, similarity of 0.8 or more."""
    return minhash_groups(spark.read.parquet(source_path(sf_dir, "documents")))
