"""Near-duplicate groups by the Jaccard similarity of word shingles, complete at the threshold.

Sets are compared as sorted hashes. Hash space is cut into so many ranges that
two sets over the threshold cannot differ in all of them: at least one range
holds the same shingles in both. Each range is the prefix of the set under one
order of the shingles, and documents with the same prefix and a matching size
meet in one group. A prefix of several shingles is shared by real near copies
only, so common passages do not build large groups.

Groups are chained into clusters. At lower thresholds, texts of one template chain up too; there, short
sketches of the sets are compared first and split a cluster into those that may be similar. Only members
of one cluster are compared exactly. Large clusters are split into blocks, and every pair of blocks is a
task of its own. Identical sets count once throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.signatures import alike_clusters, set_signatures, sketches
from ordermart.llm.words import BASE, hash_words, scramble, slices, split_words, window_hashes
from ordermart.operators.graph import connected_components
from ordermart.session import materialize
from ordermart.sources.raw import source_path

# Sizes within one class differ by at most this factor; a set near the upper edge
# of its class also meets the next class.
CLASS_RATIO = 1.37
# Ranges of which two similar sets must share one more, so that a few may be empty.
SPARE = 2
# Orders of the shingles that a set with too many empty ranges tries before its empty ranges take part.
ORDERS = 4
# Lowest threshold at which the keys are few enough to be stored.
STORED_PERCENT = 90
# Shingles in one block of a cluster; bounds the memory of a comparison task.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, with the offsets of each text's set.

    A text with fewer than ``width`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    starts, words = split_words(texts, lower=True)
    hashes, count = hash_words(words), np.diff(starts)
    windows = window_hashes(hashes, width)
    size = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(size)])
    source = np.arange(begin[-1]) - np.repeat(begin[:-1] - starts[:-1], size)
    long = np.repeat(count >= width, size)
    sets = np.zeros(begin[-1], np.uint64)
    sets[long] = windows[source[long]]
    for i in np.flatnonzero((count > 0) & (count < width)):
        value = int(count[i])
        for h in hashes[starts[i] : starts[i + 1]].tolist():
            value = (value * int(BASE) + h) % (1 << 64)
        sets[begin[i]] = value
    sets = scramble(sets)
    for a, b in zip(begin[:-1], begin[1:], strict=True):
        sets[a:b].sort()
    fresh = np.ones(len(sets), bool)
    fresh[1:] = sets[1:] != sets[:-1]
    fresh[begin[:-1][size > 0]] = True
    return np.concatenate([[0], np.cumsum(fresh)])[begin], sets[fresh]


def fingerprints(starts: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """One 64-bit value per non-empty set, equal for equal sets."""
    return scramble(np.add.reduceat(scramble(sets ^ BASE), starts)) if len(starts) else sets


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of the size classes up to ``largest``, and of two more.

    A class is at least as wide as the threshold lets sizes differ, so similar sets
    are in the same class or in neighbouring ones.
    """
    ratio, bounds, beyond = max(CLASS_RATIO, 100 / percent), [1], 0
    while beyond < 2:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * ratio)))
        beyond += bounds[-1] > largest
    return np.array(bounds)


def most_different(smaller: int, larger: int, percent: int) -> int:
    """Most shingles that are in only one of two similar sets of at most these sizes."""
    return (smaller + larger) * (100 - percent) // (100 + percent)


def ranges_of(label: int, percent: int, classes: np.ndarray) -> int:
    """Number of ranges for sets that meet in a size class; 0 if only equal sets are similar.

    The smaller a range is, the more of them are empty, so more are added to make up for those.
    """
    least, most = int(classes[label]), int(classes[label + 1]) - 1
    differ = most_different(most, most, percent)
    return differ + 1 + SPARE + int(1.5 * differ * np.exp(-least / differ)) if differ else 0


def prefix_keys(sets: np.ndarray, percent: int, classes: np.ndarray) -> np.ndarray:
    """Group keys of one set: a hash for each range of hash space, size class and content.

    Two similar sets differ in at most ``most_different`` ranges and agree in all others.
    If either has fewer empty ranges than they agree in, one of these is not empty and its
    key brings them together. A set with more empty ranges also sends the keys under the next order of its shingles, and
    after the last order those of its empty ranges, so two such sets meet there.
    """
    n, keys = len(sets), [np.zeros(0, np.uint64)]
    own = int(np.searchsorted(classes, n, side="right")) - 1
    for label in (own, own + 1):
        if label > own and 100 * n < percent * int(classes[label]):
            break
        ranges = ranges_of(label, percent, classes)
        if not ranges:
            continue
        # In the next class a set meets only larger ones.
        largest = int(classes[label + 1]) - 1
        agree = ranges - most_different(int(classes[own + 1]) - 1, largest, percent)
        edges = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
        for order in range(ORDERS):
            values = np.sort(scramble(sets + np.uint64(order))) if order else sets
            cuts = np.concatenate([[0], np.searchsorted(values, edges), [n]])
            total = np.concatenate([[np.uint64(0)], np.cumsum(scramble(values), dtype=np.uint64)])
            content = total[cuts[1:]] - total[cuts[:-1]]
            filled = cuts[1:] > cuts[:-1]
            enough = ranges - filled.sum() < agree
            if not enough and order == ORDERS - 1:
                filled[:] = True
            place = np.arange(ranges, dtype=np.uint64) + np.uint64((label * ORDERS + order) << 32)
            keys.append(scramble(content * BASE + scramble(place))[filled])
            if enough:
                break
    return np.concatenate(keys)


def _documents(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            starts, sets = shingle_sets(part["text"], width)
            size = np.diff(starts)
            print_ = np.zeros(len(size), np.uint64)
            print_[size > 0] = fingerprints(starts[:-1][size > 0], sets)
            yield pa.record_batch(
                {
                    "doc_id": part["doc_id"],
                    "n_shingles": pa.array(size),
                    "set_id": pa.array(print_.view(np.int64), mask=size == 0),
                }
            )


def _sketched(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A sketch of each distinct set of a slice."""
    for batch in batches:
        for part in slices(batch):
            starts, sets = shingle_sets(part["text"], width)
            used = np.flatnonzero(np.diff(starts))
            if len(used):
                prints, first = np.unique(fingerprints(starts[:-1][used], sets), return_index=True)
                found = sketches(set_signatures(starts, sets, used[first]))
                yield pa.record_batch({"set_id": pa.array(prints.view(np.int64)), "sketch": pa.array(found, pa.binary())})


def _keys(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            starts, sets = shingle_sets(part["text"], width)
            used = np.flatnonzero(np.diff(starts))
            prints = fingerprints(starts[:-1][used], sets)
            classes = size_classes(int(np.diff(starts).max(initial=1)), percent)
            _, first = np.unique(prints, return_index=True)
            keys = [prefix_keys(sets[starts[i] : starts[i + 1]], percent, classes) for i in used[first]]
            if keys:
                count = [len(k) for k in keys]
                yield pa.record_batch(
                    {
                        "key": pa.array(np.concatenate(keys).view(np.int64)),
                        "set_id": pa.array(np.repeat(prints[first], count).view(np.int64)),
                    }
                )


def _shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            starts, sets = shingle_sets(part["text"], width)
            lists = pa.ListArray.from_arrays(
                pa.array(starts.astype(np.int32)), pa.array(sets.view(np.int64))
            )
            rows = pa.record_batch(
                {"set_id": part["set_id"], "cluster": part["cluster"], "shingles": lists}
            )
            # A repeated doc_id also brings texts of other sets.
            own = np.diff(starts) > 0
            own[own] = fingerprints(starts[:-1][own], sets).view(np.int64) == part["set_id"].to_numpy()[own]
            yield rows.filter(pa.array(own))


def linked_members(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare every member of ``left`` with all members of ``right`` whose size allows similarity.

    Returns each member's number of links and one member of its connected group.
    """
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(codes.max() + 1, np.int32)
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    same = np.array_equal(left, right)
    right = right[np.argsort(size[right], kind="stable")]
    left = right if same else left
    others = np.concatenate([codes[starts[j] : starts[j + 1]] for j in right])
    bounds = np.concatenate([[0], np.cumsum(size[right])])
    first = np.searchsorted(100 * size[right], percent * size[left])
    last = np.searchsorted(percent * size[right], 100 * size[left], side="right")
    for k, i in enumerate(left):
        begin, end = k + 1 if same else first[k], last[k]
        if begin >= end:
            continue
        own = codes[starts[i] : starts[i + 1]]
        mark[own] = 1
        rest, at = right[begin:end], bounds[begin:end]
        common = np.add.reduceat(mark[others[at[0] : bounds[end]]], at - at[0])
        mark[own] = 0
        hits = rest[100 * common >= percent * (len(own) + size[rest] - common)]
        links[i] += len(hits)
        links[hits] += 1
        for j in hits:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return links, np.array([find(i) for i in range(len(sets))])


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive ordered by task; a task is compared as soon as all its rows are there."""

    def compare(rows: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        side, ids = np.array(list(rows)).T
        sets = list(rows.values())
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        if not len(right):
            right = left
        if not len(left):
            left = right
        links, root = linked_members(sets, left, right, percent)
        return pa.record_batch(
            {"set_id": pa.array(ids), "linked": pa.array(ids[root]), "links": pa.array(links)}
        )

    open_task, rows = None, {}
    for batch in batches:
        task = batch["task"].to_pylist()
        values = batch["shingles"].flatten().to_numpy().view(np.uint64)
        offsets = batch["shingles"].offsets.to_numpy()
        offsets = offsets - offsets[0]
        ids, side = batch["set_id"].to_numpy(), batch["side"].to_numpy()
        for i, name in enumerate(task):
            if name != open_task and rows:
                yield compare(rows)
                rows = {}
            open_task = name
            rows[side[i], ids[i]] = values[offsets[i] : offsets[i + 1]].copy()
    if rows:
        yield compare(rows)


def near_duplicate_groups(documents: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """Connected groups of documents whose shingle sets are similar.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` over
    their distinct shingles of ``width`` words (A-Z in lower case). Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links
    reach) and ``n_links`` (other distinct shingle sets linked directly). Null, empty
    and blank texts have no shingles and no links; rows with a repeated ``doc_id``
    stay rows of their own, and rows without ``doc_id`` get the group's smallest id. Below 90 %, a link is missed
    less than once in a million.
    Only ``doc_id`` and ``text`` are read, so further columns of any name do no harm.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    table = materialize(
        texts.mapInArrow(
            lambda b: _documents(b, width), "doc_id long, n_shingles long, set_id long"
        )
    )
    keys = texts.select("text").mapInArrow(
        lambda b: _keys(b, width, percent), "key long, set_id long"
    )
    # Many keys are shuffled once for both uses instead of being stored.
    keys = materialize(keys) if percent >= STORED_PERCENT else keys.repartition("key")
    shared = (
        keys.groupBy("key")
        .agg(F.min("set_id").alias("lead"), F.max("set_id").alias("last"))
        .where("lead < last")
    )
    meeting = keys.join(shared, "key").select(F.col("lead").alias("order_id"), F.col("set_id").alias("node"))
    clusters = connected_components(meeting.distinct())
    if percent < STORED_PERCENT:
        sketched = texts.select("text").mapInArrow(lambda b: _sketched(b, width), "set_id long, sketch binary")
        met = clusters.select(F.col("label").alias("key"), F.col("node").alias("set_id"), F.col("node").alias("group_id"))
        clusters = alike_clusters(met, sketched.join(met.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), percent)
    verified = verified_links(texts, table, clusters, width, percent)
    linked = verified.where("linked != set_id").select(
        F.col("linked").alias("order_id"), F.explode(F.array("linked", "set_id")).alias("node")
    )
    groups = connected_components(linked.distinct()).select(
        F.col("node").alias("set_id"), F.col("label").alias("group_id")
    )
    links = verified.groupBy("set_id").agg(F.sum("links").alias("n_links"))
    distinct_sets = table.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    grouped = distinct_sets.join(groups, "set_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "set_id")
    )
    smallest = grouped.groupBy("group_id").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest, "group_id").join(links, "set_id", "left")
    return table.join(found.select("set_id", "component_id", "n_links"), "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def verified_links(
    texts: DataFrame, table: DataFrame, clusters: DataFrame, width: int, percent: int
) -> DataFrame:
    """Exact comparison inside clusters: one row per set and task with its links."""
    clustered = clusters.select(F.col("node").alias("set_id"), F.col("label").alias("cluster"))
    members = (
        table.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
        .join(clustered, "set_id")
    )
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    sets = texts.join(members.select("doc_id", "set_id", "cluster"), "doc_id").mapInArrow(
        lambda b: _shingles(b, width), "set_id long, cluster long, shingles array<long>"
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    tasks = (
        sets.join(blocks, "cluster")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.concat_ws(":", "cluster", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
            (F.col("block") > F.col("other")).cast("int").alias("side"),
            "set_id",
            "shingles",
        )
    )
    return materialize(
        tasks.repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(lambda b: _links(b, percent), "set_id long, linked long, links long")
    )


def near_duplicate_groups_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, similarity of 0.9 or more."""
    return near_duplicate_groups(spark.read.parquet(source_path(sf_dir, "documents")))
