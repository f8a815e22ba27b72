"""MinHash signatures of shingle sets, and clusters of sets whose signatures are alike.

The share of hash functions under which two sets have the same least value estimates their Jaccard
similarity. The last byte of every minimum is enough for that and makes a short sketch of a set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.words import BASE, scramble
from ordermart.operators.graph import connected_components
from ordermart.session import materialize

# Hash functions, and how far an estimate may fall below the threshold: five times its standard deviation.
FUNCTIONS, SLACK = 258, 0.125
# Minima that are compared first, with as much slack for their number.
SHORT, SHORT_SLACK = 64, 0.25
# Sets that a task compares with as many others, and those it compares at a time.
BLOCK, ROWS_AT_ONCE = 10_000, 64


def signatures(starts: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Least value of every set under each universal hash function a x + b modulo 2^64, one row per function."""
    values = scramble(np.arange(1, 2 * FUNCTIONS + 1, dtype=np.uint64) * BASE)
    minima, hashed = np.empty((FUNCTIONS, len(starts)), np.uint64), np.empty_like(sets)
    for i, (factor, summand) in enumerate(zip(values[::2] | np.uint64(1), values[1::2], strict=True)):
        np.multiply(sets, factor, out=hashed)
        hashed += summand
        minima[i] = np.minimum.reduceat(hashed, starts)
    return minima


def set_signatures(starts: np.ndarray, sets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Signatures of the ``chosen`` ones of several sets, none of them empty."""
    own = np.concatenate([sets[starts[i] : starts[i + 1]] for i in chosen])
    return signatures(np.concatenate([[0], np.cumsum(np.diff(starts)[chosen])[:-1]]), own)


def sketches(minima: np.ndarray) -> list[bytes]:
    return [sketch.tobytes() for sketch in minima.T.astype(np.uint8)]


def sketch_table(values: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, FUNCTIONS)


def alike_labels(table: np.ndarray, group: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """One member's index for each cluster of alike sketches; only members of different groups are compared.

    With two sides, members of the first are compared with those of the second only.
    """
    label = np.arange(len(table))
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    right = right if len(right) else left
    columns = np.ascontiguousarray(table[right, :SHORT].T)
    short, full = SHORT * (percent / 100 - SHORT_SLACK), FUNCTIONS * (percent / 100 - SLACK)
    for begin in range(0, len(left), ROWS_AT_ONCE):
        rows = left[begin : begin + ROWS_AT_ONCE]
        same = np.zeros((len(rows), len(right)), np.uint8)
        for own, other in zip(table[rows, :SHORT].T, columns, strict=True):
            same += own[:, None] == other
        for i, counts in zip(rows, same, strict=True):
            near = right[counts >= short]
            near = near[(group[near] != group[i]) & (label[near] != label[i])]
            near = near[(table[near] == table[i]).sum(axis=1) >= full]
            if len(near):
                joined = np.unique(np.append(label[near], label[i]))
                label[np.isin(label, joined)] = joined[0]
    return label


def _clusters(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by task; each set that is alike to others gets one of them."""

    def compare(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts)
        ids, group, side = (rows[c].to_numpy() for c in ("set_id", "group_id", "side"))
        linked = ids[alike_labels(sketch_table(rows["sketch"]), group, side, percent)]
        changed = linked != ids
        return pa.record_batch({"set_id": pa.array(ids[changed]), "linked": pa.array(linked[changed])})

    task, parts = None, []
    for batch in batches:
        names = batch["task"].dictionary_encode()
        edges = [0, *(np.flatnonzero(np.diff(names.indices.to_numpy())) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start == end:
                continue
            if (name := batch["task"][start].as_py()) != task and parts:
                yield compare(parts)
                parts = []
            task = name
            parts.append(batch.slice(start, end - start))
    if parts:
        yield compare(parts)


def alike_clusters(members: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Clusters (``node``, ``label``) of sets that may be similar.

    ``members`` says which sets meet (``key``, ``set_id``) and which already belong together (``group_id``).
    Of those that meet, only sets of different groups are compared, by their sketches in ``sketched``
    (``set_id``, ``sketch``). Large meetings are dealt to tasks as pairs of blocks. A similar pair is missed less
    than once in a million. Sets without an alike one are left out.
    """
    several = (
        members.groupBy("key")
        .agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"), F.count("*").alias("size"))
        .where("low < high")
        .select("key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = members.join(several, "key").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.concat_ws(":", "key", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "set_id",
        "group_id",
    )
    # In order of their ids, so that a cluster goes by the same set wherever it is found.
    rows = dealt.join(sketched, "set_id").repartition("task").sortWithinPartitions("task", "set_id")
    linked = materialize(rows.mapInArrow(lambda b: _clusters(b, percent), "set_id long, linked long").distinct())
    return connected_components(
        linked.select(F.xxhash64("set_id", "linked").alias("order_id"), F.explode(F.array("set_id", "linked")).alias("node"))
    )
