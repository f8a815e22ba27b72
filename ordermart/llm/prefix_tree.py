"""The tree of conversation beginnings, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns. A node is named by a hash
over its turns and their places, so equal beginnings meet without comparing texts.

Subtree totals come from a centroid decomposition, so neither a wide tree nor a single endless path
makes many rounds. A component with too many nodes for a task is split at its centroid: the deepest node that
at least half of the weight lies below. The total of the centroid's subtree is added to every node on the
path from the centroid to the component's top. What hangs below and what is left above are components of
their own, at most half as heavy. Small components are summed from their leaves up, each in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import materialize

# Most nodes of a component that one task sums.
TASK_NODES = 20_000
ROOT = "root"


def _numbered(turns: DataFrame) -> DataFrame:
    """Place of each turn in its conversation, and two hashes over all turns up to it.

    Turns are dealt by range, so a long conversation is spread over tasks. Each task numbers its part, and
    what the parts before hold is added: at most one conversation goes on from one part to the next.
    """
    order = [F.col("turn").asc_nulls_first(), *[F.col(c) for c in ("role", "h1", "h2")]]
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    short = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(text, role, F.lit(1)).alias("h2"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    rows = materialize(short.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()))
    here = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    def running(rows: DataFrame, names: dict[str, Column], both) -> DataFrame:
        """Running aggregates over a conversation: those of its part, and of all parts before."""
        parts = rows.groupBy("conv_id", "part").agg(*[value.alias(f"_{n}") for n, value in names.items()])
        again = {n: (F.sum if n == "depth" else F.bit_xor)(f"_{n}").over(earlier) for n in names}
        before = parts.select("conv_id", "part", *[value.alias(f"_{n}") for n, value in again.items()])
        # Fewer rows than there are parts.
        before = F.broadcast(before.where(F.col(f"_{next(iter(names))}").isNotNull()))
        local = rows.withColumns({n: value.over(here) for n, value in names.items()})
        joined = local.join(before, ["conv_id", "part"], "left")
        return joined.withColumns({n: both(F.col(n), F.coalesce(f"_{n}", F.lit(0))) for n in names}).drop(*[f"_{n}" for n in names])

    placed = running(rows, {"depth": F.count(F.lit(1))}, lambda a, b: a + b)
    hashed = placed.withColumns({"own1": F.xxhash64("depth", "h1"), "own2": F.xxhash64("depth", "h2")})
    return running(hashed, {"all1": F.bit_xor("own1"), "all2": F.bit_xor("own2")}, lambda a, b: a.bitwiseXOR(b))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's way down the tree: one row per node that it passes, the root included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts are empty, null turns come
    first, and turns of one number are ordered by role and a hash. ``conversations`` names further ones
    without turns by ``conv_id``. Returns ``conv_id``, ``depth`` (turns so far), ``length`` (all turns), ``node``,
    ``parent`` and ``bytes`` of the node's last text.
    """
    numbered = _numbered(turns)

    def name(first: Column, second: Column, depth: Column) -> Column:
        return F.when(depth == 0, ROOT).otherwise(F.md5(F.concat_ws(":", depth, first, second)))

    above = [F.col(f"all{i}").bitwiseXOR(F.col(f"own{i}")) for i in (1, 2)]
    steps = numbered.select(
        "conv_id",
        "depth",
        name(F.col("all1"), F.col("all2"), F.col("depth")).alias("node"),
        name(*above, F.col("depth") - 1).alias("parent"),
        "bytes",
    )
    lengths = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    if conversations is not None:
        empty = conversations.select("conv_id", F.lit(0).cast("long").alias("length"))
        lengths = lengths.unionByName(empty).groupBy("conv_id").agg(F.max("length").alias("length"))
    lengths = materialize(lengths)
    start = {"depth": F.lit(0).cast("long"), "node": F.lit(ROOT), "parent": F.lit(None).cast("string"), "bytes": F.lit(0).cast("long")}
    return materialize(steps.join(lengths, "conv_id").unionByName(lengths.withColumns(start)))


def prefix_tree(paths: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """The nodes of the tree that ``conversation_paths`` run through, with totals of their subtrees.

    Returns for each ``node`` its ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, perhaps itself) and ``saved_bytes``: the
    last texts of its subtree's nodes, counted for every member but one. No conversations give no nodes.
    """
    nodes = materialize(
        paths.groupBy("node", "depth").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.max("parent").alias("parent"),
            ((F.count("*") - 1) * F.max("bytes")).alias("saved_bytes"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
        )
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    known = known.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    totals = subtree_totals(known, paths, ("n_leaves", "saved_bytes"), task_nodes)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        known.drop("n_leaves", "saved_bytes")
        .join(totals, "node")
        .join(parents, "parent", "left")
        .select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes")
    )


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: Sequence[str], task_nodes: int = TASK_NODES) -> DataFrame:
    """Sum ``values`` over the subtree of every node, itself included.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``weight`` (that of its whole subtree, over 0 for each node) and a
    ``conv_id`` whose path leads through it.
    """
    sums = [f"{v}_sum" for v in values]
    state = materialize(
        nodes.select("node", "parent", "depth", "weight", "conv_id", *values).withColumns(
            {"top": F.lit(ROOT)} | {s: F.lit(0).cast("long") for s in sums}
        )
    )
    while True:
        sizes = state.groupBy("top").agg(F.count("*").alias("size"), F.max("weight").alias("heavy"))
        large = materialize(sizes.where((F.col("size") > task_nodes) & F.col("top").isNotNull()))
        if large.isEmpty():
            break
        heavy = state.join(large, "top").where(F.col("weight") * 2 >= F.col("heavy"))
        centroids = heavy.groupBy("top").agg(
            F.max_by(F.struct("node", "depth", "conv_id", "weight"), "depth").alias("centroid")
        )
        # The first node after the centroid on the way to each node below it.
        step = paths.select("conv_id", F.col("depth").alias("_at"), F.col("node").alias("_child"), F.col("parent").alias("_from"))
        deeper = F.when(F.col("depth") > F.col("centroid.depth"), F.col("centroid.depth") + 1)
        split = state.join(centroids, "top", "left").withColumn("_at", deeper).join(step, ["conv_id", "_at"], "left")
        under = F.when(F.col("_from") == F.col("centroid.node"), F.col("_child"))
        is_centroid = F.col("node") == F.col("centroid.node")
        split = materialize(split.withColumn("under", under).drop("_at", "_child", "_from"))
        totals = (
            split.where(F.col("under").isNotNull() | is_centroid)
            .groupBy("top")
            .agg(F.max("centroid").alias("c"), *[F.sum(v).alias(f"_{v}") for v in values])
        )
        way = paths.select("conv_id", "depth", "node")
        climb = totals.join(way, (F.col("conv_id") == F.col("c.conv_id")) & (F.col("depth") <= F.col("c.depth"))).select(
            "top", "node", F.when(F.col("node") != F.col("c.node"), F.col("c.weight")).alias("_gone"), *[f"_{v}" for v in values]
        )
        state = materialize(
            split.join(climb, ["top", "node"], "left").select(
                "node",
                "parent",
                "depth",
                (F.col("weight") - F.coalesce("_gone", F.lit(0))).alias("weight"),
                "conv_id",
                *values,
                F.when(is_centroid, None).otherwise(F.coalesce("under", "top")).alias("top"),
                *[(F.col(s) + F.coalesce(f"_{v}", F.lit(0))).alias(s) for s, v in zip(sums, values, strict=True)],
            )
        )
    count = len(values)
    schema = "node string, " + ", ".join(f"{v} long" for v in values)
    small = state.where("top is not null").select("top", "node", "parent", "depth", *values, *sums)
    summed = small.repartition("top").sortWithinPartitions("top", F.col("depth").desc())
    done = state.where("top is null").select("node", *[F.col(s).alias(v) for s, v in zip(sums, values, strict=True)])
    return summed.mapInArrow(lambda b: _rolled_up(b, count), schema).unionByName(done)


def _rolled_up(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """Add every node's values to its parent's; rows come by component, the deepest first."""
    current, waiting, nothing = None, {}, (0,) * count
    for batch in batches:
        top, node, parent, _, *numbers = [c.to_pylist() for c in batch.columns]
        found = []
        for i, own in enumerate(zip(*numbers[:count], strict=True)):
            if top[i] != current:
                current, waiting = top[i], {}
            total = [a + b for a, b in zip(own, waiting.pop(node[i], nothing), strict=True)]
            waiting[parent[i]] = [a + b for a, b in zip(total, waiting.get(parent[i], nothing), strict=True)]
            found.append([a + numbers[count + k][i] for k, a in enumerate(total)])
        columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)] or [pa.array([], pa.int64())] * count
        names = ["node", *batch.schema.names[4 : 4 + count]]
        yield pa.record_batch([batch["node"], *columns], names)


def ended_conversations(paths: DataFrame) -> DataFrame:
    """The conversations that end at each ``node``; a node's rows come from one task, by ``conv_id``."""
    ended = paths.where("depth = length").select("node", "conv_id")
    return ended.repartition("node").sortWithinPartitions("node", "conv_id")
