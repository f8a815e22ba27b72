"""Least-cost repair of conversations by a parallel Viterbi search.

A sound conversation is a possible system turn and then pairs of a user and an assistant turn. Every
turn is kept, given another role or deleted, and turns without text may be inserted. The cheapest edits are a
shortest path over the turns, found backwards: for each turn, the cost from there to the end after
a system, user or assistant turn, or none.

Long conversations are cut into chunks that are searched side by side. A chunk does not know the cost
vector at its end, so it starts from each one that can occur. Vectors that have come to differ only by a
constant run on as one, mostly after a few turns. The chunks are then stitched from the end, which tells
each its true vector, and it is traced forwards along edits that keep the cost least.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.expressions import total
from ordermart.session import materialize

RELABEL, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# Turns searched as one chunk.
CHUNK_TURNS = 256
BLANKS = " \t\n\x0b\x0c\r"
# What a turn is: the place of its role's initial in this text (3: any other), and 4 times its fault.
INITIALS = "sua"
UNMARKED, BLANK, COPY = 1, 2, 3
# What came last: nothing, a system, a user or an assistant turn. For each, where a turn of each role leads.
FOLLOWS = ((1, 2, None, None), (None, 2, None, None), (None, None, 3, None), (None, 2, None, None))
FILLERS = {2: "user", 3: "assistant"}
# Cost and edits that finish a conversation from each of these.
CLOSING = ("", "II", "I", "")
ENDING = tuple(INSERT * len(edits) for edits in CLOSING)


def filler(state: int) -> int:
    """Where an inserted or relabelled turn leads: to an assistant turn after a user, else to a user turn."""
    return 3 if state == 2 else 2


def edits_of(state: int, turn: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order, with their cost to the end and the next state."""
    fault, role = divmod(turn, 4)
    yield "D", DELETE + after[state], state
    if fault < BLANK:
        extra, kept = UNFINISHED * fault, FOLLOWS[state][role]
        if kept is not None:
            yield "K", extra + after[kept], kept
        yield "R", extra + RELABEL + after[filler(state)], filler(state)


def vector_before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from before a turn, for each state, less their minimum."""
    costs = [min(cost for _, cost, _ in edits_of(s, turn, after)) for s in range(4)]
    for _ in range(2):
        costs = [min(costs[s], INSERT + costs[filler(s)]) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


def reachable_vectors() -> tuple[list[tuple[int, ...]], list[list[int]]]:
    """All cost vectors that occur, up to a constant, and for each the one before every kind of turn."""
    vectors, before = [ENDING], []
    for vector in vectors:
        before.append([])
        for turn in range(16):
            found = vector_before(turn, vector)
            if found not in vectors:
                vectors.append(found)
            before[-1].append(vectors.index(found))
    return vectors, before


VECTORS, BEFORE = reachable_vectors()


@cache
def cheapest_edits(state: int, turn: int, after: int) -> tuple[str, int, int]:
    """The alphabetically least of the cheapest edits up to a turn, their cost and the next state."""
    edits, spent, vector = "", 0, VECTORS[after]

    def least(state: int) -> int:
        return min(cost for _, cost, _ in edits_of(state, turn, vector))

    while True:
        following = filler(state)
        inserted = INSERT + min(least(following), INSERT + least(filler(following)))
        best = min(least(state), inserted)
        if inserted == best and DELETE + vector[state] > best:
            edits, spent, state = edits + "I", spent + INSERT, following
            continue
        letter, cost, reached = next(e for e in edits_of(state, turn, vector) if e[1] == best)
        return edits + letter, spent + cost - vector[reached], reached


def start_vectors(turns: bytes) -> bytes:
    """The vector before a chunk for each that may stand at its end."""
    ends = np.arange(len(VECTORS))
    distinct, which = ends.tolist(), ends
    for i in range(len(turns) - 1, -1, -1):
        moved = [BEFORE[v][turns[i]] for v in distinct]
        if len(set(moved)) < len(moved):
            kept = sorted(set(moved))
            which = np.array([kept.index(v) for v in moved])[which]
            moved = kept
        distinct = moved
    return bytes(np.array(distinct, np.uint8)[which])


def trace(turns: bytes, end: int, state: int) -> tuple[str, int, int]:
    """Edits of a chunk from a state at its start, with their cost and the state at its end."""
    after = bytearray(len(turns))
    for i in range(len(turns) - 1, -1, -1):
        after[i], end = end, BEFORE[end][turns[i]]
    edits, total = [], 0
    for turn, vector in zip(turns, after, strict=True):
        found, cost, state = cheapest_edits(state, turn, vector)
        edits.append(found)
        total += cost
    return "".join(edits), total, state


# ---------------------------------------------------------------- turns


def with_order(turns: DataFrame) -> DataFrame:
    """Turns with null roles and texts as one space, and hashes that order those of equal number and role."""
    plain = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")],
    )
    return plain.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", "role", F.lit(1))})


def turn_order() -> list[Column]:
    return [F.col("conv_id"), F.col("turn").asc_nulls_first(), *[F.col(c) for c in ("role", "h1", "h2")]]


def marked_turns(turns: DataFrame) -> DataFrame:
    """Distinct turns in short form, with their number of copies and whether the text is new in its conversation."""
    text = F.rtrim("text", F.lit(BLANKS))
    short = with_order(turns).select(
        "conv_id", "turn", "role", "h1", "h2", (text == "").alias("blank"), (~F.right(text, F.lit(1)).isin(*".!?")).alias("unmarked")
    )
    # Copies are counted before anything else, so a group of them is one row.
    counted = materialize(short.groupBy(*short.columns).agg(F.count("*").alias("copies")))
    repeated = (
        counted.groupBy("conv_id", "h1", "h2")
        .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("turns"))
        .where("turns > 1")
        .drop("turns")
    )
    same_turn = F.struct("turn").eqNullSafe(F.col("first"))
    joined = counted.join(repeated, ["conv_id", "h1", "h2"], "left")
    return joined.withColumn("new", F.col("first").isNull() | same_turn).drop("first")


def fault_counts(marked: DataFrame) -> DataFrame:
    """Missing turn numbers, and turns by their first fault."""
    new, filled = F.col("new").cast("int"), ~F.col("blank")
    per_turn = marked.groupBy("conv_id", "turn").agg(
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(filled, F.col("copies") - new).otherwise(0)).alias("duplicate"),
        F.sum(F.when(filled & F.col("unmarked"), new).otherwise(0)).alias("truncated"),
    )
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    return per_turn.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
    )


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Pack sorted turns, one byte for each, into chunks of one conversation."""
    for batch in batches:
        copies = batch["copies"].to_numpy()
        kind = batch["kind"].to_numpy().astype(np.uint8)
        conv = batch["conv_id"].dictionary_encode().indices.to_numpy()
        again = (kind % 4 + 4 * np.where(kind // 4 == BLANK, BLANK, COPY)).astype(np.uint8)
        edges = [0, *(np.flatnonzero(np.diff(conv)) + 1).tolist(), len(conv)]
        rows, at, packed = [], [], []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            run = np.repeat(again[start:end], copies[start:end])
            run[np.cumsum(copies[start:end]) - copies[start:end]] = kind[start:end]
            for i in range(0, len(run), length):
                rows.append(start)
                at.append(i)
                packed.append(run[i : i + length].tobytes())
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(pa.array(rows, pa.int64())),
                "place": batch["place"].take(pa.array(rows, pa.int64())),
                "part": pa.array(at, pa.int64()),
                "turns": pa.array(packed, pa.binary()),
            }
        )


def illegal_pairs(turns: bytes) -> int:
    """Neighbours that may not follow each other: anything but system-user, user-assistant and assistant-user."""
    roles = np.frombuffer(turns, np.uint8) % 4
    pair = roles[:-1] * 4 + roles[1:]
    return int((~np.isin(pair, (1, 6, 9))).sum())


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a role counts by its first letter. Turns are
    taken by number, null first, and those of one number by role and a hash of role and text. A null role or text
    is one space. Keeping a turn is free, another role (user or assistant) costs 3, an inserted turn 3 and
    a deleted one 4; a turn kept or relabelled that does not end in '.', '!' or '?' costs 3 more. Blank turns and
    those whose role and text came before are always deleted.

    Returns for each conversation ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated`` (turns
    by first fault), ``illegal`` (neighbours of wrong roles), ``cost`` and ``audit``: the edits' initials (Delete,
    Insert, Keep, Rerole) in order, the alphabetically least of the cheapest.
    """

    def responses(chunks: pd.Series) -> pd.Series:
        return chunks.map(start_vectors)

    def ends(starts: pd.Series) -> pd.Series:
        """The true vector at the end of each chunk, from the last one back."""

        def stitched(chunks):
            found = [0]
            for chunk in chunks[::-1]:
                found.append(chunk[found[-1]])
            return found[-2::-1]

        return starts.map(stitched)

    def traces(chunks: pd.Series, end: pd.Series, first: pd.Series) -> pd.DataFrame:
        """Edits of each chunk from every state that may come before it; nothing comes before the first."""
        rows = []
        for chunk, vector, opens in zip(chunks, end, first, strict=True):
            edits, costs, reached = zip(*[trace(chunk, vector, state) for state in range(1 if opens else 4)], strict=True)
            rows.append((list(edits), list(costs), bytes(reached), chunk[:1] + chunk[-1:], illegal_pairs(chunk)))
        return pd.DataFrame(rows, columns=["edits", "costs", "states", "ends", "illegal"])

    def states(exits: pd.Series) -> pd.Series:
        """The state before each chunk, and after the last one."""

        def walked(chunks):
            found = [0]
            for chunk in chunks:
                found.append(chunk[found[-1]])
            return found

        return exits.map(walked)

    def between(edges: pd.Series) -> pd.Series:
        """Illegal pairs of the last turn of a chunk and the first of the next."""
        return edges.map(lambda chunks: sum(illegal_pairs(a[1:] + b[:1]) for a, b in zip(chunks[:-1], chunks[1:], strict=True)))

    marked = materialize(marked_turns(turns))
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    fault = F.when(F.col("blank"), BLANK).when(~F.col("new"), COPY).when(F.col("unmarked"), UNMARKED).otherwise(0)
    role = F.when((F.length("role") == 0) | (initial == 0), 3).otherwise(initial - 1)
    ordered = (
        marked.repartitionByRange(*turn_order())
        .sortWithinPartitions(*turn_order())
        .select("conv_id", "copies", (role + 4 * fault).alias("kind"), F.monotonically_increasing_id().alias("place"))
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    chunks = materialize(
        ordered.mapInArrow(lambda b: _chunks(b, chunk_turns), f"conv_id {id_type}, place long, part long, turns binary")
    )
    key = F.struct("place", "part").alias("key")
    started = chunks.select("conv_id", key, F.pandas_udf(responses, "binary")("turns").alias("start"))
    per_chat = started.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("key", "start"))).alias("chunks"))
    ended = per_chat.withColumn("ends", F.pandas_udf(ends, "array<int>")("chunks.start")).select(
        F.posexplode(F.arrays_zip(F.col("chunks.key").alias("key"), F.col("ends").alias("end"))).alias("number", "chunk")
    )
    traced = chunks.join(ended.select("chunk.key.*", "chunk.end", "number"), ["place", "part"]).select(
        "conv_id",
        key,
        F.pandas_udf(traces, "edits array<string>, costs array<long>, states binary, ends binary, illegal long")(
            "turns", "end", F.col("number") == 0
        ).alias("trace"),
    )
    whole = (
        traced.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("key", "trace"))).alias("chunks"))
        .select("conv_id", F.col("chunks.trace").alias("chunks"))
        .withColumn("states", F.pandas_udf(states, "array<int>")("chunks.states"))
        .withColumn("between", F.pandas_udf(between, "long")("chunks.ends"))
    )

    def chosen(field: str) -> Column:
        """A field of every chunk's trace from the state that the chunks before lead to."""
        return F.transform("chunks", lambda chunk, i: F.get(chunk[field], F.get("states", i)))

    last = F.element_at("states", -1)
    repairs = whole.select(
        "conv_id",
        (total(F.col("chunks.illegal")) + F.col("between")).alias("illegal"),
        (total(chosen("costs")) + F.get(F.array(*map(F.lit, ENDING)), last)).alias("cost"),
        F.concat(F.array_join(chosen("edits"), ""), F.get(F.array(*map(F.lit, CLOSING)), last)).alias("audit"),
    )
    return fault_counts(marked).join(repairs, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )


# ---------------------------------------------------------------- repaired turns


EDITS, TURN, END = 0, 1, 2


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns, one turn at a time."""
    conv, edits, place, state = None, iter(()), 0, 0
    for batch in batches:
        rows = []
        for kind, owner, role, text in zip(*[batch[c].to_pylist() for c in ("kind", "conv_id", "role", "text")], strict=True):
            if kind == EDITS:
                conv, edits, place, state = owner, iter(text), 0, 0
                continue
            # Inserted turns up to this turn's own edit; only such are left at the end.
            for edit in edits:
                if edit == "K":
                    state = FOLLOWS[state][INITIALS.index(role[0])]
                elif edit != "D":
                    state = filler(state)
                if edit != "D":
                    rows.append((conv, place, role if edit == "K" else FILLERS[state], "" if edit == "I" else text))
                    place += 1
                if edit != "I":
                    break
        columns = list(zip(*rows, strict=True)) or [()] * 4
        types = (batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string())
        yield pa.record_batch(
            [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)],
            ["conv_id", "place", "role", "text"],
        )


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns that the edits of ``repair_conversations`` leave: ``conv_id``, ``place``, ``role``, ``text``.

    Places count from 0. All turns of a conversation come in order from one task, which reads them as a
    stream and holds no conversation whole. Every row belongs to a conversation of ``repairs``.
    """

    def marks(kind: int) -> DataFrame:
        nothing = {"turn": F.lit(None).cast("long"), "role": F.lit(""), "h1": F.lit(0), "h2": F.lit(0)}
        return repairs.select("conv_id", F.lit(kind).alias("kind"), F.col("audit").alias("text")).withColumns(nothing)

    rows = with_order(turns).withColumn("kind", F.lit(TURN)).unionByName(marks(EDITS)).unionByName(marks(END))
    order = turn_order()
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions(order[0], "kind", *order[1:])
        .mapInArrow(_repaired, f"conv_id {id_type}, place long, role string, text string")
    )
