"""The tree of conversation beginnings against one built in Python. All turns are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ordermart.llm.prefix_tree import conversation_paths, ended_conversations, prefix_tree


def chats():
    rng = random.Random(2)
    made = {c: [(rng.choice("ua"), rng.choice(["", "é", "two"])) for _ in range(rng.randint(1, 6))] for c in range(120)}
    made |= {c: [("u", "same")] * 40 for c in range(200, 230)}
    made[300] = [("u", "same")] * 90 + [("a", None)]
    made[301] = [(None, "x")]
    return made


def expected(made, empty):
    members = {(): sorted([*made, *empty])}
    for conv, turns in made.items():
        plain = [(r or "", t or "") for r, t in turns]
        for d in range(1, len(plain) + 1):
            members.setdefault(tuple(plain[:d]), []).append(conv)
    rows = {n: [0, 0, 0] for n in members}
    for node in sorted(members, key=len, reverse=True):
        row = rows[node]
        row[1] += row[0] == 0
        row[2] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            above = rows[node[:-1]]
            above[0] += 1
            above[1] += row[1]
            above[2] += row[2]
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), *row) for n, row in rows.items())


@pytest.mark.parametrize("task_nodes", [1, 20, 10_000])
def test_totals_equal_those_of_a_tree_built_in_python(spark, task_nodes):
    made = chats()
    rows = [(c, i, *turn, "x") for c, turns in made.items() for i, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    paths = conversation_paths(turns.repartition(7), spark.createDataFrame([(5,), (700,)], "conv_id long"))
    tree = prefix_tree(paths, task_nodes).fillna(-1, "parent_conv_id")
    assert sorted(tuple(r)[1:] for r in tree.collect()) == expected(made, [700])
    ends = ended_conversations(paths).groupBy("node").agg(F.collect_list("conv_id").alias("ids")).collect()
    assert sorted(c for r in ends for c in r.ids) == sorted([*made, 700])
    assert list(range(200, 230)) in [sorted(r.ids) for r in ends]


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree(conversation_paths(turns)).count() == 0
