"""Repaired conversations against a search of all edits. All turns are made up for the tests."""

import random
from functools import cache

import pytest

from ordermart.llm.conversation_repair import repair_conversations, repaired_turns

ALLOWED = {"": "su", "s": "u", "u": "a", "a": "u"}


def best_repair(turns):
    """Least (cost, audit, result) over all edits, straight from the rules."""
    seen, fault = set(), []
    for role, text in turns:
        blank = not text.strip(" \t\n\v\f\r")
        fault.append("delete" if blank or (role, text) in seen else "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "cut")
        seen.add((role, text))

    @cache
    def search(i, last, inserts):
        found = []
        fill = {"u": "user", "a": "assistant"}["a" if last == "u" else "u"]
        if inserts < 2:
            cost, audit, rest = search(i, fill[0], inserts + 1)
            found.append((cost + 3, "I" + audit, ((fill, ""), *rest)))
        if i == len(turns):
            return min([*found, (0, "", ())] if last in ("", "a") else found or [(99, "", ())])
        role, text = turns[i]
        cost, audit, rest = search(i + 1, last, 0)
        found.append((cost + 4, "D" + audit, rest))
        if fault[i] != "delete":
            more = 3 * (fault[i] == "cut")
            if role[:1] and role[0] in ALLOWED[last]:
                cost, audit, rest = search(i + 1, role[0], 0)
                found.append((cost + more, "K" + audit, ((role, text), *rest)))
            cost, audit, rest = search(i + 1, fill[0], 0)
            found.append((cost + 3 + more, "R" + audit, ((fill, text), *rest)))
        return min(found)

    return search(0, "", 0)


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "why", " \n", "", None, "Sure. ", "é?"]
    made = {}
    for conv in range(300):
        turns = [(rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}{rng.choice('.?x')}") for _ in range(rng.randint(1, 12))]
        made[conv] = turns
    made[900] = [("user", f"{i}.") for i in range(200)]
    made[901] = [("user", "Again.")] * 50
    return made


@pytest.mark.parametrize("chunk_turns", [1, 3, 256])
def test_repairs_equal_a_search_of_all_edits(spark, chats, chunk_turns):
    rows = [(c, i, *turn, "x", 1) for c, turns in chats.items() for i, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, kind string, audit int")
    repairs = repair_conversations(table.repartition(7), chunk_turns)
    found = {r.conv_id: r for r in repairs.collect()}
    kept = {}
    for r in repaired_turns(table, repairs).orderBy("conv_id", "place").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.keys() == chats.keys()
    for conv, turns in chats.items():
        turns = tuple((" " if r is None else r, " " if t is None else t) for r, t in turns)
        cost, audit, result = best_repair(turns)
        row = found[conv]
        assert (row.cost, row.audit, kept.get(conv, [])) == (cost, audit, list(result)), turns
        pairs = [(a[0][:1] + b[0][:1]) for a, b in zip(turns, turns[1:], strict=False)]
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_faults_and_gaps(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "user", ""), (1, 5, "assistant", "so"), (2, None, "user", "a.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: tuple(r)[1:5] for r in repair_conversations(table).collect()}
    assert found == {1: (2, 1, 1, 1), 2: (0, 0, 0, 0)}
    assert repair_conversations(table.limit(0)).count() == 0
