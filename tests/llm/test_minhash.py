"""MinHash groups against all pairs, and components against union-find. All texts are made up for the tests."""

import itertools
import random

import pytest

from ordermart.llm.minhash_copies import minhash_groups, star_components
from tests.llm.conftest import prose
from tests.llm.test_copies import shingles


def all_pairs(rows, width, percent):
    sets = {i: shingles(t, width) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (3, 90)])
def test_groups_equal_all_pairs(documents, corpus, width, percent):
    found = minhash_groups(documents, width, percent).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == all_pairs(corpus, width, percent)


def test_chains_of_edits_and_texts_of_one_template(spark):
    """Each text changes words of the one before or of a template, so few are similar to a common leader."""
    rng, rows = random.Random(7), []
    for seed, edits, from_last in ((1, 6, True), (2, 9, False), (3, 14, False)):
        base = prose(seed, 120).split()
        for _ in range(60):
            text = list(base)
            for k in rng.sample(range(120), edits):
                text[k] = f"w{rng.random()}"
            rows.append((len(rows), " ".join(text)))
            base = text if from_last else base
    found = minhash_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    expected = all_pairs(rows, 2, 80)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert 3 < sum(kept for *_, kept in expected.values()) < 150


def test_repeated_and_missing_ids(documents, spark):
    assert minhash_groups(documents.limit(0)).count() == 0
    rows = [(1, "one two three"), (1, "other words here"), (2, "one two three"), (None, "one two three"), (None, "alone"), (3, None)]
    found = minhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, [tuple(r)[::2] + (r.kept,) for r in found])) == sorted(
        map(str, [(1, 1, True), (1, 1, True), (2, 1, False), (None, 1, False), (None, None, False), (3, 3, True)])
    )


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(i, i + 1) for i in range(500, 560)]
    edges += [(700, i) for i in range(701, 760)]
    root = {n: n for e in edges for n in e}
    for a, b in edges:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {n: new if r == old else r for n, r in root.items()}
    found = dict(map(tuple, star_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {n: r for n, r in root.items() if n != r}
