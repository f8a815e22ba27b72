"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from ordermart.llm.repeated_text import remove_repeated_passages, sliding_min
from ordermart.llm.shingle_join import linked_members, near_duplicate_groups
from tests.llm.conftest import prose


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def shingles(text, width):
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (3, 50)])
def test_groups_equal_all_pairs(documents, corpus, width, percent):
    sets = {i: shingles(t, width) for i, t in corpus}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicate_groups(documents, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in sets.items()
    }


def test_near_copies_among_many_texts_of_one_template(spark):
    """Two near copies meet although each shares passages with other texts, all made up from templates."""
    rows, linked = [], set()
    for seed in (10, 12, 14, 16, 17):
        rng, template = random.Random(seed), prose(seed, 110).split()
        texts = [" ".join(template)]
        for edits in [2] + [10] * 200:
            places = set(rng.sample(range(5, 105), edits))
            texts.append(" ".join(f"{w}{rng.random()}" if k in places else w for k, w in enumerate(template)))
        sets = [shingles(t, 5) for t in texts]
        for a, b in itertools.combinations(range(len(sets)), 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                linked |= {len(rows) + a, len(rows) + b}
        rows += [(len(rows) + i, t) for i, t in enumerate(texts)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert len(linked) >= 10
    assert {r.doc_id for r in found.where("n_links > 0").collect()} == linked


def test_groups_of_an_empty_table_and_repeated_rows(documents):
    assert near_duplicate_groups(documents.limit(0)).count() == 0
    twice = documents.where("doc_id in (1, 40, 50)").union(documents.where("doc_id in (1, 40)"))
    assert sorted(tuple(r)[::2] for r in near_duplicate_groups(twice).collect()) == [
        (1, 1), (1, 1), (40, 40), (40, 40), (50, 50),
    ]


def test_links_are_counted_on_both_sides():
    sets = [np.arange(10, dtype=np.uint64), np.arange(9, dtype=np.uint64), np.arange(50, 60, dtype=np.uint64)]
    links, root = linked_members(sets, np.arange(3), np.arange(3), 90)
    assert links.tolist() == [1, 1, 0] and root.tolist() == [0, 0, 2]


@pytest.mark.parametrize("width", [20, 7])
def test_removed_words_equal_a_scan_of_all_windows(documents, corpus, width):
    seen, expected = set(), {}
    for i, text in sorted(corpus):
        w = words(text)
        gone = set()
        for k in range(len(w) - width + 1):
            window = tuple(w[k : k + width])
            if window in seen:
                gone.update(range(k, k + width))
            seen.add(window)
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert any(n for _, n, _ in expected.values())
    found = remove_repeated_passages(documents, width, with_text=False).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def test_different_texts_of_one_id_are_told_apart(spark):
    shared, own = prose(1, 60), prose(2, 30)
    rows = [(1, f"{own} {shared}"), (1, prose(3, 25)), (1, "short"), (1, None), (2, f"{prose(4, 90)} {shared}"), (3, own)]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, len(r.text.split())) for r in found) == [(1, 0), (1, 1), (1, 25), (1, 90), (2, 90), (3, 0)]
    # The same passage in two texts of one id is removed from one of them.
    twice = spark.createDataFrame([(1, f"{shared} a"), (1, f"b {shared}")], "doc_id long, text string")
    assert sorted(len(r.text.split()) for r in remove_repeated_passages(twice).collect()) == [1, 61]


def test_kept_text_is_returned(documents):
    rows = remove_repeated_passages(documents.where("doc_id in (40, 41, 50, 54)")).collect()
    assert {r.doc_id: len(r.text.split()) for r in rows} == {40: 200, 41: 0, 50: 0, 54: 2}


def test_sliding_min():
    values = np.random.default_rng(0).integers(0, 99, 60)
    assert sliding_min(values, 11).tolist() == [values[i : i + 11].min() for i in range(50)]
