"""Language model, quality classifier and quality votes."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm.language_model import (
    Seating,
    Sizes,
    Sweep,
    fit_spelling,
    language_model_scores,
    letters,
    seat,
    seeds,
)
from ordermart.llm.quality_neighbours import score_quality
from ordermart.llm.quality_votes import RULES, quality_probability
from ordermart.llm.words import hash_words
from tests.llm.conftest import prose


def tokens(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()) + [b""]


def test_base_scores_equal_counts_and_the_model_is_finite(documents, corpus):
    count = Counter(w for i, t in corpus if i % 4 for w in tokens(t))
    n, kinds = sum(count.values()), len(count)
    for row in language_model_scores(documents, F.col("doc_id") % 4 == 0).collect():
        own = tokens(dict(corpus)[row.doc_id])
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (kinds + 1))) for w in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id % 4 == 0, len(own), n)
        assert row.n_known == sum(count[w] > 0 for w in own)
        assert row.base_score == pytest.approx(base)
        assert -math.inf < row.score < 0


def test_scores_without_training_rows_or_documents(documents):
    rows = language_model_scores(documents.where("doc_id < 4"), F.lit(True)).collect()
    assert [r.train_tokens for r in rows] == [0, 0, 0] and all(r.score < 0 for r in rows)
    assert language_model_scores(documents.limit(0), F.lit(False)).count() == 0


def test_held_out_text_is_likelier_than_under_plain_counts(spark):
    rows = [(i, prose(i % 60 + 1000, 150)) for i in range(60)] + [(i, prose(i, 150)) for i in range(60, 90)]
    scores = language_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 60)
    held = scores.where("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert held["model"] > held["base"]


def test_a_known_order_of_words_is_likelier_than_another(spark):
    """Sentences made up for the test, in which each word has its own follower."""
    chain = [f"word{i}" for i in range(40)]
    rows = [(i, " ".join(chain[i % 30 : i % 30 + 10])) for i in range(60)]
    rows += [(100, " ".join(chain[5:15])), (101, " ".join(chain[5:15][::-1]))]
    scores = language_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100)
    known, turned = scores.where("held_out").orderBy("doc_id").collect()
    assert known.base_score == pytest.approx(turned.base_score)
    assert known.score > turned.score + 5


def test_chances_after_a_word_add_up_to_one():
    """Three words and every pair of them: what the words leave is the chance of all other words."""
    words = pa.array(["a", "b", "c"])
    pairs = np.array([[0, 0, 0, 1, 1, 1, 2, 2, 2], [0, 1, 2, 0, 1, 2, 0, 1, 2], [0, 9, 4, 1, 0, 7, 30, 2, 0]])
    followed = np.bincount(pairs[0], pairs[2])
    seating = Seating(words, hash_words(words), pairs, Sizes(53, 3, 0.5, 0.6))
    cells = np.unique(letters(words)[0])
    spelling = fit_spelling(cells, np.full(len(cells), 3), 0)
    for _ in range(2):
        seating.seat_words(np.stack([np.bincount(side, seating.pair_tables).astype(int) for side in pairs[:2]]))
        seating.learn(Sweep(spelling, seating.tables.sum(), seating.customers.sum()))
        found = np.bincount(pairs[0], seating.pair_probability(followed))
        new = (1.0 + 0.6 * seating.own) / (1.0 + followed) * (1 - seating.chance.sum())
        assert np.allclose(found + new, 1)
        seating.seat_pairs()
        assert (seating.pair_tables <= pairs[2]).all()


def test_tables_never_exceed_customers():
    n = np.array([1, 2, 5, 100, 100_000])
    tables = seat(n, np.full(5, 3.0), np.full(5, 0.1), 0.5, np.arange(5, dtype=np.uint64))
    assert (tables >= 1).all() and (tables <= n).all() and tables[-1] > tables[0]


def test_mean_number_of_tables_follows_the_seating_rule():
    """Ten customers of one dish: compare with the exact distribution, built customer by customer."""
    opening, dish, discount = 2.0, 0.3, 0.6
    chance = {1: 1.0}
    for seated in range(1, 10):
        after = Counter()
        for tables, p in chance.items():
            new = opening + discount * dish * tables
            new /= new + seated - discount * tables
            after[tables + 1] += p * new
            after[tables] += p * (1 - new)
        chance = after
    many = 40_000
    keys = seeds(np.arange(many, dtype=np.uint64), 0)
    drawn = seat(np.full(many, 10), np.full(many, opening), np.full(many, dish), discount, keys)
    assert drawn.mean() == pytest.approx(sum(t * p for t, p in chance.items()), abs=0.03)


def test_scores_do_not_depend_on_partitions(documents):
    def scores(parts):
        rows = language_model_scores(documents.repartition(parts), F.col("doc_id") % 4 == 0).collect()
        return {r.doc_id: r.score for r in rows}

    assert scores(1) == pytest.approx(scores(6), rel=1e-9)


def test_spelling_probabilities_add_up_to_one():
    cells = np.unique(np.random.default_rng(0).integers(0, 32**3 * 257, 500))
    table = np.exp(fit_spelling(cells, np.arange(1, len(cells) + 1), 0).log_table().astype(float))
    assert np.allclose(table.sum(1), 1, atol=1e-4)


@pytest.fixture(scope="module")
def mixed(spark):
    """Prose, and poor texts made up in four styles."""
    rows = []
    for i in range(320):
        words = prose(i, 120).split()
        poor = {
            0: " ".join(w + "***" for w in words),
            1: "!! ".join(w.upper() for w in words),
            2: " | ".join(words),
            3: " ".join([words[0]] * 60 + [words[5]] * 60),
        }
        good = ". ".join(" ".join(words[k : k + 9]).capitalize() for k in range(0, 120, 9))
        rows.append((i, poor[i // 5 % 4] if i % 5 == 0 else good, int(i % 5 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_neighbours_recognise_held_out_quality(mixed):
    learned = mixed.where("doc_id < 200").select("doc_id", "quality")
    held = score_quality(mixed, learned).where("doc_id >= 200").toPandas()
    assert ((held["quality_score"] >= 0.7) == (held["quality"] == 1)).mean() > 0.97


def test_neighbours_on_odd_rows(documents, mixed):
    scored = score_quality(documents.withColumn("quality_score", F.lit("old")), mixed.select("doc_id", "quality"))
    assert scored.columns == [*documents.columns, "quality_score"]
    assert scored.where("quality_score between 0 and 1").count() == documents.count()
    nothing = mixed.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert {r.quality_score for r in score_quality(documents, nothing).collect()} == {0.5}


def test_equal_texts_with_mixed_labels_score_the_same_in_any_order(spark):
    rows = [(i, prose(1, 60) if i < 40 else prose(i, 60), int(i % 4 > 0)) for i in range(60)]
    for parts in (1, 7):
        table = spark.createDataFrame(rows[::-1] if parts > 1 else rows, "doc_id long, text string, quality int")
        scored = score_quality(table.repartition(parts).drop("quality"), table).where("doc_id < 40")
        assert {round(r.quality_score, 5) for r in scored.collect()} == {0.75}


def test_votes_count_and_separate(mixed, documents, corpus):
    rated = quality_probability(mixed).join(mixed.select("doc_id", "quality"), "doc_id").toPandas()
    clear = rated[rated["n_repeat_words"] * 2 <= rated["n_words"]]
    assert ((clear["good_probability"] >= 0.5) == (clear["quality"] == 1)).mean() > 0.95
    for row in quality_probability(documents).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", dict(corpus)[row.doc_id] or "")
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        count = Counter(windows)
        inside = {j for k, x in enumerate(windows) if count[x] > 1 for j in (k, k + 1, k + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(inside))


def test_one_vote_against_a_text_is_outweighed(spark, mixed):
    """Prose with a phone number list, made up for the test, breaks the rule on letters alone."""
    listed = prose(500, 110).capitalize() + "." + " 5550100 5550101 5550102 5550103 5550104 5550105 5550106 5550107" * 2
    added = spark.createDataFrame([(1000, listed, 1)], mixed.schema)
    rated = quality_probability(mixed.union(added)).where("doc_id = 1000").first()
    against = [rule for rule in RULES if rated[rule] < 0]
    assert against == ["letters"] and rated.good_probability >= 0.5


def test_measures_equal_plain_counts(spark):
    texts = ["One one TWO  two two!\n#a# ** b\n#a# ** b\n\n\u00c9t\u00e9 12", "", None, "|", "a a a"]
    found = quality_probability(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip()]
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_symbol_runs == len(re.findall(r"[#*$%&|<>]+", text))
        assert row.n_letters == sum(c.isalpha() for c in text)
        assert row.n_capitals == sum(c.isupper() for c in text)
        assert row.n_doubled_words == sum(a == b for a, b in zip(words, words[1:], strict=False))
        assert row.n_dup_lines == len(lines) - len(set(lines))
