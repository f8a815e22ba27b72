"""Secrets, personal data, URLs, benchmark leaks and piece encoding on rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import piece_encoding
from ordermart.llm.benchmark_leaks import find_leaks, without_leaks
from ordermart.llm.personal_data import KINDS, find_personal_data, redact
from ordermart.llm.piece_encoding import decode, encode, encode_texts, load_pieces, public_model
from ordermart.llm.secret_scan import highest_entropy, scan_secrets
from ordermart.llm.spans import SPAN, apart_from, render
from ordermart.llm.url_templates import filter_urls
from tests.llm.conftest import prose

# Credentials and personal data below are invented.
SECRETS = [
    ('é password="correct-horse1" x', "assign"),
    ("secret: token = abcdefghijkl", ""),
    ("AKIAABCDEFGHIJKLMN and AKIASHORT", "access"),
    ("0123456789abcdef0 abcdefabc", "hex"),
    ("key x8Kq2LmZ0pRt7VbN4sWc9Yd1 end", "entropy"),
    ("a-very-long-hyphenated-expression-2020 internationalisation_of_everything", ""),
    (None, ""),
    ("", ""),
]


def test_secrets(spark):
    rows = [(i, t) for i, (t, _) in enumerate(SECRETS)]
    kinds = ("assign", "access", "hex", "entropy")
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).select(
        "doc_id", render(F.concat("known", "random"), kinds).alias("spans")
    )
    for row in found.collect():
        assert re.sub(r":\d+:\d+", "", row.spans) == SECRETS[row.doc_id][1], SECRETS[row.doc_id]
    assert found.where("doc_id = 0").first().spans == "assign:2:26"


PERSONAL = [
    ("a@b.c_d@e.f x@y", "email:0:5,email:5:11"),
    ("1.2.3.4.5.6.7.8 256.1.1.1 0255.1.1.1", "ip:0:7,ip:8:15,ip:26:36"),
    ("é 4111 1111-1111 1111, 4111111111111112", "card:2:21"),
    ("+1 (234) 555-0100 and +12 34", "phone:0:17"),
    ("please call my phone 555-010-1234 today", "other:21:33"),
    ("Write to x at y dot com. Thanks", "other:9:23"),
    ("replace part 555-010-1234 at noon. Then call", ""),
    ("my cell 555 010 9999, a@b.cd, then 01.02.2020 11", "other:8:20,email:22:28"),
    ("9" * 3000 + " 1" * 3000, ""),
    ("a" * 50_000, ""),
    (None, ""),
    ("", ""),
]


def test_personal_data(spark):
    rows = [(i, t) for i, (t, _) in enumerate(PERSONAL)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_personal_data(table).select("doc_id", render(F.concat("known", "others"), KINDS).alias("spans"))
    assert sorted((r.doc_id, r.spans) for r in found.collect()) == sorted(
        (i, s) for i, (_, s) in enumerate(PERSONAL) for _ in range(2)
    )
    odd = table.where("doc_id in (2, 3, 5) or text is null").withColumns({"spans": F.lit(1), "text_id": F.lit(2)})
    clean = redact(odd)
    assert clean.columns == odd.columns
    assert {r.doc_id: r.text for r in clean.collect()} == {
        2: "é [CARD], 4111111111111112",
        3: "[PHONE] and +12 34",
        5: "Write to [PERSONAL]. Thanks",
        len(PERSONAL) - 2: None,
    }


def test_spans_apart_equal_all_comparisons(spark):
    rng = random.Random(5)
    rows = []
    for i in range(200):
        spans = [(a, rng.choice([0, 1, 3]), a + rng.randint(1, 9)) for a in rng.sample(range(60), rng.randint(0, 9))]
        rows.append((i, [(*s, "", "") for s in spans if s[1] < 3], [(*s, "", "") for s in spans if s[1] == 3]))
    table = spark.createDataFrame(rows, f"id int, known array<{SPAN}>, spans array<{SPAN}>")
    for row in table.select("*", apart_from(F.col("spans"), F.col("known"), 3).alias("free")).collect():
        free = [s for s in row.spans if not any(k.start < s.end and s.start < k.end for k in row.known)]
        assert sorted(row.free) == sorted(free)


def test_entropy_equals_counting_each_window(spark):
    rng = random.Random(6)
    strings = ["".join(rng.choices("abcXYZ0189+/_=-", k=rng.randint(1, 70))) for _ in range(100)]
    found = spark.createDataFrame([(s,) for s in strings], "s string").select("s", highest_entropy(F.col("s")).alias("bits"))
    for row in found.collect():
        windows = [Counter(row.s[k : k + 20]).values() for k in range(len(row.s) - 19)]
        bits = [-sum(n / 20 * math.log2(n / 20) for n in counts) for counts in windows]
        assert row.bits == pytest.approx(max(bits, default=0))


def test_urls_follow_the_longest_rule_else_their_template(spark):
    rows = [(i, f"https://poor.example.org/ads/{i}") for i in range(40)]
    rows += [(100 + i, f"http://Good.example.org/news/{i}.html?x#y") for i in range(40)]
    rows += [(200, "http://www.example.com/en/1"), (201, "http://a.example.com/en/1"), (202, None), (203, "x/y"), (204, "http://a.com")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = pages.where("page_id < 200 and page_id % 2 = 0").select("page_id", (F.col("page_id") < 100).cast("int").alias("poor"))
    found = {r.page_id: r for r in filter_urls(pages, labels).collect()}
    assert len(found) == len(rows)
    assert {found[i].verdict for i in range(40)} == {"block"} and {found[100 + i].verdict for i in range(40)} == {"allow"}
    assert (found[101].host, found[101].path) == ("good.example.org", "/news/1.html")
    assert [(found[i].rule, found[i].verdict) for i in range(200, 205)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert filter_urls(pages.limit(0), labels).count() == 0


def test_poor_pages_are_found_in_small_sections_and_deep_paths(spark):
    """One poor section among sixty good ones, and one poor folder below five shared ones, in made-up addresses."""
    names = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"][:60]
    rows = [(k * 100 + i, f"http://big.example.org/{name}/{i}") for k, name in enumerate(names) for i in range(33)]
    rows += [(10_000 + i, f"http://big.example.org/spam/{i}") for i in range(30)]
    rows += [(20_000 + i, f"http://deep.example.org/a/b/c/d/e/{'spam' if i % 4 == 0 else 'news'}/{i}") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    poor = F.col("url").contains("spam").cast("int").alias("poor")
    found = filter_urls(pages, pages.where("page_id % 8 < 5").select("page_id", poor))
    wrong = found.where((F.col("verdict") == "block") != F.col("path").contains("spam"))
    assert found.count() == len(rows) and wrong.count() == 0


QUESTION = "a train leaves the station with 40 passengers and travels 300 km in 3 hours how fast does the train go"


def test_leaks_are_found_with_other_numbers_too(spark):
    changed = QUESTION.replace("40", "75").replace("300", "120").replace("3 hours", "2 hours")
    texts = [prose(1, 80), f"{prose(2, 50)}. {QUESTION} {prose(3, 30)}", f"{prose(4, 20)}. {changed}", QUESTION[:50], None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (None, QUESTION)], "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION), (8, None), (9, prose(9, 40))], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.replaced) for r in find_leaks(docs, items).collect()) == [(1, 7, False), (2, 7, True)]
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {0, 3, 4, 5, None}


def test_leaks_of_short_items_and_with_names_at_sentence_starts(spark):
    """Made-up questions: one about people, one of four words, one sum and one word."""
    people = "Alice has 12 apples. Alice gives 5 apples to Bob. How many apples does Alice have now?"
    items = [(1, people), (2, "Name the largest planet"), (3, "345 + 212 = 557"), (4, "Yes")]
    renamed = people.replace("Alice", "Maria").replace("Bob", "Tom").replace("12", "30")
    mixed = people.replace("Alice gives", "Tom gives").replace("Alice have", "Eve have")
    texts = {
        10: f"{prose(1, 40)}. {renamed} {prose(2, 40)}",
        11: f"{prose(3, 40)} name the largest planet, {prose(4, 40)}",
        12: "so 345 + 212 = 557 holds",
        13: "but 346 + 212 = 558 too. Yes",
        14: "name the second largest planet",
        15: f"{prose(5, 9)}. {people}",
        16: mixed,
    }
    found = find_leaks(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    pairs = {(r.doc_id, r.item_id): r.replaced for r in found.collect()}
    assert pairs == {(10, 1): True, (11, 2): False, (12, 3): False, (15, 1): False}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no public tokenizers")
def test_pieces_equal_the_public_library_and_decode_exactly(documents, corpus):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=public_model())
    back = decode(encode(documents, public_model()), public_model(), into="decoded").collect()
    for row in back:
        text = dict(corpus)[row.doc_id]
        assert row.piece_ids == (None if text is None else model.encode(text))
        assert row.decoded == text


def test_pieces_of_long_words_equal_the_public_library():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=public_model())
    letters = "".join(random.Random(5).choices("etaoinshrdlu", k=3000))
    texts = [letters, "the" * 300 + " ends " + letters[:201], "\u4e2d\u6587\u5b57" * 200, "a" * 999, " " * 500, "=" * 400 + "\n"]
    assert encode_texts(pa.array(texts), load_pieces(public_model())).to_pylist() == model.encode(texts)


def test_pieces_across_words_are_refused(monkeypatch):
    monkeypatch.setattr(piece_encoding, "WORD", re.compile("[a-z]+"))
    with pytest.raises(ValueError, match="span several words"):
        load_pieces(public_model())
