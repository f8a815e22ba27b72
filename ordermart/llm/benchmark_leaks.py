"""Benchmark questions that leaked into documents, also with other numbers and names.

Texts are reduced to templates: numbers, names and units become typed placeholders, case
and punctuation go. Windows of five template words are matched by hash with those of the
benchmark. An item counts as leaked when most of its windows occur in a document and its
slots are filled consistently: one value of the item always stands for the same value of
the document.

Items without a telling window, such as short ones and plain sums, are matched on their
words as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.expressions import bound, words_of
from ordermart.session import materialize
from ordermart.sources.raw import source_path

WINDOW = 5  # words
SIMILARITY = 0.8  # share of an item's windows that a document must hold
LITERAL = 3  # words of a window that are no placeholders
TEMPLATE = 0  # stands for template windows among window sizes
SHORTEST = 3  # words of an item; fewer occur in texts that never saw the benchmark
SLACK = 1.25  # differing slot values for each distinct one
# Benchmark windows up to this number (some 50 MB) are sent to every task.
BROADCAST_WINDOWS = 1_000_000

NUMBER, NAME, UNIT = "0", "1", "2"
UNITS = (
    "mm|cm|m|km|inch|inches|feet|foot|yards|mile|miles|mg|g|kg|lb|lbs|pounds|ounces|ml|l|liters|litres|gallons|"
    "second|seconds|minute|minutes|hour|hours|day|days|week|weeks|month|months|year|years|"
    "percent|cent|cents|dollar|dollars|euro|euros|usd|eur|degrees|mph"
)


PUNCTUATION = r"(?<=[\p{L}0-9])[^\p{L}0-9\s]+|[^\p{L}0-9\s]+(?=[\p{L}0-9])"


def template(text: Column) -> Column:
    """The text with placeholders, in lower case and without punctuation at words, word for word.

    Any word with a capital counts as a name, as the first word of a sentence may be one.
    """
    steps = (
        (r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER),
        (r"\p{Lu}(?<![\p{L}0-9'-].)[\p{L}'-]*", NAME),
        (PUNCTUATION, ""),
    )
    for pattern, mark in steps:
        text = F.regexp_replace(text, pattern, mark)
    return F.regexp_replace(F.lower(text), rf"(?<=0\s)(?:{UNITS})(?!\S)", UNIT)


def plain_words(text: Column) -> Column:
    """The words in lower case and without punctuation."""
    return words_of(F.lower(F.regexp_replace(text, PUNCTUATION, "")))


def windows(texts: DataFrame, key: str, sizes: Sequence[int] = (TEMPLATE,)) -> DataFrame:
    """``key``, ``words``, ``marks`` (template words), ``at`` and ``window`` (a hash) for each window.

    ``TEMPLATE`` stands for windows of five template words, any other size for so many
    plain words. A text with fewer words has no such window.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def hashes(words: Column, size: int) -> Column:
        length = size or WINDOW

        def all_places(words: Column) -> Column:
            places = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
            window = F.transform(
                places,
                lambda i: F.struct(i.alias("at"), F.xxhash64(F.lit(size), F.slice(words, i + 1, length)).alias("window")),
            )
            return F.coalesce(window, F.array().cast("array<struct<at:int,window:bigint>>"))

        return bound(words, all_places)

    marks = words_of(template(text))
    found = [hashes(plain_words(text) if size else marks, size) for size in sizes]
    return texts.select(key, words_of(text).alias("words"), marks.alias("marks"), F.inline(F.concat(*found)))


def benchmark_windows(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """The telling windows of all items with their number per item, and the sizes of plain windows among them.

    A template window tells enough with ``LITERAL`` words that are no placeholders. Items
    without any have windows of plain words, as long as the item but at most ``WINDOW``.
    """
    literal = F.size(F.filter(F.slice("marks", F.col("at") + 1, WINDOW), lambda w: ~w.isin(NUMBER, NAME, UNIT)))

    def rows(found: DataFrame) -> DataFrame:
        words = F.slice("words", F.col("at") + 1, WINDOW).alias("item_words")
        return found.select("item_id", F.col("at").alias("item_at"), "window", words).distinct()

    found = materialize(rows(windows(benchmark, "item_id").where(literal >= LITERAL)))
    size = F.least(F.size(plain_words(F.coalesce("text", F.lit("")))), F.lit(WINDOW))
    others = materialize(
        benchmark.select("item_id", "text", size.alias("size"))
        .where(F.col("size") >= SHORTEST)
        .join(found.select("item_id").distinct(), "item_id", "left_anti")
    )
    sizes = sorted(row["size"] for row in others.select("size").distinct().collect())  # at most three
    for n in sizes:
        found = found.union(rows(windows(others.where(F.col("size") == n), "item_id", [n])))
    totals = found.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    return found.join(totals, "item_id"), sizes


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items they contain.

    Returns ``doc_id``, ``item_id``, ``shared_windows``, ``item_windows`` and ``replaced``,
    whether any number, name or unit differs. Items of fewer than ``SHORTEST`` words and
    null or blank texts match nothing; documents without ``doc_id`` can't be reported and are left out.
    """
    items, plain_sizes = benchmark_windows(benchmark)
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)

    def bare(word: Column) -> Column:
        return F.regexp_replace(F.lower(word), PUNCTUATION, "")

    ours = F.slice("words", F.col("at") + 1, WINDOW)
    slots = F.filter(
        F.zip_with("item_words", ours, lambda a, b: F.struct(bare(a).alias("item"), bare(b).alias("doc"))),
        lambda pair: pair["item"] != pair["doc"],
    )
    found = (
        windows(documents.where("doc_id is not null"), "doc_id", [TEMPLATE, *plain_sizes])
        .join(items, "window")
        .select("doc_id", "item_id", "item_at", "item_windows", (F.col("at") - F.col("item_at")).alias("shift"), slots.alias("slots"))
    )
    placed = found.groupBy("doc_id", "item_id", "shift").agg(
        F.collect_set("item_at").alias("places"),
        F.first("item_windows").alias("item_windows"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )
    values = F.size(F.array_distinct(F.transform("slots", lambda s: s["item"])))
    return (
        placed.where(F.size("slots") <= SLACK * values)
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("shared_windows"),
            F.first("item_windows").alias("item_windows"),
            F.max(F.size("slots") > 0).alias("replaced"),
        )
        .where(F.col("shared_windows") >= SIMILARITY * F.col("item_windows"))
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that contain no benchmark item; rows without ``doc_id`` stay."""
    return documents.join(find_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *documents.columns
    )


def benchmark_leaks_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    documents = spark.read.parquet(source_path(sf_dir, "documents"))
    return find_leaks(documents, spark.read.parquet(source_path(sf_dir, "benchmark")))
