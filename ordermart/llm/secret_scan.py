"""Secrets in text: known formats, and strings too random to be words.

Known formats are assignments to names such as ``password``, cloud access keys and long
hexadecimal strings. Beyond those, every long run of key-like characters is read
through a sliding window. The window's Shannon entropy is kept up to date from the
counts of the character that enters and the one that leaves, and compared with a
limit for the string's character class. Strings of well-known harmless shapes are on
an allow-list and never reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.expressions import bound
from ordermart.llm.spans import apart_from, count_kind, find_spans, render
from ordermart.sources.raw import source_path

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (
    r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
SHORTEST_VALUE = 12  # characters of an assigned value

WINDOW = 20  # characters
# Character classes from narrow to wide, with the entropy in bits above which a window is random.
CLASSES = (("^[0-9a-fA-F-]+$", 3.0), ("^[A-Za-z0-9]+$", 3.7), ("", 3.9))
# Harmless strings: no digit or no letter, joined words, UUIDs, dates and times, file names.
ALLOWED = (
    r"^[^0-9]+$",
    r"^[^A-Za-z]+$",
    r"^[A-Za-z]+([-_/=+][A-Za-z]+)*([-_/=+]?[0-9]{1,4})?$",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[A-Za-z0-9_-]*$",
)


def highest_entropy(string: Column) -> Column:
    """Largest Shannon entropy, in bits, of any ``WINDOW`` consecutive characters; 0 for shorter strings.

    The string is of ASCII characters. Their counts are carried along as one letter each, ``A``
    for none, at the place that the character's code names.
    """

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def change(state: Column, char: Column, by: int) -> Column:
        """Counts and sum after one more or one less of a character."""

        def changed(n: Column) -> Column:
            counts = F.overlay(state["counts"], F.char(n + by + ord("A")), F.ascii(char), F.lit(1))
            return F.struct(counts.alias("counts"), (state["sum"] + weight(n + by) - weight(n)).alias("sum"))

        return bound(F.ascii(F.substring(state["counts"], F.ascii(char), F.lit(1))) - ord("A"), changed)

    def slide(chars: Column) -> Column:
        def step(state: Column, char: Column) -> Column:
            i = state["i"]
            left = F.when(i >= WINDOW, change(state["now"], F.get(chars, i - WINDOW), -1)).otherwise(state["now"])

            def updated(now: Column) -> Column:
                entropy = F.log2(F.lit(float(WINDOW))) - now["sum"] / WINDOW
                best = F.when(i >= WINDOW - 1, F.greatest(state["best"], entropy)).otherwise(state["best"])
                return F.struct((i + 1).alias("i"), now.alias("now"), best.alias("best"))

            return bound(bound(left, lambda now: change(now, char, 1)), updated)

        nothing = F.struct(F.lit("A" * 128).alias("counts"), F.lit(0.0).alias("sum"))
        zero = F.struct(F.lit(0).alias("i"), nothing.alias("now"), F.lit(0.0).alias("best"))
        return F.aggregate(chars, zero, step, lambda state: state["best"])

    return bound(F.split(string, ""), slide)


def looks_random(string: Column) -> Column:
    """No allowed shape, and a window above the entropy limit of the narrowest fitting class."""
    allowed = F.lit(False)
    for shape in ALLOWED:
        allowed = allowed | string.rlike(shape)
    limit = F.lit(CLASSES[-1][1])
    for shape, bits in reversed(CLASSES[:-1]):
        limit = F.when(string.rlike(shape), bits).otherwise(limit)
    return F.when(allowed, False).otherwise(highest_entropy(string) >= limit)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Spans of secrets in each text: ``doc_id``, ``known`` and ``random``.

    ``known`` holds the spans of known formats, which may overlap. ``random`` holds
    strings of high entropy that touch none of those. Null and empty texts have none.
    """
    text = F.col("text")
    assigned = F.filter(
        find_spans(text, ASSIGN, 0),
        lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= SHORTEST_VALUE,
    )
    known = F.concat(assigned, find_spans(text, ACCESS, 1), find_spans(text, HEX, 2))
    found = bound(
        known,
        lambda spans: F.struct(
            spans.alias("known"),
            F.filter(
                apart_from(find_spans(text, CANDIDATE, 3), spans, 3), lambda s: looks_random(s["match"])
            ).alias("random"),
        ),
    )
    return documents.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def secret_spans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    documents = spark.read.parquet(source_path(sf_dir, "documents"))
    return scan_secrets(documents).select(
        "doc_id",
        *[count_kind(F.col("known"), k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(render(F.col("known"), KINDS), 256).alias("base_sha256"),
        render(F.concat("known", "random"), KINDS).alias("spans"),
    )
