"""Personal data in text: validated formats, and disguised or local ones that a model picks.

Emails, IP addresses, payment cards and international phone numbers are recognised by
format and check digits. Beyond those, generous generators propose every other run of
digits and every string that could be a spelled-out address, overlapping or not.
Gradient-boosted trees judge each proposal by its format and the words before it: ten
digits after "call me on" are personal, the same digits after "part number" are not.

The trees learn from labelled sentences (``examples``), half of which are kept back to
calibrate the threshold. So the model is the same for any corpus, however small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.expressions import bound, total
from ordermart.llm.spans import SPAN, apart_from, count_kind, find_spans, render, replace_spans
from ordermart.session import materialize
from ordermart.sources.raw import source_path

KINDS = ("email", "ip", "card", "phone", "other")
MARKS = ("[EMAIL]", "[IP]", "[CARD]", "[PHONE]", "[PERSONAL]")
# A match starts where its first run of characters does, so long runs are read only once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}(?![ -]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Generators of further candidates: spelled-out addresses, and digits in groups.
AT = r"(?: ?@ ?| ?[\[(] ?at ?[\])] ?| at )"
DOT = r"(?:\.| \. | ?[\[(] ?dot ?[\])] ?| dot )"
ADDRESS = rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{{1,64}}{AT}[a-z0-9-]{{1,63}}(?:{DOT}[a-z0-9-]{{2,24}}){{1,4}}"
DIGITS = r"(?<![0-9A-Za-z])[0-9(][0-9 ().-]{7,30}[0-9](?![0-9A-Za-z])"
OTHER = 4  # kind of all spans that the model adds

# Words before a candidate that speak for a person's number, and for that of a thing.
REACHING = (
    r"\b(?:phones?|mobile|cell|call|tel|telephone|fax|whatsapp|sms|text|reach|contact|ring|dial|telefon|handy|"
    r"anrufen|t[ée]l[ée]phone|portable|appel\w*|tel[ée]fono|m[óo]vil|ll[áa]m\w*)\b"
)
COUNTING = (
    r"\b(?:parts?|orders?|invoice|items?|model|serial|version|isbn|pages?|ticket|case|ref|reference|sku|article|"
    r"batch|lot|patent|code|account|id|total|rechnung|bestellung|artikel|commande|facture|pedido|factura)\b"
)
FEATURES = (
    "length", "digits", "groups", "first", "last", "longest", "dots", "hyphens", "brackets", "at_mark", "dot_word",
    "reaching", "counting",
)
PRECISION = 0.99  # of the calibrated threshold

# Labelled sentences are made from these, with invented numbers and addresses. Contexts at even
# places are learned from, those at odd places calibrate; each half needs one that speaks for both.
REACHING_PEOPLE = (
    "call my phone", "tel:", "my mobile is", "fax", "reach me at", "text me on", "Telefon:", "mon téléphone :",
    "mi teléfono es", "contact Ann,", "ring her on", "WhatsApp",
)
NAMING_THINGS = (
    "part number", "order", "invoice no.", "serial", "ISBN", "call about order", "version", "", "they counted",
    "see page", "phone model", "ticket", "the year", "item",
)
LOCAL_NUMBERS = (
    "555-010-1234", "(555) 010-1234", "555 010 1234", "555.010.1234", "0171 5550101", "07700 900123",
    "01 99 00 12 34", "5550101234",
)
OTHER_NUMBERS = ("2018-01-10", "10.01.2018 10", "9807915762804490", "978-3-16-148410-0", "3.14159265", "100 000 000 000 000")
ADDRESSES = (
    "ann at example dot com", "ann.lee (at) example (dot) org", "ann [at] mail [dot] example [dot] net",
    "ann @ example . com", "ann(at)example.com", "lee at mail dot example dot org",
)
PLACES = ("up at example.com", "look at noon.then", "sale at shop-1.example.org", "live at home.it was")


def is_address(span: Column) -> Column:
    """All four parts of an IP address are at most 255."""
    return F.forall(
        F.split(span["match"], r"\."),
        lambda p: bound(F.ltrim(p, F.lit("0")), lambda n: (F.length(n) < 3) | ((F.length(n) == 3) & (n <= "255"))),
    )


def passes_luhn(span: Column) -> Column:
    """The check digit of a card number is right."""
    digits = F.split(F.reverse(F.regexp_replace(span["match"], "[ -]", "")), "")

    def value(digit: Column, place: Column) -> Column:
        n = digit.cast("int") * (1 + place % 2)
        return F.when(n > 9, n - 9).otherwise(n)

    return total(F.transform(F.array_remove(digits, ""), value)) % 10 == 0


def has_phone_digits(span: Column) -> Column:
    return F.length(F.regexp_replace(span["match"], "[^0-9]+", "")).between(10, 15)


def known_spans(text: Column) -> Column:
    """Validated emails, IP addresses, cards and phone numbers."""
    digit = text.rlike("[0-9]")
    none = no_spans()
    return F.concat(
        F.when(F.contains(text, F.lit("@")), find_spans(text, EMAIL, 0)).otherwise(none),
        F.when(digit, F.filter(find_spans(text, IP, 1), is_address)).otherwise(none),
        F.when(digit, F.filter(find_spans(text, CARD, 2), passes_luhn)).otherwise(none),
        F.when(F.contains(text, F.lit("+")), F.filter(find_spans(text, PHONE, 3), has_phone_digits)).otherwise(none),
    )


def examples() -> list[tuple[str, float, int]]:
    """Sentences with one candidate each, whether it is personal, and the half they belong to."""
    rows = []
    for contexts, numbers in ((REACHING_PEOPLE, 1.0), (NAMING_THINGS, 0.0)):
        for i, context in enumerate(contexts):
            cases = [(n, numbers) for n in LOCAL_NUMBERS] + [(n, 0.0) for n in OTHER_NUMBERS]
            cases += [(a, 1.0) for a in ADDRESSES] + [(p, 0.0) for p in PLACES]
            rows += [(f"{context}: {value}", label, i % 2) for value, label in cases]
    return rows


def candidates(text: Column, known: Column) -> Column:
    """Proposed spans outside the ``known`` ones."""
    proposed = F.concat(
        F.when(text.rlike("(?i)@|at[ \\])]"), find_spans(text, ADDRESS, OTHER)).otherwise(no_spans()),
        F.when(text.rlike("[0-9]"), find_spans(text, DIGITS, OTHER)).otherwise(no_spans()),
    )
    return bound(proposed, lambda spans: apart_from(spans, known, OTHER))


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def with_features(spans: DataFrame) -> DataFrame:
    """Adds the ``FEATURES`` of each span to a table with its ``match`` and ``before``."""
    match, before = F.col("match"), F.lower("before")
    runs = F.transform(F.regexp_extract_all(match, F.lit("[0-9]+"), F.lit(0)), F.length)

    def count(characters: str) -> Column:
        return F.length(match) - F.length(F.regexp_replace(match, f"[{characters}]", ""))

    values = {
        "length": F.length(match),
        "digits": count("0-9"),
        "groups": F.size(runs),
        "first": F.coalesce(F.get(runs, F.lit(0)), F.lit(0)),
        "last": F.coalesce(F.get(runs, F.size(runs) - 1), F.lit(0)),
        "longest": F.coalesce(F.array_max(runs), F.lit(0)),
        "dots": count("."),
        "hyphens": count("-"),
        "brackets": count("()"),
        "at_mark": match.rlike(r"(?i)@|[\[(] ?at ?[\])]"),
        "dot_word": match.rlike(r"(?i)[ \[(]dot[ \])]"),
        "reaching": before.rlike(REACHING),
        "counting": before.rlike(COUNTING),
    }
    return spans.withColumns({name: values[name].cast("double") for name in FEATURES})


def fit_judge(spark: SparkSession) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps those spans of a table that are personal data."""
    text = F.col("text")
    table = spark.createDataFrame(examples(), "text string, label double, half int").coalesce(1)
    spans = with_features(table.select("label", "half", F.inline(candidates(text, no_spans())))).cache()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=20, maxDepth=4, maxBins=32, seed=1)
    model = trees.fit(assembler.transform(spans.where("half = 0")))

    def rate(table: DataFrame) -> DataFrame:
        scored = model.transform(assembler.transform(table))
        return scored.withColumn("rating", F.round(vector_to_array("probability")[1], 2))

    # At most 101 distinct ratings: find the lowest from which on precision holds.
    steps = rate(spans.where("half = 1")).groupBy("rating").agg(F.sum("label").alias("good"), F.count("*").alias("all"))
    threshold, good, everything = 1.0, 0.0, 0
    for row in steps.orderBy(F.desc("rating")).collect():
        good, everything = good + row["good"], everything + row["all"]
        if good >= PRECISION * everything:
            threshold = row["rating"]
    spans.unpersist()
    return lambda table: rate(with_features(table)).where(F.col("rating") >= max(threshold, 0.5))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data: ``doc_id``, ``text_id``, ``known`` and ``others``.

    ``known`` holds validated spans, which may overlap between kinds; ``others`` those
    that the model adds. ``text_id`` is a hash of the text, null for a null text, which
    has no spans. Equal texts get equal spans, and repeated rows stay repeated.
    """
    text = F.col("text")
    found = bound(known_spans(text), lambda k: F.struct(k.alias("known"), candidates(text, k).alias("proposed")))
    scanned = materialize(
        documents.select(
            "doc_id", F.when(text.isNotNull(), F.xxhash64("text")).alias("text_id"), found.alias("found")
        ).select("doc_id", "text_id", "found.*")
    )
    rows = scanned.select("text_id", F.inline("proposed")).dropDuplicates(["text_id", "start", "end"])
    added = fit_judge(documents.sparkSession)(rows)
    span = F.struct("start", "kind", "end", "match", "before")
    grouped = added.groupBy("text_id").agg(F.collect_list(span).alias("others"))
    return (
        scanned.select("doc_id", "text_id", F.coalesce("known", no_spans()).alias("known"))
        .join(grouped, "text_id", "left")
        .withColumn("others", F.coalesce("others", no_spans()))
    )


def redact(documents: DataFrame) -> DataFrame:
    """The same table with personal data in ``text`` replaced by marks such as ``[EMAIL]``."""
    spans = (
        find_personal_data(documents)
        .where("size(known) + size(others) > 0")
        .dropDuplicates(["text_id"])
        .select("text_id", F.concat("known", "others").alias("spans"))
    )
    # The rows travel as one struct, so their columns can have any name.
    rows = documents.select(F.xxhash64("text").alias("text_id"), F.struct("*").alias("row"))
    text = F.col("row.text")
    clean = F.when(F.col("spans").isNull(), text).otherwise(replace_spans(text, F.col("spans"), MARKS))
    return rows.join(spans, "text_id", "left").select(
        *[clean.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns]
    )


def personal_spans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    documents = spark.read.parquet(source_path(sf_dir, "documents"))
    return find_personal_data(documents).select(
        "doc_id",
        *[count_kind(F.col("known"), k).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(render(F.col("known"), KINDS), 256).alias("base_sha256"),
        render(F.concat("known", "others"), KINDS).alias("spans"),
    )
