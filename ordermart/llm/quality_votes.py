"""Quality filtering by rules that vote, weighed by how far they can be trusted.

Each rule looks at one property of a text and votes good, poor or not at all.
Expectation-maximisation estimates, without any labels, how often each rule is right
about good and about poor documents; from these rates every document gets its
probability of being good. A rule that does not vote changes nothing.

No rule decides alone, as an all-must-pass filter would have it: each kind of damage
(symbols, shouting, repetition) is looked at in several ways, and no rule is trusted
beyond a limit. One vote against a text is outweighed by the others for it, while real
damage is seen by more than one rule.

The estimation only needs the number of documents with each combination of votes.
There are at most 3 to the number of rules of those, so its rounds cost the same
for any corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.expressions import BLANK, bound, total, words_of
from ordermart.session import materialize
from ordermart.sources.raw import source_path

ROUNDS = 12
WINDOW = 3  # words of a passage that counts as repeated

# Name, measure, and the bounds beyond which a rule votes: (poor below, good from, good up to, poor above).
RULES = {
    "word_length": ("word_chars / n_words", (2.5, 3.0, 12.0, 20.0)),
    "symbols": ("n_symbols / n_words", (-1.0, 0.0, 0.02, 0.2)),
    "symbol_runs": ("n_symbol_runs / n_words", (-1.0, 0.0, 0.02, 0.15)),
    "letters": ("n_letters / word_chars", (0.9, 0.93, 1.0, 1.0)),
    "capitals": ("n_capitals / word_chars", (-1.0, 0.0, 0.15, 0.4)),
    "small_letters": ("n_small / word_chars", (0.5, 0.7, 1.0, 1.0)),
    "exclamations": ("n_exclamations / n_words", (-1.0, 0.0, 0.1, 0.4)),
    "repeated_words": ("n_repeat_words / n_words", (-1.0, 0.0, 0.15, 0.4)),
    "doubled_words": ("n_doubled_words / n_words", (-1.0, 0.0, 0.05, 0.2)),
    "repeated_lines": ("n_dup_lines / n_lines", (-1.0, 0.0, 0.2, 0.5)),
}
VOTES = (-1, 1)
# No vote is taken to be rarer than this among documents of either kind, so none settles the matter.
DOUBT = 0.02


def matches(text: Column, characters: str) -> Column:
    """Number of characters of a set, such as ``A-Z``, in a text."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once in the same text."""
    count = F.size(words)

    def covered(places: Column) -> Column:
        # Each window adds the words up to the next one, but no more than its own.
        reach = F.zip_with(
            places,
            F.slice(places, 2, F.size(places)),
            lambda here, following: F.coalesce(F.least(following - here, F.lit(WINDOW)), F.lit(WINDOW)),
        )
        return total(reach)

    def repeats(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(sorted_: Column) -> Column:
            after = F.zip_with(
                sorted_,
                F.slice(sorted_, 2, F.size(sorted_)),
                lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
            )
            return F.array_sort(F.array_distinct(F.flatten(F.filter(after, lambda p: p.isNotNull()))))

        found = bound(bound(ordered, places), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(0)

    pairs = F.zip_with(words, F.slice(words, 2, count), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice(words, 3, count), lambda a, b: F.xxhash64(a, b))
    return F.when(count > WINDOW, bound(F.slice(windows, 1, count - (WINDOW - 1)), repeats)).otherwise(0)


def doubled_words(words: Column) -> Column:
    """Words that equal the word before them."""
    same = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: a == b)
    return F.size(F.filter(same, lambda s: s))


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at, for each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(BLANK.replace("[", "[^", 1)))
    per_words = bound(
        words_of(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            doubled_words(words).cast("long").alias("n_doubled_words"),
        ),
    )
    per_lines = bound(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        ),
    )
    return documents.select(
        "doc_id",
        per_words.alias("w"),
        per_lines.alias("l"),
        matches(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[#*$%&|<>]+")).cast("long").alias("n_symbol_runs"),
        matches(text, r"\p{L}\p{M}").cast("long").alias("n_letters"),
        matches(text, r"\p{Lu}").cast("long").alias("n_capitals"),
        matches(text, "!").cast("long").alias("n_exclamations"),
    ).select("*", (F.col("n_letters") - F.col("n_capitals")).alias("n_small")).select(
        "doc_id", "w.*", "l.*", "n_symbols", "n_symbol_runs", "n_letters", "n_capitals", "n_small", "n_exclamations"
    )


def vote(measure: Column, bounds: tuple[float, float, float, float]) -> Column:
    """1 for good, -1 for poor, 0 for no vote; a measure that can't be taken gives no vote."""
    low, good_from, good_to, high = bounds
    return (
        F.when((measure < low) | (measure > high), -1)
        .when((measure >= good_from) & (measure <= good_to), 1)
        .otherwise(0)
    )


def log_odds(rates: dict[tuple[str, int], tuple[float, float]], prior: float) -> Column:
    """Log odds of a good document, given the rate of each vote among good and poor ones."""
    odds = F.log(F.lit(prior / (1 - prior)))
    for rule in RULES:
        weight = F.lit(0.0)
        for v in VOTES:
            good, poor = rates[rule, v]
            weight = F.when(F.col(rule) == v, F.log(F.lit(good / poor))).otherwise(weight)
        odds = odds + weight
    return odds


def estimate_rates(votes: DataFrame) -> tuple[dict[tuple[str, int], tuple[float, float]], float]:
    """Expectation-maximisation over the combinations of votes.

    The first guess goes by the number of votes against a document: none, one or more.
    Rates are smoothed by one document, so an empty table gives even odds.
    """
    patterns = materialize(votes.groupBy(*RULES).agg(F.count("*").alias("n")).coalesce(1))
    against = F.size(F.filter(F.array(*RULES), lambda v: v < 0))
    good = F.when(against == 0, 0.95).when(against == 1, 0.5).otherwise(0.05)
    for _ in range(ROUNDS):
        weight = F.col("n") * good
        sums = [F.sum(weight).alias("good"), F.sum("n").alias("all")]
        for rule in RULES:
            for v in VOTES:
                mine = F.when(F.col(rule) == v, 1).otherwise(0)
                sums += [F.sum(weight * mine).alias(f"{rule}{v}g"), F.sum(F.col("n") * mine).alias(f"{rule}{v}a")]
        row = {k: float(v or 0) for k, v in patterns.agg(*sums).first().asDict().items()}
        rates = {}
        for rule in RULES:
            given = [(row[f"{rule}{v}g"], row[f"{rule}{v}a"] - row[f"{rule}{v}g"]) for v in VOTES]
            voted = [sum(x) + 1 for x in zip(*given, strict=True)]
            for v, counts in zip(VOTES, given, strict=True):
                shares = [(n + 0.5) / all_ for n, all_ in zip(counts, voted, strict=True)]
                rates[rule, v] = tuple(min(max(share, DOUBT), 1 - DOUBT) for share in shares)
        prior = (row["good"] + 1) / (row["all"] + 2)
        good = 1 / (1 + F.exp(-log_odds(rates, prior)))
    return rates, prior


def quality_probability(documents: DataFrame) -> DataFrame:
    """Probability that each document is good, with the measures and votes behind it.

    Returns ``doc_id``, the counts of :func:`text_measures`, one column of votes for
    each rule and ``good_probability``. A null or empty text has counts of zero and no
    votes on words. Repeated rows stay repeated.
    """
    measured = text_measures(documents)
    ratio = {
        name: F.try_divide(*[F.col(x) for x in measure.split(" / ")]) for name, (measure, _) in RULES.items()
    }
    votes = materialize(
        measured.withColumns({name: vote(ratio[name], bounds) for name, (_, bounds) in RULES.items()})
    )
    rates, prior = estimate_rates(votes)
    return votes.withColumn("good_probability", 1 / (1 + F.exp(-log_odds(rates, prior))))


def quality_votes_job(spark: SparkSession, sf_dir: str, threshold: float = 0.5) -> DataFrame:
    """Which documents to keep: long enough, without much repetition, and probably good."""
    documents = spark.read.parquet(source_path(sf_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_probability(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("good_probability") >= threshold)).alias("kept"),
        "good_probability",
    )
