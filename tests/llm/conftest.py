import random

import pytest

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(seed: int, words: int) -> str:
    """Made-up text with common and rare words."""
    rng = random.Random(seed)
    common = ["the", "of", "and", "a", "to", "in"]
    made = [
        rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices(LETTERS, k=rng.randint(2, 9)))
        for _ in range(words)
    ]
    return " ".join(made)


@pytest.fixture(scope="session")
def corpus() -> list[tuple[int, str | None]]:
    """Ids and texts made up for the tests: copies, near copies, shared passages and odd rows."""
    rows: list[tuple[int, str | None]] = [(i, prose(i, 30 + 17 * i)) for i in range(1, 25)]
    base = prose(99, 200)
    changed = base.split()
    changed[100] = "different"
    rows += [(40, base), (41, base), (42, " ".join(changed)), (43, base.upper()), (44, base + "\n\t " + prose(3, 60))]
    rows += [(50, None), (51, ""), (52, " \n\t "), (53, "one"), (54, "one two"), (55, "One  two"), (56, "x " * 300)]
    rows += [(57, "y" * 5000), (58, "é è " * 40), (59, prose(99, 19)), (60, "one two three")]
    return rows


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus with further columns, some named like results."""
    rows = [(i, t, "en", "component_id", 7) for i, t in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, label string, n_words int").repartition(5)
