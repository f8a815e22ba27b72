"""Joins of facts with lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Equi-join ``facts`` to ``lookup``.

    Spark picks the strategy from measured sizes at run time: a small lookup is
    broadcast, a larger one is shuffled, and skewed keys are split.
    """
    return facts.join(lookup, on, how)
