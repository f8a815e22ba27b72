"""Column expressions over text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: the space and 0x09-0x0D.
BLANK = r"[\x20\x09-\x0D]"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Array of the words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), "")


def total(values: Column) -> Column:
    """Sum of an array of whole numbers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x)


def running(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each element of an array, as ``step`` derives it from the one before.

    Appending to an array copies it, so states are gathered in blocks of about the square
    root of the array's length. An empty array has no states.
    """
    none = F.filter(F.array(zero), lambda _: F.lit(False))

    def fold(size: Column) -> Column:
        def block(done: Column, at: Column) -> Column:
            start = F.struct(done["last"].alias("last"), none.alias("states"))

            def append(state: Column, value: Column) -> Column:
                return bound(
                    step(state["last"], value),
                    lambda new: F.struct(new.alias("last"), F.concat(state["states"], F.array(new)).alias("states")),
                )

            return bound(
                F.aggregate(F.slice(values, at, size), start, append),
                lambda part: F.struct(
                    part["last"].alias("last"), F.concat(done["blocks"], F.array(part["states"])).alias("blocks")
                ),
            )

        start = F.struct(zero.alias("last"), F.filter(F.array(none), lambda _: F.lit(False)).alias("blocks"))
        places = F.sequence(F.lit(1), F.size(values), size)
        return F.flatten(F.aggregate(places, start, block)["blocks"])

    return F.when(F.size(values) > 0, bound(F.ceil(F.sqrt(F.size(values))).cast("int"), fold)).otherwise(none)
