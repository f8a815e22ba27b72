"""Positions of pattern matches inside a text, as built-in column expressions.

A span is a struct of ``start``, ``kind`` (its place in a list of names), ``end``,
``match`` and ``before`` (the text just before it, after the previous match). Positions count code points, and the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.llm.expressions import bound, running

SPAN = "struct<start:int,kind:int,end:int,match:string,before:string>"
CONTEXT = 32  # characters kept from before a match
FARTHEST = 2**31 - 1


def find_spans(text: Column, pattern: str, kind: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern``; none for null."""

    def located(found: Column) -> Column:
        # The text between matches gives the distance from each match to the next.
        between = F.split(text, pattern, -1)
        pairs = F.zip_with(
            found,
            F.slice(between, 1, F.size(found)),
            lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
        )

        def spans(pairs: Column) -> Column:
            ends = running(pairs, F.lit(0), lambda at, p: at + F.length(p["gap"]) + F.length(p["match"]))
            return F.zip_with(
                pairs,
                ends,
                lambda p, end: F.struct(
                    (end - F.length(p["match"])).alias("start"),
                    F.lit(kind).alias("kind"),
                    end.alias("end"),
                    p["match"].alias("match"),
                    F.right(p["gap"], F.lit(CONTEXT)).alias("before"),
                ),
            )

        return F.when(F.size(found) > 0, bound(pairs, spans))

    spans = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)
    return F.coalesce(spans, F.array().cast(f"array<{SPAN}>"))


def apart_from(spans: Column, known: Column, kind: int) -> Column:
    """The ``spans``, all of ``kind``, that overlap none of the ``known`` ones, whose kinds are lower."""

    def select(merged: Column) -> Column:
        # In order of their start, a span is free if all known ones before it have ended and none after it has begun.
        ended = running(
            merged, F.lit(0), lambda far, s: F.when(s["kind"] < kind, F.greatest(far, s["end"])).otherwise(far)
        )
        begun = running(
            F.reverse(merged), F.lit(FARTHEST), lambda near, s: F.when(s["kind"] < kind, s["start"]).otherwise(near)
        )
        limits = F.zip_with(ended, F.reverse(begun), lambda e, b: F.struct(e.alias("ended"), b.alias("begun")))
        return bound(
            limits,
            lambda near: F.filter(
                merged,
                lambda s, i: (s["kind"] == kind)
                & (F.get(near, i)["ended"] <= s["start"])
                & (F.get(near, i)["begun"] >= s["end"]),
            ),
        )

    some = (F.size(spans) > 0) & (F.size(known) > 0)
    return F.when(some, bound(F.array_sort(F.concat(known, spans)), select)).otherwise(spans)


def render(spans: Column, kinds: Sequence[str]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ","
    )


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replace_spans(text: Column, spans: Column, marks: Sequence[str]) -> Column:
    """The text with every span replaced by the mark of its kind; overlapping spans become one."""
    names = F.array(*map(F.lit, marks))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = F.concat(state["parts"], F.array(gap, names[span["kind"]]))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], fresh).otherwise(state["parts"]).alias("parts"),
        )

    def finish(state: Column) -> Column:
        rest = F.substring(text, state["at"] + 1, F.length(text))
        return F.concat(F.array_join(state["parts"], ""), rest)

    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), start, step, finish)).otherwise(text)
