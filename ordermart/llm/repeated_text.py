"""Removal of word passages that already occurred earlier in the corpus.

Repeats are found by doubling. Windows of half the wanted length come first, and
only those that occur more than once are extended to the full length. Not every
half window has to be counted: of those inside a full window, the one with the
smallest hash stands for it, and equal full windows choose the same one. That
leaves about a sixth of all positions to shuffle.

Both levels ask only for the first occurrence of a window. It comes out of an
aggregation that combines before the shuffle, so a passage found in a third of
all documents costs no more than any other. Every other occurrence follows from
its absence in the list of first ones, without a join on the passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.words import hash_words, owners, scramble, slices, split_words, window_hashes
from ordermart.session import materialize
from ordermart.sources.raw import source_path


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values that start at each position."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


class Windows:
    """Full windows of a column of texts, and the half window that stands for each."""

    def __init__(self, texts: pa.Array, width: int):
        half = width // 2
        self.starts, words = split_words(texts)
        hashes = hash_words(words)
        count = np.diff(self.starts)
        self.halves = scramble(window_hashes(hashes, half))
        # Positions where a full window fits into its text.
        self.at = np.zeros(0, np.int64)
        self.text = np.zeros(0, np.int64)
        self.chosen = self.full = np.zeros(0, np.uint64)
        if len(hashes) >= width:
            owner = owners(self.starts)
            self.at = np.flatnonzero(np.arange(len(hashes)) + width <= self.starts[1:][owner])
            self.text = owner[self.at]
            self.chosen = sliding_min(self.halves, width - half + 1)[self.at]
            self.full = scramble(window_hashes(hashes, width))[self.at]
        self.count = count

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts and positions of the half windows that stand for some full window."""
        reach = width - width // 2 + 1
        standing = np.zeros(len(self.halves) + 1, np.int64)
        if len(self.at):
            smallest = sliding_min(self.halves, reach)
            valid = np.zeros(len(smallest), bool)
            valid[self.at] = True
            # The smallest half window of each full window, leftmost on ties.
            shown = np.full(len(smallest), -1)
            for shift in range(reach - 1, -1, -1):
                same = self.halves[shift : shift + len(smallest)] == smallest
                shown[same] = np.flatnonzero(same) + shift
            standing[shown[valid]] = 1
        at = np.flatnonzero(standing)
        return np.searchsorted(self.starts, at, side="right") - 1, at


def _anchors(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            windows = Windows(part["text"], width)
            text, at = windows.anchors(width)
            yield pa.record_batch(
                {
                    "half": pa.array(windows.halves[at].view(np.int64)),
                    "doc_id": part["doc_id"].take(pa.array(text)),
                    "at": pa.array((at - windows.starts[text] + part["begin"].to_numpy()[text]).astype(np.int32)),
                }
            )


def _listed(part: pa.RecordBatch, column: str, windows: Windows) -> np.ndarray:
    """Places in the slice that a list column names; null lists are empty.

    The lists count over all texts of a ``doc_id``, so those of its other texts are left out.
    """
    lists = part[column]
    size = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(lists)), size)
    place = lists.flatten().to_numpy() - part["begin"].to_numpy()[row]
    own = (place >= 0) & (place < windows.count[row])
    return (windows.starts[row] + place)[own]


def _candidates(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            windows = Windows(part["text"], width)
            repeated = _repeated(windows, part)
            text, at = windows.text[repeated], windows.at[repeated]
            yield pa.record_batch(
                {
                    "half": pa.array(windows.chosen[repeated].view(np.int64)),
                    "full": pa.array(windows.full[repeated].view(np.int64)),
                    "doc_id": part["doc_id"].take(pa.array(text)),
                    "at": pa.array((at - windows.starts[text] + part["begin"].to_numpy()[text]).astype(np.int32)),
                }
            )


def _repeated(windows: Windows, part: pa.RecordBatch) -> np.ndarray:
    """Indices of full windows whose half window occurs more than once in the corpus."""
    once = np.sort(windows.halves[_listed(part, "single", windows)])
    if not len(once):
        return np.arange(len(windows.at))
    found = np.minimum(np.searchsorted(once, windows.chosen), len(once) - 1)
    return np.flatnonzero(once[found] != windows.chosen)


def _kept(batches: Iterator[pa.RecordBatch], width: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            windows = Windows(part["text"], width)
            repeated = np.zeros(len(windows.halves) + width + 1, np.int64)
            repeated[windows.at[_repeated(windows, part)]] = 1
            repeated[_listed(part, "first", windows)] = 0
            begin = np.flatnonzero(repeated)
            change = np.zeros(windows.starts[-1] + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + width, -1)
            keep = np.cumsum(change)[:-1] == 0
            texts = []
            for text, a, b in zip(
                part["text"].to_pylist(), windows.starts[:-1], windows.starts[1:], strict=True
            ):
                words = (text or "").encode().split()
                texts.append(b" ".join(words if keep[a:b].all() else compress(words, keep[a:b].tolist())))
            left = np.concatenate([[0], np.cumsum(keep)])[windows.starts]
            out = {
                "doc_id": part["doc_id"],
                "n_words": pa.array(windows.count),
                "n_removed": pa.array(windows.count - np.diff(left)),
            }
            if with_text:
                out["text"] = pa.array(texts).cast(pa.string())
            else:
                out["kept_sha256"] = pa.array([hashlib.sha256(t).hexdigest() for t in texts])
            yield pa.record_batch(out)


def _mapper(function: Callable, *args) -> Callable:
    return lambda batches: function(batches, *args)


def _with_begin(texts: DataFrame) -> DataFrame:
    """Add where each text begins if those of one ``doc_id`` stand one after another; 0 for single ones."""
    versions = texts.where("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("version"), F.coalesce(F.length("text") + 1, F.lit(1)).alias("size")
    )
    several = versions.groupBy("doc_id").agg(F.min("version").alias("least"), F.max("version").alias("most"))
    several = materialize(several.where("least < most").select("doc_id"))
    if several.isEmpty():
        return texts.withColumn("begin", F.lit(0))
    before = Window.partitionBy("doc_id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    begins = versions.join(several, "doc_id").distinct().withColumn("begin", F.sum("size").over(before).cast("int"))
    named = texts.withColumn("version", F.xxhash64("text")).join(begins.drop("size"), ["doc_id", "version"], "left")
    return named.select("doc_id", "text", F.coalesce("begin", F.lit(0)).alias("begin"))


def remove_repeated_passages(
    documents: DataFrame, width: int = 20, with_text: bool = True
) -> DataFrame:
    """Remove each word inside ``width`` consecutive words that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further left in the same
    one. Windows are judged on the input, not on what is left of it. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and the kept words joined by one space as
    ``text``, or only their digest ``kept_sha256`` without ``with_text``. Null, empty
    and short texts lose nothing. Different texts with the same ``doc_id`` count as one after another, in
    the order of a hash, and may have two billion characters in all; equal ones do not count as earlier than
    each other. Rows without ``doc_id`` keep all their words but still count as the first place of theirs.
    """
    texts = _with_begin(documents.select(F.col("doc_id").cast("long"), "text"))
    single = materialize(
        texts.mapInArrow(_mapper(_anchors, width), "half long, doc_id long, at int")
        .groupBy("half")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at"))
        .where("n = 1 and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.collect_list("at").alias("single"))
    )
    known = texts.join(single, "doc_id", "left").withColumn(
        "single", F.coalesce("single", F.array().cast("array<int>"))
    )
    first = (
        known.mapInArrow(_mapper(_candidates, width), "half long, full long, doc_id long, at int")
        .groupBy("half", "full")
        .agg(F.min(F.struct("doc_id", "at")).alias("place"))
        .groupBy("place.doc_id")
        .agg(F.collect_list("place.at").alias("first"))
    )
    return (
        known.join(first, "doc_id", "left")
        .withColumn("first", F.coalesce("first", F.array().cast("array<int>")))
        .mapInArrow(
            _mapper(_kept, width, with_text),
            "doc_id long, n_words long, n_removed long, "
            + ("text string" if with_text else "kept_sha256 string"),
        )
    )


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of every document without the passages of 20 words that occurred before."""
    documents = spark.read.parquet(source_path(sf_dir, "documents"))
    return remove_repeated_passages(documents, 20, with_text=False)
