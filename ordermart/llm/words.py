"""Arrow and numpy helpers that cut whole columns of text into words and hash them.

A word is a maximal run of characters other than the space and the control
characters 0x09-0x0D, which is exactly Arrow's notion of ASCII white space. All
helpers work on a few megabytes of text at a time, so a task's memory does not
depend on how long the documents of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Text handled at once inside a task, in bytes. One longer document forms a slice of its own.
SLICE_BYTES = 4_000_000

# Odd multiplier of the polynomial that combines word hashes into window hashes.
BASE = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``text`` adds up to about ``limit`` bytes."""
    size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, len(part)], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Words of all texts in one array, with the offsets at which each text's words begin.

    A null text has no words. ``lower`` changes only A-Z.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words, starts = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if filled.all():
        return starts, words
    return np.concatenate([[0], np.cumsum(filled)])[starts], words.filter(pa.array(filled))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    if not len(words):
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(distinct, categorize=False)[coded.indices.to_numpy()]


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values (a bijection), so that order and sums behave as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that start at each position; shorter tails are left out.

    Windows of one length are doubled (or extended by one) until the wanted width is reached.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    out, have = hashes, 1
    for bit in bin(width)[3:]:
        shift = _power(have)
        out = out[: len(out) - have] * shift + out[have:]
        have *= 2
        if bit == "1":
            out = out[: len(out) - 1] * BASE + hashes[have:]
            have += 1
    return out


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 1 << 64))


def owners(starts: np.ndarray) -> np.ndarray:
    """For each word, the index of the text it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """Schema of ``df`` with a last column ``name``, in place of an earlier one."""
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])
