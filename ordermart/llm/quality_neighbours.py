"""Document quality by a vote of the most similar labelled texts.

Texts become latent-semantic vectors: frequencies of neighbouring character kinds and
of words said twice in a row, reduced by a singular value decomposition of labelled texts. The kinds tell apart
letters, digits, capitals, line breaks and groups of symbols, so markup debris,
shouting and endless repetition lie far from prose in any language. A document is
compared with every reference vector, in blocks of matrix products, and its nearest
references vote with a weight that grows with their similarity.

The references are a sample of at most ``REFERENCES`` labelled rows, so their vectors
(about one megabyte) can be sent to every task whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.words import owners, schema_with, slices, split_words
from ordermart.sources.raw import source_path

REFERENCES = 4000
DIMENSIONS = 32
NEIGHBOURS = 8
TIE = 1e-6  # similarities closer than this are equal
SHARPNESS = 16  # votes count by similarity to this power
KINDS = 32
TERMS = KINDS**2 + 1  # pairs of kinds, and words that repeat the word before them
ROWS = 1000  # texts handled at once inside a task


def byte_kinds() -> np.ndarray:
    """Kind (0 to 31) of each UTF-8 byte."""
    kinds = np.full(256, 24)
    kinds[128:] = 25 + np.arange(128) % 7
    for low in range(26):
        kinds[ord("a") + low] = 1 + low % 16
        kinds[ord("A") + low] = 17
    for chars, kind in (("0123456789", 18), (" ", 19), ("\n", 20), (".,;:", 21), ("!?", 22), ("#*$%&|<>", 23)):
        kinds[[ord(c) for c in chars]] = kind
    return kinds


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Square roots of the share of each term in its text, one row per text."""
    texts = pc.fill_null(texts, "")
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = pc.binary_join(pa.array([texts.cast(pa.binary()).to_pylist()], pa.list_(pa.binary())), b"")
    codes = byte_kinds()[np.frombuffer(data[0].as_py() or b"", np.uint8)]
    row = np.repeat(np.arange(len(size)), size)
    inside = row[1:] == row[:-1]
    terms = row[1:] * TERMS + codes[:-1] * KINDS + codes[1:]
    count = np.bincount(terms[inside], minlength=len(size) * TERMS).reshape(len(size), TERMS)
    share = count / np.maximum(size - 1, 1)[:, None]
    starts, words = split_words(texts)
    same, owner = words.dictionary_encode().indices.to_numpy(), owners(starts)
    again = owner[1:][(same[1:] == same[:-1]) & (owner[1:] == owner[:-1])]
    share[:, -1] = np.bincount(again, minlength=len(size)) / np.maximum(np.diff(starts), 1)
    return np.sqrt(share).astype(np.float32)


@dataclass
class Neighbours:
    """Reference vectors with their labels, and the projection that made them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of good labels among the nearest references; the overall share for blank texts."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(terms), prior)
        similarity = unit(terms @ self.projection) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        # References as near as the last neighbour vote too, so the order of rows does not matter.
        last = -np.partition(-similarity, k - 1, axis=1)[:, k - 1]
        row, near = np.nonzero(similarity >= last[:, None] - TIE)
        weight = np.maximum(similarity[row, near], 0).astype(float) ** SHARPNESS
        total = np.bincount(row, weight, len(terms))
        vote = np.bincount(row, weight * self.labels[near], len(terms)) / np.maximum(total, 1e-12)
        return np.clip(np.where(total > 1e-12, vote, prior), 0, 1)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            for at in range(0, part.num_rows, ROWS):
                yield part.slice(at, ROWS)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        rows = [row.tobytes() for row in term_vectors(part["text"])]
        yield pa.record_batch({"quality": part["quality"], "terms": pa.array(rows, pa.binary())})


def fit_neighbours(documents: DataFrame, labels: DataFrame) -> Neighbours:
    """Reference vectors from up to ``REFERENCES`` labelled documents, chosen by a hash of their id."""
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double"))
        .where("doc_id is not null and quality is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(REFERENCES)
    )
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("text", "quality").mapInArrow(_terms, "quality double, terms binary").toPandas()
    rows = rows.sort_values(["terms", "quality"])
    if rows.empty:
        return Neighbours(np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0))
    terms = np.frombuffer(b"".join(rows["terms"]), np.float32).reshape(len(rows), -1)
    _, axes = np.linalg.eigh(terms.T.astype(float) @ terms)
    projection = axes[:, -DIMENSIONS:].astype(np.float32)
    return Neighbours(projection, unit(terms @ projection), rows["quality"].to_numpy(float))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality_score``, from 0 (poor) to 1 (good), to a table with a ``text``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1) of those documents to learn from; rows
    with a null are passed over. Null, empty and one-letter texts get the share of good
    labels, and so does every text if no label is usable at all (then 0.5). An earlier
    ``quality_score`` column is replaced. Equally near references all vote. All other columns are kept as they are.
    """
    model = fit_neighbours(documents, labels)
    columns = [c for c in documents.columns if c != "quality_score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            scores = model.scores(term_vectors(part["text"])).astype(float)
            yield part.append_column("quality_score", pa.array(scores))

    schema = schema_with(documents, "quality_score", T.DoubleType())
    return documents.select(*columns).mapInArrow(run, schema)


def withheld(doc_id: Column) -> Column:
    """The quarter of all ids that is kept for testing and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores_job(spark: SparkSession, sf_dir: str, threshold: float = 0.7) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels."""
    documents = spark.read.parquet(source_path(sf_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(source_path(sf_dir, "labels"))
    return score_quality(documents, labels.where(~withheld(F.col("doc_id")))).select(
        "doc_id",
        F.coalesce(withheld(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= threshold).cast("int").alias("predicted"),
    )
