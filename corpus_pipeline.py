"""From raw documents to training text: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the documents that the one before has kept. ``run`` writes them as
Parquet after every stage, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.benchmark_leaks import without_leaks
from ordermart.llm.personal_data import redact
from ordermart.llm.piece_encoding import encode, public_model
from ordermart.llm.quality_neighbours import score_quality, withheld
from ordermart.llm.shingle_join import near_duplicate_groups
from ordermart.session import materialize
from ordermart.sources.raw import source_path

LOWEST_QUALITY = 0.7
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose most similar labelled texts are mostly poor."""
    labels = spark.read.parquet(source_path(sf_dir, "labels")).where(~withheld(F.col("doc_id")))
    scored = score_quality(docs, labels)
    return scored.where(F.col("quality_score") >= LOWEST_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, SIMILAR_PERCENT)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == F.col("_copy"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return without_leaks(docs, spark.read.parquet(source_path(sf_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the text by marks, and count its characters anew."""
    redacted = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(length))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text."""
    return encode(docs, public_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(source_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
