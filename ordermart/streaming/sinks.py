"""Restart-safe sinks for Structured Streaming queries.

``KeyedSnapshotSink`` keeps the latest rows per key from an update-mode query.
Each micro-batch is written to its own ``batch_id=<n>`` folder; a batch that is
run again after a restart overwrites its own folder, so nothing is applied
twice. Readers take, for every key, the rows of the newest batch that wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# What Spark reports for a missing folder, and for one without data files.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows written under ``path``, or no rows of ``schema`` when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_WRITTEN:
            raise
        return spark.createDataFrame([], schema)


class KeyedSnapshotSink:
    def __init__(self, path: str, key: Sequence[str]):
        self.path = path.rstrip("/")
        self.key = list(key)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema) -> DataFrame:
        """Newest rows per key; ``schema`` (the query's output schema) types an empty result."""
        stored = read_parquet_or_empty(spark, self.path, schema)
        if "batch_id" not in stored.columns:
            return stored
        newest = F.max("batch_id").over(Window.partitionBy(*self.key))
        latest = stored.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest"))
        return latest.drop("batch_id", "_newest")
