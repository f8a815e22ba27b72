"""Session helpers: runtime settings the jobs rely on and the shared checkpoint folder.

Jobs never pick a storage location on their own. Lineage is cut with reliable
checkpoints (or written tables) under the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without that setting gets a
fresh private folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution re-plans joins from measured shuffle sizes, coalesces small
# partitions and splits skewed join partitions (one seller can hold a large share
# of all lines). These are runtime SQL settings and are only filled in when unset.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Switch on adaptive execution unless the session already decided otherwise."""
    for key, value in ADAPTIVE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    ``spark.checkpoint.dir`` is read from the session. When it is unset, a
    local-mode session gets a new private folder; a cluster session must name
    a shared folder, so the call fails rather than write to a machine-local path.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
            current = sc.getCheckpointDir()
        return current or configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    folder = tempfile.mkdtemp(prefix="ordermart-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_tag() -> str:
    """A short unique name part for tables and schemas of one run."""
    return uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused location under the checkpoint folder for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` under the shared checkpoint folder and reading it back.

    Used where a plan is consumed twice and must see identical rows (for example
    after sampling-based range partitioning) and between rounds of iterative
    algorithms. Reading the written files gives the optimizer their real size,
    where a checkpoint would carry over estimates that compound across rounds.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark drop the shuffle files of each query that starts in here as soon as it has ended.

    For steps whose results are written or collected at once, so that the disk holds the
    shuffles of one step at a time.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)
