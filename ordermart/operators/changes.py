"""Keyed upserts and point-in-time views over a change feed.

A change record carries a whole row plus ``changed_at`` and ``update_id``. The
newer record wins: later ``changed_at``, then larger ``update_id``. Replays
repeat a record with the same id, so applying a feed twice, in any batch order,
gives the same table. Winners are chosen with ``max_by`` in one aggregation
per key, which combines partially on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert_by_key(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    version: Sequence[str] = ("changed_at", "update_id"),
) -> DataFrame:
    """Apply ``changes`` to ``target``: new keys are inserted, existing keys take
    their newest change, untouched keys keep their row. Nothing is deleted.

    Target rows may carry, in the ``version`` columns, the version of the change
    they came from; rows without them (or with NULL there) rank below every
    change. The changes are reduced to the newest one per key before they meet the
    target, so unchanged rows are only joined. Batches can be applied in any order
    and any number of times. Returns ``columns`` plus the winning ``version`` columns.
    """

    def versioned(df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(c) for c in columns],
            *[
                F.col(v) if v in df.columns else F.lit(None).cast(changes.schema[v].dataType).alias(v)
                for v in version
            ],
        )

    names = [*columns, *version]
    order = F.struct(*version)
    newest = newest_changes(versioned(changes), key, version)
    joined = versioned(target).join(newest, key, "full")
    changed = F.col("_new").isNotNull() & (F.struct(*[F.col(f"_new.{v}") for v in version]) >= order)
    return joined.select(
        key,
        *[F.when(changed, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in names if c != key],
    )


def newest_changes(changes: DataFrame, key: str, version: Sequence[str] = ("changed_at", "update_id")) -> DataFrame:
    """The winning record of each key, as a struct ``_new`` of all its columns."""
    return changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), F.struct(*version)).alias("_new"))


def distinct_changes(changes: DataFrame, id_col: str = "update_id") -> DataFrame:
    """One row per change id; replayed records are exact copies, so any copy will do."""
    return changes.dropDuplicates([id_col])


def version_intervals(
    changes: DataFrame,
    key: str,
    id_col: str = "update_id",
    at_col: str = "changed_at",
) -> DataFrame:
    """Number each key's versions by (changed_at, id) and add validity intervals.

    Versions of one key are few, so a window per key is cheap; keys are spread
    over all partitions.
    """
    w = Window.partitionBy(key).orderBy(F.col(at_col), F.col(id_col))
    return (
        changes.withColumn("version", F.row_number().over(w))
        .withColumn("valid_from", F.col(at_col))
        .withColumn("valid_to", F.lead(at_col).over(w))
        .withColumn("is_current", F.lead(id_col).over(w).isNull())
    )
