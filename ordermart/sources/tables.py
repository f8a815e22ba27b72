"""Layer tables (bronze, silver, gold) in the session catalog.

A layer is a catalog and schema (database) with an optional storage location and a
table format. Every write replaces the whole table, so a rerun never appends.

Tables of plain files (Parquet, ORC) are written to a new folder, and only when that is
complete does the table point to it. A reader sees the old rows or the new ones, never a missing
or half-written table, and a query that runs during the swap still finds its files. Folders that
no table points to any more are left to the storage's own retention rule. If the columns
change, the new table takes the old one's name; should that stop halfway, the next read or write
finishes it. Formats with transactions of their own replace the table themselves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import run_tag

STAGING_SUFFIX = "__staging"
# Formats whose tables are folders of files, without transactions.
FILE_FORMATS = ("parquet", "orc")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


@dataclass(frozen=True)
class Layer:
    schema: str
    catalog: str | None = None
    location: str | None = None
    fmt: str = "parquet"

    @property
    def namespace(self) -> str:
        return f"{self.catalog}.{self.schema}" if self.catalog else self.schema

    def table_name(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def create(self, spark: SparkSession) -> Layer:
        """Create the schema if it is missing; an existing schema keeps its location."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.namespace}{where}")
        return self

    def recover(self, spark: SparkSession, name: str) -> None:
        """Finish a change of columns that was stopped between dropping the old table and renaming the new one."""
        staging = name + STAGING_SUFFIX
        exists = spark.catalog.tableExists
        if not exists(self.table_name(name)) and exists(self.table_name(staging)):
            spark.sql(f"ALTER TABLE {self.table_name(staging)} RENAME TO {self.table_name(name)}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        self.recover(spark, name)
        return spark.read.table(self.table_name(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        self.recover(spark, name)
        return spark.catalog.tableExists(self.table_name(name))

    def replace(self, df: DataFrame, name: str) -> int:
        """Replace table ``name`` with the rows of ``df``; returns the stored row count."""
        spark = df.sparkSession
        self.create(spark)
        target = self.table_name(name)
        if self.fmt in FILE_FORMATS:
            folder = spark.catalog.getDatabase(self.namespace).locationUri.rstrip("/")
            path = f"{folder}/{name}-{run_tag()}"
            df.write.format(self.fmt).option("compression", "zstd").save(path)
            self._point(df, name, path)
        else:
            df.writeTo(target).using(self.fmt).createOrReplace()
        return spark.read.table(target).count()

    def _point(self, df: DataFrame, name: str, path: str) -> None:
        """Let table ``name`` show the finished files under ``path``."""
        spark, target = df.sparkSession, self.table_name(name)
        if not self.exists(spark, name):
            spark.catalog.createTable(target, path, self.fmt, df.schema)
        elif _columns(spark.read.table(target)) == _columns(df):
            quoted = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{quoted}'")
        else:
            staging = self.table_name(name + STAGING_SUFFIX)
            spark.sql(f"DROP TABLE IF EXISTS {staging}")
            spark.catalog.createTable(staging, path, self.fmt, df.schema)
            spark.sql(f"DROP TABLE {target}")
            spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")

    def merge(self, rows: DataFrame, name: str, keys: Sequence[str], when: str = "true") -> None:
        """Upsert ``rows`` into table ``name``: new keys are inserted, known ones replaced.

        ``rows`` has the table's columns and each key once; NULL keys are equal. ``when`` is SQL over
        ``source`` and ``target`` that says which known rows to replace. A table format with
        row-level changes runs one ``MERGE INTO``. For other tables the merged rows are written
        anew and swapped in, so readers see all changes at once either way.
        """
        spark, target = rows.sparkSession, self.table_name(name)
        self.recover(spark, name)
        same = " AND ".join(f"target.`{k}` <=> source.`{k}`" for k in keys)
        try:
            spark.sql(
                f"MERGE INTO {target} AS target USING {{rows}} AS source ON {same}"
                f" WHEN MATCHED AND ({when}) THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
                rows=rows,
            )
        except UnsupportedOperationException as error:
            if error.getCondition() != "UNSUPPORTED_FEATURE.TABLE_OPERATION":
                raise
            self.replace(merged_rows(spark.read.table(target), rows, same, when), name)


def merged_rows(stored: DataFrame, rows: DataFrame, same: str, when: str) -> DataFrame:
    """``stored`` after the upsert of ``rows``; both conditions name the sides ``target`` and ``source``."""
    target = stored.select(F.struct("*").alias("target"))
    source = rows.select(F.struct(*stored.columns).alias("source"))
    replaced = F.col("target").isNull() | (F.col("source").isNotNull() & F.expr(when))
    chosen = F.when(replaced, F.col("source")).otherwise(F.col("target"))
    return target.join(source, F.expr(same), "full").select(chosen.alias("row")).select("row.*")


def replace_tables(layer: Layer, tables: Mapping[str, DataFrame], parallel: int = 4) -> dict[str, int]:
    """Replace several independent tables of one layer; returns their row counts.

    The writes are submitted from a few threads, so Spark runs their jobs side by
    side instead of one after another; each table is swapped in by itself.
    """
    if not tables:
        return {}
    layer.create(next(iter(tables.values())).sparkSession)
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        futures = {name: pool.submit(layer.replace, df, name) for name, df in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def overwrite_table(df: DataFrame, layer: Layer, name: str) -> int:
    """Create or fully replace a layer table; returns its row count."""
    return layer.replace(df, name)


def read_layer_table(spark: SparkSession, layer: Layer, name: str) -> DataFrame:
    return layer.read(spark, name)
