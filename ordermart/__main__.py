"""Run one job over a folder of raw sources, or refresh the layer tables from it.

    python -m ordermart list
    python -m ordermart run gold_sales_by_category /data/exports [--out /data/out/sales] [--show 20]
    python -m ordermart refresh /data/exports [--format csv] [--catalog c] [--schemas bronze silver gold]
        [--table-format delta] [--location s3a://shop/lake] [--start-at silver]

``refresh`` writes the bronze, silver and gold tables to schemas of the given catalog, where they stay.
Without ``--out`` the first rows are printed; with it the result is written as
Parquet (replacing the folder). The session comes from ``SparkSession.builder``,
so ``spark-submit`` settings (master, shuffle partitions, checkpoint folder)
apply as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ordermart.plans.pipeline import LAYERS, default_layers, raw_to_gold_refresh
from ordermart.queries import QUERIES
from ordermart.sources.raw import FORMAT_SETTING


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(QUERIES))
    run.add_argument("sources", help="folder holding <source>.parquet or <source>.csv datasets")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the sources")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    refresh = sub.add_parser("refresh", help="rebuild the bronze, silver and gold tables")
    refresh.add_argument("sources", help="folder holding <source>.parquet or <source>.csv datasets")
    refresh.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the sources")
    refresh.add_argument("--catalog", help="catalog of the tables (default: the session's)")
    refresh.add_argument("--schemas", nargs=3, default=LAYERS, help="schemas of the three layers")
    refresh.add_argument("--table-format", default="parquet", help="format of the tables, such as parquet or delta")
    refresh.add_argument("--location", help="folder for new schemas (default: the catalog's warehouse)")
    refresh.add_argument("--start-at", choices=LAYERS, default="bronze", help="first layer to rebuild")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(QUERIES):
            print(name)
        return
    if args.command == "refresh":
        spark = SparkSession.builder.appName("ordermart-refresh").getOrCreate()
        layers = default_layers(args.catalog, args.schemas, args.table_format, args.location)
        raw_to_gold_refresh(spark, args.sources, layers, args.start_at, args.format).show(99, truncate=False)
        return
    spark = SparkSession.builder.appName(f"ordermart-{args.job}").getOrCreate()
    spark.conf.set(FORMAT_SETTING, args.format)
    result = QUERIES[args.job](spark, args.sources)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
