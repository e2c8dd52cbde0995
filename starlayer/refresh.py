"""Command line: rebuild the whole warehouse from the four raw files.

    python -m starlayer.refresh --teams teams.csv --standings standings.csv \\
        --results results.csv --logos logos.csv --root /warehouse/league \\
        [--database league] [--format parquet] [--checkpoint-dir /shared/ckpt]

Runs bronze, silver, gold and publishing in layer order and prints the
published row counts. Rerunning on the same inputs gives the same tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starlayer.plans.warehouse import RawInputs, Warehouse, use_database
from starlayer.session import temporary_tables
from starlayer.sources.tables import TableStore


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--teams", required=True)
    p.add_argument("--standings", required=True)
    p.add_argument("--results", required=True)
    p.add_argument("--logos", required=True)
    p.add_argument("--root", required=True, help="folder of the bronze, silver and gold tables")
    p.add_argument("--database", help="catalog database for the published tables (created at <root>/catalog)")
    p.add_argument("--format", default="parquet")
    p.add_argument("--checkpoint-dir", help="shared folder for checkpoints, if the session names none")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName("starlayer-refresh").getOrCreate()
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    if args.database:
        use_database(spark, args.database, f"{args.root.rstrip('/')}/catalog")
    raw = RawInputs.from_csv(spark, args.teams, args.standings, args.results, args.logos)
    build = Warehouse(spark, raw, TableStore(args.root, args.format), catalog_fmt=args.format)
    with temporary_tables(spark):
        build.full_refresh().show(truncate=False)


if __name__ == "__main__":
    main()
