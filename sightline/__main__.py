"""Command line: run the scheduled ranking job, or any ready-made query.

    python -m sightline job --detections D --locations L --output OUT [--x 10]
                            [--shortfalls REPORT] [--salts N]
    python -m sightline query NAME --tables DIR --output OUT
    python -m sightline plan NAME --tables DIR

(or ``spark-submit sightline/__main__.py ...`` with the package on the Python path).

``job`` reads both Parquet inputs (checking their schemas first), writes the
ranking to OUT replacing earlier output, writes the shortfall report to
REPORT when given, and prints one line per short location. ``query`` runs a
function of :mod:`sightline.plans.batch` over a folder of tables and writes
its result to OUT as Parquet; ``plan`` prints that query's formatted physical plan.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sightline")
    commands = parser.add_subparsers(dest="command", required=True)
    job = commands.add_parser("job", help="rank each location's most detected items")
    job.add_argument("--detections", required=True)
    job.add_argument("--locations", required=True)
    job.add_argument("--output", required=True)
    job.add_argument("--x", type=int, default=10)
    job.add_argument("--shortfalls")
    job.add_argument("--salts", type=int)
    query = commands.add_parser("query", help="run a ready-made query over a folder of tables")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--output", required=True)
    plan = commands.add_parser("plan", help="print the physical plan of a ready-made query")
    plan.add_argument("name")
    plan.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sightline-{args.command}").getOrCreate()
    if args.command == "job":
        from sightline.plans.top_items import top_items_job

        result = top_items_job(spark, args.detections, args.locations, args.output, args.x,
                               shortfall_path=args.shortfalls, salts=args.salts)
        # Streamed one partition at a time; the report has one row per short location.
        for row in result.shortfalls.select("message").toLocalIterator():
            print(row["message"])
        return 0

    from sightline.plans import batch
    from sightline.sources.storage import write_replacing

    function = getattr(batch, args.name, None)
    if function is None or args.name.startswith("_"):
        parser.error(f"unknown query {args.name}")
    if args.command == "plan":
        function(spark, args.tables).explain("formatted")
        return 0
    write_replacing(function(spark, args.tables), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
