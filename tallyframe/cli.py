"""Command-line entry points for the file-to-file jobs.

Each command runs one job on the active (or a new) Spark session, so it can
be launched with ``spark-submit`` on a cluster or with plain ``python -m
tallyframe`` locally:

    python -m tallyframe wordcount INPUT OUTPUT [--mode space|whitespace|space_raw]
    python -m tallyframe bands INPUT OUTPUT [--cold 10] [--hot 30] [--quarantine PATH]
    python -m tallyframe matmul INPUT OUTPUT [--cell-type double|int] [--shape ROWS COLS]
                                             [--other drop|b] [--on-error fail|skip]
    python -m tallyframe copy REQUESTS --direction ingest|export --work WORK_DIR
    python -m tallyframe import-table URL TABLE OUTPUT [--split-by COL] [--partitions N]
    python -m tallyframe export-table INPUT URL TABLE --work WORK_DIR [--partitions N]

``copy`` reads a Parquet table of requests (``request_id, requested_at, src,
dst``, plus ``direction`` when the table mixes both kinds).  Database
credentials come from the ``--property KEY=VALUE`` options, never from files
in this package.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe")
    sub = parser.add_subparsers(dest="command", required=True)

    wc = sub.add_parser("wordcount", help="count words in text files")
    wc.add_argument("input")
    wc.add_argument("output")
    wc.add_argument("--mode", default="space", choices=["space", "whitespace", "space_raw"])

    bands = sub.add_parser("bands", help="count Hot and Cold reading lines")
    bands.add_argument("input")
    bands.add_argument("output")
    bands.add_argument("--cold", type=float, default=10.0)
    bands.add_argument("--hot", type=float, default=30.0)
    bands.add_argument("--quarantine")

    mm = sub.add_parser("matmul", help="multiply tagged sparse matrix entries")
    mm.add_argument("input")
    mm.add_argument("output")
    mm.add_argument("--cell-type", default="double", choices=["double", "int"])
    mm.add_argument("--shape", type=int, nargs=2, metavar=("ROWS", "COLS"))
    mm.add_argument("--other", choices=["drop", "b"])
    mm.add_argument("--on-error", default="fail", choices=["fail", "skip"])

    cp = sub.add_parser("copy", help="copy files between local disks and a store")
    cp.add_argument("requests")
    cp.add_argument("--direction", required=True, choices=["ingest", "export"])
    cp.add_argument("--work", required=True)
    cp.add_argument("--partitions", type=int)

    imp = sub.add_parser("import-table", help="import a database table to delimited text")
    imp.add_argument("url")
    imp.add_argument("table")
    imp.add_argument("output")
    imp.add_argument("--split-by", default="emp_id")
    imp.add_argument("--partitions", type=int, default=1)
    imp.add_argument("--property", action="append", default=[])

    exp = sub.add_parser("export-table", help="load delimited text into a database table")
    exp.add_argument("input")
    exp.add_argument("url")
    exp.add_argument("table")
    exp.add_argument("--work", required=True)
    exp.add_argument("--partitions", type=int, default=1)
    exp.add_argument("--property", action="append", default=[])
    return parser


def _properties(pairs: list) -> dict:
    return dict(pair.split("=", 1) for pair in pairs)


def main(argv: list | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; returns a process exit status (0 on success)."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tallyframe-{args.command}").getOrCreate()
    if args.command == "wordcount":
        from tallyframe.plans.text_jobs import count_words_in_files

        count_words_in_files(spark, args.input, args.output, args.mode)
    elif args.command == "bands":
        from tallyframe.plans.reading_jobs import band_counts_in_files

        band_counts_in_files(spark, args.input, args.output, args.cold, args.hot, args.quarantine)
    elif args.command == "matmul":
        from tallyframe.plans.matrix_jobs import multiply_files

        multiply_files(spark, args.input, args.output, args.cell_type,
                       tuple(args.shape) if args.shape else None, args.other, args.on_error)
    elif args.command == "copy":
        from tallyframe.sources.filecopy import copy_files

        requests = spark.read.parquet(args.requests)
        if "direction" in requests.columns:
            requests = requests.where(F.col("direction") == args.direction)
        chosen = requests.select("request_id", "requested_at", "src", "dst").withColumns(
            {"src_path": F.col("src"), "dst_path": F.col("dst")})
        result = copy_files(spark, chosen, args.direction, args.work, args.partitions)
        result.groupBy("status").count().show()
    elif args.command == "import-table":
        from tallyframe.plans.employee_jobs import import_table

        import_table(spark, args.url, args.table, args.output, args.split_by, args.partitions,
                     _properties(args.property))
    elif args.command == "export-table":
        from tallyframe.plans.employee_jobs import export_table

        export_table(spark, args.input, args.url, args.table, args.work, args.partitions,
                     _properties(args.property))
    return 0


if __name__ == "__main__":
    sys.exit(main())
