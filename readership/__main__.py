"""Command line: run one report over a folder of Parquet tables and write it out.

    python -m readership --list
    python -m readership trailing_demand /data/tables /data/out/demand --format parquet

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
passed to ``spark-submit`` apply. Nested columns need ``parquet`` or ``json``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from readership import reports


def available() -> dict[str, str]:
    """Report names and their one-line descriptions."""
    return {
        name: (inspect.getdoc(fn) or "").splitlines()[0]
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m readership", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("target", nargs="?", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)

    reports_by_name = available()
    if args.list:
        for name, doc in sorted(reports_by_name.items()):
            print(f"{name:34s} {doc}")
        return 0
    if not (args.report and args.tables and args.target):
        parser.error("report, tables and target are required")
    if args.report not in reports_by_name:
        parser.error(f"unknown report {args.report!r}; see --list")

    spark = SparkSession.builder.appName(f"readership-{args.report}").getOrCreate()
    df = getattr(reports, args.report)(spark, args.tables)
    writer = df.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
