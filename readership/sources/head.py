"""The first rows of a large Parquet table without touching the rest of it."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def leading_files(spark: SparkSession, path: str, rows: int) -> list[str]:
    """The fewest leading data files of ``path`` (in name order) that hold at least ``rows`` rows.

    Row counts come from Parquet footers (a ``count`` without filters reads
    no data pages). Files are taken in doubling steps, so a table of a
    million files needs a handful of small jobs, and files beyond the cut
    are never opened. Returns every file when the table is smaller.
    """
    files = sorted(unquote(uri) for uri in spark.read.parquet(path).inputFiles())
    chosen: list[str] = []
    held, step = 0, 1
    while held < rows and len(chosen) < len(files):
        batch = files[len(chosen): len(chosen) + step]
        held += spark.read.parquet(*batch).count()
        chosen.extend(batch)
        step *= 2
    return chosen


def scan_parquet_head(spark: SparkSession, path: str, rows: int) -> DataFrame:
    """``rows`` rows (or all, if fewer) read from the leading files of a Parquet table.

    Unlike ``limit`` over the whole table, the final single-partition step
    sees at most ``rows`` rows from each of the few files it reads, not
    ``rows`` from every partition of the table.
    """
    files = leading_files(spark, path, rows)
    if not files:
        return spark.read.parquet(path).limit(0)
    return spark.read.parquet(*files).limit(rows)
