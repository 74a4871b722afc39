"""Format transfers: Parquet extracts to CSV and delimited text to typed Parquet."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from readership.sources import scan_csv_positional, sink_csv, sink_parquet


def parquet_to_csv(
    spark: SparkSession,
    source: str,
    target: str,
    condition: Column | str | None = None,
    columns: Sequence[str | Column] | None = None,
    header: bool = True,
    mode: str = "append",
    marker: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Extracts rows by a condition (a key or an id list) into CSV.

    The condition and the column list reach the Parquet scan. Part files are
    written in parallel; ``single_file=True`` writes one by one task, for
    extracts of bounded size such as an id list.
    """
    df = spark.read.parquet(source)
    if condition is not None:
        df = df.where(condition)
    if columns:
        df = df.select(*columns)
    sink_csv(df, target, header=header, mode=mode, single_file=single_file, marker=marker)
    return df


def csv_to_parquet(
    spark: SparkSession,
    source,
    target: str,
    names: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    sep: str = "\t",
    null_value: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Reads headerless delimited text by position, optionally types it, writes Parquet.

    ``mode="overwrite"`` replaces earlier output.
    """
    df = scan_csv_positional(spark, source, names, sep=sep, null_value=null_value)
    typed = transform(df) if transform else df
    sink_parquet(typed, target, mode=mode)
    return spark.read.parquet(target)
