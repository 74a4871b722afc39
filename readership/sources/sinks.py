"""File sinks: CSV, Parquet and JSON Lines, with save modes and optional single-file output."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter

# Hadoop committer switch that suppresses the ``_SUCCESS`` marker file.
NO_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# CSV options that write text exactly as held: outer spaces kept.
VERBATIM_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _writer(
    df: DataFrame,
    mode: str = "errorifexists",
    single_file: bool = False,
    shuffle: bool = False,
    marker: bool = True,
    partition_by: list[str] | None = None,
) -> DataFrameWriter:
    """A writer with a save mode, an optional single part file and marker switch.

    ``single_file`` merges the output into one part file: ``shuffle=False``
    uses ``coalesce(1)``, which also runs the final upstream stage as one task;
    ``shuffle=True`` uses ``repartition(1)``, which keeps upstream stages
    parallel and moves the rows through one shuffle. Use it for small results
    only.
    """
    if single_file:
        df = df.repartition(1) if shuffle else df.coalesce(1)
    w = df.write.mode(mode)
    if not marker:
        w = w.option(NO_MARKER, "false")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def sink_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    mode: str = "errorifexists",
    single_file: bool = False,
    shuffle: bool = False,
    marker: bool = True,
    compression: str | None = None,
    null_value: str | None = None,
) -> None:
    """Writes CSV. Outer spaces are kept; arrays must be flattened first."""
    w = _writer(df, mode, single_file, shuffle, marker).options(**VERBATIM_CSV)
    w = w.option("header", header).option("sep", sep)
    if compression:
        w = w.option("compression", compression)
    if null_value is not None:
        w = w.option("nullValue", null_value).option("emptyValue", '""')
    w.csv(path)


def sink_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    marker: bool = True,
    partition_by: list[str] | None = None,
) -> None:
    """Writes Parquet, optionally partitioned into ``key=value`` folders."""
    _writer(df, mode, single_file, False, marker, partition_by).parquet(path)


def sink_json(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    marker: bool = True,
) -> None:
    """Writes JSON Lines with nested columns; null fields are left out of each line."""
    _writer(df, mode, single_file, False, marker).json(path)
