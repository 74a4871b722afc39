"""File scans: delimited text, Parquet, wildcards, month folders and dated snapshots.

Every scan returns a lazy DataFrame; filters and projections applied later are
pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readership.schemas import all_strings
from readership.sources.filesystem import child_folders, exists

# Text options that keep fields exactly as stored: no outer-space trimming.
_VERBATIM = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_csv_header(
    spark: SparkSession, path: str | Iterable[str], sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Delimited text with a header line; every column is text."""
    return spark.read.csv(_paths(path), header=True, sep=sep, encoding=encoding)


def scan_csv_positional(
    spark: SparkSession,
    paths: str | Iterable[str],
    names: Sequence[str],
    sep: str = "\t",
    null_value: str | None = None,
) -> DataFrame:
    """Headerless delimited text, columns named by position, all text.

    A file whose rows carry a different number of fields than ``names`` fails
    the read (``FAILFAST``) instead of silently padding or truncating. Outer
    spaces are kept. ``null_value`` names a marker such as ``\\N`` that stands
    for null when empty fields must stay empty text.
    """
    reader = spark.read.options(**_VERBATIM).option("sep", sep).option("mode", "FAILFAST")
    reader = reader.option("columnPruning", "false")  # else only rows short of the columns in use are noticed
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    df = reader.csv(_paths(paths))
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, the files have {len(df.columns)}")
    # Re-read under the all-text schema so a row with a wrong field count fails.
    return reader.schema(all_strings(list(names))).csv(_paths(paths))


def scan_csv_schema(
    spark: SparkSession,
    path: str | Iterable[str],
    schema: StructType | str,
    sep: str = ",",
    header: bool = False,
) -> DataFrame:
    """Delimited text under a declared schema, bound by position.

    Header names are ignored; fields that do not parse, and missing trailing
    fields, read as null (``PERMISSIVE``).
    """
    return (
        spark.read.schema(schema)
        .options(**_VERBATIM)
        .option("sep", sep)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .csv(_paths(path))
    )


def scan_csv_gzip(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ","
) -> DataFrame:
    """A folder of gzip-compressed delimited files under a declared schema.

    The ``.gz`` suffix selects the codec; each compressed file is one task.
    """
    pattern = path.rstrip("/") + "/*.gz"
    return scan_csv_schema(spark, pattern, schema, sep=sep, header=False)


def scan_csv_infer(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Header CSV with inferred int, string and boolean columns, keeping the named ones.

    Inference reads the data once more; use it only on small configuration files.
    """
    df = spark.read.csv(path, header=True, inferSchema=True)
    return df.select(*columns) if columns else df


def scan_parquet(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Parquet files or folders on any Hadoop file system URI."""
    return spark.read.parquet(*_paths(path))


def scan_parquet_schema(spark: SparkSession, path: str | Iterable[str], schema: StructType | str) -> DataFrame:
    """Parquet under an imposed schema.

    Fields bind by name (ignoring case unless the session is case-sensitive); a
    field missing from the files reads as null; nothing is renamed.
    """
    return spark.read.schema(schema).parquet(*_paths(path))


def scan_glob(spark: SparkSession, pattern: str, fmt: str = "parquet", base_path: str | None = None) -> DataFrame:
    """Reads every file matching a wildcard such as ``root/*/part-*``.

    ``base_path`` keeps ``key=value`` folder names as partition columns.
    """
    reader = spark.read.format(fmt)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(pattern)


def month_window(as_of_year: int, years: int = 5) -> list[int]:
    """The ``yyyyMM`` keys of the ``years`` full calendar years before ``as_of_year``."""
    return [y * 100 + m for y in range(as_of_year - years, as_of_year) for m in range(1, 13)]


def scan_month_range(spark: SparkSession, root: str, as_of_year: int, years: int = 5) -> DataFrame:
    """Reads the ``root/yyyyMM`` folders of the last ``years`` full calendar years.

    For ``as_of_year`` 2024 that is ``201901`` to ``202312``. Only those folders
    are listed, so the scan touches nothing outside the window; a missing month
    folder fails the read.
    """
    base = root.rstrip("/")
    return spark.read.parquet(*[f"{base}/{k}" for k in month_window(as_of_year, years)])


def _parse_folder_date(name: str, date_format: str) -> date | None:
    """The date a folder name spells in ``date_format``, exactly (``2024011`` is not ``yyyyMMdd``)."""
    try:
        parsed = datetime.strptime(name, date_format)
    except ValueError:
        return None
    return parsed.date() if parsed.strftime(date_format) == name else None


# Java-style date patterns accepted for snapshot folder names.
SNAPSHOT_FORMATS = {"yyyyMMdd": "%Y%m%d", "yyyy-MM-dd": "%Y-%m-%d", "yyyyMM": "%Y%m", "yyyy-MM": "%Y-%m"}


def dated_folders(spark: SparkSession, root: str, date_format: str = "yyyyMMdd") -> list[tuple[date, str]]:
    """The child folders of ``root`` named by a date in ``date_format``, with that date, oldest first."""
    py_format = SNAPSHOT_FORMATS.get(date_format, date_format)
    found = [(_parse_folder_date(name, py_format), folder) for name, folder in child_folders(spark, root) if name[:1].isdigit()]
    return sorted((dated for dated in found if dated[0] is not None), key=lambda dated: dated[0])


def latest_snapshot(
    spark: SparkSession,
    root: str,
    date_format: str = "yyyyMMdd",
    marker: str = "_SUCCESS",
    not_before: date | None = None,
) -> str:
    """The newest dated child folder of ``root`` that holds a completion marker.

    Candidates are child folders whose names start with a digit and parse in
    ``date_format`` (dated ``not_before`` or later, when given); they are
    ordered by parsed date, not by listing order. Only folder names and one
    marker check per candidate are read, on the driver. Raises
    ``FileNotFoundError`` when no candidate is complete.
    """
    for taken, folder in reversed(dated_folders(spark, root, date_format)):
        if (not_before is None or taken >= not_before) and exists(spark, folder, marker):
            return folder
    raise FileNotFoundError(f"no complete snapshot folder ({date_format} with {marker}) under {root}")


def scan_snapshots(
    spark: SparkSession, root: str, date_format: str = "yyyyMMdd", fmt: str = "parquet", marker: str = "_SUCCESS"
) -> tuple[DataFrame, list[date]]:
    """Reads all complete dated snapshots under ``root`` in one scan, and lists their dates, oldest first.

    Each row has its snapshot's date as ``snapshot_date``, taken from the name of
    the folder that its file lies in. Raises ``FileNotFoundError`` when no
    snapshot is complete.
    """
    complete = [(taken, folder) for taken, folder in dated_folders(spark, root, date_format) if exists(spark, folder, marker)]
    if not complete:
        raise FileNotFoundError(f"no complete snapshot folder ({date_format} with {marker}) under {root}")
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2)
    rows = spark.read.format(fmt).load([folder for _, folder in complete])
    return rows.withColumn("snapshot_date", F.to_date(folder, date_format)), [taken for taken, _ in complete]


def scan_latest_snapshot(
    spark: SparkSession,
    root: str,
    date_format: str = "yyyyMMdd",
    fmt: str = "parquet",
    not_before: date | None = None,
) -> DataFrame:
    """Reads the newest complete dated snapshot under ``root`` (see ``latest_snapshot``)."""
    return spark.read.format(fmt).load(latest_snapshot(spark, root, date_format, not_before=not_before))
