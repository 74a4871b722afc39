"""A folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from a folder holding ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
