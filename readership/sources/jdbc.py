"""Database tables over JDBC: partitioned reads and truncate-then-load writes.

The caller supplies the JDBC driver on the classpath and the connection
properties; nothing here names a database product.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    fetchsize: int = 100,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Reads a table or view.

    Without partition bounds the read is one task over one connection; give a
    numeric ``partition_column`` with bounds and ``num_partitions`` to split it
    into parallel range queries. ``fetchsize`` sets rows per round trip.
    Filters on the result are pushed into the database's ``WHERE`` clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetchsize))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def sink_jdbc_truncate(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Replaces every row of an existing table, keeping its definition.

    The table is truncated, then each partition inserts its rows in batches
    over its own connection; ``num_partitions`` caps concurrent connections.
    Truncate-then-load is not atomic: a failure part way leaves a partial
    table, and rerunning the load repairs it.
    """
    w = df.write.format("jdbc").mode("overwrite").option("truncate", "true")
    w = w.option("url", url).option("dbtable", table).option("batchsize", str(batchsize))
    if num_partitions is not None:
        w = w.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
