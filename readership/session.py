"""Session-level helpers: intermediates stored in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from readership.sources.filesystem import file_system, hadoop_path

SHARED_FOLDER = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_copies: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # folders written by materialize in this process


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which driver and executors share.

    Where it is unset, a session that runs in one process on this machine gets
    a temporary folder; on a cluster no local folder would do, so that is an
    error.
    """
    folder = spark.conf.get(SHARED_FOLDER, None)
    if not folder:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"set {SHARED_FOLDER} to a folder that the driver and all executors share")
        folder = _local_folder()
    return folder.rstrip("/")


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="readership-")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, inside the shared folder."""
    return f"{shared_folder(spark)}/readership-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Computes ``df`` once and returns it as read back from Parquet in the shared folder.

    Use it where one intermediate feeds several branches of a plan that Spark
    would otherwise recompute, and to cut long lineages so a lost executor does
    not replay them. Readers of the copy fetch only the columns they need. The
    shuffle files behind it are dropped once it is written.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    copy = spark.read.schema(df.schema).parquet(path)
    _copies[copy] = path
    return copy


def discard(copy: DataFrame) -> None:
    """Deletes the files of a DataFrame that ``materialize`` returned.

    Call it once everything computed from the copy has been stored in turn, as
    in a loop whose every step needs only the step before. Other DataFrames,
    and copies discarded already, are left alone.
    """
    path = _copies.pop(copy, None)
    if path:
        file_system(copy.sparkSession, path).delete(hadoop_path(copy.sparkSession, path), True)
