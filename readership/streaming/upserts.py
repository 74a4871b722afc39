"""A replay-safe sink for running aggregates emitted in update mode.

Update mode emits, per micro-batch, the new running value of every key the
batch touched. ``batch_writer`` stores those rows under ``<target>/batch=<id>``.
A batch replayed after a failure finds its folder already committed (it holds
the success marker) and is skipped, so nothing is lost, doubled or deleted.
``read_latest`` resolves the current value of each key as the row from its
highest batch; ``compact`` folds all batches into a new folder, which keeps
reads cheap on long-running streams.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readership.sources.filesystem import exists

BATCH_COLUMN = "batch"


def batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch's updated rows to its own folder.

    Replays of a committed batch are skipped; the streaming checkpoint
    guarantees a replayed batch carries the same rows. Commits are recognised
    by Hadoop's ``_SUCCESS`` marker, so it must stay enabled (the default).
    """
    base = target.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{base}/{BATCH_COLUMN}={batch_id}"
        if exists(batch.sparkSession, folder, "_SUCCESS"):
            return
        batch.write.mode("append").parquet(folder)

    return write


def read_latest(
    spark: SparkSession, target: str, keys: Sequence[str], schema: StructType | str | None = None
) -> DataFrame:
    """The current row of every key: the one written by the highest batch.

    Keys are compared null-safely, so a null key is a group of its own.
    Before the first batch is written the result is empty, with ``schema``
    (keys and values) when given.
    """
    if schema is not None and not exists(spark, target):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(target)
    values = [c for c in stored.columns if c not in keys and c != BATCH_COLUMN]
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def compact(spark: SparkSession, target: str, compacted: str, keys: Sequence[str]) -> DataFrame:
    """Writes the current rows of ``target`` to a new folder ``compacted`` as one batch.

    The batch takes the highest number so far, so the stopped stream can go on
    with ``compacted`` as its target and the same checkpoint: a replay of that
    batch is skipped, later ones win. ``target`` is left as it is, hence a
    compaction that was stopped is simply run again into another new folder.
    Fails if the rows read back differ from those before. Returns the compacted rows.
    """
    latest = read_latest(spark, target, keys)
    row = F.to_json(F.struct(*latest.columns), {"ignoreNullFields": "false"})
    digest = [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(row).cast("decimal(38,0)")).alias("hashes")]
    last = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0] or 0
    before = Observation()
    latest.observe(before, *digest).write.mode("errorifexists").parquet(f"{compacted.rstrip('/')}/{BATCH_COLUMN}={last}")
    stored = spark.read.parquet(compacted).drop(BATCH_COLUMN)
    if stored.agg(*digest).first().asDict() != before.get:
        raise RuntimeError(f"the totals in {compacted} differ from those in {target}")
    return stored
