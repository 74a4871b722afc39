"""Reading sessions per user, kept current as platform events arrive.

Each batch is reduced to item visits (see ``readership.plans.sessions``), which
are what the target holds; no state is kept between batches. Reading the target
joins them into sessions, whatever batches they came from, so an event that
arrives late extends or joins sessions, and one delivered twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readership.plans.sessions import item_visits, reading_sessions
from readership.sources.filesystem import exists
from readership.streaming.events import _start, event_stream
from readership.streaming.upserts import BATCH_COLUMN, batch_writer

VISITS = "primary_user_id string, half_hour bigint, pii string, first bigint, last bigint"


def reading_sessions_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Adds the item visits of newly arrived event files to ``target``; read them with ``read_reading_sessions``."""
    events, write = event_stream(spark, source, fmt, max_files_per_trigger), batch_writer(target)
    writer = events.writeStream.foreachBatch(lambda batch, batch_id: write(item_visits(batch), batch_id))
    return _start(writer, checkpoint, trigger).start()


def _visits(spark: SparkSession, target: str) -> DataFrame:
    if not exists(spark, target):
        return spark.createDataFrame([], VISITS)
    return spark.read.schema(VISITS).parquet(target)


def read_reading_sessions(spark: SparkSession, target: str) -> DataFrame:
    """The sessions of all events that ``reading_sessions_stream`` has seen (none before its first batch)."""
    return reading_sessions(_visits(spark, target))


def compact_sessions(spark: SparkSession, target: str, compacted: str) -> None:
    """Writes the item visits of all batches to a new folder, each once, for the stopped stream to go on with.

    The one batch there takes the highest number so far, so a replay of that batch is skipped.
    """
    last = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0] or 0
    visits = _visits(spark, target).groupBy("primary_user_id", "half_hour", "pii").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    visits.write.mode("errorifexists").parquet(f"{compacted.rstrip('/')}/{BATCH_COLUMN}={last}")
