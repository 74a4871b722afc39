"""Incremental jobs over the arriving platform event log.

Each job reads new files of a folder as a stream, applies the same
transformation as its batch counterpart, and records progress in a checkpoint
folder, so a stopped job restarts where it left off without losing or
repeating output. ``trigger`` defaults to ``availableNow``: process what has
arrived, in as many micro-batches as the source allows, then stop; pass
``{"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readership.plans.downloads import DEFAULT_RULES, DownloadRules, download_events, with_event_month
from readership.schemas import USAGE_EVENT_COLUMNS, USAGE_EVENT_MONTHLY, USAGE_EVENT_TEXT
from readership.sources.filesystem import exists
from readership.streaming.upserts import batch_writer, read_latest

AVAILABLE_NOW = {"availableNow": True}
FILES_PER_MONTH = 8
MONTHLY_DOWNLOADS = "date_month date, total bigint"


def event_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    sep: str = "\t",
) -> DataFrame:
    """Event files arriving in ``source`` as a stream of the 21 text columns.

    ``fmt`` is ``parquet`` or ``csv``; CSV files are headerless, split on
    ``sep``, and keep outer spaces. ``max_files_per_trigger`` bounds the size
    of each micro-batch.
    """
    reader = spark.readStream.schema(USAGE_EVENT_TEXT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = (
            reader.option("sep", sep)
            .option("header", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")  # a row with another number of fields fails the batch
            .option("columnPruning", "false")
        )
    return reader.format(fmt).load(source)


def _start(writer, checkpoint: str, trigger: dict | None):
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))


def download_events_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    rules: DownloadRules = DEFAULT_RULES,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends the download events of newly arrived files, with their month, to ``target`` (Parquet).

    The file sink commits each batch atomically through its metadata log, so
    readers of ``target`` see each kept row exactly once.
    """
    events = event_stream(spark, source, fmt, max_files_per_trigger)
    writer = download_events(events, rules).writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, trigger).start(target)


def monthly_downloads_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    rules: DownloadRules = DEFAULT_RULES,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running download counts per month, kept in the checkpointed state store.

    No watermark is set: events arriving months late still update their
    month. Each batch's updated totals go to ``target`` through
    ``batch_writer``; read them with ``read_monthly_downloads``.
    """
    events = event_stream(spark, source, fmt, max_files_per_trigger)
    totals = download_events(events, rules).groupBy("date_month").agg(F.count("pii").alias("total"))
    writer = totals.writeStream.outputMode("update").foreachBatch(batch_writer(target))
    return _start(writer, checkpoint, trigger).start()


def read_monthly_downloads(spark: SparkSession, target: str) -> DataFrame:
    """Current running totals written by ``monthly_downloads_stream``."""
    return read_latest(spark, target, ["date_month"], MONTHLY_DOWNLOADS).select("date_month", "total")


def usage_events_ingest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingests headerless tab-separated event files into Parquet partitioned by month.

    Empty fields become null; rows without a month land in the default
    (null) partition. Each batch writes at most ``FILES_PER_MONTH`` files for a
    month, so a busy month is still spread over several tasks.
    """
    events = event_stream(spark, source, "csv", max_files_per_trigger)
    part = F.pmod(F.xxhash64("timestamp", "pii", "primary_user_id"), F.lit(FILES_PER_MONTH))
    writer = (
        with_event_month(events)
        .repartition("date_month", part)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("date_month")
    )
    return _start(writer, checkpoint, trigger).start(target)


def read_ingested_events(spark: SparkSession, target: str) -> DataFrame:
    """The table written by ``usage_events_ingest_stream``, columns in file order (empty before any batch)."""
    if not exists(spark, target):
        return spark.createDataFrame([], USAGE_EVENT_MONTHLY)
    return spark.read.schema(USAGE_EVENT_MONTHLY).parquet(target).select(
        *USAGE_EVENT_COLUMNS, "date_month"
    )


def usage_events_dedup_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Appends each distinct event row once, even when its copy arrives in a later batch.

    The SHA-256 digest of each seen row is remembered in the state store
    without expiry, because a copy may arrive at any later time. Point
    ``spark.sql.streaming.stateStore.providerClass`` at the RocksDB provider
    so that state lives on local disk rather than the executor heap.
    """
    events = event_stream(spark, source, fmt, max_files_per_trigger)
    row = F.to_json(F.struct(*USAGE_EVENT_COLUMNS), {"ignoreNullFields": "false"})
    distinct = events.withColumn("_digest", F.unhex(F.sha2(row, 256))).dropDuplicates(["_digest"]).drop("_digest")
    writer = distinct.writeStream.format("parquet").outputMode("append")
    return _start(writer, checkpoint, trigger).start(target)
