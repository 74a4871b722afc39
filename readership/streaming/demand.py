"""Monthly demand totals maintained incrementally as title report files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from readership.plans.demand import DEFAULT_AS_OF, EXCLUDED_PLATFORM, Month, demand_monthly_totals, normalize_title_report
from readership.schemas import TITLE_REPORT_TEXT
from readership.streaming.upserts import batch_writer, read_latest

MONTHLY_KEYS = ["account_id", "issn", "date_month"]
MONTHLY_TOTALS = "account_id int, issn string, date_month int, total_fta bigint, total_ta bigint"


def title_report_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    sep: str = "\t",
) -> DataFrame:
    """Title report files arriving in ``source`` as a stream of the 18 text columns."""
    reader = spark.readStream.schema(TITLE_REPORT_TEXT)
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


def demand_monthly_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    as_of: Month = DEFAULT_AS_OF,
    excluded_platform: int = EXCLUDED_PLATFORM,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running monthly requests and turnaways per account, ISSN and month.

    The same typing and filters as the batch job; sums live in the
    checkpointed state store and each batch's updated keys go to ``target``.
    Read the current totals with ``read_demand_monthly``.
    """
    raw = title_report_stream(spark, source, fmt, max_files_per_trigger)
    totals = demand_monthly_totals(normalize_title_report(raw), as_of, excluded_platform)
    writer = totals.writeStream.outputMode("update").foreachBatch(batch_writer(target))
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_demand_monthly(spark: SparkSession, target: str) -> DataFrame:
    """Current totals written by ``demand_monthly_stream``."""
    return read_latest(spark, target, MONTHLY_KEYS, MONTHLY_TOTALS).select(*MONTHLY_KEYS, "total_fta", "total_ta")
