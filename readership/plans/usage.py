"""Full-text usage rollups from curated monthly usage facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.functions import month_ordinal
from readership.schemas import PLATFORM_USAGE_WIDE
from readership.sources import month_window, scan_csv_infer, scan_month_range, scan_parquet_schema, sink_csv

# Entitlement reasons whose accesses count as usage, exact case-sensitive text.
USAGE_REASONS = (
    "Author", "AuthorShare", "Condition", "OpenArchive", "Package", "Purchased", "SampleCopy",
    "Subscription", "Unsubscribed", "Promotion", "OpenAccess", "SponsoredAccess", "Manuscript",
)
DEFAULT_PLATFORM = 1
DEFAULT_AS_OF_YEAR = 2024


def counted_facts(
    facts: DataFrame,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    reasons: Sequence[str] = USAGE_REASONS,
    platform: int = DEFAULT_PLATFORM,
    years: int = 5,
) -> DataFrame:
    """Facts of the ``years`` full calendar years before ``as_of_year``, allowed reasons, one platform.

    Bare-column comparisons, so all three tests push into the Parquet scan.
    """
    window = month_window(as_of_year, years)
    return facts.where(
        F.col("date_month").between(window[0], window[-1])
        & F.col("entitlement_reason").isin(list(reasons))
        & (F.col("report_platform_id") == platform)
    )


def monthly_usage(
    facts: DataFrame,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    reasons: Sequence[str] = USAGE_REASONS,
    platform: int = DEFAULT_PLATFORM,
) -> DataFrame:
    """Full-text accesses per month, account and item; null when every count is null."""
    kept = counted_facts(facts, as_of_year, reasons, platform)
    return kept.groupBy("date_month", "account_id", "publisher_item_id").agg(
        F.sum("fta_count").alias("fta_count")
    )


def monthly_usage_job(
    spark: SparkSession,
    root: str,
    target: str,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    reasons: Sequence[str] = USAGE_REASONS,
    platform: int = DEFAULT_PLATFORM,
    mode: str = "overwrite",
    single_file: bool = False,
) -> DataFrame:
    """Reads the 60 ``root/yyyyMM`` month folders and writes CSV with a header.

    A missing month folder fails the job. ``mode="overwrite"`` replaces
    earlier output. Part files are written in parallel; ``single_file=True``
    merges them into one file, written by one task after the parallel
    aggregation, which suits report-sized results only.
    """
    facts = scan_month_range(spark, root, as_of_year)
    usage = monthly_usage(facts, as_of_year, reasons, platform)
    sink_csv(usage, target, header=True, mode=mode, single_file=single_file, shuffle=True)
    return usage


def usage_reason_audit(
    facts: DataFrame, reasons: Sequence[str] = USAGE_REASONS, platform: int = DEFAULT_PLATFORM
) -> DataFrame:
    """Rows, accesses and platform rows per month and entitlement reason, flagging counted reasons."""
    audit = facts.groupBy("date_month", "entitlement_reason").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("fta_count").alias("fta_count"),
        F.count_if(F.col("report_platform_id") == platform).alias("platform1_rows"),
    )
    allowed = F.coalesce(F.col("entitlement_reason").isin(list(reasons)), F.lit(False))
    return audit.withColumn("allowed", allowed)


def account_super_accounts(account_platforms: DataFrame) -> DataFrame:
    """Distinct (account_id, super_account_id) pairs of the account view, as 64-bit ids."""
    pairs = account_platforms.select(
        F.col("ACCOUNT_ID").try_cast("long").alias("account_id"),
        F.col("SUPER_ACCOUNT_ID").try_cast("long").alias("super_account_id"),
    )
    return pairs.where(F.col("account_id").isNotNull() & F.col("super_account_id").isNotNull()).distinct()


def super_account_usage(
    facts: DataFrame,
    account_platforms: DataFrame,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    reasons: Sequence[str] = USAGE_REASONS,
    platform: int = DEFAULT_PLATFORM,
) -> DataFrame:
    """Monthly accesses rolled up from accounts to their super accounts.

    Plan shape: facts are summed per (account, month) before the join, so a hot
    account enters the join as at most one row per month; an account under two
    super accounts counts in both.
    """
    kept = counted_facts(facts, as_of_year, reasons, platform)
    per_account = kept.groupBy("account_id", "date_month").agg(F.sum("fta_count").alias("fta_count"))
    joined = per_account.join(account_super_accounts(account_platforms), on="account_id", how="inner")
    return joined.groupBy("super_account_id", "date_month").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("fta_count").alias("fta_count"),
    )


def read_platform_usage_wide(spark: SparkSession, path) -> DataFrame:
    """The wide yearly platform-usage file under its declared 22-column schema."""
    return scan_parquet_schema(spark, path, PLATFORM_USAGE_WIDE)


MONTH_COLUMNS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def platform_usage_monthly(wide: DataFrame) -> DataFrame:
    """The wide yearly platform usage as one row per account, usage type and month.

    Usage types are compared in lower case. Months without a value give no row,
    a 0 is a value; ``departments`` counts those with a value. Values are
    summed per department first, which spreads a large account.
    """
    months = (
        F.struct((F.col("Year").cast("long") * 100 + i).alias("date_month"), F.col(name).cast("double").alias("value"))
        for i, name in enumerate(MONTH_COLUMNS, 1)
    )
    keys = ["account_number", "usage_type", "date_month"]
    values = wide.select(
        F.col("Account_Number").alias("account_number"), F.lower("Type").alias("usage_type"), "Dept_ID", F.inline(F.array(*months))
    ).where("value is not null")
    per_department = values.groupBy(*keys, "Dept_ID").agg(F.sum("value").alias("usage"))
    return per_department.groupBy(*keys).agg(F.sum("usage").alias("usage"), F.count("Dept_ID").alias("departments"))


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def dataset_destinations(
    spark: SparkSession, path: str, columns: Sequence[str] = ("id", "table_name", "s3_destination")
) -> DataFrame:
    """Reads a dataset-definition CSV with inferred types and lists each dataset's destination."""
    return scan_csv_infer(spark, path, list(columns))


def account_usage_trend(
    facts: DataFrame,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    reasons: Sequence[str] = USAGE_REASONS,
    platform: int = DEFAULT_PLATFORM,
) -> DataFrame:
    """Counted full-text accesses per account and month, with the month before and the change.

    ``previous_fta`` is the account's figure for the calendar month before
    (null when that month has no row), ``change`` the difference. Facts are
    summed per (account, month) first, so the window over an account holds
    at most one row per month of the window, whatever the account's volume.
    """
    kept = counted_facts(facts, as_of_year, reasons, platform)
    monthly = kept.groupBy("account_id", "date_month").agg(F.sum("fta_count").alias("fta_count"))
    ordinal = month_ordinal("date_month")
    by_month = Window.partitionBy("account_id").orderBy("date_month")
    previous = F.when(F.lag(ordinal).over(by_month) == ordinal - 1, F.lag("fta_count").over(by_month))
    return monthly.withColumn("previous_fta", previous).withColumn(
        "change", F.col("fta_count") - F.col("previous_fta")
    )
