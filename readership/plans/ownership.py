"""Who owned each account when, rebuilt from dated snapshots of the account mapping."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.plans.usage import monthly_usage
from readership.sources import scan_snapshots


def owner_periods(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Unbroken periods of one owner per account: account_id, customer_id, valid_from, valid_to.

    ``snapshots`` has account_id, customer_id and snapshot_date; ``dates`` are
    the dates of all complete snapshots, so that an account missing from one
    has no owner until the next. A snapshot holds from the first day of its
    month to that of the next one's; of several in a month the last counts.
    ``valid_to`` is null for periods that still hold. An account with several
    owners in one snapshot counts for the first in text order. The window
    orders at most one row per snapshot of an account.
    """
    months = {taken.replace(day=1): taken for taken in sorted(dates)}
    places = {taken: i for i, taken in enumerate(months.values())}
    starts = F.array(*(F.lit(month) for month in months))
    place = F.create_map(*(F.lit(x) for pair in places.items() for x in pair))[F.col("snapshot_date")]
    owners = snapshots.select("account_id", "customer_id", place.alias("place")).where("place is not null and account_id is not null")
    owners = owners.groupBy("account_id", "place").agg(F.min("customer_id").alias("customer_id"))
    in_order = Window.partitionBy("account_id").orderBy("place")
    goes_on = (F.lag("place").over(in_order) == F.col("place") - 1) & F.lag("customer_id").over(in_order).eqNullSafe(F.col("customer_id"))
    numbered = owners.withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("begins").over(in_order))
    periods = numbered.groupBy("account_id", "period", "customer_id").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    return periods.select(
        "account_id", "customer_id", F.get(starts, F.col("first")).alias("valid_from"), F.get(starts, F.col("last") + 1).alias("valid_to")
    )


def credit_usage(periods: DataFrame, usage: DataFrame) -> DataFrame:
    """Adds ``fta_count``: the full-text accesses of the months in which each period held, 0 if none.

    ``usage`` has account_id, date_month (yyyyMM) and fta_count. It is summed
    per account and month first, so the as-of join meets a busy account once a month.
    """
    monthly = usage.groupBy(F.col("account_id").cast("string").alias("account_id"), "date_month").agg(F.sum("fta_count").alias("fta_count"))
    monthly = monthly.withColumn("month", F.try_to_date(F.col("date_month").cast("string"), "yyyyMM"))
    held = (F.col("u.month") >= F.col("p.valid_from")) & (F.col("p.valid_to").isNull() | (F.col("u.month") < F.col("p.valid_to")))
    credited = periods.alias("p").join(monthly.alias("u"), (F.col("p.account_id") == F.col("u.account_id")) & held, "left")
    total = F.coalesce(F.sum("u.fta_count"), F.lit(0)).alias("fta_count")
    return credited.groupBy("p.account_id", "p.customer_id", "p.valid_from", "p.valid_to").agg(total)


def account_history(spark: SparkSession, snapshots: str, facts: DataFrame, date_format: str = "yyyyMMdd") -> DataFrame:
    """Owners of every account over time with the usage credited to each, from the snapshot folders under a root.

    Snapshots without a completion marker do not count.
    """
    rows, dates = scan_snapshots(spark, snapshots, date_format)
    return credit_usage(owner_periods(rows, dates), monthly_usage(facts))
