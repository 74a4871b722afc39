"""The most downloaded items of months and years, from small summaries that add up.

The summary of a month holds its ``KEPT`` most downloaded items with their
exact counts. Any other item has less than one in ``KEPT`` of the month's
downloads, so a year's sum over its months' summaries falls short of the exact
number by less than one in ``KEPT`` of the year's downloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readership.plans.downloads import download_events
from readership.session import materialize

KEPT = 100_000
PARTS = 64  # a month's items are ranked in this many parts first


def _highest(counts: DataFrame, n: int, *keys: str | Column) -> DataFrame:
    """The ``n`` rows with the most downloads for each value of ``keys``, ties by item."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("downloads"), "pii"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")


def monthly_summaries(events: DataFrame, kept: int = KEPT) -> DataFrame:
    """The most downloaded items of every month, as (date_month, pii, downloads)."""
    downloads = download_events(events).where("pii != '' and date_month is not null")
    counts = downloads.groupBy("date_month", "pii").agg(F.count(F.lit(1)).alias("downloads"))
    part = F.pmod(F.xxhash64("pii"), F.lit(PARTS)).alias("part")
    return _highest(_highest(counts, kept, "date_month", part), kept, "date_month")


def top_items(summaries: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most downloaded items of every month and every year that the summaries cover."""
    by_month = summaries.select(F.date_format("date_month", "yyyy-MM").alias("period"), "pii", "downloads")
    by_year = summaries.groupBy(F.date_format("date_month", "yyyy").alias("period"), "pii").agg(F.sum("downloads").alias("downloads"))
    return _highest(by_month.union(by_year), n, "period")


def top_items_monthly(events: DataFrame, n: int = 100) -> DataFrame:
    """Stores every month's summary, then ranks the items of months and years from the stored ones."""
    return top_items(materialize(monthly_summaries(events), "item-summaries"), n)
