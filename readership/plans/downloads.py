"""Download events from the raw platform event log.

A download is an event with an item id, an accepted return code, and a key
event, article format, object and activity on the allow-lists. All tests are
exact, case-sensitive text comparisons, so they run as plain filters in the
scan stage (and push into Parquet where the column is bare).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.functions import epoch_month_start, epoch_seconds
from readership.schemas import USAGE_EVENT_COLUMNS
from readership.sources import scan_csv_positional, sink_csv
from readership.sources.head import scan_parquet_head


@dataclass(frozen=True)
class DownloadRules:
    """Allow- and deny-lists that define a download event (exact text)."""

    denied_codes: tuple[str, ...] = ("301", "404")
    key_events: tuple[str, ...] = (
        "ArticleURLrequestPage", "ArticleURL", "MiamiImageURLrequestPage",
        "ArticleURLchapterView", "MiamiImageURLchapterView", "MiamiImageURL",
        "ArticleURLrequestExcerpt", "MiamiImageURLrequestPDF", "MiamiImageURLdownloadPDF",
    )
    formats: tuple[str, ...] = ("pdf", "html")
    objects: tuple[str, ...] = ("ArticleURL", "MiamiImageURL")
    activities: tuple[str, ...] = (
        "requestPage", "requestExcerpt", "chapterView", "requestPDF", "downloadPDF",
    )

    def checks(self) -> list[tuple[str, Column]]:
        """(rule name, passing condition) in the order rules are audited.

        Each condition is false, never null, for a null field.
        """
        def allowed(name: str, values: tuple[str, ...]) -> Column:
            return F.col(name).isNotNull() & F.col(name).isin(list(values))

        code = F.col("return_code")
        return [
            ("pii", F.col("pii").isNotNull()),
            ("return_code", code.isNotNull() & ~code.isin(list(self.denied_codes))),
            ("key_event", allowed("key_event", self.key_events)),
            ("article_format", allowed("article_format", self.formats)),
            ("object", allowed("object", self.objects)),
            ("activity", allowed("activity", self.activities)),
        ]

    def condition(self) -> Column:
        """All rules at once."""
        cond = None
        for _, c in self.checks():
            cond = c if cond is None else cond & c
        return cond


DEFAULT_RULES = DownloadRules()


def read_usage_events(spark: SparkSession, paths, null_value: str | None = None) -> DataFrame:
    """Headerless tab-separated event files as 21 text columns by position."""
    return scan_csv_positional(spark, paths, USAGE_EVENT_COLUMNS, sep="\t", null_value=null_value)


def with_event_month(events: DataFrame) -> DataFrame:
    """Adds ``date_month``: first day of the UTC month of the epoch-seconds ``timestamp``."""
    return events.withColumn("date_month", epoch_month_start("timestamp"))


def download_events(events: DataFrame, rules: DownloadRules = DEFAULT_RULES) -> DataFrame:
    """Download events, all 21 columns unchanged plus their month; repeats kept."""
    return with_event_month(events.where(rules.condition()))


def monthly_downloads(events: DataFrame, rules: DownloadRules = DEFAULT_RULES) -> DataFrame:
    """Download events per calendar month; a null month is a group of its own."""
    return (
        download_events(events, rules)
        .groupBy("date_month")
        .agg(F.count("pii").alias("total"))
    )


def download_rule_audit(events: DataFrame, rules: DownloadRules = DEFAULT_RULES) -> DataFrame:
    """Rows per first failed rule, or ``kept`` when all pass; sums to the input count."""
    first_failure = F.lit("kept")
    for name, passing in reversed(rules.checks()):
        first_failure = F.when(~passing, F.lit(name)).otherwise(first_failure)
    return events.select(first_failure.alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("rows"))


def account_monthly_downloads(events: DataFrame, rules: DownloadRules = DEFAULT_RULES) -> DataFrame:
    """Downloads and distinct non-empty items per account and month.

    Plan shape: items are first reduced to distinct (account, month, item)
    with a per-group row count, so the hot account is spread over its items
    before the final per-account aggregate.
    """
    kept = download_events(events, rules).select(
        "primary_account_id", "date_month", "pii"
    )
    per_item = kept.groupBy("primary_account_id", "date_month", "pii").agg(
        F.count(F.lit(1)).alias("downloads")
    )
    item = F.when(F.col("pii") != "", F.col("pii"))
    return per_item.groupBy("primary_account_id", "date_month").agg(
        F.sum("downloads").alias("downloads"),
        F.count(item).alias("items"),
    )


def event_title_report(events: DataFrame, rules: DownloadRules = DEFAULT_RULES, double_click: int = 30) -> DataFrame:
    """Monthly item requests per account and ISSN, with double clicks and repeated deliveries counted once.

    A user's requests for one item that follow each other within
    ``double_click`` seconds are one request, at the time of the last. Requests
    without a user (null, empty or ``-1``) count one by one. Unique requests are
    those for different items, users or hours. A user's clicks are first
    reduced to distinct seconds, which bounds what the window has to order.
    """
    second = epoch_seconds("timestamp")
    requests = download_events(events, rules).where((F.col("pii") != "") & second.isNotNull())
    named = F.coalesce(~F.col("primary_user_id").isin("", "-1"), F.lit(False))
    keys = [
        (F.year("date_month") * 100 + F.month("date_month")).alias("date_month"),
        F.col("primary_account_id").alias("account_id"),
        F.col("issn"),
    ]
    clicks = requests.where(named).select(*keys, "primary_user_id", "pii", second.alias("second")).distinct()
    item = Window.partitionBy("primary_user_id", "account_id", "issn", "pii").orderBy("second")
    following = F.lead("second").over(item) - F.col("second")
    counted = clicks.withColumn("following", following).where(F.col("following").isNull() | (F.col("following") > double_click))
    by_user = (
        counted.groupBy("date_month", "account_id", "issn", "primary_user_id", "pii", F.floor(F.col("second") / 3600))
        .agg(F.count(F.lit(1)).alias("total"))
        .select("date_month", "account_id", "issn", "total", F.lit(1).cast("long").alias("unique"))
    )
    by_nobody = requests.where(~named).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
    return (
        by_user.unionByName(by_nobody.withColumn("unique", F.col("total")))
        .groupBy("date_month", "account_id", "issn")
        .agg(F.sum("total").alias("total_item_requests"), F.sum("unique").alias("unique_item_requests"))
    )


def usage_events_distinct(events: DataFrame) -> DataFrame:
    """One row per distinct event row over all 21 columns; null equals null."""
    return events.select(*USAGE_EVENT_COLUMNS).distinct()


def smaller_event_dataset(events: DataFrame, n: int = 10000) -> DataFrame:
    """A development cut of ``min(n, rows)`` event rows; which rows is left open.

    Over a whole large table prefer ``scan_parquet_head``, which opens only
    the leading files; a ``limit`` here gathers up to ``n`` rows from every
    input partition into one task.
    """
    return events.select(*USAGE_EVENT_COLUMNS).limit(n)


def download_events_job(
    spark: SparkSession, event_paths, target: str, null_value: str | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Reads headerless event files and writes download events as CSV with a header.

    ``mode="overwrite"`` replaces earlier output. ``null_value`` names the
    files' null marker, if any. Returns the written rows.
    """
    kept = download_events(read_usage_events(spark, event_paths, null_value))
    sink_csv(kept, target, header=True, mode=mode)
    return kept


def smaller_event_dataset_job(
    spark: SparkSession, events_parquet: str, target: str, n: int = 10000, mode: str = "overwrite"
) -> DataFrame:
    """Writes a cut of ``n`` event rows as one CSV file with a header.

    Only the leading Parquet files needed to hold ``n`` rows are read.
    ``mode="overwrite"`` replaces earlier output.
    """
    cut = smaller_event_dataset(scan_parquet_head(spark, events_parquet, n), n)
    sink_csv(cut, target, header=True, mode=mode, single_file=True)
    return cut
