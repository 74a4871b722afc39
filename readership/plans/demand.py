"""Unmet demand: turnaways of journal titles per account over trailing horizons.

The monthly title report arrives as headerless tab-separated text. It is typed
leniently (``normalize_title_report``), narrowed to regular journal access,
summed per account, ISSN and month (``demand_monthly_totals``), and rolled up
into trailing 6/12/24/36-month turnaway totals (``trailing_demand``). Rollups
to journal families and institutions build on that report.

Plan shape: the monthly totals are one hash aggregation with map-side partial
sums, so the shuffle carries at most one row per (account, ISSN, month) per
task. The trailing report is a second, much smaller aggregation; conditional
sums replace any per-row list parsing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.functions import month_key, month_offset, parse_int, parse_report_date
from readership.operators import join_lookup
from readership.schemas import TITLE_REPORT_COLUMNS, TITLE_REPORT_COUNTS
from readership.sources import scan_csv_positional, sink_csv, sink_parquet


@dataclass(frozen=True)
class Month:
    """A calendar month, the as-of point of a demand report."""

    year: int
    month: int

    def __post_init__(self) -> None:
        if not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1 to 12, got {self.month}")

    @classmethod
    def parse(cls, text: str) -> "Month":
        """``"2023-08"`` to ``Month(2023, 8)``."""
        y, m = text.split("-")
        return cls(int(y), int(m))


# Defaults of the demand report: as-of month, horizons in months, excluded platform.
DEFAULT_AS_OF = Month(2023, 8)
DEFAULT_HORIZONS = (6, 12, 24, 36)
EXCLUDED_PLATFORM = 10


def read_title_report(spark: SparkSession, paths, null_value: str | None = None) -> DataFrame:
    """Headerless tab-separated title report files as 18 text columns by position."""
    return scan_csv_positional(spark, paths, TITLE_REPORT_COLUMNS, sep="\t", null_value=null_value)


def normalize_title_report(raw: DataFrame) -> DataFrame:
    """The 18 text columns of the title report typed into 19 columns.

    ``date`` is the exact ``yyyy-MM-dd`` text as a date (a day past month end
    clamps to the last day), ``date_month`` the ``yyyyMM`` key (null when the
    text has none), ``yop`` a lenient integer defaulting to 9999, ids and
    counts lenient integers defaulting to 0; descriptive text is unchanged.
    One output row per input row.
    """
    ints = {c: parse_int(c, 0).alias(c) for c in ["account_id", "report_platform_id", *TITLE_REPORT_COUNTS]}
    return raw.select(
        parse_report_date("date_month").alias("date"),
        month_key("date_month").alias("date_month"),
        ints["account_id"],
        ints["report_platform_id"],
        "issn",
        "isbn",
        parse_int("yop", 9999).alias("yop"),
        "section_type",
        "data_type",
        "access_type",
        "access_method",
        *[ints[c] for c in TITLE_REPORT_COUNTS],
    )


def title_report_rejects(raw: DataFrame) -> DataFrame:
    """Title report rows whose date text yields no month key, with ``reason``.

    These are exactly the rows that ``normalize_title_report`` gives a null
    ``date_month``; the demand jobs leave them out instead of failing.
    """
    return raw.where(month_key("date_month").isNull()).select(
        *TITLE_REPORT_COLUMNS, F.lit("no_month_key").alias("reason")
    )


def regular_journal_rows(
    typed: DataFrame, as_of: Month = DEFAULT_AS_OF, excluded_platform: int = EXCLUDED_PLATFORM
) -> DataFrame:
    """Typed rows of regular journal access from January of ``as_of.year - 4`` on.

    ``data_type`` and ``access_method`` are compared upper-cased but not
    trimmed; rows without a month key and rows of ``excluded_platform`` drop.
    """
    return typed.where(
        F.col("date_month").isNotNull()
        & (F.upper("data_type") == "JOURNAL")
        & (F.upper("access_method") == "REGULAR")
        & (F.col("report_platform_id") != excluded_platform)
        & (F.col("date_month") > (as_of.year - 4) * 100)
    )


def _turnaways() -> Column:
    return F.col("limit_exceeded").cast("long") + F.col("no_license").cast("long")


def demand_monthly_totals(
    typed: DataFrame, as_of: Month = DEFAULT_AS_OF, excluded_platform: int = EXCLUDED_PLATFORM
) -> DataFrame:
    """Monthly full-text requests and turnaways per account and ISSN.

    One row per (account_id, issn, date_month) of kept rows; a null ISSN is a
    group of its own. Sums are 64-bit.
    """
    rows = regular_journal_rows(typed, as_of, excluded_platform)
    return rows.groupBy("account_id", "issn", "date_month").agg(
        F.sum(F.col("total_item_requests").cast("long")).alias("total_fta"),
        F.sum(_turnaways()).alias("total_ta"),
    )


def _horizon_sums(offset: Column, value: Column, horizons: Sequence[int]) -> list[Column]:
    if len(set(horizons)) != len(horizons) or any(h < 0 for h in horizons):
        raise ValueError(f"horizons must be distinct and not negative, got {list(horizons)}")
    zero = F.lit(0).cast("long")
    return [
        F.sum(F.when(F.abs(offset) <= h, value).otherwise(zero)).alias(f"m{h}") for h in horizons
    ]


def trailing_demand(
    monthly: DataFrame, as_of: Month = DEFAULT_AS_OF, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """Trailing turnaway totals per account and ISSN from ``demand_monthly_totals``.

    The offset of a month is counted from the month after ``as_of``; ``mH``
    sums the months with ``|offset| <= H``, so months after ``as_of`` count
    too. ``Month_ta_List`` lists ``offset:total`` per month, sorted as text.
    A group whose months are all beyond every horizon stays, with zeros.
    """
    offset = month_offset("date_month", as_of.year, as_of.month)
    entry = F.concat(offset.cast("string"), F.lit(":"), F.col("total_ta").cast("string"))
    return monthly.groupBy("account_id", "issn").agg(
        F.array_sort(F.collect_list(entry)).alias("Month_ta_List"),
        *_horizon_sums(offset, F.col("total_ta"), horizons),
    )


def turnaway_horizons(
    typed: DataFrame,
    as_of: Month = DEFAULT_AS_OF,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    excluded_platform: int = EXCLUDED_PLATFORM,
) -> DataFrame:
    """Trailing turnaway totals for any as-of month and horizon list, without the month list.

    One aggregation straight from the kept rows: each row's turnaways are added
    to every horizon it falls in, so a single shuffle suffices.
    """
    rows = regular_journal_rows(typed, as_of, excluded_platform)
    offset = month_offset("date_month", as_of.year, as_of.month)
    return rows.groupBy("account_id", "issn").agg(*_horizon_sums(offset, _turnaways(), horizons))


def demand_report(
    raw: DataFrame, as_of: Month = DEFAULT_AS_OF, horizons: Sequence[int] = DEFAULT_HORIZONS
) -> DataFrame:
    """The trailing demand report straight from the 18 raw text columns."""
    monthly = demand_monthly_totals(normalize_title_report(raw), as_of)
    report = trailing_demand(monthly, as_of, horizons)
    return report.select("account_id", "issn", "Month_ta_List", *[f"m{h}" for h in horizons])


def trailing_demand_job(
    spark: SparkSession,
    report_paths,
    as_of: Month = DEFAULT_AS_OF,
    horizons: Sequence[int] = DEFAULT_HORIZONS,
    null_value: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reads headerless title report files and returns the trailing demand report.

    Rows without a month key are left out; with ``strict=True`` the job
    instead fails with the number of such rows (one counting pass first).
    """
    raw = read_title_report(spark, report_paths, null_value)
    if strict:
        rejected = title_report_rejects(raw).count()
        if rejected:
            raise ValueError(f"{rejected} title report rows have no month key")
    return demand_report(raw, as_of, horizons)


def title_report_to_parquet(
    spark: SparkSession,
    report_paths,
    target: str,
    rejects_target: str | None = None,
    null_value: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Converts headerless tab-separated title report files into typed Parquet.

    ``mode="overwrite"`` replaces earlier output. When ``rejects_target`` is
    given, rows without a month key are written there beside the typed report
    (as Parquet) and the job still succeeds. Returns the typed table as written.
    """
    raw = read_title_report(spark, report_paths, null_value)
    sink_parquet(normalize_title_report(raw), target, mode=mode)
    if rejects_target is not None:
        sink_parquet(title_report_rejects(raw), rejects_target, mode=mode)
    return spark.read.parquet(target)


# --- Rollups of the trailing report -------------------------------------------------


def issn_titles(sources: DataFrame) -> DataFrame:
    """Distinct (issn, title) pairs over print and electronic ISSNs of the catalogue."""
    pairs = sources.select(F.explode("issn").alias("issn"), F.col("sourcetitle").alias("title")).unionByName(
        sources.select(F.explode("eissn").alias("issn"), F.col("sourcetitle").alias("title"))
    )
    return pairs.distinct()


def trailing_demand_titles(report: DataFrame, sources: DataFrame) -> DataFrame:
    """The trailing report with each ISSN's catalogue titles.

    One row per report row and matching distinct title (exact ISSN text); a
    row with no match, or a null ISSN, appears once with a null title.
    """
    titles = issn_titles(sources).where(F.col("issn").isNotNull())
    joined = join_lookup(report, titles, "issn", how="left")
    return joined.select("account_id", "issn", "title", "m6", "m12", "m24", "m36")


def family_turnaways(report: DataFrame, families: DataFrame) -> DataFrame:
    """Turnaways per journal family, summed over the ISSNs of each cleaned family.

    ``families`` is the output of ``clean_journal_families``. A report row
    matches a (family, ISSN) pair when its ISSN without hyphens, upper-cased,
    equals the pair's ISSN upper-cased.
    """
    pairs = (
        families.select("PL3", "ISSN")
        .where(F.col("ISSN").isNotNull())
        .distinct()
        .select("PL3", F.upper("ISSN").alias("norm_issn"))
    )
    demand = report.select(
        "account_id", F.upper(F.translate("issn", "-", "")).alias("norm_issn"), "m12", "m36"
    ).where(F.col("norm_issn").isNotNull())
    matched = join_lookup(demand, pairs, "norm_issn")
    return matched.groupBy("PL3").agg(
        F.count_distinct("norm_issn").alias("issns"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("m12").alias("m12"),
        F.sum("m36").alias("m36"),
    )


def account_institutions(accounts: DataFrame) -> DataFrame:
    """Distinct (account_id, sis_hq) pairs where both, trimmed, are integers."""
    pairs = accounts.select(
        parse_int("account_id", None, "long").alias("account_id"),
        parse_int("sis_hq", None, "long").alias("sis_hq"),
    )
    return pairs.where(F.col("account_id").isNotNull() & F.col("sis_hq").isNotNull()).distinct()


def institution_turnaways(report: DataFrame, accounts: DataFrame) -> DataFrame:
    """Unmet demand per institution: the trailing report rolled up through the account map.

    Report rows join every (account, institution) pair; rows without a pair
    count nowhere. ``issns`` counts distinct non-null ISSN text.
    """
    pairs = account_institutions(accounts)
    rows = report.withColumn("account_id", F.col("account_id").cast("long"))
    matched = join_lookup(rows, pairs, "account_id")
    return matched.groupBy("sis_hq").agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("issn").alias("issns"),
        *[F.sum(f"m{h}").alias(f"m{h}") for h in DEFAULT_HORIZONS],
    )


def write_demand_report(report: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Writes the trailing report as CSV with a header, the month list joined by ``;``."""
    flat = report.withColumn("Month_ta_List", F.array_join("Month_ta_List", ";"))
    sink_csv(flat, target, header=True, mode=mode)


def institution_top_turnaways(
    report: DataFrame, accounts: DataFrame, k: int = 10, horizon: str = "m12"
) -> DataFrame:
    """Each institution's ``k`` journals with the most turnaways over one horizon.

    Report rows are summed per (institution, ISSN) across the institution's
    accounts first, so the ranking window sees at most one row per journal of
    an institution, however many accounts and months lie behind it. Journals
    with no turnaways in the horizon and null ISSNs are not ranked; ties go to
    the smaller ISSN text.
    """
    pairs = account_institutions(accounts)
    rows = report.where(F.col("issn").isNotNull()).withColumn("account_id", F.col("account_id").cast("long"))
    per_journal = (
        join_lookup(rows, pairs, "account_id")
        .groupBy("sis_hq", "issn")
        .agg(
            F.sum(horizon).alias("turnaways"),
            F.count_distinct("account_id").alias("accounts"),
        )
        .where(F.col("turnaways") > 0)
    )
    rank = F.row_number().over(Window.partitionBy("sis_hq").orderBy(F.col("turnaways").desc(), F.col("issn")))
    return per_journal.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "sis_hq", "rank", "issn", "turnaways", "accounts"
    )


def turnaway_share(monthly: DataFrame, as_of: Month = DEFAULT_AS_OF, horizon: int = 12) -> DataFrame:
    """Requests served and turned away per account and ISSN over a trailing horizon.

    From ``demand_monthly_totals``: months with ``|offset| <= horizon`` count,
    as in the trailing report. ``share`` is turnaways over all attempts
    (requests plus turnaways), null when there were none.
    """
    offset = month_offset("date_month", as_of.year, as_of.month)
    inside = F.abs(offset) <= horizon
    zero = F.lit(0).cast("long")
    totals = monthly.groupBy("account_id", "issn").agg(
        F.sum(F.when(inside, F.col("total_fta")).otherwise(zero)).alias("requests"),
        F.sum(F.when(inside, F.col("total_ta")).otherwise(zero)).alias("turnaways"),
    )
    attempts = F.col("requests") + F.col("turnaways")
    share = F.when(attempts != 0, F.col("turnaways").cast("double") / attempts.cast("double"))
    return totals.withColumn("share", share)
