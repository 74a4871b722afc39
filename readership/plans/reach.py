"""Readership reach: distinct reading countries per institution and content class.

Plan shape: reads are first reduced to distinct (account, class, country)
triples, with a map-side partial aggregate, before they meet the account map.
A hot account then contributes at most one row per country and class, so the
join and the final count see no skew however many raw reads it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.operators import join_sql
from readership.plans.demand import account_institutions

# Content classes of the reach report, exact text.
CONTENT_CLASSES = ("all", "all_notoa", "fc", "fc_notoa")


def _distinct_reads(reads: DataFrame, classes: Sequence[str]) -> DataFrame:
    return (
        reads.where(F.col("content").isin(list(classes)) & F.col("account_id").isNotNull())
        .select("account_id", "content", "reading_countries")
        .distinct()
    )


def _institution_reads(reads: DataFrame, accounts: DataFrame, classes: Sequence[str]) -> DataFrame:
    pairs = account_institutions(accounts)
    return _distinct_reads(reads, classes).join(pairs, on="account_id", how="inner")


def country_reach_all(
    reads: DataFrame, accounts: DataFrame, classes: Sequence[str] = CONTENT_CLASSES
) -> DataFrame:
    """Distinct non-null reading countries per (institution, content class), exact text.

    An account listed under several institutions counts for each; classes
    with no reads for an institution give no row.
    """
    joined = _institution_reads(reads, accounts, classes)
    return joined.groupBy("sis_hq", "content").agg(
        F.count_distinct("reading_countries").alias("total")
    )


# Reach of one institution as SQL text; the institution is a bound parameter.
COUNTRY_REACH_SQL = """
SELECT a.sis_hq, r.content, count(DISTINCT r.reading_countries) AS total
FROM {reads} r
JOIN {accounts} a ON r.account_id = a.account_id AND a.sis_hq = :institution
GROUP BY a.sis_hq, r.content
"""


def country_reach(
    reads: DataFrame,
    accounts: DataFrame,
    institution: int = -866,
    classes: Sequence[str] = CONTENT_CLASSES,
) -> DataFrame:
    """Distinct reading countries across one institution's accounts, per content class."""
    return join_sql(
        reads.sparkSession,
        COUNTRY_REACH_SQL,
        {"institution": institution},
        reads=_distinct_reads(reads, classes),
        accounts=account_institutions(accounts),
    )


def country_reach_approx(
    reads: DataFrame,
    accounts: DataFrame,
    classes: Sequence[str] = CONTENT_CLASSES,
    lg_config_k: int = 12,
) -> DataFrame:
    """Estimated distinct reading countries per (institution, content class).

    Each (account, class) group folds its countries into a HyperLogLog sketch
    with a map-side partial aggregate; the sketches, not the reads, meet the
    account map and are merged per institution. ``lg_config_k`` 12 gives a
    relative standard error near 1.6%, and small sets are counted exactly.
    """
    pairs = account_institutions(accounts)
    filtered = reads.where(F.col("content").isin(list(classes)) & F.col("account_id").isNotNull())
    sketches = filtered.groupBy("account_id", "content").agg(
        F.hll_sketch_agg("reading_countries", lg_config_k).alias("sketch")
    )
    joined = sketches.join(pairs, on="account_id", how="inner")
    merged = joined.groupBy("sis_hq", "content").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return merged.select(
        "sis_hq", "content", F.hll_sketch_estimate("sketch").cast("double").alias("total")
    )
