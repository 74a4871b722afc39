"""What institutions should license: journals refused to their readers, and journals that are used together."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import parse_int
from readership.operators import join_lookup
from readership.plans.demand import DEFAULT_AS_OF, Month, account_institutions
from readership.session import discard, materialize


def acquisition_candidates(
    monthly: DataFrame, accounts: DataFrame, sources: DataFrame, cited: DataFrame, as_of: Month = DEFAULT_AS_OF
) -> DataFrame:
    """Journals each institution's readers were turned away from in the twelve months to ``as_of``.

    Beside the turnaways stand the requests served and the citations that the
    institution's own authors make to the journal. ``monthly`` is the output of
    ``demand_monthly_totals`` and ``cited`` that of ``cited_source_titles``.
    ISSNs are compared without hyphens and case. An account of several
    institutions, or an ISSN of several journals, counts in each.
    """
    last = as_of.year * 100 + as_of.month
    in_year = F.col("date_month").between(last - 99 if as_of.month < 12 else last - 11, last) & (F.col("date_month") % 100).between(1, 12)
    plain = lambda issn: F.upper(F.translate(issn, "-", ""))
    sums = lambda: (F.sum("total_ta").alias("total_ta"), F.sum("total_fta").alias("total_fta"))
    per_account = monthly.where(in_year).groupBy(F.col("account_id").cast("long").alias("account_id"), plain("issn").alias("issn")).agg(*sums())
    per_issn = join_lookup(per_account.where("issn != ''"), account_institutions(accounts), "account_id").groupBy("sis_hq", "issn").agg(*sums())

    none = F.array().cast("array<string>")
    listed = F.explode(F.concat(F.coalesce("issn", none), F.coalesce("eissn", none)))
    issns = sources.select(F.col("id").alias("source_id"), listed.alias("issn")).select("source_id", plain("issn").alias("issn")).distinct()
    refused = (
        join_lookup(per_issn, issns, "issn")
        .groupBy("sis_hq", "source_id")
        .agg(F.sum("total_ta").alias("turnaways"), F.sum("total_fta").alias("requests"))
        .where("turnaways > 0")
    )
    made = cited.groupBy(parse_int("sis_hq", None, "long").alias("sis_hq"), F.col("source_id").try_cast("long").alias("source_id")).agg(
        F.sum("citations").alias("citations")
    )
    titles = sources.select(F.col("id").alias("source_id"), "sourcetitle")
    return join_lookup(refused.join(made, ["sis_hq", "source_id"], "left"), titles, "source_id").select(
        "sis_hq", F.col("source_id").cast("long").alias("source_id"), "sourcetitle", "turnaways", "requests",
        F.coalesce("citations", F.lit(0)).alias("citations"),
    )


def journals_read_together(monthly: DataFrame, min_accounts: int = 5, min_share: float = 0.005) -> DataFrame:
    """Sets of two or more journals that the same accounts use.

    A set counts if at least ``min_accounts`` accounts, and at least the share
    ``min_share`` of all, use every journal in it. ``lift`` compares their
    number with what it would be if accounts chose each journal independently.
    ``monthly`` is the output of ``demand_monthly_totals``; journals with
    requests served are used, rows without an ISSN are left out.

    Sets grow by one journal at a time: two sets of an account that differ in
    their last journal only make a larger one. Sets that too few accounts use
    are dropped at once, since no larger one could count. Accounts with very
    many journals are spread over several tasks.
    """
    used = monthly.where("total_fta > 0 and issn != ''").select("account_id", "issn").distinct()
    used = materialize(used.select("account_id", F.array().cast("array<string>").alias("head"), F.col("issn").alias("last")), "journals-used")
    n = used.select("account_id").distinct().count()
    limit = max(min_accounts, math.ceil(n * min_share - 1e-9))

    levels, candidates, users = [], used, used
    while True:
        counts = candidates.groupBy("head", "last").agg(F.count(F.lit(1)).alias("accounts")).where(F.col("accounts") >= limit)
        levels.append(materialize(counts, "journal-sets"))
        if levels[-1].isEmpty():
            discard(users)
            break
        kept = candidates.join(levels[-1].drop("accounts"), ["head", "last"]).select(F.struct("account_id", "head").alias("group"), "last")
        kept = materialize(kept, "set-users")
        discard(users)
        users = kept
        larger = join_lookup(kept, kept.withColumnRenamed("last", "next"), "group").where("last < next")
        head = F.concat("group.head", F.array("last")).alias("head")
        candidates = larger.select("group.account_id", head, F.col("next").alias("last"))

    single = levels[0].select(F.col("last").alias("issn"), (F.col("accounts") / n).alias("share"))
    sets = reduce(DataFrame.union, levels[1:] or levels).select(F.concat("head", F.array("last")).alias("journals"), "accounts")
    return (
        join_lookup(sets.withColumn("issn", F.explode("journals")), single, "issn")
        .groupBy("journals", "accounts")
        .agg(F.product("share").alias("by_chance"))
        .select("journals", "accounts", (F.col("accounts") / n / F.col("by_chance")).alias("lift"))
    )
