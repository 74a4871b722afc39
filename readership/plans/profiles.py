"""One year of every institution side by side, for renewal talks.

Each figure is reduced to one row per account or document before it meets the
institutions, and the figures are stacked and summed rather than joined, so an
institution that lacks some of them still has its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import array_to_strings, parse_int
from readership.operators import filter_year, join_lookup
from readership.plans.demand import account_institutions, demand_monthly_totals, normalize_title_report
from readership.plans.usage import monthly_usage

FIGURES = ["accounts", "fta_count", "turnaways", "countries", "documents", "citations"]


def institution_year_profile(
    accounts: DataFrame,
    affiliations: DataFrame,
    usage_facts: DataFrame,
    title_report: DataFrame,
    country_reads: DataFrame,
    publications: DataFrame,
    year: int = 2021,
) -> DataFrame:
    """Usage, turnaways, reading countries, publications and citations received per institution.

    Institutions are the integer ``sis_hq`` values of both lists; figures
    without any match are 0. An account, affiliation or document of several
    institutions counts in each.
    """
    pairs = account_institutions(accounts)
    in_year = F.col("date_month").between(year * 100 + 1, year * 100 + 12)

    def per_account(rows: DataFrame, value: str) -> DataFrame:
        sums = rows.where(in_year).groupBy(F.col("account_id").cast("long").alias("account_id")).agg(F.sum(value).alias("n"))
        return sums.join(pairs, "account_id").select("sis_hq", "n")

    countries = (
        country_reads.where("content = 'all' and reading_countries is not null")
        .select(F.col("account_id").cast("long").alias("account_id"), "reading_countries")
        .distinct()
        .join(pairs, "account_id")
        .select("sis_hq", "reading_countries")
        .distinct()
    )
    documents = affiliated_documents(affiliations, filter_year(publications, "pub_year", year))
    received = publications.select(F.explode("citations").alias("Eid")).groupBy("Eid").agg(F.count(F.lit(1)).alias("n"))
    one = F.lit(1).cast("long").alias("n")
    known = accounts.select("sis_hq").unionAll(affiliations.select("sis_hq")).select(parse_int("sis_hq", None, "long").alias("sis_hq"))
    figures = {
        "accounts": pairs.select("sis_hq", one),
        "fta_count": per_account(monthly_usage(usage_facts), "fta_count"),
        "turnaways": per_account(demand_monthly_totals(normalize_title_report(title_report)), "total_ta"),
        "countries": countries.select("sis_hq", one),
        "documents": documents.select("sis_hq", one),
        "citations": documents.join(received, "Eid").select("sis_hq", "n"),
        "none": known.where("sis_hq is not null").distinct().select("sis_hq", F.lit(0).cast("long").alias("n")),
    }
    stacked = reduce(DataFrame.unionByName, (rows.withColumn("figure", F.lit(name)) for name, rows in figures.items()))
    total = lambda name: F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("n"))), F.lit(0)).cast("long").alias(name)
    return stacked.groupBy("sis_hq").agg(*map(total, FIGURES))


def affiliated_documents(affiliations: DataFrame, publications: DataFrame) -> DataFrame:
    """Distinct (sis_hq, Eid) of the documents with an affiliation of the institution."""
    places = affiliations.select(parse_int("sis_hq", None, "long").alias("sis_hq"), F.col("affil_id").cast("string").alias("affil_id"))
    links = publications.select("Eid", F.explode(array_to_strings(F.col("Af.afid"))).alias("affil_id"))
    return join_lookup(links, places.where("sis_hq is not null").distinct(), "affil_id").select("sis_hq", "Eid").distinct()
