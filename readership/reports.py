"""Reports over a folder of Parquet tables (``<root>/<table>.parquet``).

Each function takes a session and the folder, reads the tables it needs and
returns the report with the default parameters of its job; parameterised
versions live in ``readership.plans``. The result is a DataFrame to write or
collect. Some reports run jobs while they are built: intermediates read twice
are stored in the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readership.plans import accounts as acc
from readership.operators import filter_year
from readership.plans import (
    catalog, citations, demand, downloads, impact, influence, licensing, popular, profiles, reach, related, series, sessions, usage,
)
from readership.session import materialize
from readership.sources import read_table
from readership.sources.head import scan_parquet_head

# Documents that the reports on single documents take, the last of which the corpus lacks.
EXAMPLE_EIDS = [85000000000, 85000000009, 85000000018, 85000000027, 1]


def _typed_report(spark: SparkSession, root: str) -> DataFrame:
    return demand.normalize_title_report(read_table(spark, root, "title_report"))


def _demand(spark: SparkSession, root: str) -> DataFrame:
    return demand.demand_report(read_table(spark, root, "title_report"))


# --- demand ---------------------------------------------------------------------------


def normalize_title_report(spark: SparkSession, root: str) -> DataFrame:
    """The title report typed into 19 columns."""
    return _typed_report(spark, root)


def title_report_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Title report rows without a month key."""
    return demand.title_report_rejects(read_table(spark, root, "title_report"))


def demand_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Monthly requests and turnaways per account and ISSN."""
    monthly = demand.demand_monthly_totals(_typed_report(spark, root))
    return monthly.select("account_id", "issn", "date_month", "total_fta", "total_ta")


def trailing_demand(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 6/12/24/36-month turnaways per account and ISSN, as of 2023-08."""
    return _demand(spark, root)


def turnaway_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Trailing turnaways as of 2021-12 over 3 and 18 months."""
    return demand.turnaway_horizons(_typed_report(spark, root), demand.Month(2021, 12), (3, 18))


def trailing_demand_titles(spark: SparkSession, root: str) -> DataFrame:
    """The trailing report with catalogue titles."""
    return demand.trailing_demand_titles(_demand(spark, root), read_table(spark, root, "serial_sources"))


def family_turnaways(spark: SparkSession, root: str) -> DataFrame:
    """Trailing turnaways per journal family."""
    families = catalog.clean_journal_families(read_table(spark, root, "journal_families"))
    return demand.family_turnaways(_demand(spark, root), families)


def institution_turnaways(spark: SparkSession, root: str) -> DataFrame:
    """Trailing turnaways per institution."""
    return demand.institution_turnaways(_demand(spark, root), read_table(spark, root, "accounts"))


def institution_top_turnaways(spark: SparkSession, root: str) -> DataFrame:
    """Each institution's ten journals with the most turnaways over twelve months."""
    return demand.institution_top_turnaways(_demand(spark, root), read_table(spark, root, "accounts"))


def turnaway_share(spark: SparkSession, root: str) -> DataFrame:
    """Requests and turnaways per account and ISSN over twelve months, with the turned-away share."""
    return demand.turnaway_share(demand.demand_monthly_totals(_typed_report(spark, root)))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Turnaways of every account and journal expected from 2023-09 to 2024-02."""
    return series.demand_forecast(demand_monthly_totals(spark, root))


def acquisition_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Journals each institution's readers were turned away from, with requests and its authors' citations."""
    tables = (read_table(spark, root, t) for t in ("accounts", "serial_sources"))
    return licensing.acquisition_candidates(demand_monthly_totals(spark, root), *tables, cited_source_titles(spark, root))


def journals_read_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of journals that the same accounts use."""
    return licensing.journals_read_together(demand_monthly_totals(spark, root))


# --- catalogue ------------------------------------------------------------------------


def issn_title_lookup(spark: SparkSession, root: str) -> DataFrame:
    """ISSN-to-title pairs of the source catalogue."""
    return catalog.issn_title_lookup(read_table(spark, root, "serial_sources"))


def flatten_sources(spark: SparkSession, root: str) -> DataFrame:
    """The source catalogue flattened to one row per array combination."""
    return catalog.flatten_sources(read_table(spark, root, "serial_sources"))


def clean_journal_families(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned journal-family mapping."""
    return catalog.clean_journal_families(read_table(spark, root, "journal_families"))


# --- readership reach -----------------------------------------------------------------


def country_reach(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reading countries of institution -866 per content class."""
    return reach.country_reach(read_table(spark, root, "country_reads"), read_table(spark, root, "accounts"))


def country_reach_all(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reading countries per institution and content class."""
    return reach.country_reach_all(read_table(spark, root, "country_reads"), read_table(spark, root, "accounts"))


def country_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reading countries per institution and content class."""
    return reach.country_reach_approx(read_table(spark, root, "country_reads"), read_table(spark, root, "accounts"))


# --- accounts -------------------------------------------------------------------------


def account_extract(spark: SparkSession, root: str) -> DataFrame:
    """Customer accounts of the account view (a Parquet copy of it) in the flat layout."""
    return acc.account_extract(read_table(spark, root, "account_platforms"))


def super_account_extract(spark: SparkSession, root: str) -> DataFrame:
    """The rows of super account 700001."""
    return acc.super_account_extract(read_table(spark, root, "account_platforms"))


def account_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Accounts missing from the mapping or the view, and differing customers or institutions."""
    return acc.account_reconciliation(read_table(spark, root, "accounts"), read_table(spark, root, "account_platforms"))


def institution_year_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every institution's usage, turnaways, reach, publications and citations in 2021."""
    tables = ("accounts", "affiliations", "usage_facts", "title_report", "country_reads", "publications")
    return profiles.institution_year_profile(*(read_table(spark, root, t) for t in tables))


# --- citations ------------------------------------------------------------------------


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return citations.curate_documents(read_table(spark, root, "publications"))


def _institution_docs(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    curated = _curated(spark, root)
    return citations.institution_documents(
        curated if year is None else filter_year(curated, "pub_year", year),
        read_table(spark, root, "affiliations"),
        read_table(spark, root, "accounts"),
        read_table(spark, root, "super_accounts"),
    )


def curate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Curated documents."""
    return _curated(spark, root)


def documents_by_affiliation(spark: SparkSession, root: str) -> DataFrame:
    """2021 documents per matching affiliation."""
    return citations.documents_by_affiliation(_curated(spark, root))


def documents_matching_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """2021 documents with any listed affiliation."""
    return citations.documents_matching_affiliations(_curated(spark, root))


def entitled_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers holding product CITEDB."""
    return citations.entitled_customers(read_table(spark, root, "accounts"), read_table(spark, root, "super_accounts"))


def entitled_affiliations(spark: SparkSession, root: str) -> DataFrame:
    """Affiliations of customers holding product CITEDB."""
    return citations.entitled_affiliations(
        read_table(spark, root, "affiliations"),
        read_table(spark, root, "accounts"),
        read_table(spark, root, "super_accounts"),
    )


def institution_documents(spark: SparkSession, root: str) -> DataFrame:
    """Dated documents of entitled institutions."""
    return _institution_docs(spark, root)


def cited_sources(spark: SparkSession, root: str) -> DataFrame:
    """Citations made by entitled institutions, with cited sources."""
    return citations.cited_sources(_institution_docs(spark, root), read_table(spark, root, "publications"))


def publication_citation_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents published and citations made per institution, source and year.

    Both parts start from the institution documents, which are stored once
    in the checkpoint folder rather than computed for each part.
    """
    inst = materialize(_institution_docs(spark, root))
    return citations.publication_citation_report(inst, read_table(spark, root, "publications"))


def source_year_report(spark: SparkSession, root: str) -> DataFrame:
    """The report narrowed to the most published source and 2021; only that year's documents are joined."""
    raw = read_table(spark, root, "publications")
    inst = materialize(_institution_docs(spark, root, citations.DEFAULT_YEAR))
    return citations.source_year_report(citations.publication_citation_report(inst, raw), raw)


def citation_links(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus reference resolved to the cited document's source."""
    return citations.citation_links(read_table(spark, root, "publications"))


def cited_source_titles(spark: SparkSession, root: str) -> DataFrame:
    """Citations per institution and cited source, with source titles."""
    return citations.cited_source_titles(
        _institution_docs(spark, root), read_table(spark, root, "publications"), read_table(spark, root, "serial_sources")
    )


def source_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Citations, cited and citing documents per cited source across the corpus."""
    return citations.source_citation_counts(read_table(spark, root, "publications"))


def document_sources_by_eid(spark: SparkSession, root: str) -> DataFrame:
    """Sources of a fixed list of document ids."""
    return citations.document_sources_by_eid(read_table(spark, root, "publications"), EXAMPLE_EIDS)


def source_impact_factors(spark: SparkSession, root: str) -> DataFrame:
    """The two-year impact factor of every source and year."""
    return impact.source_impact_factors(read_table(spark, root, "publications"))


def source_prestige(spark: SparkSession, root: str) -> DataFrame:
    """Every source's share of prestige, citations weighted by the citing source's own."""
    return impact.source_prestige(read_table(spark, root, "publications"))


def citation_generations(spark: SparkSession, root: str) -> DataFrame:
    """Citation steps from every document back to a fixed list of documents."""
    return influence.citation_generations(read_table(spark, root, "publications"), EXAMPLE_EIDS)


def institution_impact_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents, citations, h-index and relative citation impact of every institution."""
    return influence.institution_impact_report(*(read_table(spark, root, t) for t in ("publications", "affiliations", "serial_sources")))


# --- downloads ------------------------------------------------------------------------


def download_events(spark: SparkSession, root: str) -> DataFrame:
    """Download events with their month."""
    return downloads.download_events(read_table(spark, root, "usage_events"))


def monthly_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Download events per month."""
    return downloads.monthly_downloads(read_table(spark, root, "usage_events"))


def download_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    """Event rows per first failed download rule."""
    return downloads.download_rule_audit(read_table(spark, root, "usage_events"))


def account_monthly_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Downloads and distinct items per account and month."""
    return downloads.account_monthly_downloads(read_table(spark, root, "usage_events"))


def usage_events_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The event log without repeated rows."""
    return downloads.usage_events_distinct(read_table(spark, root, "usage_events"))


def event_title_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly item requests per account and ISSN, double clicks counted once."""
    return downloads.event_title_report(read_table(spark, root, "usage_events"))


def top_items_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most downloaded items of every month and year."""
    return popular.top_items_monthly(read_table(spark, root, "usage_events"))


def reading_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Reading sessions of every user in the event log, with the distinct items in each."""
    return sessions.reading_sessions(sessions.item_visits(read_table(spark, root, "usage_events")))


def smaller_event_dataset(spark: SparkSession, root: str) -> DataFrame:
    """A 10,000-row cut of the event log, read from its leading files only."""
    n = 10000
    events = scan_parquet_head(spark, f"{root.rstrip('/')}/usage_events.parquet", n)
    return downloads.smaller_event_dataset(events, n)


# --- usage ----------------------------------------------------------------------------


def monthly_usage(spark: SparkSession, root: str) -> DataFrame:
    """Full-text accesses per month, account and item, 2019-2023."""
    return usage.monthly_usage(read_table(spark, root, "usage_facts"))


def usage_reason_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows and accesses per month and entitlement reason."""
    return usage.usage_reason_audit(read_table(spark, root, "usage_facts"))


def super_account_usage(spark: SparkSession, root: str) -> DataFrame:
    """Monthly accesses per super account."""
    return usage.super_account_usage(read_table(spark, root, "usage_facts"), read_table(spark, root, "account_platforms"))


def account_usage_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counted accesses per account with the previous month and the change, 2019-2023."""
    return usage.account_usage_trend(read_table(spark, root, "usage_facts"))


def usage_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Months in which an account's level of use changed lastingly, 2019-2023."""
    return series.usage_breaks(monthly_usage(spark, root))


def wide_usage_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the wide platform-usage file read under its declared schema."""
    return usage.row_count(usage.read_platform_usage_wide(spark, f"{root.rstrip('/')}/platform_usage_wide.parquet"))


def platform_usage_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly platform usage per account and usage type."""
    return usage.platform_usage_monthly(usage.read_platform_usage_wide(spark, f"{root.rstrip('/')}/platform_usage_wide.parquet"))


# --- related documents and titles -----------------------------------------------------


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of documents that share at least half of their references."""
    return related.similar_documents(read_table(spark, root, "publications"))


def title_matches(spark: SparkSession, root: str) -> DataFrame:
    """The most similar catalogue title of each journal family whose ISSN the catalogue lacks."""
    return related.title_matches(read_table(spark, root, "journal_families"), read_table(spark, root, "serial_sources"))
