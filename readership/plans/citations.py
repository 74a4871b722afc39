"""Publications and citations of institutions whose customers hold a product.

Raw bibliographic records are curated into a flat form; customers entitled to
a product lead to their affiliations, the affiliations to documents, and the
documents' reference lists to the cited documents and their sources.

Plan shape at scale:

* Affiliation matching explodes only ``(eid, affiliation id)`` pairs; the
  wide reference arrays join back once per matched document, after the
  (document, institution, customer) triples are deduplicated.
* Citation resolution joins exploded ``(citing row, cited eid)`` pairs with a
  two-column projection of the corpus ``(Eid, srcid)``. Much-cited documents
  are hot keys on one side only; adaptive execution splits those partitions.
* Nothing is broadcast unless its size is bounded by construction (a
  parameter list or a one-row aggregate).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.functions import (
    array_dedup,
    array_to_strings,
    array_to_structs,
    case_recode,
    null_default,
    parse_int,
)
from readership.operators import (
    filter_array_overlap,
    filter_token_list,
    filter_year,
    join_array_key,
    join_lookup,
    join_self_lookup,
)
from readership.schemas import AFFILIATIONS
from readership.session import materialize
from readership.sources import scan_csv_header, scan_csv_schema, sink_csv, sink_json

# Open-access labels and their codes.
OPEN_ACCESS_CODES = {"None": "0", "Full": "1", "Repository": "2"}

DEFAULT_PRODUCT = "CITEDB"
DEFAULT_YEAR = 2021
DEFAULT_AFFILIATIONS = ("60000001", "60000007", "60100003", "60100004")

CURATED_COLUMNS = [
    "eid", "pii", "pub_year", "is_openaccess", "source_id", "publisher", "source_type",
    "affiliation_ids", "affiliation_countries", "references",
]


def curate_documents(raw: DataFrame) -> DataFrame:
    """Raw nested records to the ten-column curated form.

    ``pii`` null gives ``""``; ``is_openaccess`` recodes None/Full/Repository
    to 0/1/2 (null gives ``""``, other labels null); ``affiliation_ids`` is
    each afid as text (null Af gives ``[]``); ``affiliation_countries`` drops
    repeats keeping first occurrences; ``references`` wraps each cited id in a
    struct (null citations give ``[]``).
    """
    return raw.select(
        F.col("Eid").alias("eid"),
        null_default("PII", "").alias("pii"),
        F.col("pub_year"),
        case_recode("openaccess", OPEN_ACCESS_CODES, "").alias("is_openaccess"),
        F.col("source.srcid").cast("string").alias("source_id"),
        F.col("source.publishername").alias("publisher"),
        F.col("source.type").alias("source_type"),
        array_to_strings(F.col("Af.afid")).alias("affiliation_ids"),
        array_dedup(F.col("Af.affiliation_country")).alias("affiliation_countries"),
        array_to_structs("citations").alias("references"),
    )


def documents_by_affiliation(
    curated: DataFrame, year: int = DEFAULT_YEAR, affiliations: Sequence[str] = DEFAULT_AFFILIATIONS
) -> DataFrame:
    """One year's documents, one row per matching affiliation element (repeats kept)."""
    dated = filter_year(curated, "pub_year", year)
    exploded = dated.select(
        "eid", "pub_year", "is_openaccess", "source_id", "publisher", "source_type",
        F.explode("affiliation_ids").alias("affiliation"),
        "affiliation_countries", "references",
    )
    return exploded.where(F.col("affiliation").isin(list(affiliations)))


def documents_matching_affiliations(
    curated: DataFrame, year: int = DEFAULT_YEAR, affiliations: Sequence[str] = DEFAULT_AFFILIATIONS
) -> DataFrame:
    """One year's documents sharing at least one affiliation id with the list, once each."""
    return filter_array_overlap(filter_year(curated, "pub_year", year), "affiliation_ids", affiliations)


def entitled_customers(accounts: DataFrame, super_accounts: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Customer ids holding ``product``, from both lists, repeats kept.

    Columns are taken by position: the account map's fourth column is the
    customer id and its ninth the product list; the super-account list's
    first column is the customer id and its fourth a ``{A,B}`` product list.
    """
    from_accounts = filter_token_list(accounts, 8, product).select(
        F.col(accounts.columns[3]).alias("customer_id")
    )
    from_supers = filter_token_list(super_accounts, 3, product, strip="{}").select(
        F.col(super_accounts.columns[0]).alias("customer_id")
    )
    return from_accounts.unionAll(from_supers)


def entitled_affiliations(
    affiliations: DataFrame, accounts: DataFrame, super_accounts: DataFrame, product: str = DEFAULT_PRODUCT
) -> DataFrame:
    """Affiliations of entitled customers; a customer entitled twice gives its rows twice.

    The customer list repeats a customer once per qualifying account row. The
    repeats are counted before the join and restored after it, so a large
    customer is one row there.
    """
    customers = entitled_customers(accounts, super_accounts, product).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int")))
    return affiliations.join(customers, "customer_id").select(
        "sis_hq", "customer_id", "affil_id", "affil_name", repeats.alias("_repeat")
    ).drop("_repeat")


def dated_documents(curated: DataFrame) -> DataFrame:
    """Curated documents with a publication year, the year as an integer (else null)."""
    return curated.where(F.col("pub_year").isNotNull() & (F.col("pub_year") != "")).withColumn(
        "pub_year", parse_int("pub_year", None)
    )


def institution_documents(
    curated: DataFrame,
    affiliations: DataFrame,
    accounts: DataFrame,
    super_accounts: DataFrame,
    product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Dated documents of entitled institutions, once per (document, sis_hq, customer_id).

    An affiliation id must equal ``affil_id`` exactly. Entitlement is a
    semi-join, since repeated entitlements cannot change a distinct result.
    """
    customers = entitled_customers(accounts, super_accounts, product)
    entitled = affiliations.join(customers.distinct(), on="customer_id", how="left_semi").select(
        "sis_hq", "customer_id", F.col("affil_id").alias("affiliation")
    )
    dated = dated_documents(curated).select("eid", "source_id", "pub_year", "affiliation_ids", "references")
    links = join_array_key(dated.select("eid", "affiliation_ids"), "affiliation_ids", entitled, "affiliation")
    matched = links.select("eid", "sis_hq", "customer_id").distinct()
    docs = dated.select("eid", "source_id", "pub_year", "references")
    return matched.join(docs, on="eid", how="inner").select(
        "eid", "source_id", "pub_year", "references", "sis_hq", "customer_id"
    )


def document_sources(raw: DataFrame) -> DataFrame:
    """``(Eid, source id text)`` of every raw record: the cited side of citation joins."""
    return raw.select(F.col("Eid").alias("cited_eid"), F.col("source.srcid").cast("string").alias("cited_source_id"))


def _references(institution_docs: DataFrame, *keys: str) -> DataFrame:
    """One row per non-null reference of each document, with the given columns."""
    return institution_docs.select(*keys, F.explode("references.eid").alias("cited_eid")).where(
        F.col("cited_eid").isNotNull()
    )


def cited_sources(institution_docs: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per citation made by institutions' documents, with the cited document's source.

    Repeated references count each time; null and dangling references drop.
    The cited side is the whole, unfiltered corpus. A much-cited document is a
    hot key on the reference side only; ``join_lookup`` spreads its rows, so
    no task receives all of them.
    """
    refs = _references(institution_docs, "sis_hq", "customer_id", "pub_year")
    resolved = join_lookup(refs, document_sources(raw), "cited_eid")
    return resolved.select(
        "sis_hq",
        F.col("cited_source_id").alias("source_id"),
        "pub_year",
        "customer_id",
        F.col("cited_eid").alias("reference"),
    )


REPORT_KEYS = ["sis_hq", "source_id", "pub_year", "customer_id"]
REPORT_COLUMNS = ["sis_hq", "source_id", "pub_year", "count", "report_type", "customer_id"]


def citation_counts(institution_docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Citations per (sis_hq, cited source, citing year, customer), counted before the lookup.

    References are first counted per (sis_hq, customer_id, pub_year, cited
    document), so a much-cited document enters the join with the corpus as
    one row per citing group rather than once per citation. Equal to
    grouping ``cited_sources`` by the same keys.
    """
    refs = _references(institution_docs, "sis_hq", "customer_id", "pub_year")
    per_document = refs.groupBy("sis_hq", "customer_id", "pub_year", "cited_eid").agg(
        F.count(F.lit(1)).alias("n")
    )
    resolved = per_document.join(document_sources(raw), on="cited_eid", how="inner")
    return resolved.groupBy(
        "sis_hq", F.col("cited_source_id").alias("source_id"), "pub_year", "customer_id"
    ).agg(F.sum("n").alias("count"))


def publication_citation_report(institution_docs: DataFrame, raw: DataFrame) -> DataFrame:
    """Documents published (``source``) and citations made (``reference``) per group.

    Only the publication part drops empty ``sis_hq``, and only the citation
    part drops empty ``source_id``.
    """
    published = (
        institution_docs.where(F.col("sis_hq").isNotNull() & (F.col("sis_hq") != ""))
        .groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("report_type", F.lit("source"))
    )
    cited = (
        citation_counts(institution_docs, raw)
        .where(F.col("source_id").isNotNull() & (F.col("source_id") != ""))
        .withColumn("report_type", F.lit("reference"))
    )
    return published.select(*REPORT_COLUMNS).unionAll(cited.select(*REPORT_COLUMNS))


def most_published_source(raw: DataFrame) -> DataFrame:
    """One row: the source id (text) with the most records; ties go to the smallest id."""
    counts = raw.where(F.col("source.srcid").isNotNull()).groupBy(F.col("source.srcid").alias("srcid")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = counts.agg(F.max_by("srcid", F.struct(F.col("n"), -F.col("srcid"))).alias("srcid"))
    return best.select(F.col("srcid").cast("string").alias("source_id"))


def source_year_report(report: DataFrame, raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The publication and citation report narrowed to the most published source and a year.

    The chosen source is a one-row global aggregate, so broadcasting it is safe.
    """
    chosen = F.broadcast(most_published_source(raw))
    narrowed = report.where(F.col("pub_year") == year).join(chosen, on="source_id", how="left_semi")
    return narrowed.select(*report.columns)


def citation_links(raw: DataFrame) -> DataFrame:
    """Every reference in the corpus resolved to the cited document and its source."""
    links = join_self_lookup(
        raw,
        links_col="citations",
        id_col="Eid",
        carry=[F.col("Eid").alias("citing_eid"), F.col("pub_year").alias("citing_pub_year")],
        lookup={"cited_source_id": F.col("source.srcid").cast("string")},
        link_name="cited_eid",
    )
    return links.select("citing_eid", "citing_pub_year", "cited_eid", "cited_source_id")


def source_citation_counts(raw: DataFrame) -> DataFrame:
    """Citations received by each source across the corpus.

    Per cited source: ``citations`` (references to its documents, repeats
    counted), ``cited_documents`` and ``citing_documents`` (distinct ids).
    References are first counted per (citing, cited) pair, so a much-cited
    document meets the corpus lookup once per citing document; references to
    documents without a source, null or dangling references count nowhere.
    """
    refs = raw.select(F.col("Eid").alias("citing_eid"), F.explode("citations").alias("cited_eid")).where(
        F.col("cited_eid").isNotNull()
    )
    pairs = refs.groupBy("citing_eid", "cited_eid").agg(F.count(F.lit(1)).alias("n"))
    resolved = join_lookup(pairs, document_sources(raw), "cited_eid").where(F.col("cited_source_id").isNotNull())
    return resolved.groupBy(F.col("cited_source_id").alias("source_id")).agg(
        F.sum("n").alias("citations"),
        F.count_distinct("cited_eid").alias("cited_documents"),
        F.count_distinct("citing_eid").alias("citing_documents"),
    )


def cited_source_titles(institution_docs: DataFrame, raw: DataFrame, sources: DataFrame) -> DataFrame:
    """Citations and distinct cited documents per (institution, cited source), with the source title.

    References are counted per (sis_hq, cited document) before the corpus
    lookup, so each cited document meets the join once per institution.
    """
    refs = _references(institution_docs, "sis_hq")
    per_document = refs.groupBy("sis_hq", "cited_eid").agg(F.count(F.lit(1)).alias("n"))
    resolved = per_document.join(document_sources(raw), on="cited_eid", how="inner").where(
        F.col("cited_source_id").isNotNull()
    )
    per_source = resolved.groupBy("sis_hq", F.col("cited_source_id").alias("source_id")).agg(
        F.sum("n").alias("citations"),
        F.count(F.lit(1)).alias("cited_documents"),
    )
    titles = sources.select(F.col("id").cast("string").alias("source_id"), "sourcetitle")
    return per_source.join(titles, on="source_id", how="left").select(
        "sis_hq", "source_id", "sourcetitle", "citations", "cited_documents"
    )


def document_sources_by_eid(raw: DataFrame, eids: Sequence[int]) -> DataFrame:
    """The source id of each listed document; the id list is pushed into the scan."""
    return raw.where(F.col("Eid").isin(list(eids))).select(
        F.col("Eid").alias("eid"), F.col("source.srcid").cast("string").alias("source_id")
    )


# --- jobs: read the inputs as delivered, write the outputs as consumed --------------------


def read_affiliations(spark: SparkSession, path: str) -> DataFrame:
    """The affiliation file: tab-separated with a header, under the declared four-column schema."""
    return scan_csv_schema(spark, path, AFFILIATIONS, sep="\t", header=True)


def read_entitlement_lists(spark: SparkSession, accounts_path: str, super_accounts_path: str) -> tuple[DataFrame, DataFrame]:
    """The account map (tab-separated) and super-account list (comma-separated), both with headers."""
    return (
        scan_csv_header(spark, accounts_path, sep="\t"),
        scan_csv_header(spark, super_accounts_path, sep=","),
    )


def _append_json(df: DataFrame, target: str, single_file: bool = False) -> DataFrame:
    sink_json(df, target, mode="append", single_file=single_file, marker=False)
    return df


def curate_documents_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Curates raw records and appends them as JSON Lines, without a success marker."""
    return _append_json(curate_documents(spark.read.parquet(source)), target)


def documents_by_affiliation_job(
    spark: SparkSession, source: str, target: str, year: int = DEFAULT_YEAR,
    affiliations: Sequence[str] = DEFAULT_AFFILIATIONS,
) -> DataFrame:
    """Appends one year's documents per matching affiliation as JSON Lines, no marker."""
    curated = curate_documents(spark.read.parquet(source))
    return _append_json(documents_by_affiliation(curated, year, affiliations), target)


def documents_matching_affiliations_job(
    spark: SparkSession, source: str, target: str, year: int = DEFAULT_YEAR,
    affiliations: Sequence[str] = DEFAULT_AFFILIATIONS,
) -> DataFrame:
    """Appends one year's documents with any listed affiliation as JSON Lines, no marker."""
    curated = curate_documents(spark.read.parquet(source))
    return _append_json(documents_matching_affiliations(curated, year, affiliations), target)


def _institution_inputs(spark, publications, affiliations_path, accounts_path, super_accounts_path, product, year=None):
    raw = spark.read.parquet(publications)
    citing = raw if year is None else filter_year(raw, "pub_year", year)
    accounts, supers = read_entitlement_lists(spark, accounts_path, super_accounts_path)
    inst = institution_documents(
        curate_documents(citing), read_affiliations(spark, affiliations_path), accounts, supers, product
    )
    return raw, materialize(inst)


def cited_sources_job(
    spark: SparkSession, publications: str, affiliations_path: str, accounts_path: str,
    super_accounts_path: str, target: str, product: str = DEFAULT_PRODUCT,
) -> DataFrame:
    """Appends the citations of entitled institutions as CSV with a header, no marker."""
    raw, inst = _institution_inputs(spark, publications, affiliations_path, accounts_path, super_accounts_path, product)
    cited = cited_sources(inst, raw)
    sink_csv(cited, target, header=True, mode="append", marker=False)
    return cited


def publication_citation_report_job(
    spark: SparkSession, publications: str, affiliations_path: str, accounts_path: str,
    super_accounts_path: str, target: str, product: str = DEFAULT_PRODUCT,
    source_year: int | None = None,
) -> DataFrame:
    """Appends the publication and citation report as JSON Lines, no marker.

    With ``source_year`` the report is narrowed to the most published source
    and that year, and written as one file.
    """
    raw, inst = _institution_inputs(
        spark, publications, affiliations_path, accounts_path, super_accounts_path, product, source_year
    )
    report = publication_citation_report(inst, raw)
    if source_year is not None:
        return _append_json(source_year_report(report, raw, source_year), target, single_file=True)
    return _append_json(report, target)


def document_sources_by_eid_job(spark: SparkSession, source: str, target: str, eids: Sequence[int]) -> DataFrame:
    """Appends the sources of listed documents as one headerless CSV file, no marker."""
    rows = document_sources_by_eid(spark.read.parquet(source), eids)
    sink_csv(rows, target, header=False, mode="append", single_file=True, marker=False)
    return rows
