"""Citation jobs on a small hand-made corpus, and curation laws on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from readership.plans import citations
from readership.sources import read_table

RAW_SCHEMA = (
    "Eid bigint, PII string, pub_year string, openaccess string, "
    "source struct<srcid:bigint,publishername:string,type:string>, "
    "Af array<struct<afid:bigint,affiliation_country:string>>, citations array<bigint>"
)


@pytest.fixture
def corpus(spark):
    # Made-up documents: eid, source, year, affiliation ids and references.
    def doc(eid, src, year, afids, refs):
        source = None if src is None else (src, "P", "J")
        return (eid, None, year, "Full", source, [(a, "xx") for a in afids], refs)

    rows = [
        doc(1, 11, "2021", [101, 102], [2, 2, 3, 99]),
        doc(2, 12, "2019", [900], [1]),
        doc(3, None, "2020", [101], []),
        doc(4, 11, "", [101], [2]),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    affiliations = spark.createDataFrame(
        [("H", "C1", "101", "a"), ("H", "C1", "102", "b"), ("Z", "C2", "900", "z")],
        "sis_hq string, customer_id string, affil_id string, affil_name string",
    )
    accounts = spark.createDataFrame(
        [("a1", "n", "H", "C1", "s", "c", "st", "d", "x,prod"), ("a2", "n", "Z", "C2", "s", "c", "st", "d", "x, prod")],
        "account_id string, account_name string, sis_hq string, customer_id string, sector string, "
        "country string, status string, created_on string, products string",
    )
    supers = spark.createDataFrame(
        [("C1", "n", "c", "{PROD,y}", "1")],
        "customer_id string, customer_name string, country string, products string, hierarchy_level string",
    )
    return raw, affiliations, accounts, supers


def _institution(corpus):
    raw, affiliations, accounts, supers = corpus
    return citations.institution_documents(citations.curate_documents(raw), affiliations, accounts, supers, "PROD")


def test_entitled_customers_by_token(corpus):
    _, _, accounts, supers = corpus
    got = sorted(r.customer_id for r in citations.entitled_customers(accounts, supers, "PROD").collect())
    assert got == ["C1", "C1"]


def test_institution_documents_once_per_customer(corpus):
    got = sorted((r.eid, r.sis_hq, r.customer_id, r.pub_year) for r in _institution(corpus).collect())
    assert got == [(1, "H", "C1", 2021), (3, "H", "C1", 2020)]


def test_cited_sources_counts_repeats_and_drops_dangling(corpus):
    raw = corpus[0]
    got = sorted(
        ((r.sis_hq, r.source_id, r.pub_year, r.customer_id, r.reference)
         for r in citations.cited_sources(_institution(corpus), raw).collect()),
        key=str,
    )
    assert got == sorted([("H", None, 2021, "C1", 3), ("H", "12", 2021, "C1", 2), ("H", "12", 2021, "C1", 2)], key=str)


def test_publication_citation_report(corpus):
    raw = corpus[0]
    inst = _institution(corpus)
    report = citations.publication_citation_report(inst, raw)
    got = sorted(((r.report_type, r.sis_hq, r.source_id, r.pub_year, r["count"]) for r in report.collect()), key=str)
    want = [("reference", "H", "12", 2021, 2), ("source", "H", "11", 2021, 1), ("source", "H", None, 2020, 1)]
    assert got == sorted(want, key=str)


def test_citation_links_law(spark, sf01):
    raw = read_table(spark, sf01, "publications")
    links = citations.citation_links(raw).groupBy("citing_eid").count()
    sizes = raw.select(F.col("Eid").alias("citing_eid"), F.size("citations").alias("n"))
    assert links.join(sizes, "citing_eid").where(F.col("count") > F.col("n")).count() == 0


def test_curate_documents_shapes(corpus):
    curated = citations.curate_documents(corpus[0]).orderBy("eid").collect()
    assert curated[0].pii == "" and curated[0].is_openaccess == "1"
    assert curated[0].affiliation_ids == ["101", "102"]
    assert curated[0].affiliation_countries == ["xx"]
    assert [r.eid for r in curated[0].references] == [2, 2, 3, 99]
    assert curated[2].source_id is None and curated[2].references == []


def test_source_year_report_picks_most_published_source(corpus):
    raw = corpus[0]
    inst = _institution(corpus)
    report = citations.publication_citation_report(inst, raw)
    got = citations.source_year_report(report, raw, 2021).collect()
    assert [(r.report_type, r.source_id) for r in got] == [("source", "11")]
    assert citations.source_year_report(report, raw, 2021).columns == report.columns
