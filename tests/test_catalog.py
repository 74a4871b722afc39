"""Catalogue jobs: family cleaning, ISSN lookup and source flattening."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from readership.plans import catalog
from readership.sources import read_table


def test_family_exclusion_keeps_null_issn_and_other_families(spark):
    # Made-up family rows: ids, titles and ISSNs are invented for the test.
    rows = [
        ("1", "t1", "Clinics", "1111-1111"),
        ("2", "t2", "Seminars", "1111-1111"),
        ("3", "t3", "Clinics", None),
        ("4", "t4", "Clinics", "2222-222X"),
        ("5", "t5", "clinics", "3333-3333"),
    ]
    df = spark.createDataFrame(rows, "Product_ID string, Title string, PL3 string, issn string")
    got = catalog.clean_journal_families(df, keep=("Clinics", "Seminars"), excluded_issns=("11111111",))
    assert sorted(r.Product_ID for r in got.collect()) == ["2", "3", "4"]
    assert {r.Product_ID: r.ISSN for r in got.collect()}["4"] == "2222222X"


def _sources(spark):
    # Made-up catalogue rows.
    rows = [
        (1, "T1", ["a", "b"], ["a"], [10, 20]),
        (2, "T2", ["c"], [], [10]),
        (3, "T3", None, ["d", "d"], [10]),
    ]
    return spark.createDataFrame(rows, "id bigint, sourcetitle string, issn array<string>, eissn array<string>, asjc array<int>")


def test_flatten_sources_golden(spark):
    got = catalog.flatten_sources(_sources(spark)).collect()
    assert len(got) == 4 and {r.id for r in got} == {1}


def test_issn_title_lookup_golden(spark):
    got = sorted((r.issn, r.title) for r in catalog.issn_title_lookup(_sources(spark)).collect())
    assert got == [("a", "T1"), ("a", "T1"), ("b", "T1"), ("c", "T2"), ("d", "T3")]


def test_flatten_row_count_law(spark, sf01):
    sources = read_table(spark, sf01, "serial_sources")
    expected = sources.select(
        F.coalesce(F.size("issn"), F.lit(0)) * F.coalesce(F.size("eissn"), F.lit(0)) * F.coalesce(F.size("asjc"), F.lit(0))
    ).where(F.col(sources.columns[0]).isNotNull())
    n = sum(max(r[0], 0) for r in expected.collect())
    assert catalog.flatten_sources(sources).count() == n


def test_family_job_appends_one_csv_without_marker(spark, sf001, tmp_path):
    src = str(tmp_path / "families_csv")
    read_table(spark, sf001, "journal_families").write.option("header", True).csv(src)
    target = str(tmp_path / "clean")
    catalog.clean_journal_families_job(spark, src, target)
    catalog.clean_journal_families_job(spark, src, target)
    parts = glob.glob(os.path.join(target, "part-*"))
    assert len(parts) == 2
    assert not os.path.exists(os.path.join(target, "_SUCCESS"))
    back = spark.read.csv(target, header=True)
    expected = catalog.clean_journal_families(read_table(spark, sf001, "journal_families")).count()
    assert back.count() == 2 * expected


def test_flatten_job_replaces_output(spark, sf001, tmp_path):
    target = str(tmp_path / "flat")
    src = os.path.join(sf001, "serial_sources.parquet")
    first = catalog.flatten_sources_job(spark, src, target).count()
    second = catalog.flatten_sources_job(spark, src, target, mode="overwrite").count()
    assert first == second
