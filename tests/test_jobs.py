"""Jobs that read files as delivered and write them as consumed."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from readership.plans import citations, demand, downloads, transfer
from readership.schemas import TITLE_REPORT_COLUMNS, USAGE_EVENT_COLUMNS
from readership.sources import read_table, sink_csv
from readership.sources.head import leading_files, scan_parquet_head


def _parts(folder: str) -> list[str]:
    return glob.glob(os.path.join(folder, "part-*"))


def test_head_reads_only_leading_files(spark, sf001, tmp_path):
    table = str(tmp_path / "events")
    read_table(spark, sf001, "usage_events").repartition(8).write.parquet(table)
    total = spark.read.parquet(table).count()
    files = leading_files(spark, table, 10)
    assert len(files) == 1
    assert scan_parquet_head(spark, table, 10).count() == 10
    assert scan_parquet_head(spark, table, total + 5).count() == total
    assert scan_parquet_head(spark, table, 10).exceptAll(spark.read.parquet(table)).count() == 0


def test_smaller_event_dataset_job_writes_one_file(spark, sf001, tmp_path):
    target = str(tmp_path / "cut")
    src = os.path.join(sf001, "usage_events.parquet")
    downloads.smaller_event_dataset_job(spark, src, target, 300)
    downloads.smaller_event_dataset_job(spark, src, target, 300, mode="overwrite")
    assert len(_parts(target)) == 1
    assert spark.read.csv(target, header=True).count() == 300


def test_download_events_job_reads_tsv_and_replaces_output(spark, sf001, tmp_path):
    events = read_table(spark, sf001, "usage_events")
    src = str(tmp_path / "events_tsv")
    sink_csv(events, src, header=False, sep="\t", null_value="\\N")
    target = str(tmp_path / "downloads")
    downloads.download_events_job(spark, src, target, null_value="\\N")
    downloads.download_events_job(spark, src, target, null_value="\\N", mode="overwrite")
    back = spark.read.csv(target, header=True)
    assert back.count() == downloads.download_events(events).count()
    assert back.columns == USAGE_EVENT_COLUMNS + ["date_month"]


def test_parquet_to_csv_extract(spark, sf001, tmp_path):
    src = os.path.join(sf001, "publications.parquet")
    eids = [r.Eid for r in spark.read.parquet(src).select("Eid").limit(3).collect()] + [1]
    target = str(tmp_path / "sources_csv")
    rows = citations.document_sources_by_eid_job(spark, src, target, eids).count()
    citations.document_sources_by_eid_job(spark, src, target, eids)
    assert rows == 3
    assert len(_parts(target)) == 2 and not os.path.exists(os.path.join(target, "_SUCCESS"))
    generic = str(tmp_path / "generic")
    transfer.parquet_to_csv(spark, src, generic, F.col("Eid").isin(eids), ["Eid"], header=True)
    assert spark.read.csv(generic, header=True).count() == 3


def test_csv_to_parquet_with_transform(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "title_report")
    src = str(tmp_path / "tsv")
    sink_csv(raw, src, header=False, sep="\t")
    out = transfer.csv_to_parquet(spark, src, str(tmp_path / "pq"), TITLE_REPORT_COLUMNS, demand.normalize_title_report)
    assert out.count() == raw.count() and "date" in out.columns


def test_citation_jobs_append_json_and_csv_without_marker(spark, sf001, tmp_path):
    pubs = os.path.join(sf001, "publications.parquet")
    aff = str(tmp_path / "aff.tsv")
    acc = str(tmp_path / "acc.tsv")
    sup = str(tmp_path / "sup.csv")
    read_table(spark, sf001, "affiliations").coalesce(1).write.option("header", True).option("sep", "\t").csv(aff)
    read_table(spark, sf001, "accounts").coalesce(1).write.option("header", True).option("sep", "\t").csv(acc)
    read_table(spark, sf001, "super_accounts").coalesce(1).write.option("header", True).csv(sup)

    curated = str(tmp_path / "curated")
    citations.curate_documents_job(spark, pubs, curated)
    assert not os.path.exists(os.path.join(curated, "_SUCCESS"))
    assert spark.read.json(curated).count() == spark.read.parquet(pubs).count()

    cited = str(tmp_path / "cited")
    n = citations.cited_sources_job(spark, pubs, aff, acc, sup, cited).count()
    assert spark.read.csv(cited, header=True).count() == n
    assert not os.path.exists(os.path.join(cited, "_SUCCESS"))

    report = str(tmp_path / "report")
    citations.publication_citation_report_job(spark, pubs, aff, acc, sup, report)
    one_year = str(tmp_path / "one_year")
    citations.publication_citation_report_job(spark, pubs, aff, acc, sup, one_year, source_year=2021)
    assert len(_parts(one_year)) == 1

    by_aff = str(tmp_path / "by_aff")
    citations.documents_by_affiliation_job(spark, pubs, by_aff)
    citations.documents_matching_affiliations_job(spark, pubs, str(tmp_path / "matching"))
    assert not os.path.exists(os.path.join(by_aff, "_SUCCESS"))


def test_command_line_lists_and_runs_a_report(spark, sf001, tmp_path, capsys):
    from readership.__main__ import available, main

    assert main(["--list"]) == 0
    assert "trailing_demand" in capsys.readouterr().out
    assert "trailing_demand" in available()
    target = str(tmp_path / "report")
    assert main(["monthly_downloads", sf001, target, "--format", "csv"]) == 0
    assert spark.read.csv(target, header=True).count() == downloads.monthly_downloads(read_table(spark, sf001, "usage_events")).count()


def test_demand_report_written_as_csv_with_joined_month_list(spark, sf001, tmp_path):
    report = demand.demand_report(read_table(spark, sf001, "title_report"))
    target = str(tmp_path / "demand_csv")
    demand.write_demand_report(report, target)
    back = spark.read.csv(target, header=True)
    assert back.count() == report.count()
    assert back.where(F.col("Month_ta_List").contains(":")).count() > 0
    assert demand.Month.parse("2023-08") == demand.Month(2023, 8)
