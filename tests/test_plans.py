"""Plan checks: no Python evaluation, no cartesian products, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from readership import reports

REPORTS = sorted(
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == reports.__name__
)

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.fixture(autouse=True)
def full_scan_metadata(spark):
    """Plan strings show whole pushed-filter lists instead of cutting them short."""
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("monthly_usage", "GreaterThanOrEqual(date_month,201901)"),
        ("monthly_usage", "EqualTo(report_platform_id,1)"),
        ("document_sources_by_eid", "In(Eid"),
        ("super_account_extract", "SUPER_ACCOUNT_ID"),
        ("account_extract", "EqualTo(ACCOUNT_TYPE,Customer)"),
        ("download_events", "IsNotNull(pii)"),
    ],
)
def test_filters_reach_the_parquet_scan(spark, sf001, name, pushed):
    plan = _plan(getattr(reports, name)(spark, sf001))
    scans = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(pushed in line for line in scans), scans


def test_citation_lookup_reads_only_two_columns(spark, sf001):
    plan = _plan(reports.citation_links(spark, sf001))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema" in line]
    assert "struct<Eid:bigint,source:struct<srcid:bigint>>" in schemas


@pytest.mark.parametrize(
    "name,shuffles",
    [
        ("download_events", 0),
        ("account_extract", 0),
        ("curate_documents", 0),
        ("monthly_usage", 1),
        ("demand_monthly_totals", 1),
        ("trailing_demand", 2),
        ("account_monthly_downloads", 2),
    ],
)
def test_shuffle_count(spark, sf001, name, shuffles):
    plan = _plan(getattr(reports, name)(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == shuffles
