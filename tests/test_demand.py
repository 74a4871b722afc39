"""Demand reports: golden rows, laws, and the text-file jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from readership.functions import array_range_sum
from readership.plans import demand
from readership.schemas import TITLE_REPORT_COLUMNS, TITLE_REPORT_TEXT
from readership.sources import read_table, sink_csv


def _report_row(date_month, account, platform, issn, le, nl, data_type="Journal", access="Regular"):
    row = dict.fromkeys(TITLE_REPORT_COLUMNS, "0")
    row.update(
        date_month=date_month, account_id=account, report_platform_id=platform, issn=issn,
        limit_exceeded=le, no_license=nl, data_type=data_type, access_method=access,
        isbn=None, yop="2020", section_type="Article", access_type="Controlled",
    )
    return tuple(row[c] for c in TITLE_REPORT_COLUMNS)


# Made-up report rows covering offsets, typing defaults and the filters.
GOLDEN_ROWS = [
    _report_row("2023-08-01", "1", "1", "A", "1", "2"),
    _report_row("2023-08-01", " 1 ", "1", "A", "x", "4", data_type="JOURNAL", access="regular"),
    _report_row("2023-03-01", "1", "1", "A", "10", "0"),
    _report_row("2023-02-01", "1", "1", "A", "20", "0"),
    _report_row("2022-08-01", "1", "1", "A", "40", "0"),
    _report_row("2020-09-01", "1", "1", "A", "80", "0"),
    _report_row("2023-11-01", "1", "1", "A", "100", "0"),
    _report_row("2023-08-01", "1", "10", "A", "999", "0"),
    _report_row("2023-08-01", "1", "1", "A", "999", "0", data_type="Book"),
    _report_row("2019-01-01", "2", "1", "B", "5", "0"),
    _report_row("2018-12-01", "3", "1", "C", "5", "0"),
    _report_row("2023-09", "bad", "bad", None, "6", "0"),
    _report_row("2023/09/01", "4", "1", "D", "7", "0"),
    _report_row(None, "4", "1", "D", "7", "0"),
]


@pytest.fixture
def golden(spark):
    return spark.createDataFrame(GOLDEN_ROWS, TITLE_REPORT_TEXT)


def test_trailing_demand_golden(golden, ansi):
    got = {
        (r.account_id, r.issn): (r.m6, r.m12, r.m24, r.m36)
        for r in demand.demand_report(golden).collect()
    }
    assert got == {
        (0, None): (6, 6, 6, 6),
        (1, "A"): (117, 137, 177, 257),
        (2, "B"): (0, 0, 0, 0),
    }


def test_month_list_is_sorted_text_and_agrees_with_horizons(golden):
    rows = demand.demand_report(golden).where(F.col("issn") == "A")
    row = rows.collect()[0]
    assert row.Month_ta_List == sorted(row.Month_ta_List)
    assert "1:7" in row.Month_ta_List and "-2:100" in row.Month_ta_List
    # Re-summing the list over |offset| <= H gives each horizon total.
    checked = rows.select(*[array_range_sum("Month_ta_List", 0, h).alias(f"s{h}") for h in (6, 12, 24, 36)]).collect()[0]
    assert (checked.s6, checked.s12, checked.s24, checked.s36) == (row.m6, row.m12, row.m24, row.m36)


def test_rejects_are_exactly_rows_without_month_key(golden):
    rejects = demand.title_report_rejects(golden)
    assert sorted(r.date_month or "" for r in rejects.collect()) == ["", "2023/09/01"]
    typed = demand.normalize_title_report(golden)
    assert typed.where(F.col("date_month").isNull()).count() == rejects.count()
    assert typed.count() == golden.count()


def test_monthly_totals_sum_to_report(spark, sf01):
    raw = read_table(spark, sf01, "title_report")
    monthly = demand.demand_monthly_totals(demand.normalize_title_report(raw))
    report = demand.demand_report(raw)
    assert report.count() == monthly.select("account_id", "issn").distinct().count()
    bad = report.where(~((F.col("m6") <= F.col("m12")) & (F.col("m12") <= F.col("m24")) & (F.col("m24") <= F.col("m36"))))
    assert bad.count() == 0


def test_turnaway_horizons_match_list_based_sums(spark, sf01):
    raw = read_table(spark, sf01, "title_report")
    typed = demand.normalize_title_report(raw)
    direct = demand.turnaway_horizons(typed, demand.DEFAULT_AS_OF, (6, 36))
    via_list = demand.demand_report(raw).select("account_id", "issn", "m6", "m36")
    assert direct.exceptAll(via_list).count() == 0 and via_list.exceptAll(direct).count() == 0


def test_tsv_job_equals_table_report(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "title_report")
    path = str(tmp_path / "report")
    sink_csv(raw, path, header=False, sep="\t", mode="overwrite", null_value="\\N")
    from_files = demand.trailing_demand_job(spark, path, null_value="\\N")
    from_table = demand.demand_report(raw)
    assert from_files.exceptAll(from_table).count() == 0
    assert from_table.exceptAll(from_files).count() == 0


def test_strict_job_fails_on_rows_without_month_key(spark, golden, tmp_path):
    path = str(tmp_path / "golden_tsv")
    sink_csv(golden, path, header=False, sep="\t", null_value="\\N")
    assert demand.trailing_demand_job(spark, path, null_value="\\N").count() == 3
    with pytest.raises(ValueError, match="2 title report rows"):
        demand.trailing_demand_job(spark, path, null_value="\\N", strict=True)


def test_positional_read_fails_on_wrong_column_count(spark, tmp_path):
    path = tmp_path / "short.tsv"
    path.write_text("2023-08-01\t1\t10\n")
    with pytest.raises(Exception):
        demand.read_title_report(spark, str(path)).collect()


def test_title_report_to_parquet_replaces_output(spark, sf001, tmp_path):
    raw = read_table(spark, sf001, "title_report")
    src = str(tmp_path / "tsv")
    sink_csv(raw, src, header=False, sep="\t", mode="overwrite")
    target = str(tmp_path / "typed")
    first = demand.title_report_to_parquet(spark, src, target, rejects_target=target + "-rejects").count()
    again = demand.title_report_to_parquet(spark, src, target, mode="overwrite").count()
    assert first == again == raw.count()
    assert spark.read.parquet(target + "-rejects").count() == raw.where(
        ~F.trim(F.translate("date_month", "-", "")).substr(1, 6).rlike(r"^[0-9]{6}$")
        | F.col("date_month").isNull()
    ).count()
    assert os.path.isdir(target)


def test_top_turnaways_rank_ties_by_issn(spark):
    report = spark.createDataFrame(
        [(1, "B", 5), (2, "B", 5), (1, "A", 10), (1, "C", 10), (2, "D", 0), (1, None, 99), (3, "E", 7)],
        "account_id int, issn string, m12 bigint",
    )
    accounts = spark.createDataFrame(
        [(" 1", "-866"), ("2", "-866"), ("2", "-866"), ("3", "x")], "account_id string, sis_hq string"
    )
    got = [tuple(r) for r in demand.institution_top_turnaways(report, accounts, k=2).orderBy("rank").collect()]
    assert got == [(-866, 1, "A", 10, 1), (-866, 2, "B", 10, 2)]


def test_turnaway_share(spark):
    monthly = spark.createDataFrame(
        [(1, "A", 202308, 30, 10), (1, "A", 201901, 100, 100), (2, "B", 202308, 0, 0)],
        "account_id int, issn string, date_month int, total_fta bigint, total_ta bigint",
    )
    got = {(r.account_id, r.issn): (r.requests, r.turnaways, r.share) for r in demand.turnaway_share(monthly).collect()}
    assert got == {(1, "A"): (30, 10, 0.25), (2, "B"): (0, 0, None)}


def test_demand_parameters_are_checked(golden):
    with pytest.raises(ValueError):
        demand.Month(2023, 13)
    with pytest.raises(ValueError):
        demand.demand_report(golden, horizons=(6, 6))
