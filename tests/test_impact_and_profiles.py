"""Impact, prestige, title requests, reconciliation and profiles on small made-up rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from readership import reports
from readership.plans import accounts, downloads, impact
from readership.schemas import USAGE_EVENT_COLUMNS
from readership.session import discard, materialize

CORPUS = "Eid bigint, pub_year string, source struct<srcid:bigint>, citations array<bigint>"


@pytest.fixture
def corpus(spark):
    rows = [
        (1, "2019", (10,), []),
        (2, " 2020 ", (10,), [1, 1]),
        (3, "2021", (20,), [1, 2, 2, None, 99]),
        (4, "2021", (10,), [2]),
        (5, "soon", (10,), [1]),
        (6, "2020", None, [1]),
        (7, "2021", (30,), None),
    ]
    return spark.createDataFrame(rows, CORPUS)


def test_impact_factors_count_two_years_back(corpus):
    got = sorted(tuple(r) for r in impact.source_impact_factors(corpus).collect())
    assert got == [("10", 2020, 1, 2, 2.0), ("10", 2021, 2, 4, 2.0)]


def test_prestige_solves_its_equation(corpus):
    got = {r.source_id: r for r in impact.source_prestige(corpus).collect()}
    # Source 20 cites source 10 three times; sources 10 and 30 cite no other source.
    hands_on = np.array([[1 / 3, 1, 1 / 3], [1 / 3, 0, 1 / 3], [1 / 3, 0, 1 / 3]])
    want = np.linalg.solve(np.eye(3) - 0.85 * hands_on, np.full(3, 0.05))
    assert [got[s].prestige for s in ("10", "20", "30")] == pytest.approx(want, rel=1e-3)
    assert [got[s].citations for s in ("10", "20", "30")] == [3, 0, 0]


def test_prestige_of_no_sources_is_empty(spark):
    assert impact.source_prestige(spark.createDataFrame([], CORPUS)).count() == 0


def test_title_requests_count_double_clicks_once(spark):
    accepted = {"return_code": "200", "key_event": "ArticleURL", "article_format": "pdf", "object": "ArticleURL", "activity": "requestPage"}

    def event(second, user, pii="P", **more):
        values = accepted | {"timestamp": str(second), "primary_user_id": user, "pii": pii, "primary_account_id": "A", "issn": "I"} | more
        return tuple(values.get(c) for c in USAGE_EVENT_COLUMNS)

    rows = [
        event(0, "u"), event("30.9", "u"), event(60, "u"),  # one chain
        event(91, "u"),  # another request in the same hour
        event(3600, "u"), event(3600, "u"),  # delivered twice
        event(5, "-1"), event(5, "-1"), event(6, None),  # by nobody: one delivered twice, and another
        event(7, "u", pii=""), event("soon", "u"), event(8, "u", return_code="404"),
    ]
    events = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in USAGE_EVENT_COLUMNS))
    got = [tuple(r) for r in downloads.event_title_report(events).collect()]
    assert got == [(197001, "A", "I", 5, 4)]


def test_reconciliation_compares_sets(spark):
    mapping = spark.createDataFrame(
        [(" 1 ", "C", "9"), ("1", "C", "9"), ("2", "C", None), ("3", "C", "9")], "account_id string, customer_id string, sis_hq string"
    )
    view = spark.createDataFrame(
        [("1", "C", "9"), ("2", "D", ""), ("4", "C", "9")], "ACCOUNT_ID string, ACCOUNT_CUSTOMER_ID string, ACCOUNT_SIS_ID string"
    )
    got = sorted(tuple(r) for r in accounts.account_reconciliation(mapping, view).collect())
    assert got == [("1", "both", True, True), ("2", "both", False, True), ("3", "mapping", None, None), ("4", "view", None, None)]


def test_profile_agrees_with_single_reports(spark, sf001):
    profile = reports.institution_year_profile(spark, sf001).toPandas().set_index("sis_hq")
    assert profile.index.is_unique and profile.notna().all().all() and (profile.sum() > 0).all()
    reach = reports.country_reach_all(spark, sf001).where("content = 'all'").toPandas().set_index("sis_hq")["total"]
    assert profile["countries"][profile["countries"] > 0].to_dict() == reach[reach > 0].to_dict()


def test_only_what_the_result_reads_stays_stored(spark, corpus):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(folder))
    found = impact.source_prestige(corpus)
    read = {os.path.basename(os.path.dirname(path)) for path in found.inputFiles()}
    assert found.count() == 3 and {name for name in os.listdir(folder) if name not in before} == read


def test_discard_leaves_other_data_alone(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(3).write.parquet(path)
    table = spark.read.parquet(path)
    discard(table)
    copy = materialize(table)
    discard(copy.select("id"))
    assert table.count() == copy.count() == 3
