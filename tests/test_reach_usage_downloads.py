"""Reach, usage and download reports: laws and hand-made cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from readership.plans import downloads, reach, usage
from readership.schemas import USAGE_EVENT_COLUMNS, USAGE_EVENT_TEXT
from readership.sources import read_table


def test_approximate_reach_within_ten_percent(spark, sf01):
    reads, accounts = read_table(spark, sf01, "country_reads"), read_table(spark, sf01, "accounts")
    exact = reach.country_reach_all(reads, accounts).withColumnRenamed("total", "exact")
    approx = reach.country_reach_approx(reads, accounts)
    joined = exact.join(approx, ["sis_hq", "content"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.exact is not None and r.total is not None
        assert abs(r.total - r.exact) <= 0.1 * r.exact


def _event(**fields):
    """A made-up event row: a valid download unless ``fields`` override it."""
    row = dict.fromkeys(USAGE_EVENT_COLUMNS, "x")
    row.update(
        timestamp="1675209600.5", pii="P1", return_code="200", key_event="ArticleURL",
        article_format="pdf", object="ArticleURL", activity="requestPDF", primary_account_id="A",
    )
    row.update(fields)
    return tuple(row[c] for c in USAGE_EVENT_COLUMNS)


def test_download_rules_on_made_up_events(spark):
    rows = [
        _event(),
        _event(return_code="301"),
        _event(return_code=None),
        _event(return_code="0301"),
        _event(return_code="abc"),
        _event(pii=None),
        _event(pii=""),
        _event(article_format="PDF"),
        _event(key_event=None),
        _event(activity="view"),
        _event(object="Other"),
        _event(timestamp="-"),
    ]
    events = spark.createDataFrame(rows, USAGE_EVENT_TEXT)
    kept = downloads.download_events(events).collect()
    assert len(kept) == 5
    audit = {r.rule: r.rows for r in downloads.download_rule_audit(events).collect()}
    assert audit == {"kept": 5, "return_code": 2, "pii": 1, "article_format": 1, "key_event": 1, "activity": 1, "object": 1}
    per_account = downloads.account_monthly_downloads(events).collect()
    assert sorted((str(r.date_month), r.downloads, r.items) for r in per_account) == [("2023-02-01", 4, 1), ("None", 1, 1)]


def test_download_laws(spark, sf01):
    events = read_table(spark, sf01, "usage_events")
    kept = downloads.download_events(events).count()
    monthly = downloads.monthly_downloads(events).agg(F.sum("total")).collect()[0][0]
    audit = {r.rule: r.rows for r in downloads.download_rule_audit(events).collect()}
    assert monthly == kept == audit["kept"]
    assert sum(audit.values()) == events.count()
