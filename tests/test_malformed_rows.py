"""Text rows with the wrong number of fields stop a job instead of being padded or cut."""

from __future__ import annotations

import pytest

from readership.plans import demand
from readership.streaming import usage_events_ingest_stream


@pytest.mark.parametrize("fields", [15, 20])
def test_title_report_refuses_short_and_long_rows(spark, tmp_path, fields):
    # Made-up rows: a good one, then one with too few or too many fields.
    (tmp_path / "report.tsv").write_text("\t".join(["2023-08-01"] + ["1"] * 17) + "\n" + "\t".join(["2023-08-01"] + ["1"] * (fields - 1)) + "\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|FAILED_READ"):
        demand.trailing_demand_job(spark, str(tmp_path / "report.tsv")).collect()


@pytest.mark.parametrize("fields", [9, 22])
def test_event_ingest_refuses_short_and_long_rows(spark, tmp_path, fields):
    source = tmp_path / "in"
    source.mkdir()
    (source / "events.tsv").write_text("\t".join(["1700000000"] * fields) + "\n")  # made-up event
    query = usage_events_ingest_stream(spark, str(source), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|FAILED_READ"):
        query.awaitTermination()
