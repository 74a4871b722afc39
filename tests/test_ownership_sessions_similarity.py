"""Owner periods, reading sessions and the similarity join against hand-worked and brute-force results.

All accounts, events and sets here are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from readership import streaming
from readership.operators import join_lookup, relational, similarity
from readership.operators.similarity import similar_sets
from readership.plans import ownership, related
from readership.plans.related import similar_documents
from readership.schemas import USAGE_EVENT_TEXT
from readership.session import materialize
from readership.sources import scan_snapshots

OWNERS = {  # snapshot: owner of each account
    "20200115": {"a": "X", "b": "X", "c": "X"},
    "20200301": {"a": "X", "b": "Y"},
    "20200310": {"a": "X", "b": "Z"},  # the later one of its month
    "20210501": {"a": "X", "b": "X", "c": "X", "d": None},
}


@pytest.fixture
def snapshots(spark, tmp_path):
    for name, owners in OWNERS.items():
        rows = [*owners.items(), *list(owners.items())[:1]]  # one row twice
        spark.createDataFrame(rows, "account_id string, customer_id string").coalesce(1).write.parquet(str(tmp_path / name))
    unfinished = spark.createDataFrame([("a", "W")], "account_id string, customer_id string").write
    unfinished.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(tmp_path / "20220101"))
    return str(tmp_path)


def test_owners_hold_until_the_next_complete_snapshot(spark, snapshots):
    rows, dates = scan_snapshots(spark, snapshots)
    assert dates == [date(2020, 1, 15), date(2020, 3, 1), date(2020, 3, 10), date(2021, 5, 1)]
    found = {tuple(r) for r in ownership.owner_periods(rows, dates).collect()}
    january, march, may = date(2020, 1, 1), date(2020, 3, 1), date(2021, 5, 1)
    assert found == {
        ("a", "X", january, None),
        ("b", "X", january, march), ("b", "Z", march, may), ("b", "X", may, None),
        ("c", "X", january, march), ("c", "X", may, None),
        ("d", None, may, None),
    }


def test_usage_goes_to_the_owner_of_its_month(spark, snapshots):
    periods = ownership.owner_periods(*scan_snapshots(spark, snapshots))
    usage = [(201912, "b", 1), (202001, "b", 10), (202002, "b", None), (202003, "b", 100), (202104, "b", 200), (202105, "b", 1000), (202004, "c", 5), (202099, "b", 7)]
    table = spark.createDataFrame(usage, "date_month int, account_id string, fta_count long")
    found = {(r.account_id, r.valid_from.isoformat()): r.fta_count for r in ownership.credit_usage(periods, table).collect()}
    assert [found["b", d] for d in ("2020-01-01", "2020-03-01", "2021-05-01")] == [10, 300, 1000]
    assert found["c", "2020-01-01"] == found["c", "2021-05-01"] == 0 and len(found) == 7


def test_a_root_without_complete_snapshot_is_an_error(spark, tmp_path):
    (tmp_path / "20220101").mkdir()
    with pytest.raises(FileNotFoundError):
        scan_snapshots(spark, str(tmp_path))


# --- sessions


def sessions_by_brute_force(events):
    by_user, out = {}, set()
    for user, at, item in events:
        by_user.setdefault(user, []).append((at, item))
    for user, visits in by_user.items():
        run = []
        for visit in sorted(visits, key=lambda v: v[0]):
            if run and visit[0] - run[-1][0] > 1800:
                out.add((user, run[0][0], run[-1][0], len({i for _, i in run if i})))
                run = []
            run.append(visit)
        out.add((user, run[0][0], run[-1][0], len({i for _, i in run if i})))
    return out


def _write_events(spark, rows, path):
    values = [{"primary_user_id": u, "timestamp": t, "pii": i} for u, t, i in rows]
    blank = dict.fromkeys(USAGE_EVENT_TEXT.names)
    spark.createDataFrame([blank | v for v in values], USAGE_EVENT_TEXT).coalesce(1).write.mode("append").parquet(path)


def test_sessions_join_over_late_events_restarts_and_compaction(spark, tmp_path):
    rng = random.Random(4)
    events = [(rng.choice("uvw"), rng.randint(0, 90) * 600 + rng.choice([0, 0, 1, -1]), rng.choice(["p", "q", "r", "", None])) for _ in range(120)]
    rows = [(u, f"{t}.75" if t % 2 else str(t), i) for u, t, i in events]
    odd = [(None, "5", "p"), ("", "5", "p"), ("-1", "5", "p"), ("u", "-", "p"), ("u", None, "p")]
    source, target, other, ckpt = (str(tmp_path / n) for n in ("in", "out", "compacted", "ckpt"))

    def run(batch, to):
        _write_events(spark, batch, source)
        query = streaming.reading_sessions_stream(spark, source, to, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None

    assert streaming.read_reading_sessions(spark, target).count() == 0
    run(rows[::3] + odd, target)
    run(rows[1::3], target)
    streaming.compact_sessions(spark, target, other)
    run(rows[2::3] + rows[:9], other)  # late ones, and some delivered twice
    assert {tuple(r) for r in streaming.read_reading_sessions(spark, other).collect()} == sessions_by_brute_force(events)


# --- similarity


@pytest.mark.parametrize("rows_per_place", [10, relational.ROWS_PER_PLACE])
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_match_brute_force(spark, monkeypatch, threshold, rows_per_place):
    monkeypatch.setattr(relational, "ROWS_PER_PLACE", rows_per_place)  # 10: many keys are hot
    rng = random.Random(6)
    sets = {i: set(rng.sample(range(12), rng.randint(1, 6))) | ({99} if i % 3 else set()) for i in range(90)}  # 99 is frequent
    table = spark.createDataFrame([(i, sorted(s), "xy"[i % 2]) for i, s in sets.items()] + [(1000, [], "x")], "id long, elements array<long>, side string")
    share = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets if a < b}
    expected = {pair: s for pair, s in share.items() if s >= threshold}
    alone = table.withColumn("side", F.lit(None).cast("string"))
    for found, wanted in ((similar_sets(alone, threshold), expected), (similar_sets(table, threshold), {p: s for p, s in expected.items() if sum(p) % 2})):
        rows = found.collect()
        assert {tuple(sorted((r.id_a, r.id_b))): r.similarity for r in rows} == wanted and len(rows) == len(wanted)


def test_documents_with_one_reference_list_are_all_paired(spark):
    rows = [(i, [7, None, 7]) for i in range(5)] + [(10, [7, 8]), (11, [None]), (12, None), (13, []), (14, [8, 9, 10])]
    found = similar_documents(spark.createDataFrame(rows, "Eid long, citations array<long>"))
    same = {(a, b, 1, 1.0) for a in range(5) for b in range(a + 1, 5)}
    assert {tuple(r) for r in found.collect()} == same | {(a, 10, 1, 0.5) for a in range(5)}


def test_similar_documents_broadcasts_no_side(spark):
    rows = [(i, [i % 3, i % 5]) for i in range(20)]
    found = similar_documents(spark.createDataFrame(rows, "Eid long, citations array<long>"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_reference_lists_of_several_documents_are_looked_up(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(related, "materialize", lambda df, name: kept.setdefault(name, materialize(df, name)))
    rows = [(1, [7, 8]), (2, [8, 7]), (3, [7]), (4, [5]), (5, [5, 6]), (6, [9])]
    found = similar_documents(spark.createDataFrame(rows, "Eid long, citations array<long>"))
    assert {tuple(r) for r in found.collect()} == {(1, 2, 2, 1.0), (1, 3, 1, 0.5), (2, 3, 1, 0.5), (4, 5, 1, 0.5)}
    assert {(r.id, r.Eid) for r in kept["list-members"].collect()} == {(1, 1), (1, 2)}


def test_similar_documents_with_null_and_repeated_ids(spark):
    rows = [(1, [7, 8]), (None, [7, 8]), (2, [7]), (2, [7]), (3, [5]), (3, [6]), (4, [5, 6]), (None, [6, 5, 4])]
    found = similar_documents(spark.createDataFrame(rows, "Eid long, citations array<long>"))
    one_with_two = [(1, 2, 1, 0.5)] * 2
    null_with_two = [(2, 2, 1, 0.5)] * 2
    assert sorted(tuple(r) for r in found.collect()) == sorted(one_with_two + null_with_two + [(3, 4, 2, 1.0)] * 2)


def test_only_sets_with_enough_elements_left_are_compared(spark, monkeypatch):
    compared = []

    def join_and_note(big, lookup, key, how="inner", rows=None):
        if key == "id_a":
            compared.extend((r.id_a, r.id_b) for r in big.collect())
        return join_lookup(big, lookup, key, how, rows)

    monkeypatch.setattr(similarity, "join_lookup", join_and_note)
    # Sets 1 and 2 meet at 5, after which set 2 has one element left; 3 and 4 are alike.
    rows = [(1, [1, 5, 8, 9]), (2, [2, 3, 5, 7]), (3, [20, 21, 22]), (4, [20, 21, 23]), (5, [7]), (6, [8]), (7, [9])]
    table = spark.createDataFrame([(*r, None) for r in rows], "id long, elements array<long>, side string")
    assert [tuple(r) for r in similar_sets(table, 0.5).collect()] == [(3, 4, 2, 0.5)]
    assert compared == [(3, 4)]


def test_elements_of_one_set_are_not_looked_up(spark, monkeypatch):
    looked_up = []

    def join_and_note(big, lookup, key, how="inner", rows=None):
        if key == "element":
            looked_up.append({r.element for r in lookup.collect()})
        return join_lookup(big, lookup, key, how, rows)

    monkeypatch.setattr(similarity, "join_lookup", join_and_note)
    table = spark.createDataFrame([(1, [1, 5, 6], None), (2, [2, 5, 6], None), (3, [3], None), (4, [], None)], "id long, elements array<long>, side string")
    assert [tuple(r) for r in similar_sets(table, 0.5).collect()] == [(1, 2, 2, 0.5)]
    assert looked_up == [{5, 6}, {5}]
