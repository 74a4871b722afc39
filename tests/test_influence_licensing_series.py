"""Citation steps, journal sets, item rankings, level changes and forecasts against brute-force results.

All documents, accounts and counts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from readership import reports
from readership.plans import influence, licensing, popular, series
from readership.plans.demand import Month
from readership.sources import read_table


def test_citation_steps_match_a_search_from_the_start(spark):
    rng = random.Random(3)
    cites = {i: [rng.choice([*range(i - 4, i + 2), None, 999]) for _ in range(rng.randint(1, 3))] for i in range(5, 80)}
    cites |= {0: None, 1: [0, 0], 2: [1, 3], 3: [2], 4: [4]}  # 2 and 3 cite each other
    steps, last = {0: 0, 60: 0}, {0, 60}
    while last:
        last = {d for d, refs in cites.items() if d not in steps and last & set(refs or [])}
        steps |= dict.fromkeys(last, max(steps.values()) + 1)
    table = spark.createDataFrame(list(cites.items()), "Eid long, citations array<long>")
    found = influence.citation_generations(table, [0, 60, 12345]).collect()
    assert {r.eid: r.steps for r in found} == steps and len(found) == len(steps) and max(steps.values()) > 5
    assert influence.citation_generations(table, [12345]).count() == 0


def test_journal_sets_match_all_combinations(spark):
    rng = random.Random(8)
    use = {a: set(rng.sample("ABCDEFG", rng.randint(1, 5))) for a in range(40)}
    rows = [(a, j, 202301 + m, 1, 0) for a, js in use.items() for j in js for m in (0, 1)]
    rows += [(a, j, 202301, n, 5) for a in range(40, 50) for j, n in (("A", 0), ("", 3), (None, 3))]  # none of these is use
    table = spark.createDataFrame(rows, "account_id int, issn string, date_month int, total_fta long, total_ta long")
    share = {j: sum(j in js for js in use.values()) / 40 for j in "ABCDEFG"}
    expected = {}
    for size in range(2, 8):
        for sets in itertools.combinations("ABCDEFG", size):
            n = sum(set(sets) <= js for js in use.values())
            if n >= 8:
                expected[sets] = (n, pytest.approx(n / 40 / math.prod(share[j] for j in sets)))
    found = licensing.journals_read_together(table, min_accounts=5, min_share=0.2).collect()
    assert {tuple(r.journals): (r.accounts, r.lift) for r in found} == expected and len(found) == len(expected)
    assert licensing.journals_read_together(table.limit(2)).count() == 0


def test_years_add_up_from_monthly_summaries(spark, sf001):
    events = reports.download_events(spark, sf001).where("pii != '' and date_month is not null").select("date_month", "pii").collect()
    exact = {}
    for month, pii in events:
        for period in (f"{month:%Y-%m}", f"{month:%Y}"):
            exact.setdefault(period, Counter())[pii] += 1
    found = {}
    for r in reports.top_items_monthly(spark, sf001).collect():
        found.setdefault(r.period, {})[r.pii] = r.downloads
    assert found.keys() == exact.keys()
    for period, counts in exact.items():
        assert sorted(found[period].values()) == sorted(counts.values())[-100:]
        assert all(counts[pii] == n for pii, n in found[period].items())


def test_short_summaries_stay_within_their_error(spark, sf001):
    kept = 5
    summaries = popular.monthly_summaries(read_table(spark, sf001, "usage_events"), kept)
    assert summaries.groupBy("date_month").count().agg({"count": "max"}).first()[0] == kept
    exact = Counter((f"{r.date_month:%Y}", r.pii) for r in reports.download_events(spark, sf001).where("pii != '' and date_month is not null").collect())
    totals = Counter()
    for (year, _), n in exact.items():
        totals[year] += n
    for r in popular.top_items(summaries, 4).where("length(period) = 4").collect():
        assert 0 <= exact[r.period, r.pii] - r.downloads <= totals[r.period] / kept


def divisions(n, shortest):
    """Every way to divide ``n`` positions into levels, fewer breaks first, then earlier ones."""
    ways = []
    for k in range(n // shortest):
        for breaks in itertools.combinations(range(shortest, n - shortest + 1), k):
            if all(b - a >= shortest for a, b in itertools.pairwise([0, *breaks, n])):
                ways.append(list(breaks))
    return ways


def test_breaks_match_the_best_of_all_divisions():
    rng = np.random.default_rng(2)
    n, shortest = 14, 3
    levels = np.repeat(rng.integers(0, 9, (60, 5)), 3, axis=1)[:, :n] * rng.integers(0, 4, (60, 1))
    rows = np.vstack([levels + rng.integers(0, 3, (60, n)), levels, np.zeros((1, n)), np.tile([5.0, 0.0], n // 2)[None]])
    for row, found in zip(rows, series.find_breaks(rows.astype(float), shortest)):
        penalty = 3 * math.log(n) * (np.diff(row) ** 2).mean() / 2
        best, chosen = math.inf, None
        for breaks in divisions(n, shortest):
            edges = [0, *breaks, n]
            cost = sum(((row[a:b] - row[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(edges)) + len(breaks) * penalty
            if cost < best - 1e-9 * max(best if best < math.inf else 0, 1e-3):
                best, chosen = cost, breaks
        assert found == chosen, row
    assert series.find_breaks(rows * 1000.0, shortest) == series.find_breaks(rows.astype(float), shortest)


def test_a_break_is_reported_with_the_levels_around_it(spark):
    rows = [(7, 201901 + 100 * y + m, 10 if y < 2 else 40) for y in range(5) for m in range(12)]
    rows += [(7, 201913, 10**6), (7, 202401, 10**6), (8, 202001, None), (9, 202001, 3)]  # no months of the series, and no breaks
    table = spark.createDataFrame(rows, "account_id long, date_month int, fta_count long")
    assert [tuple(r) for r in series.usage_breaks(table).collect()] == [(7, 202101, 10.0, 40.0)]


def test_forecasts_follow_a_season_and_ignore_later_months(spark):
    def table(later):
        keys = [(y * 100 + m, y * 12 + m) for y in range(2019, 2024) for m in range(1, 13)]
        rows = [(a, i, k, 0, (later if k > 202308 else 20 * a + 15 * (k % 100 in (1, 2, 3)))) for a in (1, 2) for i in ("x", None) for k, _ in keys]
        return spark.createDataFrame(rows, "account_id int, issn string, date_month int, total_fta long, total_ta long")

    first, second = ({tuple(r) for r in series.demand_forecast(table(later), Month(2023, 8)).collect()} for later in (0, 10**6))
    assert first == second and len(first) == 18
    found = {(level, id, month): value for level, id, month, value, _ in first}
    assert found["journal", "x", 202401] > found["journal", "x", 202312] + 25
    assert found["account", "1", 202310] == pytest.approx(40, abs=3)


@pytest.mark.parametrize("level, key", [("account", "cast(account_id as string)"), ("journal", "issn")])
def test_forecasts_are_no_worse_than_last_years_mean(spark, sf01, level, key):
    monthly = reports.demand_monthly_totals(spark, sf01)
    totals = monthly.selectExpr(f"{key} as id", "date_month", "total_ta").where("id is not null").groupBy("id", "date_month").sum("total_ta").collect()
    actual = {(r[0], r[1]): r[2] for r in totals}
    year = [*range(202209, 202213), *range(202301, 202309)]
    ours = mean = 0.0
    for r in reports.demand_forecast(spark, sf01).where(f"level = '{level}'").collect():
        truth = actual.get((r.id, r.date_month), 0)
        ours += (r.forecast - truth) ** 2
        mean += (sum(actual.get((r.id, m), 0) for m in year) / 12 - truth) ** 2
    assert ours <= 1.01 * mean
