"""Monthly series per account or journal: lasting changes of level, and forecasts.

Spark sums the series and keeps each as one array of a fixed number of months.
Batches of arrays are then computed together, one matrix row per series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from readership.functions import month_ordinal
from readership.plans.demand import DEFAULT_AS_OF, Month
from readership.session import materialize

SHORTEST = 6  # months of a level, of a forecast, and of a test of forecasts


def monthly_series(rows: DataFrame, keys: list[str], value: str, first: Month, months: int) -> DataFrame:
    """One array per key with the value summed for each month from ``first`` on, 0 where there is none.

    Keys that are no calendar month are left out; a series without any month in the range has no row.
    """
    index = (month_ordinal("date_month") - (first.year * 12 + first.month)).cast("int")
    known = rows.where((F.col("date_month") % 100).between(1, 12)).withColumn("index", index)
    sums = known.where(F.col("index").between(0, months - 1)).groupBy(*keys, "index").agg(F.coalesce(F.sum(value), F.lit(0)).alias("value"))
    by_index = sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("index", "value"))).alias("values"))
    every = F.sequence(F.lit(0), F.lit(months - 1))
    values = F.transform(every, lambda i: F.coalesce(F.try_element_at("values", i), F.lit(0)).cast("double"))
    return by_index.select(*keys, values.alias("values"))


def month_after(first: Month, months: int | Column) -> Column:
    """The ``yyyyMM`` key ``months`` after ``first``."""
    ordinal = F.lit(first.year * 12 + first.month - 1) + months
    return (F.floor(ordinal / 12) * 100 + ordinal % 12 + 1).cast("int")


# --- changes of level


def find_breaks(series: np.ndarray, shortest: int = SHORTEST) -> list[list[int]]:
    """Where each row of a matrix changes its level: the first positions of new levels.

    Levels last at least ``shortest`` positions. The division with the least
    squared distance from the levels' means is chosen, where every break costs
    three times the logarithm of the length times the usual variation between
    neighbours. Of equally good divisions the one with fewer, then earlier
    breaks is taken. Divisions are built from the end: the best one of each
    tail with each number of breaks follows from those of shorter tails.
    """
    rows, n = series.shape
    centred = series - np.round(series.mean(axis=1, keepdims=True))
    zero = np.zeros((rows, 1))
    sums = np.hstack([zero, centred.cumsum(axis=1)])
    squares = np.hstack([zero, (centred**2).cumsum(axis=1)])
    blur = 1e-13 * squares[:, -1]  # rounding errors of the sums

    def cost(a: int, b: int) -> np.ndarray:
        return np.maximum(squares[:, b] - squares[:, a] - (sums[:, b] - sums[:, a]) ** 2 / (b - a), 0)

    def better(new: np.ndarray, old: np.ndarray) -> np.ndarray:
        return new < old - np.where(np.isfinite(old), 1e-9 * old + blur, 0)

    most = n // shortest - 1
    tails = np.full((most + 1, n + 1, rows), np.inf)
    first = np.zeros((most + 1, n + 1, rows), dtype=int)
    for a in range(n - shortest + 1):
        tails[0, a] = cost(a, n)
    for k in range(1, most + 1):
        for a in range(n - (k + 1) * shortest + 1):
            for b in range(a + shortest, n - k * shortest + 1):
                total = cost(a, b) + tails[k - 1, b]
                wins = better(total, tails[k, a])
                tails[k, a][wins] = total[wins]
                first[k, a][wins] = b
    penalty = 3 * math.log(n) * (np.diff(series, axis=1) ** 2).mean(axis=1) / 2
    best, chosen = tails[0, 0].copy(), np.zeros(rows, dtype=int)
    for k in range(1, most + 1):
        total = tails[k, 0] + k * penalty
        wins = better(total, best)
        best[wins], chosen[wins] = total[wins], k
    found = []
    for row, k in enumerate(chosen):
        breaks, at = [], 0
        for left in range(k, 0, -1):
            at = int(first[left, at, row])
            breaks.append(at)
        found.append(breaks)
    return found


@F.pandas_udf(ArrayType(IntegerType()))
def level_breaks(series: pd.Series) -> pd.Series:
    """The positions at which each series starts a new level."""
    return pd.Series(find_breaks(np.stack(series.to_list())) if len(series) else [], dtype=object)


def usage_breaks(usage: DataFrame, first: Month = Month(2019, 1), months: int = 60) -> DataFrame:
    """Months in which an account's level of use changed lastingly, with the monthly means before and after.

    ``usage`` is the output of ``monthly_usage``. Accounts without a change have no row.
    """
    series = monthly_series(usage, ["account_id"], "fta_count", first, months)
    edges = F.concat(F.array(F.lit(0)), level_breaks("values"), F.array(F.lit(months)))
    divided = series.withColumn("edges", edges)
    mean = lambda a, b: F.aggregate(F.slice("values", a + 1, b - a), F.lit(0.0), lambda x, y: x + y) / (b - a)
    inner = F.sequence(F.lit(2), F.size("edges") - 1)
    at = lambda i: F.element_at("edges", i)
    levels = F.transform(
        inner,
        lambda i: F.struct(
            month_after(first, at(i)).alias("date_month"),
            mean(at(i - 1), at(i)).alias("mean_before"),
            mean(at(i), at(i + 1)).alias("mean_after"),
        ),
    )
    return divided.where(F.size("edges") > 2).select(F.col("account_id").cast("long").alias("account_id"), F.inline(levels))


# --- forecasts

# Ways to forecast: how fast the level and the months' shape follow new values, and how much the forecast
# leans on both. The rest is the mean of the last twelve months, which the first way takes alone.
WAYS = [(0.0, 0.0, 0.0)] + [(level, shape, share) for level in (0.05, 0.2) for shape in (0.05, 0.2) for share in (0.3, 0.6, 1.0)]


def forecast(history: np.ndarray, way: tuple[float, float, float], ahead: int = SHORTEST) -> np.ndarray:
    """The next values of each row by seasonal exponential smoothing, blended with last year's mean."""
    follow_level, follow_shape, share = way
    flat = history[:, -12:].mean(axis=1, keepdims=True).repeat(ahead, axis=1)
    if not share:
        return flat
    n = history.shape[1]
    level = history[:, :12].mean(axis=1)
    shape = history[:, :12] - level[:, None]
    for t in range(12, n):
        value, month = history[:, t], t % 12
        level = follow_level * (value - shape[:, month]) + (1 - follow_level) * level
        shape[:, month] = follow_shape * (value - level) + (1 - follow_shape) * shape[:, month]
    smooth = level[:, None] + shape[:, [(n + h) % 12 for h in range(ahead)]]
    return np.maximum(share * smooth + (1 - share) * flat, 0)


def _tests(series: np.ndarray, end: int, count: int = 4) -> np.ndarray:
    """Squared errors of each way's forecasts for the last ``count`` half years before ``end``, per row."""
    starts = [end - SHORTEST * i for i in range(1, count + 1)]
    return np.stack(
        [sum(((forecast(series[:, :s], w) - series[:, s : s + SHORTEST]) ** 2).sum(axis=1) for s in starts) for w in WAYS], axis=1
    )


@F.pandas_udf(ArrayType(DoubleType()))
def way_errors(series: pd.Series) -> pd.Series:
    """Squared errors of all ways, first as known half a year before the end of the series, then at its end."""
    if not len(series):
        return pd.Series([], dtype=object)
    values = np.stack(series.to_list())
    return pd.Series(list(np.hstack([_tests(values, values.shape[1] - SHORTEST), _tests(values, values.shape[1])])), dtype=object)


def _forecaster(before: tuple[float, float, float], now: tuple[float, float, float]):
    """A function giving each series' next values, then the mean error of the last ones forecast the same way."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def ahead(series: pd.Series) -> pd.Series:
        if not len(series):
            return pd.Series([], dtype=object)
        values = np.stack(series.to_list())
        error = np.abs(forecast(values[:, :-SHORTEST], before) - values[:, -SHORTEST:]).mean(axis=1, keepdims=True)
        return pd.Series(list(np.hstack([forecast(values, now), error])), dtype=object)

    return ahead


def demand_forecast(monthly: DataFrame, as_of: Month = DEFAULT_AS_OF) -> DataFrame:
    """The next six months' turnaways of every account and every journal, with the error to expect.

    ``monthly`` is the output of ``demand_monthly_totals``; only months up to
    ``as_of`` are used. Accounts and journals each get the way of forecasting
    that would have served them best over the last two years, chosen by squared
    errors in half years held out from the fit. ``expected_error`` is the mean
    absolute error for the latest half year, forecast from the months before it
    by the way that those alone would have chosen.
    """
    first = Month(as_of.year - 4, 1)
    months = 48 + as_of.month
    account = F.struct(F.lit("account").alias("level"), F.col("account_id").cast("string").alias("id"))
    journal = F.struct(F.lit("journal").alias("level"), F.col("issn").alias("id"))
    rows = monthly.select("date_month", "total_ta", F.inline(F.array(account, journal))).where("id is not null")
    series = materialize(monthly_series(rows, ["level", "id"], "total_ta", first, months), "demand-series")

    errors = series.select("level", F.posexplode(way_errors("values")).alias("way", "error")).groupBy("level", "way").agg(F.sum("error").alias("error"))
    totals: dict[str, dict[int, float]] = {"account": {}, "journal": {}}
    for row in errors.collect():  # two levels times the ways, twice
        totals[row.level][row.way] = row.error
    forecasts = []
    for level, error in totals.items():
        before, now = (WAYS[min(range(len(WAYS)), key=lambda w: error.get(start + w, 0.0))] for start in (0, len(WAYS)))
        forecasts.append(series.where(F.col("level") == level).select("level", "id", _forecaster(before, now)("values").alias("ahead")))
    expected = F.element_at("ahead", -1).alias("expected_error")
    found = forecasts[0].union(forecasts[1]).select("level", "id", expected, F.posexplode(F.slice("ahead", 1, SHORTEST)).alias("index", "forecast"))
    return found.select("level", "id", month_after(first, F.col("index") + months).alias("date_month"), "forecast", "expected_error")
