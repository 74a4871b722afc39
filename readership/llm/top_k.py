"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are stored in blocks of neighbouring ids, each a forward index: its
ids and the full weights of its vectors. Besides, a block has the largest and
smallest weight of every term. A query's product with those maxima, summed over
its terms, bounds every score in the block. Each query visits blocks in falling
order of their bounds and stops once a bound is below its k-th best score; a
bound equal to it is still visited, since ties go to the smaller id.

Queries and vectors meet in a grid of fixed-size cells, so neither side is ever
held whole by a task; the best of each cell are merged at the end, at most k
per query and cell.

Defined results: vectors that are null, or hold null or non-finite components,
take no part; vectors of different lengths are not compared, and empty ones
score 0; with fewer than k candidates all are returned. Weights and scores are
64-bit integers. Rows that repeat an id are candidates each, but never for
queries of the same id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256  # vectors per block
CELL_VECTORS = 16_384
CELL_QUERIES = 1_024
EXACT = 2.0**53  # integers up to here are exact as floating-point numbers
NONE = np.iinfo(np.int64).min + 1  # the score of a place that no vector has taken


def integer_weights(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null where a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products, by floating-point arithmetic where that is exact."""
    size = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if size < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best columns of each row, by falling score, then id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def search_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best vectors of one cell for each query."""
    order = np.argsort(ids, kind="stable")
    blocks = [(ids[order[i : i + BLOCK]], vectors[order[i : i + BLOCK]]) for i in range(0, len(ids), BLOCK)]
    highest = np.stack([v.max(axis=0, initial=np.iinfo(np.int64).min) for _, v in blocks])
    lowest = np.stack([v.min(axis=0, initial=np.iinfo(np.int64).max) for _, v in blocks])
    bounds = _products(np.maximum(queries, 0), highest) + _products(np.minimum(queries, 0), lowest)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best_scores = np.full((len(queries), k), NONE)
    active = np.arange(len(queries))
    for turn in range(len(blocks)):
        at = visits[active, turn]
        going = (bounds[active, at] >= best_scores[active, -1]) | (best_scores[active, -1] == NONE)
        active, at = active[going], at[going]
        if not len(active):
            break
        for b in np.unique(at):
            who = active[at == b]
            found_ids, weights = blocks[b]
            scores = _products(queries[who], weights)
            scores[query_ids[who][:, None] == found_ids[None, :]] = NONE
            found = np.broadcast_to(found_ids, scores.shape)
            best_ids[who], best_scores[who] = _best(
                np.concatenate([best_ids[who], found], axis=1), np.concatenate([best_scores[who], scores], axis=1), k
            )
    row, col = np.nonzero(best_scores != NONE)
    return pd.DataFrame({"query_id": query_ids[row], "vec_id": best_ids[row, col], "score": best_scores[row, col]})


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and ``weights`` (array of long). Returns
    query_id, rank from 1, vec_id and score.
    """
    usable = ["vec_id", "weights", F.size("weights").alias("dims")]
    vectors = vectors.where("weights is not null").select(usable)
    queries = queries.where("weights is not null").select(usable)
    n_rows, n_columns = vectors.count() // CELL_VECTORS + 1, queries.count() // CELL_QUERIES + 1

    def dealt(n: int) -> Column:
        """Neighbouring ids go to the same one of ``n`` places."""
        return F.pmod(F.xxhash64(F.floor(F.col("vec_id") / BLOCK)), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = vectors.withColumns({"row": dealt(n_rows), "column": every(n_columns), "is_query": F.lit(False)})
    asked = queries.withColumns({"column": dealt(n_columns), "row": every(n_rows), "is_query": F.lit(True)})

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell["is_query"].to_numpy()
        ids, weights = cell["vec_id"].to_numpy(), np.stack(cell["weights"].to_numpy())
        if not asks.any() or asks.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_cell(ids[asks], weights[asks], ids[~asks], weights[~asks], k)

    cells = placed.unionByName(asked).groupBy("row", "column", "dims")
    found = cells.applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
