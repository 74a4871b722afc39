"""Vector compression to one byte per part, exactly in integers.

Vectors of integers are cut into equal parts. Each part position has a codebook
of up to 256 entries, learnt by Lloyd's iterations, and a part is stored as the
number of the entry nearest to it.

Nearest entries are found by partial distances. Parts and entries are padded
with zeros to a power of two and put through an integer Walsh-Hadamard
transform, which scales every squared distance by that power and gathers most
of it in the coefficients of low sequency (few sign changes). Squared
differences are added up in this order; an entry goes as soon as its sum exceeds
the full distance of one that looked best at first. All sums are 64-bit
integers, so nothing is rounded and ties are told: they go to the lower entry.

Defined results: vectors that are null, or hold null or non-finite components,
take no part (see ``top_k.integer_weights``), nor do those whose length differs
from that of the one with the smallest id. Vectors that do not divide into equal
parts are read as if zeros followed. With fewer vectors than entries, codebooks
are shorter. Rows that repeat an id count each. Components so large that 64 bits
could not hold a distance are an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024  # parts compared with all entries at a time
FIRST_COEFFICIENTS = 4  # summed for all entries; each later step takes twice as many


def _transform(values: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, in natural order."""
    n = values.shape[1]
    half = 1
    while half < n:
        pairs = values.reshape(len(values), -1, 2, half)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(values), n)
        half *= 2
    return values


@cache
def _sequency_order(n: int) -> np.ndarray:
    """The coefficients of a transform of ``n`` values by their number of sign changes."""
    signs = _transform(np.eye(n, dtype=np.int64))
    return np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))


def coefficients(parts: np.ndarray) -> np.ndarray:
    """The transform of each row, padded to a power of two, in sequency order."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    limit = np.iinfo(np.int64).max // (4 * size * size)
    if parts.size and max(int(parts.max()), -int(parts.min())) ** 2 > limit:
        raise OverflowError("vector components are too large for exact distances in 64 bits")
    padded = np.pad(parts, ((0, 0), (0, size - parts.shape[1])))
    return _transform(padded)[:, _sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``entries``, the lowest if tied, and their squared distance."""
    known = coefficients(entries)
    found = [_nearest(coefficients(parts[i : i + BLOCK]), known) for i in range(0, len(parts), BLOCK)]
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    places, scaled = (np.concatenate(x) for x in zip(*found))
    return places, scaled // known.shape[1]


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    done, size = min(FIRST_COEFFICIENTS, parts.shape[1]), parts.shape[1]
    sums = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for c in range(done):
        sums += (parts[:, c, None] - entries[None, :, c]) ** 2
    bound = ((parts - entries[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[row, entry]
    while done < size:
        upto = min(2 * done, size)
        sums = sums + ((parts[row, done:upto] - entries[entry, done:upto]) ** 2).sum(axis=1)
        left = sums <= bound[row]
        row, entry, sums, done = row[left], entry[left], sums[left], upto
    first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])  # every row keeps the entry that set its bound
    lowest = np.minimum.reduceat(sums, first)
    best = np.flatnonzero(sums == lowest[row])
    best = best[np.r_[True, row[best][1:] != row[best][:-1]]]
    return entry[best], lowest


def _parts_of(batch: pa.RecordBatch, n_parts: int) -> np.ndarray:
    """The vectors of a batch as an array by part, row and component."""
    vectors = batch["weights"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, -1)
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % n_parts)))
    return padded.reshape(batch.num_rows, n_parts, -1).swapaxes(0, 1)


def comparable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``weights`` are as long as those of the smallest ``vec_id``."""
    vectors = vectors.where("weights is not null")
    first = vectors.orderBy("vec_id", "weights").select(F.size("weights").alias("size")).first()
    return vectors.where(F.size("weights") == (first["size"] if first else 0))


def learn_codebooks(vectors: DataFrame, n_parts: int = 4, n_entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks for (vec_id, weights) rows of one length, by part, entry and component.

    They start as the parts of the smallest ids. Each round reads all vectors,
    so ``vectors`` should be a stored table; a task returns no more than sums
    of the size of the codebooks.
    """
    start = vectors.select("vec_id", "weights").orderBy("vec_id", "weights").limit(n_entries).toArrow()
    if not start.num_rows:
        return np.zeros((n_parts, 0, 0), dtype=np.int64)
    books = _parts_of(start.combine_chunks().to_batches()[0], n_parts).copy()
    for _ in range(rounds):
        sums = vectors.select("weights").mapInArrow(_sum_parts(books), "place long, total long, n long")
        table = sums.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
        learnt = books.reshape(-1).copy()
        learnt[table["place"]] = table["total"].to_numpy() // table["n"].to_numpy()
        if (learnt == books.reshape(-1)).all():
            break
        books = learnt.reshape(books.shape)
    return books


def _sum_parts(books: np.ndarray):
    """A function from vectors to the sums of the parts nearest to each entry, by place in the codebooks."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            for part, (rows, entries) in enumerate(zip(_parts_of(batch, len(books)), books)):
                place, _ = nearest_entries(rows, entries)
                np.add.at(totals[part], place, rows)
                counts[part] += np.bincount(place, minlength=len(entries))
        each = np.repeat(counts.reshape(-1), books.shape[2])
        used = np.flatnonzero(each)
        yield pa.record_batch([pa.array(used), pa.array(totals.reshape(-1)[used]), pa.array(each[used])], ["place", "total", "n"])

    return add_up


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Replaces ``weights`` by ``code``, one byte per part, and ``error``, the squared distance to what it stands for."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest_entries(rows, entries) for rows, entries in zip(_parts_of(batch, len(books)), books)]
            code = np.stack([place for place, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            others = batch.drop_columns(["weights"])
            columns = [*others.columns, pa.array([row.tobytes() for row in code], pa.binary()), pa.array(error)]
            yield pa.record_batch(columns, [*others.schema.names, "code", "error"])

    return vectors.mapInArrow(encode, vectors.drop("weights").schema.add("code", "binary").add("error", "long"))
