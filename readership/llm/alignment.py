"""Token alignment between two tokenizers, by skipping along diagonals.

Both tokenizers cut the same bytes, so their tokens can be compared by where
they end. Places at which a token of each ends cut the text into groups; mostly
these hold one token of either side. Such stretches lie on a diagonal: the two
indexes differ by a constant shift. At a shared end the aligner probes along the
diagonal, doubling its stride for as long as the ends agree, and so jumps whole
stretches. Where they disagree it walks to the next shared end, which gives the
new shift.

The last tokens of a group end together and are linked. Of two tokens that end
at the same byte the shorter is a suffix of the longer, so a token takes part in
no more kinds of pairs as the longer one than it has bytes. All kinds together
are bounded by the bytes of both vocabularies, about half a million for common
ones; their counts over a corpus, however large, fit a table that every task can
hold.

Defined results: a text is aligned as a space followed by the text. Null and
empty texts have no tokens, nor have texts that one of the tokenizers does not
reproduce (those with the sign that stands for a space in the second one).
Rows that repeat a document id are aligned each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.llm import bpe, pieces
from readership.llm.fragments import grouped

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"
LINK_TYPE = np.dtype("<u4")
NEARBY = 4  # ends compared one by one before striding
ALIGNED_TOGETHER = 500_000  # bytes of texts, whose tokens of both kinds are held at a time
COUNTED_TOGETHER = 1_000  # texts whose links are laid out at a time


def shared_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The indexes, in each of two rising lists with equal last values, of the values they share."""
    size, i, j = len(a), 0, 0
    a, b = [*a, -1], [*b, -2]  # so that the lists differ behind their ends
    at_a, at_b, stops = [], [], []  # stretches of shared values: where they start in either list, and stop in a
    while i < size:
        while a[i] != b[j]:  # an irregular group: step to the next shared end
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        at_a.append(i)
        at_b.append(j)
        nearby = i + NEARBY
        while a[i] == b[j] and i < nearby:
            i += 1
            j += 1
        stride, growing = NEARBY if i == nearby else 0, True
        while stride:  # ever longer strides while the ends agree, then shorter ones to where they stop
            same = a[i : i + stride]
            if same == b[j : j + stride] and same:
                i, j = i + len(same), j + len(same)
            else:
                growing = False
            stride = stride * 2 if growing else stride // 2
        stops.append(i)
    lengths = np.array(stops, dtype=np.int64) - np.array(at_a, dtype=np.int64)
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(np.array(at_a, dtype=np.int64), lengths) + steps, np.repeat(np.array(at_b, dtype=np.int64), lengths) + steps


class Aligner:
    """Aligns the tokens of a byte-level BPE file (a) with those of a SentencePiece BPE model (b)."""

    def __init__(self, a_file: str, b_file: str, remembered: int = 250_000):
        self._a = bpe.ForcedBoundaryCodec(a_file, remembered, special_as_text=True)
        self._b = pieces.BacktrackingCodec(b_file, remembered)
        a_bytes = [self._a.token_bytes.get(i, b"") for i in range(max(self._a.token_bytes) + 1)]
        self._b_tokens = pa.array(self._b.token_bytes, pa.large_binary())
        self._sizes = tuple(np.array([len(t) for t in tokens]) for tokens in (a_bytes, self._b.token_bytes))
        if len(a_bytes) * len(self._b.token_bytes) > np.iinfo(LINK_TYPE).max:
            raise ValueError("the vocabularies are too large for links of 32 bits")
        ids = [str(i) for i in range(max(len(a_bytes), len(self._b.token_bytes)))]
        self._n_ids = len(ids)
        self._written = pa.array([i + sign for sign in (",", "|", ";", "") for i in ids], pa.large_binary())

    def align(self, texts: list[bytes]) -> pa.RecordBatch:
        """The alignment of each text: the columns of ``ALIGNED`` but the id."""
        whole = [b" " + t if t else t for t in texts]
        a, a_stops = self._a.encode_group(whole)
        b, b_stops = self._b.encode_group(texts)
        kept = self._reproduced(b, b_stops, whole)
        if not all(kept):
            return self.align([t if k else b"" for t, k in zip(texts, kept)])
        in_a, in_b = shared_ends(*(np.cumsum(size[ids]).tolist() for size, ids in zip(self._sizes, (a, b))))
        stops = np.searchsorted(in_a, a_stops)  # groups before each text
        pairs = a[in_a] * LINK_TYPE.type(len(self._sizes[1])) + b[in_b]
        columns = [np.diff(a_stops), np.diff(b_stops), np.diff(stops)]
        names = ["n_a", "n_b", "n_groups", "groups", "links"]
        groups = self._write_groups(a, b, in_a, in_b, a_stops, b_stops)
        links = _sliced(pa.binary(), stops * LINK_TYPE.itemsize, pa.py_buffer(pairs))
        return pa.record_batch([*(pa.array(c.astype(np.int64)) for c in columns), groups, links], names)

    def _reproduced(self, b: np.ndarray, stops: np.ndarray, texts: list[bytes]) -> list[bool]:
        """Whether the b tokens make up each text; byte-level tokens always do."""
        if not len(b):
            return [True] * len(texts)
        _, offsets, data = self._b_tokens.take(pa.array(b)).buffers()
        joined = data.to_pybytes()
        if joined == b"".join(texts):
            return [True] * len(texts)
        ends = np.frombuffer(offsets, dtype=np.int64)[stops].tolist()
        return [joined[x:y] == t for x, y, t in zip(ends, ends[1:], texts)]

    def _write_groups(self, a, b, in_a, in_b, a_stops, b_stops) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``: its ids are laid out in this order and written with their signs."""
        if not len(a):
            return pa.array([""] * (len(a_stops) - 1), pa.string())
        after_a, after_b = in_a + 1, in_b + 1
        laid = np.empty(len(a) + len(b), dtype=np.int64)
        place_a = np.arange(len(a)) + np.repeat(np.r_[0, after_b[:-1]], np.diff(np.r_[0, after_a]))
        place_b = np.arange(len(b)) + np.repeat(after_a, np.diff(np.r_[0, after_b]))
        laid[place_a], laid[place_b] = a, b
        laid[place_a[in_a]] += self._n_ids
        laid[place_b[in_b]] += 2 * self._n_ids
        text_stops = a_stops + b_stops
        laid[text_stops[1:][np.diff(text_stops) > 0] - 1] += self._n_ids
        _, offsets, data = self._written.take(pa.array(laid)).buffers()
        return _sliced(pa.string(), np.frombuffer(offsets, dtype=np.int64)[text_stops], data)


def _sliced(kind: pa.DataType, stops: np.ndarray, data: pa.Buffer) -> pa.Array:
    """An array of the parts of a buffer between neighbouring stops."""
    return pa.Array.from_buffers(kind, len(stops) - 1, [None, pa.py_buffer(stops.astype(np.int32)), data])


@lru_cache(maxsize=1)
def aligner(a_file: str, b_file: str) -> Aligner:
    """The aligner of two files, built once per Python process."""
    return Aligner(a_file, b_file)


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Aligns the tokens of every ``text`` of (doc_id, text) rows.

    Returns doc_id, the numbers of tokens (n_a, n_b) and of groups (n_groups),
    ``groups`` as in ``a1,a2|b1;a3|b2,b3`` with the ids of either side, and
    ``links``: for each group its last a id times the size of the b vocabulary
    plus its last b id, as little-endian unsigned 32-bit integers.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_file, b_file)
        for batch in batches:
            done = 0
            for texts in grouped(((t or "").encode() for t in batch["text"].to_pylist()), ALIGNED_TOGETHER):
                found = both.align(texts)
                yield found.add_column(0, "doc_id", batch["doc_id"].slice(done, len(texts)))
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each link occurs in a task's texts."""
    links, counts = np.zeros(0, dtype=LINK_TYPE), np.zeros(0, dtype=np.int64)
    for batch in _in_parts(batches):
        new, times = np.unique(_links_of(batch)[0], return_counts=True)
        links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(links)).astype(np.int64)
    yield pa.record_batch([pa.array(links.astype(np.int64)), pa.array(counts)], ["link", "n"])


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``COUNTED_TOGETHER``."""
    for batch in batches:
        for start in range(0, len(batch), COUNTED_TOGETHER):
            yield batch.slice(start, COUNTED_TOGETHER)


def _links_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of all texts one after another, and the number before each text and after the last."""
    stops = np.cumsum([0, *(len(x) for x in batch["links"].to_pylist())]) // LINK_TYPE.itemsize
    return np.frombuffer(b"".join(batch["links"].to_pylist()), dtype=LINK_TYPE), stops


def link_statistics(aligned: DataFrame, b_vocabulary: int) -> DataFrame:
    """Replaces ``links`` by what they amount to in the whole table.

    n_links is their number; count_sum adds up how often each one's pair is
    linked in all texts; n_best is the number of those whose pair is linked
    most often among all pairs of its b id, ties included. ``aligned`` is read
    twice, so it should be a stored table.
    """
    counted = aligned.select("links").mapInArrow(_count_links, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    table = counted.toPandas().sort_values("link")
    links, counts = table["link"].to_numpy().astype(LINK_TYPE), table["n"].to_numpy()
    highest = np.zeros(b_vocabulary, dtype=np.int64)
    np.maximum.at(highest, links % b_vocabulary, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((links, counts, counts == highest[links % b_vocabulary]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = shared.value
        for batch in _in_parts(batches):
            own, stops = _links_of(batch)
            place = np.searchsorted(links, own)
            sums = [np.r_[0, np.cumsum(values[place])][stops] for values in (counts, best)]
            n_links, count_sum, n_best = (pa.array(np.diff(s).astype(np.int64)) for s in (stops, *sums))
            others = batch.drop_columns(["links"])
            yield pa.record_batch([*others.columns, n_links, n_best, count_sum], [*others.schema.names, "n_links", "n_best", "count_sum"])

    schema = aligned.drop("links").schema
    for name in ("n_links", "n_best", "count_sum"):
        schema = schema.add(name, "long")
    return aligned.mapInArrow(add_up, schema)
