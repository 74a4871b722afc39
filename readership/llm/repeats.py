"""Removal of passages that an earlier document has too, by a run-length index.

Every 50-byte string of a text is filed under an anchor, the least of the
hashes of the shorter strings within it. Equal strings have equal anchors, so
it is enough to compare strings anchor by anchor:

1. anchors that only one document has are set aside, with all their strings;
2. the stretches of text around the others meet at their anchor, where a
   run-length index is built over the distinct ones. It is a Burrows-Wheeler
   transform, sorted by the next 50 bytes and kept as runs, with the smallest
   document sampled where each context begins. Stretches are streamed through
   it from their ends; at every byte the match is cut back to 49 bytes and
   extended by the byte before, which gives all strings of 50 bytes and the
   first document each occurs in;
3. strings whose first document is an earlier one are marked, and each text
   loses the bytes under its marks.

Stretches come to the index in the order of their documents. Of an anchor with
more of them than fit, only the distinct ones so far are kept and the rest
stream past, so no group is held whole. A short phrase that stands in ever new
contexts has too many distinct ones for that. The strings around such an anchor
are then sorted as they are, and each is compared with its neighbour alone.

Defined results: lengths and positions are in UTF-8 bytes; a null text is empty;
texts shorter than the minimum keep everything; rows that share an id are one
another's equals, and none loses anything to the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.llm.windows import window_hashes
from readership.session import materialize

LENGTH = 50  # bytes of a string that counts as repeated
GRAM = 20  # bytes of the strings that anchors are chosen from
SPREAD = LENGTH - GRAM + 1  # strings to choose from, and the most starts in one stretch
BASE_STEP = 0x5851F42D4C957F2D  # sets the anchors of neighbouring texts apart
SCAN_BYTES = 1_000_000
INDEX_ROWS = 4_000  # stretches per index; small ones stay in the processor's cache
INDEX_DISTINCT = 16_000  # distinct stretches kept of one anchor, at about 5 KB each in an index


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All 50-byte strings of some texts, by anchor: text number, anchor, first start, and number of starts."""
    raw = np.frombuffer(b"".join(texts), dtype=np.uint8)
    n = len(raw) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 4
    least, span = window_hashes(raw, GRAM), 1
    while span * 2 <= SPREAD:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:n], least[SPREAD - span :][:n])
    ends = np.cumsum([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    within = text[:n] == text[LENGTH - 1 :]
    heads = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1]) | (within[1:] != within[:-1])])
    counts = np.diff(np.r_[heads, n])
    heads, counts = heads[within[heads]], counts[within[heads]]
    pieces = -(-counts // SPREAD)  # a long run of one anchor is cut
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    heads, counts = np.repeat(heads, pieces) + nth * SPREAD, np.minimum(np.repeat(counts, pieces) - nth * SPREAD, SPREAD)
    number = text[heads]
    return number, least[heads].view(np.int64), heads - (ends[number] - np.diff(ends, prepend=0)[number]), counts


def _joined(*keys: np.ndarray) -> np.ndarray:
    """One number for each tuple of ranks, in the tuples' order."""
    key, size = keys[0], int(keys[0].max()) + 1
    for k in keys[1:]:
        n = int(k.max()) + 1
        if size * n >= 1 << 63:
            key = _ranks(key)
            size = int(key.max()) + 1
        key, size = key * n + k, size * n
    return key


def _ranks(key: np.ndarray) -> np.ndarray:
    """The place of each number among the distinct ones."""
    return np.unique(key, return_inverse=True)[1].reshape(key.shape)


class RunLengthIndex:
    """A run-length Burrows-Wheeler transform over short texts, sorted by contexts of ``LENGTH`` bytes."""

    def __init__(self, texts: list[bytes], docs: np.ndarray):
        self.lengths = np.array([len(t) for t in texts])
        width = int(self.lengths.max()) + 1
        # Bytes count from 1; 0 ends a text and fills its row.
        self.codes = np.zeros((len(texts), width + LENGTH), dtype=np.uint16)
        inside = np.arange(width + LENGTH) < self.lengths[:, None]
        self.codes[inside] = np.frombuffer(b"".join(texts), dtype=np.uint8).astype(np.uint16) + 1

        def shifted(ranks: np.ndarray, by: int) -> np.ndarray:
            return np.pad(ranks[:, by:], ((0, 0), (0, min(by, width))))[:, :width]

        seven = _ranks(sum(self.codes[:, i : i + width].astype(np.int64) << 9 * (6 - i) for i in range(7)))
        part = _ranks(_joined(seven, shifted(seven, 7), shifted(seven, 14)))  # of 21 bytes
        middle = shifted(part, 21)
        context = _joined(part, middle, shifted(part, LENGTH - 21)).reshape(-1)
        places = np.flatnonzero(np.arange(width) <= self.lengths[:, None])  # the bytes of each text, and its end
        order = places[np.argsort(context[places])]
        self.size = len(order)
        context = context[order]
        but_last = _joined(part, middle, shifted(part, LENGTH - 22)).reshape(-1)[order]

        # Contexts, and where those that agree in all bytes but the last begin and end.
        contexts = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
        shorter = np.flatnonzero(np.r_[True, but_last[1:] != but_last[:-1]])
        sizes = np.diff(np.r_[shorter, self.size])
        self.begins, self.ends = np.repeat(shorter, sizes), np.repeat(shorter + sizes, sizes)
        first_docs = np.minimum.reduceat(np.repeat(docs, width)[order], contexts)
        self.first_docs = np.repeat(first_docs, np.diff(np.r_[contexts, self.size]))

        # The transform: the byte before each context, as runs ordered by byte, with the number of equal bytes before.
        before = np.pad(self.codes[:, : width - 1], ((0, 0), (1, 0))).reshape(-1)[order]
        heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        sizes, byte = np.diff(np.r_[heads, self.size]), before[heads].astype(np.int64)
        by_byte = np.argsort(before[heads], kind="stable")
        self.runs, self.run_sizes = (byte << 40 | heads)[by_byte], sizes[by_byte]
        counts = np.bincount(byte, sizes, 258).astype(np.int64)
        counts[0] = self.size - counts[1:].sum()
        self.starts = np.cumsum(counts) - counts  # of the contexts that begin with each byte
        earlier = np.cumsum(self.run_sizes) - self.run_sizes
        self.run_ranks = earlier - earlier[np.searchsorted(self.runs, self.runs >> 40 << 40)]

    def step(self, byte: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where the contexts before ``place`` end up when preceded by ``byte``."""
        run = np.searchsorted(self.runs, byte << 40 | place) - 1
        head = self.runs[run]
        inside = np.minimum(place - (head & (1 << 40) - 1), self.run_sizes[run]) + self.run_ranks[run]
        return self.starts[byte] + np.where((run >= 0) & (head >> 40 == byte), inside, 0)

    def extend(self, byte: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ranges of contexts end up when preceded by ``byte``; one that lies within a run keeps its length."""
        run = np.searchsorted(self.runs, byte << 40 | low, side="right") - 1
        head = self.runs[run]
        after, size = (byte << 40 | low) - head, self.run_sizes[run]
        within = (run >= 0) & (after + high - low <= size)
        start = self.starts[byte] + self.run_ranks[run] + after
        end = start + high - low
        others = np.flatnonzero(~within)
        start[others], end[others] = self.step(byte[others], low[others]), self.step(byte[others], high[others])
        return start, end

    def first_occurrences(self) -> np.ndarray:
        """For each indexed text and each start of a 50-byte string in it, the first document that has the string."""
        rows = np.arange(len(self.lengths))
        found = np.full((len(rows), max(1, int(self.lengths.max()) - LENGTH + 1)), np.iinfo(np.int64).max)
        low, high = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), self.size)
        for matched in range(int(self.lengths.max())):
            going = matched < self.lengths[rows]
            rows, low, high = rows[going], low[going], high[going]
            at = self.lengths[rows] - 1 - matched
            if matched >= LENGTH:
                low, high = self.begins[low], self.ends[low]
            byte = self.codes[rows, at]
            order = np.argsort(byte, kind="stable")  # keeps the ranges in the order of their contexts, which speeds up the search
            rows, at, low, high, byte = rows[order], at[order], low[order], high[order], byte[order].astype(np.int64)
            low, high = self.extend(byte, low, high)
            if matched >= LENGTH - 1:
                found[rows, at] = self.first_docs[low]
        return found


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct anchors of each document."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for at, texts in _text_groups(batch["text"]):
            number, anchor, _, _ = stretches(texts)
            yield pd.DataFrame({"anchor": anchor, "doc_id": ids[at + number]}).drop_duplicates()


def _text_groups(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in runs of about ``SCAN_BYTES``, each with the place of its first."""
    raw = [(t or "").encode() for t in texts]
    group = np.cumsum([len(t) for t in raw]) // SCAN_BYTES
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(raw)]
    yield from ((a, raw[a:b]) for a, b in zip(edges, edges[1:]))


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by anchor, those whose anchor more than one document has."""
    held = None  # the last row, until its successor is known
    last = None  # the anchor already known to be shared when a batch begins
    for batch in batches:
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        anchor = batch["anchor"].to_numpy()
        same = anchor[1:] == anchor[:-1]
        shared = np.r_[anchor[:1] == last, same] | np.r_[same, False]
        held = batch.iloc[-1:]
        last = anchor[-1] if shared[-1] else None
        yield batch[:-1][shared[:-1]]
    if held is not None and last is not None:
        yield held


def _cut_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of each document at its shared anchors."""
    for batch in batches:
        for at, texts in _text_groups(batch["text"]):
            wanted = batch["anchors"].iloc[at : at + len(texts)]
            owner = np.repeat(np.arange(len(texts)), [len(a) for a in wanted])
            number, anchor, starts, counts = stretches(texts)
            # An anchor wanted by another text of the group may slip through; its stretch then matches nothing.
            kept = np.isin(anchor ^ number * BASE_STEP, np.concatenate(wanted.to_list()) ^ owner * BASE_STEP)
            number, starts, ends = number[kept], starts[kept], starts[kept] + counts[kept] + LENGTH - 1
            cut = [texts[i][a:b] for i, a, b in zip(number.tolist(), starts.tolist(), ends.tolist())]
            ids = batch["doc_id"].to_numpy()[at + number]
            yield pd.DataFrame({"anchor": anchor[kept], "doc_id": ids, "start": starts, "bytes": pd.Series(cut, dtype=object)})


def mark(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The repeated spans of some stretches, and the distinct stretches with their first documents."""
    number, texts = pd.factorize(rows["bytes"])
    docs = rows["doc_id"].to_numpy()
    first = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(first, number, docs)
    earliest = RunLengthIndex(list(texts), first).first_occurrences()
    live = np.flatnonzero(rows["start"].to_numpy() >= 0)  # kept ones only stand in the index
    marked = earliest[number[live]] < docs[live, None]
    edges = np.diff(np.pad(marked, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, a), (_, b) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    start = rows["start"].to_numpy()[live[row]]
    spans = pd.DataFrame({"doc_id": docs[live[row]], "start": start + a, "end": start + b + LENGTH - 1})
    kept = rows.assign(doc_id=first[number], start=-1)[~pd.Series(number).duplicated().to_numpy()]
    return spans, kept


def _mark_repeats(batches: Iterator[pd.DataFrame], index_distinct: int = INDEX_DISTINCT) -> Iterator[pd.DataFrame]:
    """The repeated spans of stretches that come sorted by anchor, then document.

    Stretches of an anchor with too many distinct ones are handed on with their
    bytes; those that only stand for an earlier document start at -1.
    """
    waiting: list[pd.DataFrame] = []
    size = 0
    crowded = None  # the anchor whose stretches are handed on

    def handed_on(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["doc_id", "start", "bytes"]].assign(end=-1)

    for batch in batches:
        for i in range(0, len(batch), INDEX_ROWS):
            rows = batch.iloc[i : i + INDEX_ROWS]
            if crowded is not None:
                passing = rows["anchor"] == crowded
                yield handed_on(rows[passing])
                rows = rows[~passing]
            if rows.empty:
                continue
            crowded = None
            waiting.append(rows)
            size += len(rows)
            if size >= INDEX_ROWS:
                spans, kept = mark(pd.concat(waiting, ignore_index=True))
                yield spans.assign(bytes=None)
                last = rows["anchor"].iat[-1]
                waiting, size = [kept[kept["anchor"] == last]], 0  # later rows may have the last anchor too
                if len(waiting[0]) > index_distinct:
                    yield handed_on(waiting.pop())
                    crowded = last
    if size:
        yield mark(pd.concat(waiting, ignore_index=True))[0].assign(bytes=None)


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each 50-byte string of some stretches, with its own start."""
    for batch in batches:
        for i in range(0, len(batch), INDEX_ROWS):
            rows = batch.iloc[i : i + INDEX_ROWS]
            counts = rows["bytes"].map(len).to_numpy() - LENGTH + 1
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = np.repeat(rows["start"].to_numpy(), counts)
            strings = [b[k : k + LENGTH] for b, n in zip(rows["bytes"], counts.tolist()) for k in range(n)]
            ids = np.repeat(rows["doc_id"].to_numpy(), counts)
            yield pd.DataFrame({"string": pd.Series(strings, dtype=object), "doc_id": ids, "start": np.where(starts < 0, -1, starts + nth)})


def _repeated_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The spans of strings that an earlier document has, from rows sorted by string, then document."""
    string = first = None  # the last string met, and the first document that has it
    for batch in batches:
        if batch.empty:
            continue
        strings, docs, starts = (batch[c].to_numpy() for c in ("string", "doc_id", "start"))
        heads = np.flatnonzero(np.r_[True, strings[1:] != strings[:-1]])
        firsts = docs[heads]
        if strings[0] == string:
            firsts[0] = first
        string, first = strings[-1], firsts[-1]
        later = (docs > np.repeat(firsts, np.diff(np.r_[heads, len(docs)]))) & (starts >= 0)
        yield pd.DataFrame({"doc_id": docs[later], "start": starts[later], "end": starts[later] + LENGTH})


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text without its marked spans, and how much was taken."""
    for batch in batches:
        rows = []
        for doc_id, text, starts, ends in zip(batch["doc_id"], batch["text"], batch["starts"], batch["ends"]):
            raw = (text or "").encode()
            kept, end, n_spans = [], 0, 0
            if starts is not None:
                order = np.argsort(starts, kind="stable")
                for a, b in zip(np.asarray(starts)[order].tolist(), np.asarray(ends)[order].tolist()):
                    if a > end or not n_spans:
                        kept.append(raw[end:a])
                        n_spans += 1
                    end = max(end, b)
            left = b"".join([*kept, raw[end:]])
            rows.append((doc_id, left, len(raw), len(raw) - len(left), n_spans))
        yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame, index_distinct: int = INDEX_DISTINCT) -> DataFrame:
    """Each document without the bytes of any 50-byte string that an earlier document has too.

    Returns doc_id, kept (binary), n_bytes, n_removed and n_spans.
    """
    docs = docs.select("doc_id", "text")
    anchors = docs.mapInPandas(_anchors, "anchor long, doc_id long").repartition("anchor").sortWithinPartitions("anchor")
    shared = anchors.mapInPandas(_shared, "anchor long, doc_id long").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    shared = materialize(shared, "shared-anchors")
    cut = docs.join(shared, "doc_id").mapInPandas(_cut_out, "anchor long, doc_id long, start long, bytes binary")
    met = cut.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    spans = met.mapInPandas(partial(_mark_repeats, index_distinct=index_distinct), "doc_id long, start long, end long, bytes binary")
    in_index = F.col("bytes").isNull()
    marks = spans.groupBy("doc_id").agg(
        F.collect_list(F.when(in_index, F.col("start"))).alias("starts"),
        F.collect_list(F.when(in_index, F.col("end"))).alias("ends"),
        F.collect_list(F.when(~in_index, F.struct("start", "bytes"))).alias("crowded"),
    )
    marks = materialize(marks, "repeated-spans")
    crowded = marks.where(F.size("crowded") > 0).select("doc_id", F.inline("crowded"))
    marks = marks.drop("crowded")
    if not crowded.isEmpty():
        strings = crowded.mapInPandas(_strings, "string binary, doc_id long, start long")
        met = strings.repartition("string").sortWithinPartitions("string", "doc_id")
        more = met.mapInPandas(_repeated_strings, "doc_id long, start long, end long")
        more = more.groupBy("doc_id").agg(F.collect_list("start").alias("more_starts"), F.collect_list("end").alias("more_ends"))
        both = lambda a, b: F.concat(a, F.coalesce(b, F.array().cast("array<long>"))).alias(a)
        marks = marks.join(more, "doc_id", "left").select("doc_id", both("starts", "more_starts"), both("ends", "more_ends"))
        marks = materialize(marks, "repeated-spans")
    return docs.join(marks, "doc_id", "left").mapInPandas(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
