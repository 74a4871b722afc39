"""Token ids of texts, put together from those of their distinct fragments.

Texts consist of words that come again and again. Where they can be cut
without changing any token, each distinct fragment is encoded once and its ids
are copied to every place it stands in. Fragments are grouped by hashes, and then
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from readership.llm.windows import span_hashes

ID_TYPE = np.dtype("<u4")
GROUP_BYTES = 2_000_000  # texts encoded together
LONGEST_REMEMBERED = 64  # bytes; longer fragments rarely come again


def grouped(texts: Iterable[bytes], size: int = GROUP_BYTES) -> Iterator[list[bytes]]:
    """The texts in order, in lists that close once they hold ``size`` bytes."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def certain_cuts(tokens: Sequence[bytes]) -> np.ndarray:
    """For each pair of bytes, whether it stands in no token, so that texts may be cut between them.

    Pairs within a character count as never cut.
    """
    cut = np.ones((256, 256), dtype=bool)
    for token in tokens:
        cut[list(token[:-1]), list(token[1:])] = False
    cut[:, 0x80:0xC0] = False
    return cut


def distinct_spans(joined: bytes, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Among the spans between neighbouring edges: one of each distinct kind, and the kind of every span."""
    raw, starts, sizes = np.frombuffer(joined, dtype=np.uint8), edges[:-1], np.diff(edges)
    _, first, which = np.unique(span_hashes(raw, starts, edges[1:]), return_index=True, return_inverse=True)
    like = first[which]
    if (sizes == sizes[like]).all():
        same_place = np.repeat(starts[like] - starts, sizes) + np.arange(len(raw))
        if (raw[same_place] == raw).all():
            return first, which
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(joined)]  # two kinds share a hash
    which = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).dictionary_encode().indices.to_numpy()
    return np.unique(which, return_index=True)[1], which


class FragmentMemory:
    """Encodes distinct fragments with ``encode`` and remembers the ids of up to ``remembered`` of them.

    ``encode`` takes fragments and returns the ids of each as little-endian
    unsigned 32-bit integers. Beyond ``remembered`` the memory starts anew: it
    bounds what a task holds, not results.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], remembered: int):
        self._encode, self._remembered = encode, remembered
        self._known: dict[bytes, bytes] = {}

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        found = list(map(self._known.get, fragments))
        new = [f for f, ids in zip(fragments, found) if ids is None]
        if new:
            learnt = self._encode(new)
            if len(self._known) + len(new) > self._remembered:
                self._known.clear()
            self._known.update((f, ids) for f, ids in zip(new, learnt) if len(f) <= LONGEST_REMEMBERED)
            rest = iter(learnt)
            found = [next(rest) if ids is None else ids for ids in found]
        return found

    def encode(self, texts: list[bytes], cuts: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts one after another, and the number of ids before each text and after the last.

        ``cuts`` gives the places inside some bytes where they may be cut.
        """
        joined = b"".join(texts)
        ends = np.cumsum([0, *map(len, texts)])
        if not joined:
            return np.zeros(0, dtype=ID_TYPE), np.zeros_like(ends)
        edge = np.zeros(len(joined) + 1, dtype=bool)
        edge[cuts(np.frombuffer(joined, dtype=np.uint8))] = edge[ends] = True
        edges = np.flatnonzero(edge)
        first, which = distinct_spans(joined, edges)
        found = self._look_up([joined[a:b] for a, b in zip(edges[first].tolist(), edges[first + 1].tolist())])
        lengths = np.array([len(f) for f in found]) // ID_TYPE.itemsize
        offsets = np.cumsum(lengths) - lengths
        counts = lengths[which]
        after = np.cumsum(counts)  # ids up to the end of each fragment
        places = np.repeat(offsets[which] - after + counts, counts) + np.arange(after[-1])
        return np.frombuffer(b"".join(found), dtype=ID_TYPE)[places], np.r_[0, after][np.searchsorted(edges, ends)]


def split_ids(ids: np.ndarray, stops: np.ndarray) -> list[bytes]:
    """The ids between neighbouring stops, as bytes."""
    laid = ids.tobytes()
    return [laid[a:b] for a, b in pairwise((stops * ids.itemsize).tolist())]
