"""SentencePiece BPE encoding by backtracking, and decoding.

BPE merges the best-ranked neighbouring pair again and again. Its result can
be found without those merges: it is the one sequence of tokens in which every
two neighbours, merged afresh on their own, stay as they are. Going through a
text from the left, the encoder takes the longest token that starts there,
found for all places by one Aho-Corasick scan. If that token and the one before
it would merge differently, it tries the next shorter one; if none is left, it
steps back over the last token. A bitfield marks the positions from which no
continuation was found, so that none is tried twice and time stays linear.

Two neighbours are checked by merging again only the symbols at their seam: the
last symbol of the left token and the first of the right one grow with each
merge, and the pair is refused if both would join before either grows.

Tokens made of several spaces all have the same, lowest rank, so the order of
their merges depends on the place. They are left out of the search, and runs of
single spaces are merged at the end.

Defined results: a null or empty text has no ids but the end id, if asked for;
characters outside the vocabulary become one id per byte; names of special
tokens inside texts are plain text. Decoding joins the tokens, without the space
that encoding puts before a text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from readership.llm.fragments import ID_TYPE, FragmentMemory, certain_cuts, grouped

SPACE_SIGN = "▁"
REMEMBERED_FRAGMENTS = 400_000  # per task; bounds memory, not results
REMEMBERED_PAIRS = 300_000


class BacktrackingCodec:
    """Encodes and decodes texts with one SentencePiece BPE model file."""

    def __init__(self, model_file: str, remembered: int = REMEMBERED_FRAGMENTS):
        self._model = model = SentencePieceProcessor(model_file=model_file)
        self.end_id = model.eos_id()
        ids = range(model.vocab_size())
        names = [model.id_to_piece(i) for i in ids]
        special = [model.is_control(i) or model.is_unknown(i) for i in ids]
        self._bytes = {int(names[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        if model.normalize(" ﬁ ") != "▁▁ﬁ▁" or len(self._bytes) != 256:
            raise ValueError("backtracking needs a model that keeps texts as they are and falls back to bytes")
        self._ids = {names[i].replace(SPACE_SIGN, " "): i for i in ids if not (special[i] or model.is_byte(i))}
        self._rank = {text: -model.get_score(i) for text, i in self._ids.items()}
        self.token_bytes = [b"" if special[i] else t.replace(SPACE_SIGN, " ").encode() for i, t in enumerate(names)]
        for byte, i in self._bytes.items():
            self.token_bytes[i] = bytes([byte])
        self._check_ranks()
        self._find_tokens()
        self._unknown = re.compile("([^" + re.escape("".join(t for t in self._ids if len(t) == 1)) + "]+)")
        self._cut_between = certain_cuts([t.encode() for t in self._ids])
        self._memory = FragmentMemory(lambda new: [self._encode_fragment(f.decode()) for f in new], remembered)
        self._fits: dict[tuple[str, str], bool] = {}
        self._surfaces = self._decoded_tokens()

    def _check_ranks(self) -> None:
        """Refuses vocabularies for which the search would not be exact."""
        ranks = [r for t, r in self._rank.items() if t.strip(" ")]
        spaces = [r for t, r in self._rank.items() if not t.strip(" ")]
        if len(set(ranks)) < len(ranks) or min(spaces, default=inf) <= max(ranks) or any(" " in t.lstrip(" ") for t in self._ids):
            raise ValueError("backtracking needs tokens of distinct rank, with spaces at the start only and merged last")
        if any(c not in self._ids for c in set("".join(self._ids))):
            raise ValueError("every character of a token must be a token too")

    def _find_tokens(self) -> None:
        """Indexes the tokens that merging can reach, each with the next shorter one that begins it.

        ``_growth`` holds the symbols that a token's first and last character
        grow through as it is merged, each with the rank at which it grows on.
        """
        self._tokens, self._shorter = ahocorasick.Automaton(), {}
        self._growth: dict[str, tuple[list, list]] = {}
        for text in sorted(self._ids, key=len):
            if len(text) > 1 and not text.strip(" "):
                continue
            symbols, merges = self._merge(text)
            if len(symbols) > 1:
                continue
            first = [text[0], *(m for start, m in merges if start == 0)]
            last = [text[-1], *(m for start, m in merges if start + len(m) == len(text))]
            self._growth[text] = tuple([(a, self._rank[b]) for a, b in pairwise(s)] + [(s[-1], inf)] for s in (first, last))
            self._tokens.add_word(text, (len(text) - 1, text))
            self._shorter[text] = next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in self._shorter), None)
        self._tokens.make_automaton()
        self._joins = {text: self._rank[text] for text in self._growth}
        ranks = [[r for _, r in growth] for pair in self._growth.values() for growth in pair]
        if any(r != sorted(r) for r in ranks):
            raise ValueError("tokens must rank after those they are merged from")

    def _merge(self, text: str) -> tuple[list[str], list[tuple[int, str]]]:
        """Merges a text's characters by rank, leftmost first: the symbols left, and each merge with its start."""
        size = [1] * len(text) + [0]  # of the symbol at each start; 0 inside symbols
        before = list(range(-1, len(text)))
        waiting = [(self._rank[text[i : i + 2]], i, 2) for i in range(len(text) - 1) if text[i : i + 2] in self._rank]
        heapify(waiting)
        merges = []
        while waiting:
            _, start, length = heappop(waiting)
            middle = start + size[start]
            if not size[start] or middle + size[middle] != start + length or middle == start + length:
                continue  # one of the two has been merged since
            size[start], size[middle] = length, 0
            merges.append((start, text[start : start + length]))
            end = start + length
            before[end] = start
            for a, b in ((before[start], end), (start, end + size[end])):
                if a >= 0 and b > end - (a < start) and text[a:b] in self._rank:
                    heappush(waiting, (self._rank[text[a:b]], a, b - a))
        return [text[i : i + n] for i, n in enumerate(size) if n], merges

    def _compatible(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens stay as they are when their characters are merged afresh."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._seam_holds(self._growth[left][1], self._growth[right][0])
            if len(self._fits) >= REMEMBERED_PAIRS:
                self._fits.clear()
            self._fits[left, right] = known
        return known

    def _seam_holds(self, left: list[tuple[str, float]], right: list[tuple[str, float]]) -> bool:
        i = j = 0
        while True:
            (a, a_grows), (b, b_grows) = left[i], right[j]
            joins = self._joins.get(a + b, inf)
            if joins < a_grows and joins <= b_grows:  # of equal ranks the left one comes first
                return False
            if a_grows == b_grows == inf:
                return True
            if a_grows <= b_grows:
                i += 1
            else:
                j += 1

    def _search(self, text: str) -> list[str]:
        """The tokens of a text of known characters."""
        longest = [""] * len(text)
        for end, (reach, token) in self._tokens.iter(text):
            longest[end - reach] = token  # longer ones end later
        failed = 0  # bit i: no continuation from position i
        found, at, token, size = [], 0, longest[0], len(text)
        while at < size:
            while token and (failed and failed >> (at + len(token)) & 1 or found and not self._compatible(found[-1], token)):
                token = self._shorter[token]
            if token:
                found.append(token)
                at += len(token)
                token = longest[at] if at < size else ""
            else:
                failed |= 1 << at
                token = found.pop()
                at -= len(token)
        return found

    def _encode_fragment(self, text: str) -> bytes:
        if text in self._growth:
            return array("I", [self._ids[text]]).tobytes()
        ids = array("I")
        for i, part in enumerate(self._unknown.split(text)):
            if i % 2:
                ids.extend(self._bytes[b] for b in part.encode())
            elif part:
                tokens = self._search(part)
                if tokens[0] == " " and len(tokens) > 1 and tokens[1] == " ":
                    spaces = next((i for i, t in enumerate(tokens) if t != " "), len(tokens))
                    tokens[:spaces] = self._merge(" " * spaces)[0]
                ids.extend(map(self._ids.__getitem__, tokens))
        return ids.tobytes()

    def encode_group(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts one after another, and the number of ids before each text and after the last."""
        plain = [b" " + t.replace(SPACE_SIGN.encode(), b" ") if t else t for t in texts]
        return self._memory.encode(plain, lambda raw: np.flatnonzero(self._cut_between[raw[:-1], raw[1:]]) + 1)

    def _decoded_tokens(self) -> pa.Array:
        """The bytes each token decodes to; in a second half, those of a text's first token."""
        plain = [t if t or i != self._model.unk_id() else " ⁇ ".encode() for i, t in enumerate(self.token_bytes)]
        return pa.array(plain + [t.removeprefix(b" ") if t not in (b"", " ⁇ ".encode()) else t for t in plain], pa.large_binary())

    def decode_group(self, ids: np.ndarray, stops: np.ndarray) -> list[str]:
        """The texts of ids laid out as by ``encode_group``."""
        places = ids.astype(np.int64)
        places[stops[:-1][np.diff(stops) > 0]] += len(self.token_bytes)
        laid = self._surfaces.take(pa.array(places))
        _, offsets, data = laid.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[stops].tolist() if len(ids) else [0] * len(stops)
        joined = (data or pa.py_buffer(b"")).to_pybytes()
        try:
            return [joined[a:b].decode() for a, b in pairwise(ends)]
        except UnicodeDecodeError:  # ids that no text encodes to
            return [self._model.decode(ids[a:b].tolist()) for a, b in pairwise(stops.tolist())]


@lru_cache(maxsize=1)
def codec(model_file: str, remembered: int = REMEMBERED_FRAGMENTS) -> BacktrackingCodec:
    """The codec of a file, built once per Python process."""
    return BacktrackingCodec(model_file, remembered)


def vocabulary_size(model_file: str) -> int:
    """The number of ids of a model file."""
    return SentencePieceProcessor(model_file=model_file).vocab_size()


def encoder(model_file: str, end: bool = False) -> Callable[[Column], Column]:
    """A column function from text to its array of token ids, with the model's end id last if ``end``."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        bpe, values, sizes = codec(model_file), [np.zeros(0, dtype=ID_TYPE)], [np.zeros(1, dtype=np.int64)]
        for group in grouped([(t or "").encode() for t in texts.to_pylist()]):
            ids, stops = bpe.encode_group(group)
            values.append(np.insert(ids, stops[1:], bpe.end_id) if end else ids)
            sizes.append(np.diff(stops) + end)
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).view(np.int32)))

    return encode


def decoder(model_file: str) -> Callable[[Column], Column]:
    """A column function from arrays of token ids to text; a null array gives the empty text."""

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int64)
        return pa.array(codec(model_file).decode_group(ids.flatten().to_numpy(zero_copy_only=False), offsets), pa.string())

    return decode
