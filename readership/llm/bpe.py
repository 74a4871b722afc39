"""Byte-level BPE encoding and decoding by forced-boundary splitting.

A BPE merge can only join two bytes that stand side by side inside some token.
Where two neighbouring bytes of a text never do so in any token of the
vocabulary, every encoding has a token boundary, so the text can be cut there
and the fragments encoded on their own. Most fragments are words that come
again and again; each distinct one is encoded once and its ids are copied to
every place it stands in, which is faster than feeding whole texts to the
tokenizer, with identical ids.

Defined results: a null or empty text has no ids and decodes to the empty
string; a fragment without any certain cut, however long, is encoded whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from readership.llm.fragments import GROUP_BYTES, ID_TYPE, FragmentMemory, certain_cuts, grouped, split_ids

# Fragments remembered per task; beyond it the table starts anew. It bounds memory, not results.
REMEMBERED_FRAGMENTS = 600_000

# White space that the pre-tokenizer's \s matches: single bytes, and code points of longer characters.
ASCII_SPACE = [9, 10, 11, 12, 13, 32]
WIDE_SPACE = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ForcedBoundaryCodec:
    """Encodes and decodes texts with one byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str, remembered: int = REMEMBERED_FRAGMENTS, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        splitter = spec.get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("forced boundaries need a byte-level tokenizer without prefix space or normalizer")
        alphabet = _byte_alphabet()
        self._stand_ins = {b: c for c, b in alphabet.items()}
        self.token_bytes = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        # Besides pairs inside tokens, two kinds stay whole because the pre-tokenizer looks across them:
        # after white space, and before an apostrophe.
        self._cut_between = certain_cuts(list(self.token_bytes.values()))
        self._cut_between[ASCII_SPACE, :] = self._cut_between[:, ord("'")] = False
        self._memory = FragmentMemory(self._encode_fragments, remembered)

    def cuts(self, raw: np.ndarray) -> np.ndarray:
        """The certain boundaries inside some bytes of text, each by the byte after it."""
        cuts = np.flatnonzero(self._cut_between[raw[:-1], raw[1:]]) + 1
        before = raw[cuts - 1]
        if before.size and before.max() >= 0x80:
            cuts = cuts[~_ENDS_WIDE_SPACE[raw[cuts - 2], before]]
        return cuts

    def _encode_fragments(self, fragments: list[bytes]) -> list[bytes]:
        """The ids of each fragment. Those that are one word to the pre-tokenizer go straight to the merges."""
        texts = [f.decode() for f in fragments]
        words = [LATIN_WORD.fullmatch(t) is not None for t in texts]
        others = self._tokenizer.encode_batch_fast([t for t, w in zip(texts, words) if not w], add_special_tokens=False)
        rest, merge, stand_ins = iter(others), self._tokenizer.model.tokenize, self._stand_ins
        return [
            array("I", [t.id for t in merge(f.decode("latin-1").translate(stand_ins))] if w else next(rest).ids).tobytes()
            for f, w in zip(fragments, words)
        ]

    def encode_group(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts one after another, and the number of ids before each text and after the last."""
        return self._memory.encode(texts, self.cuts)

    def encode(self, texts: Iterable[str | None], group_bytes: int = GROUP_BYTES) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        groups = grouped(((text or "").encode() for text in texts), group_bytes)
        return [ids for group in groups for ids in split_ids(*self.encode_group(group))]

    def decode(self, ids: bytes) -> str:
        """The text of ids stored as by ``encode``; broken byte sequences become U+FFFD."""
        found = np.frombuffer(ids, dtype=ID_TYPE).tolist()
        return b"".join(map(self.token_bytes.__getitem__, found)).decode("utf-8", "replace")


# Whether a character of two or more bytes that ends in a given pair of bytes may be white space.
_ENDS_WIDE_SPACE = np.zeros((256, 256), dtype=bool)
for _space in WIDE_SPACE:
    _ENDS_WIDE_SPACE[tuple(chr(_space).encode()[-2:])] = True


@lru_cache(maxsize=2)
def codec(tokenizer_file: str, remembered: int = REMEMBERED_FRAGMENTS) -> ForcedBoundaryCodec:
    """The codec of a file, built once per Python process."""
    return ForcedBoundaryCodec(tokenizer_file, remembered)


def encoder(tokenizer_file: str, remembered: int = REMEMBERED_FRAGMENTS, group_bytes: int = GROUP_BYTES) -> Callable[[Column], Column]:
    """A column function from text to its token ids, as binary little-endian unsigned 32-bit integers.

    ``remembered`` bounds the fragments each task keeps, and ``group_bytes`` the texts it
    encodes together: less of either takes less memory and more time.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(codec(tokenizer_file, remembered).encode(texts, group_bytes), dtype=object)

    return encode


def decoder(tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function from binary token ids, as ``encoder`` makes them, to text."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([codec(tokenizer_file).decode(b or b"") for b in ids], dtype=object)

    return decode


def token_count(ids: Column) -> Column:
    """The number of ids in a binary id column."""
    return (F.length(ids) / ID_TYPE.itemsize).cast("long")
