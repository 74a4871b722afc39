"""Secret scans by assignment-aware lexing.

Two scans share one pass over a text. Fixed patterns find assignments to names
such as ``password``, access keys and long hexadecimal strings. The lexer then
reads lines of source code and configuration as pairs of a name and the
literals assigned to it, follows constants (``K = "..."; client.secret = K``)
and joined literals (``"ab" + "cd"``), and scores each value by how sensitive
its target name is and how random its characters look. Values over the
threshold that no pattern has covered are reported as kind ``value``.

Defined results: null and empty texts hold no secrets; a constant assigned
twice has its latest value; positions are code points, ends exclusive. Names and
joined values may have any length, and the time grows with the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("assign", "access", "hex", "value")
SPANS = ArrayType(
    StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
)

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

# A name, an assignment sign, and what follows on the line. The name may be quoted, dotted or indexed.
PAIR = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?\]?[ \t]*(?::=|=>|=(?!=)|:(?!//))[ \t]*(?=["'\w])""")
# One operand: a quoted literal, or a bare word that is a constant's name or an unquoted value.
OPERAND = re.compile(r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|([A-Za-z0-9_./+=~-]++)""")
JOIN = re.compile(r"[ \t]*\+[ \t]*")

# Parts of target names and how strongly they suggest a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9,
    "apikey": 0.9, "credential": 0.9, "credentials": 0.9, "private": 0.8, "auth": 0.7, "bearer": 0.8, "key": 0.6,
}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
THRESHOLD = 0.4
RANDOM_BITS = 64  # total entropy from which a value looks fully random
MANY = 1 << 64  # repeats of a character beyond this change no score


def name_score(name: str) -> float:
    """How strongly a variable or setting name suggests that its value is secret, 0 to 1."""
    return max((SENSITIVE.get(part.lower(), 0.0) for part in NAME_PARTS.findall(name)), default=0.0)


def total_entropy(counts: dict[str, int]) -> float:
    """Bits in a text with these counts of characters, taking each character by its frequency."""
    if len(counts) < 2:
        return 0.0
    n = sum(counts.values())
    return -sum(k * math.log2(k / n) for k in counts.values())


class Value:
    """What a name is assigned: literals and other names' values, joined.

    It keeps what scoring needs, not the text. Joining never lowers the total
    entropy, so once that reaches ``RANDOM_BITS`` the characters are forgotten.
    """

    __slots__ = ("parts", "counts", "spaced")

    def __init__(self, parts: list[tuple[int, int] | Value], text: str):
        self.parts = parts
        values = [part for part in parts if isinstance(part, Value)]
        literals = "".join(text[part[0] : part[1]] for part in parts if isinstance(part, tuple))
        self.spaced = any(v.spaced for v in values) or any(c.isspace() for c in literals)
        self.counts: dict[str, int] | None = None
        if all(v.counts is not None for v in values):
            counts = Counter(literals)
            for v in values:
                counts.update(v.counts)
            if total_entropy(counts) < RANDOM_BITS:
                self.counts = {c: min(k, MANY) for c, k in counts.items()}

    def score(self) -> float:
        """How much the value looks like a generated secret, 0 to 1."""
        if self.spaced or (self.counts is not None and sum(self.counts.values()) < MIN_ASSIGNED):
            return 0.0
        return 1.0 if self.counts is None else total_entropy(self.counts) / RANDOM_BITS


def assignments(text: str) -> list[tuple[str, Value]]:
    """Each assignment of a text as its name and value, names of constants replaced by their values."""
    constants: dict[str, Value] = {}
    found = []
    for pair in PAIR.finditer(text):
        parts, at = [], pair.end()
        while operand := OPERAND.match(text, at):
            group = operand.lastindex
            constant = constants.get(operand[3]) if group == 3 else None
            parts.append(constant or operand.span(group))
            joined = JOIN.match(text, operand.end())
            if not joined:
                break
            at = joined.end()
        if parts:
            constants[pair[1]] = parts[0] if len(parts) == 1 and isinstance(parts[0], Value) else Value(parts, text)
            found.append((pair[1], constants[pair[1]]))
    return found


def secret_literals(text: str) -> set[tuple[int, int]]:
    """Spans of the literals behind every value that is assigned to a sensitive name and looks random."""
    spans, seen = set(), set()
    todo = [v for name, v in assignments(text) if (sensitive := name_score(name)) and sensitive * v.score() >= THRESHOLD]
    while todo:
        part = todo.pop()
        if isinstance(part, tuple):
            spans.add(part)
        elif id(part) not in seen:
            seen.add(id(part))
            todo += part.parts
    return spans


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """The secrets of one text as (kind, start, end), by start, then kind in the order of ``KINDS``."""
    if not text:
        return []
    assigns = "=" in text or ":" in text
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED] if assigns else []
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if assigns:
        known = sorted((start, end) for _, start, end in spans)
        reach, at = 0, 0  # how far the known spans up to a literal's start extend
        for start, end in sorted(secret_literals(text)):
            while at < len(known) and known[at][0] <= start:
                reach = max(reach, known[at][1])
                at += 1
            if end > reach:
                spans.append(("value", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    """The secrets of each text, as ``find_spans`` orders them."""
    return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in texts], dtype=object)


@F.pandas_udf(StringType())
def redact_secrets(texts: pd.Series) -> pd.Series:
    """Each text with every secret replaced by ``[secret]``; overlapping ones become one."""

    def redact(text: str | None) -> str | None:
        kept, end = [], 0
        for _, a, b in find_spans(text):
            if a >= end:
                kept += [text[end:a], "[secret]"]
            end = max(end, b)
        return "".join([*kept, text[end:]]) if kept else text

    return pd.Series([redact(t) for t in texts], dtype=object)


def span_list(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
