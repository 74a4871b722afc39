"""Text clean-up and token-list tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from readership.functions.columns import ColumnLike, as_column


def remove_chars(c: ColumnLike, chars: str) -> Column:
    """Removes every occurrence of each character in ``chars`` (ISSN hyphens, name spaces)."""
    return F.translate(as_column(c), chars, "")


def str_remove(c: ColumnLike, pattern: str) -> Column:
    """Removes every match of a regular expression."""
    return F.regexp_replace(as_column(c), pattern, "")


def null_default(c: ColumnLike, value: str = "") -> Column:
    """Null to a default value, other values unchanged."""
    return F.coalesce(as_column(c), F.lit(value))


def case_recode(c: ColumnLike, mapping: Mapping[str, str], null_value: str | None = "") -> Column:
    """Maps labels to codes with exact, case-sensitive matching.

    Null gives ``null_value``; a label missing from ``mapping`` gives null.
    """
    c = as_column(c)
    expr = F.when(c.isNull(), F.lit(null_value))
    for label, code in mapping.items():
        expr = expr.when(c == label, F.lit(code))
    return expr


def holds_token(c: ColumnLike, token: str, strip: str = "") -> Column:
    """True when a comma-separated list holds ``token``.

    The list is upper-cased and split on ``,`` without trimming, so
    ``"x, prod"`` does not hold ``PROD``. Characters in ``strip`` (braces of a
    ``{A,B}`` list) are removed first. A null list gives null, which a filter
    treats as no match.
    """
    text = F.upper(as_column(c))
    if strip:
        text = F.translate(text, strip, "")
    return F.array_contains(F.split(text, ",", -1), token)
