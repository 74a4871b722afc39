"""Lenient parsing of the text fields that report and event files deliver.

Every function here returns a native Spark ``Column``; nothing runs in Python
per row, so the expressions stay inside whole-stage code generation and behave
the same whether the session runs with ANSI mode on or off (bad text never
reaches a plain ``cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readership.functions.columns import ColumnLike, as_column

# Optional sign followed by ASCII digits only; ``\z`` anchors at the true end
# of the text, so a trailing line break does not slip through.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Date text in the exact form yyyy-MM-dd, month 01-12, day 01-31.
DAY_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z"

# Six ASCII digits: a yyyyMM month key.
MONTH_KEY_TEXT = r"^[0-9]{6}\z"

# Epoch seconds as decimal text: an integer part and an optional fraction.
EPOCH_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"


def parse_int(c: ColumnLike, default: int | None = 0, type_name: str = "int") -> Column:
    """Trimmed text with an optional sign and ASCII digits, else ``default``.

    Values outside the target type's range (``2147483648`` for ``int``),
    decimals such as ``1.5``, exponents such as ``1e3``, empty text and null
    all take the default. ``default=None`` keeps them null.
    """
    t = F.trim(as_column(c))
    parsed = F.when(t.rlike(SIGNED_DIGITS), t.try_cast(type_name))
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast(type_name))


def parse_report_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text to a date; a day past the month's end clamps to its last day.

    ``2023-02-30`` gives 2023-02-28 and ``2024-02-30`` gives 2024-02-29. Any
    other shape (``2023-2-3``, ``2023-08``, padded text, day 32) gives null.
    """
    c = as_column(c)
    first = F.make_date(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 6, 2).cast("int"), F.lit(1)
    )
    day = F.substring(c, 9, 2).cast("int")
    clamped = F.least(F.date_add(first, day - 1), F.last_day(first))
    return F.when(c.rlike(DAY_TEXT), clamped)


def month_key(c: ColumnLike) -> Column:
    """Date text to a ``yyyyMM`` integer key, or null when there is none.

    Every ``-`` is removed, the rest trimmed, and the first six characters
    kept when all six are ASCII digits: ``2023-08-01``, ``202308``, ``2023-08``
    and `` 2023-08-01 `` give 202308; ``2023/08/01``, ``2023``, empty text and
    null give null.
    """
    head = F.substring(F.trim(F.translate(as_column(c), "-", "")), 1, 6)
    return F.when(head.rlike(MONTH_KEY_TEXT), head.cast("int"))


def month_ordinal(key: ColumnLike) -> Column:
    """A ``yyyyMM`` key as a month count, ``year * 12 + month``."""
    k = as_column(key)
    return F.floor(k / 100).cast("int") * 12 + (k % 100)


def month_offset(key: ColumnLike, as_of_year: int, as_of_month: int) -> Column:
    """Months from a row's ``yyyyMM`` key to the anchor, the month after ``as_of``.

    The anchor is ``as_of_year * 12 + as_of_month + 1``, so the as-of month
    itself has offset 1 and later months have offsets of zero or below.
    """
    anchor = as_of_year * 12 + as_of_month + 1
    return F.lit(anchor) - month_ordinal(key)


def epoch_seconds(c: ColumnLike) -> Column:
    """Decimal epoch-seconds text to whole seconds, the fraction cut off.

    Unparsable text (``-``, ``abc``) and null give null.
    """
    c = as_column(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(EPOCH_TEXT), whole.try_cast("long"))


def epoch_month_start(c: ColumnLike) -> Column:
    """First day of the UTC calendar month of an epoch-seconds text.

    Uses day arithmetic rather than ``from_unixtime`` so the result does not
    depend on the session time zone.
    """
    days = F.floor(epoch_seconds(c) / F.lit(86400)).try_cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")
