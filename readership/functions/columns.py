"""Small helpers shared by the column functions."""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Union[Column, str]


def as_column(c: ColumnLike) -> Column:
    """A column name or a ``Column`` as a ``Column``."""
    return F.col(c) if isinstance(c, str) else c
