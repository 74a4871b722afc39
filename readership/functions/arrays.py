"""Array conversions used by the bibliographic jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from readership.functions.columns import ColumnLike, as_column

REFERENCE_TYPE = "array<struct<eid:bigint>>"


def array_to_structs(c: ColumnLike, field: str = "eid", element_type: str = "bigint") -> Column:
    """``array<long>`` to ``array<struct<field>>``; order and repeats kept, null gives ``[]``.

    A null element stays a null field rather than becoming 0.
    """
    target = f"array<struct<{field}:{element_type}>>"
    structs = F.transform(as_column(c), lambda x: F.struct(x.cast(element_type).alias(field)))
    return F.coalesce(structs, F.array().cast(target))


def array_to_strings(c: ColumnLike) -> Column:
    """``array<long>`` to ``array<string>`` of decimal text; null gives ``[]``."""
    return F.coalesce(as_column(c).cast("array<string>"), F.array().cast("array<string>"))


def array_dedup(c: ColumnLike) -> Column:
    """First occurrences in order; one null is kept. A null array stays null."""
    return F.array_distinct(as_column(c))


def array_range_sum(c: ColumnLike, start: int, end: int) -> Column:
    """Sums the totals of ``offset:total`` entries with ``start <= |offset| <= end``.

    Entries without a colon, or whose parts are not integers, are skipped; a
    null array gives 0.
    """
    def entry_total(acc, x):
        offset = F.split_part(x, F.lit(":"), F.lit(1)).try_cast("long")
        total = F.split_part(x, F.lit(":"), F.lit(2)).try_cast("long")
        inside = x.contains(":") & (F.abs(offset) >= start) & (F.abs(offset) <= end)
        return acc + F.when(inside, F.coalesce(total, F.lit(0).cast("long"))).otherwise(
            F.lit(0).cast("long")
        )

    return F.coalesce(
        F.aggregate(as_column(c), F.lit(0).cast("long"), entry_total), F.lit(0).cast("long")
    )
