"""Relational building blocks whose semantics go beyond a single Spark call.

Plain ``select``, ``where``, ``groupBy``, ``union`` and ``distinct`` are used
directly in the plans; the functions here pin down the null handling,
position-based column choice, or join shape that the jobs rely on.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readership.functions import holds_token, parse_int
from readership.functions.columns import ColumnLike, as_column

# --- projections ------------------------------------------------------------------------


def project_columns(df: DataFrame, mapping: Mapping[str, str] | None = None, drop: Iterable[str] = ()) -> DataFrame:
    """Renames ``{source: target}`` and drops names; dropping an unknown name does nothing."""
    out = df
    for source, target in (mapping or {}).items():
        out = out.withColumnRenamed(source, target)
    return out.drop(*drop)


def project_cast(df: DataFrame, schema: StructType, sources: Mapping[str, str] | None = None) -> DataFrame:
    """Selects ``schema``'s fields in order, each from a source column, cast leniently.

    ``sources`` maps a target name to its source column (default: the same
    name, matched ignoring case). Casts that fail or overflow give null
    instead of failing the job, with ANSI mode on or off.
    """
    by_upper = {c.upper(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = (sources or {}).get(field.name, field.name)
        cols.append(F.col(by_upper.get(source.upper(), source)).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def project_nested(df: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Adds ``{name: "a.b"}`` columns: a struct field, or one field across an array of structs."""
    return df.withColumns({name: F.col(path) for name, path in paths.items()})


# --- filters ----------------------------------------------------------------------------


def filter_not_in(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Deny-list on exact text; a null value is dropped too.

    Comparing text with text literals keeps ``'0301'`` and ``'abc'`` apart
    from ``301`` under any ANSI setting.
    """
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin([str(v) for v in values]))


def filter_present(df: DataFrame, column: str, allow_empty: bool = True) -> DataFrame:
    """Not null; with ``allow_empty=False`` also not empty text."""
    c = F.col(column)
    return df.where(c.isNotNull() if allow_empty else (c.isNotNull() & (c != "")))


def filter_ignore_case(df: DataFrame, column: str, value: str) -> DataFrame:
    """Equality after upper-casing, without trimming (``"journal "`` does not match)."""
    return df.where(F.upper(F.col(column)) == value.upper())


def filter_token_list(df: DataFrame, position: int, token: str, strip: str = "") -> DataFrame:
    """Rows whose comma list in column ``position`` (zero-based) holds ``token``.

    See ``readership.functions.holds_token``; ``strip`` removes list braces.
    """
    return df.where(holds_token(df.columns[position], token, strip))


def filter_array_overlap(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose array shares an element with ``values``; null arrays never match."""
    wanted = F.array(*[F.lit(v) for v in values])
    return df.where(F.coalesce(F.arrays_overlap(F.col(column), wanted), F.lit(False)))


def filter_year(df: DataFrame, column: str, year: int) -> DataFrame:
    """Rows whose text column, trimmed, is the integer ``year``; empty or non-numeric never match."""
    return df.where(parse_int(column, None) == year)


# --- joins ------------------------------------------------------------------------------

# Places that the rows of one key are spread over by ``join_lookup``, and the rows that fill one where their number is known.
SPREAD = 16
ROWS_PER_PLACE = 10_000


def join_array_key(
    left: DataFrame,
    array_col: str,
    right: DataFrame,
    key: str,
) -> DataFrame:
    """Joins each element of ``left[array_col]`` to ``right[key]``.

    The array is exploded into a column named ``key`` (null and empty arrays
    give no row), keeping every other ``left`` column; repeated elements give
    repeated rows. Elements shared by very many rows are spread by
    ``join_lookup``.
    """
    exploded = left.withColumn(key, F.explode(array_col))
    return join_lookup(exploded, right, key)


def join_self_lookup(
    df: DataFrame,
    links_col: str,
    id_col: str,
    carry: Sequence[ColumnLike],
    lookup: Mapping[str, ColumnLike],
    link_name: str = "link",
) -> DataFrame:
    """Follows each link in ``df[links_col]`` to the row of the same table with that id.

    ``carry`` are columns of the linking row; ``lookup`` maps output names to
    columns of the linked row. Only ``(id, lookup...)`` of the linked side
    is read, so the join shuffles narrow rows; null links and links to
    missing ids drop; repeated links repeat. Ids must be unique; much-linked
    ids are spread by ``join_lookup``.
    """
    links = df.select(*carry, F.explode(links_col).alias(link_name)).where(F.col(link_name).isNotNull())
    targets = df.select(
        F.col(id_col).alias(link_name), *[as_column(c).alias(n) for n, c in lookup.items()]
    )
    return join_lookup(links, targets, link_name)


def join_lookup(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner", rows: str | None = None) -> DataFrame:
    """Equi-join (inner or left) of a large table to a narrow lookup, safe for hot keys.

    One key may hold a large share of ``big`` (a much-cited document, a
    mega-journal ISSN, a hot account), and a plain shuffle join would send all
    of its rows to one task. So every key is spread over ``SPREAD`` places by
    a hash of the row, and each lookup row is repeated for each place. The
    plan is the same for all data, and the result that of a plain join.

    A lookup about as large as ``big`` costs more to repeat than to join. For
    it, ``rows`` names a column that both tables have, with the same value for
    the same key: the most rows that ``big`` can have of that key. Then only
    keys with ``ROWS_PER_PLACE`` rows or more are spread, as far as they need.
    """
    places = F.lit(SPREAD) if rows is None else F.least(F.lit(SPREAD), F.floor(F.col(rows) / ROWS_PER_PLACE) + 1).cast("int")
    place = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in big.columns)), places).cast("int")
    repeated = lookup.withColumn("_place", F.explode(F.sequence(F.lit(0), places - 1)))
    if rows is not None:
        repeated = repeated.drop(rows)
    return big.withColumn("_place", place).join(repeated, on=[key, "_place"], how=how).drop("_place")


def join_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left rows with no right row of equal keys; rows with a null key always stay."""
    return left.join(right, on=list(keys), how="left_anti")


def join_sql(spark: SparkSession, query: str, args: Mapping[str, object] | None = None, **views: DataFrame) -> DataFrame:
    """Runs SQL text over DataFrames referenced as ``{name}``; ``:name`` markers bind ``args``.

    No temporary view is registered in the session catalog.
    """
    return spark.sql(query, args=dict(args or {}), **views)


# --- aggregates, limits -----------------------------------------------------------------


def agg_collect_sorted(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """A group's values as a sorted array, so the result is repeatable."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(column)).alias(alias or column))


def agg_count(df: DataFrame, keys: Sequence[str], column: str | None = None, alias: str = "count") -> DataFrame:
    """Rows per group, or non-null values of ``column`` per group."""
    counted: Column = F.count(F.lit(1)) if column is None else F.count(column)
    return df.groupBy(*keys).agg(counted.alias(alias))


def limit_rows(df: DataFrame, n: int, order_by: Sequence[ColumnLike] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in a total order for repeatable results.

    With an order, Spark keeps a per-partition top-n and merges the heads, so
    no full sort or single-task shuffle of the input happens.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
