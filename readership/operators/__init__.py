"""Relational operators: projections, filters, joins, aggregates and limits."""

from readership.operators.relational import (
    agg_collect_sorted,
    agg_count,
    filter_array_overlap,
    filter_ignore_case,
    filter_not_in,
    filter_present,
    filter_token_list,
    filter_year,
    join_anti,
    join_array_key,
    join_lookup,
    join_self_lookup,
    join_sql,
    limit_rows,
    project_cast,
    project_columns,
    project_nested,
)

__all__ = [
    "agg_collect_sorted",
    "agg_count",
    "filter_array_overlap",
    "filter_ignore_case",
    "filter_not_in",
    "filter_present",
    "filter_token_list",
    "filter_year",
    "join_anti",
    "join_array_key",
    "join_lookup",
    "join_self_lookup",
    "join_sql",
    "limit_rows",
    "project_cast",
    "project_columns",
    "project_nested",
]
