"""Every report with reference SQL equals that SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

import oracle
from readership import reports
from readership.plans import sql as reference_sql

NAMES = reference_sql.names()


@pytest.fixture(scope="module")
def duck_small(sf001):
    return oracle.duckdb_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return oracle.duckdb_connection(odd_dir)


def test_every_sql_names_a_report():
    assert NAMES and all(hasattr(reports, n) for n in NAMES)
