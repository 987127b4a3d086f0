"""Each job with a SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

import pytest

from apuracao import jobs
from apuracao.plans.oracles import oracle_queries
from helpers import duckdb_rows, rows_of

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_sf001(spark, sf001, name):
    cols, expected = duckdb_rows(sf001, ORACLES[name])
    df = getattr(jobs, name)(spark, sf001)
    assert df.columns == cols
    assert rows_of(df) == expected


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_sql_odd_rows(spark, odd, name):
    cols, expected = duckdb_rows(odd, ORACLES[name])
    df = getattr(jobs, name)(spark, odd)
    assert rows_of(df, cols) == expected
