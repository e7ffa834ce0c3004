"""Each query that has a SQL statement returns exactly what DuckDB computes from it."""

import os

import pytest

from brandlens.plans import batch
from brandlens.plans.oracle import oracle_queries
from tests.helpers import diff, duckdb_rows, rows_of_spark

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    cols, expected = duckdb_rows(tables, SQL[name])
    got = rows_of_spark(getattr(batch, name)(spark, tables), cols)
    assert got == expected, diff(got, expected)
