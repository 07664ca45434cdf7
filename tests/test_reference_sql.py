"""Every report with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from jobs import job
from support import assert_same_rows, duckdb_result, spark_result
from tokenledger.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    expected = duckdb_result(SQL[name], sf001)
    actual = spark_result(job(name)(spark, sf001))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The copy with extra NULLs, repeated rows and repeated keys."""
    expected = duckdb_result(SQL[name], odd)
    actual = spark_result(job(name)(spark, odd))
    assert_same_rows(actual, expected)
