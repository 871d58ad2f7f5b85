"""Tests that each job with a fixed result matches the equivalent SQL stored alongside its code."""

import pytest

from foldwright.catalog import get_equivalent_sql, get_jobs
from tests.support import assert_same_rows, run_sql

SQL = get_equivalent_sql()


@pytest.mark.parametrize("name", SQL)
def test_job_matches_sql_on_stored_tables(spark, sample_source, name):
    assert_same_rows(
        get_jobs()[name](spark, sample_source).toArrow(),
        run_sql(SQL[name], sample_source),
    )
