"""Tests that compare reports with their DuckDB SQL equivalents, where available, on the sample dataset."""

from pathlib import Path

import duckdb
import pytest

from foldwright.llm import jobs
from tests.support import assert_same_rows

SQL = {
    path.stem: path.read_text()
    for path in sorted((Path(jobs.__file__).parent / "sql").glob("*.sql"))
}


@pytest.mark.parametrize("name", SQL)
def test_report_matches_sql(spark, sample_source, few_tasks, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{sample_source}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(SQL[name]).to_arrow_table()
    assert_same_rows(getattr(jobs, name)(spark, sample_source).toArrow(), expected)
