"""Profile missing values across multiple tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.frames import tagged_union
from foldwright.operators.profiling import missing_profile
from foldwright.sources.tables import read_table
from foldwright.workspace import run_concurrently

__all__ = ["missing_value_profile"]

_TABLES = ("passengers_train", "passengers_test", "members_train", "members_test")


def missing_value_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the type, non-missing count and missing count of every passenger and member column, ranked per table."""
    tables = run_concurrently(
        spark, *[partial(read_table, spark, source, name) for name in _TABLES]
    )
    return tagged_union("table_name", dict(zip(_TABLES, map(missing_profile, tables))))
