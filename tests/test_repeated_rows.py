"""Test row deduplication on wide tables."""

import pytest

from foldwright.operators.joins import LookupTable
from foldwright.operators.repeated_rows import deduplicate_rows
from foldwright.plans import policies as jobs
from foldwright.session import ROWS_PER_TASK, SMALL_TABLE_BYTES
from foldwright.workspace import settings
from tests.support import read_stored_table


@pytest.fixture
def compared(spark, monkeypatch):
    """Record the row count of each wide DataFrame that ``distinct`` is called on."""
    row_counts = []
    dataframe_cls = type(spark.range(0))
    original_distinct = dataframe_cls.distinct

    def distinct_spy(df):
        if len(df.columns) > 50:
            row_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(dataframe_cls, "distinct", distinct_spy)
    return row_counts


def count_rows_with_duplicate_ids(source):
    return read_stored_table(source, "policies_train").id.duplicated(keep=False).sum()


@pytest.mark.parametrize("small_table_bytes", [0, 1 << 20])
def test_removes_only_exact_duplicates_with_null_or_duplicate_keys(
    spark, small_table_bytes
):
    value_exprs = [f"nullif(id % 60 % {i + 2}, 0) AS value_{i}" for i in range(4)]
    value_exprs += [f"id % 60 DIV {i + 1} AS part_{i}" for i in range(6)]
    df = spark.range(75).selectExpr(
        "IF(id % 60 % 7 = 0, NULL, id % 60 % 55) AS key", *value_exprs
    )
    with settings(spark, {SMALL_TABLE_BYTES: small_table_bytes, ROWS_PER_TASK: 20}):
        result = deduplicate_rows(df, "key").collect()
    assert len(result) == 60 and set(result) == set(df.collect())


@pytest.mark.parametrize("count", [60, 240])
def test_partition_count_scales_with_key_count(spark, monkeypatch, count):
    partition_counts = []
    create_lookup = LookupTable.of

    def create_lookup_spy(lookup_df):
        partition_counts.append(lookup_df.rdd.getNumPartitions())
        return create_lookup(lookup_df)

    monkeypatch.setattr(LookupTable, "of", create_lookup_spy)
    df = spark.range(count).selectExpr(
        "id", *[f"id + {i} AS value_{i}" for i in range(9)]
    )
    with settings(spark, {ROWS_PER_TASK: 20}):
        assert deduplicate_rows(df, "id").count() == count
    assert partition_counts == [count // 20]


def test_duplicate_count_compares_only_policies_with_duplicate_ids(
    spark, odd_source, compared
):
    jobs.policy_duplicate_rows(spark, odd_source)
    assert compared == [count_rows_with_duplicate_ids(odd_source)]
