"""Tests for filtering rows by ID list under each join strategy, using synthetic IDs."""

import pytest

from foldwright.__main__ import main
from foldwright.operators.id_lists import BloomFilter, split_by_ids
from foldwright.session import ROWS_PER_TASK, SMALL_TABLE_BYTES
from foldwright.workspace import settings
from tests.support import get_physical_plan, read_stored_table


@pytest.mark.parametrize(
    ("small_bytes", "shuffles", "filters"),
    [(10**6, False, False), (2000, True, True), (0, True, False)],
)
def test_split_by_ids_separates_matched_and_unmatched_rows(
    spark, small_bytes, shuffles, filters
):
    key_expr = (
        "int(CASE WHEN id % 3 = 0 THEN 8 WHEN id % 50 != 1 THEN id END) AS `the.id`"
    )
    df = spark.range(1500).selectExpr("id AS kept", key_expr, "map('a', id) AS details")
    ids_df = spark.range(4000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 8 WHEN id % 99 != 1 THEN id * 2 END"
    )
    conf = {
        SMALL_TABLE_BYTES: small_bytes,
        ROWS_PER_TASK: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        split = split_by_ids(df, "the.id", ids_df)
        plan = get_physical_plan(split.kept)
        kept, dropped = (
            sorted(split_df.collect(), key=lambda row: row.kept)
            for split_df in (split.kept, split.dropped)
        )
    listed_ids = {row[0] for row in ids_df.collect()} - {None}
    rows = df.collect()
    assert kept == [row for row in rows if row[1] in listed_ids]
    assert dropped == [row for row in rows if row[1] not in listed_ids]
    assert (
        "LeftSemi" in plan
        and ("SortMergeJoin" in plan) == shuffles
        and ("_bits" in plan) == filters
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, rejected_df = BloomFilter.of(
        spark.range(20_000), "id", 20_000
    ).divide(spark.range(120_000), "id")
    assert (
        rejected_df.filter("id < 20000").count() == 0
        and 20_000 <= candidates_df.count() < 21_500
    )


def test_cli_split_with_empty_id_list_drops_all_rows(spark, odd_source, tmp_path):
    spark.range(0).write.parquet(str(tmp_path / "ids"))
    params = [
        f"table={odd_source}/orders.parquet",
        "id_column=o_orderkey",
        f"ids={tmp_path}/ids",
    ]
    main(
        [
            "split_by_id_list",
            "--output",
            str(tmp_path),
            *(f"--set={param}" for param in params),
        ]
    )
    assert (
        read_stored_table(tmp_path, "kept").empty
        and not read_stored_table(tmp_path, "result").kept.any()
    )
    assert read_stored_table(tmp_path, "dropped").equals(
        read_stored_table(odd_source, "orders")
    )
