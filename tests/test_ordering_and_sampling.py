import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_if, desc, lit, spark_partition_id

from foldwright.operators import sampling
from foldwright.operators.frames import create_local_table
from foldwright.operators.ordering import (
    find_keys_at_ranks,
    running_totals,
    with_row_numbers,
)
from tests.support import to_pandas, get_physical_plan


def test_running_totals_span_range_partitions_and_keep_null_groups(spark, as_if_huge):
    df = spark.range(500).selectExpr(
        "IF(id % 10 < 7, 'hot', IF(id % 10 = 7, NULL, string(id % 3))) AS g", "id"
    )
    result = to_pandas(running_totals(df, ["g"], [desc("id")], {"x": col("id")}), "id")[
        ::-1
    ]
    by_group = result.groupby("g", dropna=False).id
    assert len(result) == 500
    assert (result.x_before == by_group.cumsum() - result.id).all()
    assert (result.x_total == by_group.transform("sum")).all()


def test_skewed_group_is_sorted_across_partitions(spark, as_if_huge):
    ranked_df = running_totals(
        spark.range(4000).withColumn("g", lit(1)), ["g"], ["id"], {"x": lit(1)}
    )
    partition_counts = (
        ranked_df.groupBy(spark_partition_id())
        .agg(count_if(col("x_before") >= 0))
        .collect()
    )
    assert max(row_count for _, row_count in partition_counts) <= 2100


def test_row_numbers_are_consecutive(spark, as_if_huge):
    numbered_df, row_count = with_row_numbers(
        spark.range(0, 3000, 3, 5), [desc("id")], "position"
    )
    assert row_count == 1000
    assert to_pandas(numbered_df, "id").position.tolist() == list(range(999, -1, -1))


@search_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3), min_size=5, max_size=40
    )
)
def test_keys_at_ranks_match_sorted_order(spark, keys):
    keys = [*keys, -(2**63), 2**63 - 1]
    ranks = [1, len(keys) // 2, len(keys) - 2]
    result = find_keys_at_ranks(
        create_local_table(spark, zip(keys), "k bigint"),
        col("k"),
        lit(0),
        lambda _: {0: [*ranks, 99]},
    )
    assert result == {0: [sorted(keys)[rank] for rank in ranks]}


@pytest.mark.parametrize(
    "rows, sizes", [(3, [1, 1, 1]), (100_003, [20_001] * 3 + [20_000] * 2)]
)
def test_folds_have_exact_sizes_without_a_shuffle(spark, rows, sizes):
    df = spark.range(rows)
    folds_df = df.withColumn("fold", sampling.assign_folds(df, "id", 5, seed="s"))
    assert to_pandas(folds_df).fold.value_counts().sort_index().tolist() == sizes
    assert "Exchange" not in get_physical_plan(folds_df)


@pytest.mark.parametrize("rows, size", [(25, 2), (35, 4), (4, 0), (0, 0)])
def test_sample_size_rounds_half_to_even(spark, rows, size):
    df = spark.range(rows)
    assert (
        df.where(sampling.sample_mask(df, "id", Fraction(1, 10), "s")).count() == size
    )


def test_stratified_sample_is_independent_of_partitioning_and_row_order(spark):
    df = spark.range(1001).selectExpr("id", "int(id % 7 = 0) AS label")
    samples = [
        to_pandas(
            input_df.where(
                sampling.sample_mask(
                    input_df, "id", Fraction(3, 10), "s", math.ceil, "label"
                )
            ),
            "id",
        )
        for input_df in (df, df.repartition(5).orderBy(desc("id")))
    ]
    assert samples[0].equals(samples[1])
    assert len(samples[0]) == 301 and abs(samples[0].label.sum() - 301 * 143 / 1001) < 1


def test_undersampling_keeps_all_rows_when_positives_are_common(spark):
    df = spark.range(100).selectExpr("id", "int(id < 40) AS label")
    assert (
        df.where(
            sampling.undersample_mask(df, "id", "label", Fraction(1, 10), "s")
        ).count()
        == 100
    )


def test_each_epoch_is_an_independent_permutation(spark, as_if_huge):
    batches = to_pandas(
        sampling.shuffled_batches(spark.range(100), "id", 3, 32, "s"), "epoch", "id"
    )
    permutations = batches.row_no.to_numpy().reshape(3, 100)
    assert (np.sort(permutations) == np.arange(100)).all()
    assert np.abs(np.corrcoef([*permutations, np.arange(100)]) - np.eye(4)).max() < 0.4
    assert (batches.batch_size == np.where(batches.batch_id == 3, 4, 32)).all()
