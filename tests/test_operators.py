"""Test operators against known results on small and empty DataFrames."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwright.arrow import PARTIAL_SUMS_SCHEMA, add_up, to_bytes
from foldwright.operators import distributions, profiling
from foldwright.operators.encoding import (
    OutOfFoldTargetEncoding,
    OneHotEncoding,
    Smoothing,
    TargetEncoding,
)
from foldwright.operators.frames import collect_small, create_local_table
from foldwright.operators.imputation import Imputer
from foldwright.operators.joins import LookupTable, salt_hot_keys
from foldwright.operators.summaries import describe, moments
from foldwright.operators.user_functions import GroupFunction
from tests.support import to_pandas, get_physical_plan


@pytest.fixture
def numbers(spark):
    rows = [(value, 0.1, None) for value in (1.0, 2.0, 3.0, 10.0, None)]
    return create_local_table(
        spark, rows, "`a.b c` double, constant double, blank double"
    )


def test_describe_interpolates_quantiles_and_keeps_all_null_columns(numbers):
    stats = {
        row.column_name: row for row in describe(numbers, numbers.columns).collect()
    }
    assert stats["a.b c"][1:] == (
        4,
        4.0,
        pytest.approx((50 / 3) ** 0.5),
        1.0,
        1.75,
        2.5,
        4.75,
        10.0,
    )
    assert (stats["constant"].mean, stats["constant"].std) == (0.1, 0.0)
    assert stats["blank"][1:] == (0, *[None] * 7)


def test_skewness_is_bias_corrected_and_variance_is_not(numbers):
    stats = {
        row.column_name: row for row in moments(numbers, numbers.columns).collect()
    }
    assert (stats["a.b c"].variance, stats["a.b c"].skewness) == pytest.approx(
        (12.5, 1.763633)
    )
    assert (stats["constant"].variance, stats["constant"].skewness) == (0.0, None)


def test_empty_table_profiles_include_all_columns(numbers):
    empty_df = numbers.limit(0)
    columns = numbers.columns
    profiles = [
        describe(empty_df, columns),
        moments(empty_df, columns),
        profiling.missing_profile(empty_df),
        profiling.describe_categories(empty_df, columns),
        profiling.approximate_profile(empty_df, columns),
        profiling.distinct_counts(empty_df).withColumnRenamed("distinct_values", "n"),
    ]
    for profile_df in profiles:
        assert dict(profile_df.select("column_name", "n").collect()) == dict.fromkeys(
            columns, 0
        )


def test_histogram_counts_match_reported_bin_edges(spark):
    values = [step / 10 for step in range(1, 22)]
    df = create_local_table(
        spark, [(0, value) for value in values] + [(1, 5.0)], "g int, x double"
    )
    bins = to_pandas(distributions.histogram(df, "x", ["g"], bins=20), "g", "bin")
    multi_value_bins = bins[bins.g == 0]
    single_value_bins = bins[bins.g == 1]
    assert (
        multi_value_bins.n.tolist()
        == np.histogram(values, [*multi_value_bins.lo, multi_value_bins.hi.max()])[
            0
        ].tolist()
    )
    assert (
        single_value_bins.lo.min(),
        single_value_bins.hi.max(),
        single_value_bins.n.tolist().index(1),
    ) == (4.5, 5.5, 10)


def test_rates_by_bin_deduplicates_edges(spark):
    df = create_local_table(
        spark,
        [(1.0, 7.0, 1), (1.0, 7.0, 0), (3.0, 7.0, 1)],
        "x double, y double, label int",
    )
    bins_df = distributions.rates_by_bin(
        df, {"x": [1.0, 1.0, 2.0, 2.5, 3.0], "y": [7.0, 7.0]}, "label"
    )
    expected = [
        ("x", 0, 1, 2, 2, 0.5),
        ("x", 1, 2, 2.5, 0, None),
        ("x", 2, 2.5, 3, 1, 1),
    ]
    assert sorted(map(tuple, bins_df.collect())) == expected


def test_imputer_uses_smallest_mode_after_table_round_trip(spark):
    df = create_local_table(
        spark,
        [(10, -1.0), (9, -1.0), (-1, -1.0), (-1, -1.0)],
        "level int, unknown double",
    )
    imputer = Imputer.from_table(
        Imputer.fit(df, mean=["unknown"], mode=["level"], marker=-1).to_table(spark)
    )
    assert [tuple(row) for row in imputer.transform(df).collect()] == [
        (10, None),
        (9, None),
        (9, None),
        (9, None),
    ]


def test_one_hot_encoding_is_case_sensitive(spark):
    df = create_local_table(spark, zip(["a.5", "A.5", None]), "t string")
    encoder = OneHotEncoding.fit(df, ["t"], "string")
    assert encoder.names == ["t_A.5", "t_a.5__2"]
    assert [row[1:] for row in encoder.transform(df).collect()] == [
        (0, 1),
        (1, 0),
        (0, 0),
    ]


def test_target_encoding_blends_with_the_prior(spark):
    train_df = create_local_table(
        spark, [(1, 1), (1, 1), (1, 0), (2, 0)], "c int, y int"
    )
    encoder = TargetEncoding.from_table(
        TargetEncoding.fit(train_df, ["c"], "y", Smoothing()).to_table()
    )
    encoded_df = encoder.transform(
        create_local_table(spark, enumerate([1, 2, 3, None]), "id int, c int"),
        {"c": "e"},
        "id",
    )
    assert to_pandas(encoded_df, "id").e.tolist() == pytest.approx(
        [0.6468, 0.25, 0.5, 0.5], abs=1e-5
    )


def test_out_of_fold_encoding_prevents_target_leakage(spark):
    def encode(label_expr):
        df = spark.range(90).selectExpr(
            "id", "int(id % 3) AS fold", "int(id % 5) AS c", f"int({label_expr}) AS y"
        )
        encoder = OutOfFoldTargetEncoding.fit(df, ["c"], "y", "fold", 3, Smoothing())
        return np.stack(to_pandas(encoder.transform(df, {"c": "e"}, "id"), "id").e)

    unchanged = (encode("id % 4 = 0") == encode("id % 4 = 0 OR id % 3 = 0")).all(axis=0)
    assert unchanged.tolist() == [True, False, False]


def test_large_lookup_table_is_not_broadcast(spark, as_if_huge):
    df = spark.range(50).selectExpr("id", "id % 2 AS k")
    lookup_df = spark.range(2).selectExpr("id AS k", "-id AS v")
    lookup = LookupTable.of(lookup_df)
    joined_df = lookup.attach(df, ["k"], "id")
    assert not lookup.small and "SortMergeJoin" in get_physical_plan(joined_df)
    assert to_pandas(joined_df, "id").v.tolist() == [0, -1] * 25


def test_salting_spreads_hot_key_across_buckets(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    salted_df, replicated_df = salt_hot_keys(
        df, df.select("k").distinct(), ["k"], "id", 100
    )
    assert (
        salted_df.groupBy("k", "_piece").count().select(F.max("count")).first()[0] < 150
    )
    assert salted_df.join(replicated_df, ["k", "_piece"]).count() == 3000


def test_group_function_requires_pre_aggregation_for_large_groups(spark, as_if_huge):
    def mean(values: np.ndarray, counts: np.ndarray) -> float:
        return np.average(values, weights=counts)

    df = spark.range(600).selectExpr("id", "int(id < 500) AS g", "double(id) AS x")
    pre_aggregated_mean = GroupFunction(
        "m", "x", mean, "double", lambda values, n: ([mean(values, n)], [n.sum()])
    )
    assert to_pandas(
        pre_aggregated_mean.apply(df, "g", "id"), "id"
    ).m.tolist() == pytest.approx([249.5] * 500 + [549.5] * 100)
    with pytest.raises(ValueError, match="condense"):
        GroupFunction("m", "x", mean, "double").apply(df, "g", "id")


def test_tree_aggregation_merges_many_partial_sums(spark):
    partials = [
        (source_id % 2, source_id, to_bytes(np.array([1.0, source_id])))
        for source_id in range(1500)
    ]
    totals = add_up(create_local_table(spark, partials, PARTIAL_SUMS_SCHEMA))
    assert {key: total.tolist() for key, total in totals.items()} == {
        0: [750, 561_750],
        1: [750, 562_500],
    }


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 levels"):
        collect_small(spark.range(6), "levels", 5)


def test_one_hot_plan_size_is_independent_of_cardinality(spark):
    tickets_df = spark.range(20_001).selectExpr(
        "id", "concat('é,', lpad(id, 5, '0')) AS prefix"
    )
    small_encoder, large_encoder = (
        OneHotEncoding.fit(
            tickets_df.where(f"id < {cardinality}"), ["prefix"], "string"
        )
        for cardinality in (2, 20_000)
    )
    assert str(small_encoder.vector()).count("(") == str(large_encoder.vector()).count(
        "("
    )
    vectors = np.stack(
        to_pandas(
            tickets_df.where("id IN (0, 777, 20000)").select(
                "id", large_encoder.vector().alias("x")
            ),
            "id",
        ).x
    )
    assert vectors.shape == (3, 20_000) and np.argwhere(vectors).tolist() == [
        [0, 0],
        [1, 777],
    ]
