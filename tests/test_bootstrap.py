"""Tests for bootstrap confidence intervals of means: agreement with resampling with replacement, and coverage."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, floor, lit, var_pop

from foldwright.functions.randomness import (
    approx_poisson,
    normal,
    uniform,
    unit_poisson,
)
from foldwright.operators.bootstrap import bootstrap_mean_intervals
from foldwright.plans.passengers import passenger_mean_intervals
from foldwright.sources.tables import read_table
from tests.support import to_pandas, get_physical_plan, read_stored_table


def test_intervals_agree_with_resampling_with_replacement(spark, larger_source):
    result_df = passenger_mean_intervals(spark, larger_source)
    assert "Python" not in get_physical_plan(result_df)
    actual = to_pandas(result_df)
    groups = read_stored_table(larger_source, "passengers_train").groupby(
        ["pclass", "sex"]
    )
    assert len(actual) == 2 * len(groups)
    for row in actual.itertuples():
        values = (
            groups.get_group((row.pclass, row.sex))[row.column_name].dropna().to_numpy()
        )
        assert row.n == len(values) and row.mean == pytest.approx(
            values.mean(), rel=1e-13
        )
        means = (
            np.random.default_rng(0).choice(values, (5000, len(values))).mean(axis=1)
        )
        assert (
            0.008 < (means < row.lo).mean() < 0.05
            and 0.008 < (means > row.hi).mean() < 0.05
        )


def test_intervals_are_identical_with_repartitioning_and_large_scale_plan(
    spark, odd_source, request
):
    passengers_df = read_table(spark, odd_source, "passengers_train")
    args = (["fare", "age"], ["sex", "embarked"])
    first = to_pandas(
        bootstrap_mean_intervals(passengers_df, *args), "column_name", "sex", "embarked"
    )
    request.getfixturevalue("as_if_huge")
    second = to_pandas(
        bootstrap_mean_intervals(passengers_df.repartition(5, "name"), *args),
        "column_name",
        "sex",
        "embarked",
    )
    assert first.equals(second) and (first.lo <= first.hi).all()
    singletons = first[first.n == 1]
    assert (
        len(singletons)
        and (singletons.lo == singletons["mean"]).all()
        and (singletons.hi == singletons["mean"]).all()
    )


def test_intervals_have_95_percent_coverage(spark):
    samples = {
        "smooth": normal("values", "id"),
        "tied": floor(uniform("values", "id") * 5) - 2,
    }
    df = spark.range(200 * 80).withColumns({**samples, "value": col("id") % 200})
    intervals = to_pandas(
        bootstrap_mean_intervals(df, ["smooth", "tied"], ["value"], resamples=400)
    )
    assert (
        ((intervals.lo <= 0) & (intervals.hi >= 0))
        .groupby(intervals.column_name)
        .mean()
        .between(0.9, 0.99)
        .all()
    )


@pytest.mark.parametrize("mean", [1, 11, 10**9])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    count = (
        unit_poisson(uniform("draws", "id"))
        if mean == 1
        else approx_poisson(lit(mean), normal("draws", "id"))
    )
    sample_mean, variance = (
        spark.range(200_000).select(avg(count), var_pop(count)).first()
    )
    assert abs(sample_mean - mean) < 0.01 * mean**0.5 and variance == pytest.approx(
        mean, rel=0.025
    )
