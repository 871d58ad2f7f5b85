"""Check that distributed tree training in shared passes keeps histograms on the executors and matches a local fit."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from foldwright.learning import training
from foldwright.learning.boosting import GradientBoosting, RegularisedBoosting
from foldwright.learning.cases import Cases, build_fold_fits
from foldwright.learning.validation import cross_fit, note_gains
from foldwright.session import VALUES_PER_BLOCK
from foldwright.workspace import settings
from tests.support import to_pandas


@pytest.fixture(scope="module")
def cases(spark):
    columns = (
        "double(id % 7) AS a",
        "double(id * id % 11) AS b",
        "int(id % 7 + hash(id) % 3 > 3) AS y",
    )
    return Cases.of(
        spark.range(400).selectExpr("id", *columns),
        "id",
        ["a", "b"],
        "y",
        col("id") % 2,
    )


@pytest.fixture
def collected(monkeypatch):
    """Record results collected to the driver, with the size threshold at zero so no aggregate counts as small."""
    results, original_add_up = [], training.add_up

    def add_up_spy(*args):
        totals = original_add_up(*args)
        results.extend(totals.values())
        return totals

    monkeypatch.setattr(training, "add_up", add_up_spy)
    monkeypatch.setattr(training, "_BYTES_COLLECTED", 0)
    return results


def filter_histograms(results):
    return [
        result
        for result in results
        if isinstance(result, np.ndarray) and result.ndim == 2
    ]


def assert_same_model_without_histograms(
    spark, cases, collected, learner, values_per_block=200
):
    with settings(spark, {VALUES_PER_BLOCK: values_per_block}):
        local_fit, distributed_fit = (
            cross_fit(
                cases, {"m": learner}, build_fold_fits(2), note_gains, fit_locally
            )
            for fit_locally in (True, False)
        )
    assert collected and not filter_histograms(collected)
    np.testing.assert_allclose(
        *(
            np.stack(to_pandas(fit.scores, "case").scores)
            for fit in (distributed_fit, local_fit)
        ),
        atol=1e-12
    )
    np.testing.assert_allclose(
        distributed_fit.notes["m", 0], local_fit.notes["m", 0], atol=1e-9
    )


def test_staggered_boosting_collects_no_histograms(spark, cases, collected):
    learner = GradientBoosting(rounds=3, depth=2, smallest_leaf=2, staggered=True)
    assert_same_model_without_histograms(spark, cases, collected, learner)


def test_regularised_boosting_matches_local_gains_without_collecting_histograms(
    spark, cases, collected
):
    learner = RegularisedBoosting(rounds=3, depth=2, column_share=0.5, staggered=True)
    assert_same_model_without_histograms(spark, cases, collected, learner)
