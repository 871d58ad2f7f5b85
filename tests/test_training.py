"""Tests for model training on Spark: both execution strategies, data leakage and cross-validation."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwright.learning import training
from foldwright.learning.binning import Binning
from foldwright.learning.boosting import RegularisedBoosting
from foldwright.learning.cases import Cases, build_fold_fits
from foldwright.learning.validation import cross_fit
from foldwright.operators.frames import create_local_table
from foldwright.session import SMALL_TABLE_BYTES, VALUES_PER_BLOCK
from foldwright.workspace import ScratchFolder, settings
from tests.support import to_pandas

RNG = np.random.default_rng(0)
X = RNG.normal(0, 2, (300, 3)).round()
Y = (X[:, 0] - X[:, 1] + RNG.normal(0, 1.5, len(X)) > 0).astype(int)
FOLD_IDS = np.arange(len(X)) % 3
FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture
def table(spark):
    rows = zip(range(len(X)), *X.T.tolist(), Y.tolist(), FOLD_IDS.tolist())
    return create_local_table(
        spark, rows, "id bigint, a double, b double, c double, y int, fold int"
    )


def make_dataset(df):
    return Cases.of(df, "id", FEATURE_NAMES, "y", col("fold"))


def get_out_of_fold_scores(df, learners):
    """Return each row's out-of-fold score for each model, ordered by id."""
    dataset = make_dataset(df)
    scores_df = cross_fit(dataset, learners, build_fold_fits(3)).scores
    pivoted_df = (
        scores_df.groupBy("case", "part")
        .pivot("model", list(learners))
        .agg(F.max(col("scores")[0]))
    )
    return to_pandas(dataset.attach(pivoted_df), "id")[list(learners)]


def test_shared_passes_write_only_margins_and_run_one_job_per_level_for_all_folds(
    spark, table, monkeypatch
):
    written_columns = []
    original_store = ScratchFolder.store

    def spy_on_store(scratch, df, **options):
        written_columns.append(df.columns)
        return original_store(scratch, df, **options)

    def count_training_jobs(rounds):
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", job_group := f"boosting for {rounds} rounds"
        )
        cross_fit(
            dataset,
            {"stumps": RegularisedBoosting(rounds=rounds, depth=1)},
            build_fold_fits(3),
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    dataset = make_dataset(table)
    monkeypatch.setattr(ScratchFolder, "store", spy_on_store)
    with settings(spark, {VALUES_PER_BLOCK: 300, SMALL_TABLE_BYTES: 0}):
        extra_jobs = count_training_jobs(21) - count_training_jobs(1)
    assert written_columns == [["number", "margins"]]
    # Writing the margins takes a few jobs. A shuffle join on them would add at least one job to each of the last nine rounds.
    assert 20 <= extra_jobs <= 26


def test_training_recovers_from_task_failure_in_every_pass(spark, table):
    def inject_task_failure(request):
        def fail_first_attempt(rows):
            if rows.block == 1 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up loss of a task")
            return request.of(rows)

        return request._replace(of=fail_first_attempt)

    class FlakyBoosting(RegularisedBoosting):
        def train(self, feature_space):
            trainer = RegularisedBoosting(**params).train(feature_space)
            response = None
            try:
                while True:
                    response = yield inject_task_failure(trainer.send(response))
            except StopIteration as stop:
                return stop.value

    params = {"rounds": 2, "depth": 2, "row_share": 0.5}
    with settings(spark, {VALUES_PER_BLOCK: 300, SMALL_TABLE_BYTES: 0}):
        scores_with_retries = get_out_of_fold_scores(table, {"model": FlakyBoosting()})
        assert scores_with_retries.equals(
            get_out_of_fold_scores(table, {"model": RegularisedBoosting(**params)})
        )


def test_high_cardinality_feature_gets_balanced_bins(spark, as_if_huge):
    dataset = Cases.of(
        spark.range(3100).selectExpr("id", "sqrt(id) AS x", "0 AS y"), "id", ["x"], "y"
    )
    (binning,) = Binning.fit(dataset, 32, [[0]])
    bin_counts = np.bincount(binning.apply(np.sqrt(np.arange(3100.0))[:, None]).ravel())
    assert len(bin_counts) == 32 and bin_counts.max() < 130
