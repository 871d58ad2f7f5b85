"""Check the learners against brute-force reference implementations on in-memory blocks."""

import math
from dataclasses import replace

import numpy as np
import pytest

from foldwright.learning import trees as tree_growing
from foldwright.learning.binning import Binning
from foldwright.learning.boosting import GradientBoosting, RegularisedBoosting
from foldwright.learning.draws import RowSampler
from foldwright.learning.learners import (
    MarginUpdateRequest,
    TrainingRows,
    FeatureSpace,
    sigmoid,
)
from foldwright.learning.training import train_locally

RNG = np.random.default_rng(0)
X = RNG.integers(0, 6, (900, 4)).astype(np.uint8)
SAMPLE_WEIGHTS = RNG.integers(1, 4, len(X)).astype(float)
Y_LINEAR = (X[:, 0] + X[:, 1] + RNG.normal(0, 1, len(X)) > 5).astype(int)
Y_CIRCULAR = (np.hypot(X[:, 0] - 2.5, X[:, 1] - 2.5) < 2.3).astype(int)
BINNING = Binning(4, [(feature, 0.0, np.arange(6.0)) for feature in range(4)])


def block(keys, x, y, weights):
    return TrainingRows(
        0,
        x[keys],
        y[keys],
        weights[keys],
        RowSampler(keys, weights[keys], np.arange(len(keys)), len(keys)),
    )


def fit(learner, y, rows=slice(None), blocks=2):
    x = X if learner.bins else X.astype(float)
    num_classes = max(2, y.max() + 1)
    block_indices = np.array_split(np.arange(len(X))[rows], blocks)
    training_blocks = [
        block(indices, x, y, SAMPLE_WEIGHTS) for indices in block_indices
    ]
    return train_locally(
        learner.train(FeatureSpace(4, num_classes, BINNING if learner.bins else None)),
        training_blocks,
    )


def holdout_accuracy(learner, y):
    x = X[600:] if learner.bins else X[600:].astype(float)
    return ((fit(learner, y, slice(600)).predict(x)[:, 0] > 0.5) == y[600:]).mean()


def brute_force_tree_leaves(
    rows,
    targets,
    weights,
    depth,
    min_leaf_weight=0.0,
    l1=0.0,
    l2=0.0,
    min_gain=-math.inf,
):
    """Return the row indices in each leaf of a tree grown by exhaustive split search."""

    def leaf_score(indices):
        return max(abs(targets[indices].sum()) - l1, 0) ** 2 / (
            weights[indices].sum() + l2
        )

    splits = [
        (rows[X[rows, f] <= t], rows[X[rows, f] > t])
        for f in range(4)
        for t in range(5)
        if depth
    ]
    splits = [
        split
        for split in splits
        if all(
            len(child) and weights[child].sum() >= min_leaf_weight for child in split
        )
    ]
    best_split = max(
        splits, key=lambda split: round(sum(map(leaf_score, split)), 8), default=None
    )
    if (
        best_split is None
        or sum(map(leaf_score, best_split)) - leaf_score(rows) <= min_gain
    ):
        return [rows]
    tree_params = (depth - 1, min_leaf_weight, l1, l2, min_gain)
    return [
        leaf
        for child in best_split
        for leaf in brute_force_tree_leaves(child, targets, weights, *tree_params)
    ]


@pytest.mark.parametrize("learner", [RegularisedBoosting(rounds=3, depth=5)])
def test_multi_pass_histograms_match_single_pass_predictions(learner, monkeypatch):
    expected = fit(learner, Y_LINEAR).predict(X)
    monkeypatch.setattr(tree_growing, "HISTOGRAM_BYTES", 2000)
    np.testing.assert_allclose(fit(learner, Y_LINEAR).predict(X), expected)


@pytest.mark.parametrize("weight", [1, 7, 10**6])
def test_row_sampler_has_expected_mean_and_variance(weight):
    keys = np.arange(40_000)
    sampler = RowSampler(keys, np.full(len(keys), weight), keys, len(keys))
    resampled = sampler.resampled((1,), 2)
    subsampled = sampler.thinned((1,), 0.8)
    assert [resampled.mean(), resampled.var()] == pytest.approx(
        [weight, weight], rel=0.03
    )
    assert [subsampled.mean(), subsampled.var()] == pytest.approx(
        [0.8 * weight, 0.16 * weight], rel=0.03
    )
    assert (
        abs(np.corrcoef(resampled)[0, 1]) < 0.02
        and (sampler.dealt((1,), 5).sum(axis=1) == weight).all()
    )


@pytest.mark.parametrize("regularised", [False, True])
def test_boosting_matches_newton_steps_on_brute_force_trees(regularised):
    weights = SAMPLE_WEIGHTS * np.where(Y_LINEAR, 1.6 if regularised else 1, 1)
    margins = np.full(len(X), math.log(weights @ Y_LINEAR / (weights @ (1 - Y_LINEAR))))
    l1, l2 = (2.0, 1.3) if regularised else (0.0, 0.0)
    for _ in range(5):
        probabilities = sigmoid(margins)
        residuals = weights * (Y_LINEAR - probabilities)
        hessians = weights * probabilities * (1 - probabilities)
        tree_params = (
            (hessians, 3, 6, l1, l2, 4) if regularised else (SAMPLE_WEIGHTS, 3, 6)
        )
        for leaf in brute_force_tree_leaves(np.arange(len(X)), residuals, *tree_params):
            residual_sum = residuals[leaf].sum()
            margins[leaf] += (
                0.3
                * np.sign(residual_sum)
                * max(abs(residual_sum) - l1, 0)
                / (hessians[leaf].sum() + l2)
            )
    penalties = {"smallest_child_weight": 6, "smallest_gain": 4, "l1": l1, "l2": l2}
    regularised_learner = RegularisedBoosting(
        5, 0.3, class_weights=(1, 1.6), **penalties
    )
    model = fit(
        (
            regularised_learner
            if regularised
            else GradientBoosting(5, 0.3, smallest_leaf=6)
        ),
        Y_LINEAR,
    )
    np.testing.assert_allclose(model.margins(X)[0], margins, atol=1e-6)


def test_boosting_warm_start_matches_uninterrupted_training():
    learner = RegularisedBoosting(rounds=8, row_share=0.7, column_share=0.5)
    resumed_model = fit(
        replace(learner, start=fit(replace(learner, rounds=3), Y_LINEAR)), Y_LINEAR
    )
    np.testing.assert_allclose(
        resumed_model.predict(X), fit(learner, Y_LINEAR).predict(X)
    )


def fit_and_count_passes(learner, y):
    """Return the fitted model and the number of training passes over the data."""
    num_passes = 0

    def count_passes(training):
        nonlocal num_passes
        response = None
        try:
            while True:
                request = training.send(response)
                num_passes += not isinstance(request, MarginUpdateRequest)
                response = yield request
        except StopIteration as stop:
            return stop.value

    training = learner.train(FeatureSpace(4, max(2, y.max() + 1), BINNING))
    return (
        train_locally(
            count_passes(training), [block(np.arange(len(X)), X, y, SAMPLE_WEIGHTS)]
        ),
        num_passes,
    )


@pytest.mark.parametrize("kind", [GradientBoosting, RegularisedBoosting])
@pytest.mark.parametrize(
    "y", [Y_CIRCULAR, Y_LINEAR + Y_CIRCULAR], ids=["two_classes", "three_classes"]
)
def test_staggered_boosting_uses_one_pass_per_round_with_comparable_loss(kind, y):
    def log_loss(model):
        probabilities = model.predict(X)
        probabilities = (
            np.hstack([1 - probabilities, probabilities])
            if probabilities.shape[1] == 1
            else probabilities
        )
        return -np.average(
            np.log(probabilities[np.arange(len(X)), y]), weights=SAMPLE_WEIGHTS
        )

    baseline_model, baseline_passes = fit_and_count_passes(
        kind(rounds=60, depth=4, row_share=0.8), y
    )
    staggered_model, staggered_passes = fit_and_count_passes(
        kind(rounds=60, depth=4, row_share=0.8, staggered=True), y
    )
    assert staggered_passes == 1 + 60 + 4 and baseline_passes > 3 * staggered_passes
    assert (
        len(staggered_model.stages) == 60
        and log_loss(staggered_model) < log_loss(baseline_model) + 0.01
    )


def test_staggered_splits_and_leaf_values_use_current_pass_margins():
    depth, l2 = 3, 1.5
    model = fit(
        RegularisedBoosting(rounds=8, depth=depth, rate=0.3, l2=l2, staggered=True),
        Y_LINEAR,
        blocks=3,
    )

    def sum_residuals_and_hessians(rounds, mask):
        probabilities = sigmoid(model.margins(X, max(0, rounds))[0])
        return (SAMPLE_WEIGHTS * (Y_LINEAR - probabilities))[mask].sum(), (
            SAMPLE_WEIGHTS * probabilities * (1 - probabilities)
        )[mask].sum()

    def split_score(rounds, mask, column, threshold):
        child_sums = [
            sum_residuals_and_hessians(rounds, mask & child)
            for child in (X[:, column] <= threshold, X[:, column] > threshold)
        ]
        return sum(
            residual**2 / (hessian + l2) if hessian >= 1 else -np.inf
            for residual, hessian in child_sums
        )

    def check_node(tree_index, tree, node, mask, level):
        if not tree.is_split[node]:
            residual, hessian = sum_residuals_and_hessians(tree_index, mask)
            assert tree.value[node] == pytest.approx(residual / (hessian + l2))
            return
        completed_rounds = tree_index + level - depth
        column = tree.column[node]
        threshold = tree.threshold[node]
        best_score = max(
            split_score(completed_rounds, mask, f, t)
            for f in range(4)
            for t in range(5)
        )
        assert split_score(completed_rounds, mask, column, threshold) == pytest.approx(
            best_score
        )
        check_node(
            tree_index,
            tree,
            tree.left[node],
            mask & (X[:, column] <= threshold),
            level + 1,
        )
        check_node(
            tree_index,
            tree,
            tree.left[node] + 1,
            mask & (X[:, column] > threshold),
            level + 1,
        )

    for tree_index, tree in enumerate(model.stages):
        assert tree.depth == depth
        check_node(tree_index, tree, 0, np.ones(len(X), bool), 0)


def test_staggered_model_variant_matches_standalone_fit():
    full_model = fit(
        GradientBoosting(rounds=20, rate=[0.05, 0.2], staggered=True), Y_CIRCULAR
    )
    standalone_model = fit(
        GradientBoosting(rounds=7, rate=0.2, staggered=True), Y_CIRCULAR, blocks=5
    )
    np.testing.assert_allclose(
        full_model.predict_variants(X, [{"rounds": 7, "rate": 0.2}]),
        standalone_model.predict(X),
    )


@pytest.mark.parametrize("rounds", [0, 1, 9])
def test_staggered_boosting_completes_with_no_splits_or_low_histogram_memory(
    rounds, monkeypatch
):
    no_split_model = fit(
        RegularisedBoosting(rounds=rounds, smallest_gain=1e9, staggered=True),
        Y_CIRCULAR,
    )
    monkeypatch.setattr(tree_growing, "HISTOGRAM_BYTES", 1)
    low_memory_model = fit(RegularisedBoosting(rounds=rounds, staggered=True), Y_LINEAR)
    assert [
        tree.depth for tree in [*no_split_model.stages, *low_memory_model.stages]
    ] == [0] * rounds + [3] * rounds
