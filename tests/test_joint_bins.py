"""Tests for feature bundling in histograms and for binning only the features a fit uses."""

from types import SimpleNamespace

import numpy as np
import pytest

from foldwright.learning import trees
from foldwright.learning.binning import Binning, SharedBinEncoding
from foldwright.learning.blocks import FeatureView
from foldwright.learning.boosting import RegularisedBoosting
from foldwright.learning.joint_bins import compute_joint_histograms
from foldwright.learning.learners import FeatureSpace
from foldwright.learning.training import train_locally
from tests.test_blocks import LOW, make_block

RNG = np.random.default_rng(0)
BINS = [2] * 9 + [3, 5, 7, 12, 128, 300]
X = np.column_stack([RNG.integers(0, size, 20_000) for size in BINS]).astype(float)
BINNING = Binning(
    len(BINS),
    [(feature, LOW, np.arange(float(size))) for feature, size in enumerate(BINS)],
)


@pytest.mark.parametrize("dtype", [np.complex64, np.complex128])
@pytest.mark.parametrize(
    ("nodes", "cells"), [(1, 128), (2, 128), (7, 2048), (300, 256)]
)
@pytest.mark.parametrize("features", [range(len(BINS)), [0, 3, 10, 13], [1]])
def test_joint_histograms_match_per_column_histograms(features, nodes, cells, dtype):
    x = BINNING.apply(X)
    layout = BINNING.limited_to(features).layout
    row_ids = RNG.integers(0, len(x), 5000)
    node_ids = RNG.integers(0, nodes, 5000)
    sums = trees.pack_targets_and_weights(
        RNG.integers(-5, 5, 5000), RNG.integers(1, 5, 5000), dtype
    )[0]
    expected = np.zeros((nodes, layout.width), dtype)
    np.add.at(expected, (node_ids, 0), sums)
    for column, start in zip(layout.columns, layout.starts):
        np.add.at(
            expected,
            (node_ids, start + x[row_ids, column]),
            sums * (x[row_ids, column] > 0),
        )
    actual = compute_joint_histograms(layout, x, row_ids, node_ids, sums, nodes, cells)
    assert actual.dtype == dtype and np.array_equal(actual, expected)


def test_bundling_reduces_scatter_adds_without_changing_trees(monkeypatch):
    block, view = make_block(
        X, encoding := SharedBinEncoding([BINNING])
    ), FeatureView.of(FeatureSpace(len(BINS), 2, BINNING), encoding)
    learner = RegularisedBoosting(rounds=5, row_share=0.8, staggered=True)
    add = np.add
    scatter_sizes = []

    def train_and_count_updates():
        scatter_sizes.clear()
        return train_locally(
            learner.train(view.space), [block.rows([0, 1, 2], view)]
        ), sum(scatter_sizes)

    monkeypatch.setattr(
        np,
        "add",
        SimpleNamespace(
            at=lambda *args: scatter_sizes.append(len(args[1])) or add.at(*args)
        ),
    )
    bundled_model, bundled_updates = train_and_count_updates()
    monkeypatch.setattr(trees, "joint_cells", lambda rows, nodes: 0)
    unbundled_model, unbundled_updates = train_and_count_updates()
    assert 2 * bundled_updates < unbundled_updates
    for actual, expected in zip(
        bundled_model.stages, unbundled_model.stages, strict=True
    ):
        assert np.array_equal(actual.column, expected.column) and np.array_equal(
            actual.threshold, expected.threshold
        )
        np.testing.assert_allclose(actual.value, expected.value, atol=1e-12)


def test_limited_view_bins_only_selected_features():
    block, view = make_block(
        X, encoding := SharedBinEncoding([BINNING])
    ), FeatureView.of(FeatureSpace(len(BINS), 2, BINNING), encoding)
    selected_features = RegularisedBoosting(features=[2, 14]).features_read()
    actual = view.limited_to(selected_features).matrix(block.columns, block.row)
    assert np.array_equal(
        actual, BINNING.apply(X) * np.isin(np.arange(len(BINS)), selected_features)
    )
