"""Tests that packed blocks decode to the correct bins for each fit's binning."""

import numpy as np
import pyarrow as pa
import pytest

from foldwright.arrow import to_lists
from foldwright.learning.binning import Binning, SharedBinEncoding
from foldwright.learning.blocks import Block, FeatureView
from foldwright.learning.learners import FeatureSpace

LOW, HIGH = -1e300, 1e300


def make_block(x, encoding):
    keys = np.arange(len(x))
    columns = {
        "label": keys % 2,
        "part": keys % 3,
        "weight": np.ones_like(keys),
        "key_hash": keys,
        "case": keys,
    }
    return Block.of(0, pa.table({"features": to_lists(x), **columns}), encoding)


@pytest.mark.parametrize("levels", [5, 200, 300])
def test_block_is_single_matrix_and_uses_bin_lookups_only_where_needed(levels):
    rng = np.random.default_rng(0)
    x = np.column_stack(
        [rng.integers(-1, upper_bound, 900) for upper_bound in (3, 4, levels + 2, 9)]
    ).astype(float)
    x[rng.random(x.shape) < 0.1] = np.nan
    shared = [
        (0, LOW, np.arange(2.0)),
        (1, LOW, np.array([LOW, 0, 1, 2])),
        (1, HIGH, np.array([0, 1, 2, HIGH])),
    ]
    binnings = [
        Binning(4, [*shared, (2, LOW, np.arange(levels) + shift)])
        for shift in (0, 0.75)
    ]
    block = make_block(x, encoding := SharedBinEncoding(binnings))
    assert isinstance(block.columns, np.ndarray)
    for binning in binnings:
        view = FeatureView.of(FeatureSpace(4, 2, binning), encoding)
        expected = binning.apply(x)
        assert sorted(view.bins_by_code) == [2, 3]
        for rows, expected_bins in (
            (block.row, expected),
            (block.row[:0], expected[:0]),
        ):
            actual = view.matrix(block.columns, rows)
            assert (
                actual.dtype == expected_bins.dtype
                and actual.flags.f_contiguous
                and np.array_equal(actual, expected_bins)
            )
        assert np.array_equal(
            view.matrix(block.columns, slice(None))[block.row], expected
        )


def test_feature_view_handles_missing_or_empty_binning():
    x = np.arange(12.0).reshape(4, 3)
    block = make_block(x, None)
    assert np.array_equal(
        FeatureView.of(FeatureSpace(3, 2, None), None).matrix(block.columns, block.row),
        x,
    )
    block = make_block(
        x, encoding := SharedBinEncoding([empty_binning := Binning(3, [])])
    )
    assert FeatureView.of(FeatureSpace(3, 2, empty_binning), encoding).matrix(
        block.columns, block.row
    ).shape == (4, 0)
