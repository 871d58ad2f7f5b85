"""Joint histograms that aggregate several columns at once, for tree nodes with many rows.

Accumulating rows into bins dominates the cost of growing a tree, and costs the same for a binary feature as for one
with a hundred bins. Columns are therefore bundled: rows are accumulated once into each bundle's small joint histogram,
which is then marginalised to get the per-column histograms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from foldwright.learning.binning import HistogramLayout

_MIN_ROWS = 2048
_ROWS_PER_CELL = 4
_FEWEST_CELLS, _MOST_CELLS = 128, 2048


def joint_cells(num_rows: int, num_nodes: int) -> int:
    """Return the maximum cells per bundle and node, or 0 if there are too few rows to benefit from bundling."""
    max_cells = min(num_rows // (max(num_nodes, 1) * _ROWS_PER_CELL), _MOST_CELLS)
    return max_cells if num_rows >= _MIN_ROWS and max_cells >= _FEWEST_CELLS else 0


def compute_joint_histograms(
    layout: HistogramLayout,
    x: np.ndarray,
    row_ids: np.ndarray,
    node_ids: np.ndarray,
    sums: np.ndarray,
    num_nodes: int,
    max_cells: int,
) -> np.ndarray:
    """Aggregate ``sums`` by node and layout position, given each entry's row in ``x`` and its node."""
    histograms = np.zeros((layout.width, num_nodes), sums.dtype)
    real_dtype = sums.real.dtype
    np.add.at(histograms[0], node_ids, sums)
    columns = layout.columns.tolist()
    starts = layout.starts.tolist()
    bin_counts = layout.bins.tolist()
    real_view = histograms.view(real_dtype)
    node_ids = node_ids.astype(
        np.min_scalar_type(max([max_cells, *bin_counts]) * num_nodes)
    )
    for widest, *others in bundle_columns(bin_counts, max_cells):
        sizes = tuple(bin_counts[member] for member in others)
        stride = bin_counts[widest] * num_nodes
        cell_offsets = x[:, columns[widest]] * node_ids.dtype.type(num_nodes)
        for member in others:
            cell_offsets += x[:, columns[member]] * node_ids.dtype.type(stride)
            stride *= bin_counts[member]
        joint = np.zeros(stride, sums.dtype)
        flat_indices = cell_offsets.take(row_ids, mode="clip")
        flat_indices += node_ids
        np.add.at(joint, flat_indices.astype(np.intp), sums)
        joint = joint.view(real_dtype).reshape(-1, bin_counts[widest], 2 * num_nodes)
        real_view[starts[widest] + 1 : starts[widest] + bin_counts[widest]] = joint.sum(
            axis=0
        )[1:]
        if others:
            marginals = _build_membership_matrix(sizes, real_dtype) @ (
                np.ones(bin_counts[widest], real_dtype) @ joint
            )
            offset = 0
            for member, size in zip(others, sizes):
                real_view[starts[member] + 1 : starts[member] + size] = marginals[
                    offset : offset + size - 1
                ]
                offset += size - 1
    return np.ascontiguousarray(histograms.T)


def bundle_columns(bin_counts: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily bundle the column with the most bins with those with the fewest; return indices into ``bin_counts``."""
    order = sorted(range(len(bin_counts)), key=bin_counts.__getitem__)
    bundles = []
    left = 0
    while left < len(order):
        members = [order.pop()]
        num_cells = bin_counts[members[0]]
        while left < len(order) and num_cells * bin_counts[order[left]] <= max_cells:
            members.append(order[left])
            num_cells = num_cells * bin_counts[order[left]]
            left = left + 1
        bundles.append(members)
    return bundles


@lru_cache(maxsize=256)
def _build_membership_matrix(sizes: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Build a 0/1 matrix mapping each column's bins, except bin 0, to joint cells. The first column varies fastest."""
    bins = np.indices(sizes[::-1]).reshape(len(sizes), -1)[::-1]
    return np.vstack(
        [
            column_bins == np.arange(1, size)[:, None]
            for column_bins, size in zip(bins, sizes)
        ]
    ).astype(dtype)
