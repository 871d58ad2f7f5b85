"""Decision trees grown level by level from histograms aggregated across blocks (Panda et al., 2009).

Forests and boosting share one routine. Every row has a target and a weight, and a leaf predicts the ratio of their
sums: label counts over row counts give class probabilities, and gradients over Hessians give Newton steps. The two
are packed into the real and imaginary parts of a complex number, which halves the number of scatter-adds.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

from foldwright.learning.binning import Binning, HistogramLayout
from foldwright.learning.draws import mix_hash, seeded_keys, uniform
from foldwright.learning.joint_bins import joint_cells, compute_joint_histograms
from foldwright.learning.learners import TrainingRows, FeatureSpace, SumRequest

# Maximum histogram size per request; a wider level is split across several requests.
HISTOGRAM_BYTES = 32 << 20
_TIE_TOLERANCE = 0.5e-12
_SMALL_NODE_COUNT = 64
_ADDITIONS_PER_CHUNK = 2048
# The SplitMix64 increment, used to derive multiple random draws from one key.
_KEY_INCREMENT = np.uint64(0x9E3779B97F4A7C15)

TargetsFn = Callable[[TrainingRows], np.ndarray]


def pack_targets_and_weights(
    targets: np.ndarray, weights: np.ndarray, dtype: type = np.complex128
) -> np.ndarray:
    """Pack targets and weights into a complex array indexed by tree and row, as :func:`grow_trees` expects."""
    packed = np.empty(np.atleast_2d(targets).shape, dtype=dtype)
    packed.real, packed.imag = targets, weights
    return packed


def _get_weight_tolerance(whole: float) -> float:
    """Return the threshold below which a weight counts as zero, given the total weight ``whole``.

    This absorbs rounding error in sums derived by subtraction, and is always far less than one row's weight.
    """
    return min(whole * 1e-10, 0.01)


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for splitting nodes. The minimum leaf and split sizes are measured in weight.

    ``criterion`` is 'gini' or 'entropy' when the targets count a 0/1 label, and 'squares' when they are
    gradients. The ``l1`` and ``l2`` penalties regularize the leaf values as in Chen and Guestrin (2016).
    """

    criterion: str = "gini"
    depth: int | None = None
    smallest_leaf: float = 0.0
    smallest_split: float = 0.0
    features_per_split: int | None = None
    random_cuts: bool = False
    smallest_gain: float = -np.inf
    l1: float = 0.0
    l2: float = 0.0

    def value(self, sums: np.ndarray) -> np.ndarray:
        return self._shrunk(sums.real) / np.maximum(sums.imag + self.l2, 1e-12)

    def merit(self, sums: np.ndarray) -> np.ndarray:
        """Score each node. A split's gain is the sum of its children's scores minus the parent's score."""
        if self.criterion == "entropy":
            prob = np.clip(sums.real / sums.imag, 1e-15, 1 - 1e-15)
            return sums.imag * (prob * np.log(prob) + (1 - prob) * np.log1p(-prob))
        return np.square(self._shrunk(sums.real)) / (sums.imag + self.l2)

    def may_split(self, sums: np.ndarray, whole: float) -> np.ndarray:
        has_min_weight = sums.imag >= max(self.smallest_split, 2 * self.smallest_leaf)
        if self.criterion == "squares":
            return has_min_weight
        return has_min_weight & (
            np.minimum(sums.real, sums.imag - sums.real) > _get_weight_tolerance(whole)
        )

    def _shrunk(self, target_sum: np.ndarray) -> np.ndarray:
        return (
            target_sum - np.clip(target_sum, -self.l1, self.l1)
            if self.l1
            else target_sum
        )


@dataclass(frozen=True)
class Trees:
    """Trees stored in shared node arrays. The first ``count`` nodes are the roots.

    A row goes to node ``left`` if its bin in ``column`` is at most ``threshold``, and to ``left + 1`` otherwise.
    A leaf points to itself. ``size`` is a node's weight, and ``gains`` holds the total split gain per column.
    """

    count: int
    depth: int
    left: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    size: np.ndarray
    gains: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        return self.left != np.arange(len(self.left))

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row. With few splits, comparing whole columns is fastest."""
        if len(self.left) <= _SMALL_NODE_COUNT:
            node = np.arange(self.count, dtype=np.uint8)[:, None].repeat(len(x), axis=1)
            for split in self.is_split.nonzero()[0].tolist():
                goes_right = (
                    x[:, self.column[split]] > int(self.threshold[split])
                ).view(np.uint8)
                node += (node == split).view(np.uint8) * (
                    goes_right + int(self.left[split] - split)
                )
            return node
        left = self.left.astype(np.intp)
        column_offsets = self.column.astype(np.intp) * len(x)
        flat_bins = x.ravel("F")
        node = np.arange(self.count).repeat(len(x))
        row = np.tile(np.arange(len(x)), self.count)
        active = slice(None)
        for level in range(self.depth):
            if level and level % 8 == 0:
                active = np.flatnonzero(left[node] != node)
            current = node[active]
            node[active] = left[current] + (
                flat_bins[column_offsets[current] + row[active]]
                > self.threshold[current]
            )
        return node.reshape(self.count, len(x))

    def leaves_of(self, rows: TrainingRows) -> np.ndarray:
        """Return the leaf indices of a block's rows, cached for reuse by requests issued after the tree is grown."""
        return rows.cached("leaves", lambda: self.leaves(rows.x), self.left)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves(x))

    def subtree_sums(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Return the total of ``leaf_sums`` over the leaves of each node's subtree."""
        sums, (internal_nodes,) = leaf_sums.copy(), self.is_split.nonzero()
        for _ in range(self.depth):
            sums[internal_nodes] = (
                sums[self.left[internal_nodes]] + sums[self.left[internal_nodes] + 1]
            )
        return sums

    def pruned_values(self, min_split_weight: float) -> np.ndarray:
        """Return node values that predict as if no node weighing less than ``min_split_weight`` had been split."""
        values = self.value.copy()
        pruned_nodes = np.flatnonzero(self.is_split & (self.size < min_split_weight))
        for _ in range(min(self.depth, int(min_split_weight))):
            values[self.left[pruned_nodes]] = values[self.left[pruned_nodes] + 1] = (
                values[pruned_nodes]
            )
        return values


def sum_feature_gains(ensemble: Sequence[Trees], binning: Binning) -> np.ndarray:
    """Return the total split gain per feature."""
    gains = sum((trees.gains for trees in ensemble), np.zeros(len(binning.values)))
    return np.bincount(binning.feature_of_column, gains, binning.features)


class _Level(NamedTuple):
    """One tree level: each node's split and the index of its left child in the next level (-1 for a leaf)."""

    left: np.ndarray
    column: np.ndarray
    threshold: np.ndarray


class _Splits(NamedTuple):
    """Splits for a set of nodes: each ``parent`` with its cut and sums, plus the total ``gains`` per column."""

    parent: np.ndarray
    cut: np.ndarray
    both: np.ndarray
    right: np.ndarray
    gains: np.ndarray

    @classmethod
    def joined(cls, split_batches: Sequence[_Splits]) -> _Splits:
        *node_fields, gains = zip(*split_batches)
        return cls(*map(np.concatenate, node_fields), sum(gains))


def grow_trees(
    binning: Binning,
    rules: TreeParams,
    targets: TargetsFn,
    seed: tuple,
    first: int = 0,
    drifting: bool = False,
    remote: bool = False,
) -> Generator[SumRequest, np.ndarray, Trees]:
    """Grow several trees at once, with one request per level, or more if the level's histograms are too large.

    ``targets`` returns a block's values from :func:`pack_targets_and_weights`. Trees are numbered from ``first``;
    either that or ``seed`` must differ between calls within one fit. A node's random draws are keyed by its tree's
    number and its path from the root, so a tree does not depend on the others in its batch.

    Set ``drifting`` if the targets change between levels. Set ``remote`` to choose splits where the histograms are
    aggregated and return only the splits. Either option disables reuse of sums across levels.
    """
    levels, gains = [], np.zeros(len(binning.values))
    node_bytes = np.dtype(complex).itemsize * binning.layout.width
    nodes_per_request = max(1, HISTOGRAM_BYTES // node_bytes)

    def build_request(
        nodes: np.ndarray, finalize: Callable | None = None
    ) -> SumRequest:
        cache_key = (seed, first, len(levels) if drifting else 0)
        histogram_fn = partial(
            _compute_histograms,
            binning.layout,
            targets,
            cache_key,
            tuple(levels),
            nodes,
        )
        return SumRequest(histogram_fn, finalize, max(1, len(nodes)) * node_bytes)

    def request_sums(
        nodes: np.ndarray,
    ) -> Generator[SumRequest, np.ndarray, np.ndarray]:
        return _compute_sums_above_cuts((yield build_request(nodes)), binning)

    def request_splits(
        nodes: np.ndarray,
    ) -> Generator[SumRequest, np.ndarray | _Splits, _Splits]:
        if remote:
            splits = yield build_request(
                nodes, partial(_find_node_splits, rules, max_root_weight, keys[nodes])
            )
        else:
            splits = _find_splits(
                (yield from request_sums(nodes)),
                binning,
                rules,
                max_root_weight,
                keys[nodes],
            )
        return splits._replace(parent=nodes[splits.parent])

    if remote:
        sums, (root_sums, splits) = None, (
            yield build_request(
                np.empty(0, np.intp), partial(_find_root_splits, rules, seed, first)
            )
        )
    else:
        sums = yield from request_sums(np.empty(0, np.intp))
        root_sums = sums[:, 0].astype(complex)
    level_sums, max_root_weight, keys = (
        [root_sums],
        float(root_sums.imag.max()),
        seeded_keys(seed, len(root_sums), first),
    )
    (frontier,) = rules.may_split(root_sums, max_root_weight).nonzero()
    sums = None if remote else sums[frontier]
    while len(frontier):
        if sums is not None:
            splits = _find_splits(sums, binning, rules, max_root_weight, keys[frontier])
            split_indices, splits = splits.parent, splits._replace(
                parent=frontier[splits.parent]
            )
        elif levels:
            split_batches = []
            for nodes in np.split(
                frontier, range(nodes_per_request, len(frontier), nodes_per_request)
            ):
                split_batches.append((yield from request_splits(nodes)))
            splits = _Splits.joined(split_batches)
        parent, cut, parent_sums, right_sums, level_gains = splits
        left = np.arange(0, 2 * len(parent), 2)
        child_sums = np.empty(2 * len(parent), dtype=complex)
        child_sums[0::2], child_sums[1::2] = parent_sums - right_sums, right_sums
        level = _Level(*np.full((3, len(level_sums[-1])), -1, np.int32))
        level.left[parent] = left
        level.column[parent], level.threshold[parent] = (
            binning.column_of_cut[cut],
            binning.bin_of_cut[cut],
        )
        gains += level_gains
        levels.append(level)
        level_sums.append(child_sums)
        keys = mix_hash(keys[parent, None] + np.array([1, 2], np.uint64)).ravel()

        can_split = rules.may_split(child_sums, max_root_weight)
        (active_pairs,) = (can_split[0::2] | can_split[1::2]).nonzero()
        if len(levels) == rules.depth or not len(active_pairs):
            break
        smaller_child = (left + (child_sums.imag[1::2] < child_sums.imag[0::2]))[
            active_pairs
        ]
        can_split_smaller = can_split[smaller_child]
        can_split_larger = can_split[smaller_child ^ 1]
        frontier = np.concatenate(
            [smaller_child[can_split_smaller], smaller_child[can_split_larger] ^ 1]
        )
        if drifting or remote or len(frontier) > nodes_per_request:
            sums = None
        elif sums is None:
            sums = yield from request_sums(frontier)
        else:
            # Histogram subtraction: aggregate only the smaller child and derive its sibling from the parent.
            smaller_sums = yield from request_sums(smaller_child)
            sibling_sums = sums[split_indices[active_pairs[can_split_larger]]]
            sibling_sums -= smaller_sums[can_split_larger]
            sums = np.concatenate([smaller_sums[can_split_smaller], sibling_sums])
    return _assemble_trees(levels, level_sums, rules, np.maximum(gains, 0))


def _find_splits(
    sums: np.ndarray,
    binning: Binning,
    rules: TreeParams,
    whole: float,
    keys: np.ndarray,
) -> _Splits:
    """Find the best splits from the sums above each cut. Parent indices refer to rows of ``sums``."""
    split_indices, cut, gain = _find_best_cuts(sums, binning, rules, whole, keys)
    gains = np.bincount(binning.column_of_cut[cut], gain, len(binning.values))
    return _Splits(
        split_indices, cut, sums[split_indices, 0], sums[split_indices, cut + 1], gains
    )


def _find_node_splits(
    rules: TreeParams,
    whole: float,
    keys: np.ndarray,
    histograms: np.ndarray,
    space: FeatureSpace,
) -> _Splits:
    return _find_splits(
        _compute_sums_above_cuts(histograms, space.binning),
        space.binning,
        rules,
        whole,
        keys,
    )


def _find_root_splits(
    rules: TreeParams,
    seed: tuple,
    first: int,
    histograms: np.ndarray,
    space: FeatureSpace,
) -> tuple[np.ndarray, _Splits]:
    """Return the sums of all roots and the splits of the eligible ones."""
    root_sums = histograms[:, 0].astype(complex)
    max_root_weight = float(root_sums.imag.max())
    keys = seeded_keys(seed, len(root_sums), first)
    (nodes,) = rules.may_split(root_sums, max_root_weight).nonzero()
    splits = _find_node_splits(
        rules, max_root_weight, keys[nodes], histograms[nodes], space
    )
    return root_sums, splits._replace(parent=nodes[splits.parent])


def _assemble_trees(
    levels: Sequence[_Level],
    level_sums: Sequence[np.ndarray],
    rules: TreeParams,
    gains: np.ndarray,
) -> Trees:
    widths = [len(level) for level in level_sums]
    sums = np.concatenate(level_sums)
    splits = [*levels, np.full((3, widths[-1]), -1)]
    left, column, threshold = np.concatenate(splits, axis=1, dtype=np.int32)
    (leaf,) = (left < 0).nonzero()
    left += np.cumsum(widths, dtype=np.int32).repeat(widths)
    left[leaf], column[leaf], threshold[leaf] = leaf, 0, np.iinfo(np.int32).max
    depth = np.count_nonzero(widths) - 1
    return Trees(
        widths[0],
        depth,
        left,
        column,
        threshold,
        rules.value(sums),
        sums.imag.astype(np.float32),
        gains,
    )


def _find_best_cuts(
    sums: np.ndarray,
    binning: Binning,
    rules: TreeParams,
    whole: float,
    keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes to split, with their best cuts and gains. Ties go to the earlier column, then the lower cut."""
    node_sums = sums[:, 0].copy()
    right_weights = sums.imag[:, 1:].copy()
    (candidates,) = (
        (
            (right_weights > _get_weight_tolerance(whole))
            & (right_weights < node_sums.imag[:, None] - _get_weight_tolerance(whole))
        )
        .ravel()
        .nonzero()
    )
    if not len(candidates):
        return candidates, candidates, np.empty(0)
    node = candidates // right_weights.shape[1]
    cut = candidates - node * right_weights.shape[1]
    if rules.features_per_split and rules.features_per_split < binning.features:
        # Sample features_per_split features in random order, then continue until one is non-constant in the node.
        feature_draws = _draw_uniform(keys[:, None], np.arange(binning.features))
        starts = _find_run_starts(node)
        candidate_draws = feature_draws.ravel()[
            node * binning.features + binning.feature_of_cut[cut]
        ]
        feature_draws.partition(rules.features_per_split - 1)
        max_draw = feature_draws[:, rules.features_per_split - 1].copy()
        max_draw[node[starts]] = np.maximum(
            max_draw[node[starts]], np.minimum.reduceat(candidate_draws, starts)
        )
        (sampled,) = (candidate_draws <= max_draw[node]).nonzero()
        node, cut = node[sampled], cut[sampled]
    if rules.random_cuts:
        starts = _find_run_starts(
            node * len(binning.values) + binning.column_of_cut[cut]
        )
        cut_draws = _draw_uniform(
            keys[node[starts]], binning.features + binning.column_of_cut[cut[starts]]
        )
        sampled = starts + (
            cut_draws * (np.append(starts[1:], len(node)) - starts)
        ).astype(np.intp)
        node, cut = node[sampled], cut[sampled]

    parent_sums = node_sums.astype(complex)[node]
    right_sums = sums[node, cut + 1].astype(complex)
    left_sums = parent_sums - right_sums
    gain = rules.merit(left_sums) + rules.merit(right_sums) - rules.merit(parent_sums)
    gain[np.minimum(left_sums.imag, right_sums.imag) < rules.smallest_leaf] = -np.inf
    best_gain = np.full(len(node_sums), -np.inf)
    np.maximum.at(best_gain, node, gain)
    (best_candidates,) = (
        (gain >= best_gain[node] - whole * _TIE_TOLERANCE)
        & (gain > rules.smallest_gain)
    ).nonzero()
    selected = best_candidates[_find_run_starts(node[best_candidates])]
    return node[selected], cut[selected], gain[selected]


def _draw_uniform(keys: np.ndarray, draw_indices: np.ndarray) -> np.ndarray:
    """Return deterministic uniform samples for the given node keys and draw indices."""
    return uniform(keys + draw_indices.astype(np.uint64) * _KEY_INCREMENT)


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    is_run_start = np.empty(len(keys), dtype=bool)
    is_run_start[:1], is_run_start[1:] = True, keys[1:] != keys[:-1]
    return is_run_start.nonzero()[0]


def _compute_sums_above_cuts(histograms: np.ndarray, binning: Binning) -> np.ndarray:
    """Overwrite index c + 1 with the sum of the bins above cut c, in place. Index 0 keeps each node's total."""
    cumulative_sums = histograms.cumsum(axis=1)
    np.subtract(
        cumulative_sums.take(binning.end_of_column, axis=1, mode="clip"),
        cumulative_sums[:, :-1],
        out=histograms[:, 1:],
    )
    return histograms


def _compute_histograms(
    layout: HistogramLayout,
    targets: TargetsFn,
    seed: tuple,
    levels: Sequence[_Level],
    wanted: np.ndarray,
    rows: TrainingRows,
) -> np.ndarray:
    """Compute one block's histograms for the roots, or for the ``wanted`` nodes below ``levels``.

    Resumes the cached tree traversal if it was stored under the same ``seed``.
    """
    if rows.cache.get("seed") == seed:
        sums, row, node, num_nodes, depth = rows.cache["descent"]
    else:
        sums = targets(rows)
        num_nodes, depth, (flat_indices,) = (
            len(sums),
            0,
            (sums.imag > 0).ravel().nonzero(),
        )
        node = flat_indices // max(1, len(rows.x))
        sums = sums.ravel().take(flat_indices)
        row = flat_indices - node * len(rows.x)
    for level in levels[depth:]:
        left = level.left.astype(np.intp).take(node)
        if left.min(initial=0) < 0:
            (active,) = (left >= 0).nonzero()
            sums = sums[active]
            row = row[active]
            node = node[active]
            left = left[active]
        offsets = level.column.astype(np.intp) * len(rows.x)
        node = left + (
            rows.x.ravel("F").take(offsets.take(node) + row)
            > level.threshold.take(node)
        )
    rows.cache.update(seed=seed, descent=(sums, row, node, num_nodes, len(levels)))

    if levels:
        output_indices = np.full(levels[-1].left.max() + 2, -1)
        output_indices[wanted] = np.arange(len(wanted))
        num_nodes = len(wanted)
        node = output_indices.take(node)
        if node.min(initial=0) < 0:
            (selected,) = (node >= 0).nonzero()
            sums = sums[selected]
            row = row[selected]
            node = node[selected]
    if cells := joint_cells(len(row), num_nodes):
        return compute_joint_histograms(
            layout, rows.x, row, node, sums, num_nodes, cells
        )
    width = layout.width
    chunk_size = _ADDITIONS_PER_CHUNK // max(1, len(row)) + 1
    bin_indices = rows.cached(
        "places", lambda: _get_sparse_bin_indices(rows.x, layout), layout
    )
    histograms = np.zeros(num_nodes * width, dtype=sums.dtype)
    offsets = node * width
    repeated_sums = sums[None].repeat(min(chunk_size, len(bin_indices)), axis=0).ravel()
    for chunk_start in range(0, len(bin_indices), chunk_size):
        scatter_indices = (
            bin_indices[chunk_start : chunk_start + chunk_size].take(
                row, axis=1, mode="clip"
            )
            + offsets
        ).ravel()
        np.add.at(histograms, scatter_indices, repeated_sums[: len(scatter_indices)])
    histograms[::width] = 0
    np.add.at(histograms, offsets, sums)
    return histograms.reshape(num_nodes, width)


def _get_sparse_bin_indices(x: np.ndarray, layout: HistogramLayout) -> np.ndarray:
    """Return the histogram bin indices, with one column per input row, padded with 0.

    The lowest bins are never needed, so with sparse indicators a row has far fewer indices than there are features.
    """
    bins = x.T[layout.columns]
    index_dtype = np.min_scalar_type(layout.width - 1)
    bin_indices = bins.astype(index_dtype)
    is_nonzero = bins > 0
    bin_indices += layout.starts[:, None].astype(index_dtype)
    bin_indices *= is_nonzero
    if 2 * np.count_nonzero(is_nonzero) >= bins.size:
        return bin_indices
    bin_indices = np.sort(bin_indices.T.astype(np.int32, order="C")).T
    return bin_indices[len(bin_indices) - is_nonzero.sum(axis=0).max() :].astype(
        index_dtype, order="C"
    )
