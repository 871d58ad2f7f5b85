"""Pearson correlations between hundreds or thousands of columns, using pairwise-complete observations.

The matrix is split into square tiles. Each task computes partial moments per tile using matrix products with the
columns' validity masks, and Spark merges the partial moments by tile (Chan, Golub and LeVeque, 1983). Input rows are
never shuffled or duplicated per pair, and the matrix is never collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from foldwright.arrow import deserialize_array, to_bytes
from foldwright.functions.sql_text import quoted
from foldwright.operators.frames import union_all
from foldwright.workspace import ship_package

_TASKS_PER_BRANCH = 1000
_ROWS_PER_BATCH = 2048
_BYTES_PER_SCAN = 256 << 20
_BYTES_PER_PAIR = 64
# If centring leaves less than this fraction of a sum of squares, recompute it with an anchor closer to the mean.
_CANCELLATION_THRESHOLD = 1e-3
_TILE_KEYS = ("left", "right")
_PARTIAL_SCHEMA = "left bigint, right bigint, branch bigint, moments binary"


def wide_correlations(
    df: DataFrame, columns: Sequence[str], tile_width: int = 256
) -> DataFrame:
    """Compute ``n`` and ``correlation`` for every pair with ``column_a <= column_b`` by name, including self-pairs.

    Null and non-finite values are treated as missing. The correlation is null if either column has fewer than two
    distinct values in the pair's rows. One scan covers 2,560 columns; wider inputs use several to bound task memory.
    """
    ship_package(df.sparkSession)
    names = sorted(columns)
    bands = [
        names[start : start + tile_width] for start in range(0, len(names), tile_width)
    ]
    tiles = list(combinations_with_replacement(range(len(bands)), 2))
    tiles_per_scan = max(1, _BYTES_PER_SCAN // (_BYTES_PER_PAIR * tile_width**2))

    def merge_branch(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_moments(
            [part.as_py() for part in key], _merge_moments(batches)
        )

    def finalize_tile(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _merge_moments(batches).report(*(bands[part.as_py()] for part in key))

    partials = union_all(
        _scan(df, bands, tiles[i : i + tiles_per_scan])
        for i in range(0, len(tiles), tiles_per_scan)
    )
    branch_moments = partials.groupBy(*_TILE_KEYS, "branch").applyInArrow(
        merge_branch, _PARTIAL_SCHEMA
    )
    output_schema = "column_a string, column_b string, n bigint, correlation double"
    return branch_moments.groupBy(*_TILE_KEYS).applyInArrow(
        finalize_tile, output_schema
    )


class ColumnBlock(NamedTuple):
    """A block of column ``values`` and their ``deviations`` from ``anchor``, the value nearest each column's mean.

    Most columns share a missing-value pattern or are complete, so ``masks`` stores the distinct validity masks and
    ``mask`` holds each column's index into them.
    """

    values: np.ndarray
    anchor: np.ndarray
    deviations: np.ndarray
    masks: np.ndarray
    mask: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> ColumnBlock:
        """Build a block from ``values`` of shape (columns, rows)."""
        valid = np.isfinite(values)
        means = np.where(valid, values, 0).sum(axis=1) / np.maximum(
            valid.sum(axis=1), 1
        )
        nearest_idx = np.where(valid, np.abs(values - means[:, None]), np.inf).argmin(
            axis=1
        )
        anchor = np.where(
            valid.any(axis=1), values[np.arange(len(values)), nearest_idx], 0
        )
        patterns = np.ascontiguousarray(np.packbits(valid, axis=1))
        patterns = patterns.view(f"V{patterns.shape[1]}").ravel()
        _, first_idx, mask_idx = np.unique(
            patterns, return_index=True, return_inverse=True
        )
        return cls(
            values,
            anchor,
            np.where(valid, values - anchor[:, None], 0),
            valid[first_idx].astype(float),
            mask_idx,
        )

    def sums(self, other: ColumnBlock) -> np.ndarray:
        """Sum the deviations and squared deviations over the valid rows of each column in ``other``."""
        return np.array(
            [
                (powers @ other.masks.T)[:, other.mask]
                for powers in (self.deviations, self.deviations**2)
            ]
        )


class Moments(NamedTuple):
    """Moments per column pair in a tile: ``n``, the co-moment ``product``, and both means and centred ``squares`` sums.

    Each mean is stored as an ``offset`` from an observed ``anchor`` value. A large constant shift in a column therefore
    loses no precision, and ``squares`` is exactly 0 if and only if all the values are equal.
    """

    n: np.ndarray
    product: np.ndarray
    anchor: np.ndarray
    offset: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, left: ColumnBlock, right: ColumnBlock) -> Moments:
        n = (left.masks @ right.masks.T)[np.ix_(left.mask, right.mask)]
        sums, sum_sq = np.stack(
            [left.sums(right), right.sums(left).transpose(0, 2, 1)], axis=1
        )
        offset = sums / np.maximum(n, 1)
        anchor = np.array(np.broadcast_arrays(left.anchor[:, None], right.anchor))
        moments = cls(
            n,
            left.deviations @ right.deviations.T - sums[0] * offset[1],
            anchor,
            offset,
            sum_sq - sums * offset,
        )

        left_idx, right_idx = np.nonzero(
            (moments.squares < _CANCELLATION_THRESHOLD * sum_sq).any(axis=0)
        )
        for i, j in set(zip(left.mask[left_idx], right.mask[right_idx])):
            matches = (left.mask[left_idx] == i) & (right.mask[right_idx] == j)
            x = np.unique(left_idx[matches])
            y = np.unique(right_idx[matches])
            rows = left.masks[i] * right.masks[j] > 0
            recomputed = cls.of(
                ColumnBlock.of(left.values[np.ix_(x, rows)]),
                ColumnBlock.of(right.values[np.ix_(y, rows)]),
            )
            for target, update in zip(moments, recomputed):
                target[..., x[:, None], y] = update
        return moments

    def merge(self, other: Moments) -> Moments:
        other_fraction = other.n / np.maximum(self.n + other.n, 1)
        delta = (other.anchor - self.anchor) + (other.offset - self.offset)
        weight = self.n * other_fraction
        return Moments(
            self.n + other.n,
            self.product + other.product + weight * delta[0] * delta[1],
            np.where(self.n > 0, self.anchor, other.anchor),
            np.where(self.n > 0, self.offset + other_fraction * delta, other.offset),
            self.squares + other.squares + weight * delta**2,
        )

    def report(self, left: Sequence[str], right: Sequence[str]) -> pa.RecordBatch:
        a, b = (
            np.triu_indices(len(left))
            if left == right
            else np.indices(self.n.shape).reshape(2, -1)
        )
        denominator = np.sqrt(self.squares[:, a, b]).prod(axis=0)
        correlation = (
            self.product[a, b] / np.where(denominator > 0, denominator, 1)
        ).clip(-1, 1)
        correlation[(a == b) & (left == right)] = 1
        pairs = {
            "column_a": pa.array(left).take(a),
            "column_b": pa.array(right).take(b),
        }
        stats = {
            "n": self.n[a, b].astype(np.int64),
            "correlation": pa.array(correlation, mask=denominator == 0),
        }
        return pa.record_batch(pairs | stats)


def _scan(
    df: DataFrame, bands: Sequence[Sequence[str]], tiles: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute per-partition moments for the given tiles, reading only the columns they need."""
    aliases = {
        band: [f"c{band}_{i}" for i in range(len(bands[band]))]
        for tile in tiles
        for band in tile
    }

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], Moments] = {}
        for chunk in (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            blocks = {
                band: ColumnBlock.of(
                    np.array(
                        [
                            chunk[name].to_numpy(zero_copy_only=False)
                            for name in band_aliases
                        ]
                    )
                )
                for band, band_aliases in aliases.items()
            }
            for tile in tiles:
                chunk_moments = Moments.of(*(blocks[band] for band in tile))
                totals[tile] = (
                    totals[tile].merge(chunk_moments)
                    if tile in totals
                    else chunk_moments
                )
        for tile, moments in totals.items():
            yield _serialize_moments(
                [*tile, TaskContext.get().partitionId() // _TASKS_PER_BRANCH], moments
            )

    casts = [
        f"double({quoted(name)}) AS {alias}"
        for band in aliases
        for name, alias in zip(bands[band], aliases[band])
    ]
    # An all-null row contributes to no pair, but ensures that tiles are emitted even for an empty table.
    null_row = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *["double(NULL)"] * len(casts)
    )
    return (
        df.selectExpr(*casts)
        .union(null_row)
        .mapInArrow(compute_partial_moments, _PARTIAL_SCHEMA)
    )


def _serialize_moments(key: Sequence[int], moments: Moments) -> pa.RecordBatch:
    payload = to_bytes(np.concatenate([[moments.n, moments.product], *moments[2:]]))
    return pa.RecordBatch.from_pylist(
        [dict(zip([*_TILE_KEYS, "branch", "moments"], [*key, payload]))]
    )


def _merge_moments(batches: Iterable[pa.RecordBatch]) -> Moments:
    arrays = (
        deserialize_array(payload.as_py())
        for batch in batches
        for payload in batch["moments"]
    )
    return reduce(
        Moments.merge,
        (Moments(*array[:2], *np.split(array[2:], 3)) for array in arrays),
    )
