"""Link near-duplicate 64-bit fingerprints using their Hamming distances to reference fingerprints (pivots).

By the triangle inequality, the distance between two fingerprints is at least the difference of their distances to any
pivot (Mico, Oncina and Vidal, 1994). A pair is pruned if the largest such difference exceeds the radius, and the
remaining candidates are verified by exact Hamming distance.

The same distances determine the partitioning. Pivots come in pairs that differ in two bits, with each bit position
used by exactly one pair. Flipping a bit can therefore change the nearer pivot for only one pair. If the pairs are
split into radius + 1 groups, two fingerprints within the radius agree on at least one whole group. Each fingerprint is
thus assigned to one cell per group, and oversized cells are split again on the pivot pairs where their members
differ. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from foldwright.llm.batches import iter_slices
from foldwright.llm.stored import ScratchSpace
from foldwright.llm.text import int_array_literal
from foldwright.operators.frames import union_all
from foldwright.workspace import ship_package

FINGERPRINT_BITS = 64
_NUM_PIVOT_PAIRS = FINGERPRINT_BITS // 2
_PAIR_LOW_BITS_MASK = int("01" * _NUM_PIVOT_PAIRS, 2)
_SLICE_SIZE = 128 << 10


@dataclass(frozen=True)
class Pivots:
    """Random reference fingerprints, followed by their paired pivots in the same order."""

    fingerprints: np.ndarray

    @classmethod
    def draw(cls, seed: int = 0) -> Pivots:
        rng = np.random.default_rng(seed)
        base_pivots = rng.integers(
            2**FINGERPRINT_BITS, size=_NUM_PIVOT_PAIRS, dtype=np.uint64
        )
        bit_masks = np.uint64(1) << rng.permutation(FINGERPRINT_BITS).astype(np.uint64)
        return cls(
            np.concatenate(
                [base_pivots, base_pivots ^ bit_masks[0::2] ^ bit_masks[1::2]]
            ).view(np.int64)
        )

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the matrix of Hamming distances from each fingerprint to each pivot."""
        return _hamming_distance(fingerprints[:, None], self.fingerprints).view(np.int8)

    def sides(self, column: str) -> Column:
        """Encode, in two bits per pivot pair, whether a fingerprint is nearer to one pivot, the other or neither."""
        distances = [
            f"bit_count({column} ^ ({pivot}L))" for pivot in self.fingerprints.tolist()
        ]
        side_codes = [
            f"({first} - {second}) DIV 2 + 1"
            for first, second in zip(distances, distances[_NUM_PIVOT_PAIRS:])
        ]
        return expr(
            " | ".join(
                f"shiftleft({code}, {2 * pair_index})"
                for pair_index, code in enumerate(side_codes)
            )
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    radius: int,
    pivots: Pivots,
    cell_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (``left``, ``right``) edges that span the connected components of distinct fingerprints within the radius.

    Each task reduces its verified pairs to a spanning forest, so a dense cluster yields few edges per member.
    """
    if not 0 <= radius < _NUM_PIVOT_PAIRS:
        raise ValueError(f"the radius must be from 0 to {_NUM_PIVOT_PAIRS - 1} bits")
    ship_package(fingerprints.sparkSession)

    def find_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in (
            batch["members"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["members"], _SLICE_SIZE)
        ):
            members = cells.flatten().to_numpy()
            left, right = find_candidate_pairs(
                pivots.table(members), pc.list_parent_indices(cells).to_numpy(), radius
            )
            is_match = _hamming_distance(members[left], members[right]) <= radius
            yield _build_spanning_forest(
                members[left[is_match]], members[right[is_match]]
            )

    assignments = _partition_into_cells(
        fingerprints, radius, pivots, cell_size, scratch
    )
    cells = (
        assignments.groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    return cells.select("members").mapInArrow(
        find_cell_edges, "left bigint, right bigint"
    )


def find_candidate_pairs(
    distances: np.ndarray, cell_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the index pairs of distance matrix rows that share a cell and differ by at most the radius per column.

    Rows are swept in order of the first column, so pairs that are far apart in it are never generated. The other
    columns are checked eight at a time, each time only for the remaining candidates.
    """
    sort_key = cell_ids * 2 * FINGERPRINT_BITS + distances[:, 0]
    order = np.argsort(sort_key, kind="stable")
    window_sizes = np.searchsorted(
        sort_key[order], sort_key[order] + radius, side="right"
    ) - np.arange(len(order))
    packed_distances = np.ascontiguousarray(distances[order].view(np.uint64).T)
    active_rows = np.arange(len(order))
    pairs = [np.empty((2, 0), np.intp)]
    for offset in range(1, window_sizes.max()):
        rows = active_rows = active_rows[window_sizes[active_rows] > offset]
        for packed in packed_distances:
            exceeds_radius = (
                np.abs(packed[rows].view(np.int8) - packed[rows + offset].view(np.int8))
                > radius
            )
            rows = rows[exceeds_radius.view(np.uint64) == 0]
        pairs.append(order[np.array([rows, rows + offset])])
    return np.hstack(pairs)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _partition_into_cells(
    fingerprints: DataFrame,
    radius: int,
    pivots: Pivots,
    cell_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign each ``fingerprint`` to several cells of bounded size, so that any two within the radius share a cell.

    If a cell cannot be split on pivots, or splitting would replicate more rows, it is hashed into blocks instead and
    each pair of blocks forms a cell.
    """
    num_groups, assignments = radius + 1, []
    (initial_masks,) = (
        fingerprints.sparkSession.range(1)
        .select(_build_group_masks(lit(_PAIR_LOW_BITS_MASK), num_groups))
        .first()
    )
    initial_cols = {
        "sides": pivots.sides("fingerprint"),
        "cell": lit(0),
        "masks": int_array_literal(initial_masks),
    }
    pending = scratch.store(
        fingerprints.select("fingerprint").withColumns(initial_cols)
    )
    while pending.rows:
        exploded = pending.frame.withColumn("mask", explode("masks"))
        exploded = exploded.selectExpr(
            "fingerprint", "sides", "xxhash64(cell, mask, sides & mask) AS cell"
        )
        num_blocks = ceil(count("*") / cell_size).alias("blocks")
        cell_stats = (
            exploded.groupBy("cell")
            .agg(num_blocks, expr("bit_or(sides) ^ bit_and(sides) AS bits"))
            .filter("blocks > 1")
        )
        differing_pairs = expr(
            f"(bits | shiftrightunsigned(bits, 1)) & {_PAIR_LOW_BITS_MASK}L"
        )
        masks = when(
            (col("blocks") > num_groups) & (bit_count(differing_pairs) >= num_groups),
            _build_group_masks(differing_pairs, num_groups),
        )
        oversized_cells = scratch.store(
            cell_stats.select("cell", "blocks", masks.alias("masks"))
        )

        joined, split_plan = oversized_cells.lookup(exploded, {"cell": "cell"})
        assignments.append(
            _replicate_to_block_pairs(
                joined.filter(split_plan["masks"].isNull()),
                coalesce(split_plan["blocks"], lit(1)),
            )
        )
        pending = scratch.store(
            joined.select(*exploded.columns, split_plan["masks"].alias("masks")).filter(
                "masks IS NOT NULL"
            )
        )
    return (
        union_all(assignments)
        if assignments
        else fingerprints.selectExpr("fingerprint", "0L AS cell")
    )


def _build_group_masks(pair_mask: Column, num_groups: int) -> Column:
    """Group the pivot pairs whose low bit is set, round-robin, and return each group's bitmask over ``sides``."""
    positions = F.filter(
        sequence(lit(0), lit(FINGERPRINT_BITS - 2), lit(2)),
        lambda pos: getbit(pair_mask, pos) == 1,
    )

    def build_mask(group: Column) -> Column:
        group_positions = F.filter(
            positions, lambda _, index: index % num_groups == group
        )
        pair_bits = transform(
            group_positions,
            lambda pos: call_function("shiftleft", lit(3).cast("bigint"), pos),
        )
        return aggregate(
            pair_bits, lit(0).cast("bigint"), lambda acc, bits: acc.bitwiseOR(bits)
        )

    return transform(sequence(lit(0), lit(num_groups - 1)), build_mask)


def _replicate_to_block_pairs(df: DataFrame, num_blocks: Column) -> DataFrame:
    block_id = pmod(xxhash64("fingerprint"), num_blocks).alias("own")
    replicated = df.select(
        "fingerprint",
        "cell",
        block_id,
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    return replicated.selectExpr(
        "fingerprint", "xxhash64(cell, least(own, other), greatest(own, other)) AS cell"
    )


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from the smallest fingerprint in each connected component to every other member."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"left": nodes[root[is_child]], "right": nodes[is_child]})
