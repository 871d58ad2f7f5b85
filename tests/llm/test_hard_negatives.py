"""Tests for hard negative mining and its R-tree against brute-force scoring of synthetic vectors."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from foldwright.llm.box_tree import NO_ROW, UNBOUNDED, BoxTree, tile_points
from foldwright.llm.hard_negatives import mine_hard_negatives
from foldwright.operators.frames import create_local_table
from tests.llm.brute_force import TRIPLE_COLUMNS, mine_triples


def make_embeddings():
    """Generate skewed embedding rows in which a third share one label and another third share one vector.

    The trailing rows cover invalid values, mismatched dimensions and duplicates.
    """
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-40, 40, (400, 6)) / 64).tolist()
    rows = [
        (i, vectors[0] if i % 3 == 0 else vectors[i], 0 if i % 3 == 1 else i % 7)
        for i in range(400)
    ]
    invalid_vectors = [None, [None] * 6, [math.nan] * 6, [1.0, math.inf], [-math.inf]]
    rows += [(1000 + 10 * i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (2000, vectors[5], None),
        (None, vectors[5], 1),
        (2010, [], 1),
        (2020, [0.0] * 6, 2),
        (2030, [0.5], 3),
    ]
    return [
        *rows,
        rows[10],
        (20, vectors[21], 4),
        (-10, vectors[22], 99),
        (2040, [-0.001] * 6, 5),
    ]


def mine_actual_triples(spark, rows):
    df = create_local_table(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    ).repartition(3)
    df = df.withColumns(
        {
            name: lit("mine")
            for name in ("row", "shard", "vector", "rank", "anchor", "a.b")
        }
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(df, col("vec_id") % 10 == 0)
            .select(*TRIPLE_COLUMNS)
            .collect(),
        )
    )


def mine_expected_triples(rows):
    return mine_triples(rows, lambda vec_id: vec_id % 10 == 0)


def test_triples_match_brute_force(spark, few_tasks):
    rows = make_embeddings()
    assert mine_actual_triples(spark, rows) == mine_expected_triples(rows) != []


def test_large_scale_plan_with_many_shards_and_anchor_blocks(spark, as_if_huge):
    rows = [
        (vec_id, vector and vector * 3, label)
        for vec_id, vector, label in make_embeddings()
    ]
    assert mine_actual_triples(spark, rows) == mine_expected_triples(rows)


def test_scores_beyond_double_precision_are_exact_and_overflow_is_rejected(
    spark, few_tasks
):
    vectors = (np.random.default_rng(1).integers(2**27, 2**29, (60, 2)) / 256).tolist()
    rows = [(i, vector, i % 3) for i, vector in enumerate(vectors)]
    assert mine_actual_triples(spark, rows) == mine_expected_triples(rows) != []
    with pytest.raises(ValueError, match="too long"):
        mine_actual_triples(spark, [*rows, (61, [1e300, 0.0], 1)])


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)]])
def test_returns_no_triples_without_anchors(spark, few_tasks, rows):
    assert mine_actual_triples(spark, rows) == []


@hypothesis_settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 10**6), st.integers(1, 300), st.integers(1, 5), st.integers(1, 30)
)
def test_tree_returns_top_k_allowed_rows_in_each_score_range(
    seed, count, width, spread
):
    rng = np.random.default_rng(seed)
    points, queries = (
        rng.integers(-spread, spread + 1, (n_rows, width)).astype(float)
        for n_rows in (count, 20)
    )
    score_ranges = np.sort(rng.integers(-(spread**2), spread**2, (20, 2)))
    allowed = rng.random((20, count)) < 0.7
    _, rows = BoxTree(points, 4, 3).search(
        queries, score_ranges, 3, lambda query, row: allowed[query][:, row]
    )
    for scores, (low, high), mask, actual in zip(
        queries @ points.T, score_ranges, allowed, rows
    ):
        expected = [
            row
            for row in np.argsort(-scores, kind="stable")
            if mask[row] and low <= scores[row] <= high
        ]
        assert actual.tolist() == [*expected, NO_ROW, NO_ROW, NO_ROW][:3]


@pytest.mark.parametrize("window", [(1 - UNBOUNDED, UNBOUNDED), (200_000, 380_000)])
def test_tree_prunes_most_leaves_in_low_dimensions(window):
    points = np.random.default_rng(2).integers(-1000, 1000, (20_000, 2)).astype(float)
    scanned_rows = []

    def record_scanned_rows(queries, rows):
        scanned_rows.extend(rows)
        return True

    BoxTree(points, 16).search(
        np.array([[300.0, -200.0]]), np.array([window], float), 3, record_scanned_rows
    )
    assert 0 < len(scanned_rows) < len(points) / 20


def test_tiling_covers_every_point_once_with_one_partial_tile():
    tiles = tile_points(np.random.default_rng(3).random((1003, 3)), 10)
    assert sorted(map(len, tiles)) == [3] + [10] * 100
    assert sorted(np.concatenate(tiles)) == list(range(1003))
